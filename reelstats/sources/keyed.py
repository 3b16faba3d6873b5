"""Keyed tables that streams change batch by batch without writing them anew.

Each version of such a table holds only the rows that it adds or replaces, and a reader takes
every key's newest row. Every sixteenth version holds the whole table, so few are read at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelstats.sources import versions
from reelstats.streaming import common

#: More makes writing cheaper and reading dearer.
WHOLE_EVERY = 16


class KeyedTable:
    """A table with one row per ``keys`` among the datasets of a stream's versions, which are
    numbered without gaps. NULL keys equal each other."""

    def __init__(self, name: str, schema: StructType, *keys: str):
        self.name, self.schema, self.keys = name, schema, keys

    def current(self, spark: SparkSession, base: str) -> DataFrame:
        """All rows as of the newest committed version under ``base``."""
        return self._rows(spark, base, common.last_commit(spark, base))

    def before(self, version: versions.Version, with_replaced: bool = False) -> DataFrame:
        """All rows as of the last committed version before ``version``. With ``with_replaced``, keys
        may also have older rows, which spares the shuffle that finds the newest."""
        return self._rows(version.spark, version.base, version.before, with_replaced)

    def write(self, version: versions.Version, changed: DataFrame) -> DataFrame:
        """Add or replace the rows ``changed``, one per key, and read them back."""
        changed = changed.select(*self.schema.names)
        if version.before is None or version.number % WHOLE_EVERY:
            return version.write(self.name, changed)
        written = version.write(f"{self.name}_changed", changed)
        kept = self.before(version).withColumn("version", F.lit(version.number - 1))
        version.write(self.name, self._newest(kept.unionByName(written.withColumn("version", F.lit(version.number)))))
        return written

    def _rows(self, spark: SparkSession, base: str, last: int | None, with_replaced: bool = False) -> DataFrame:
        if last is None:
            return spark.createDataFrame([], self.schema)
        path = f"{base}/{self.name}"
        needed = [common.version_path(path, n) for n in range(last - last % WHOLE_EVERY, last + 1)]
        numbered = StructType([*self.schema.fields, StructField("version", LongType())])
        rows = spark.read.schema(numbered).option("basePath", path).parquet(*needed)
        return rows.select(*self.schema.names) if with_replaced else self._newest(rows)

    def _newest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in self.schema.names if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "version").alias("_row"))
        return newest.select(*[F.col(c) if c in self.keys else F.col("_row")[c].alias(c) for c in self.schema.names])
