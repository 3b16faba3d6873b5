"""Datasets that belong together, published as one version.

Each dataset of a version is written to a folder of its own, and one commit record at the end
makes them all current. A run that stops in between leaves the previous version current; the
next run with the same number writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelstats.streaming import common


class Version:
    """One version of the datasets under ``base``. Numbers grow from version to version."""

    def __init__(self, spark: SparkSession, base: str, number: int | None = None):
        """``number`` defaults to the one after the current version."""
        self.spark, self.base = spark, base
        self.before = common.last_commit(spark, base, before=number)
        self.number = number if number is not None else (-1 if self.before is None else self.before) + 1

    def previous(self, name: str, schema: StructType) -> DataFrame | None:
        """The dataset as the last committed version before this one has it."""
        if self.before is None:
            return None
        return common.read_version(self.spark, f"{self.base}/{name}", self.before, schema)

    def write(self, name: str, df: DataFrame, files: int | None = None) -> DataFrame:
        """Write a dataset of this version and read it back."""
        path = common.write_version(df.repartition(files) if files else df, f"{self.base}/{name}", self.number)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self) -> None:
        common.record_commit(self.spark, self.base, self.number)


def current(spark: SparkSession, base: str, name: str, schema: StructType) -> DataFrame:
    """A dataset in its newest committed version; empty before the first."""
    last = common.last_commit(spark, base)
    if last is None:
        return spark.createDataFrame([], schema)
    return common.read_version(spark, f"{base}/{name}", last, schema)


def every(spark: SparkSession, base: str, name: str, schema: StructType, before: int | None = None) -> DataFrame:
    """A dataset's rows of all committed versions (below ``before`` when given), for datasets that
    only list what's new."""
    last = common.last_commit(spark, base, before)
    if last is None:
        return spark.createDataFrame([], schema)
    numbered = StructType([*schema.fields, StructField("version", LongType())])
    rows = spark.read.schema(numbered).parquet(f"{base}/{name}")
    return rows.where(F.col("version") <= last).drop("version")
