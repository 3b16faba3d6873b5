"""Small helpers for operators that run Arrow functions over DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelstats.session import new_work_dir


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has the name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """What runs inside sends Arrow functions at most ``rows`` rows at once.

    Long texts in batches of the usual size take much memory in each task, on both sides.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= rows:
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared work folder and read it back, which cuts its lineage.

    The copy survives lost executors, and later steps don't compute it again.
    """
    spark: SparkSession = df.sparkSession
    path = f"{new_work_dir(spark, name)}/data"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows of whole numbers. As an Arrow table, Spark knows their size when it plans a join."""
    names = [field.split()[0] for field in schema.split(", ")]
    return spark.createDataFrame(pa.table({n: pa.array([r[i] for r in rows], pa.int64())
                                           for i, n in enumerate(names)}), schema)
