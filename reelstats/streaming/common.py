"""Shared pieces of the streaming jobs.

Every job reads a file source with a declared schema, processes each micro-batch
in ``foreachBatch`` and writes output that a replay of the same batch id rewrites
identically:

- keyed tables are written as one immutable version per batch id, built from the
  previous version, so readers of version N-1 are undisturbed while N is written;
- append-style outputs are written to a ``batch=<id>`` folder per batch.

The stream's checkpoint records which files were processed, so a restart resumes
after the last completed batch. Checkpoint and outputs belong together: a fresh
checkpoint needs fresh output folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelstats.sources.landed import parse_objects


def version_path(base: str, version: int) -> str:
    return f"{base}/version={version:010d}"


def read_version(spark: SparkSession, base: str, version: int, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(version_path(base, version))


def write_version(df: DataFrame, base: str, version: int) -> str:
    path = version_path(base, version)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def split_by_keys(previous: DataFrame, changed_keys: DataFrame,
                  key: str) -> tuple[DataFrame, DataFrame]:
    """(rows of ``previous`` whose ``key`` is not in ``changed_keys``, rows whose key is).

    Keys match null-safely. Only the batch's keys are shuffled or broadcast (Spark
    broadcasts them when their measured size allows), so a micro-batch touching few
    keys merges without re-shuffling the whole previous table.
    """
    keys = changed_keys.select(F.col(key).alias("_key")).distinct()
    match = previous[key].eqNullSafe(keys["_key"])
    untouched = previous.join(keys, match, "left_anti")
    touched = previous.join(keys, match, "left_semi")
    return untouched, touched


def record_commit(spark: SparkSession, base: str, batch_id: int) -> None:
    """Append ``batch_id`` to the output's commit log (a tiny Parquet table)."""
    spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1) \
        .write.mode("overwrite").parquet(f"{base}/_commits/batch={batch_id:010d}")


def last_commit(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    """The newest committed batch id of an output (below ``before`` when given), or
    None when there is none."""
    if not folder_exists(spark, f"{base}/_commits"):
        return None
    commits = spark.read.schema("batch_id long").parquet(f"{base}/_commits")
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    return commits.agg(F.max("batch_id")).first()[0]


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that its scheme names."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).exists(hadoop_path)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now in ``foreachBatch`` and wait for the end."""
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """A streaming read of new files under ``path`` (a folder or a glob).

    JSON files hold one object per line or, with ``wholetext="true"``, may also be one array
    each. Malformed JSON stops the stream, as does a second value after a line's first.
    """
    reader = spark.readStream.format("text" if fmt == "json" else fmt)
    if fmt != "json":
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    if fmt == "json":
        return parse_objects(reader.load(path).withColumnRenamed("value", "content"), schema)
    return reader.load(path)
