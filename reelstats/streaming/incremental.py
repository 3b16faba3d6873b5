"""Incremental refresh of the processed snapshot from newly landed raw files.

Each micro-batch holds only files not processed before. Its typed records and the rows
of the previous snapshot version are deduplicated together by the survivor order (an
associative ``max``), which shuffles both once. The result is written as the next
version, and the top-ten dataset is rewritten from it. Because the merge is
associative and idempotent, the final snapshot equals a full batch run over all
files, however the files are split into batches, and replaying a batch changes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats.operators import cleaning, dedup, ranking
from reelstats.schemas import PROCESSED, PROCESSED_FIELDS, RAW_FIELDS, RAW_RECORD
from reelstats.streaming import common

# Landed raw records: the seven raw fields plus landing metadata.
LANDED_RAW = T.StructType(RAW_RECORD.fields + [
    T.StructField("channel_id", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType())])

TYPED = T.StructType([f for f in PROCESSED.fields if f.name != "engagement_rate"])


@dataclass
class IncrementalPaths:
    landing: str
    output: str
    checkpoint: str

    @property
    def snapshots(self) -> str:
        return f"{self.output}/snapshots"

    @property
    def top_videos(self) -> str:
        return f"{self.output}/top_videos"


def merged_snapshot(previous: DataFrame | None, typed: DataFrame) -> DataFrame:
    """``previous`` with ``typed`` rows merged in, one row per id."""
    if previous is not None:
        typed = previous.select(*TYPED.fieldNames()).unionByName(typed)
    return cleaning.with_engagement_rate(dedup.deduplicate_videos(typed))


def merge_batch(batch: DataFrame, batch_id: int, paths: IncrementalPaths, k: int = 10) -> None:
    """Merge one micro-batch of raw records into snapshot version ``batch_id``."""
    spark = batch.sparkSession
    typed = cleaning.type_raw_records(batch.select(*RAW_FIELDS)).select(*TYPED.fieldNames())
    last = common.last_commit(spark, paths.snapshots, before=batch_id)
    # The newest complete snapshot: versions are committed only after being written.
    previous = None if last is None else common.read_version(spark, paths.snapshots, last, PROCESSED)
    merged = merged_snapshot(previous, typed)
    common.write_version(merged.select(*PROCESSED_FIELDS), paths.snapshots, batch_id)
    written = common.read_version(spark, paths.snapshots, batch_id, PROCESSED)
    ranking.top_videos(written, k).coalesce(1).write.mode("overwrite").parquet(paths.top_videos)
    common.record_commit(spark, paths.snapshots, batch_id)


def incremental_refresh(spark: SparkSession, paths: IncrementalPaths, fmt: str = "json",
                        max_files_per_trigger: int | None = None, multiline: bool = False) -> DataFrame:
    """Process every newly landed file under ``paths.landing`` and return the
    current snapshot (empty before any file has landed).

    JSON files hold one record per line; with ``multiline`` they may also be one indented
    array each, which a single task then reads."""
    options = {"wholetext": "true"} if fmt == "json" and multiline else {}
    stream = common.file_stream(spark, paths.landing, LANDED_RAW, fmt, max_files_per_trigger, **options)
    common.run_available(stream, lambda df, bid: merge_batch(df, bid, paths),
                         paths.checkpoint)
    latest = common.last_commit(spark, paths.snapshots)
    if latest is None:
        return spark.createDataFrame([], PROCESSED)
    return common.read_version(spark, paths.snapshots, latest, PROCESSED)
