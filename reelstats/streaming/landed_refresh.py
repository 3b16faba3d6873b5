"""Processed videos and top ten, kept up to date from whole raw files as they land.

A file holds one indented array or one object per line. Each micro-batch quarantines the files
that don't parse, merges the others' records into the processed videos and ranks them again;
all of this becomes current with a single commit. Merging picks a survivor per video, whatever
the order, so the result always equals a full run over all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats.operators import cleaning, dedup, ranking
from reelstats.schemas import LANDED_FILE, PROCESSED, PROCESSED_FIELDS, RAW_FIELDS
from reelstats.sources import landed, versions
from reelstats.streaming import common, incremental

VIDEOS, TOP_VIDEOS, QUARANTINE = "videos", "top_videos", "quarantine"
QUARANTINED = T.StructType([f for f in LANDED_FILE.fields if f.name != "content"]
                           + [T.StructField("reason", T.StringType())])


def merge_files(files: DataFrame, batch_id: int, output: str, k: int = 10) -> None:
    """Bring the outputs up to date with one micro-batch of whole files."""
    version = versions.Version(files.sparkSession, output, batch_id)
    read = landed.read_landed_files(files)
    version.write(QUARANTINE, read.quarantine)
    typed = cleaning.type_raw_records(read.records.select(*RAW_FIELDS)).select(*incremental.TYPED.fieldNames())
    found = version.write("changes", dedup.deduplicate_videos(typed))
    merged = incremental.merged_snapshot(version.previous(VIDEOS, PROCESSED), found)
    videos = version.write(VIDEOS, merged.select(*PROCESSED_FIELDS))
    version.write(TOP_VIDEOS, ranking.top_videos(videos, k))
    version.commit()


def refresh_from_landed_files(spark: SparkSession, landing: str, output: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all file rows newly landed under ``landing`` and return the processed videos.

    ``versions.current`` reads the videos and the top ten, ``versions.every`` the quarantine.
    """
    stream = common.file_stream(spark, landing, LANDED_FILE, "parquet", max_files_per_trigger)
    common.run_available(stream, lambda files, batch: merge_files(files, batch, output), checkpoint)
    return versions.current(spark, output, VIDEOS, PROCESSED)
