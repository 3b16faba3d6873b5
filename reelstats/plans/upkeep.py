"""Upkeep of what has been published: removed videos are purged, past top lists filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import cleaning, dedup, ranking, ranking_history, snapshot
from reelstats.plans.listing import stat_responses
from reelstats.schemas import LANDED_RECORD, PROCESSED, PROCESSED_FIELDS, RAW_FIELDS
from reelstats.session import new_work_dir, use_utc
from reelstats.sources import landed, raw_json, recovery, versions
from reelstats.sources.tables import read_table

VIDEOS, TOP_VIDEOS, REMOVED = "videos", "top_videos", "removed"
RAW_ZONE = "records"


def purge_removed_videos_to(serving: DataFrame, responses: DataFrame, base: str, k: int = 10) -> DataFrame:
    """Publish ``serving`` without videos that the API no longer returns, as the next version
    under ``base``: the remaining `videos`, their `top_videos`, and the ids `removed` by this
    run with the time of the lookup that found them gone. Returns the remaining videos."""
    version = versions.Version(serving.sparkSession, base)
    removed = version.write(REMOVED, snapshot.removed_videos(serving, responses))
    remaining = version.write(VIDEOS, serving.join(removed, "video_id", "left_anti").select(*PROCESSED_FIELDS))
    version.write(TOP_VIDEOS, ranking.top_videos(remaining, k))
    version.commit()
    return remaining


def purge_removed_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge the serving snapshot into a fresh folder; return the remaining videos."""
    base = f"{new_work_dir(spark, 'purge')}/serving"
    purge_removed_videos_to(read_table(spark, tables_dir, "video_snapshot"), stat_responses(spark, tables_dir), base)
    return versions.current(spark, base, VIDEOS, PROCESSED)


def backfill_top_videos_to(records: DataFrame, path: str, k: int = 10) -> None:
    """Write the ``k`` most-liked videos as of the end of each day on which records landed,
    partitioned by day. A rerun replaces the days it covers and leaves others as they are."""
    typed = cleaning.type_raw_records(records.select(*RAW_FIELDS, "landed_at"))
    top = cleaning.with_engagement_rate(ranking_history.top_videos_by_day(typed, k))
    (top.select("day", "rank", *PROCESSED_FIELDS).repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def backfill_top_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten of every day with landed records, written to a fresh folder and read back."""
    use_utc(spark)
    path = f"{new_work_dir(spark, 'backfill')}/top_videos"
    backfill_top_videos_to(read_table(spark, tables_dir, "video_records", *RAW_FIELDS, "landed_at"), path)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PROCESSED.fields)
    return spark.read.schema(f"rank int, {fields}, day date").parquet(path).select("day", "rank", *PROCESSED_FIELDS)


def compact_raw_zone_to(records: DataFrame, base: str) -> None:
    """Publish landed raw ``records`` without retried uploads and repeats, in few large files, as the
    next version of the raw zone under ``base``. Until it's complete, readers see the one before."""
    version = versions.Version(records.sparkSession, base)
    # Spark sizes the files: small partitions are merged and large ones split.
    version.write(RAW_ZONE, dedup.distinct_uploads(records).select(*LANDED_RECORD.names).hint("rebalance"))
    version.commit()


def compact_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the landed records into a fresh raw zone; return its records."""
    base = f"{new_work_dir(spark, 'compact')}/raw"
    compact_raw_zone_to(read_table(spark, tables_dir, "video_records"), base)
    return versions.current(spark, base, RAW_ZONE, LANDED_RECORD)


def recover_malformed_files_to(files: DataFrame, path: str) -> None:
    """Recover what's complete in the ``files`` that don't parse: `records` with their file and
    position, the same as a `raw` zone, and the `lost` files that gave none, with the reason."""
    spark = files.sparkSession
    recovery.recover_records(files).write.parquet(f"{path}/records")
    found = spark.read.parquet(f"{path}/records")
    raw_json.write_raw_json(found.select(*RAW_FIELDS), f"{path}/raw")
    malformed = landed.read_landed_files(files).quarantine
    malformed.join(found, "file_path", "left_anti").write.parquet(f"{path}/lost")


def recover_malformed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the malformed landed files into a fresh folder; return their records."""
    path = new_work_dir(spark, "recovered")
    recover_malformed_files_to(read_table(spark, tables_dir, "landed_files"), path)
    return spark.read.parquet(f"{path}/records")
