"""Raw video records to processed videos: typing, deduplication, rate, ranking.

``process_videos`` is the core transformation. ``publish_processed`` is the batch
job around it: it writes the processed dataset, gathers the record count and totals
with an ``Observation`` during that same write (no extra pass over the data), then
ranks the written Parquet for the top-ten dataset instead of recomputing the
lineage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import cleaning, dedup, metrics, quality, ranking
from reelstats.schemas import PROCESSED_FIELDS, RAW_FIELDS
from reelstats.session import new_work_dir, use_utc
from reelstats.sources.tables import read_table

log = logging.getLogger(__name__)


def process_videos(raw: DataFrame, keys: tuple[str, ...] = ("video_id",),
                   count_type: str = "int", last_field: str = "description") -> DataFrame:
    """Type, deduplicate per ``keys`` and add the engagement rate.

    The rate is computed after deduplication, on one row per video. ``last_field`` is the
    last field of the survivor order that the caller needs; those after it are neither
    read nor returned.
    """
    order = dedup.VIDEO_SURVIVOR_ORDER
    needed = {"video_id", *order[:order.index(last_field) + 1]}
    columns = list(keys) + [c for c in PROCESSED_FIELDS if c in needed and c not in keys]
    typed = cleaning.type_raw_records(raw.select(*columns), count_type)
    return cleaning.with_engagement_rate(dedup.deduplicate_videos(typed, keys))


@dataclass
class PublishResult:
    processed_path: str
    top_path: str
    record_count: int
    total_views: int | None
    total_likes: int | None
    total_comments: int | None


def publish_processed(raw: DataFrame, processed_path: str, top_path: str, k: int = 10,
                      count_type: str = "int") -> PublishResult:
    """Write the processed dataset and its ``k`` most-liked rows, replacing both.

    Returns the record count and the three totals, observed during the write.
    """
    spark = raw.sparkSession
    use_utc(spark)
    obs = Observation("processed")
    processed = process_videos(raw, count_type=count_type).observe(
        obs, F.count("*").alias("record_count"),
        F.sum(F.col("view_count").cast("long")).alias("total_views"),
        F.sum(F.col("like_count").cast("long")).alias("total_likes"),
        F.sum(F.col("comment_count").cast("long")).alias("total_comments"))
    write_processed_parquet(processed, processed_path)
    m = obs.get
    written = spark.read.parquet(processed_path)
    write_top_videos_parquet(ranking.top_videos(written, k), top_path)
    result = PublishResult(processed_path, top_path, m["record_count"], m["total_views"],
                           m["total_likes"], m["total_comments"])
    log.info("processed %s records: %s views, %s likes, %s comments", result.record_count,
             result.total_views, result.total_likes, result.total_comments)
    return result


def write_processed_parquet(df: DataFrame, path: str) -> None:
    """Replace the processed dataset at ``path`` (unpartitioned)."""
    df.write.mode("overwrite").parquet(path)


def write_top_videos_parquet(df: DataFrame, path: str) -> None:
    """Replace the top-videos dataset at ``path`` with one small file."""
    df.coalesce(1).write.mode("overwrite").parquet(path)


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven raw columns of every video record."""
    return read_table(spark, tables_dir, "video_records", *RAW_FIELDS)


def channel_survivors(spark: SparkSession, tables_dir: str,
                      last_field: str = "description") -> DataFrame:
    """Processed rows per (channel_id, video_id) pair, NULL ids one group per channel."""
    records = read_table(spark, tables_dir, "video_records", "channel_id", *RAW_FIELDS)
    return process_videos(records, keys=("channel_id", "video_id"), last_field=last_field)


# --- jobs over a folder of tables ------------------------------------------------


def preprocess_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish processed and top-ten datasets from the video records; return the processed rows."""
    use_utc(spark)
    out = new_work_dir(spark, "preprocess")
    result = publish_processed(raw_records(spark, tables_dir), f"{out}/processed",
                               f"{out}/top_videos")
    return spark.read.parquet(result.processed_path)


def processed_videos(spark: SparkSession, tables_dir: str,
                     last_field: str = "description") -> DataFrame:
    """Processed rows (one per video_id) of the video records, without writing."""
    use_utc(spark)
    return process_videos(raw_records(spark, tables_dir), last_field=last_field)


def default_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with absent counters written as '0' (other text kept, so junk still
    types to NULL)."""
    return cleaning.default_missing_counts(raw_records(spark, tables_dir))


def cast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's id and its counters typed as 32-bit integers (NULL when not a sign
    and digits within range)."""
    records = read_table(spark, tables_dir, "video_records", "video_id", "view_count",
                         "like_count", "comment_count")
    return cleaning.cast_counts(records)


def parse_publish_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's id, raw publish time and the strict UTC parse of it
    (``publish_ts``)."""
    use_utc(spark)
    records = read_table(spark, tables_dir, "video_records", "video_id", "publish_time")
    return cleaning.parse_publish_time(records, target="publish_ts")


def engagement_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's typed counters and (likes + comments) / views, without
    deduplication."""
    records = read_table(spark, tables_dir, "video_records", "video_id", "view_count",
                         "like_count", "comment_count")
    return cleaning.with_engagement_rate(cleaning.cast_counts(records))


def deduplicate_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per video id (NULL ids one group), survivor by the video order."""
    use_utc(spark)
    typed = cleaning.type_raw_records(raw_records(spark, tables_dir))
    return dedup.deduplicate_videos(typed)


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: videos left after deduplication by id (NULL ids count once)."""
    return metrics.count_records(read_table(spark, tables_dir, "video_records", "video_id"))


def engagement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: 64-bit view, like and comment totals over the deduplicated videos."""
    use_utc(spark)
    return metrics.engagement_totals(processed_videos(spark, tables_dir, "comment_count"))


def top_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-liked processed videos, ties by video id, all eight columns."""
    return ranking.top_videos(processed_videos(spark, tables_dir))


def top_videos_by_rate(spark: SparkSession, tables_dir: str, min_views: int = 1000) -> DataFrame:
    """The ten processed videos with the highest engagement rate and enough views."""
    return ranking.top_by_rate(processed_videos(spark, tables_dir), 10, min_views)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each processed video's id and the serving-table rules it breaks ('' when valid)."""
    checked = quality.check_constraints(processed_videos(spark, tables_dir, "title"))
    return checked.select("video_id", "violations")


def violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed rows breaking each serving-table rule, every rule listed, plus 'any'."""
    return quality.violation_counts(quality.check_constraints(processed_videos(spark, tables_dir, "title")))


def channel_engagement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: videos, view/like/comment totals, mean rate and NULL-rate count over
    its per-channel survivors."""
    use_utc(spark)
    return metrics.channel_engagement_totals(
        channel_survivors(spark, tables_dir, "comment_count"))


def channel_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels with records ranked by total processed views, with catalog title and
    country."""
    use_utc(spark)
    channels = read_table(spark, tables_dir, "channels")
    return metrics.channel_leaderboard(
        channel_survivors(spark, tables_dir, "comment_count"), channels)


def channel_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel with records: catalog subscribers, videos, total views and views per
    subscriber."""
    use_utc(spark)
    channels = read_table(spark, tables_dir, "channels", "channel_id", "subscriber_count")
    return metrics.channel_reach(
        channel_survivors(spark, tables_dir, "comment_count"), channels)


def top_videos_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's ten most-liked survivors with rank, title, counters and rate."""
    use_utc(spark)
    top = ranking.top_per_group(channel_survivors(spark, tables_dir, "title"), ["channel_id"])
    return top.select("channel_id", F.col("rank").cast("int"), "video_id", "title",
                      "view_count", "like_count", "comment_count", "engagement_rate")


def engagement_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed videos per hundredth of engagement rate (bin 100 for rates of 1 or more,
    NULL bin for NULL rates)."""
    return metrics.engagement_histogram(processed_videos(spark, tables_dir, "comment_count"))


def publish_cadence_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and UTC month of publish time, how many survivors were published."""
    use_utc(spark)
    return metrics.publish_cadence_monthly(channel_survivors(spark, tables_dir, "publish_time"))


def engagement_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivors whose rate is more than three standard deviations from their channel's
    mean."""
    use_utc(spark)
    return metrics.engagement_anomalies(
        channel_survivors(spark, tables_dir, "comment_count"))


def approx_rate_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: number of non-NULL rates and approximate median and 90th percentile."""
    use_utc(spark)
    return metrics.approx_rate_percentiles(
        channel_survivors(spark, tables_dir, "comment_count"))


def approx_distinct_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: exact record count and estimated number of distinct video ids."""
    records = read_table(spark, tables_dir, "video_records", "channel_id", "video_id")
    return metrics.approx_distinct_videos(records)
