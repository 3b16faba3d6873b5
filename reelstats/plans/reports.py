"""Report jobs over a folder of landed tables: quality, activity, history, samples,
forecasts. Each reads only the columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import (activity, catalogue, history, instants, modeling, quality, sampling,
                                 snapshot, text)
from reelstats.plans.processing import channel_survivors, processed_videos
from reelstats.session import checkpoint_root, use_utc
from reelstats.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Selected columns of the raw video records."""
    return read_table(spark, tables_dir, "video_records", *columns)


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video ids on more than one raw record, with versions, files and exact repeats."""
    return quality.duplicate_report(_records(spark, tables_dir))


def raw_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: rows, NULLs, blanks, values failing typing and distinct values."""
    from reelstats.schemas import RAW_FIELDS
    return quality.raw_quality_profile(_records(spark, tables_dir, *RAW_FIELDS))


def title_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video ids seen with several titles, with the earliest and latest title."""
    return quality.title_changes(_records(spark, tables_dir, "video_id", "title", "landed_at"))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lower-cased hashtag, how many processed videos use it."""
    return text.hashtag_counts(processed_videos(spark, tables_dir))


def ingestion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: run date, records, landing span, lag in hours and lateness."""
    use_utc(spark)
    return activity.ingestion_lag(_records(spark, tables_dir, "source_file", "landed_at"))


def video_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video: records, runs, first and last run and landing, and channels."""
    use_utc(spark)
    return activity.video_presence(
        _records(spark, tables_dir, "video_id", "channel_id", "source_file", "landed_at"))


def channel_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog channel with its last landing and listing and a stale flag."""
    return activity.channel_freshness(
        read_table(spark, tables_dir, "channels", "channel_id"),
        _records(spark, tables_dir, "channel_id", "landed_at"),
        read_table(spark, tables_dir, "search_pages", "request_channel_id", "fetched_at"))


def collector_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing requests grouped into per-channel sessions split by gaps over ten minutes."""
    return activity.collector_sessions(read_table(spark, tables_dir, "search_pages"))


def pagination_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every first listing page with its followed chain's pages, items and completeness."""
    checkpoint_root(spark)
    return activity.pagination_chains(read_table(spark, tables_dir, "search_pages"))


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed statistics lookups."""
    return read_table(spark, tables_dir, "stat_responses")


def latest_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's counters from its most recent lookup (64-bit, NULL when absent)."""
    return history.latest_statistics(_responses(spark, tables_dir))


def stale_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed videos with no lookup, or none in the 30 days before the newest lookup,
    with their latest fetch time and how many days behind it is."""
    return history.stale_videos(processed_videos(spark, tables_dir), _responses(spark, tables_dir))


def lookup_retry_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, statistics lookups, how many repeat an earlier-landed response and
    that share."""
    lookups = read_table(spark, tables_dir, "stat_responses", "response_id", "fetched_at",
                         "request_video_id", "etag")
    return history.lookup_retry_rate(lookups)


def counter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each video's counter versions."""
    return history.counter_history(_responses(spark, tables_dir))


def view_growth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video and UTC day, the day's last view count and the change since the previous
    day."""
    use_utc(spark)
    return history.view_growth_daily(_responses(spark, tables_dir))


def channel_views_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and UTC day, the channel's total views as of that day, the day's gain
    and the videos seen so far."""
    use_utc(spark)
    owners = _records(spark, tables_dir, "video_id", "channel_id")
    return history.channel_views_daily(_responses(spark, tables_dir), owners)


def fastest_growing_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty videos with the largest view gain in the last thirty days of lookups."""
    return history.fastest_growing_videos(_responses(spark, tables_dir))


def stats_asof_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the latest lookup fetched at or before it landed."""
    records = _records(spark, tables_dir, "video_id", "source_file", "landed_at", "view_count")
    return history.stats_asof_records(records, _responses(spark, tables_dir))


def heavy_hitter_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos holding at least one percent of all lookups, with counts and shares."""
    lookups = read_table(spark, tables_dir, "stat_responses", "request_video_id")
    return sampling.heavy_hitters(lookups, "request_video_id", min_share=0.01)


def sample_videos_per_channel(spark: SparkSession, tables_dir: str, seed: int = 42,
                              fraction: float = 0.01) -> DataFrame:
    """A reproducible hash-based sample of about one percent of each channel's survivors."""
    use_utc(spark)
    survivors = channel_survivors(spark, tables_dir, "title").where(F.col("video_id").isNotNull())
    sample = sampling.sample_by_key(survivors, ["channel_id", "video_id"], fraction, seed)
    return sample.select("channel_id", "video_id", "title", "view_count", "like_count",
                         "comment_count", "engagement_rate")


def view_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video, a linear fit of views over time and the views forecast thirty days
    ahead."""
    return modeling.view_forecast(_responses(spark, tables_dir))


def engagement_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each processed video's engagement profile (k-means cluster) and its features."""
    return modeling.engagement_clusters(processed_videos(spark, tables_dir, "publish_time"))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, removed and changed video ids between the previous snapshot and the processed
    videos."""
    previous = read_table(spark, tables_dir, "video_snapshot")
    return snapshot.snapshot_changes(previous, processed_videos(spark, tables_dir))


def launch_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's views one, seven and thirty days after publication."""
    use_utc(spark)
    return instants.launch_views(processed_videos(spark, tables_dir, "publish_time"),
                                 read_table(spark, tables_dir, "stat_responses"))


def title_edit_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title changes between runs, with the views gained in the week before and after each."""
    use_utc(spark)
    records = _records(spark, tables_dir, "video_id", "title", "source_file", "landed_at")
    return instants.title_edit_views(records, read_table(spark, tables_dir, "stat_responses"))


def catalogue_views_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, month of publication and month, the views gained by videos of that age."""
    use_utc(spark)
    return catalogue.catalogue_views_monthly(channel_survivors(spark, tables_dir, "publish_time"),
                                             _responses(spark, tables_dir))
