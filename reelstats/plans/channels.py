"""One run for all channels: landed API responses to processed videos and top tens.

Channels are independent. One that lists a video without statistics publishes nothing and keeps
what it published before; the others go through.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import listing
from reelstats.plans.listing import collect_all_channel_records, listing_pages, stat_responses
from reelstats.plans.serving import publish_by_channel, read_by_channel
from reelstats.schemas import PROCESSED_FIELDS
from reelstats.session import new_work_dir, use_utc

log = logging.getLogger(__name__)


@dataclass
class ChannelRuns:
    """Where a run published, and how many channels failed."""

    processed_path: str
    top_path: str
    failures_path: str
    failed: int


def run_all_channels_to(pages: DataFrame, responses: DataFrame, processed_path: str, top_path: str,
                        failures_path: str, k: int = 10) -> ChannelRuns:
    """Publish every channel whose listed videos all have statistics.

    Processed videos and each channel's ``k`` most-liked ones are partitioned by `channel_id`,
    and only the partitions of channels that succeeded are replaced. ``failures_path`` gets this
    run's failed channels with each listed video that lacks statistics. A channel without listed
    videos neither fails nor publishes.
    """
    spark = pages.sparkSession
    use_utc(spark)
    # Read three times below, so it's written once.
    path = f"{new_work_dir(spark, 'channel-runs')}/listed"
    collect_all_channel_records(pages, responses).write.parquet(path)
    listed = spark.read.parquet(path)
    (listed.where(~F.col("has_statistics")).select("channel_id", "video_id").distinct()
     .write.mode("overwrite").parquet(failures_path))
    failed = spark.read.schema("channel_id string, video_id string").parquet(failures_path).select(
        "channel_id").distinct()
    sound = listed.join(failed, "channel_id", "left_anti")
    publish_by_channel(listing.raw_video_records(sound, "channel_id"), processed_path, top_path, k)
    count = failed.count()
    if count:
        log.warning("%s channels list videos without statistics and weren't published", count)
    return ChannelRuns(processed_path, top_path, failures_path, count)


def run_all_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all channels into fresh folders; return the processed videos of those that succeeded."""
    out = new_work_dir(spark, "all-channels")
    runs = run_all_channels_to(listing_pages(spark, tables_dir), stat_responses(spark, tables_dir),
                               f"{out}/processed", f"{out}/top_videos", f"{out}/failures")
    return read_by_channel(spark, runs.processed_path).select("channel_id", *PROCESSED_FIELDS)
