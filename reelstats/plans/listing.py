"""Jobs over landed listing pages and statistics lookups.

The collection jobs rebuild what the single-machine collector produced: raw
seven-field records for one channel, or for all channels at once, written to the
raw zone as JSON Lines.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import listing
from reelstats.schemas import RAW_FIELDS
from reelstats.session import new_work_dir, use_utc
from reelstats.sources import raw_json
from reelstats.sources.tables import read_table

log = logging.getLogger(__name__)


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed listing pages of a table folder."""
    return read_table(spark, tables_dir, "search_pages")


def stat_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed statistics lookups of a table folder."""
    return read_table(spark, tables_dir, "stat_responses")


def busiest_channel(pages: DataFrame) -> Column:
    """The most requested channel (ties to the smallest id) as a scalar subquery.

    Used when no channel is given; the value is computed inside the same plan.
    """
    counts = pages.groupBy("request_channel_id").count()
    top = counts.orderBy(F.desc("count"), F.asc("request_channel_id")).limit(1)
    return top.select("request_channel_id").scalar()


@dataclass
class CollectResult:
    raw_path: str
    records: int
    unmatched: int


def collect_channel_records(pages: DataFrame, responses: DataFrame, channel_id: str | Column,
                            video_kind: str = listing.VIDEO_KIND,
                            on_missing: str = "drop") -> tuple[DataFrame, Observation]:
    """Raw records of one channel's listed videos joined with their statistics.

    With ``on_missing="error"`` a listed video without statistics fails the query.

    Returns the records and an ``Observation`` that holds, after the first action,
    ``listed``, ``matched`` and ``unmatched`` item counts.
    """
    items = listing.filter_channel_videos(
        listing.flatten_listing_items(pages), channel_id, video_kind)
    items = items.where(F.col("video_id").isNotNull())
    attached = listing.attach_statistics(items, listing.best_statistics(responses))
    obs = Observation("collect")
    attached = attached.observe(obs, F.count("*").alias("listed"),
                                F.count_if("has_statistics").alias("matched"),
                                F.count_if(~F.col("has_statistics")).alias("unmatched"))
    return listing.raw_video_records(listing.with_statistics(attached, on_missing)), obs


def join_statistics_reported(items: DataFrame, best: DataFrame) -> tuple[DataFrame, Observation]:
    """Items joined with their chosen statistics, unmatched items dropped.

    The returned ``Observation`` is part of the query: after its first action it holds
    ``listed`` and ``unmatched`` item counts, and Spark posts them as the query's
    observed metrics.
    """
    attached = listing.attach_statistics(items, best)
    obs = Observation("join_statistics")
    attached = attached.observe(obs, F.count("*").alias("listed"),
                                F.count_if(~F.col("has_statistics")).alias("unmatched"))
    return attached.where("has_statistics").drop("has_statistics"), obs


def collect_channel_videos_to(pages: DataFrame, responses: DataFrame, channel_id: str | Column,
                              raw_path: str, video_kind: str = listing.VIDEO_KIND,
                              on_missing: str = "drop") -> CollectResult:
    """Collect one channel and replace the raw zone at ``raw_path`` with its records."""
    records, obs = collect_channel_records(pages, responses, channel_id, video_kind, on_missing)
    raw_json.write_raw_json(records, raw_path)
    m = obs.get
    log.info("collected %s records; %s listed videos without statistics", m["matched"],
             m["unmatched"])
    return CollectResult(raw_path, m["matched"], m["unmatched"])


def collect_all_channel_records(pages: DataFrame, responses: DataFrame,
                                video_kind: str = listing.VIDEO_KIND) -> DataFrame:
    """Raw records of every channel's own listed videos, tagged with ``channel_id``
    and ``has_statistics`` (unmatched items are kept for reporting)."""
    items = listing.flatten_listing_items(pages, keep=("request_channel_id",))
    items = items.where(listing.is_video(video_kind)
                        & (F.col("channel_id") == F.col("request_channel_id")))
    return listing.attach_statistics(items, listing.best_statistics(responses))


def collect_all_channels_to(pages: DataFrame, responses: DataFrame, raw_path: str,
                            report_path: str, video_kind: str = listing.VIDEO_KIND) -> None:
    """Write every channel's records to the raw zone partitioned by ``channel_id`` and
    a per-channel report of listed videos without statistics."""
    attached = collect_all_channel_records(pages, responses, video_kind).persist()
    records = listing.raw_video_records(attached.where("has_statistics"), "channel_id")
    # Contiguous (channel, video) ranges per writer: few files, hot channels split.
    raw_json.write_raw_json(records.repartitionByRange("channel_id", "video_id"), raw_path,
                            partition_by=("channel_id",))
    report = attached.groupBy("channel_id").agg(
        F.count("*").alias("listed"), F.count_if(~F.col("has_statistics")).alias("unmatched"))
    report.coalesce(1).write.mode("overwrite").parquet(report_path)
    attached.unpersist()


# --- jobs over a folder of tables ------------------------------------------------


def flatten_listing_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed item with position, owner, kind, id, title, description and
    publish time."""
    return listing.flatten_listing_items(listing_pages(spark, tables_dir))


def filter_channel_videos(spark: SparkSession, tables_dir: str,
                          channel_id: str | None = None) -> DataFrame:
    """Items of kind video owned by one channel (default: the most requested channel)."""
    pages = listing_pages(spark, tables_dir)
    channel = channel_id if channel_id is not None else busiest_channel(pages)
    return listing.filter_channel_videos(listing.flatten_listing_items(pages), channel)


def scan_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statistics response, nested counters unchanged, under the declared schema."""
    from reelstats.schemas import STAT_RESPONSE
    df = stat_responses(spark, tables_dir)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAT_RESPONSE.fields])


def extract_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup with its first item's id and counter strings (NULLs for empty
    lookups)."""
    return listing.extract_statistics(stat_responses(spark, tables_dir))


def join_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed video item (any channel) with its chosen statistics strings.

    The number of items without statistics, which are left out, is logged.
    """
    items = listing.listed_videos(listing_pages(spark, tables_dir))
    best = listing.best_statistics(stat_responses(spark, tables_dir))
    joined, observed = join_statistics_reported(items, best)
    path = f"{new_work_dir(spark, 'joined-statistics')}/joined"
    joined.select("response_id", "item_index", "video_id", "title", "description",
                  "publish_time", "view_count", "like_count", "comment_count").write.parquet(path)
    counts = observed.get
    log.info("%s of %s listed videos have no statistics", counts["unmatched"], counts["listed"])
    return spark.read.parquet(path)


def collect_channel_videos(spark: SparkSession, tables_dir: str,
                           channel_id: str | None = None) -> DataFrame:
    """Collect one channel (default: the most requested) into a fresh raw zone and
    return the records read back from it."""
    pages = listing_pages(spark, tables_dir)
    channel = channel_id if channel_id is not None else busiest_channel(pages)
    raw_path = f"{new_work_dir(spark, 'collect')}/raw"
    collect_channel_videos_to(pages, stat_responses(spark, tables_dir), channel, raw_path)
    return raw_json.read_raw_json(spark, raw_path, multiline=False)


def collect_all_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect every channel into a raw zone partitioned by channel; return the records."""
    out = new_work_dir(spark, "collect-all")
    collect_all_channels_to(listing_pages(spark, tables_dir), stat_responses(spark, tables_dir),
                            f"{out}/raw", f"{out}/unmatched")
    back = raw_json.read_raw_json(spark, f"{out}/raw", multiline=False,
                                  partition_columns=("channel_id",))
    return back.select("channel_id", *RAW_FIELDS)


def unmatched_listings_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested channel: its own listed video items, how many found statistics and
    how many did not (the health report of the all-channel collection)."""
    attached = collect_all_channel_records(listing_pages(spark, tables_dir),
                                           stat_responses(spark, tables_dir))
    return attached.groupBy(F.col("request_channel_id").alias("channel_id")).agg(
        F.count("*").alias("listed"), F.count_if("has_statistics").alias("matched"),
        F.count_if(~F.col("has_statistics")).alias("unmatched"))


def missing_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed video ids no lookup covers, with listing count, first listing time and
    owners."""
    use_utc(spark)
    return listing.missing_statistics(listing_pages(spark, tables_dir),
                                      stat_responses(spark, tables_dir))


def orphan_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video ids with lookups that were never listed, with lookup count and last fetch
    time."""
    return listing.orphan_statistics(stat_responses(spark, tables_dir),
                                     listing_pages(spark, tables_dir))


def listing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: distinct listed ids, recorded ids, ids in both and ids on one side
    only."""
    records = read_table(spark, tables_dir, "video_records", "channel_id", "video_id")
    return listing.listing_coverage(listing_pages(spark, tables_dir), records)
