"""Listing pages and statistics lookups: flattening, filtering, joining, coverage.

The collector asked the API for one channel's videos page by page and looked up each
item's statistics with one request per item, a nested-loop lookup. Here both landed
response sets are DataFrames: listing items are exploded, statistics are reduced to
one version per video id with an aggregate, and the two meet in one equi-join that
Spark plans (broadcast or sort-merge, split on skew by AQE) from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions import coerce as ty
from reelstats.operators.dedup import keep_first
from reelstats.schemas import COUNTER_FIELDS, RAW_FIELDS

# Item kind of a video in landed listing responses.
VIDEO_KIND = "media#video"

ITEM_COLUMNS = ["response_id", "item_index", "channel_id", "kind", "video_id", "title",
                "description", "publish_time"]


def flatten_listing_items(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of every ``items`` list with renamed fields.

    ``item_index`` is the 0-based position in its list; empty lists give no rows and
    repeated elements stay repeated. Texts are unchanged. ``keep`` carries further
    page columns (such as ``fetched_at``) along.
    """
    exploded = pages.select("response_id", *keep,
                            F.posexplode("items").alias("item_index", "item"))
    return exploded.select(
        "response_id", F.col("item_index").cast("int").alias("item_index"),
        F.col("item.snippet.channelId").alias("channel_id"),
        F.col("item.id.kind").alias("kind"),
        F.col("item.id.videoId").alias("video_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.description").alias("description"),
        F.col("item.snippet.publishedAt").alias("publish_time"),
        *keep)


def is_video(video_kind: str = VIDEO_KIND) -> Column:
    return (F.col("kind") == video_kind) & F.col("video_id").isNotNull()


def filter_channel_videos(items: DataFrame, channel_id: str | Column,
                          video_kind: str = VIDEO_KIND) -> DataFrame:
    """Items of kind ``video_kind`` owned by ``channel_id`` (exact, case-sensitive)."""
    channel = channel_id if isinstance(channel_id, Column) else F.lit(channel_id)
    return items.where((F.col("kind") == video_kind) & (F.col("channel_id") == channel))


def extract_statistics(responses: DataFrame) -> DataFrame:
    """First item's id and counters (strings, NULL where absent) per response.

    Later items are ignored; an empty list gives NULLs and the row is kept.
    """
    first = F.get(F.col("items"), 0)
    return responses.select(
        "response_id", "fetched_at", "request_video_id",
        first.getField("id").alias("video_id"),
        first.getField("statistics").getField("viewCount").alias("view_count"),
        first.getField("statistics").getField("likeCount").alias("like_count"),
        first.getField("statistics").getField("commentCount").alias("comment_count"))


def non_empty(responses: DataFrame) -> DataFrame:
    return responses.where(F.size("items") > 0)


def best_statistics(responses: DataFrame) -> DataFrame:
    """One statistics version per video id: most views, then likes, then comments,
    compared as numbers with NULL or non-numeric last (raw text breaks exact ties)."""
    stats = extract_statistics(non_empty(responses))
    order = [ty.strict_number(c) for c in COUNTER_FIELDS] + COUNTER_FIELDS
    best = keep_first(stats.select("video_id", *COUNTER_FIELDS), ["video_id"], order, payload=[])
    return best.select("video_id", *COUNTER_FIELDS)


def attach_statistics(items: DataFrame, best: DataFrame) -> DataFrame:
    """Left-join the chosen statistics by video id; adds ``has_statistics``.

    ``best`` holds one row per id, so each item appears exactly once.
    """
    right = best.select("video_id", *COUNTER_FIELDS, F.lit(True).alias("has_statistics"))
    joined = items.join(right, "video_id", "left")
    return joined.withColumn("has_statistics", F.coalesce("has_statistics", F.lit(False)))


def join_statistics(items: DataFrame, best: DataFrame, on_missing: str = "drop") -> DataFrame:
    """Items with their chosen counters.

    ``on_missing="drop"`` gives unmatched items no row; ``"error"`` fails the query on
    the first unmatched item (``raise_error`` inside the filter, so it cannot be
    pruned away). Unmatched items are never turned into zero counters.
    """
    if on_missing == "drop":
        return items.join(best.select("video_id", *COUNTER_FIELDS), "video_id", "inner")
    if on_missing != "error":
        raise ValueError(f"on_missing must be 'drop' or 'error', not {on_missing!r}")
    return with_statistics(attach_statistics(items, best), on_missing).drop("has_statistics")


def with_statistics(attached: DataFrame, on_missing: str = "drop") -> DataFrame:
    """Rows of :func:`attach_statistics` that have some; others are left out or fail the query."""
    if on_missing == "drop":
        return attached.where("has_statistics")
    message = F.concat(F.lit("no statistics for listed video "), F.coalesce("video_id", F.lit("NULL")))
    return attached.where(F.when(F.col("has_statistics"), F.lit(True))
                          .otherwise(F.raise_error(message).cast("boolean")))


def raw_video_records(matched: DataFrame, *extra: str) -> DataFrame:
    """Matched items as seven-field raw records, absent counters written as '0'."""
    return matched.select(*extra, *[ty.default_zero(c).alias(c) if c in COUNTER_FIELDS
                                    else F.col(c) for c in RAW_FIELDS])


def listed_videos(pages: DataFrame, video_kind: str = VIDEO_KIND,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Flattened items of kind ``video_kind`` with a non-NULL video id."""
    return flatten_listing_items(pages, keep).where(is_video(video_kind))


def missing_statistics(pages: DataFrame, responses: DataFrame,
                       video_kind: str = VIDEO_KIND) -> DataFrame:
    """Listed video ids that no non-empty statistics response covers."""
    listed = listed_videos(pages, video_kind, keep=("fetched_at",))
    per_id = listed.groupBy("video_id").agg(
        F.count("*").alias("listings"), F.min("fetched_at").alias("first_listed_at"),
        F.count_distinct("channel_id").alias("channels"))
    covered = extract_statistics(non_empty(responses)).select("video_id").distinct()
    return per_id.join(covered, "video_id", "left_anti")


def orphan_statistics(responses: DataFrame, pages: DataFrame,
                      video_kind: str = VIDEO_KIND) -> DataFrame:
    """Ids with statistics responses that never appear as a listed video."""
    stats = extract_statistics(non_empty(responses)).where(F.col("video_id").isNotNull())
    per_id = stats.groupBy("video_id").agg(F.count("*").alias("responses"),
                                           F.max("fetched_at").alias("last_fetched_at"))
    listed = listed_videos(pages, video_kind).select("video_id").distinct()
    return per_id.join(listed, "video_id", "left_anti")


def listing_coverage(pages: DataFrame, records: DataFrame,
                     video_kind: str = VIDEO_KIND) -> DataFrame:
    """Per channel: distinct listed ids, recorded ids, both, and either side only.

    Both sides are reduced to distinct (channel, id) pairs tagged by side and
    aggregated twice, which needs no join at all.
    """
    listed = (listed_videos(pages, video_kind)
              .select("channel_id", "video_id", F.lit(1).alias("l"), F.lit(0).alias("r")))
    recorded = (records.where(F.col("video_id").isNotNull())
                .select("channel_id", "video_id", F.lit(0).alias("l"), F.lit(1).alias("r")))
    pairs = listed.unionByName(recorded).groupBy("channel_id", "video_id").agg(
        F.max("l").alias("l"), F.max("r").alias("r"))
    per_channel = pairs.groupBy("channel_id").agg(
        F.sum("l").alias("listed"), F.sum("r").alias("recorded"),
        F.sum(F.col("l") * F.col("r")).alias("both"))
    return per_channel.select(
        "channel_id", *[F.col(c).cast("long") for c in ["listed", "recorded", "both"]],
        (F.col("listed") - F.col("both")).cast("long").alias("listed_only"),
        (F.col("recorded") - F.col("both")).cast("long").alias("recorded_only"))
