"""The serving snapshot: merging new processed videos, and change records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.dedup import VIDEO_SURVIVOR_ORDER, keep_first
from reelstats.schemas import PROCESSED_FIELDS

COMPARED = ["title", "description", "publish_time", "view_count", "like_count", "comment_count"]


def upsert_snapshot(previous: DataFrame, processed: DataFrame) -> DataFrame:
    """One row per video id of either side: the most-viewed version by the video
    survivor order; on a full tie the newly processed row wins.

    The survivor's columns, including its engagement rate, are copied unchanged.
    Merging the same batch again gives the same table.
    """
    old = previous.select(*PROCESSED_FIELDS, F.lit(0).alias("_new"))
    new = processed.select(*PROCESSED_FIELDS, F.lit(1).alias("_new"))
    order = VIDEO_SURVIVOR_ORDER + ["_new"]
    merged = keep_first(old.unionByName(new), ["video_id"], order,
                        payload=["engagement_rate"])
    return merged.select(*PROCESSED_FIELDS)


def removed_videos(snapshot: DataFrame, responses: DataFrame) -> DataFrame:
    """Snapshot videos whose newest lookup came back empty: `video_id` and `removed_at`, that
    lookup's time. Of lookups at one instant, the last landed counts; a video that was never
    looked up isn't removed."""
    newest = responses.groupBy(F.col("request_video_id").alias("video_id")).agg(
        F.max(F.struct("fetched_at", "response_id", (F.size("items") == 0).alias("gone"))).alias("last"))
    gone = newest.where("last.gone").select("video_id", F.col("last.fetched_at").alias("removed_at"))
    return gone.join(snapshot.select("video_id"), "video_id", "left_semi")


def snapshot_changes(previous: DataFrame, processed: DataFrame) -> DataFrame:
    """'new', 'removed' and 'changed' ids between two snapshots, with both view counts.

    Both sides hold one row per id, so the full outer join has no skewed key.
    """
    old = previous.select("video_id", F.struct(*COMPARED).alias("o"))
    new = (processed.where(F.col("video_id").isNotNull())
           .select("video_id", F.struct(*COMPARED).alias("n")))
    joined = old.join(new, "video_id", "full_outer")
    change = (F.when(F.col("o").isNull(), "new")
              .when(F.col("n").isNull(), "removed")
              .when(~F.col("o").eqNullSafe(F.col("n")), "changed"))
    return (joined.select("video_id", change.alias("change_type"),
                          F.col("o.view_count").alias("old_view_count"),
                          F.col("n.view_count").alias("new_view_count"))
            .where(F.col("change_type").isNotNull()))
