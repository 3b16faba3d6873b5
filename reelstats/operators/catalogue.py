"""How a channel's growth divides between its new videos and its back catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions import coerce as ty
from reelstats.operators.instants import view_lookups, with_surrounding_lookups


def _month(time: str | Column) -> Column:
    return F.trunc(ty.utc_day(time), "month")


def _part(month: str | Column, whole: Column, rest: Column, sign: int) -> Column:
    """Views at one end of ``month``, which count for it at its end and against it at its start."""
    month = F.col(month) if isinstance(month, str) else month
    return F.struct(month.alias("month"), (sign * whole).alias("whole"), (sign * rest).alias("rest"))


def views_gained_monthly(responses: DataFrame) -> DataFrame:
    """`video_id`, `month` and `views_gained`, with the views gained between two lookups spread
    evenly over the time between them.

    A month's gain is the difference of the views at its two ends, so only the turns of months are
    looked up, and a video's lookups needn't be walked through in order.
    """
    lookups = view_lookups(responses)
    known = F.struct("fetched_at", "views")
    spans = (lookups.groupBy("video_id").agg(F.min(known).alias("first"), F.max(known).alias("last"))
             .where(F.col("first.fetched_at") < F.col("last.fetched_at")))
    last_moment = F.timestamp_micros(F.unix_micros("last.fetched_at") - 1)
    none = F.lit(0.0)
    ends = spans.select("video_id", F.inline(F.array(
        _part(_month("first.fetched_at"), F.col("first.views"), none, -1),
        _part(_month(last_moment), F.col("last.views"), none, 1))))

    turns = F.sequence(_month("first.fetched_at"), _month(last_moment), F.make_ym_interval(months=F.lit(1)))
    # Every month but the first begins between the first lookup and the last.
    begun = spans.select("video_id", F.explode(F.slice(turns, 2, F.size(turns))).alias("month"))
    midnight = F.timestamp_seconds(F.unix_date("month").cast("long") * 86400)
    found = with_surrounding_lookups(begun.withColumn("at", midnight), lookups)
    since = lambda time: F.unix_micros(time) - F.unix_micros("before.fetched_at")
    share = F.coalesce(F.try_divide(since("at"), since("after.fetched_at")), none)
    # Whole views are summed apart from what has come since, so no digits are lost between large counts.
    whole, rest = F.col("before.views"), share * (F.col("after.views") - F.col("before.views"))
    between = found.select("video_id", F.inline(F.array(
        _part("month", whole, rest, -1), _part(F.add_months("month", -1), whole, rest, 1))))
    return (ends.unionByName(between).groupBy("video_id", "month")
            .agg((F.sum("whole") + F.sum("rest")).alias("views_gained")))


def catalogue_views_monthly(survivors: DataFrame, responses: DataFrame) -> DataFrame:
    """Per channel, month of publication and month, the views gained by videos of that age.

    ``survivors`` holds one row per channel and video; videos without an id or a publish time
    are left out, as are those with fewer than two lookups.
    """
    videos = survivors.where(F.col("publish_time").isNotNull()).select(
        "channel_id", "video_id", _month("publish_time").alias("publish_month"))
    return (views_gained_monthly(responses).join(videos, "video_id")
            .groupBy("channel_id", "publish_month", "month").agg(F.sum("views_gained").alias("views_gained")))
