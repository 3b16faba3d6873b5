"""Views of a video at any instant, from the lookups on both sides of it.

Lookups and instants of a video form one time line. Within each UTC day, running values carry
the nearest lookup forwards and backwards; across days, per-day aggregates do. A video that's
looked up a third of the time is thus spread over its days instead of sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import coerce as ty
from reelstats.operators.history import typed_lookups

LAUNCH_DAYS = (1, 7, 30)
EDIT_DAYS = 7


def view_lookups(responses: DataFrame) -> DataFrame:
    """One row per video and fetch time with an all-digit view count: `video_id`,
    `fetched_at`, `views`. Of several responses at one instant, the last landed counts."""
    stats = typed_lookups(responses, strict_views=True).where(
        F.col("video_id").isNotNull() & F.col("view_count").isNotNull())
    return (stats.groupBy("video_id", "fetched_at")
            .agg(F.max(F.struct("response_id", "view_count"))["view_count"].alias("views")))


def with_surrounding_lookups(instants: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add to each row of ``instants`` (`video_id`, `at` and others) the nearest lookup at or
    before `at` and the nearest at or after it, as structs of `fetched_at` and the other columns of
    ``lookups``, which has one row per video and time.

    Either is NULL where there is none. Repeated rows are kept.
    """
    payload = F.struct(*[F.col(c) for c in instants.columns if c not in ("video_id", "at")], F.lit(1).alias("_"))
    asked = instants.select("video_id", F.col("at").alias("_t"), payload.alias("_asked"))
    figures = [c for c in lookups.columns if c not in ("video_id", "fetched_at")]
    known = lookups.select("video_id", F.col("fetched_at").alias("_t"), F.struct("fetched_at", *figures).alias("_known"))
    line = (asked.unionByName(known, allowMissingColumns=True).where(F.col("video_id").isNotNull())
            .withColumn("_day", ty.utc_day("_t")))

    # Of equal times the lookup comes first in both directions, so it counts for both sides.
    key = ["video_id", "_day"]
    upto = lambda time: (Window.partitionBy(*key).orderBy(time, F.col("_known").isNull())
                         .rowsBetween(Window.unboundedPreceding, 0))
    nearest = lambda window: F.last("_known", ignorenulls=True).over(window)
    in_day = line.withColumns({"_before": nearest(upto(F.asc("_t"))), "_after": nearest(upto(F.desc("_t")))})

    days = line.groupBy(*key).agg(F.min("_known").alias("_first"), F.max("_known").alias("_last"))
    other = lambda order: (Window.partitionBy("video_id").orderBy(order)
                           .rowsBetween(Window.unboundedPreceding, -1))
    across = days.select(
        *key, F.last("_last", ignorenulls=True).over(other(F.asc("_day"))).alias("_earlier"),
        F.last("_first", ignorenulls=True).over(other(F.desc("_day"))).alias("_later"))
    # Every day of the line is in ``across``. An inner join would also filter the days of one side
    # before its shuffles, and Spark could not use the lookups' shuffle for both sides.
    found = in_day.where(F.col("_asked").isNotNull() & F.col("_t").isNotNull()).join(across, key, "left")
    named = {"video_id": F.col("video_id"), "at": F.col("_t")}
    return found.select(*[named.get(c, F.col("_asked")[c]).alias(c) for c in instants.columns],
                        F.coalesce("_before", "_earlier").alias("before"),
                        F.coalesce("_after", "_later").alias("after"))


def views_between(at: str | Column, before: str | Column, after: str | Column) -> Column:
    """Views at an instant on the straight line in time between two lookups, rounded to whole
    views with halves up; NULL if either is missing."""
    at, before, after = (F.col(c) if isinstance(c, str) else c for c in (at, before, after))
    micros = lambda c: F.unix_micros(c).cast("decimal(18,0)")
    views = lambda c: c["views"].cast("decimal(19,0)")
    span = micros(after["fetched_at"]) - micros(before["fetched_at"])
    weighted = (views(before) * (micros(after["fetched_at"]) - micros(at))
                + views(after) * (micros(at) - micros(before["fetched_at"])))
    # Whole numbers throughout: half of the span is added before the division drops the rest.
    rounded = F.call_function("div", 2 * weighted + span, 2 * span)
    return F.when(span > 0, rounded).when(after.isNotNull(), before["views"])


def launch_views(videos: DataFrame, responses: DataFrame, days: tuple[int, ...] = LAUNCH_DAYS) -> DataFrame:
    """Each published video's views so many times 24 hours after its publication: one column
    `views_<n>d` for each of ``days``.

    Lookups before publication don't count, nor does publication itself as one. Videos without
    a lookup within the longest time have no row.
    """
    published = videos.where(F.col("video_id").isNotNull() & F.col("publish_time").isNotNull())
    day = F.explode(F.lit(list(days))).alias("day")
    instants = published.select("video_id", "publish_time", day).withColumn(
        "at", F.col("publish_time") + F.make_interval(hours=24 * F.col("day")))
    found = with_surrounding_lookups(instants, view_lookups(responses))
    found = found.where(F.col("before.fetched_at") >= F.col("publish_time"))
    views = {n: F.max(F.when(F.col("day") == n, views_between("at", "before", "after"))) for n in days}
    return (found.groupBy("video_id", "publish_time")
            .agg(*[v.alias(f"views_{n}d") for n, v in views.items()], F.max("day").alias("_latest"))
            .where(F.col("_latest") == max(days)).drop("_latest"))


def title_edits(records: DataFrame) -> DataFrame:
    """Each run in which a video's title differs from its previous run's: `video_id`,
    `changed_on`, `old_title`, `new_title`. A run's title is that of the record landed last."""
    run = ty.run_date_from_path("source_file").alias("changed_on")
    titles = (records.select("video_id", run, "landed_at", "title").dropna(subset=["video_id", "changed_on", "title"])
              .groupBy("video_id", "changed_on").agg(F.max(F.struct("landed_at", "title"))["title"].alias("new_title")))
    runs = Window.partitionBy("video_id").orderBy("changed_on")
    return (titles.withColumn("old_title", F.lag("new_title").over(runs))
            .where(F.col("old_title") != F.col("new_title"))
            .select("video_id", "changed_on", "old_title", "new_title"))


def title_edit_views(records: DataFrame, responses: DataFrame, days: int = EDIT_DAYS) -> DataFrame:
    """Each title change with the views gained in the ``days`` days before and after the UTC
    midnight of its run; NULL where an end isn't known."""
    edits = title_edits(records)
    side = F.explode(F.lit([-1, 0, 1])).alias("side")
    midnight = F.timestamp_seconds(F.unix_date("changed_on").cast("long") * 86400)
    instants = edits.select("*", side).withColumn(
        "at", midnight + F.make_interval(hours=24 * days * F.col("side")))
    found = with_surrounding_lookups(instants, view_lookups(responses))
    views = [F.max(F.when(F.col("side") == s, views_between("at", "before", "after"))) for s in (-1, 0, 1)]
    return found.groupBy(*edits.columns).agg(
        (views[1] - views[0]).alias("gained_before"), (views[2] - views[1]).alias("gained_after"))
