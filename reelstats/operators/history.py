"""Counter history from statistics lookups: latest values, versions, daily growth,
fastest growers, and the as-of join of records to statistics.

Latest-value and per-day questions are aggregates of ``max(struct(time, tiebreak,
values))``, combined map-side, so a video looked up a third of the time is never
gathered into one task. Questions about consecutive order (versions, as-of lookup)
order rows within (video, UTC day) and carry values across days through per-day
aggregates; windows over a video's days see at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import coerce as ty
from reelstats.operators.listing import extract_statistics, non_empty

COUNTERS = ["view_count", "like_count", "comment_count"]


def typed_lookups(responses: DataFrame, strict_views: bool = False) -> DataFrame:
    """First-item id and 64-bit counters of every non-empty response.

    With ``strict_views`` only responses whose viewCount is plain decimal digits
    are kept.
    """
    stats = extract_statistics(non_empty(responses))
    if strict_views:
        stats = stats.where(F.col("view_count").rlike(r"^[0-9]+$"))
    return stats.withColumns({c: ty.strict_integer(c, "bigint") for c in COUNTERS})


def latest_statistics(responses: DataFrame) -> DataFrame:
    """Per video, the counters of the latest fetch (ties to the larger response id)."""
    stats = typed_lookups(responses)
    best = stats.groupBy("video_id").agg(
        F.max(F.struct("fetched_at", "response_id", *COUNTERS)).alias("b"))
    return best.select("video_id", "b.response_id", "b.fetched_at", *[f"b.{c}" for c in COUNTERS])


def stale_videos(processed: DataFrame, responses: DataFrame, days: int = 30) -> DataFrame:
    """Processed videos never looked up, or whose latest lookup is more than ``days``
    days older than the newest lookup of all; with the latest fetch time and its age
    in days (NULL when never looked up).

    Both sides hold one row per video, so the join has no skewed key; the newest
    lookup is a scalar subquery.
    """
    newest = responses.select(F.max("fetched_at")).scalar()
    latest = (typed_lookups(responses).groupBy("video_id")
              .agg(F.max("fetched_at").alias("last_fetched_at")))
    videos = processed.where(F.col("video_id").isNotNull()).select("video_id")
    joined = videos.join(latest, "video_id", "left")
    age = (F.unix_micros(newest) - F.unix_micros("last_fetched_at")) / F.lit(float(ty.MICROS_PER_DAY))
    return (joined.withColumn("days_behind", age)
            .where(F.col("last_fetched_at").isNull() | (F.col("days_behind") > days))
            .select("video_id", "last_fetched_at", "days_behind"))


def lookup_retry_rate(responses: DataFrame) -> DataFrame:
    """Per UTC day of fetch time: lookups, retries (a response repeating the request
    and etag of one that landed earlier, by response id) and the retry share.

    The first landing of each (request, etag) pair is an aggregate joined back on the
    pair, so a pair retried many times is never gathered into one task.
    """
    pairs = ["request_video_id", "etag"]
    first = responses.groupBy(*pairs).agg(F.min("response_id").alias("_first"))
    marked = responses.select(*pairs, "response_id", "fetched_at").join(first, pairs)
    per_day = marked.groupBy(ty.utc_day("fetched_at").alias("day")).agg(
        F.count("*").alias("lookups"),
        F.count_if(F.col("response_id") > F.col("_first")).alias("retries"))
    return per_day.withColumn("retry_share", F.col("retries") / F.col("lookups"))


def counter_history(responses: DataFrame) -> DataFrame:
    """Validity intervals of each video's (views, likes, comments) versions.

    Consecutive lookups with equal counters (NULL equal to NULL) form one version;
    a version that comes back after another is a new row.

    Order-dependent steps run per (video, UTC day) instead of per video, so a video
    looked up a third of the time is spread over its days. The previous day's last
    counters and the next day's first version start are carried across day
    boundaries through per-day aggregates and a window over each video's days,
    whose size is bounded by the number of days, not by the lookups.
    """
    stats = typed_lookups(responses).select(
        "video_id", "fetched_at", "response_id",
        F.col("view_count").alias("views"), F.col("like_count").alias("likes"),
        F.col("comment_count").alias("comments"))
    stats = stats.withColumns({"_day": ty.utc_day("fetched_at"),
                               "_cur": F.struct("views", "likes", "comments")})
    in_day = Window.partitionBy("video_id", "_day").orderBy("fetched_at", "response_id")
    days = Window.partitionBy("video_id").orderBy("_day")

    day_last = stats.groupBy("video_id", "_day").agg(
        F.max(F.struct("fetched_at", "response_id", "_cur")).alias("_last"))
    day_prev = day_last.select("video_id", "_day",
                               F.lag(F.col("_last._cur")).over(days).alias("_prev_day"))
    rows = (stats.withColumn("_prev_in", F.lag("_cur").over(in_day))
            .withColumn("_first", F.row_number().over(in_day) == 1)
            .join(day_prev, ["video_id", "_day"], "left"))
    prev = F.when(F.col("_first"), F.col("_prev_day")).otherwise(F.col("_prev_in"))
    starts = rows.where(prev.isNull() | ~prev.eqNullSafe(F.col("_cur"))).select(
        "video_id", "_day", "fetched_at", "response_id", "views", "likes", "comments")

    starts = starts.withColumn("_next_in", F.lead("fetched_at").over(in_day))
    day_first = starts.groupBy("video_id", "_day").agg(
        F.min(F.struct("fetched_at", "response_id")).alias("_f"))
    next_day = day_first.select("video_id", "_day",
                                F.lead(F.col("_f.fetched_at")).over(days).alias("_next_day"))
    valid_to = F.coalesce("_next_in", "_next_day")
    return (starts.join(next_day, ["video_id", "_day"], "left")
            .select("video_id", F.col("fetched_at").alias("valid_from"), valid_to.alias("valid_to"),
                    "views", "likes", "comments", valid_to.isNull().alias("is_current")))


def view_growth_daily(responses: DataFrame) -> DataFrame:
    """Per video and UTC day, the day's last view count and the change since the
    previous day with data."""
    stats = typed_lookups(responses, strict_views=True)
    daily = stats.groupBy("video_id", ty.utc_day("fetched_at").alias("day")).agg(
        F.max(F.struct("fetched_at", "response_id", "view_count")).alias("b"))
    daily = daily.select("video_id", "day", F.col("b.view_count").alias("views"))
    w = Window.partitionBy("video_id").orderBy("day")
    return daily.withColumn("gained", F.col("views") - F.lag("views").over(w))


def channel_views_daily(responses: DataFrame, records: DataFrame) -> DataFrame:
    """Per channel and UTC day with a lookup of one of its videos: the channel's total
    views as of that day (each video at its latest known count), the day's gain and the
    number of videos seen so far.

    Each (video, day) contributes its gain over the video's previous day with data (its
    full count on its first day); a channel's running sum of gains is then its total.
    Videos belong to the channels they are recorded under. The only window runs over a
    channel's days, never over its lookups.
    """
    daily = view_growth_daily(responses)
    owners = (records.where(F.col("video_id").isNotNull())
              .select("video_id", "channel_id").distinct())
    per_day = daily.join(owners, "video_id").groupBy("channel_id", "day").agg(
        F.sum(F.coalesce("gained", "views")).alias("gained"),
        F.count_if(F.col("gained").isNull()).alias("_new_videos"))
    upto = (Window.partitionBy("channel_id").orderBy("day")
            .rowsBetween(Window.unboundedPreceding, 0))
    return per_day.select("channel_id", "day",
                          F.sum("_new_videos").over(upto).alias("videos"),
                          F.sum("gained").over(upto).alias("total_views"), "gained")


def fastest_growing_videos(responses: DataFrame, days: int = 30, k: int = 20) -> DataFrame:
    """The ``k`` videos with the largest view gain within the last ``days`` days of
    fetches (at least two fetches each)."""
    stats = typed_lookups(responses, strict_views=True)
    newest = responses.select(F.max("fetched_at")).scalar()
    recent = stats.where(F.col("fetched_at") >= newest - F.make_interval(hours=F.lit(24 * days)))
    gains = recent.groupBy("video_id").agg(
        (F.max("view_count") - F.min("view_count")).alias("gain"),
        F.count("*").alias("fetches")).where(F.col("fetches") >= 2)
    top = gains.orderBy(F.desc("gain"), F.asc("video_id")).limit(k)
    w = Window.orderBy(F.desc("gain"), F.asc("video_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "video_id", "gain",
                      "fetches")


def stats_asof_records(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Every record (non-NULL id) with the latest lookup fetched at or before it landed.

    Within each (video, UTC day), records and lookups form one time line and a
    running ``last(..., ignorenulls)`` carries the newest lookup forward to each
    record; lookups sort before records at equal times and by response id among
    themselves, so ties go to the larger response id and a lookup at the landing
    instant counts. A record with no lookup earlier that day takes the last lookup
    of the latest earlier day, found with per-day aggregates and a window over the
    video's days. No step orders a whole video's rows in one task.
    """
    stat_type = "struct<response_id:bigint,fetched_at:timestamp,views:bigint>"
    left = records.where(F.col("video_id").isNotNull()).select(
        "video_id", "source_file", "landed_at", "view_count",
        F.col("landed_at").alias("_t"), F.lit(1).alias("_side"),
        F.lit(None).cast("long").alias("_rid"), F.lit(None).cast(stat_type).alias("_stat"))
    stats = typed_lookups(responses).where(F.col("video_id").isNotNull())
    right = stats.select(
        "video_id", F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("string").alias("view_count"),
        F.col("fetched_at").alias("_t"), F.lit(0).alias("_side"), F.col("response_id").alias("_rid"),
        F.struct("response_id", "fetched_at", F.col("view_count").alias("views")).alias("_stat"))
    timeline = left.unionByName(right).withColumn("_day", ty.utc_day("_t"))

    in_day = (Window.partitionBy("video_id", "_day").orderBy("_t", "_side", "_rid")
              .rowsBetween(Window.unboundedPreceding, 0))
    carried = timeline.withColumn("_same_day", F.last("_stat", ignorenulls=True).over(in_day))

    latest = F.max(F.when(F.col("_side") == 0, F.struct("_t", "_rid", "_stat")))
    per_day = (timeline.groupBy("video_id", "_day").agg(latest.alias("_m"))
               .select("video_id", "_day", F.col("_m._stat").alias("_day_last")))
    before = (Window.partitionBy("video_id").orderBy("_day")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = per_day.select("video_id", "_day",
                             F.last("_day_last", ignorenulls=True).over(before).alias("_earlier"))
    matched = (carried.where(F.col("_side") == 1)
               .join(earlier, ["video_id", "_day"], "left")
               .withColumn("_last", F.coalesce("_same_day", "_earlier")))
    return matched.select(
        "video_id", "source_file", "landed_at", "view_count",
        F.col("_last.response_id").alias("stat_response_id"),
        F.col("_last.fetched_at").alias("stat_fetched_at"),
        F.col("_last.views").alias("stat_view_count"))
