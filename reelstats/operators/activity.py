"""Collection activity: landing lag, presence across runs, freshness, sessions, chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import coerce as ty

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def ingestion_lag(records: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per landed file: run date, record count, first and last landing, lag and lateness.

    The lag is measured from midnight UTC of the run date, in hours.
    """
    per_file = records.groupBy("source_file").agg(
        F.count("*").alias("records"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    run_date = ty.run_date_from_path("source_file")
    lag = ((F.unix_micros("first_landed_at") - F.unix_date("run_date").cast("long") * MICROS_PER_DAY)
           / F.lit(float(MICROS_PER_HOUR)))
    return (per_file.withColumn("run_date", run_date)
            .withColumn("lag_hours", lag)
            .select("source_file", "run_date", "records", "first_landed_at", "last_landed_at",
                    "lag_hours", (F.col("lag_hours") > late_hours).alias("late")))


def video_presence(records: DataFrame) -> DataFrame:
    """Per video: records, distinct runs, first and last run, landing span, channels."""
    rows = records.where(F.col("video_id").isNotNull()).withColumn(
        "run_date", ty.run_date_from_path("source_file"))
    return rows.groupBy("video_id").agg(
        F.count("*").alias("records"), F.count_distinct("run_date").alias("runs"),
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("channel_id").alias("channels"))


def channel_freshness(channels: DataFrame, records: DataFrame, pages: DataFrame,
                      stale_after_days: int = 7) -> DataFrame:
    """Every catalog channel with its last landing and listing, and a stale flag.

    Stale means no landing at all, or a last landing more than ``stale_after_days``
    before the newest landing of any channel (a scalar subquery, not a cross join).
    """
    landed = records.groupBy("channel_id").agg(F.max("landed_at").alias("last_landed_at"))
    listed = pages.groupBy(F.col("request_channel_id").alias("channel_id")).agg(
        F.max("fetched_at").alias("last_listed_at"))
    newest = records.select(F.max("landed_at")).scalar()
    out = (channels.select("channel_id")
           .join(landed, "channel_id", "left").join(listed, "channel_id", "left"))
    cutoff = newest - F.make_interval(hours=F.lit(24 * stale_after_days))
    stale = F.col("last_landed_at").isNull() | (F.col("last_landed_at") < cutoff)
    return out.select("channel_id", "last_landed_at", "last_listed_at",
                      F.coalesce(stale, F.lit(True)).alias("stale"))


def collector_sessions(pages: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Listing requests grouped per channel into sessions split by gaps over
    ``gap_minutes``; one row per session with its pages, items and distinct videos.

    Session starts are found on distinct fetch times (so requests at one instant
    share a session) ordered within (channel, UTC day); the previous day's last
    request and the latest earlier session start cross day boundaries through
    per-day aggregates and windows over each channel's days. A channel with a third
    of all requests is thus spread over its days rather than sorted in one task.
    """
    channel = "request_channel_id"
    gap_limit = gap_minutes * 60_000_000
    times = pages.select(channel, "fetched_at").distinct().withColumn("_day", ty.utc_day("fetched_at"))
    in_day = Window.partitionBy(channel, "_day").orderBy("fetched_at")
    days = Window.partitionBy(channel).orderBy("_day")

    day_last = times.groupBy(channel, "_day").agg(F.max("fetched_at").alias("_last"))
    day_prev = day_last.select(channel, "_day", F.lag("_last").over(days).alias("_prev_day"))
    marked = (times.withColumn("_prev", F.lag("fetched_at").over(in_day))
              .join(day_prev, [channel, "_day"], "left"))
    prev = F.coalesce("_prev", "_prev_day")
    is_start = prev.isNull() | (F.unix_micros("fetched_at") - F.unix_micros(prev) > gap_limit)
    marked = marked.withColumn("_start", F.when(is_start, F.col("fetched_at")))

    running = in_day.rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("_same_day", F.last("_start", ignorenulls=True).over(running))
    day_start = marked.groupBy(channel, "_day").agg(F.max("_start").alias("_latest"))
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    earlier = day_start.select(channel, "_day",
                               F.last("_latest", ignorenulls=True).over(before).alias("_earlier"))
    session_of = (marked.join(earlier, [channel, "_day"], "left")
                  .select(channel, "fetched_at",
                          F.coalesce("_same_day", "_earlier").alias("session_start")))

    tagged = pages.join(session_of, [channel, "fetched_at"])
    keys = [channel, "session_start"]
    sessions = tagged.groupBy(*keys).agg(
        F.max("fetched_at").alias("session_end"), F.count("*").alias("pages"),
        F.sum(F.size("items")).cast("long").alias("items"))
    videos = (tagged.select(*keys, F.explode("items.id.videoId").alias("v"))
              .groupBy(*keys).agg(F.count_distinct("v").alias("videos")))
    return (sessions.join(videos, keys, "left")
            .select(channel, "session_start", "session_end", "pages", "items",
                    F.coalesce("videos", F.lit(0)).alias("videos")))


def _saved(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df``; caching it first lets the checkpoint write reuse
    the computed rows instead of computing them a second time."""
    cached = df.persist()
    saved = cached.checkpoint()
    cached.unpersist()
    return saved


def pagination_chains(pages: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Follow each first page's continuation tokens and report the chain.

    Every page has at most one successor: the page of the same channel whose
    ``page_token`` equals its ``next_page_token`` (the smallest response id among
    retries). All chains advance together, one join per step, so the number of
    steps is the longest chain's length; the successor table is computed once. A
    chain ends complete at an empty or missing token, broken when no page matches
    or when the successor was already visited.
    """
    slim = pages.select("response_id", "request_channel_id", "page_token", "next_page_token",
                        F.size("items").cast("long").alias("n_items"))
    by_token = (slim.where(F.col("page_token").isNotNull())
                .groupBy(F.col("request_channel_id").alias("_channel"),
                         F.col("page_token").alias("_token"))
                .agg(F.min("response_id").alias("succ_id")))
    succ = (slim.join(by_token, (F.col("request_channel_id") == F.col("_channel"))
                      & (F.col("next_page_token") == F.col("_token")), "left")
            .select(F.col("response_id").alias("cur_id"), "succ_id",
                    F.col("next_page_token").alias("next_token")))
    nodes = slim.select(F.col("response_id").alias("succ_id"),
                        F.col("n_items").alias("succ_items"))
    # Partitioned by the join key once and cached: every step's join reuses this
    # partitioning, so only the small set of open chains moves between steps.
    step_table = succ.join(nodes, "succ_id", "left").repartition("cur_id").persist()

    chains = slim.where(F.col("page_token").isNull()).select(
        F.col("response_id").alias("start_response_id"), "request_channel_id",
        F.col("response_id").alias("cur_id"), F.lit(1).alias("pages"),
        F.col("n_items").alias("items"), F.array("response_id").alias("visited"),
        F.lit(None).cast("boolean").alias("complete"))
    finished_parts = []
    step = 0
    while True:
        nxt = chains.join(step_table, "cur_id", "left")
        ended_ok = F.col("next_token").isNull() | (F.col("next_token") == "")
        no_match = F.col("succ_id").isNull()
        cycle = F.array_contains("visited", F.col("succ_id"))
        resolved = nxt.withColumn("complete", F.when(ended_ok, True)
                                  .when(no_match | cycle, False))
        finished_parts.append(resolved.where(F.col("complete").isNotNull()).select(
            "start_response_id", "request_channel_id", "pages", "items", "complete"))
        chains = resolved.where(F.col("complete").isNull()).select(
            "start_response_id", "request_channel_id", F.col("succ_id").alias("cur_id"),
            (F.col("pages") + 1).alias("pages"), (F.col("items") + F.col("succ_items")).alias("items"),
            F.array_append("visited", F.col("succ_id")).alias("visited"), "complete")
        step += 1
        if step % checkpoint_every == 0:
            # Save the open chains in the shared checkpoint folder: this cuts the
            # lineage, and the emptiness test then scans only the saved rows. No
            # action runs between checkpoints.
            chains = _saved(chains)
            if chains.isEmpty():
                break
    done = finished_parts[0]
    for part in finished_parts[1:]:
        done = done.unionByName(part)
    done = _saved(done)
    step_table.unpersist()
    return done.select("start_response_id", "request_channel_id",
                       F.col("pages").cast("int"), F.col("items").cast("long"), "complete")
