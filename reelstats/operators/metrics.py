"""Engagement metrics over processed videos: totals, per-channel figures, distributions.

All of these are hash aggregates with partial (map-side) aggregation, so a hot
channel or video is reduced inside every map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.coerce import strict_integer, utc_day


def count_records(df: DataFrame, key: str = "video_id") -> DataFrame:
    """``record_count``: rows left after deduplicating by ``key`` (NULL keys count once).

    Equal to the distinct non-NULL keys plus one if any key is NULL, computed
    without materialising the deduplicated rows.
    """
    return df.agg(
        (F.count_distinct(key)
         + F.coalesce(F.max(F.col(key).isNull().cast("long")), F.lit(0))).alias("record_count"))


def engagement_totals(df: DataFrame) -> DataFrame:
    """64-bit sums of views, likes and comments; NULLs skipped, NULL when none."""
    return df.agg(F.sum(F.col("view_count").cast("long")).alias("total_views"),
                  F.sum(F.col("like_count").cast("long")).alias("total_likes"),
                  F.sum(F.col("comment_count").cast("long")).alias("total_comments"))


def processed_summary(df: DataFrame) -> DataFrame:
    """Record count, totals, NULL rates and rows breaking a NOT NULL rule, in one pass."""
    return df.agg(
        F.count("*").alias("record_count"),
        F.sum(F.col("view_count").cast("long")).alias("total_views"),
        F.sum(F.col("like_count").cast("long")).alias("total_likes"),
        F.sum(F.col("comment_count").cast("long")).alias("total_comments"),
        F.count_if(F.col("engagement_rate").isNull()).alias("null_rates"),
        F.count_if(F.col("title").isNull() | F.col("publish_time").isNull()).alias("invalid_rows"))


def channel_engagement_totals(survivors: DataFrame) -> DataFrame:
    """Per channel: videos, 64-bit totals, mean non-NULL rate and NULL-rate count."""
    return survivors.groupBy("channel_id").agg(
        F.count("*").alias("videos"),
        F.sum(F.col("view_count").cast("long")).alias("total_views"),
        F.sum(F.col("like_count").cast("long")).alias("total_likes"),
        F.sum(F.col("comment_count").cast("long")).alias("total_comments"),
        F.avg("engagement_rate").alias("mean_rate"),
        F.count_if(F.col("engagement_rate").isNull()).alias("null_rates"))


def channel_leaderboard(survivors: DataFrame, channels: DataFrame) -> DataFrame:
    """Channels ranked by total processed views, with catalog title and country.

    The rank is a single ordered window over one row per channel: the input is
    already aggregated to the channel catalog's size, not to the data's.
    """
    totals = survivors.groupBy("channel_id").agg(
        F.count("*").alias("videos"),
        F.sum(F.col("view_count").cast("long")).alias("total_views"))
    catalog = channels.select("channel_id", "channel_title", "country")
    joined = totals.join(catalog, "channel_id", "left")
    w = Window.orderBy(F.desc_nulls_last("total_views"), F.asc_nulls_last("channel_id"))
    return joined.select(F.row_number().over(w).cast("int").alias("rank"), "channel_id",
                         "channel_title", "country", "videos", "total_views")


def channel_reach(survivors: DataFrame, channels: DataFrame) -> DataFrame:
    """Per channel with processed videos: subscribers from the catalog (NULL when hidden
    or not digits), videos, total views and views per subscriber (NULL without a
    positive subscriber count)."""
    totals = survivors.groupBy("channel_id").agg(
        F.count("*").alias("videos"),
        F.sum(F.col("view_count").cast("long")).alias("total_views"))
    catalog = channels.select("channel_id",
                              strict_integer("subscriber_count", "bigint").alias("subscribers"))
    joined = totals.join(catalog, "channel_id", "left")
    per_sub = F.when(F.col("subscribers") > 0,
                     F.col("total_views").cast("double") / F.col("subscribers"))
    return joined.select("channel_id", "subscribers", "videos", "total_views",
                         per_sub.alias("views_per_subscriber"))


def engagement_histogram(processed: DataFrame) -> DataFrame:
    """Rates binned by hundredths: floor(rate * 100), rates of 1 or more in bin 100,
    NULL rates in a NULL bin."""
    rate = F.col("engagement_rate")
    bin_ = (F.when(rate.isNull(), F.lit(None))
            .when(rate >= 1, F.lit(100))
            .otherwise(F.floor(rate * 100))).cast("int")
    return processed.groupBy(bin_.alias("bin")).agg(F.count("*").alias("videos"))


def publish_cadence_monthly(survivors: DataFrame) -> DataFrame:
    """Per channel and UTC calendar month of publish time, the number of videos."""
    kept = survivors.where(F.col("video_id").isNotNull() & F.col("publish_time").isNotNull())
    month = F.trunc(utc_day("publish_time"), "month").alias("month")
    return kept.groupBy("channel_id", month).agg(F.count("*").alias("videos"))


def engagement_anomalies(survivors: DataFrame, threshold: float = 3.0,
                         min_rates: int = 10) -> DataFrame:
    """Videos whose rate lies more than ``threshold`` population standard deviations
    from their channel's mean rate.

    Channel statistics are an aggregate joined back by channel, not a window, so a
    hot channel is never gathered into one task.
    """
    rated = survivors.where(F.col("engagement_rate").isNotNull())
    stats = rated.groupBy("channel_id").agg(
        F.count("*").alias("_n"), F.avg("engagement_rate").alias("_mean"),
        F.stddev_pop("engagement_rate").alias("_std"))
    stats = stats.where((F.col("_n") >= min_rates) & (F.col("_std") > 0))
    z = (F.col("engagement_rate") - F.col("_mean")) / F.col("_std")
    return (rated.join(stats, "channel_id")
            .select("channel_id", "video_id", "engagement_rate", z.alias("z"))
            .where(F.abs(F.col("z")) > threshold))


def approx_rate_percentiles(survivors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per channel: count of non-NULL rates and approximate p50 and p90.

    ``percentile_approx`` keeps a mergeable quantile summary per channel; with
    accuracy 10000 the rank error is at most 1/10000 of the channel's rates.
    """
    rated = survivors.where(F.col("engagement_rate").isNotNull())
    pct = F.percentile_approx("engagement_rate", [0.5, 0.9], accuracy)
    return (rated.groupBy("channel_id")
            .agg(F.count("*").alias("rates"), pct.alias("_p"))
            .select("channel_id", "rates", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p90")))


def approx_distinct_videos(records: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per channel: exact record count and a HyperLogLog estimate of distinct ids.

    The sketch is fixed-size per channel and merges across map tasks, so repeated
    rows and files do not change it and no id set is ever materialised.
    """
    return records.groupBy("channel_id").agg(
        F.count("*").alias("records"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("video_id", log_buckets)), F.lit(0))
        .cast("double").alias("distinct_videos"))
