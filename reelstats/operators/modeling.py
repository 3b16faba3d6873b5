"""Learned views of the data: per-video view forecasts and engagement profiles.

The forecast fits an ordinary least-squares line of views over time for every video
at once, from moments that one hash aggregate computes with map-side combining.
Engagement profiles are k-means clusters (Spark ML) of log-scaled counters and
video age.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.history import typed_lookups

SECONDS_PER_DAY = 86400.0


def view_forecast(responses: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Per video: a least-squares line of views over fetch time, and the views it
    forecasts ``horizon_days`` after the last fetch.

    The fit uses ``covar_pop`` and ``var_pop``, which Spark computes with stable
    central-moment updates that merge across map tasks. A video with one fetch, or
    all fetches at one instant, gets a zero slope. The forecast never goes below the
    last observed count, since views are cumulative.
    """
    stats = typed_lookups(responses, strict_views=True)
    rows = stats.select("video_id", "fetched_at",
                        (F.unix_micros("fetched_at") / F.lit(1e6 * SECONDS_PER_DAY)).alias("x"),
                        F.col("view_count").cast("double").alias("y"))
    fit = rows.groupBy("video_id").agg(
        F.count("*").alias("fetches"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
        F.max(F.struct("fetched_at", "y")).alias("last"), F.max("x").alias("x_last"))
    slope = F.when(F.col("vx") > 1e-12, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope_per_day", slope)
    at_horizon = (F.col("my") + F.col("slope_per_day")
                  * (F.col("x_last") + F.lit(float(horizon_days)) - F.col("mx")))
    last_views = F.col("last.y")
    forecast = F.greatest(at_horizon, last_views)
    return fit.select(
        "video_id", "fetches", F.col("last.fetched_at").alias("last_fetched_at"),
        last_views.cast("long").alias("last_views"), "slope_per_day",
        F.round(forecast).cast("long").alias("forecast_views"))


def engagement_clusters(processed: DataFrame, k: int = 4, seed: int = 7,
                        as_of: F.Column | None = None) -> DataFrame:
    """Assign each processed video with views to one of ``k`` engagement profiles.

    Features: log1p of views, likes and comments, and age in days at ``as_of``
    (default: the newest publish time), standardised. Rows missing a feature get
    no cluster. Returns video id, cluster and the raw features.
    """
    if as_of is None:
        as_of = processed.select(F.max("publish_time")).scalar()
    age = (F.unix_seconds(as_of) - F.unix_seconds("publish_time")) / F.lit(SECONDS_PER_DAY)
    feats = processed.where(
        F.col("video_id").isNotNull() & F.col("view_count").isNotNull()
        & (F.col("view_count") >= 0) & (F.col("like_count") >= 0)
        & (F.col("comment_count") >= 0) & F.col("publish_time").isNotNull()
    ).select("video_id", "view_count", "like_count", "comment_count",
             F.greatest(age, F.lit(0.0)).alias("age_days"))
    feats = feats.withColumns({
        "f_views": F.log1p("view_count"), "f_likes": F.log1p("like_count"),
        "f_comments": F.log1p("comment_count"), "f_age": F.log1p("age_days")})
    assembled = VectorAssembler(inputCols=["f_views", "f_likes", "f_comments", "f_age"],
                                outputCol="raw_features").transform(feats)
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True,
                            withStd=True).fit(assembled)
    scaled = scaler.transform(assembled).persist()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    scaled.unpersist()
    out = model.transform(scaler.transform(assembled))
    return out.select("video_id", F.col("cluster").cast("int"), "view_count", "like_count",
                      "comment_count", "age_days")
