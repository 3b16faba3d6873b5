"""Streaming jobs over statistics lookups as they land.

- ``hourly_lookups``: lookups, empty lookups and distinct videos per UTC hour of
  fetch time. Each batch writes its (hour, video) partial counts as a delta under
  ``pairs/batch=<id>/month=<month>``; the hours of the months it touched are
  recomputed from all deltas of those months (partition-pruned) and replace only
  those months of the output table. Late rows simply update their month.
- ``dedup_responses``: first-seen responses per (request_video_id, etag), the
  smallest response id winning, appended per batch.
- ``latest_counters``: a keyed table of each video's latest counters, merged per
  batch as a new version (untouched videos carried over, touched ones re-merged);
  late rows never overwrite newer values because the merge orders by fetch time,
  not arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.operators import history
from reelstats.schemas import STAT_RESPONSE
from reelstats.session import use_utc
from reelstats.streaming import common

PAIRS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("request_video_id", T.StringType()),
    T.StructField("lookups", T.LongType()), T.StructField("empty_lookups", T.LongType()),
    T.StructField("batch", T.LongType()), T.StructField("month", T.DateType())])

HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("lookups", T.LongType()),
    T.StructField("empty_lookups", T.LongType()), T.StructField("videos", T.LongType()),
    T.StructField("month", T.DateType())])

LATEST = T.StructType([
    T.StructField("video_id", T.StringType()), T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()), T.StructField("comment_count", T.LongType())])

DEDUPED = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("request_video_id", T.StringType()),
    T.StructField("etag", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    STAT_RESPONSE["items"], T.StructField("batch", T.LongType())])


def _hour(col: str = "fetched_at") -> F.Column:
    return F.date_trunc("hour", F.col(col))


def hourly_batch(batch: DataFrame, batch_id: int, output: str) -> None:
    spark = batch.sparkSession
    pairs = batch.groupBy(_hour().alias("window_start"), "request_video_id").agg(
        F.count("*").alias("lookups"), F.count_if(F.size("items") == 0).alias("empty_lookups"))
    pairs = pairs.withColumn("month", F.trunc(F.to_date("window_start"), "month"))
    (pairs.write.mode("overwrite").partitionBy("month")
     .parquet(f"{output}/pairs/batch={batch_id}"))
    # At most one row per calendar month the batch touches: a proven small side.
    months = pairs.select("month").distinct()
    deltas = spark.read.schema(PAIRS).parquet(f"{output}/pairs")
    touched = deltas.where(F.col("batch") <= batch_id).join(F.broadcast(months), "month",
                                                            "left_semi")
    per_pair = touched.groupBy("month", "window_start", "request_video_id").agg(
        F.sum("lookups").alias("lookups"), F.sum("empty_lookups").alias("empty_lookups"))
    hourly = per_pair.groupBy("month", "window_start").agg(
        F.sum("lookups").cast("long").alias("lookups"),
        F.sum("empty_lookups").cast("long").alias("empty_lookups"),
        F.count("*").alias("videos"))
    (hourly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(f"{output}/hourly"))
    common.record_commit(spark, output, batch_id)


def hourly_lookups(spark: SparkSession, landing: str, output: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly lookup counts over newly landed responses; return the table."""
    use_utc(spark)
    stream = common.file_stream(spark, landing, STAT_RESPONSE, "parquet", max_files_per_trigger)
    common.run_available(stream, lambda df, bid: hourly_batch(df, bid, output), checkpoint)
    if common.last_commit(spark, output) is None:
        return spark.createDataFrame([], HOURLY).drop("month")
    return spark.read.schema(HOURLY).parquet(f"{output}/hourly").drop("month")


def dedup_batch(batch: DataFrame, batch_id: int, output: str) -> None:
    spark = batch.sparkSession
    first = batch.groupBy("request_video_id", "etag").agg(
        F.min(F.struct("response_id", "fetched_at", "items")).alias("f"))
    first = first.select("f.response_id", "request_video_id", "etag", "f.fetched_at", "f.items")
    if batch_id > 0 and common.last_commit(spark, output) is not None:
        keys = ["request_video_id", "etag"]
        earlier = (spark.read.schema(DEDUPED).parquet(f"{output}/responses")
                   .where(F.col("batch") < batch_id).select(*keys))
        # Earlier output is only scanned: matching it against this batch's keys (the
        # small side) finds the already-seen pairs without shuffling the output.
        seen = earlier.join(first.select(*keys), keys, "left_semi")
        first = first.join(seen, keys, "left_anti")
    first.write.mode("overwrite").parquet(f"{output}/responses/batch={batch_id}")
    common.record_commit(spark, output, batch_id)


def dedup_responses(spark: SparkSession, landing: str, output: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append first-seen responses of newly landed files; return all kept responses."""
    stream = common.file_stream(spark, landing, STAT_RESPONSE, "parquet", max_files_per_trigger)
    common.run_available(stream, lambda df, bid: dedup_batch(df, bid, output), checkpoint)
    if common.last_commit(spark, output) is None:
        return spark.createDataFrame([], DEDUPED).drop("batch")
    return spark.read.schema(DEDUPED).parquet(f"{output}/responses").drop("batch")


def latest_batch(batch: DataFrame, batch_id: int, output: str) -> None:
    spark = batch.sparkSession
    fresh = history.latest_statistics(batch)
    untouched = None
    last = common.last_commit(spark, output, before=batch_id)
    if last is not None:
        previous = common.read_version(spark, f"{output}/table", last, LATEST)
        untouched, touched = common.split_by_keys(previous, fresh, "video_id")
        fresh = touched.unionByName(fresh)
    merged = fresh.groupBy("video_id").agg(F.max(F.struct(
        "fetched_at", "response_id", "view_count", "like_count", "comment_count")).alias("b"))
    merged = merged.select("video_id", "b.response_id", "b.fetched_at", "b.view_count",
                           "b.like_count", "b.comment_count")
    if untouched is not None:
        merged = untouched.unionByName(merged)
    common.write_version(merged, f"{output}/table", batch_id)
    common.record_commit(spark, output, batch_id)


def latest_counters(spark: SparkSession, landing: str, output: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert each video's latest counters from newly landed responses; return the table."""
    stream = common.file_stream(spark, landing, STAT_RESPONSE, "parquet", max_files_per_trigger)
    common.run_available(stream, lambda df, bid: latest_batch(df, bid, output), checkpoint)
    last = common.last_commit(spark, output)
    if last is None:
        return spark.createDataFrame([], LATEST)
    return common.read_version(spark, f"{output}/table", last, LATEST)
