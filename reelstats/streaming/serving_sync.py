"""The serving table and its totals, kept in step with raw records as they land.

For every video the job keeps its best record so far. A micro-batch gives, per day and video, the
old best and the new one. From these pairs follow the day's inserts, updates and deletes (a
video leaves when a better record breaks a rule of the serving table) and its totals, by taking
off the old counters and adding the new. Nothing is counted or loaded anew.

Records count from the UTC day on which they landed. One that is only taken in after a later day's
records counts from that later day. All outputs of a batch become current with one commit, and
a replayed batch writes the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions import coerce as ty
from reelstats.operators import cleaning, quality
from reelstats.operators.dedup import VIDEO_SURVIVOR_ORDER
from reelstats.schemas import COUNTER_FIELDS, LANDED_RECORD, PROCESSED, PROCESSED_FIELDS, RAW_FIELDS
from reelstats.sources import versions
from reelstats.sources.keyed import KeyedTable
from reelstats.streaming import common

#: A video's record, with its fields in the order by which the best one is chosen.
RECORD = T.StructType([PROCESSED[c] for c in VIDEO_SURVIVOR_ORDER])
BEST = KeyedTable("best", T.StructType([PROCESSED["video_id"], T.StructField("best", RECORD)]), "video_id")

REPLACED = T.StructType([T.StructField("day", T.DateType()), PROCESSED["video_id"],
                         T.StructField("old", RECORD), T.StructField("new", RECORD)])
#: What a day adds to the record count, to each counter's sum and to the number of its values.
GAINS = T.StructType([T.StructField("day", T.DateType()), T.StructField("records", T.LongType())]
                     + [T.StructField(f"{c}_{part}", T.LongType()) for c in COUNTER_FIELDS for part in ("sum", "values")])
REJECTED = T.StructType([*PROCESSED.fields, T.StructField("violations", T.StringType())])


def replaced_records(typed: DataFrame, best: DataFrame) -> DataFrame:
    """Per `day` and video of ``typed``, the best record before (`old`, NULL for a new video) and
    after (`new`), where they differ; `latest` marks each video's last one. The best of a video's
    rows in ``best`` counts as its record before the first day.

    Windows see one row per video and day besides those of ``best``."""
    daily = typed.groupBy("day", "video_id").agg(F.max(F.struct(*VIDEO_SURVIVOR_ORDER)).alias("new"))
    known = best.select("video_id", F.col("best").alias("new"), F.lit(True).alias("_known"))
    line = daily.withColumn("_known", F.lit(False)).unionByName(known, allowMissingColumns=True)
    days = Window.partitionBy("video_id").orderBy(F.desc("_known"), "day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    ever = days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (line.withColumns({"old": F.max("new").over(earlier), "latest": F.col("new") == F.max("new").over(ever)})
            .where(~F.col("_known") & (F.col("old").isNull() | (F.col("new") > F.col("old"))))
            .select(*REPLACED.names, "latest"))


def gains(replaced: DataFrame, days: DataFrame) -> DataFrame:
    """What each of ``days`` adds to the totals, also if that's nothing."""
    def gain(counter: str) -> list[Column]:
        old, new = F.col("old")[counter], F.col("new")[counter]
        added = F.coalesce(new.cast("long"), F.lit(0)) - F.coalesce(old.cast("long"), F.lit(0))
        return [F.sum(added).alias(f"{counter}_sum"),
                F.sum(new.isNotNull().cast("long") - old.isNotNull().cast("long")).alias(f"{counter}_values")]

    per_day = replaced.groupBy("day").agg(F.count_if(F.col("old").isNull()).alias("records"),
                                          *[g for c in COUNTER_FIELDS for g in gain(c)])
    return days.join(per_day, "day", "left").na.fill(0).select(*GAINS.names)


def take_in(batch: DataFrame, batch_id: int, output: str) -> None:
    """Bring all outputs up to date with one micro-batch of landed raw records."""
    spark = batch.sparkSession
    version = versions.Version(spark, output, batch_id)
    earlier = versions.every(spark, output, "gains", GAINS, before=batch_id)
    last_day = earlier.select(F.max("day")).scalar()
    # Noted as the records pass by, or all would be read again for their days.
    seen = Observation()
    records = batch.withColumn("day", F.greatest(ty.utc_day("landed_at"), last_day)).observe(
        seen, F.collect_set(F.struct("day")).alias("days"))

    typed = cleaning.type_raw_records(records.select("day", *RAW_FIELDS))
    replaced = version.write("replaced", replaced_records(typed, BEST.before(version, with_replaced=True)))
    # Spark drops the observation with the rest of the plan if there are no records.
    days = spark.createDataFrame([] if batch.isEmpty() else seen.get["days"], "day date")
    version.write("gains", gains(replaced, days), files=1)
    best = BEST.write(version, replaced.where("latest").select("video_id", F.col("new").alias("best")))
    _, rejected = quality.split_valid(_processed(best))
    version.write("rejected", rejected.select(*REJECTED.names))
    version.commit()


def _processed(best: DataFrame) -> DataFrame:
    return cleaning.with_engagement_rate(best.select("video_id", "best.*")).select(*PROCESSED_FIELDS)


def sync_serving(spark: SparkSession, landing: str, output: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Take in all raw records newly landed under ``landing`` (Parquet). The functions below read
    the results; ``versions.every`` reads the `rejected` records with the rules they break."""
    stream = common.file_stream(spark, landing, LANDED_RECORD, "parquet", max_files_per_trigger)
    common.run_available(stream, lambda batch, number: take_in(batch, number, output), checkpoint)


def serving_table(spark: SparkSession, output: str) -> DataFrame:
    """The serving table as it stands: the best record of every video, if it breaks no rule."""
    return quality.split_valid(_processed(BEST.current(spark, output)))[0]


def serving_changes(spark: SparkSession, output: str) -> DataFrame:
    """Each day's changes to the serving table: `day`, `video_id`, `change` ('insert', 'update' or
    'delete') and the new row, NULL for a delete. Applied in order, they give the table."""
    # A day that came in several batches has several pairs per video; the outermost count.
    pairs = (versions.every(spark, output, "replaced", REPLACED)
             .where(F.length("video_id") <= quality.MAX_ID_LENGTH)
             .groupBy("day", "video_id").agg(F.min_by("old", "new").alias("old"), F.max("new").alias("new")))
    served = lambda record: F.when(record["title"].isNotNull() & record["publish_time"].isNotNull(), record)
    rows = pairs.select("day", "video_id", served(F.col("old")).alias("old"), served(F.col("new")).alias("new"))
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update"))
    changed = rows.where(F.col("old").isNotNull() | F.col("new").isNotNull())
    return cleaning.with_engagement_rate(changed.select("day", "video_id", change.alias("change"), "new.*")).select(
        "day", "video_id", "change", *PROCESSED_FIELDS[1:])


def daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """Record count and totals at the end of each day on which records landed."""
    per_day = versions.every(spark, output, "gains", GAINS).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in GAINS.names[1:]])
    # One row per day of the calendar, so a single task can run through them.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    so_far = lambda name: F.sum(name).over(upto)
    totals = {"total_views": "view_count", "total_likes": "like_count", "total_comments": "comment_count"}
    return per_day.select("day", so_far("records").alias("record_count"), *[
        F.when(so_far(f"{c}_values") > 0, so_far(f"{c}_sum")).alias(total) for total, c in totals.items()])
