"""Raw records from listing pages and statistics lookups, joined as both arrive.

A listed video takes the first lookup of its id within a week of the listing. Pages and lookups may
arrive in any order and however late: both are kept in keyed tables, and each micro-batch looks
only at the videos in it. A record is written as soon as its lookup is there, and again if
an earlier lookup arrives after all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from reelstats.operators import instants, listing
from reelstats.schemas import COUNTER_FIELDS, LISTING_PAGE, RAW_FIELDS, STAT_RESPONSE
from reelstats.sources import raw_json, versions
from reelstats.sources.keyed import KeyedTable
from reelstats.streaming import common

#: How long after its listing a video's lookup may come.
WAIT_HOURS = 168

_TEXT_FIELDS = ["title", "description", "publish_time"]
_LISTING = T.StructType().add("channel_id", "string").add("listed_at", "timestamp")
_LOOKUP = T.StructType().add("fetched_at", "timestamp").add("response_id", "long")
for _field in _TEXT_FIELDS:
    _LISTING.add(_field, "string")
for _field in COUNTER_FIELDS:
    _LOOKUP.add(_field, "string")

LISTED = KeyedTable("listed", T.StructType().add("page", "long").add("item", "integer").add("video_id", "string")
                    .add("listing", _LISTING).add("lookup", _LOOKUP), "page", "item")
LOOKUPS = KeyedTable("lookups", T.StructType([T.StructField("video_id", T.StringType()), *_LOOKUP.fields]),
                     "video_id", "fetched_at", "response_id")


def arrivals(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Listed videos of the requested channels and the first items of lookups, in one stream."""
    items = listing.flatten_listing_items(pages, keep=("fetched_at", "request_channel_id"))
    own = listing.filter_channel_videos(items, F.col("request_channel_id")).where(F.col("video_id").isNotNull())
    listed = own.select(F.col("response_id").alias("page"), F.col("item_index").alias("item"), "video_id",
                        F.struct("channel_id", F.col("fetched_at").alias("listed_at"), *_TEXT_FIELDS).alias("listing"))
    stats = listing.extract_statistics(listing.non_empty(responses)).where(F.col("video_id").isNotNull())
    found = stats.select("video_id", F.struct(*_LOOKUP.names).alias("lookup"))
    return listed.unionByName(found, allowMissingColumns=True)


def first_lookups(listed: DataFrame, lookups: DataFrame) -> DataFrame:
    """``listed`` with `lookup` set to the earliest of itself and those in ``lookups`` that came in time;
    rows for which that changes nothing are left out, unless they have none."""
    others = [c for c in _LOOKUP.names if c != "fetched_at"]
    single = (lookups.groupBy("video_id", "fetched_at").agg(F.min(F.struct(*others)).alias("first"))
              .select("video_id", "fetched_at", "first.*"))
    found = instants.with_surrounding_lookups(listed.withColumn("at", F.col("listing.listed_at")), single)
    in_time = F.col("after.fetched_at") <= F.col("at") + F.make_interval(hours=F.lit(WAIT_HOURS))
    earliest = F.least("lookup", F.when(in_time, F.col("after")))
    return (found.withColumn("_earliest", earliest)
            .where(F.col("lookup").isNull() | (F.col("_earliest") < F.col("lookup")))
            .withColumn("lookup", F.col("_earliest")).select(*LISTED.schema.names))


def take_in(batch: DataFrame, batch_id: int, output: str) -> None:
    """Bring the records up to date with one micro-batch of :func:`arrivals`."""
    version = versions.Version(batch.sparkSession, output, batch_id)
    # Every use of a micro-batch reads and flattens all its files again, so its rows wait on disk.
    batch = batch.persist(StorageLevel.DISK_ONLY)
    try:
        listed = batch.where(F.col("listing").isNotNull()).select(*LISTED.schema.names)
        lookups = batch.where(F.col("lookup").isNotNull()).select("video_id", "lookup.*")
        same_videos = lambda rows, others: rows.join(others.select("video_id").distinct(), "video_id", "left_semi")
        # Old lookups matter to new listings, and old listings to new lookups.
        earlier = same_videos(LISTED.before(version), lookups).select(*LISTED.schema.names)
        known = lookups.unionByName(same_videos(LOOKUPS.before(version), listed))
        changed = LISTED.write(version, first_lookups(listed.unionByName(earlier), known))
        LOOKUPS.write(version, lookups.distinct())
    finally:
        batch.unpersist()
    matched = _records(changed).where(F.col("looked_up_at").isNotNull())
    raw_json.write_raw_json(matched.select(*RAW_FIELDS), common.version_path(f"{output}/raw", batch_id))
    version.commit()


def _records(listed: DataFrame) -> DataFrame:
    counters = [F.when(F.col("lookup").isNotNull(), F.coalesce(F.col("lookup")[c], F.lit("0"))).alias(c)
                for c in COUNTER_FIELDS]
    return listed.select("listing.channel_id", "listing.listed_at", F.col("lookup.fetched_at").alias("looked_up_at"),
                         "video_id", *[f"listing.{c}" for c in _TEXT_FIELDS], *counters)


def collect_records(spark: SparkSession, pages: str, responses: str, output: str, checkpoint: str) -> DataFrame:
    """Take in the listing pages and lookups newly landed (Parquet) and return all listed videos so
    far. Those without a lookup have NULL counters. Raw records land under ``output``/raw."""
    stream = arrivals(common.file_stream(spark, pages, LISTING_PAGE), common.file_stream(spark, responses, STAT_RESPONSE))
    common.run_available(stream, lambda batch, number: take_in(batch, number, output), checkpoint)
    return _records(LISTED.current(spark, output))


def missed_videos(spark: SparkSession, output: str) -> DataFrame:
    """Listed videos whose lookup never came: by the newest lookup, their time is over."""
    newest = LOOKUPS.current(spark, output).select(F.max("fetched_at")).scalar()
    over = F.col("listed_at") + F.make_interval(hours=F.lit(WAIT_HOURS)) < newest
    return _records(LISTED.current(spark, output)).where(F.col("looked_up_at").isNull() & over)
