"""Declared schemas of every layer, so no reader infers types.

Raw layers keep every field as a string: the video API sends counters as strings,
and a collector may write the number 0 where a counter is missing. Typing happens
once, in ``reelstats.functions.coerce``.
"""

from pyspark.sql import types as T

S = T.StringType()

# The seven raw fields of a collected video record, in collector order.
RAW_FIELDS = ["video_id", "title", "description", "publish_time",
              "view_count", "like_count", "comment_count"]

COUNTER_FIELDS = ["view_count", "like_count", "comment_count"]

RAW_RECORD = T.StructType([T.StructField(name, S) for name in RAW_FIELDS])

# One listing (search) response: up to 50 items and a continuation token.
LISTING_ITEM = T.StructType([
    T.StructField("id", T.StructType([
        T.StructField("kind", S), T.StructField("videoId", S), T.StructField("playlistId", S)])),
    T.StructField("snippet", T.StructType([
        T.StructField("publishedAt", S), T.StructField("channelId", S),
        T.StructField("title", S), T.StructField("description", S),
        T.StructField("channelTitle", S), T.StructField("liveBroadcastContent", S)])),
])

LISTING_PAGE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("request_channel_id", S),
    T.StructField("page_token", S),
    T.StructField("next_page_token", S),
    T.StructField("total_results", T.IntegerType()),
    T.StructField("items", T.ArrayType(LISTING_ITEM)),
])

STATISTICS = T.StructType([
    T.StructField("viewCount", S), T.StructField("likeCount", S),
    T.StructField("favoriteCount", S), T.StructField("commentCount", S)])

STAT_ITEM = T.StructType([T.StructField("id", S), T.StructField("statistics", STATISTICS)])

# One statistics lookup response; normally one item, empty for deleted videos.
STAT_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("request_video_id", S),
    T.StructField("etag", S),
    T.StructField("items", T.ArrayType(STAT_ITEM)),
])

# Raw records as landed per channel and run, with their landing metadata.
LANDED_RECORD = T.StructType(RAW_RECORD.fields + [
    T.StructField("channel_id", S), T.StructField("source_file", S),
    T.StructField("landed_at", T.TimestampType())])

# Processed and serving tables share this shape.
PROCESSED = T.StructType([
    T.StructField("video_id", S), T.StructField("title", S), T.StructField("description", S),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("view_count", T.IntegerType()), T.StructField("like_count", T.IntegerType()),
    T.StructField("comment_count", T.IntegerType()),
    T.StructField("engagement_rate", T.DoubleType())])

PROCESSED_FIELDS = [f.name for f in PROCESSED.fields]

# Whole landed raw files.
LANDED_FILE = T.StructType([
    T.StructField("file_path", S), T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", S)])
