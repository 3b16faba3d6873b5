"""Deterministic deduplication: one survivor per key, chosen by an ordering.

The survivor is found with ``max(struct(order..., payload...))`` grouped by the key.
Struct comparison goes field by field and treats NULL as the smallest value, so the
maximum is the row that comes first when every ordering field is sorted descending
with NULLs last; strings compare by code point. Being an aggregate, it combines
map-side before the shuffle: a key holding a third of all rows is reduced in every
map task and never gathered whole into one task, and the result does not depend on
input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.schemas import RAW_FIELDS

# A repeated upload of a file: its number stands before the extension.
RETRY_SUFFIX = r"-retry[0-9]+(\.json)\z"

# Survivor order of a video: most views, likes, comments, then latest publish time,
# then title and description (descending, NULLs last).
VIDEO_SURVIVOR_ORDER = ["view_count", "like_count", "comment_count",
                        "publish_time", "title", "description"]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the first by ``order`` descending with NULLs last.

    ``order`` items are column names or aliased expressions; ``payload`` columns ride
    along (by default every column not in keys or order). NULL keys form one group.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_names = [o if isinstance(o, str) else None for o in order]
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order_names]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(p).alias(f"_p{i}") for i, p in enumerate(payload)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_best._o{i}").alias(n) for i, n in enumerate(order_names) if n is not None]
    out += [F.col(f"_best._p{i}").alias(p) for i, p in enumerate(payload)]
    return best.select(*out)


def deduplicate_videos(df: DataFrame, keys: Sequence[str] = ("video_id",)) -> DataFrame:
    """One typed row per ``keys`` with the video survivor order; columns keep their order.

    ``df`` may lack the order's last fields: the fields before them are the same whichever
    row wins the rest, so jobs that need no text needn't read it.
    """
    order = [c for c in VIDEO_SURVIVOR_ORDER if c in df.columns]
    if order != VIDEO_SURVIVOR_ORDER[:len(order)]:
        raise ValueError(f"only the last fields of {VIDEO_SURVIVOR_ORDER} can be left out")
    return keep_first(df, list(keys), order).select(*df.columns)


def distinct_uploads(records: DataFrame) -> DataFrame:
    """Landed raw records once each. A file and its retried uploads count as one file, whose name is
    kept, as is the earliest landing time; the same record in files of other runs stays."""
    original = records.withColumn("source_file", F.regexp_replace("source_file", RETRY_SUFFIX, "$1"))
    return original.groupBy(*RAW_FIELDS, "channel_id", "source_file").agg(F.min("landed_at").alias("landed_at"))
