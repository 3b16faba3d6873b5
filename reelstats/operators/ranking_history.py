"""Top lists of past days, from the days during which each version of a video was current.

A version that was current for many days isn't repeated for each of them. Its span is cut into
blocks of 1, 2, 4, 8 ... days, at most two of each size; each block keeps its best versions, and
a day's list is the best of the few blocks that hold the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import coerce as ty
from reelstats.operators.dedup import VIDEO_SURVIVOR_ORDER
from reelstats.operators.ranking import top_per_group

#: Blocks of up to 2 ** 22 days, more than timestamps reach.
SIZES = range(23)


def current_versions(typed: DataFrame) -> DataFrame:
    """For each video, the record that a run at the end of each day would have kept: the typed
    columns with `from_day` and `to_day` (excluded; NULL while it's still current).

    ``typed`` needs `landed_at`. Records of one video and day are combined before they're
    shuffled, and windows see one row per video and day.
    """
    version = F.struct(*VIDEO_SURVIVOR_ORDER)
    daily = typed.groupBy("video_id", ty.utc_day("landed_at").alias("from_day")).agg(F.max(version).alias("_best"))
    days = Window.partitionBy("video_id").orderBy("from_day")
    upto = lambda last: days.rowsBetween(Window.unboundedPreceding, last)
    known = daily.withColumn("_known", F.max("_best").over(upto(-1)))
    better = known.where(F.col("_known").isNull() | (F.col("_best") > F.col("_known")))
    return better.withColumn("to_day", F.lead("from_day").over(days)).select(
        "video_id", "_best.*", "from_day", "to_day")


def _blocks(first: Column, end: Column) -> Column:
    """The blocks that make up the days from ``first`` to before ``end``: `size` and `block`."""
    found = []
    for size in SIZES:
        low, high = -F.shiftright(-first, size), F.shiftright(end, size)
        part = lambda odd, block: F.when((low < high) & (odd.bitwiseAND(1) == 1), _block(size, block))
        found += [part(low, low), part(high, high - 1)]
    return F.array_compact(F.array(*found))


def _block(size: int, block: Column) -> Column:
    return F.struct(F.lit(size).alias("size"), block.alias("block"))


def top_videos_by_day(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-liked videos as of the end of each UTC day on which records landed: `day`,
    `rank` and the typed columns. Days without records have no list."""
    landed = typed.select(ty.utc_day("landed_at").alias("day")).distinct()
    versions = current_versions(typed)
    # A version that is still current may end on any day after the last one.
    end = F.coalesce(F.unix_date("to_day"), F.lit((1 << SIZES[-1]) - 1))
    blocks = versions.select("video_id", "like_count", "from_day", F.inline(_blocks(F.unix_date("from_day"), end)))
    best = top_per_group(blocks, ["size", "block"], k).drop("rank")
    holding = F.array(*[_block(size, F.shiftright(F.unix_date("day"), size)) for size in SIZES])
    candidates = landed.select("day", F.inline(holding)).join(best, ["size", "block"])
    ranked = top_per_group(candidates, ["day"], k).select(
        "day", "rank", F.col("video_id").alias("_id"), F.col("from_day").alias("_from"))
    same = F.col("_id").eqNullSafe(F.col("video_id")) & (F.col("_from") == F.col("from_day"))
    return ranked.join(versions, same).select("day", "rank", "video_id", *VIDEO_SURVIVOR_ORDER)
