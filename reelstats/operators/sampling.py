"""Reproducible samples and frequent items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 53 bits of a 64-bit hash give a uniform double in [0, 1).
_UNIT = float(2 ** 53)


def hash_unit(seed: int, *cols: str) -> F.Column:
    """A uniform number in [0, 1) decided only by ``seed`` and the values of ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def sample_by_key(df: DataFrame, keys: Sequence[str], fraction: float = 0.01,
                  seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of
    (seed, keys): the same seed gives the same rows at any partitioning."""
    return df.where(hash_unit(seed, *keys) < fraction)


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts and shares.

    Counts come from a hash aggregate with map-side combining, so the hottest key
    costs one partial count per map task; the total is a scalar subquery.
    """
    total = df.select(F.count("*")).scalar()
    counts = df.groupBy(F.col(key).alias("video_id")).agg(F.count("*").alias("estimated_lookups"))
    return (counts.where(F.col("estimated_lookups") >= F.lit(min_share) * total)
            .select("video_id", "estimated_lookups",
                    (F.col("estimated_lookups") / total).alias("share")))
