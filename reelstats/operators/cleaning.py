"""Raw-record cleaning: defaults, counter typing, time parsing, engagement rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import coerce as ty
from reelstats.schemas import COUNTER_FIELDS, RAW_FIELDS


def raw_columns(df: DataFrame) -> DataFrame:
    """The seven raw fields, all strings, in collector order."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_FIELDS])


def default_missing_counts(df: DataFrame) -> DataFrame:
    """Replace NULL counters with '0', as the collector did for absent statistics.

    Empty strings and junk are kept, so they still type to NULL later. Idempotent.
    """
    return df.withColumns({c: ty.default_zero(c) for c in COUNTER_FIELDS})


def cast_counts(df: DataFrame, count_type: str = "int") -> DataFrame:
    """Type the three counters as ``count_type`` (int or bigint) with strict rules."""
    return df.withColumns({c: ty.strict_integer(c, count_type) for c in COUNTER_FIELDS})


def parse_publish_time(df: DataFrame, source: str = "publish_time",
                       target: str = "publish_time") -> DataFrame:
    """Parse ``source`` strictly as YYYY-MM-DDTHH:MM:SSZ (UTC) into ``target``."""
    return df.withColumn(target, ty.strict_utc_timestamp(source))


def type_raw_records(df: DataFrame, count_type: str = "int") -> DataFrame:
    """Counters to integers and publish_time, if present, to a timestamp, in one projection."""
    typed = {c: ty.strict_integer(c, count_type) for c in COUNTER_FIELDS}
    if "publish_time" in df.columns:
        typed["publish_time"] = ty.strict_utc_timestamp("publish_time")
    return df.withColumns(typed)


def with_engagement_rate(df: DataFrame) -> DataFrame:
    """Add ``engagement_rate`` = (likes + comments) / views, NULL for zero views."""
    return df.withColumn("engagement_rate",
                         ty.engagement_rate("like_count", "comment_count", "view_count"))
