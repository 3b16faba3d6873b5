"""Landed API responses as JSON files, read under declared nested schemas.

Listing pages and statistics lookups are landed one response per line. Declaring
the schema avoids an inference pass over the files and keeps every counter a
string; only the fields named in the schema are materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelstats.schemas import LISTING_PAGE, STAT_RESPONSE
from reelstats.sources.landed import parse_objects


def _read_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A malformed line, or one with a second response after the first, fails the read."""
    return parse_objects(spark.read.text(path).withColumnRenamed("value", "content"), schema)


def scan_listing_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every landed listing page (response id, fetch time, tokens, items)."""
    return _read_lines(spark, path, LISTING_PAGE)


def scan_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Every landed statistics lookup; empty item lists stay empty."""
    return _read_lines(spark, path, STAT_RESPONSE)


def write_responses(df: DataFrame, path: str) -> None:
    """Land responses as JSON Lines, replacing the folder."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
