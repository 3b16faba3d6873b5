"""Readers for the landed tables of a folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.schemas import (LANDED_FILE, LANDED_RECORD, LISTING_PAGE, PROCESSED,
                               STAT_RESPONSE)

TABLES = ["channels", "search_pages", "stat_responses", "video_records", "landed_files",
          "video_snapshot"]

# Declared schemas of the landed tables: reads never infer types, nested fields are
# matched by name, and a column that changed type fails the read instead of drifting.
DECLARED = {
    "search_pages": LISTING_PAGE,
    "stat_responses": STAT_RESPONSE,
    "video_records": LANDED_RECORD,
    "landed_files": LANDED_FILE,
    "video_snapshot": PROCESSED,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` under its declared schema (when it has
    one); naming ``columns`` prunes the scan."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    df = reader.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def scan_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more Parquet datasets back with all their columns."""
    return spark.read.parquet(*paths)
