"""Whole landed raw files (path, landing time, text) parsed into raw records.

A file is either one JSON array of objects (its first non-blank character is '[')
or JSON Lines (each line blank or one object). Parsing and validation are built-in
JSON expressions evaluated per file inside the tasks that hold it; a file is read
whole or not at all:

- array layout: the text must be exactly one JSON array, and every element an object;
- line layout: every non-blank line must be exactly one JSON object.

Spark's JSON functions stop after the first value of a text and allow single quotes, so
`is_one_value` checks both before anything is parsed.

Fields are read by name as strings: string values are kept exactly, a number keeps
its decimal text, a missing key or JSON null gives NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.schemas import RAW_FIELDS, RAW_RECORD

ARRAY_START = r"^\s*\["


def is_one_value(text: F.Column) -> F.Column:
    """Whether ``text`` is one JSON value and nothing else but white space.

    As an element it must leave an array of one, and as a field an object intact. What
    is left without escapes and double-quoted strings must not hold a single quote.
    """
    unquoted = F.regexp_replace(F.regexp_replace(text, r"(?s)\\.", ""), r'"[^"]*"', "")
    return F.coalesce((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
                      & F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
                      & ~(text.contains("'") & unquoted.contains("'")), F.lit(False))


def is_object(text: F.Column) -> F.Column:
    return F.json_object_keys(text).isNotNull() & is_one_value(text)


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``elements`` (array of JSON texts, one per object) and ``reason``
    (NULL for a readable file)."""
    content = F.col("content")
    is_array = content.rlike(ARRAY_START)
    array_elements = F.from_json(content, "array<string>")
    array_ok = (F.json_array_length(content).isNotNull() & is_one_value(content)
                & F.forall(array_elements, lambda e: F.json_object_keys(e).isNotNull()))
    lines = F.filter(F.split(content, r"\r?\n"), lambda l: ~l.rlike(r"^\s*$"))
    lines_ok = F.forall(lines, is_object)
    reason = (F.when(content.isNull(), F.lit("missing content"))
              .when(is_array & ~F.coalesce(array_ok, F.lit(False)), F.lit("invalid JSON array"))
              .when(~is_array & ~F.coalesce(lines_ok, F.lit(False)),
                    F.lit("invalid JSON line")))
    elements = F.when(is_array, array_elements).otherwise(lines)
    return files.withColumn("reason", reason).withColumn("elements", elements)


def parse_objects(texts: DataFrame, schema: StructType, *kept: str) -> DataFrame:
    """One row per JSON object in the column `content`, which holds lines or whole files.

    Malformed text, such as a line with a second value after the first, fails the query. The
    columns ``kept`` follow the object's fields.
    """
    read = classify_files(texts)
    objects = F.when(F.col("reason").isNull(), F.col("elements")).otherwise(
        F.raise_error(F.concat(F.lit("malformed raw records: "), F.col("reason"))))
    return (read.select(F.explode(objects).alias("object"), *kept)
            .select(F.from_json("object", schema, {"mode": "FAILFAST"}).alias("record"), *kept)
            .select("record.*", *kept))


@dataclass
class LandedRead:
    records: DataFrame
    quarantine: DataFrame


def read_landed_files(files: DataFrame) -> LandedRead:
    """Records of every readable file (with ``file_path``) and the quarantined files
    (``file_path``, ``landed_at``, ``reason``)."""
    classified = classify_files(files)
    good = classified.where(F.col("reason").isNull())
    objects = good.select("file_path", F.explode("elements").alias("_json"))
    parsed = objects.select("file_path", F.from_json("_json", RAW_RECORD).alias("r"))
    records = parsed.select("file_path", *[F.col(f"r.{c}").alias(c) for c in RAW_FIELDS])
    quarantine = classified.where(F.col("reason").isNotNull()).select(
        "file_path", "landed_at", "reason")
    return LandedRead(records, quarantine)
