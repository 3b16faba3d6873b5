"""Text features of video descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# '#' followed by a maximal run of Unicode letters, digits or underscores, and not
# preceded by one of them.
HASHTAG_PATTERN = r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)"


def hashtags(description: F.Column) -> F.Column:
    """Distinct lower-cased hashtags of a description (empty for NULL or empty text)."""
    found = F.regexp_extract_all(F.coalesce(description, F.lit("")), F.lit(HASHTAG_PATTERN), 1)
    return F.array_distinct(F.transform(found, F.lower))


def hashtag_counts(processed: DataFrame) -> DataFrame:
    """Per hashtag, how many processed videos use it (each video once per tag)."""
    with_hash = processed.where(F.instr(F.col("description"), "#") > 0)
    tags = with_hash.select(F.explode(hashtags(F.col("description"))).alias("tag"))
    return tags.groupBy("tag").agg(F.count("*").alias("videos"))
