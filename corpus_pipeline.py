"""From raw documents to packed training sequences.

Every stage takes what the one before it kept, as a table with the columns of `documents`;
the last returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import jobs
from reelstats.llm.frames import batches_of, saved, unused_name
from reelstats.llm.line_quality import keep_good_documents
from reelstats.llm.near_duplicates import drop_near_duplicates
from reelstats.sources.tables import read_table


#: Whole texts that an Arrow function gets at once.
BATCH_ROWS = 1000


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let the jobs that a stage runs itself handle few texts at once, also when it's used alone."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with batches_of(spark, BATCH_ROWS):
            return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are probably toxic."""
    score = unused_name(docs, "toxicity")
    scored = jobs.toxicity_model(spark, docs, sf_dir).score(docs, name=score)
    return scored.where(F.col(score) < jobs.TOXIC_SCORE).select(*docs.columns)


@in_small_batches
def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are short, repetitive, or mostly lines found all over their source."""
    return keep_good_documents(docs)


@in_small_batches
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of equal length."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is written and reread."""
    docs = read_table(spark, sf_dir, "documents")
    with batches_of(spark, BATCH_ROWS):
        for name, stage in STAGES:
            docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
