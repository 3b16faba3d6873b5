"""Streaming ingestion of landed raw files: records out, malformed files quarantined.

Each micro-batch holds files (path, landing time, text) not seen before. Their
records go to ``records/batch=<id>`` and malformed files, with the reason, to
``quarantine/batch=<id>``; a replayed batch rewrites the same folders, so a file
is processed once however often the stream restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats.schemas import LANDED_FILE, RAW_RECORD
from reelstats.sources import landed
from reelstats.streaming import common

RECORDS = T.StructType([T.StructField("file_path", T.StringType())] + RAW_RECORD.fields)


def landed_batch(batch: DataFrame, batch_id: int, output: str) -> None:
    read = landed.read_landed_files(batch)
    read.records.write.mode("overwrite").parquet(f"{output}/records/batch={batch_id}")
    read.quarantine.write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")
    common.record_commit(batch.sparkSession, output, batch_id)


def stream_landed_files(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest newly landed file rows under ``landing``; return all records so far."""
    stream = common.file_stream(spark, landing, LANDED_FILE, "parquet", max_files_per_trigger)
    common.run_available(stream, lambda df, bid: landed_batch(df, bid, output), checkpoint)
    if common.last_commit(spark, output) is None:
        return spark.createDataFrame([], RECORDS)
    return spark.read.schema(RECORDS).parquet(f"{output}/records").select(*RECORDS.fieldNames())
