"""Token ids of a corpus in compact files.

Ids are replaced by their rank in the corpus (0 for the most frequent) and each rank is
written in one to four whole bytes. The byte lengths stand apart, four to a control byte,
so a reader turns control bytes into lengths with one table lookup and places all data
bytes at once.

A store is a folder with two Parquet datasets. ``tokens`` has one row per document, in
ascending order of document id through its ``shard`` numbers: `doc_id`, `shard`,
`shard_start` (ids of the shard's earlier documents), `n_tokens`, `control`, `data`.
``ranks`` lists the token id of each rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.frames import saved, small_table
from reelstats.llm.tokenizing import few_rows, text_encoder

#: Byte lengths of the four values that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
_BYTE = np.arange(4, dtype=np.uint8)
_TOKENS = ("doc_id long, shard int, shard_start long, n_tokens long, control binary, data binary")


def _places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each row's values begin, where its length codes begin, and each value's code.

    The codes of a row fill whole control bytes.
    """
    starts, codes = (np.concatenate(([0], np.cumsum(n))) for n in (counts, -(-counts // 4) * 4))
    return starts, codes, np.arange(starts[-1]) + np.repeat(codes[:-1] - starts[:-1], counts)


def pack_rows(ranks: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of each row, which has so many of the ``ranks`` (below 2**32)."""
    ranks = ranks.astype("<u4")
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    starts, code_starts, places = _places(counts)
    codes = np.zeros(code_starts[-1], np.uint8)
    codes[places] = more
    control = (codes.reshape(-1, 4) << (2 * _BYTE)).sum(axis=1, dtype=np.uint8).tobytes()
    data = ranks.view(np.uint8).reshape(-1, 4)[_BYTE <= more[:, None]].tobytes()
    ends = np.concatenate(([0], np.cumsum(more + np.int64(1))))[starts]
    return _cut(control, code_starts // 4), _cut(data, ends)


def unpack_rows(control: bytes, data: bytes, counts: np.ndarray) -> np.ndarray:
    """The ranks of all rows that `pack_rows` wrote, from their joined bytes."""
    places = _places(counts)[2]
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[places]
    out = np.zeros((len(places), 4), np.uint8)
    out[_BYTE < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")


def _cut(packed: bytes, ends: np.ndarray) -> list[bytes]:
    return [packed[start:end] for start, end in pairwise(ends.tolist())]


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of some ranks (unsigned, below 2**32)."""
    control, data = pack_rows(ranks, np.array([len(ranks)]))
    return control[0], data[0]


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that `pack_ranks` wrote."""
    return unpack_rows(control, data, np.array([count]))


def encoded(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id",
            text: str = "text") -> DataFrame:
    """`doc_id`, and `ids` as packed little-endian ids closed by ``end_id``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in few_rows(batches):
            ids = [found + end for found in encoder.encode_all(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())],
                                             ["doc_id", "ids"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(encode, "doc_id long, ids binary"))


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write its ids to a new store at ``path``.

    ``tokenizer`` is a tokenizer's JSON; ``end_id`` closes each document. NULL and empty
    texts have just that id. Documents without an id come first; rows that share an id
    follow one another in the order they were read.
    """
    encoder = text_encoder(tokenizer)
    dtype, size = encoder.dtype, max(encoder.size, end_id + 1)
    ids = saved(encoded(docs, tokenizer, end_id, doc_id, text)
                .withColumn("position", F.monotonically_increasing_id()), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype)
            counts += np.bincount(ids, minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    # One row for each id of the vocabulary at most.
    counts = (ids.select("ids").mapInArrow(count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toArrow())
    order = np.lexsort((counts["id"].to_numpy(), -counts["n"].to_numpy()))
    by_rank = counts["id"].to_numpy()[order]
    rank_of = np.zeros(size, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in few_rows(batches):
            rows = batch.column("ids").to_pylist()
            lengths = np.array([len(row) // dtype.itemsize for row in rows], np.int64)
            ends = start + np.cumsum(lengths)
            control, data = pack_rows(rank_of[np.frombuffer(b"".join(rows), dtype)], lengths)
            start = int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("shard"), pa.array(ends - lengths),
                 pa.array(lengths), pa.array(control, pa.binary()),
                 pa.array(data, pa.binary())],
                ["doc_id", "shard", "shard_start", "n_tokens", "control", "data"])

    (ids.repartitionByRange("doc_id", "position").sortWithinPartitions("doc_id", "position")
     .select("doc_id", F.spark_partition_id().alias("shard"), "ids")
     .mapInArrow(pack, _TOKENS).write.option("compression", "zstd").parquet(f"{path}/tokens"))
    spark = docs.sparkSession
    (spark.createDataFrame(pa.table({"rank": np.arange(len(by_rank)), "id": by_rank}),
                           "rank long, id long")
     .write.parquet(f"{path}/ranks"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back: `doc_id`, `start` (ids of all documents before it), `n_tokens`,
    and `ids`, the document's ids as little-endian unsigned 32-bit integers."""
    ranks = spark.read.parquet(f"{path}/ranks").toArrow()
    by_rank = np.zeros(len(ranks), "<u4")
    by_rank[ranks["rank"].to_numpy()] = ranks["id"].to_numpy()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            counts = batch.column("n_tokens").to_numpy()
            control, data = (b"".join(batch.column(c).to_pylist()) for c in ("control", "data"))
            ids = _cut(by_rank[unpack_rows(control, data, counts)].tobytes(),
                       4 * np.concatenate(([0], np.cumsum(counts))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"),
                 pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    tokens = spark.read.schema(_TOKENS).parquet(f"{path}/tokens")
    # One row per file of the store: where each shard begins.
    sizes = sorted(tokens.groupBy("shard").agg(F.sum("n_tokens")).collect())
    starts = accumulate((n for _, n in sizes), initial=0)
    shards = small_table(spark, [(shard, start) for (shard, _), start in zip(sizes, starts)],
                         "shard int, before long")
    placed = tokens.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "control", "data")
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
