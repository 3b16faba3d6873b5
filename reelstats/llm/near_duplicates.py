"""Near-duplicate documents by a multi-index Hamming join of min-hash signatures.

A document is the set of its word shingles. Its signature has `CHUNKS` chunks of
`CHUNK_VALUES` min-hashes, each cut to 16 bits, and two documents' distance is the number
of values that differ. By the pigeonhole principle, signatures at most
``2 * CHUNKS - 1`` apart have a chunk with no more than one differing value. Every chunk is
therefore indexed once for each value that may be wrong, with that value left out, and all
such pairs share an index key. At a similarity of 0.8 a pair is farther apart, with every
chunk differing twice, in fewer than 1 of 10,000 cases.

Documents that share a key are compared on their full sets, in blocks of bounded size,
and each comparison reports just the links that connect its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm import textbatch as tb
from reelstats.llm.components import connected_components
from reelstats.llm.frames import saved, unused_name

CHUNKS, CHUNK_VALUES = 7, 5
#: Documents and bytes of shingles in one block of a comparison.
BLOCK_DOCUMENTS, BLOCK_BYTES = 4096, 32 << 20
COLUMNS = 2048

_VALUES = CHUNKS * CHUNK_VALUES
_random = np.random.default_rng(7)
_FACTORS = _random.integers(1 << 31, 1 << 32, _VALUES, dtype=np.uint32) | np.uint32(1)
_SEEDS = _random.integers(0, 1 << 32, _VALUES, dtype=np.uint32)


def shingle_sets(texts: tb.Texts, size: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a shorter text is one shingle."""
    texts = tb.lower_ascii(texts)
    words = tb.words(texts)
    hashes = tb.span_hashes(texts.data, words.start, words.end)
    shingles, first = tb.windows(hashes, words.row, size)
    ends = np.cumsum(tb.per_row(texts, words.row[first]))
    words_end = np.cumsum(tb.per_row(texts, words.row))
    sets, at, word = [], 0, 0
    for end, word_end in zip(ends.tolist(), words_end.tolist()):
        if end > at:
            sets.append(np.unique(shingles[at:end]))
        elif word_end > word:
            whole = xxhash.xxh3_64_intdigest(hashes[word:word_end].tobytes(), seed=size)
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
        at, word = end, word_end
    return sets


def index_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, the keys under which its signature is found."""
    every = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets[:-1]]))).astype(np.int64)
    values = np.empty((len(sets), _VALUES), np.uint64)
    for k in range(_VALUES):
        lowest = np.minimum.reduceat((every ^ _SEEDS[k]) * _FACTORS[k], starts)
        values[:, k] = tb.mix(lowest.astype(np.uint64)) & np.uint64(0xFFFF)
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK_VALUES):
            key = np.full(len(sets), chunk * CHUNK_VALUES + left_out, np.uint64)
            for k in range(CHUNK_VALUES):
                if k != left_out:
                    key = tb.combine(key, values[:, chunk * CHUNK_VALUES + k])
            keys.append(key)
    return np.stack(keys, axis=1)


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def sketches(docs: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    """`doc_id`, `node` (digest of the shingle set, NULL if empty), `n_shingles`, `keys`."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in tb.slices(batch.column(1)):
                sets = shingle_sets(texts, size)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = [None] * len(sets)
                if full:
                    for i, row in zip(full, index_keys([sets[i] for i in full]).view(np.int64)):
                        keys[i] = row
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, texts.rows),
                     pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "node", "n_shingles", "keys"])
                first += texts.rows

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(sketch, "doc_id long, node binary, n_shingles long, keys array<long>"))


def _sets_of(docs: DataFrame, size: int, doc_id: str, text: str, nodes: DataFrame) -> DataFrame:
    """`node` and `shingles` (packed hashes) of the given nodes, one row each.

    ``nodes`` has each node's `smallest` document id, so only those documents' texts are
    read into sets; texts that share the id of another one are told apart by their node.
    """
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tb.slices(batch.column(0)):
                found = [(_digest(s), s.tobytes()) for s in shingle_sets(texts, size) if len(s)]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.binary()) for x in zip(*found)], ["node", "shingles"])

    wanted = nodes.select("smallest").distinct()
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).join(
        wanted, F.col("doc_id").eqNullSafe(F.col("smallest")), "left_semi")
    return texts.select("text").mapInArrow(select, "node binary, shingles binary").dropDuplicates(["node"])


def common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all ``left`` with all ``right`` sets."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.float32)
    at = [[np.searchsorted(shared, s[np.isin(s, shared, assume_unique=True)]) for s in side]
          for side in (left, right)]
    for first in range(0, len(shared), COLUMNS):
        part = []
        for side in at:
            marks = np.zeros((len(side), COLUMNS), np.float32)
            for i, columns in enumerate(side):
                a, b = np.searchsorted(columns, (first, first + COLUMNS))
                marks[i, columns[a:b] - first] = 1
            part.append(marks)
        out += part[0] @ part[1].T
    return out


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs have a similarity (intersection by union) of at least ``percent``."""
    shared = common(left, right).astype(np.int64)
    union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - shared
    return 100 * shared >= percent * union


def spanning_links(links: np.ndarray) -> list[tuple[int, int]]:
    """Few (left, right) pairs that connect the same rows and columns as all ``links`` do."""
    kept, fresh = [], np.ones(links.shape[0], bool)
    free = np.ones(links.shape[1], bool)
    for start in np.flatnonzero(links.any(axis=1)).tolist():
        queue = [start] if fresh[start] else []
        fresh[start] = False
        while queue:
            row = queue.pop()
            for column in np.flatnonzero(links[row] & free).tolist():
                free[column] = False
                kept.append((row, column))
                more = np.flatnonzero(links[:, column] & fresh).tolist()
                fresh[more] = False
                kept += [(other, column) for other in more]
                queue += more
    return kept


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                              doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by similar texts.

    Two documents are linked if their sets of ``shingle_words``-word shingles (A-Z
    lower-cased) have at least ``percent`` % of their union in common. Returns a row for each
    row of ``docs``: `doc_id`, `n_shingles`, and `component_id`, the smallest document id
    of its group. NULL texts and texts without words are linked with nothing. Rows without
    an id take part; a group without any id has a NULL `component_id`.
    """
    return _grouped(docs, shingle_words, percent, doc_id, text).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of near copies, that of the smallest id, with all columns.

    Rows without words, or with a NULL text, all stay.
    """
    node, first_id, first_node = (unused_name(docs, n) for n in ("node", "first_id", "first_node"))
    grouped = saved(_grouped(docs, shingle_words, percent, doc_id, text).where("node is not null"), "groups")
    # One text of each group, and the id that it has there.
    first = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first")).select(
        F.col("first.doc_id").alias(first_id), F.col("first.node").alias(first_node))

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([_digest(s) if len(s) else None for part in tb.slices(texts)
                         for s in shingle_sets(part, shingle_words)], pa.binary())

    marked = docs.withColumn(node, digest(F.col(text)))
    kept = marked.where(F.col(node).isNotNull()).join(
        first, F.col(node).eqNullSafe(F.col(first_node))
        & F.col(doc_id).cast("long").eqNullSafe(F.col(first_id)), "left_semi")
    if not grouped.groupBy("doc_id", "node").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([doc_id, node])
    return kept.unionByName(marked.where(F.col(node).isNull())).select(*docs.columns)


def _grouped(docs: DataFrame, shingle_words: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """`doc_id`, `node`, `n_shingles`, `component` (a node of the group) and `component_id`."""
    sketch = saved(sketches(docs, shingle_words, doc_id, text), "sketches")
    nodes = saved(sketch.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("smallest"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("keys").alias("keys")), "nodes")
    entries = nodes.select("node", "n_shingles", F.explode("keys").alias("key"))
    # Keys with the same documents behind them need one comparison.
    lists = saved(
        entries.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"),
                                   F.bit_xor(F.xxhash64("node")).alias("mark"),
                                   F.bit_xor(F.xxhash64("node", F.lit(1))).alias("mark2"))
        .where("n > 1").groupBy("n", "mark", "mark2")
        .agg(F.min("key").alias("key"), F.any_value("shingles").alias("shingles"))
        .select("key", F.greatest(F.ceil(F.col("n") / BLOCK_DOCUMENTS),
                                  F.ceil(F.col("shingles") * 8 / BLOCK_BYTES)).cast("int").alias("blocks")),
        "lists")
    members = saved(entries.join(lists, "key").select(
        "key", "node", "blocks", F.pmod(F.xxhash64("node", "key"), F.col("blocks")).cast("int").alias("block")),
        "members")
    sets = _sets_of(docs, shingle_words, doc_id, text,
                    nodes.join(members.select("node").distinct(), "node", "left_semi"))
    tasks = members.select("key", "node", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
                           .alias("other")).select(
        "key", "node", "block", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))

    def compare(group: pa.Table) -> pa.Table:
        names = group["node"].to_pylist()
        shingles = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
        in_low = (group["block"].to_numpy() == group["low"][0].as_py())
        low = np.flatnonzero(in_low)
        high = low if group["low"][0] == group["high"][0] else np.flatnonzero(~in_low)
        pairs = []
        if len(low) and len(high):
            links = linked([shingles[i] for i in low], [shingles[i] for i in high], percent)
            pairs = [(names[low[i]], names[high[j]]) for i, j in spanning_links(links)]
        pairs = [p for p in pairs if p[0] != p[1]]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.binary()),
                         "b": pa.array([p[1] for p in pairs], pa.binary())})

    edges = (tasks.join(sets, "node").groupBy("key", "low", "high")
             .applyInArrow(compare, "a binary, b binary"))
    labels = connected_components(edges).join(nodes.select("node", "smallest"), "node")
    smallest = labels.groupBy("component").agg(F.min("smallest").alias("component_id"))
    linked_nodes = labels.join(smallest, "component").select("node", "component", "component_id")
    groups = nodes.select("node", "smallest").join(linked_nodes, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"),
        F.when(F.col("component").isNull(), F.col("smallest")).otherwise(F.col("component_id"))
        .alias("component_id"))
    return sketch.join(groups, "node", "left").select(
        "doc_id", "node", "n_shingles", "component",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
