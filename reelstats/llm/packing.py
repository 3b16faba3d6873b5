"""Packing of tokenised documents into sequences of a fixed length, with best fit.

Every sequence that still has room is a gap. In each round all waiting items and all gaps
are range-sorted by size, largest first, and swept in parallel: an item takes the smallest
gap met so far, which is the tightest one that holds it, and a gap takes one item. What a
partition can't match itself is matched across partitions by rank: only each partition's
counts of open items and gaps reach the driver, which pairs up runs of ranks. The gaps then
shrink, new sequences open for what can't fit the room left, and the next round begins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.frames import saved, small_table, unused_name
from reelstats.llm.tokenizing import few_rows, text_encoder

#: Short pieces are first joined to bundles of up to this share of a sequence, which
#: bounds the number of rounds.
BUNDLE_SHARE = 1 / 16
#: Share of all gaps' room that a round may count on before it opens new sequences.
USABLE_ROOM = 0.98
#: A round that places a smaller share of its items opens sequences for all others.
LEAST_PLACED = 0.02
ROWS_PER_TASK = 250_000
_GAP, _ITEM = 0, 1
_SWEPT = "kind int, id long, size int, partner long, room int, part int, rank long"


def bundles(lengths: list[int], limit: int) -> tuple[list[int], list[int]]:
    """Join neighbours of at most ``limit`` in sum; longer ones stay alone.

    Returns each entry's bundle number and its offset there.
    """
    numbers, offsets, last, current, filled = [], [], -1, -1, limit
    for length in lengths:
        if length > limit:
            last += 1
            numbers.append(last)
            offsets.append(0)
            continue
        if current < 0 or filled + length > limit:
            last += 1
            current, filled = last, 0
        numbers.append(current)
        offsets.append(filled)
        filled += length
    return numbers, offsets


def sweep(kinds: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Match items to gaps in one descending run, where equal gaps stand before items.

    Returns, for each row, the position of its partner (-1 if none), and its rank among the
    run's unmatched rows of its kind.
    """
    partner = np.full(len(kinds), -1, np.int64)
    rank = np.full(len(kinds), -1, np.int64)
    open_gaps, unmatched = [], 0
    for i, kind in enumerate(kinds.tolist()):
        if kind == _GAP:
            open_gaps.append(i)
        elif open_gaps:
            gap = open_gaps.pop()
            partner[i], partner[gap] = gap, i
        else:
            rank[i] = unmatched
            unmatched += 1
    rank[open_gaps] = np.arange(len(open_gaps))
    return partner, rank


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches)
    if not len(rows):
        return
    kinds, ids, sizes, part = (rows[c].to_numpy() for c in ("kind", "id", "size", "part"))
    partner, rank = sweep(kinds, ids, sizes)
    # A matched pair is one row, that of its item.
    kept = (partner < 0) | (kinds == _ITEM)
    has = partner[kept] >= 0
    yield from pa.table({
        "kind": kinds[kept], "id": ids[kept], "size": sizes[kept],
        "partner": pa.array(np.where(has, ids[partner[kept]], 0), mask=~has),
        "room": pa.array(np.where(has, sizes[partner[kept]], 0).astype(np.int32), mask=~has),
        "part": part[kept], "rank": rank[kept]}).to_batches()


def across(counts: dict[int, tuple[int, int]]) -> tuple[list[tuple[int, int, int, int, int]], dict[int, int]]:
    """Match what partitions left open, given each one's (gaps, items), largest sizes first.

    Returns runs (item partition, first rank, count, gap partition, the first one's gap
    rank; gap ranks then fall), and the gaps that each partition keeps.
    """
    stack: list[list[int]] = []
    runs = []
    for part in sorted(counts):
        gaps, items = counts[part]
        first = 0
        while items and stack:
            top = stack[-1]
            taken = min(items, top[1])
            runs.append((part, first, taken, top[0], top[1] - 1))
            top[1] -= taken
            first, items = first + taken, items - taken
            if not top[1]:
                stack.pop()
        if gaps:
            stack.append([part, gaps])
    return runs, dict(stack)


def place(items: DataFrame, capacity: int) -> DataFrame:
    """Give every item (unique `id` long, `size` int from 1 to ``capacity``) its place:
    `id`, `sequence_id`, `offset`."""
    spark = items.sparkSession
    over_half = F.col("size") > capacity // 2
    # Items over half a sequence can't share one, so each opens its own, named by its id.
    placed = [items.where(over_half).select("id", F.col("id").alias("sequence_id"),
                                            F.lit(0).alias("offset"))]
    gaps = items.where(over_half & (F.col("size") < capacity)).select(
        "id", (capacity - F.col("size")).cast("int").alias("size"))
    waiting = items.where(~over_half).select("id", "size")
    total = waiting.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    room = gaps.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    new_id = -1
    share = 1.0
    while total[0]:
        lacking = total[1] - (USABLE_ROOM * room[1] if share >= LEAST_PLACED else 0)
        opened = max(0, math.ceil(lacking / capacity))
        new = spark.range(opened).select((new_id - F.col("id")).alias("id"),
                                         F.lit(capacity).alias("size"))
        new_id -= opened
        rows = total[0] + room[0] + opened
        both = (waiting.withColumn("kind", F.lit(_ITEM))
                .unionByName(gaps.unionByName(new).withColumn("kind", F.lit(_GAP))))
        order = [F.desc("size"), F.asc("kind"), F.asc("id")]
        swept = saved(both.repartitionByRange(1 + rows // ROWS_PER_TASK, *order)
                      .sortWithinPartitions(*order)
                      .select("kind", "id", "size", F.spark_partition_id().alias("part"))
                      .mapInArrow(_swept, _SWEPT), "packing-round")
        unmatched = F.col("partner").isNull()
        # One row per partition.
        left = swept.where(unmatched).groupBy("part").agg(
            F.count_if(F.col("kind") == _GAP), F.count_if(F.col("kind") == _ITEM)).collect()
        runs, kept = across({r[0]: (r[1], r[2]) for r in left})
        matched = {}
        for part, first, count, *_ in runs:
            matched[part] = max(matched.get(part, 0), first + count)
        pairs = swept.where(~unmatched).select("id", "size", "partner", "room")
        if runs:
            run = small_table(spark, runs, "part int, first long, n long, gap_part int, top long")
            crossing = (swept.where(unmatched & (F.col("kind") == _ITEM)).join(run, "part")
                        .where("rank >= first and rank < first + n")
                        .select("id", "size", "gap_part", (F.col("top") - F.col("rank") + F.col("first"))
                                .alias("gap_rank")))
            gap = swept.where(unmatched & (F.col("kind") == _GAP)).select(
                F.col("part").alias("gap_part"), F.col("rank").alias("gap_rank"),
                F.col("id").alias("partner"), F.col("size").alias("room"))
            pairs = pairs.unionByName(crossing.join(gap, ["gap_part", "gap_rank"]).drop("gap_part", "gap_rank"))
        placed.append(pairs.select("id", F.col("partner").alias("sequence_id"),
                                   (capacity - F.col("room")).cast("int").alias("offset")))
        bounds = small_table(spark, [(r[0], kept.get(r[0], 0), matched.get(r[0], 0)) for r in left],
                              "part int, gaps_kept long, items_matched long")
        rest = swept.where(unmatched).join(bounds, "part")
        waiting = rest.where((F.col("kind") == _ITEM) & (F.col("rank") >= F.col("items_matched"))
                             ).select("id", "size")
        gaps = (rest.where((F.col("kind") == _GAP) & (F.col("rank") < F.col("gaps_kept")))
                .select("id", "size")
                .unionByName(pairs.where("room > size").select(
                    F.col("partner").alias("id"), (F.col("room") - F.col("size")).alias("size"))))
        before = total
        total = waiting.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        # What was placed has left the gaps; some may be full, so their number is a bound.
        room = room[0] + opened, room[1] + opened * capacity - (before[1] - total[1])
        share = (before[0] - total[0]) / before[0]
    out = placed[0]
    for more in placed[1:]:
        out = out.unionByName(more)
    return out


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with an int column `length`, 1 to ``capacity``.

    Each sequence is filled without gaps from offset 0 and holds at most ``capacity``.
    Repeated rows are packed once each. An empty table stays empty. If a new column's name is
    taken, an underscore is added to it.
    """
    bundle, bundle_offset, sequence_id, offset = (
        unused_name(pieces, n) for n in ("bundle", "bundle_offset", "sequence_id", "offset"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    limit = max(1, int(capacity * BUNDLE_SHARE))

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = 0
        for batch in batches:
            numbers, offsets = bundles(batch.column("length").to_pylist(), limit)
            number = np.array(numbers, np.int64) + first
            first += len(set(numbers))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(number), pa.array(offsets, pa.int32())],
                [*batch.schema.names, bundle, bundle_offset])

    # Partition numbers make bundles unique; the saved copy fixes them.
    pieces = saved(pieces.mapInArrow(bundled, f"{fields}, `{bundle}` long, `{bundle_offset}` int")
                   .withColumn(bundle, F.shiftleft(F.spark_partition_id().cast("long"), 36)
                               + F.col(bundle)), "packing-pieces")
    items = pieces.groupBy(F.col(bundle).alias("id")).agg(
        F.sum("length").cast("int").alias("size"))
    names = [c for c in pieces.columns if c not in (bundle, bundle_offset)]
    return (pieces.join(place(items, capacity).toDF(bundle, sequence_id, offset), bundle)
            .withColumn(offset, F.col(offset) + F.col(bundle_offset)).select(*names, sequence_id, offset))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, close it with ``end_id`` and cut what is longer than ``capacity``.

    Returns `doc_id`, `piece` (from 0), `start` (the document's ids before it), `length`
    and `ids` (little-endian unsigned 32-bit integers). NULL and empty texts give one piece
    with just the end id; rows that share a document id are cut separately.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in few_rows(batches):
            row, start, ids = [], [], []
            for i, found in enumerate(encoder.encode_all(batch.column(1).to_pylist())):
                every = np.frombuffer(found + end, encoder.dtype).astype("<u4")
                for at in range(0, len(every), capacity):
                    row.append(i)
                    start.append(at)
                    ids.append(every[at:at + capacity].tobytes())
            starts = np.array(start, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())),
                 pa.array((starts // capacity).astype(np.int32)), pa.array(starts),
                 pa.array([len(x) // 4 for x in ids], pa.int32()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length int, ids binary"))
