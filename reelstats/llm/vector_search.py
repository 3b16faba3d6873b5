"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised by its own centroids. A pair of
centroids is a cell. A query ranks the centroids of each half by inner product and walks
through the pairs from the largest sum on, with a heap, until the cells hold enough
vectors. Those are ranked by their exact inner product.

Neighbouring cells are stored in blocks of bounded size. A query goes to the blocks that
hold a cell it visits, with the smallest sum on its way, which tells its cells from others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.frames import saved

#: Centroids are fitted on so many vectors at most, chosen by a hash of their ids.
TRAINING_VECTORS = 20_000
ROUNDS = 12
MOST_CENTROIDS = 96
#: A query looks at cells that together hold this share of all vectors, and at least so many.
#: Even where vectors spread evenly in all directions, this finds over 0.9 of the nearest;
#: clustered vectors need far less.
CANDIDATE_SHARE, LEAST_CANDIDATES = 0.45, 2_000
#: Vectors and queries that one task compares at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 2_048


def fit_centroids(vectors: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Plain k-means; empty clusters keep their place."""
    random = np.random.default_rng(seed)
    centroids = vectors[random.choice(len(vectors), min(count, len(vectors)), replace=False)].copy()
    for _ in range(ROUNDS):
        nearest = assign(vectors, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def assign(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids ** 2).sum(axis=1) - 2 * vectors @ centroids.T, axis=1)


def cells_to_visit(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: int
                   ) -> tuple[list[int], float]:
    """Cells by falling sum of their centroids' scores, until they hold ``wanted`` vectors,
    and the last one's sum.

    ``left`` and ``right`` are a query's scores for the centroids of each half; ``sizes``
    has the number of vectors of each pair. Empty cells are passed over.
    """
    rows, columns = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap, seen, cells, held = [(-(left[rows[0]] + right[columns[0]]), 0, 0)], {(0, 0)}, [], 0
    last = np.inf
    while heap and held < wanted:
        total, i, j = heapq.heappop(heap)
        size = int(sizes[rows[i], columns[j]])
        if size:
            cells.append(int(rows[i]) * len(right) + int(columns[j]))
            held += size
            last = -total
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (-(left[rows[a]] + right[columns[b]]), a, b))
    return cells, last


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """`vec_id` and `embedding` of rows with an id and a vector of the usual length that has
    only finite components, not all of them zero."""
    clean = vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                           F.col(embedding).cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    usual = clean.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return clean.where(F.size("embedding") == (usual.n if usual else 0))


def nearest_neighbours(vectors: DataFrame, queries: F.Column, k: int = 20, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors found for each row where ``queries`` (a condition on
    `vec_id`) holds: `query_id`, `rank` from 1, `vec_id`, `score`.

    Scores are exact inner products in double precision; ties go to the smaller id. With few
    vectors, all of them are compared. Rows that share an id count as one each.
    """
    spark = vectors.sparkSession
    usable = saved(usable_vectors(vectors, vec_id, embedding), "vectors")
    # Of equal vectors, only the k + 1 smallest ids can be among anyone's nearest.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = usable.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    training = _matrix(sample["embedding"])
    total = usable.count()
    half = max(1, training.shape[1] // 2)
    count = min(MOST_CENTROIDS, max(2, round(total ** 0.5)))
    codebooks = [fit_centroids(training[:, :half], count, 1), fit_centroids(training[:, half:], count, 2)]
    width = len(codebooks[1])

    @F.arrow_udf("int")
    def cell(column: pa.Array) -> pa.Array:
        found = _matrix(column)
        return pa.array((assign(found[:, :half], codebooks[0]) * width
                         + assign(found[:, half:], codebooks[1])).astype(np.int32))

    entries = saved(indexed.withColumn("cell", cell("embedding")), "vector-cells")
    sizes = np.zeros(len(codebooks[0]) * width, np.int64)
    for row in entries.groupBy("cell").count().collect():  # as many rows as centroid pairs
        sizes[row.cell] = row["count"]
    wanted = max(LEAST_CANDIDATES, int(CANDIDATE_SHARE * sizes.sum())) + 1

    # Cells in order fill groups of about a block; a larger cell makes a group of many blocks.
    group_of = ((np.cumsum(sizes) - sizes) // BLOCK_VECTORS).astype(np.int32)
    blocks_of = 1 + np.bincount(group_of, sizes).astype(np.int64) // BLOCK_VECTORS
    blocks = F.element_at(F.lit(blocks_of.tolist()), F.col("group") + 1)

    @F.arrow_udf("int")
    def group(column: pa.Array) -> pa.Array:
        return pa.array(group_of[column.to_numpy()])

    @F.arrow_udf("struct<groups: array<int>, least: double>")
    def visited(column: pa.Array) -> pa.Array:
        found = _matrix(column)
        left, right = found[:, :half] @ codebooks[0].T, found[:, half:] @ codebooks[1].T
        out = []
        for a, b in zip(left, right):
            cells, least = cells_to_visit(a, b, sizes.reshape(-1, width), wanted)
            out.append({"groups": np.unique(group_of[cells]), "least": least})
        return pa.array(out, pa.struct([("groups", pa.list_(pa.int32())), ("least", pa.float64())]))

    asked = usable.where(queries).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    query_blocks = 1 + asked.count() // BLOCK_QUERIES
    entry_rows = (entries.withColumn("group", group("cell"))
                  .withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    query_rows = (asked.withColumn("visit", visited("query"))
                  .select("query_id", "query", "visit.least", F.explode("visit.groups").alias("group"))
                  .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1))))

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asking) and len(held):
            query, vector = _matrix(asking["query"]), _matrix(held["embedding"])
            ids, cells, least_sum = (t[c].to_numpy() for t, c in (
                (held, "vec_id"), (held, "cell"), (asking, "least")))
            sums = ((query[:, :half] @ codebooks[0].T)[:, cells // width]
                    + (query[:, half:] @ codebooks[1].T)[:, cells % width])
            rough = np.where(sums >= least_sum[:, None] - 1e-9, query @ vector.T, -np.inf)
            for i, own in enumerate(asking["query_id"].to_pylist()):
                score = rough[i]
                least = np.partition(score, -k - 1)[-k - 1] if len(score) > k else -np.inf
                slack = 1e-9 * max(1, abs(least)) if np.isfinite(least) else 0
                at = np.flatnonzero((score >= least - slack) & (score > -np.inf) & (ids != own))
                # Summed alike for every row, so that equal vectors tie exactly.
                exact = (vector[at] * query[i]).sum(axis=1)
                best = np.lexsort((ids[at], -exact))[:k]
                out.append((np.full(len(best), own), ids[at][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["group", "block", "part"]
    found = (query_rows.groupBy(*keys).cogroup(entry_rows.groupBy(*keys))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
