"""Quality rules for documents: repetition within a text, and lines that recur across texts.

Every line is normalised to its lower-cased words and hashed. A host's documents are
counted for each of its lines, and lines above the limit are taken for site furniture.
A document is rejected when removing them leaves little of it. Copies don't make a line
frequent: of texts that have nearly all their words in common, only one counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm import textbatch as tb
from reelstats.llm.frames import saved, unused_name
from reelstats.llm.near_duplicates import linked, shingle_sets

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
#: A line is frequent in a host from so many distinct texts, however many the host has.
LINE_TEXTS = 10
#: Texts are near copies if they share this percentage of their different words.
NEAR_COPY_PERCENT = 80
#: So many texts of each line are compared at once; most lines need no others.
FIRST_TEXTS = 2 * LINE_TEXTS
#: Up to so many texts are looked up by a broadcast of their hashes.
BROADCAST_TEXTS = 500_000
#: Texts are measured in slices of about this size, as arrays many times as long.
JUDGED_BYTES = 1 << 20
#: A document must keep this share of its words.
KEPT_WORDS = 0.4

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "text_key long, lines array<struct<line: long, words: int>>")
_LINE = pa.struct([("line", pa.int64()), ("words", pa.int32())])


def repeated_words(windows: np.ndarray, first: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Marks the words that lie in a window found twice or more in the same text."""
    marked = np.zeros(len(row), dtype=bool)
    keys = tb.combine(windows, row[first].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = first[order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
                  ] if len(order) else first
    for k in range(REPEAT_WINDOW):
        marked[again + k] = True
    return marked


def repeated_lines(keys: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Marks the filled lines that equal an earlier one under the same key."""
    at = np.flatnonzero(filled)
    _, first = np.unique(keys[at], return_index=True)
    again = np.ones(len(at), dtype=bool)
    again[first] = False
    marked = np.zeros(len(keys), dtype=bool)
    marked[at[again]] = True
    return marked


def text_keys(texts: tb.Texts) -> pa.Array:
    """A hash of each text."""
    raw = texts.data.tobytes()
    keys = [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in
            zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
    return pa.array(np.array(keys, np.uint64).view(np.int64))


def repetition(texts: tb.Texts, words: tb.Spans, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of words, and of those in windows that it repeats."""
    windows, at = tb.windows(hashes, words.row, REPEAT_WINDOW)
    return tb.per_row(texts, words.row), tb.per_row(texts, words.row[repeated_words(windows, at, words.row)])


def measured(texts: tb.Texts) -> list[pa.Array]:
    """The columns of `measure` for some texts."""
    words, lines = tb.words(texts), tb.lines(texts)
    hashes = tb.span_hashes(texts.data, words.start, words.end)
    n_words, n_repeat_words = repetition(texts, words, hashes)
    characters = tb.characters(texts.data)
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[texts.data])))
    first = np.searchsorted(words.start, lines.start)
    last = np.searchsorted(words.start, lines.end)
    exact = tb.combine(tb.span_hashes(texts.data, lines.start, lines.end), lines.row.astype(np.uint64))
    # A line's normal form is the sequence of its lower-cased words, as bytes of their hashes.
    low = tb.span_hashes(tb.lower_ascii(texts).data, words.start, words.end).view(np.uint8)
    normal = tb.span_hashes(low, first * 8, last * 8)
    filled = np.flatnonzero(last > first)
    row, line = lines.row[filled], normal[filled]
    entries = pa.StructArray.from_arrays(
        [pa.array(line.view(np.int64)), pa.array((last - first)[filled].astype(np.int32))], fields=list(_LINE))
    starts = np.searchsorted(row, np.arange(texts.rows + 1)).astype(np.int32)
    return [pa.array(n_words),
            pa.array(tb.per_row(texts, words.row, characters[words.end] - characters[words.start])),
            pa.array(symbols[texts.offsets[1:]] - symbols[texts.offsets[:-1]]),
            pa.array(tb.per_row(texts, lines.row[repeated_lines(exact, last > first)])),
            pa.array(n_repeat_words),
            text_keys(texts),
            pa.ListArray.from_arrays(pa.array(starts), entries)]


def measure(docs: DataFrame, doc_id: str, text: str, host: str) -> DataFrame:
    """`doc_id`, `host`, the counts of each text, its hash and its filled lines."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in tb.slices(batch.column(2), JUDGED_BYTES):
                ids = [batch.column(k).slice(at, texts.rows) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*ids, *measured(texts)],
                    ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                     "n_repeat_words", "text_key", "lines"])
                at += texts.rows

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       F.col(text).alias("text")).mapInArrow(scan, f"doc_id long, host string, {_FIELDS}")


def word_sets(docs: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """`text_key` and `word_set` (hashes of the different words) of the ``wanted`` keys."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tb.slices(batch.column(0)):
                sets = [s.view(np.int64) for s in shingle_sets(texts, 1)]
                yield pa.RecordBatch.from_arrays(
                    [text_keys(texts), pa.array(sets, pa.list_(pa.int64()))], ["text_key", "word_set"])

    keys = saved(wanted.select("text_key").distinct(), "wanted-texts")
    if keys.count() <= BROADCAST_TEXTS:
        keys = F.broadcast(keys)
    return (docs.select(text).mapInArrow(read, "text_key long, word_set array<long>")
            .join(keys, "text_key", "left_semi").dropDuplicates(["text_key"]))


def frequent_lines(places: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """`host` and `line` of the lines with `LINE_TEXTS` texts of which no two are near copies.

    ``places`` has `host`, `line`, `text_key` and `n`, the number of the line's texts. Texts
    are taken in the order of their keys, and each that is no near copy of one taken before
    counts. Most lines are decided by their first texts. For the others, every round takes
    one more text and drops its near copies.
    """
    line = ["host", "line"]
    order = Window.partitionBy(line).orderBy("text_key")
    first = saved(places.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= FIRST_TEXTS),
                  "first-texts")

    def decide(group: pa.Table) -> pa.Table:
        group = group.sort_by("text_key")
        sets = [s.values.to_numpy().view(np.uint64) for s in group["word_set"]]
        near, taken = linked(sets, sets, NEAR_COPY_PERCENT), []
        for i in range(len(sets)):
            if not near[i, taken].any():
                taken.append(i)
        return group.select(line).slice(0, int(len(taken) >= LINE_TEXTS))

    frequent = saved(first.join(word_sets(docs, text, first), "text_key").select(*line, "text_key", "word_set")
                     .groupBy(line).applyInArrow(decide, "host string, line long"), "frequent-lines")
    left = saved(places.where(F.col("n") > FIRST_TEXTS).join(frequent, line, "left_anti")
                 .select(*line, "text_key"), "undecided-lines")
    if left.isEmpty():
        return frequent
    sets = saved(word_sets(docs, text, left), "word-sets")
    others = sets.select(F.col("text_key").alias("taken"), F.col("word_set").alias("taken_set"))
    shared = F.size(F.array_intersect("word_set", "taken_set"))
    union = F.size("word_set") + F.size("taken_set") - shared
    for _ in range(LINE_TEXTS - 1):
        left = left.join(left.groupBy(line).agg(F.min("text_key").alias("taken")), line)
        apart = (left.select("text_key", "taken").distinct().join(sets, "text_key").join(others, "taken")
                 .where(100 * shared < NEAR_COPY_PERCENT * union).select("text_key", "taken"))
        left = saved(left.join(apart, ["text_key", "taken"], "left_semi").select(*line, "text_key"),
                     "undecided-lines")
        if left.isEmpty():
            break
    return frequent.unionByName(left.select(line).distinct())


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  host: str = "source") -> DataFrame:
    """Measure each document and decide whether to keep it.

    Returns a row for each row of ``docs``: `doc_id`, `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines`, `n_repeat_words`, `base_failed` (too short or too repetitive),
    `frequent_words` (in lines that recur across the host's texts) and `kept`. NULL texts
    count as empty and fail; documents without a host form one host of their own.
    """
    scan = saved(measure(docs, doc_id, text, host), "line-quality")
    judged = scan.drop("lines").join(words_in_frequent_lines(scan, docs, text), ["host", "text_key"], "left")
    judged = judged.fillna(0, ["frequent_words"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", _failed().alias("base_failed"), "frequent_words",
                         (~_failed() & ~_depleted()).alias("kept"))


def _failed() -> F.Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _depleted() -> F.Column:
    return F.col("n_words") - F.col("frequent_words") < KEPT_WORDS * F.col("n_words")


def words_in_frequent_lines(scan: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """`host`, `text_key` and `frequent_words` of the distinct texts with such lines."""
    distinct = scan.where("size(lines) > 0").dropDuplicates(["host", "text_key"])
    often = (distinct.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
             .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= LINE_TEXTS))
    places = saved(distinct.select("host", "text_key", F.explode("lines").alias("l"))
                   .select("host", "text_key", F.col("l.line").alias("line"), F.col("l.words").alias("words"))
                   .join(often, ["host", "line"])
                   .groupBy("host", "line", "n", "text_key").agg(F.sum("words").alias("words")), "line-texts")
    return (places.join(frequent_lines(places, docs, text), ["host", "line"])
            .groupBy("host", "text_key").agg(F.sum("words").alias("frequent_words")))


def keep_good_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        host: str = "source") -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns."""
    key, from_host, from_text = (unused_name(docs, n) for n in ("judged", "from_host", "from_text"))
    scan = saved(measure(docs, doc_id, text, host), "line-quality")
    depleted = saved(
        scan.where(~_failed()).select("host", "text_key", "n_words").distinct()
        .join(words_in_frequent_lines(scan, docs, text), ["host", "text_key"]).where(_depleted())
        .select(F.col("host").alias(from_host), F.col("text_key").alias(from_text)), "depleted-texts")
    # Without a broadcast the join sends whole documents around.
    if depleted.count() <= BROADCAST_TEXTS:
        depleted = F.broadcast(depleted)

    @F.arrow_udf("struct<good: boolean, text_key: long>")
    def judge(column: pa.Array) -> pa.Array:
        good, keys = [np.zeros(0, bool)], [pa.array([], pa.int64())]
        for texts in tb.slices(column, JUDGED_BYTES):
            words = tb.words(texts)
            n, repeated = repetition(texts, words, tb.span_hashes(texts.data, words.start, words.end))
            good.append((n >= MIN_WORDS) & (100 * repeated <= MAX_REPEATED_PERCENT * n))
            keys.append(text_keys(texts))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(good)), pa.concat_arrays(keys)],
                                          ["good", "text_key"])

    judged = docs.withColumn(key, judge(F.col(text))).where(F.col(f"{key}.good"))
    return (judged.join(depleted, (F.coalesce(F.col(host).cast("string"), F.lit("")) == F.col(from_host))
                        & (F.col(f"{key}.text_key") == F.col(from_text)), "left_anti")
            .select(*docs.columns))
