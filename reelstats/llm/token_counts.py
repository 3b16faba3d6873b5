"""Token counts of whole texts under a byte-level BPE tokenizer.

Such a tokenizer first cuts a text into pre-tokens (a word with the space before it, a run
of digits, of symbols or of white space) and encodes each on its own, so a text's count is
the sum of its pre-tokens' lengths. One pass finds the pre-tokens that make up a noticeable
share of some partition; their lengths are broadcast as one table of at most
``FREQUENT_ENTRIES`` entries. The second pass sums table lookups, and encodes the rest
through a cache in each worker. Pre-tokens themselves are never shuffled.
"""

from __future__ import annotations

import json
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstats.llm.frames import unused_name
from reelstats.llm.tokenizing import Remembered

FREQUENT_ENTRIES = 50_000
#: A partition reports the pre-tokens that are at least this share of all it holds.
REPORTED_SHARE = 1 / 20_000
COUNTED_PIECES = 300_000
CACHED_PIECES = 300_000
#: The pre-token pattern of byte-level BPE vocabularies.
PIECE = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class PieceLengths(dict):
    """Token counts by pre-token: a fixed table, and a cache of the others."""

    def __init__(self, table: dict[str, int], library: Tokenizer):
        super().__init__(table)
        self.rest = Remembered(
            lambda piece: len(library.encode(piece, add_special_tokens=False).ids), CACHED_PIECES)

    def __missing__(self, piece: str) -> int:
        return self.rest[piece]


class TokenCounter:
    """Counts the tokens of texts exactly as the library does, without added tokens.

    Special tokens' strings inside a text count as the library's default has them.
    """

    def __init__(self, tokenizer: str, table: dict[str, int]):
        settings = json.loads(tokenizer)
        before = settings["pre_tokenizer"]
        if (settings["normalizer"] is not None or before["type"] != "ByteLevel"
                or before["add_prefix_space"] or not before["use_regex"]):
            raise ValueError("token counts need a byte-level BPE tokenizer without a normalizer")
        self.library = Tokenizer.from_str(tokenizer)
        self.lengths = PieceLengths(table, self.library)
        self.pieces = regex.compile(PIECE).findall
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.known: set[str] = set()

    def _as_whole(self, text: str) -> bool:
        """Whether to leave cutting to the library: for special tokens' strings, and for code
        points without a category here, which newer Unicode tables may call letters."""
        new = set(text) - self.known
        assigned = {c for c in new if unicodedata.category(c) != "Cn"}
        self.known |= assigned
        return len(assigned) < len(new) or any(s in text for s in self.special)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self._as_whole(text):
            return len(self.library.encode(text, add_special_tokens=False).ids)
        return sum(map(self.lengths.__getitem__, self.pieces(text)))


_counters: dict[str, TokenCounter] = {}


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces, counts, total, floor = regex.compile(PIECE).findall, Counter(), 0, 0
    for batch in batches:
        for text in batch.column(0):
            found = pieces(text.as_py() or "")
            counts.update(found)
            total += len(found)
            while len(counts) > COUNTED_PIECES:
                floor += 1
                counts = Counter({k: n for k, n in counts.items() if n > floor})
    kept = [(k, n) for k, n in counts.items() if n > 1 and n >= total * REPORTED_SHARE]
    yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in kept], pa.string()),
                                      pa.array([n for _, n in kept], pa.int64())], ["piece", "n"])


def frequent_pieces(docs: DataFrame, text: str = "text", entries: int = FREQUENT_ENTRIES) -> list[str]:
    """The most frequent pre-tokens of all texts, at most ``entries`` of them.

    They only decide which lengths are looked up fastest; counts don't depend on them.
    """
    found = (docs.select(text).mapInArrow(_frequent, "piece string, n long")
             .groupBy("piece").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "piece").limit(entries))
    return [row.piece for row in found.collect()]


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text",
                 name: str = "n_tokens") -> DataFrame:
    """Add a column with the number of tokens of each text.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer. NULL and empty texts have 0
    tokens. Repeated rows are kept, other columns pass through, and if ``name`` is taken, an
    underscore is added to it.
    """
    library = Tokenizer.from_str(tokenizer)
    pieces = frequent_pieces(docs, text)
    lengths = [len(e.ids) for e in library.encode_batch(pieces, add_special_tokens=False)]
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, dict(zip(pieces, lengths))))
    key = uuid.uuid4().hex

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        # One counter per worker process, so that its cache lasts across tasks.
        if key not in _counters:
            _counters.clear()
            _counters[key] = TokenCounter(*shared.value)
        count = _counters[key].count
        return pa.array([count(t.as_py()) for t in texts], pa.int64())

    return docs.withColumn(unused_name(docs, name), tokens(F.col(text)))
