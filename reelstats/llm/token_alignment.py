"""How two tokenizers cut the same texts, and which of their tokens belong together.

A byte-level BPE tokenizer (A) and a SentencePiece model (B) read the same bytes. Where tokens of
both end at one byte, they are linked, and the tokens since the last such byte form a group. Two
tokens that end together end in the same bytes, so the vocabularies alone bound the pairs that
can be linked. A minimal perfect hash numbers these pairs. Every partition counts its links in one
dense vector by that number, the vectors are summed in a tree, and a second pass aligns the
documents again and looks up the sums. Texts are encoded once: their ids are kept in a work table.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from reelstats.llm.frames import saved, unused_name
from reelstats.llm.textbatch import mix
from reelstats.llm.token_counts import PIECE
from reelstats.llm.tokenizing import byte_characters

#: Vectors are cut into chunks of so many counts, and so many chunks are added at a time.
CHUNK, FAN_IN = 1 << 14, 64
SPACE = "▁"
#: On runs of white space as long as this, the faster library can run out of stack.
_LONG_SPACE = re.compile(r"\s{5000}")

FOUND = {"groups": StringType()} | dict.fromkeys(
    ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"], LongType())


class Vocabularies:
    """The bytes of both tokenizers' tokens, by id."""

    def __init__(self, tokenizer: str, model: bytes):
        settings = json.loads(tokenizer)
        before = settings["pre_tokenizer"]
        vocabulary, merges = settings["model"]["vocab"], settings["model"]["merges"]
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if (settings["normalizer"] is not None or before["type"] != "ByteLevel" or before["add_prefix_space"]
                or not before["use_regex"] or made != sorted(made)):
            raise ValueError("alignment needs a byte-level BPE tokenizer without a normalizer, with ids in "
                             "the order of its merges")
        self.library = Tokenizer.from_str(tokenizer)
        self.library.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=model)
        characters = byte_characters()
        special = {t["id"] for t in settings["added_tokens"]}
        self.a = [b""] * self.library.get_vocab_size()
        for token, number in self.library.get_vocab().items():
            if number not in special:
                self.a[number] = bytes(characters[c] for c in token)
        self.b = [self._piece_bytes(i) for i in range(self.pieces.vocab_size())]

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        if self.pieces.is_byte(number):
            return bytes([int(piece[3:-1], 16)])
        if self.pieces.is_control(number) or self.pieces.is_unknown(number):
            return b""
        return piece.replace(SPACE, " ").encode()

    def linkable(self) -> np.ndarray:
        """Keys of all pairs that can end at one byte: one token's bytes end in the other's."""
        by_bytes = {"a": defaultdict(list), "b": defaultdict(list)}
        for side, tokens in (("a", self.a), ("b", self.b)):
            for number, token in enumerate(tokens):
                by_bytes[side][token].append(number)
        pairs = [(a, b) for a, token in enumerate(self.a) for i in range(len(token))
                 for b in by_bytes["b"].get(token[i:], ())]
        pairs += [(a, b) for b, token in enumerate(self.b) for i in range(1, len(token))
                  for a in by_bytes["a"].get(token[i:], ())]
        a, b = np.array(pairs, dtype=np.uint64).reshape(-1, 2).T
        return pair_keys(a, b)


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)


class PairIndex:
    """Numbers different keys from 0 without gaps. At each level a key takes the place that its
    hash gives it if no other key wants that; the rest go on to the next level."""

    def __init__(self, keys: np.ndarray):
        self.sizes, taken, rest = [], [], keys
        while len(rest):
            self.sizes.append(2 * len(rest))
            place = self._places(rest, len(self.sizes) - 1)
            taken.append(np.bincount(place, minlength=self.sizes[-1]) == 1)
            rest = rest[~taken[-1][place]]
        self.taken = np.concatenate(taken) if taken else np.zeros(0, bool)
        self.numbers = (np.cumsum(self.taken) - 1).astype(np.int32)
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._numbers(keys)] = keys

    def _places(self, keys: np.ndarray, level: int) -> np.ndarray:
        seed = np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys + seed) % np.uint64(self.sizes[level])).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        out, rest, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = start + self._places(keys[rest], level)
            hit = self.taken[place]
            out[rest[hit]] = self.numbers[place[hit]]
            rest, start = rest[~hit], start + size
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. Fails on a key that the index wasn't built from."""
        numbers = self._numbers(keys)
        if len(keys) and ((numbers < 0).any() or (self.keys[numbers] != keys).any()):
            raise KeyError("a pair of tokens that can't end at one byte")
        return numbers


class Encoder:
    """Both tokenizers' ids of a text with a space in front, as little-endian 32-bit integers."""

    def __init__(self, vocabularies: Vocabularies):
        self.v = vocabularies
        # The same vocabulary in a faster library: there a token's id is its rank as well.
        self.ranks = Encoding("a", pat_str=PIECE, special_tokens={}, mergeable_ranks={
            token: i for i, token in enumerate(vocabularies.a) if token})

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """No ids where a tokenizer's bytes differ from the text's."""
        if not text:
            return b"", b""
        raw = b" " + text.encode()
        if _LONG_SPACE.search(text):
            a = self.v.library.encode(" " + text, add_special_tokens=False).ids
        else:
            a = self.ranks.encode_ordinary(" " + text)
        b = self.v.pieces.encode(text)
        if b"".join([self.v.a[i] for i in a]) != raw or b"".join([self.v.b[i] for i in b]) != raw:
            return b"", b""
        return np.array(a, "<u4").tobytes(), np.array(b, "<u4").tobytes()


class Alignment(NamedTuple):
    """Ids of some documents in a row, the group of each token, and each group's row."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    row: np.ndarray
    linked: np.ndarray


class Aligner:
    """Aligns ids and counts links. ``counts`` holds the links of each pair, by its number."""

    def __init__(self, vocabularies: Vocabularies, index: PairIndex):
        self.index = index
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in (vocabularies.a, vocabularies.b)]
        # Numbers as text, followed by what can stand behind them in a list of groups.
        size_a, size_b = map(len, self.lengths)
        self.written = [f"{i}{mark}" for size, marks in ((size_a, ",|"), (size_b, ",;"))
                        for mark in marks for i in range(size)]

    def align(self, a: pa.Array, b: pa.Array) -> Alignment:
        ids = [np.frombuffer(b"".join(column.to_pylist()), "<u4") for column in (a, b)]
        ends = [np.cumsum(length[i]) for length, i in zip(self.lengths, ids)]
        shared = np.intersect1d(*ends, assume_unique=True)
        last = [np.searchsorted(e, shared) for e in ends]
        group_a, group_b = (np.searchsorted(shared, e) for e in ends)
        tokens = np.cumsum([len(x) // 4 for x in a.to_pylist()])
        return Alignment(*ids, group_a, group_b, np.searchsorted(tokens, last[0], "right"),
                         pair_keys(ids[0][last[0]], ids[1][last[1]]))

    def texts(self, x: Alignment, rows: int) -> list[str]:
        """Each row's groups, written `a1,a2|b1;a3|b2,b3`."""
        size_a, size_b = map(len, self.lengths)
        close_a, close_b = (np.append(g[1:] != g[:-1], True)[:len(g)] for g in (x.group_a, x.group_b))
        marks = np.concatenate((x.a + size_a * close_a, 2 * size_a + x.b + size_b * close_b))
        order = np.argsort(np.concatenate((2 * x.group_a, 2 * x.group_b + 1)), kind="stable")
        words = [self.written[i] for i in marks[order].tolist()]
        sizes = sum(np.bincount(x.row[g], minlength=rows) for g in (x.group_a, x.group_b))
        ends = np.cumsum(sizes).tolist()
        return ["".join(words[first:end])[:-1] for first, end in zip([0, *ends], ends)]


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 200):
            yield batch.slice(first, 200)


def _sum_chunks(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(c, "<i8") for c in table["counts"].to_pylist()], axis=0)
    return table.slice(0, 1).set_column(2, "counts", pa.array([total.astype("<i8").tobytes()], pa.binary()))


def sum_vectors(chunks: DataFrame, vectors: int) -> DataFrame:
    """Add up ``vectors`` vectors that come in chunks: `chunk`, `vector` (from 0), `counts`. No
    task holds more than ``FAN_IN`` chunks."""
    while vectors > 1:
        vectors = ceil(vectors / FAN_IN)
        chunks = (chunks.withColumn("vector", F.floor(F.col("vector") / FAN_IN)).groupBy("chunk", "vector")
                  .applyInArrow(_sum_chunks, "chunk long, vector long, counts binary"))
    return chunks


_workers: dict[str, object] = {}


def _once(key: str, make):
    """What ``make`` returns, made once in each worker process."""
    if key not in _workers:
        _workers.clear()
        _workers[key] = make()
    return _workers[key]


def link_counts(ids: DataFrame, column: str, aligner) -> np.ndarray:
    """How often each pair is linked in all rows, by the pair's number. The vector is no longer
    than the list of pairs that the vocabularies allow."""
    size = len(aligner.value.index.keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first pass is over, and its tokenizers take much memory.
        _workers.clear()
        total, found = np.zeros(size, "<i8"), aligner.value
        for batch in _few(batches):
            linked = found.align(*batch.columns).linked
            total += np.bincount(found.index.find(linked), minlength=size)
        used = [i for i in range(0, size, CHUNK) if total[i:i + CHUNK].any()]
        yield pa.RecordBatch.from_arrays([
            pa.array([i // CHUNK for i in used], pa.int64()),
            pa.array([TaskContext.get().partitionId()] * len(used), pa.int64()),
            pa.array([total[i:i + CHUNK].tobytes() for i in used], pa.binary())], ["chunk", "vector", "counts"])

    narrow = ids.select(f"{column}.a", f"{column}.b")
    chunks = narrow.mapInArrow(count, "chunk long, vector long, counts binary")
    total = np.zeros(size, np.int64)
    for row in sum_vectors(chunks, narrow.rdd.getNumPartitions()).collect():
        part = np.frombuffer(row.counts, "<i8")
        total[row.chunk * CHUNK:row.chunk * CHUNK + len(part)] = part
    return total


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes, text: str = "text") -> DataFrame:
    """Replace each text by how both tokenizers cut it.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer (A), which reads a space and the
    text, ``model`` a SentencePiece model (B) that adds the space itself. New columns: `groups`
    (`a1,a2|b1;a3|b2,b3`, ids in order), the numbers of tokens `n_a` and `n_b`, groups and links,
    the links whose pair is the most frequent of its B id in all documents (`n_best`, ties
    included), and the sum of all links' counts. Special tokens' strings count as plain text.
    Texts that are NULL or empty, or that a tokenizer doesn't give back byte for byte, have no
    tokens. Repeated rows and other columns pass through; if a new column's name is taken, an
    underscore is added to it. An empty table gives an empty result.
    """
    context, key = docs.sparkSession.sparkContext, uuid.uuid4().hex
    files = context.broadcast((tokenizer, model))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _once(key, lambda: Encoder(Vocabularies(*files.value))).encode
        for batch in _few(batches):
            found = [encode(t.as_py()) for t in batch.column(0)]
            a, b = (pa.array([pair[side] for pair in found], pa.binary()) for side in (0, 1))
            columns = [pa.StructArray.from_arrays([a, b], ["a", "b"]), *batch.columns[1:]]
            yield pa.RecordBatch.from_arrays(columns, names)

    ids = unused_name(docs, "ids")
    others = [c for c in docs.columns if c != text]
    names = [ids, *others]
    schema = StructType([StructField(ids, StructType.fromDDL("a binary, b binary")),
                         *(docs.schema[c] for c in others)])
    kept = saved(docs.select(text, *others).mapInArrow(encoded, schema), "token-ids")

    vocabularies = Vocabularies(tokenizer, model)
    index = PairIndex(np.unique(vocabularies.linkable()))
    aligner = context.broadcast(Aligner(vocabularies, index))
    counts = link_counts(kept, ids, aligner)
    of_b = (index.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(len(vocabularies.b), np.int64)
    np.maximum.at(highest, of_b, counts)
    shared = context.broadcast((counts, counts == highest[of_b]))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            found = _looked_up(aligner.value, *shared.value, *batch.columns[:2])
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *found], result.fieldNames())

    kept = kept.select(F.col(ids).a.alias("a"), F.col(ids).b.alias("b"), *others)
    result = StructType(docs.select(*others).schema.fields + [
        StructField(unused_name(docs.select(*others), name), kind) for name, kind in FOUND.items()])
    return kept.mapInArrow(looked_up, result)


def _looked_up(aligner: Aligner, counts: np.ndarray, best: np.ndarray, a: pa.Array,
               b: pa.Array) -> list[pa.Array]:
    """The columns of `FOUND` for some documents."""
    rows, x = len(a), aligner.align(a, b)
    numbers = aligner.index.find(x.linked)
    links = np.bincount(x.row, minlength=rows)
    sums = np.zeros(rows, np.int64)
    np.add.at(sums, x.row, counts[numbers])
    sizes = [np.array([len(i) // 4 for i in column.to_pylist()], np.int64) for column in (a, b)]
    values = [*sizes, links, links, np.bincount(x.row[best[numbers]], minlength=rows), sums]
    return [pa.array(aligner.texts(x, rows), pa.string()), *(pa.array(v.astype(np.int64)) for v in values)]
