"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer is compiled from a model file. Its first part normalises: it marks spaces and
the start of a text. Its second part reads characters and writes pieces, or a character's
bytes where no piece has it. Composed with an input, it gives a lattice of all ways to cut
it, and the path of the lowest total weight is the encoding. Weights add along a path and
the smaller of two paths wins (the tropical semiring).

In a unigram model a piece weighs its negative log probability. A byte-pair model has no
such weights, but a cut is the one that merging yields exactly if each two neighbours
would stay apart when merged alone. A state is therefore the last piece, and a step to a
piece that merging wouldn't leave beside it has infinite weight. Only one path is left, so
the first one found is the encoding, and most of the lattice is never built.
"""

from __future__ import annotations

import math
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_file

from reelstats.llm.frames import unused_name
from reelstats.llm.tokenizing import Remembered

SPACE = "▁"
CACHED_CUTS = 300_000
CACHED_PAIRS = 400_000
#: Arrays of ids that are decoded together.
DECODED_ROWS = 500
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


class PieceTransducer:
    """Encodes texts to the ids of a SentencePiece model, and decodes them."""

    def __init__(self, model: bytes):
        spec = model_file.ModelProto.FromString(model)
        rules, self.kind = spec.normalizer_spec, spec.trainer_spec.model_type
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models whose normaliser keeps characters as they are")
        if self.kind not in (UNIGRAM, BPE) or any(p.type == USER_DEFINED for p in spec.pieces):
            raise ValueError("only unigram and BPE models without user-defined pieces")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.pieces = [p.piece for p in spec.pieces]
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.longest = max(map(len, self.ids), default=1)
        self.scores = [p.score for p in spec.pieces]
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == UNKNOWN)
        self.surface = [b"" if p.type == CONTROL else " ⁇ ".encode() if p.type == UNKNOWN else
                        bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else
                        p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        self.surfaces = pa.array(self.surface, pa.large_binary())
        self.size = len(self.pieces)
        unigram = self.kind == UNIGRAM
        self.weights = [-score if unigram else 0.0 for score in self.scores]
        self.unknown_weight = 10 + max((self.weights[i] for i in self.ids.values()), default=0) if unigram else 0.0
        # States by what was read since the last piece: next characters, and "" for its end.
        self.arcs: dict = {}
        for piece, number in self.ids.items():
            state = self.arcs
            for character in piece:
                state = state.setdefault(character, {})
            state[""] = number
        self.lengths = [len(p) for p in self.pieces]
        #: For merged pieces, the next shorter piece that a piece begins with, or -1.
        self.shorter = [-1] * self.size
        if not unigram:
            self._inherit(self.arcs, -1)
        # Where no piece goes on past a space mark or a newline, what lies between is cut alone.
        apart = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if apart else "(?s:.+)").findall
        self.last: tuple[pa.Array, pa.ListArray] | None = None
        self.cuts = Remembered(self._lightest_cut if unigram else self._merged_cut, CACHED_CUTS)
        self.merges = Remembered(self._merges, self.size)
        self.stay_apart = Remembered(self._merged_apart, CACHED_PAIRS)

    def _inherit(self, state: dict, longest: int) -> None:
        """Let each state from ``state`` on name the longest piece read so far, not only its own."""
        piece = state.get("", -1)
        if piece >= 0:
            self.shorter[piece], longest = longest, piece
        for character, following in state.items():
            if character:
                self._inherit(following, longest)
        state[""] = longest

    def _merges(self, piece: int) -> tuple[list[float], list[str], list[str]] | None:
        """How a piece's characters merge into it: the score of each merge, and the first and the
        last symbol before it and after all. None if they merge into something else."""
        symbols = list(self.pieces[piece])
        scores, first, last = [], [symbols[0]], [symbols[-1]]
        while len(symbols) > 1:
            best, at = -math.inf, -1
            for i in range(len(symbols) - 1):
                merged = self.ids.get(symbols[i] + symbols[i + 1])
                if merged is not None and self.scores[merged] > best:
                    best, at = self.scores[merged], i
            if at < 0:
                return None
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            scores.append(best)
            first.append(symbols[0])
            last.append(symbols[-1])
        return [*scores, -math.inf], first, last

    def _merged_apart(self, pair: int) -> bool:
        """Whether merging two pieces' characters ends in these pieces again; ``pair`` is
        the first one's id times the number of pieces, plus the second one's."""
        left, right = map(self.merges.__getitem__, divmod(pair, self.size))
        if left is None or right is None:
            return False
        # Each side merges as it would alone, until a merge across the border comes first.
        (left_scores, _, last), (right_scores, first, _) = left, right
        i = j = 0
        while True:
            across = self.ids.get(last[i] + first[j])
            before, after = left_scores[i], right_scores[j]
            if across is not None and self.scores[across] > before and self.scores[across] >= after:
                return False
            if before == after == -math.inf:
                return True
            if before >= after:
                i += 1
            else:
                j += 1

    def _fallback(self, character: str) -> list[int]:
        if self.byte_ids:
            return [self.byte_ids[b] for b in character.encode("utf-8")]
        return [self.unknown]

    def _lightest_cut(self, text: str) -> tuple[int, ...]:
        """The lowest path through the lattice of ``text``, as ids."""
        size, weights = len(text), self.weights
        weight = [0.0] + [math.inf] * size
        last, begin = [-1] * (size + 1), [0] * (size + 1)
        for start in range(size):
            so_far, state, end = weight[start], self.arcs, start
            for character in text[start:start + self.longest]:
                state = state.get(character)
                if state is None:
                    break
                end += 1
                piece = state.get("")
                if piece is not None and so_far + weights[piece] < weight[end]:
                    weight[end], last[end], begin[end] = so_far + weights[piece], piece, start
            if text[start] not in self.ids and so_far + self.unknown_weight < weight[start + 1]:
                weight[start + 1], last[start + 1], begin[start + 1] = so_far + self.unknown_weight, -1, start
        ids: list[int] = []
        end = size
        while end:
            ids += [last[end]] if last[end] >= 0 else reversed(self._fallback(text[begin[end]]))
            end = begin[end]
        return tuple(reversed(ids))

    def _merged_cut(self, text: str) -> tuple[int, ...]:
        """The path through the lattice of ``text`` on which all neighbours stay apart, as ids."""
        # Longer pieces come first. All such paths to a position end in the same piece, so one
        # from which the end can't be reached is closed for good.
        size, apart, pieces, lengths, shorter = len(text), self.stay_apart, self.size, self.lengths, self.shorter
        path: list[int] = []
        closed: set[int] = set()
        at, before, back = 0, -1, False
        while at < size:
            if not back:
                state = self.arcs
                for character in text[at:at + self.longest]:
                    following = state.get(character)
                    if following is None:
                        break
                    state = following
                piece = state[""]
            while piece >= 0 and (closed and at + lengths[piece] in closed
                                  or before >= 0 and not apart[before * pieces + piece]):
                piece = shorter[piece]
            back = piece < 0 and (text[at] in self.ids or at + 1 in closed)
            if not back:
                path.append(piece)
                at += lengths[piece] if piece >= 0 else 1
                before = piece
                continue
            closed.add(at)
            piece = path.pop()
            at -= lengths[piece] if piece >= 0 else 1
            before = path[-1] if path else -1
        if -1 not in path:
            return tuple(path)
        ids: list[int] = []
        at = 0
        for piece in path:
            ids += [piece] if piece >= 0 else self._fallback(text[at])
            at += lengths[piece] if piece >= 0 else 1
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """The ids of ``text``, without begin and end marks; NULL and empty texts have none."""
        if not text:
            return []
        ids: list[int] = []
        for part in self.parts(self.prefix + text.replace(" ", SPACE)):
            ids += self.cuts[part]
        if not self.byte_ids and self.unknown in ids:
            ids = [a for a, b in zip(ids, [None, *ids]) if a != self.unknown or a != b]
        return ids

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text.

        Spark runs a function once for each expression that uses its column, such as decoding,
        with one batch of texts after the other. The last batch's ids are therefore kept.
        """
        if self.last is None or not texts.equals(self.last[0]):
            self.last = None
            ids = [np.array(self.encode(t.as_py()), np.int32) for t in texts]
            self.last = texts, pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32),
                                                        np.concatenate([np.zeros(0, np.int32), *ids]))
        return self.last[1]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids: the transducer read from its output to its input.

        Bytes that form no character become replacement characters.
        """
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0]

    def decode_all(self, rows: pa.ListArray) -> list[str]:
        """The text of each row's ids; a NULL row has none."""
        found = self.surfaces.take(rows.flatten())
        if not len(found):
            return [""] * len(rows)
        ends = np.concatenate(([0], np.cumsum(rows.value_lengths().fill_null(0))))
        ends = np.frombuffer(found.buffers()[1], np.int64)[ends].tolist()
        raw = memoryview(found.buffers()[2] or b"")
        texts = [str(raw[start:end], "utf-8", "replace") for start, end in pairwise(ends)]
        return [t[1:] if self.prefix and t.startswith(" ") else t for t in texts]


_transducers: dict[int, PieceTransducer] = {}


def transducer(model: bytes) -> PieceTransducer:
    """This worker's transducer for a model; its caches last across tasks."""
    key = hash(model)
    if key not in _transducers:
        _transducers.clear()
        _transducers[key] = PieceTransducer(model)
    return _transducers[key]


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", name: str = "ids") -> DataFrame:
    """Add an array of each text's ids; ``model`` is the content of a model file.

    Other columns pass through. If ``name`` is taken, an underscore is added to it.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return transducer(model).encode_all(texts)

    return docs.withColumn(unused_name(docs, name), encode(F.col(text)))


def decode_pieces(docs: DataFrame, model: bytes, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text of each row's array of ids; a NULL array gives an empty text."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        run = transducer(model).decode_all
        return pa.array([text for first in range(0, len(rows), DECODED_ROWS)
                         for text in run(rows.slice(first, DECODED_ROWS))], pa.string())

    return docs.withColumn(unused_name(docs, name), decode(F.col(ids)))
