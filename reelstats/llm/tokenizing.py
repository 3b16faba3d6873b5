"""Token ids of whole texts, encoded by the `tokenizers` library through a cache of words.

Tokenizers that drop white space encode each white-space-separated word on its own, so a
text's ids are those of its words in order. Words repeat far more often than texts, and a
worker keeps the ids of words it has seen.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from tiktoken import Encoding
from tokenizers import Tokenizer

CACHED_WORDS = 100_000
#: Characters of the texts that are encoded together; a longer text is encoded alone.
TOGETHER = 1 << 20
#: str.split() cuts at these, the tokenizer doesn't count them as white space.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class Remembered(dict):
    """Values computed on first use. Holds the newest ``limit`` keys and those before them."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self.keep({key: value})
        return value

    def keep(self, new: dict) -> None:
        if len(self) >= self.limit:
            self.older = self.copy()
            self.clear()
        self.update(new)


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for
    themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


#: Normalising and cutting as done by vocabularies of lower-case words with marked ends.
_WORD_SETTINGS = (
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]})


_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def _codes(characters: str) -> list[int]:
    return list(map(ord, characters))


class WordRanks:
    """Ids of lower-cased words from a faster library that knows no word ends: a space takes
    their place, as none is left within words."""

    END = "</w>"

    def __init__(self, settings: dict, dtype: np.dtype):
        characters, special = byte_characters(), {t["content"] for t in settings["added_tokens"]}

        def raw(token: str) -> bytes:
            word = token.removesuffix(self.END)
            return bytes(characters[c] for c in word) + b" " * (word != token)

        ranks = {raw(t): i for t, i in settings["model"]["vocab"].items() if t not in special}
        self.library = Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.encode = self.library.encode_ordinary
        self.dtype = dtype
        #: Marks the ids that close a word.
        self.closing = np.zeros(max(ranks.values()) + 1, bool)
        self.closing[[i for token, i in ranks.items() if token.endswith(b" ")]] = True
        self.cut = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        #: What each character that `learn` was given is: white space, letter, number or other.
        self.kinds = np.zeros(0x110000, np.uint8)

    @classmethod
    def fits(cls, settings: dict) -> bool:
        """Whether a tokenizer cuts words like this, and numbers its merges in order."""
        model = settings["model"]
        if ((settings["normalizer"], settings["pre_tokenizer"]) != _WORD_SETTINGS
                or model.get("end_of_word_suffix") != cls.END):
            return False
        made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        return made == sorted(made)

    def ids(self, words: list[str]) -> list[bytes]:
        """Each word's packed ids. One call for many words costs far less than a call for each."""
        # Letters alone are never cut, and most new words are nothing else.
        parts = [[word] if word.isalpha() else self.cut(word) for word in words]
        ids = np.array(self.encode(" ".join(chain.from_iterable(parts)) + " "), self.dtype)
        ends = np.concatenate(([0], np.flatnonzero(self.closing[ids]) + 1)) * self.dtype.itemsize
        ends, packed = ends[np.cumsum([0, *map(len, parts)])].tolist(), ids.tobytes()
        return [packed[start:end] for start, end in pairwise(ends)]

    def learn(self, characters: str) -> None:
        for c in characters:
            self.kinds[ord(c)] = _SPACE if c.isspace() else {"L": _LETTER, "N": _NUMBER}.get(
                unicodedata.category(c)[0], _OTHER)

    def text_ids(self, texts: list[str]) -> list[bytes]:
        """The packed ids of lower-cased texts whose characters `learn` knows. All texts are cut
        at once, at the places where the tokenizer's pattern cuts them."""
        codes = np.frombuffer(("\n".join(texts) + "\n\n\n").encode("utf-32-le"), "<u4")
        kinds = self.kinds[codes]
        inside = kinds != _SPACE
        begins = inside.copy()
        begins[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == _NUMBER)
        # An apostrophe that follows no other mark belongs to the short endings after it.
        marks = np.flatnonzero(codes == ord("'"))
        marks = marks[begins[marks]]
        one, two = codes[marks + 1], codes[marks + 2]
        short = np.isin(one, _codes("stmd"))
        long = (np.isin(one, _codes("rv")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        begins[marks[short | long] + 1] = False
        after = np.concatenate((marks[short] + 2, marks[long] + 3))
        begins[after] = inside[after]
        # A space closes each part, also where there is none in the text.
        apart = np.flatnonzero(begins[1:] & inside[:-1]) + 1
        spaced = np.insert(np.where(inside, codes, ord(" ")).astype("<u4"), apart, ord(" "))
        ids = self.library.encode_to_numpy(spaced.tobytes().decode("utf-32-le"))
        parts = np.searchsorted(np.flatnonzero(begins), np.cumsum([0, *(len(t) + 1 for t in texts)]))
        ends = np.concatenate(([0], np.flatnonzero(self.closing[ids]) + 1))[parts] * self.dtype.itemsize
        packed = ids.astype(self.dtype).tobytes()
        return [packed[start:end] for start, end in pairwise(ends.tolist())]


class TextEncoder:
    """Encodes texts to little-endian ids of ``dtype``, without added special tokens.

    Texts that hold a special token's string, or separators on which Python and the
    tokenizer differ, go through the library whole.
    """

    def __init__(self, tokenizer: str):
        self.library = Tokenizer.from_str(tokenizer)
        settings = json.loads(tokenizer)
        self.plain: set[str] = set()
        self.size = self.library.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.ranks = WordRanks(settings, self.dtype) if WordRanks.fits(settings) else None
        self.lowered = Remembered(lambda word: self.ranks.ids([word])[0], CACHED_WORDS)
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.by_word = self._encode("a b\n\nc, d") == b"".join(map(self._encode, "a b c, d".split()))
        self.words = Remembered(self._encode, CACHED_WORDS)

    def _encode(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids,
                        dtype=self.dtype).tobytes()

    def _encode_lowered(self, words: list[str]) -> bytes:
        """The ids of lower-cased words. Those that aren't remembered are encoded together."""
        known = self.lowered
        ids = list(map(known.get, words))
        missing = [i for i, found in enumerate(ids) if found is None]
        if missing:
            new = {words[i]: known.older.get(words[i]) for i in missing}
            unseen = [word for word, found in new.items() if found is None]
            new.update(zip(unseen, self.ranks.ids(unseen)))
            known.keep(new)
            for i in missing:
                ids[i] = new[words[i]]
        return b"".join(ids)

    def _is_plain(self, text: str) -> bool:
        """Whether Python lower-cases and cuts ``text`` as the library does. Each character is
        tried once; those without a category here may be letters in newer Unicode tables."""
        new = set(text) - self.plain
        same = self.library.normalizer.normalize_str
        known = {c for c in new if unicodedata.category(c) != "Cn" and c not in "\u03a3\u0130"
                 and same(c) == (" " if c.isspace() else c.lower())}
        self.ranks.learn("".join(known).lower())
        self.plain |= known
        return new <= self.plain and unicodedata.is_normalized("NFC", text)

    def _as_whole(self, text: str) -> bool:
        return bool(_SEPARATORS.search(text)) or any(s in text for s in self.special)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; NULL counts as empty."""
        if not text:
            return b""
        whole = self._as_whole(text)
        if self.ranks and not whole and self._is_plain(text):
            return self._encode_lowered(text.lower().split())
        if not self.by_word or whole:
            return self._encode(text)
        return b"".join(map(self.words.__getitem__, text.split()))

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text. Plain ones are encoded together, without looking up words: most
        words of a large corpus are rare, and remembering them costs more than it saves."""
        out, plain, size = [b""] * len(texts), [], 0

        def flush() -> None:
            for i, ids in zip(plain, self.ranks.text_ids([texts[i].lower() for i in plain]) if plain else []):
                out[i] = ids

        for i, text in enumerate(texts):
            if not text:
                continue
            if not self.ranks or self._as_whole(text) or not self._is_plain(text):
                out[i] = self.encode(text)
                continue
            if size + len(text) > TOGETHER:
                flush()
                plain, size = [], 0
            plain.append(i)
            size += len(text)
        flush()
        return out


_encoders: dict[int, TextEncoder] = {}


def text_encoder(tokenizer: str) -> TextEncoder:
    """This worker's encoder for a tokenizer's JSON; its cache lasts across tasks."""
    key = hash(tokenizer)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer)
    return _encoders[key]


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that only a few texts' ids are in memory."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def read_text_file(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
