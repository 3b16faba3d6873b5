"""Token alignment against a plain alignment of whole texts, and the hash of token pairs."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelstats.llm import token_alignment as alignment
from reelstats.llm.tokenizing import byte_characters, read_text_file


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        return read_text_file(f"{folder}/byte_bpe_50k.json"), file.read()


def plain_alignment(texts, tokenizer, model):
    """One row per text as the operator's columns, from the libraries' ids of whole texts."""
    library, pieces = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=model)
    library.encode_special_tokens = True
    characters = byte_characters()
    aligned, links = [], Counter()
    for text in texts:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text or "")
        bytes_a = [bytes(characters[c] for c in library.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            aligned.append(([], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(t) for t in bytes_a]), np.cumsum([len(t) for t in bytes_b])
        groups, found, i, j = [], [], 0, 0
        for end in sorted({*ends_a.tolist()} & {*ends_b.tolist()}):
            k, m = ends_a.tolist().index(end) + 1, ends_b.tolist().index(end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            found.append((a[k - 1], b[m - 1]))
            i, j = k, m
        links.update(found)
        aligned.append((a, b, groups, found))
    highest = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    for a, b, groups, *found in aligned:
        found = found[0] if found else []
        yield (";".join(groups), len(a), len(b), len(groups), len(found),
               sum(links[p] == highest[p[1]] for p in found), sum(links[p] for p in found))


def test_index_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 62, 50_000).astype(np.uint64))
    index = alignment.PairIndex(keys)
    assert sorted(index.find(keys).tolist()) == list(range(len(keys)))
    with pytest.raises(KeyError):
        index.find(np.array([1 << 63], np.uint64))
