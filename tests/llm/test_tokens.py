"""Token counts, stores, packing and SentencePiece pieces against the tokenizer libraries."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from reelstats.llm import packing, piece_transducer, token_counts, token_store
from reelstats.llm.tokenizing import TextEncoder, read_text_file

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES = (os.path.join(FOLDER, n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
# Made-up texts: empty, odd white space, special tokens' strings, many scripts, a long one.
TEXTS = [None, "", " ", "Hello, world's  end\n\n x", "a\x1cb <|endoftext|> c", "日本語 🙂 é́", "the cat " * 3000]
ROWS = [(i, t) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3]), (None, "no id")]
texts = st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n\t'saté<|>12"), max_size=40)


def library(path: str):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(texts)
def test_cached_encoders_agree_with_the_libraries(text):
    words, counts, pieces, reference = encoders()
    assert np.frombuffer(words.encode(text), words.dtype).tolist() == library_words(text)
    assert counts.count(text) == len(library_bytes(text))
    assert pieces.encode(text) == reference.encode(text)
    assert pieces.decode(pieces.encode(text)) == reference.decode(reference.encode(text))


_made = []


def encoders():
    if not _made:
        with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
            model = file.read()
        _made.extend([TextEncoder(read_text_file(WORDS)), token_counts.TokenCounter(read_text_file(BYTES), {"a": 1}),
                      piece_transducer.PieceTransducer(model),
                      sentencepiece.SentencePieceProcessor(model_proto=model)])
    return _made


library_words, library_bytes = library(WORDS), library(BYTES)


@settings(max_examples=100, deadline=None)
@given(st.lists(texts | st.sampled_from(["it's 'tis 7's", "we've!'ll", "''s", ".'d 12", "l'él're"]), max_size=8))
def test_texts_encoded_together_agree_with_the_library(rows):
    words = encoders()[0]
    found = words.encode_all([None, *rows])
    assert [np.frombuffer(ids, words.dtype).tolist() for ids in found] == [[], *map(library_words, rows)]


def test_rare_words_of_many_texts_are_encoded_in_one_call():
    words = TextEncoder(read_text_file(WORDS))
    words.encode = words.ranks.encode = None
    # Made-up words, each in one text only.
    rows = [" ".join(f"{a}{b}ix{n}, {b}{a}" for a in "bcdf" for b in "aeiou") for n in range(50)]
    found = words.encode_all(rows)
    assert [np.frombuffer(ids, words.dtype).tolist() for ids in found] == list(map(library_words, rows))


@given(st.lists(st.lists(st.integers(0, 2**32 - 1)), min_size=1))
def test_packed_rows_come_back(rows):
    ranks, counts = np.array([n for row in rows for n in row], np.uint32), np.array([*map(len, rows)])
    control, data = token_store.pack_rows(ranks, counts)
    assert list(zip(control, data)) == [token_store.pack_ranks(np.array(row, np.uint32)) for row in rows]
    assert token_store.unpack_rows(b"".join(control), b"".join(data), counts).tolist() == ranks.tolist()


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_packed_ranks_come_back(ranks):
    control, data = token_store.pack_ranks(np.array(ranks, np.uint32))
    assert len(control) == -(-len(ranks) // 4)
    assert token_store.unpack_ranks(control, data, len(ranks)).tolist() == ranks


def test_merged_pieces_are_cut_without_trying_all_neighbours():
    """Of a lattice's pieces, only those along the path and the ones tried just before are compared."""
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        pieces = piece_transducer.PieceTransducer(file.read())
    ids = pieces.encode("unbelievably" * 20)
    assert ids == encoders()[3].encode("unbelievably" * 20)
    assert len(pieces.stay_apart) <= len(set(zip(ids, ids[1:]))) + 5


def test_new_words_of_a_text_are_encoded_in_one_call():
    words = TextEncoder(read_text_file(WORDS))
    encode, calls = words.ranks.encode, []
    words.ranks.encode = lambda text: calls.append(text) or encode(text)
    # Made-up words, some of which are cut.
    text = " ".join(f"{a}{b}ix{end}" for a in "bcdf" for b in "aeiou" for end in ("", ",", "'s", "7"))
    for _ in range(2):
        assert np.frombuffer(words.encode(text), words.dtype).tolist() == library_words(text)
    assert len(calls) == 1


def test_texts_are_encoded_once_for_ids_and_decoding():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        pieces = piece_transducer.PieceTransducer(file.read())
    encode, calls = pieces.encode, []
    pieces.encode = lambda text: calls.append(text) or encode(text)
    expected = [encoders()[3].encode(t or "") for t in TEXTS]
    assert [pieces.encode_all(pa.array(TEXTS)).to_pylist() for _ in range(2)] == [expected] * 2
    assert len(calls) == len(TEXTS)
    assert pieces.encode_all(pa.array(TEXTS[3:])).to_pylist() == expected[3:]


def test_arrays_decode_together_as_one_by_one():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        pieces = piece_transducer.PieceTransducer(file.read())
    rows = pa.array([pieces.encode(t) if t else None for t in TEXTS * 3], pa.list_(pa.int32()))
    assert pieces.decode_all(rows) == [t or "" for t in TEXTS * 3]
    assert pieces.decode_all(rows.slice(3, 5)) == [t or "" for t in (TEXTS * 3)[3:8]]
