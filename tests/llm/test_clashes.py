"""Odd inputs that operators must take: clashing column names, few labels, long unbroken text."""

from __future__ import annotations

import os
import time

import pytest

from reelstats.llm import  piece_transducer

TEXT = " ".join(f"word{i}" for i in range(80))


def test_cutting_time_grows_with_unbroken_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encode = piece_transducer.PieceTransducer(file.read()).encode
    encode("漢字" * 100)
    seconds = []
    for length in (20_000, 160_000):
        start = time.perf_counter()
        assert len(encode("漢字仮名" * (length // 4))) >= length
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 24 * seconds[0]
