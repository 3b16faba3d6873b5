"""Quality rules, near-duplicates and toxicity on small made-up documents."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from reelstats.llm import  toxicity

SCHEMA = "doc_id long, text string, source string, kept string"


def prose(seed: int, words: int = 80) -> list[str]:
    """Made-up words, different for each seed."""
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghij") for _ in range(6)) for _ in range(words)]


def similarity(a: str, b: str, size: int = 5) -> float:
    one, two = ({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} for w in (a.split(), b.split()))
    return len(one & two) / len(one | two)


def test_toxicity_features_take_little_memory_for_many_texts():
    texts = toxicity.pa.array(["some plain words, YOU said! " * 100] * 3000)
    tracemalloc.start()
    rows = sum(len(toxicity.features(part, np.zeros(0, np.uint64))) for part in toxicity.tb.slices(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 3000 and peak < 100e6
