"""Conversation repair against every possible sequence of edits on short conversations."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.llm import conversation_repair as repair

SHAPE = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def all_repairs(codes):
    """(cost, edits, initials) of every way to edit the rows, with up to two turns inserted
    at each place."""
    found = [(0, "", "")]
    for code in [*codes, None]:
        for _ in range(2):
            found += [(c + 2, e + "I", i + r) for c, e, i in found for r in "ua" if not e.endswith("II")]
        if code is None:
            break
        fault, initial = code // 4, repair.INITIALS[code % 4]
        after = [(c + 3, e + "D", i) for c, e, i in found]
        if fault in (repair.FINE, repair.TRUNCATED):
            extra = int(fault == repair.TRUNCATED)
            after += [(c + extra, e + "K", i + initial) for c, e, i in found]
            after += [(c + 2 + extra, e + "R", i + r) for c, e, i in found for r in "ua"]
        found = list(set(after))
    return [(c, e) for c, e, i in found if SHAPE.fullmatch(i)]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 15), max_size=3))
def test_cheapest_edits_equal_brute_force(codes):
    steps = list(repair.cheapest_steps(bytes([*codes, repair.END])))
    assert (sum(s.cost for s in steps), "".join(s.edits for s in steps)) == min(all_repairs(codes))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 15), max_size=60))
def test_long_conversations_equal_a_table_of_all_prefixes(codes):
    """Every prefix's best edit string for each state, kept whole."""
    best = {repair.NOTHING: (0, "")}
    for code in [*codes, repair.END]:
        after = {}
        for state, (cost, edits) in best.items():
            for target, step in repair.steps(code)[state].items():
                option = cost + step.cost, edits + step.edits
                after[target] = min(after.get(target, option), option)
        best = after
    steps = list(repair.cheapest_steps(bytes([*codes, repair.END])))
    assert (sum(s.cost for s in steps), "".join(s.edits for s in steps)) == best[repair.NOTHING]
