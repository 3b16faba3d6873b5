"""Listing pages and lookups that arrive in any order, and records out of broken files."""

from __future__ import annotations

import json
from datetime import datetime
from reelstats.sources import recovery
from reelstats.streaming import collect


# Pages, lookups and files are made up for these tests.
def page(number, day, *videos):
    items = [((("media#video", v, None)), ("2024-01-01T00:00:00Z", "c", v, "", "", "")) for v in videos]
    return number, datetime(2024, 3, day), "c", None, None, None, items


def lookup(number, day, video, views):
    return number, datetime(2024, 3, day), video, "e", [(video, (views, "1", None, None))]


def test_an_array_cut_anywhere_gives_the_objects_before_the_cut():
    objects = ['{"video_id": "a]}", "n": [1, {"x": null}]}', "{}", '{"t": "\\"{", "v": -1.5e3}']
    text = "\n[ " + " ,\n".join(objects) + " ]"
    ends = [text.index(o) + len(o) for o in objects]
    for cut in range(len(text) + 1):
        complete = [o for o, end in zip(objects, ends) if end <= cut]
        assert recovery.leading_objects(text[:cut]) == complete
        # What follows a fault doesn't count, whatever it looks like.
        assert recovery.leading_objects(text[:cut] + "\x00" + text[cut:]) == complete


def test_values_that_are_not_json_end_an_array():
    for fault in ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', "[{}]", "7", ""]:
        assert recovery.leading_objects('[{"b": 2}, ' + fault + ', {"c": 3}]') == ['{"b": 2}']
    assert recovery.leading_objects('[{"a": ' + "9" * 5000 + "}, {") == ['{"a": ' + "9" * 5000 + "}"]
