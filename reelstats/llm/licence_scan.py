"""Licence texts and notices in documents, found through an index of their rarest words.

Each licence is known by a passage and by key phrases within it that any copy must have. The
word of these phrases that fewest documents use is the licence's entry in the index. A document's
words fetch the entries, each with the place where the passage would then start; there the key
phrases are compared word by word, and the share of the passage's other rare words that stand
where they should is the score. All of this is one projection of built-in functions over the
documents; only the counts of licence words are shuffled.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.frames import unused_name

#: What stands between words once A-Z are lower-cased: ASCII other than letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The only characters outside ASCII that turn into ASCII letters when lower-cased.
ASCII_WHEN_LOWERED = ("\u0130", "\u212A")

#: So many of a passage's rarest words decide its score, and this share must be in place.
RARE_WORDS = 8
LEAST_SCORE = 0.5

PLACES = "array<struct<licence: int, label: string, start: int, score: double>>"
_PHRASES = "array<struct<at: int, size: int, words: array<string>>>"
_INDEX = ("array<struct<word: string, licence: int, label: string, at: int, "
          f"phrases: {_PHRASES}, rare: array<struct<word: string, at: int>>>>")


class Licence(NamedTuple):
    """A passage of a licence or notice, and the phrases of it that can't be left out (the
    whole passage, if none are named)."""

    label: str
    passage: str
    phrases: tuple[str, ...] = ()


#: Wording of common public licences and of the notices that refer to them.
LICENCES = [
    Licence("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files the software to deal in the software without "
            "restriction", ("permission is hereby granted free of charge", "to deal in the software")),
    Licence("mit", "spdx license identifier mit"),
    Licence("apache-2", "licensed under the apache license version 2 0 the license you may not use this "
            "file except in compliance with the license",
            ("apache license version 2 0", "you may not use this file")),
    Licence("apache-2", "spdx license identifier apache 2 0"),
    Licence("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met",
            ("redistribution and use in source and binary forms",)),
    Licence("isc", "permission to use copy modify and or distribute this software for any purpose with or "
            "without fee is hereby granted", ("with or without fee is hereby granted",)),
    Licence("gpl", "gnu general public license"),
    Licence("gpl-2", "gnu general public license version 2"),
    Licence("gpl-3", "gnu general public license version 3"),
    Licence("lgpl", "gnu lesser general public license"),
    Licence("agpl", "gnu affero general public license"),
    Licence("mpl-2", "mozilla public license version 2 0"),
    Licence("mpl-2", "mozilla public license v 2 0"),
    Licence("cc-by", "creative commons attribution"),
    Licence("cc-by-sa", "cc by sa"),
    Licence("cc-by-nd", "cc by nd"),
    Licence("cc0", "cc0 1 0 universal"),
    Licence("unlicense", "this is free and unencumbered software released into the public domain",
            ("free and unencumbered software",)),
]


def document_words(text: Column) -> Column:
    """All words of a text in order, lower-cased. NULL has none."""
    text = F.coalesce(text, F.lit(""))
    special = F.contains(text, F.lit(ASCII_WHEN_LOWERED[0])) | F.contains(text, F.lit(ASCII_WHEN_LOWERED[1]))
    lowered = F.when(special, F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return F.array_remove(F.split(lowered, BREAKS), "")


def with_value(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is computed once however often it's used."""
    return F.get(F.transform(F.array(value), use), 0)


def word_documents(docs: DataFrame, words: list[str], text: str) -> dict[str, int]:
    """In how many documents each of ``words`` occurs. The result is no longer than ``words``."""
    found = F.array_intersect(document_words(F.col(text)), F.lit(words))
    # Spark would find the words of explode() twice more, to leave out documents without any.
    counts = docs.select(F.explode_outer(found).alias("word")).groupBy("word").agg(F.count("word").alias("n"))
    return {row.word: row.n for row in counts.collect()}


def _entry(number: int, licence: Licence, documents: dict[str, int]) -> dict:
    passage = licence.passage.split()
    phrases = []
    for phrase in licence.phrases or (licence.passage,):
        words = phrase.split()
        at = next((i for i in range(len(passage)) if passage[i:i + len(words)] == words), None)
        if at is None or not words:
            raise ValueError(f"the passage of {licence.label} doesn't have the phrase {phrase!r}")
        phrases.append({"at": at, "size": len(words), "words": words})
    rarity = lambda at: (documents.get(passage[at], 0), at)
    needed = min((at for p in phrases for at in range(p["at"], p["at"] + p["size"])), key=rarity)
    rare = sorted(range(len(passage)), key=rarity)[:RARE_WORDS]
    return {"word": passage[needed], "licence": number, "label": licence.label, "at": needed, "phrases": phrases,
            "rare": [{"word": passage[at], "at": at} for at in rare]}


def find_licences(docs: DataFrame, licences: list[Licence] = LICENCES, text: str = "text",
                  places: str = "licences", n_words: str = "n_words") -> DataFrame:
    """Add each text's number of words, and all places where a licence stands: its number in
    ``licences``, its label, its first word (from 0) and a score up to 1.

    NULL and empty texts have no words and no places. Repeated rows and other columns pass
    through; if a new column's name is taken, an underscore is added to it.
    """
    vocabulary = sorted({word for licence in licences for word in licence.passage.split()})
    documents = word_documents(docs, vocabulary, text)
    entries = [_entry(i, licence, documents) for i, licence in enumerate(licences)]
    index = F.from_json(F.lit(json.dumps(entries)), _INDEX)
    entry_words = F.lit(sorted({entry["word"] for entry in entries}))

    def places_in(words: Column) -> Column:
        hits = F.array_compact(F.transform(words, lambda word, at: F.when(
            F.array_contains(entry_words, word), at)))

        def in_place(entry: Column, start: Column) -> Column:
            return F.forall(entry.phrases, lambda p: F.slice(words, start + p.at + 1, p.size) == p.words)

        def score(entry: Column, start: Column) -> Column:
            right = F.filter(entry.rare, lambda r: F.get(words, start + r.at) == r.word)
            return F.size(right) / F.size(entry.rare)

        def fetched(at: Column) -> Column:
            entries = F.filter(index, lambda e: (e.word == F.get(words, at)) & (at >= e["at"]))
            entries = F.filter(entries, lambda e: in_place(e, at - e["at"]))
            return F.transform(entries, lambda e: F.struct(
                e.licence.alias("licence"), e.label.alias("label"), (at - e["at"]).alias("start"),
                score(e, at - e["at"]).alias("score")))

        found = F.filter(F.flatten(F.transform(hits, fetched)), lambda p: p.score >= LEAST_SCORE)
        return F.when(F.arrays_overlap(words, entry_words), found.cast(PLACES)).otherwise(
            F.array().cast(PLACES))

    found = with_value(document_words(F.col(text)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), places_in(words).alias("places")))
    result = unused_name(docs, "found")
    places, n_words = unused_name(docs, places), unused_name(docs, n_words)
    return docs.withColumn(result, found).select(
        *docs.columns, F.col(result).n_words.alias(n_words), F.col(result).places.alias(places))
