"""Toxicity scores from boosted trees over a few dense features.

Features are densities of insults (a word list, and word stems learned from labelled texts,
which also reach other languages and inflected forms), their closeness to second-person
pronouns, and rates of capitals, exclamation marks and obfuscated spellings. Isotonic
regression on rows that the trees didn't see turns their output into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm import textbatch as tb
from reelstats.llm.frames import saved, unused_name

#: The model is fitted on this many labelled rows at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
#: Of these, the share kept from the trees to calibrate their output.
#: Calibration needs so many rows of each label.
CALIBRATION_ROWS = 5
CALIBRATION_SHARE = 0.3
TREES, DEPTH = 20, 3
STEM_BYTES = (5, 6, 7)
#: Words between an insult and a second-person pronoun that is taken to be its target.
NEAR_WORDS = 5

#: Plain English insults.
INSULTS = """
    asshole bastard bitch clown coward cretin crap creep cunt damn degenerate dickhead dirtbag
    disgusting dumb dumbass failure fool freak fuck fucking garbage hate hideous idiot idiotic
    imbecile jerk kill lame liar loser lunatic maggot moron moronic nasty parasite pathetic pig
    prick psycho rat repulsive retard scum shit shut sick slut stupid suck trash ugly useless
    vermin vile whore worthless
""".split()
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself youre u ur du dich dir dein deine deiner euch euer ihr tu toi te ton
    ta tes vous votre vos tú ti tuyo usted ustedes vosotros
""".split()
#: What digits and signs stand for in obfuscated spellings.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

FEATURES = ("words", "insults", "insult_rate", "stems", "stem_rate", "aimed_rate", "second_person_rate",
            "capital_words_rate", "capitals_rate", "exclamation_rate", "obfuscated_rate")

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SIGN = np.zeros(256, dtype=bool)
_SIGN[[ord(c) for c in "0134579@$*"]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
for _sign, _letter in LOOKALIKES.items():
    _PLAIN[ord(_sign)] = ord(_letter)


def _word_hashes(words: list[str]) -> np.ndarray:
    texts = next(tb.slices(pa.array(words)))
    return np.sort(tb.span_hashes(texts.data, texts.offsets[:-1], texts.offsets[1:]))


_INSULTS, _SECOND_PERSON = _word_hashes(INSULTS), _word_hashes(SECOND_PERSON)


def _stems(texts: tb.Texts, words: tb.Spans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length: the indexes of words that are longer, and their stems' hashes."""
    for length in STEM_BYTES:
        at = np.flatnonzero(words.end - words.start >= length)
        start = words.start[at]
        yield at, tb.span_hashes(texts.data, start, start + length)


def features(texts: tb.Texts, stems: np.ndarray) -> np.ndarray:
    """One row of `FEATURES` for each text; ``stems`` are sorted hashes of toxic stems."""
    low = tb.lower_ascii(texts)
    words = tb.words(low, _LETTER | _SIGN)
    hashes = tb.span_hashes(_PLAIN[low.data], words.start, words.end)
    signs = np.concatenate(([0], np.cumsum(_SIGN[texts.data])))
    capital = np.concatenate(([0], np.cumsum((texts.data >= 65) & (texts.data <= 90))))
    length = words.end - words.start
    with_sign = signs[words.end] - signs[words.start]
    insult = np.isin(hashes, _INSULTS)
    stem = np.zeros(len(hashes), dtype=bool)
    for at, found in _stems(low, words):
        stem[at[np.isin(found, stems)]] = True
    person = np.isin(hashes, _SECOND_PERSON)
    people = np.concatenate(([0], np.cumsum(person)))
    every = np.arange(len(hashes))
    row_start = np.searchsorted(words.row, np.arange(texts.rows + 1))
    around = (people[np.minimum(every + NEAR_WORDS + 1, row_start[1:][words.row])]
              - people[np.maximum(every - NEAR_WORDS, row_start[:-1][words.row])]) > 0
    count = lambda marks: np.bincount(words.row[marks], minlength=texts.rows).astype(float)
    n = np.maximum(1, np.bincount(words.row, minlength=texts.rows))
    size = np.maximum(1, np.diff(texts.offsets))
    loud = np.concatenate(([0], np.cumsum(texts.data == ord("!"))))
    insults, stemmed = count(insult), count(stem)
    return np.stack([
        np.log1p(n), insults, insults / n, stemmed, stemmed / n, count((insult | stem) & around) / n,
        count(person) / n, count((length > 1) & (capital[words.end] - capital[words.start] == length)) / n,
        np.diff(capital[texts.offsets]) / size, np.diff(loud[texts.offsets]) / size,
        count((with_sign > 0) & (with_sign < length)) / n], axis=1)


class ToxicityModel(NamedTuple):
    """A fitted model. Without both labels to learn from, every score is ``constant``; with too
    few rows of a label to calibrate on, scores are the trees' own probabilities."""

    stems: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float

    def score(self, docs: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """Add each text's probability of being toxic; NULL counts as empty text.

        Other columns pass through. If ``name`` is taken, an underscore is added to it.
        """
        name = unused_name(docs, name)
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.constant))
        return _scored(self.trees, self.calibration, _with_features(docs, text, self.stems, name), name)


def _with_features(docs: DataFrame, text: str, stems: np.ndarray, name: str) -> DataFrame:
    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        rows = [row for texts in tb.slices(column) for row in features(texts, stems)]
        return pa.array(rows, pa.list_(pa.float64()))

    return docs.withColumn(name, array_to_vector(measure(F.col(text))))


def _scored(trees: GBTClassificationModel, calibration: IsotonicRegressionModel | None,
            docs: DataFrame, name: str) -> DataFrame:
    raw = unused_name(docs, "probability")
    scored = (trees.setFeaturesCol(name).setProbabilityCol(raw).setRawPredictionCol("")
              .setPredictionCol("").transform(docs)
              .withColumn(name, vector_to_array(raw)[1]).drop(raw))
    if calibration is None:
        return scored
    return (calibration.setFeaturesCol(name).setPredictionCol(raw).transform(scored)
            .withColumn(name, F.col(raw)).drop(raw))


def toxic_stems(rows: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """Hashes of word stems that stand in toxic texts far more often than chance allows.

    ``rows`` has `text` and `toxic`; the counts are those of its rows.
    """
    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.uint64)]
        for batch in batches:
            for texts in tb.slices(batch.column(0)):
                low = tb.lower_ascii(texts)
                words = tb.words(low, _LETTER | _SIGN)
                for at, hashes in _stems(low, words):
                    found.append(np.unique(np.rec.fromarrays([words.row[at], hashes])).f1 if len(at) else hashes)
        stem, n = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(stem.view(np.int64)), pa.array(n)], ["stem", "n"])

    def counted(label: int, name: str) -> DataFrame:
        return (rows.where(F.col("toxic") == label).select("text").mapInArrow(stems, "stem long, n long")
                .groupBy("stem").agg(F.sum("n").alias(name)))

    if not toxic or not clean:
        return np.zeros(0, np.uint64)
    in_toxic = saved(counted(1, "n"), "toxic-stems")
    # By chance, about one stem stands in so many toxic texts and in no others.
    least = math.log(max(2, in_toxic.count())) / math.log((toxic + clean) / toxic)
    kept = (in_toxic.where(F.col("n") >= least).join(counted(0, "others"), "stem", "left")
            .where(F.coalesce("others", F.lit(0)) / clean <= 0.02 * F.col("n") / toxic).select("stem").toArrow())
    return np.sort(kept["stem"].to_numpy().view(np.uint64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                 text: str = "text") -> ToxicityModel:
    """Fit a model on the texts that ``labels`` (`doc_id`, `toxic` 0 or 1) marks.

    At most `TRAINING_ROWS` labelled documents are used. Repeated labels count once, as
    toxic if any says so; NULL labels are ignored. Labels of one kind only, or none, give
    every text the same score. Empty tables are fine.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    # The choice is bounded, so it can be sent to where the texts are.
    rows = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
                 .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "toxicity-training")
    counts = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), None, None, float(toxic > 0))
    stems = toxic_stems(rows, toxic, clean)
    measured = saved(_with_features(rows, "text", stems, "features").select(
        "features", F.col("toxic").cast("double").alias("toxic"),
        (F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(100)) < 100 * CALIBRATION_SHARE)
        .alias("held")), "toxicity-features")
    learner = GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, seed=7)
    held = {r.toxic: r["count"] for r in measured.where("held").groupBy("toxic").count().collect()}
    if min(held.get(0.0, 0), held.get(1.0, 0)) < CALIBRATION_ROWS:
        return ToxicityModel(stems, learner.fit(measured), None, toxic / (toxic + clean))
    trees = learner.fit(measured.where("not held"))
    raw = trees.transform(measured.where("held")).select(
        "toxic", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(raw)
    return ToxicityModel(stems, trees, calibration, toxic / (toxic + clean))
