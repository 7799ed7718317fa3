"""Toxicity scores from a weighted lexicon.

Texts are folded first: compatible forms such as full-width letters, letters of
other scripts that look like Latin ones, digits and signs that stand for
letters, lower case, and anything but letters as spaces.  The lexicon holds
beginnings of words, and whole words of two or three letters, that labelled
toxic documents use far more often than clean ones, with the log of that ratio
as weight.  An
Aho-Corasick automaton finds the longest entry at every word.  Exception
phrases are entries without weight, so where one applies, it wins over the
shorter word inside it.  The sum of weights, taken by itself and against the
length of the text, gives a probability.

The lexicon is learnt on one half of a sample of labelled documents, and the
probability on the other.  Null and empty texts have no words and get the score
of a document without any entry.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import normalize

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from feedworks.llm.batches import append_column, slices
from feedworks.llm.folds import held_out
from feedworks.sources import tables

SAMPLE = 12_000
PREFIXES = range(4, 11)
WHOLE = range(2, 4)
LEAST_DOCUMENTS = 5
LEAST_RATIO = 3.0
ERRORS = 3.0
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "sore loser", "stupid question")

# Letters of other scripts that look like Latin ones, and digits and signs used in place of letters.
_ALIKE = dict(zip("аеорсухікјѕԁɡһӏмтнвνοαρτιυκ013457@$", "aeopcyxikjsdghlmthbvoaptiukoieastas", strict=True))
# Capitals can look like another letter than their small forms do.
_ALIKE |= dict(zip("АЕОРСУХІКЈЅԀҺӀМТНВΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxikjsdhlmthbabezhikmnoptyx", strict=True))


class _Folding(dict):
    """Translation by code point: look-alikes to Latin letters, whatever is no letter to a space."""

    def __missing__(self, code: int) -> int | str:
        char = chr(code)
        self[code] = found = _ALIKE.get(char, char.lower() if char.isalpha() else " ")
        return found


_FOLDING = _Folding({0x200B: None, 0x200C: None, 0x200D: None, 0xAD: None})


def fold(text: str | None) -> str:
    """The text as it is matched, with a space before every word."""
    return " " + normalize("NFKC", text or "").translate(_FOLDING)


def _beginnings(text: str | None) -> set[str]:
    words = set(fold(text).split())
    return {f" {w[:n]}" for w in words for n in PREFIXES if n <= len(w)} | {f" {w} " for w in words if len(w) in WHOLE}


def _spaced(text: str) -> str:
    """``text`` with two spaces for one, so that a word's end and the next word's start can both match."""
    return text.replace(" ", "  ")


@dataclass
class ToxicityModel:
    """Weights by entry, and the coefficients of the probability."""

    entries: dict[str, float]
    coefficients: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(f" {_spaced(entry.strip())}{' ' * entry.endswith(' ')}", weight)
        found.make_automaton()
        return found

    def probability(self, sums: np.ndarray, words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(sums, words) @ self.coefficients, -30, 30)))


def features(sums: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the probability depends on: the sum of weights alone and for the text's length."""
    return np.stack([np.ones(len(sums)), np.log1p(sums), np.log1p(100 * sums / (words + 20)), np.log1p(words) / 10], axis=1)


def _sums(texts: list[str | None], automaton: ahocorasick.Automaton) -> tuple[np.ndarray, np.ndarray]:
    """The sum of weights and the number of words of each text."""
    folded = [fold(t) for t in texts]
    sums = [sum(w for _, w in automaton.iter_long(_spaced(f"{t} "))) if len(automaton) else 0.0 for t in folded]
    return np.array(sums, dtype=float), np.array([len(t.split()) for t in folded], dtype=float)


def _count_entries(docs: DataFrame, only: set[str] | None = None) -> DataFrame:
    """How many documents use each beginning of a word, by label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            counts: Counter = Counter()
            for label, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = _beginnings(text)
                counts.update((entry, label) for entry in (found if only is None else found & only))
            if counts:
                entries, labels = zip(*counts, strict=True)
                columns = [pa.array(entries), pa.array(labels, pa.int32()), pa.array(list(counts.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["entry", "toxic", "n"])

    counted = docs.select("toxic", "text").mapInArrow(run, "entry string, toxic int, n bigint")
    return counted.groupBy("entry", "toxic").agg(F.sum("n").alias("n"))


def _lexicon(docs: DataFrame) -> dict[str, float]:
    """Entries whose ratio of use in toxic to clean documents is surely above ``LEAST_RATIO``."""
    sizes = dict(docs.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    often = _count_entries(docs.where("toxic = 1")).where(F.col("n") >= max(LEAST_DOCUMENTS, toxic // 200))
    used = {entry: n for entry, _, n in often.collect()}
    other = {entry: n for entry, _, n in _count_entries(docs.where("toxic = 0"), set(used)).collect()} if used else {}
    entries = {}
    for entry, a in used.items():
        b = other.get(entry, 0)
        weight = np.log((a + 0.5) / (toxic + 1)) - np.log((b + 0.5) / (clean + 1))
        if weight - ERRORS * np.sqrt(1 / (a + 0.5) + 1 / (b + 0.5)) > np.log(LEAST_RATIO):
            entries[entry] = float(weight)
    return entries


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Coefficients of a logistic regression, by Newton's method."""
    found = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (p - y) + ridge * found
        found -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(found)), slope)
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learns from at most ``sample`` labelled documents, chosen by a hash of their ids.

    Labels are joined by doc_id; null labels, ids and texts teach nothing.
    """
    mixed = F.xxhash64("doc_id")
    chosen = labels.select("doc_id", "toxic").dropna().orderBy(mixed, "doc_id", "toxic").limit(sample)
    known = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
    known = known.select(F.col("toxic").cast("int").alias("toxic"), "text", (mixed % 2 == 0).alias("first")).checkpoint()
    entries = _lexicon(known.where("first"))
    entries |= {f" {phrase}": 0.0 for phrase in exceptions}
    model = ToxicityModel(entries, np.zeros(4))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in slices(batches):
            found = _sums(batch.column(1).to_pylist(), automaton)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], ["toxic", "sum", "words"])

    second = known.where("not first").select("toxic", "text").mapInArrow(run, "toxic int, sum double, words double")
    rows = np.array([tuple(r) for r in second.collect()], dtype=float).reshape(-1, 3)
    model.coefficients = _logistic(features(rows[:, 1], rows[:, 2]), rows[:, 0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the probability that each text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        automaton = shared.value.automaton()
        for batch in texts:
            yield pa.array(shared.value.probability(*_sums(batch.column(0).to_pylist(), automaton)))

    return append_column(docs, StructField(column, DoubleType()), run, keep=keep)


def toxicity_report(docs: DataFrame, labels: DataFrame, held: Column | None = None) -> DataFrame:
    """Per document: whether it was held out of learning, its score, and 1 if the score is at least one half."""
    held = held_out() if held is None else held
    model = fit_toxicity(docs, labels.where(~held))
    scored = score_toxicity(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity_report(tables.load(spark, tables_dir, "documents"), tables.load(spark, tables_dir, "labels"))
