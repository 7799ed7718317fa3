"""Language identification by the nearest centroid.

A text becomes a vector of its one- to three-letter sequences, hashed into a
fixed number of buckets, weighted by how rare each bucket is among all training
documents (TF-IDF) and scaled to length one.  Each language has several
centroids, clustered from a sample of its documents.  A text gets the language
of the centroid with the largest cosine; one that is further from its centroid
than nearly all documents the centroid was made of is marked as rejected.

Texts without any letter, and null ones, are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from feedworks.llm.batches import append_column, slices
from feedworks.llm.folds import drawn, held_out
from feedworks.sources import tables

BUCKETS = 4096
CENTROIDS = 4
SAMPLE = 1_000
REJECTED_SHARE = 0.01
UNKNOWN = "und"

GUESS = StructType(
    [StructField("lang", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
)
_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])


def letter_counts(texts: list[str | None]) -> np.ndarray:
    """Counts of hashed letter sequences, one row per text; a text without letters has none.

    Anything between words counts as one space.
    """
    parts = [np.frombuffer(f" {(t or '').lower()} ".encode("utf-32-le", "replace"), np.uint32) for t in texts]
    chars = np.concatenate([*parts, np.zeros(0, np.uint32)])
    row = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    letter = _LETTER[chars]
    keep = letter | np.append(True, letter[:-1] | (np.diff(row) != 0))[: len(letter)]
    chars, row, letter = np.where(letter, chars, 32)[keep].astype(np.uint64), row[keep], letter[keep]
    total = np.zeros(len(parts) * BUCKETS)
    code = np.zeros(len(chars), dtype=np.uint64)
    for n in range(3):
        size = max(0, len(chars) - n)
        code = code[:size] * np.uint64(0x1F3D5B79) + chars[n:]
        inside = (row[:size] == row[n:]) & (letter[:size] | letter[n:])
        bucket = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
        total += np.bincount((row[:size] * BUCKETS + bucket)[inside], minlength=len(total))
    return total.reshape(len(parts), BUCKETS).astype(np.float32)


def vectors(texts: list[str | None], rarity: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; zero for a text without letters."""
    found = np.log1p(letter_counts(texts)) * rarity
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def cluster(points: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """``k`` centroids of length one by cosine, and the centroid of each point.

    Starts from the first point and then from whatever is furthest from the
    centroids so far.
    """
    centroids = points[:1]
    while len(centroids) < min(k, len(points)):
        centroids = np.vstack([centroids, points[(points @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (points @ centroids.T).argmax(axis=1)
        centroids = np.stack([points[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centroids)])
        centroids = centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids, (points @ centroids.T).argmax(axis=1)


@dataclass
class LanguageModel:
    """Weights of the buckets, and for each centroid its language, vector and lowest usual cosine."""

    rarity: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray


def _rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each bucket over all of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, documents = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in slices(batches, 64):
            used += (letter_counts(batch.column(0).to_pylist()) > 0).sum(axis=0)
            documents += batch.num_rows
        columns = [pa.array(np.arange(BUCKETS + 1)), pa.array(np.append(used, documents))]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "n"])

    counted = docs.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS + 1)
    for bucket, n in counted.collect():
        counts[bucket] = n
    return np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32) + 1


def fit_languages(docs: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learns from ``text`` and ``lang``; rows without either teach nothing.

    Bucket weights come from all documents, centroids from about ``sample``
    different texts of each language, however often each is repeated.
    """
    known = docs.select("text", "lang").dropna()
    rarity = _rarity(known)
    different = F.approx_count_distinct(F.xxhash64("text"))
    share = known.groupBy("lang").agg((F.lit(sample) / different).alias("share"))
    chosen = known.join(F.broadcast(share), "lang").where(drawn(F.col("share"))).select("lang", "text").distinct()

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(rows["text"])
        points = np.concatenate([vectors(texts[i : i + 64], rarity) for i in range(0, len(texts), 64)])
        points = points[points.any(axis=1)]
        if not len(points):
            return pd.DataFrame({"lang": [], "centroid": [], "floor": []})
        found, own = cluster(points, centroids)
        near = (points * found[own]).sum(axis=1)
        floors = [float(np.quantile(near[own == i], REJECTED_SHARE)) if (own == i).any() else 1.0 for i in range(len(found))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(found.astype(float)), "floor": floors})

    fitted = chosen.groupBy("lang").applyInPandas(fit, "lang string, centroid array<double>, floor double")
    rows = sorted(fitted.collect())
    vectors_ = np.array([r.centroid for r in rows], dtype=np.float32).reshape(-1, BUCKETS)
    return LanguageModel(rarity, [r.lang for r in rows], vectors_, np.array([r.floor for r in rows]))


def identify_languages(docs: DataFrame, model: LanguageModel, column: str = "guess", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the language of each text, the cosine to its centroid, and whether that is too far."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = [pa.field("lang", pa.string()), pa.field("score", pa.float64()), pa.field("rejected", pa.bool_())]

    def run(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in texts:
            langs, scores, rejected = [], [], []
            for part in slices(iter([batch]), 64):
                found = vectors(part.column(0).to_pylist(), known.rarity)
                near = found @ known.centroids.T if known.languages else np.zeros((len(found), 1))
                best = near.argmax(axis=1)
                score = np.clip(near.max(axis=1), 0, 1).astype(float)
                read = found.any(axis=1) & bool(known.languages)
                langs += [known.languages[b] if r else UNKNOWN for b, r in zip(best, read, strict=True)]
                scores += np.where(read, score, 0.0).tolist()
                rejected += [not r or s < known.floors[b] for b, r, s in zip(best, read, score, strict=True)]
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores), pa.array(rejected, pa.bool_())], fields=kinds)

    return append_column(docs, StructField(column, GUESS), run, keep=keep)


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: whether it was held out of learning, its language, the cosine, and whether that is too far."""
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select(
        "doc_id", held_out().alias("held_out"), F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.rejected"
    )


def run_language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document."""
    return language_report(tables.load(spark, tables_dir, "documents"))
