"""Ranked search of documents by their words, with bit-sliced signatures.

Each document's terms set bits in a Bloom signature.  Signatures of documents of
like size are stored across: one row for each bit, with one bit for each
document.  The rows of a query term, combined, mark every document that holds
the term, and a few others by chance.  Terms that occur several times are marked
again in signatures of their own, so the terms' weights, summed over the marks
and multiplied by the most that each mark can count for, are never below a
document's score.  Only documents whose bound reaches the best scores found so
far are scored exactly.

Slices are built from each batch of texts as it is read, so nothing is stored
and a lost task makes its own again.  Queries are taken in blocks of bounded
size; each block reads the documents twice, for its terms' statistics and for
the search.

Terms are runs of letters and digits; A to Z are lower-cased and every character
beyond ASCII belongs to a term.  Null and empty texts have no terms.  Equal
scores rank by doc_id, those without one last.  Repeated documents and queries
are ranked once each.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.llm.batches import slices
from feedworks.session import new_output_path
from feedworks.sources import tables

BEST = 10
BLOCK_BYTES = 1_000_000
BATCH_ROWS = 2048
PIECE_BYTES = 1_000_000
TERMS_AT_ONCE = 1024
BITS_PER_TERM = 8
LEVELS = (1, 2, 4)  # occurrences from which a term is marked, once more for each level

# A to Z become small letters, and all other ASCII but digits and letters ends a term.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text, counted piece by piece."""
    data, counts, at = (text or b"").translate(_TERM_BYTES), Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        counts.update(data[at:end].split())
        at = end
    return counts


def _places(terms: list[bytes], width: int) -> np.ndarray:
    """The two signature bits of each term."""
    hashes = np.fromiter(map(crc32, terms), np.uint64, len(terms)) * np.uint64(0x9E3779B97F4A7C15)
    return np.stack([hashes >> np.uint64(40), hashes >> np.uint64(16)]).astype(np.int64) & (width - 1)


def bit_slices(documents: list[Counter[bytes]], width: int) -> list[np.ndarray]:
    """For each level, one row of packed bits for each signature bit, with one bit for each document."""
    document = np.repeat(np.arange(len(documents)), [len(counts) for counts in documents])
    places = _places([term for counts in documents for term in counts], width)
    times = np.fromiter((n for counts in documents for n in counts.values()), np.int64, len(document))
    found = []
    for level in LEVELS:
        bits = np.zeros((width, len(documents)), dtype=bool)
        bits[places[:, times >= level], document[times >= level]] = True
        found.append(np.packbits(bits, axis=1))
    return found


class Queries:
    """A block of queries: their terms, how often each query repeats them, and the terms' weights."""

    def __init__(self, texts: list[str | None]):
        counts = [term_counts((text or "").encode()) for text in texts]
        self.terms = list({term: None for own in counts for term in own})
        number = {term: i for i, term in enumerate(self.terms)}
        self.own = [np.array([number[t] for t in own], dtype=np.int64) for own in counts]
        self.times = [np.array(list(own.values()), dtype=np.int64) for own in counts]

    def weigh(self, documents: int, all_terms: int, holding: dict[int, int]) -> None:
        """Sets the weights from the corpus: documents with a term, terms in all, and documents holding each term."""
        self.documents, self.all_terms = documents, all_terms
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(self.terms))]
        self.weights = [np.array(weights, dtype=np.int64)[own] * times for own, times in zip(self.own, self.times, strict=True)]
        self.scored = [
            [(self.terms[i], int(w)) for i, w in zip(own, weight, strict=True) if w]
            for own, weight in zip(self.own, self.weights, strict=True)
        ]


def _counted(times: int, length: int) -> int:
    """What an occurrence count is worth in a document, given its relative length."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class Search:
    """The best documents so far for each query of a block."""

    def __init__(self, queries: Queries, best: int):
        self.queries, self.best = queries, best
        self.found: list[list[tuple]] = [[] for _ in queries.own]  # (score, has an id, -id) of the best, least first

    def add(self, doc_ids: list[int | None], texts: list[bytes | None]) -> None:
        classes: dict[int, list[tuple[int | None, Counter[bytes]]]] = {}
        for doc_id, text in zip(doc_ids, texts, strict=True):
            if counts := term_counts(text):
                classes.setdefault(len(counts).bit_length(), []).append((doc_id, counts))
        for size, documents in classes.items():
            self._search(BITS_PER_TERM << size, documents)

    def _search(self, width: int, documents: list[tuple[int | None, Counter[bytes]]]) -> None:
        queries = self.queries
        first, second = _places(queries.terms, width)
        held = [level[first] & level[second] for level in bit_slices([counts for _, counts in documents], width)]
        lengths = [25 + 75 * counts.total() * queries.documents // queries.all_terms for _, counts in documents]
        often = [max(counts.values()) for _, counts in documents]
        # The most that a term below the next level can count for, less what lower levels have given.
        most = [[_counted(min(n, top - 1), m) for n, m in zip(often, lengths, strict=True)] for top in (*LEVELS[1:], 2**60)]
        worth = np.diff(np.array(most, dtype=np.int64), axis=0, prepend=0)
        for own, weights, scored, found in zip(queries.own, queries.weights, queries.scored, self.found, strict=True):
            bounds = np.zeros(len(documents), dtype=np.int64)
            for at in range(0, len(own), TERMS_AT_ONCE):
                terms, weighed = own[at : at + TERMS_AT_ONCE], weights[at : at + TERMS_AT_ONCE].astype(float)
                for level, each in zip(held, worth, strict=True):
                    marks = np.unpackbits(level[terms], axis=1, count=len(documents))
                    bounds += (weighed @ marks).astype(np.int64) * each
            possible = np.flatnonzero(bounds >= max(1, found[0][0] if len(found) == self.best else 0))
            for i in possible[np.argsort(-bounds[possible])].tolist():
                if len(found) == self.best and bounds[i] < found[0][0]:
                    break
                doc_id, counts = documents[i]
                score = sum(w * _counted(counts[term], lengths[i]) for term, w in scored if term in counts)
                if score:
                    entry = (score, doc_id is not None, -(doc_id or 0))
                    if len(found) < self.best:
                        heapq.heappush(found, entry)
                    else:
                        heapq.heappushpop(found, entry)


def _statistics(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, terms in all, and how many documents hold each of ``terms``, by place."""
    held = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, holding, documents, all_terms = held.value, Counter(), 0, 0
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                if counts := term_counts(text):
                    documents, all_terms = documents + 1, all_terms + counts.total()
                    holding.update(counts.keys() & numbers.keys())
        sums = {-2: documents, -1: all_terms} | {numbers[term]: n for term, n in holding.items()}
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (list(sums), list(sums.values()))], ["term", "n"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(run, "term bigint, n bigint")
    sums = dict(map(tuple, counts.groupBy("term").agg(F.sum("n")).collect()))
    held.destroy()
    return sums.pop(-2, 0), sums.pop(-1, 0), sums


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each query (item_id, text), by rank, with their scores.

    ``block_bytes`` is how much of the queries' text is in memory at a time.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("text").cast("binary"), F.col("doc_id").cast("bigint"))
    queries = queries.select("item_id", "text")
    blocks = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    numbered = queries.repartition(blocks).withColumn("block", F.spark_partition_id()).checkpoint()
    path = new_output_path(spark, "best_documents")
    for block in range(blocks):
        own = numbered.where(F.col("block") == block).withColumn("query", F.monotonically_increasing_id()).checkpoint()
        items = own.select("query", "text").collect()
        asked = Queries([text for _, text in items])
        asked.weigh(*_statistics(docs, asked.terms))
        held = spark.sparkContext.broadcast(asked)
        keys = [query for query, _ in items]

        def run(batches: Iterator[pa.RecordBatch], held=held, keys=keys) -> Iterator[pa.RecordBatch]:
            search = Search(held.value, best)
            for batch in slices(batches, BATCH_ROWS):
                search.add(batch.column(1).to_pylist(), batch.column(0).to_pylist())
            rows = [
                (key, -id_ if known else None, score)
                for key, found in zip(keys, search.found, strict=True)
                for score, known, id_ in found
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

        found = docs.mapInArrow(run, "query bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        ranked.join(own.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score").write.mode(
            "append"
        ).parquet(path)
        held.destroy()
    return spark.read.parquet(path)


def run_best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that each benchmark item's words find first."""
    return best_documents(tables.load(spark, tables_dir, "documents"), tables.load(spark, tables_dir, "benchmark"))
