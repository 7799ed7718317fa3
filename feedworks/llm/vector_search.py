"""Exact nearest vectors by inner product, read from sorted lists.

Every block of vectors is kept as one sorted list for each dimension.  A query
reads each list from the end that adds most to its score, and never looks up a
vector elsewhere.  What has been read of a vector, and the last value read from
each list for the rest, bound its score from both sides.  Reading stops once
few vectors can still be among the best, and only their scores are worked out.
The best scores so far go along from block to block, so later blocks stop early.

Queries may grow with the vectors, so they are taken in blocks of bounded size;
each is searched in every vector, and its finds are stored before the next one
is read.

Vectors that are null, have no id, or hold null or non-finite components take no
part.  Vectors are only compared with queries of their own length.  A query is
never compared with vectors of its own id, and repeated queries are answered
once each.  Equal scores rank by id.  Scores have to fit into 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.llm.batches import slices
from feedworks.session import new_output_path
from feedworks.sources import tables

BEST = 5
STEPS = 256
QUERY_EVERY = 50
QUERY_VALUES = 4_000_000
LIST_ROWS = 4096
QUERIES_AT_ONCE = 1024
DEPTHS = (0.5, 0.75, 1.0)
FEW = 0.05

_NOTHING = -(2**62)  # below every score, and the same as a float and as an integer


def _number_type(a: np.ndarray, b: np.ndarray) -> type:
    """Floats, which multiply fast, if they hold every possible score exactly."""
    largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (a, b)]
    return np.float64 if largest[0] * largest[1] * a.shape[1] < 2**53 else np.int64


class SortedLists:
    """A block of vectors as one sorted list of (value, vector) for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def possible(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, best: int) -> tuple[np.ndarray, ...]:
        """(query, vector, score) of all that may be among a query's ``best`` and reach its ``least`` score."""
        rows, dims = self.vectors.shape
        kind = _number_type(queries, self.vectors)
        # Positive weights read their lists from the top, negative ones from the bottom.
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(kind)
        known = np.repeat(np.hstack([self.values[0], self.values[-1]]).astype(kind)[None], rows, axis=0)
        read = np.zeros(known.shape, dtype=bool)
        own = query_ids[:, None] == self.ids
        start = 0
        for depth in DEPTHS:
            stop = max(1, int(rows * depth))
            for side, part in ((slice(0, dims), slice(rows - stop, rows - start)), (slice(dims, None), slice(start, stop))):
                np.put_along_axis(known[:, side], self.order[part], self.values[part].astype(kind), axis=0)
                np.put_along_axis(read[:, side], self.order[part], True, axis=0)
            last_read = np.hstack([self.values[rows - stop], self.values[stop - 1]]).astype(kind)
            upper = weights @ np.where(read, known, last_read).T
            lower = weights @ known.T
            upper[own] = lower[own] = _NOTHING
            bar = least.astype(kind)
            if rows >= best:
                bar = np.maximum(bar, np.partition(lower, rows - best, axis=1)[:, rows - best])
            near = (upper >= bar[:, None]) & ~own
            start = stop
            if near.mean() <= FEW:
                break
        query, row = np.nonzero(near)
        if start == rows:
            return query, row, upper[near].astype(np.int64)
        scores = np.empty(len(query), dtype=np.int64)
        for at in range(0, len(query), 100_000):
            part = slice(at, at + 100_000)
            scores[part] = np.einsum("ij,ij->i", queries[query[part]], self.vectors[row[part]])
        return query, row, scores


class Best:
    """The best vectors so far of each of a set of queries."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, best: int):
        self.query_ids, self.queries, self.best = query_ids, queries, best
        self.least = np.full(len(queries), _NOTHING)
        self.found = np.zeros((3, 0), dtype=np.int64)  # query, vector's id, score

    def search(self, lists: SortedLists) -> None:
        new = [self.found]
        for at in range(0, len(self.queries), QUERIES_AT_ONCE):
            part = slice(at, at + QUERIES_AT_ONCE)
            query, row, score = lists.possible(self.query_ids[part], self.queries[part], self.least[part], self.best)
            new.append(self._ranked(np.stack([query + at, lists.ids[row], score])))
        self.found = self._ranked(np.hstack(new))
        query, _, score = self.found
        full = np.flatnonzero(np.bincount(query, minlength=len(self.least)) == self.best)
        self.least[full] = score[np.searchsorted(query, full, side="right") - 1]

    def _ranked(self, found: np.ndarray) -> np.ndarray:
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        return found[:, rank < self.best]


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(components, ids, vectors) of a batch of ids and lists."""
    sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes).tolist():
        part = batch.filter(pa.array(sizes == size))
        vectors = part.column(1).flatten().to_numpy(zero_copy_only=False)
        yield size, part.column(0).to_numpy(zero_copy_only=False), vectors.reshape(part.num_rows, size)


def _whole(vectors: DataFrame) -> DataFrame:
    """Ids and vectors of the rows that have both."""
    complete = F.forall("vector", lambda x: x.isNotNull())
    return vectors.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")).where(
        F.col("vec_id").isNotNull() & complete
    )


def nearest_vectors(queries: DataFrame, vectors: DataFrame, best: int = BEST, block_values: int = QUERY_VALUES) -> DataFrame:
    """The ``best`` vectors for each query, by rank.

    Both sides have ``vec_id`` and an integer ``vector``.  ``block_values`` is
    how many components of queries are in memory at a time.
    """
    spark = queries.sparkSession
    queries = _whole(queries)
    blocks = (queries.agg(F.sum(F.size("vector"))).first()[0] or 0) // block_values + 1
    numbered = queries.repartition(blocks).withColumn("block", F.spark_partition_id()).checkpoint()
    path = new_output_path(spark, "nearest_vectors")
    for block in range(blocks):
        rows = numbered.where(F.col("block") == block).select("vec_id", "vector").toArrow().combine_chunks()
        sets = [x for batch in rows.to_batches() for x in _by_length(batch)]
        held = spark.sparkContext.broadcast(sets)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            found = {size: Best(ids, own, best) for size, ids, own in held.value}
            for batch in slices(batches, LIST_ROWS):
                for size, ids, own in _by_length(batch):
                    if size in found:
                        found[size].search(SortedLists(ids, own))
            for size, one in found.items():
                query, ids, scores = one.found
                columns = (np.full(len(query), size), query, one.query_ids[query], ids, scores)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        names = ["size", "query", "query_id", "vec_id", "score"]
        found = _whole(vectors).mapInArrow(run, ", ".join(f"{n} bigint" for n in names))
        order = Window.partitionBy("size", "query").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
        held.destroy()
    return spark.read.parquet(path)


def in_steps(vectors: DataFrame, column: str = "embedding", steps: int = STEPS) -> DataFrame:
    """Ids and integer vectors: each component in ``steps`` to one, rounded down."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(finite).select(
        "vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * steps).cast("bigint")).alias("vector")
    )


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other vectors of every fiftieth embedding."""
    vectors = in_steps(tables.load(spark, tables_dir, "embeddings"))
    return nearest_vectors(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
