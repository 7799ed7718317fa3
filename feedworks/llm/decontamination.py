"""Benchmark decontamination with suffix arrays over the training text.

Every task turns a bounded run of documents (a shard) into one sequence of
word numbers and sorts its suffixes.  Each benchmark suffix is then located by
binary search, which gives every place where the corpus repeats it.  Places
that follow each other on both sides join into the longest verbatim match.

Words are runs of digits, letters a to z (A to Z are lower-cased) and all
characters beyond ASCII.  A match has at least ``window`` words, or the whole
item if the item is shorter.  Null texts have no words and match nothing; a
benchmark row without an id or without words is never matched; repeated item
ids count as one item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedworks.llm.batches import append_column, free_name
from feedworks.sources import tables

WINDOW = 10
SHARD_WORDS = 1_000_000
BLOCK_BYTES = 16_000_000

_SPACED = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

MATCH = StructType(
    [
        StructField("item_id", StringType()),
        StructField("start", LongType()),
        StructField("item_start", LongType()),
        StructField("n_words", LongType()),
    ]
)
FOUND = StructType([StructField("n_words", LongType()), StructField("matches", ArrayType(MATCH))])
_ARROW_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        (
            "matches",
            pa.list_(
                pa.struct(
                    [("item_id", pa.string()), ("start", pa.int64()), ("item_start", pa.int64()), ("n_words", pa.int64())]
                )
            ),
        ),
    ]
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8 bytes."""
    return (text or "").encode().translate(_SPACED).split()


class BenchmarkSuffixes:
    """The suffixes of a block of benchmark items, as word numbers from 1 up."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window, self.ids = window, sorted({item for item, _ in items})
        rank = {item: i for i, item in enumerate(self.ids)}
        self.numbers: dict[bytes, int] = {}
        rows = []
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(len(words), window)
            for i in range(len(words) - size + 1 if words else 0):
                rows.append((rank[item], i, size, *words[i : i + size], *[0] * (window - size)))
        found = np.array(sorted(set(rows)), dtype=np.int32).reshape(-1, window + 3)
        self.item, self.start, self.size, self.words = found[:, 0], found[:, 1], found[:, 2], found[:, 3:]


def suffix_array(sequence: np.ndarray, depth: int, top: int) -> np.ndarray:
    """Starts of suffixes that begin with a benchmark word, ordered by their first ``depth`` words.

    ``sequence`` ends with ``depth`` zeros and ``top`` is its largest number.  As
    many words as fit are packed into each 63-bit sort key.
    """
    starts = np.flatnonzero(sequence)
    bits = max(1, int(top).bit_length())
    per_key = max(1, 63 // bits)
    keys = []
    for first in range(0, depth, per_key):
        key = np.zeros(len(starts), dtype=np.int64)
        for i in range(first, min(first + per_key, depth)):
            key = (key << bits) | sequence[starts + i]
        keys.append(key)
    return starts[np.lexsort(keys[::-1])]


def locate(sequence: np.ndarray, suffixes: np.ndarray, tests: BenchmarkSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """For each test suffix, the range of ``suffixes`` that begin with it, by binary search word for word."""
    low = np.zeros(len(tests.size), dtype=np.int64)
    high = np.full(len(tests.size), len(suffixes), dtype=np.int64)

    def bound(depth: int, wanted: np.ndarray, after: bool) -> np.ndarray:
        left, right = low.copy(), high.copy()
        while (open_ := left < right).any():
            middle = (left + right) // 2
            seen = sequence[suffixes[np.where(open_, middle, 0)] + depth]
            go_right = open_ & ((seen <= wanted) if after else (seen < wanted))
            left = np.where(go_right, middle + 1, left)
            right = np.where(open_ & ~go_right, middle, right)
        return left

    for depth in range(tests.window if len(suffixes) else 0):
        live = depth < tests.size
        wanted = tests.words[:, depth]
        first, last = bound(depth, wanted, False), bound(depth, wanted, True)
        low, high = np.where(live, first, low), np.where(live, last, high)
    return low, high


def _longest(sequence: np.ndarray, tests: BenchmarkSuffixes) -> np.ndarray:
    """Rows (start, item, start in the item, words) of all longest verbatim matches in a shard."""
    suffixes = suffix_array(sequence, tests.window, len(tests.numbers))
    low, high = locate(sequence, suffixes, tests)
    counts = high - low
    test = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place, item, at = suffixes[low[test] + within], tests.item[test], tests.start[test]
    order = np.lexsort((place, place - at, item))
    place, item, at, size = place[order], item[order], at[order], tests.size[test][order]
    opens = np.ones(len(place), dtype=bool)
    opens[1:] = (np.diff(place) != 1) | (np.diff(at) != 1) | (np.diff(item) != 0)
    first = np.flatnonzero(opens)
    run = np.diff(np.append(first, len(place)))
    return np.stack([place[first], item[first], at[first], size[first] + run - 1], axis=1)


def _search(texts: Iterator[pa.RecordBatch], tests: BenchmarkSuffixes, shard_words: int) -> Iterator[pa.Array]:
    """One array of ``FOUND`` for each batch; several batches share a suffix array."""
    number, gap = tests.numbers.get, np.zeros(tests.window, dtype=np.int32)
    parts: list[np.ndarray] = []
    counts: list[list[int]] = []

    def flush() -> Iterator[pa.Array]:
        if not counts:
            return
        sizes = np.array([n for batch in counts for n in batch], dtype=np.int64)
        ends = np.cumsum(sizes + tests.window)
        matches = _longest(np.concatenate(parts or [gap]), tests)
        matches = matches[np.lexsort((matches[:, 2], matches[:, 1], matches[:, 0]))]
        document = np.searchsorted(ends, matches[:, 0], side="right")
        matches[:, 0] -= (ends - sizes - tests.window)[document]
        edges = np.searchsorted(document, np.arange(len(sizes) + 1))
        ids, done = pa.array(tests.ids, pa.string()), 0
        for batch in counts:
            own = edges[done : done + len(batch) + 1]
            rows = matches[own[0] : own[-1]]
            fields = [ids.take(pa.array(rows[:, 1])), *(pa.array(rows[:, i]) for i in (0, 2, 3))]
            lists = pa.ListArray.from_arrays(
                pa.array(own - own[0], pa.int32()),
                pa.StructArray.from_arrays(fields, fields=list(_ARROW_FOUND.field("matches").type.value_type)),
            )
            yield pa.StructArray.from_arrays([pa.array(batch, pa.int64()), lists], fields=list(_ARROW_FOUND))
            done += len(batch)
        parts.clear()
        counts.clear()

    held = 0
    for batch in texts:
        sizes = []
        for text in batch.column(0):
            words = words_of(text.as_py())
            parts += [np.fromiter(map(number, words, repeat(0)), np.int32, len(words)), gap]
            sizes.append(len(words))
        counts.append(sizes)
        held += sum(sizes)
        if held >= shard_words:
            yield from flush()
            held = 0
    yield from flush()


def _blocks(benchmark: DataFrame, block_bytes: int) -> tuple[int, Iterator[list[tuple[str, str]]]]:
    """The number of parts of about ``block_bytes``, and each part, collected only when it is asked for."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // block_bytes + 1

    def collected(part: int) -> list[tuple[str, str]]:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        return [tuple(row) for row in own.distinct().collect()]

    return parts, map(collected, range(parts))


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    column: str = "found",
    keep: list[str] | None = None,
    window: int = WINDOW,
    shard_words: int = SHARD_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a column holding each text's word count and its longest verbatim matches.

    A match names the item, the first word in the document and in the item, and
    how many words agree.  The benchmark is a stated set of queries: it is taken
    in blocks of ``block_bytes``, and every block is searched in every shard.
    Matches of a block are stored before the next one is read, so only one block
    is in memory at a time.
    """
    kept = list(docs.columns if keep is None else keep)
    context = docs.sparkSession.sparkContext
    parts, blocks = _blocks(benchmark, block_bytes)

    def searched(texts: DataFrame, items: list[tuple[str, str]], name: str, beside: list[str]) -> tuple[DataFrame, Broadcast]:
        tests = context.broadcast(BenchmarkSuffixes(items, window))
        return append_column(texts, StructField(name, FOUND), lambda t: _search(t, tests.value, shard_words), keep=beside), tests

    if parts == 1:
        name = free_name(docs, column)
        result, _ = searched(docs, next(blocks), name, kept)
        return result.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{name}`").alias(column))
    row = free_name(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id()).checkpoint()
    stored = []
    for items in blocks:
        found, tests = searched(numbered.select(row, "text"), items, "block_found", [row])
        # The first block keeps every document, for its word count.
        stored.append((found.where(F.size("block_found.matches") > 0) if stored else found).checkpoint())
        tests.destroy()
    every = F.array_sort(F.flatten(F.collect_list("block_found.matches")))
    found = F.struct(F.max("block_found.n_words").alias("n_words"), every.alias("matches"))
    merged = reduce(DataFrame.union, stored).groupBy(F.col(row).alias("found_row")).agg(found.alias("all_found"))
    own = numbered.select(*(F.col(f"`{c}`").alias(f"own_{i}") for i, c in enumerate(kept)), F.col(row).alias("own_row"))
    joined = own.join(merged, F.col("own_row") == F.col("found_row"))
    return joined.select(*(F.col(f"own_{i}").alias(c) for i, c in enumerate(kept)), F.col("all_found").alias(column))


def words_hit(matches: Column) -> Column:
    """How many words of a document lie inside any match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.start.alias("s"), (m.start + m.n_words).alias("e"))))
    nothing = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))
    return F.aggregate(
        spans,
        nothing,
        lambda a, m: F.struct(
            F.greatest(a.end, m.e).alias("end"),
            (a.hit + F.greatest(F.lit(0).cast("long"), m.e - F.greatest(a.end, m.s))).alias("hit"),
        ),
        lambda a: a.hit,
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, in their own columns, that repeat no benchmark passage."""
    column = free_name(docs, "found")
    found = find_matches(docs, benchmark, column, window=window)
    return found.where(F.size(f"{column}.matches") == 0).drop(column)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words inside matches, matched items and their digest, and the verdict."""
    found = find_matches(docs.select("doc_id", "text"), benchmark, keep=["doc_id"], window=window)
    items = F.array_sort(F.array_distinct(F.transform("found.matches", lambda m: m.item_id)))
    report = found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), words_hit(F.col("found.matches")).alias("n_hit"), items.alias("items")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def run_contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark."""
    return contamination_report(
        tables.load(spark, tables_dir, "documents"), tables.load(spark, tables_dir, "benchmark")
    )
