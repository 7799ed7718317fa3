"""Removal of passages that occur more than once, with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts
anywhere else, in the same document or another.

No task could sort the suffixes of a whole corpus, so equal strings are first
brought together.  In every string of ``length`` bytes one place is its anchor:
the run of ``KEY_BYTES`` bytes with the smallest hash.  Equal strings have equal
anchors, and neighbouring strings mostly share one.  Strings around an anchor
make up a stretch of text, and only stretches whose anchor occurs again are
looked at further.

The stretches of an anchor are then compared by suffix array, built in two
stages: only suffixes smaller than their successors are sorted directly, and
one scan over the buckets puts all others in order.  Neighbours in the array
with ``length`` bytes in common are repeats.  Anchors with very many different
stretches are not gathered in one task; their strings are counted by hash.

Texts are UTF-8; null texts are empty.  Rows are numbered, so ids may be null or
repeated.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.batches import slices
from feedworks.session import new_output_path, write_table
from feedworks.sources import tables

LENGTH = 400
KEY_BYTES = 100
CHUNK_BYTES = 4_000_000
GROUP_STRETCHES = 1_000
HOT_KEYS = 100_000
BLOCK_BYTES = 500_000

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, dtype=np.uint64)) * np.uint64(pow(base, -1, 2**64))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every place on."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _powers(_BASE, len(data)), out=sums[1:])
    found = (sums[size:] - sums[: len(sums) - size]) * _powers(_INVERSE, len(sums) - size)
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def _sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values, from block-wise running minima."""
    n = len(values)
    blocks = np.full(-(-n // size) * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[: n - size + 1], ahead[size - 1 : n])


def stretches(text: bytes, length: int, key_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor hash, first string's start, last string's start) of all stretches of a text, part by part."""
    choices = length - key_bytes + 1
    for at in range(0, len(text) - length + 1, CHUNK_BYTES):
        data = np.frombuffer(text, np.uint8)[at : at + CHUNK_BYTES + length - 1]
        hashes = window_hashes(data, key_bytes)
        places = np.arange(len(hashes), dtype=np.uint64)
        # The upper 40 bits of the hash, and the place to settle ties from the left.
        least = _sliding_least((hashes & np.uint64(0xFFFFFFFFFF000000)) | places, choices)
        anchor = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, np.diff(anchor) != 0))
        last = np.append(first[1:], len(anchor)) - 1
        yield hashes[anchor[first]].view(np.int64), first + at, last + at


def suffix_order(text: bytes, depth: int) -> np.ndarray:
    """All suffixes of a text, ordered by their first ``depth`` bytes, in two stages."""
    data, n = np.frombuffer(text, np.uint8), len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    # A suffix is smaller than its successor if the next different byte is larger.
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    following = np.append(data[1:], 0)[change] > data[change]
    following[-1] = False
    smaller = np.repeat(following, np.diff(np.append(-1, change)))
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: text[i : i + depth]), dtype=np.int64)
    edges = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    order: list[np.ndarray] = []

    def induce(suffixes: np.ndarray, bucket: int) -> np.ndarray:
        """Puts the predecessors in their buckets; returns those that fall into this one."""
        before = suffixes[suffixes > 0] - 1
        before = before[~smaller[before]]
        heads = data[before]
        before = before[np.argsort(heads, kind="stable")]
        values, starts = np.unique(data[before], return_index=True)
        own = before[:0]
        for value, part in zip(values.tolist(), np.split(before, starts[1:]), strict=False):
            if value == bucket:
                own = part
            else:
                waiting[value].append(part)
        return own

    for bucket in range(256):
        front = np.concatenate([direct[:0], *waiting[bucket]])
        while len(front):
            order.append(front)
            front = induce(front, bucket)
        sorted_ = direct[edges[bucket] : edges[bucket + 1]]
        order.append(sorted_)
        induce(sorted_, bucket)
    return np.concatenate(order)


def common_prefixes(text: bytes, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, up to ``most``."""
    padded = np.frombuffer(text + bytes(most + 8), np.uint8)
    shared = np.zeros(len(order), dtype=np.int64)
    open_ = np.arange(1, len(order))
    for step in range(0, most, 8):
        size = min(8, most - step)
        rows = np.lib.stride_tricks.sliding_window_view(padded, size)
        same = (rows[order[open_] + step] == rows[order[open_ - 1] + step]).cumprod(axis=1).sum(axis=1)
        shared[open_] += same
        open_ = open_[same == size]
    return shared


def repeated_strings(parts: list[tuple[bytes, bool]], length: int) -> list[np.ndarray]:
    """For each stretch, which of its strings occur elsewhere; ``True`` marks a stretch that itself does."""
    if not parts:
        return []
    text = b"".join(part for part, _ in parts)
    sizes = np.array([len(part) for part, _ in parts])
    ends = np.cumsum(sizes)
    starts_string = np.ones(len(text), dtype=bool)
    for end in ends:
        starts_string[max(0, end - length + 1) : end] = False
    order = suffix_order(text, length)
    order = order[starts_string[order]]
    equal = common_prefixes(text, order, length) >= length
    found = np.zeros(len(text), dtype=bool)
    found[order] = equal | np.append(equal[1:], False)
    return [
        found[end - size : end - length + 1] | again for end, size, (_, again) in zip(ends, sizes, parts, strict=True)
    ]


def _runs(marks: np.ndarray) -> list[dict[str, int]]:
    """Runs of true values, as first and last place."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)]


_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
_RUNS_SQL = "array<struct<first: bigint, last: bigint>>"


def _anchors(docs: DataFrame, length: int, key_bytes: int) -> DataFrame:
    """The anchors of each document, and whether one has several in the same document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, keys, again = [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = [key for key, _, _ in stretches(text.as_py(), length, key_bytes)]
                if found:
                    key, n = np.unique(np.concatenate(found), return_counts=True)
                    rows.append(np.full(len(key), row))
                    keys.append(key)
                    again.append(n)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (rows, keys, again)], ["row", "key", "n"])

    return docs.mapInArrow(run, "row bigint, key bigint, n bigint")


def _shared_stretches(docs: DataFrame, length: int, key_bytes: int) -> DataFrame:
    """The stretches of each document around the anchors in ``keys``; a repeated stretch has several starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "key", "stretch", "starts"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
        for batch in slices(batches, 64):
            rows: list[tuple] = []
            for row, text, keys in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found: dict[tuple[int, bytes], list[int]] = {}
                for key, first, last in stretches(text, length, key_bytes):
                    wanted = np.isin(key, keys)
                    for k, a, b in zip(*(x[wanted].tolist() for x in (key, first, last)), strict=True):
                        found.setdefault((k, text[a : b + length]), []).append(a)
                rows += [(row, k, stretch, starts) for (k, stretch), starts in found.items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return docs.mapInArrow(run, "row bigint, key bigint, stretch binary, starts array<bigint>")


def _compare_by_suffixes(groups: DataFrame, length: int) -> DataFrame:
    """Repeats among the stretches of each anchor; several small groups share a suffix array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(held: list[tuple]) -> pa.RecordBatch:
            # A stretch that is alone with its anchor has nothing to be compared with.
            sizes = Counter(key for key, *_ in held)
            several = iter(repeated_strings([(s, n > 1) for key, _, s, n in held if sizes[key] > 1], length))
            found = [
                next(several) if sizes[key] > 1 else np.full(len(s) - length + 1, n > 1)
                for key, _, s, n in held
            ]
            kept = [(key, id_, _runs(marks)) for (key, id_, _, _), marks in zip(held, found, strict=True) if marks.any()]
            columns = zip(*kept, strict=True) if kept else [[]] * 3
            kinds = (pa.int64(), pa.int64(), _RUNS)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["key", "id", "runs"])

        held, size = [], 0
        for batch in slices(batches):
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= BLOCK_BYTES and row[0] != held[-1][0]:
                    yield compare(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield compare(held)

    sorted_ = groups.select("key", "id", "stretch", "n").repartition("key").sortWithinPartitions("key")
    return sorted_.mapInArrow(run, f"key bigint, id bigint, runs {_RUNS_SQL}")


def _compare_by_counts(groups: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many stretches for one task: counts of every string's hash."""
    place = F.explode(F.sequence(F.lit(0), F.length("stretch") - length)).alias("place")
    strings = groups.select("key", "id", "stretch", "n", place).select(
        "key", "id", "n", "place", F.xxhash64(F.substring("stretch", F.col("place") + 1, F.lit(length))).alias("string")
    )
    counts = strings.groupBy("key", "string").agg(F.sum("n").alias("all")).where("all > 1")
    places = strings.join(counts, ["key", "string"]).select("key", "id", F.col("place").cast("bigint").alias("place"))
    run = F.struct(F.col("place").alias("first"), F.col("place").alias("last"))
    return places.groupBy("key", "id").agg(F.collect_list(run).alias("runs"))


def repeated_places(docs: DataFrame, length: int = LENGTH, key_bytes: int = KEY_BYTES, group: int = GROUP_STRETCHES) -> DataFrame:
    """For documents as ``row`` and binary ``text``: runs of places where a repeated string starts.

    A row's ``starts`` and ``runs`` belong together: each run holds from each start on.
    """
    anchors = _anchors(docs, length, key_bytes).checkpoint()
    again = anchors.groupBy("key").agg(F.sum("n").alias("all")).where("all > 1").select("key")
    wanted = anchors.join(again, "key").groupBy("row").agg(F.collect_set("key").alias("keys"))
    shared = write_table(_shared_stretches(docs.join(wanted, "row"), length, key_bytes), "shared_stretches")
    shared = shared.withColumn("id", F.xxhash64("stretch"))
    groups = shared.groupBy("key", "id", "stretch").agg(F.sum(F.size("starts")).alias("n"))
    sizes = shared.select("key", "id").distinct().groupBy("key").agg(F.count("*").alias("size")).checkpoint()
    hot = sizes.where(F.col("size") > group).select("key")
    if hot.count() <= HOT_KEYS:
        hot = F.broadcast(hot)
    found = _compare_by_suffixes(groups.join(hot, "key", "left_anti"), length).union(
        _compare_by_counts(groups.join(hot, "key", "left_semi"), length)
    )
    return shared.select("row", "key", "id", "starts").join(found, ["key", "id"]).select("row", "starts", "runs")


def _remove(docs: DataFrame, length: int) -> DataFrame:
    """What is left of each document, given its repeated places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, change = np.frombuffer(text, np.uint8), np.zeros(len(text) + 1, dtype=np.int64)
                for place in places or []:
                    for r in place["runs"]:
                        for start in place["starts"]:
                            change[start + r["first"]] += 1
                            change[start + r["last"] + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                rows.append((doc_id, len(text), int(gone.sum()), len(_runs(gone)), data[~gone].tobytes()))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return docs.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each ``row``, stored in buckets by it: joins by row then leave the texts in place."""
    spark, name = docs.sparkSession, f"numbered_texts_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Partitioned as the buckets are, so that each bucket is one file.
    rows = docs.withColumn("row", F.monotonically_increasing_id()).repartition(buckets, "row")
    rows.write.bucketBy(buckets, "row").option("path", new_output_path(spark, "numbered_texts")).saveAsTable(name)
    return spark.table(name)


def remove_repeats(docs: DataFrame, length: int = LENGTH, key_bytes: int = KEY_BYTES, group: int = GROUP_STRETCHES) -> DataFrame:
    """Per document: its size, the bytes and passages removed, and the bytes ``kept``.

    What is kept may begin or end inside a character.
    """
    if not 0 < key_bytes <= length:
        raise ValueError("an anchor is part of a string")
    text = F.coalesce("text", F.lit("")).cast("binary")
    known = _numbered(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")))
    places = repeated_places(known.select("row", "text"), length, key_bytes, group)
    places = places.groupBy("row").agg(F.collect_list(F.struct("starts", "runs")).alias("places"))
    return _remove(known.join(places, "row", "left").select("doc_id", "text", "places"), length)


def repeat_report(docs: DataFrame) -> DataFrame:
    """``remove_repeats`` with a digest of what is kept."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also occurs elsewhere."""
    return repeat_report(tables.load(spark, tables_dir, "documents"))
