"""SimHash near-duplicate detection with an index over byte positions.

A fingerprint is 64 majority votes over the hashes of a text's word shingles.
Two fingerprints that differ in at most ``d`` bits differ in at most ``d`` of
their 8 bytes, so they share at least ``8 - d`` bytes at the same positions.
The inverted index is keyed by the bytes at every such choice of positions, so
a posting list holds exactly the fingerprints that reach the guaranteed
minimum of matching bytes with each other.  Inside a list the shared bytes are
tallied and the differing bits counted.

A posting list never leads to all its pairs: it is searched outwards from one
fingerprint at a time among those not yet reached, and gives one link for each
fingerprint reached.  Equal fingerprints are indexed once.

Null and empty texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from feedworks.llm.batches import append_column, free_name
from feedworks.llm.components import connected_components
from feedworks.sources import tables

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; A to Z are lower-cased and words end at ASCII white space."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 4096):
        part = hashes[at : at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def with_fingerprint(
    docs: DataFrame, column: str = "fingerprint", keep: list[str] | None = None, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``docs`` with each text's fingerprint as a signed 64-bit integer."""

    def compute(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(0)]
            yield pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return append_column(docs, StructField(column, LongType()), compute, keep=keep)


def reach(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected among distinct fingerprints, one for each one reached."""
    left, right, rest = [], [], prints
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            differs = rest ^ frontier.pop()
            shared = (differs.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (shared >= 8 - max_bits) & (np.bitwise_count(differs) <= max_bits)
            if near.any():
                reached = rest[near]
                left.append(rest[near] ^ differs[near])
                right.append(reached)
                frontier.extend(reached)
                rest = rest[~near]
    empty = np.zeros(0, dtype=np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _links_of_lists(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Reads posting lists in the order of their keys, holding one list at a time."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def links(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], last: bool) -> Iterator[pa.RecordBatch]:
        choice, key, prints = (np.concatenate(x) for x in zip(*parts, strict=True))
        opens = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(choice) != 0)))
        ends = np.append(opens[1:], len(key))
        if not last:
            at = opens[-1]
            parts[:] = [(choice[at:], key[at:], prints[at:])]
            opens, ends = opens[:-1], ends[:-1]
        several = ends - opens > 1
        found = [reach(prints[a:b].view(np.uint64), max_bits) for a, b in zip(opens[several], ends[several], strict=True)]
        if found:
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        if batch.num_rows:
            held.append(tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns))
            if any((held[0][i][0] != held[-1][i][-1]) for i in (0, 1)):
                yield from links(held, last=False)
    if held:
        yield from links(held, last=True)


def near_links(prints: DataFrame, column: str = "fingerprint", max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all within ``max_bits`` bits, directly or in steps.

    A posting list shares ``8 - max_bits`` bytes, so it holds at most
    ``2 ** (8 * max_bits)`` fingerprints: 16.8 million, or 134 MB, for 3 bits.
    """
    if not 0 < max_bits < 4:
        raise ValueError("the index covers 1 to 3 differing bits")
    choices = []
    for i, places in enumerate(combinations(range(8), 8 - max_bits)):
        mask = sum(0xFF << (8 * p) for p in places)
        signed = mask - (1 << 64) if mask >> 63 else mask
        choices.append(F.struct(F.lit(i).alias("choice"), F.col(column).bitwiseAND(F.lit(signed)).alias("key")))
    distinct = prints.select(column).where(F.col(column).isNotNull()).distinct()
    index = distinct.select(F.explode(F.array(*choices)).alias("p"), column).select("p.choice", "p.key", column)
    lists = index.repartition("choice", "key").sortWithinPartitions("choice", "key")
    return lists.mapInArrow(lambda batches: _links_of_lists(batches, max_bits), "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> tuple[DataFrame, DataFrame]:
    """(document fingerprints, fingerprint groups), both stored once.

    The first has ``doc_id`` and ``fingerprint``; the second, for every
    fingerprint, ``component_id``: the smallest doc_id among all documents
    reachable over links, null if none of them has an id.
    """
    prints = with_fingerprint(docs.select("doc_id", "text"), keep=["doc_id"], shingle_words=shingle_words).checkpoint()
    members = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    grouped = connected_components(near_links(prints, max_bits=max_bits))
    known = members.join(grouped, F.col("fingerprint") == F.col("vertex"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    ).checkpoint()
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints, known.join(smallest, "component").select("fingerprint", "component", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest doc_id of its group."""
    prints, groups = near_duplicate_groups(docs)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, in their own columns, with one of each group of near duplicates.

    The document with the smallest doc_id stays (one without an id only if no
    other has one), and of repeated rows one stays.
    """
    prints, groups = near_duplicate_groups(docs, shingle_words, max_bits)
    print_, id_ = free_name(docs, "fingerprint"), free_name(docs, "kept_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "fingerprint")).alias("first")
    least = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")).alias("own"))
    kept = (
        least.join(groups, "fingerprint")
        .select("component", F.col("own.doc_id").alias("doc_id"), "fingerprint")
        .groupBy("component")
        .agg(first)
        .select(F.col("first.fingerprint").alias(print_), F.col("first.doc_id").alias(id_))
    )
    marked = with_fingerprint(docs, print_, shingle_words=shingle_words)
    chosen = marked.join(kept, [marked[print_] == kept[print_], marked["doc_id"].eqNullSafe(kept[id_])], "left_semi")
    return chosen.dropDuplicates([print_, "doc_id"]).drop(print_)


def run_near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts are nearly the same."""
    return near_duplicate_report(tables.load(spark, tables_dir, "documents"))
