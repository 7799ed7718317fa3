"""Joins of a large fact table to a keyed dimension, skew-aware.

A fact table may hold a third of its rows on one key.  A plain shuffle join
would then send that third to a single task.  ``lookup_join`` avoids this in
two ways:

* a dimension proven small (its rows counted and its bytes summed) is
  broadcast, so the facts are never shuffled;
* otherwise the heavy keys of the fact table are found by reading its key
  columns with Spark's frequent-items sketch (about ``1 / share`` candidates
  at most), and one shuffle join deals the facts of each over many tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.session import write_table

# Dimensions up to this many rows, holding at most this many bytes, are broadcast to every task.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 256 << 20
# A key holding at least this share of the fact rows is handled as a heavy key.
HEAVY_SHARE = 0.01
# Over how many tasks a heavy key's facts are dealt, and every key's in a stream.
SALTS = 64
STREAM_SALTS = 8

_FIXED_WIDTH = {
    "boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4, "double": 8,
    "date": 4, "timestamp": 8, "timestamp_ntz": 8,
}


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _row_bytes(df: DataFrame) -> Column:
    """The bytes a row's values take: fixed widths, text and binary by length,
    nested values by the length of their JSON form."""
    total = F.lit(0).cast("bigint")
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if t in _FIXED_WIDTH:
            total = total + F.lit(_FIXED_WIDTH[t])
        elif t.startswith("decimal"):
            total = total + F.lit(16)
        elif t in ("string", "binary"):
            total = total + F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        else:
            total = total + F.coalesce(F.octet_length(F.to_json(F.col(f.name))), F.lit(0))
    return total


def fits_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows holding at most
    ``max_bytes`` of data (defaults: the module's ``BROADCAST_ROWS`` and
    ``BROADCAST_BYTES``).  Every task sums up its own rows, so only one row
    per task is gathered."""
    max_rows = BROADCAST_ROWS if max_rows is None else max_rows
    max_bytes = BROADCAST_BYTES if max_bytes is None else max_bytes
    n, b = df.agg(F.count(F.lit(1)), F.sum(_row_bytes(df))).first()
    return n <= max_rows and (b or 0) <= max_bytes


def heavy_keys(df: DataFrame, on: str | Sequence[str], share: float | None = None) -> list[tuple]:
    """Candidate keys holding at least ``share`` of all rows.

    One pass of Spark's frequent-items sketch: every key above the share is
    returned, with possibly a few lighter ones (harmless here); the sketch
    keeps about ``1/share`` counters, so the list is small by construction.
    """
    keys = _keys(on)
    share = HEAVY_SHARE if share is None else share
    packed = df.select(F.struct(*[F.col(k) for k in keys]).alias("__key"))
    found = packed.freqItems(["__key"], support=share).collect()[0][0]
    return [tuple(row) for row in found]


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    broadcast_rows: int | None = None,
    heavy_share: float | None = None,
    materialize: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``dim`` on equal keys (NULL keys never match).

    ``how`` is ``inner`` or ``left``.  The output has the key columns once,
    then the other fact columns, then the other dimension columns.

    ``materialize`` writes ``dim`` to the shared folder first; use it when
    ``dim`` is itself computed (an aggregate, say), so that sizing it and
    joining it do not compute it twice.
    """
    keys = _keys(on)
    if how not in ("inner", "left"):
        raise ValueError(f"lookup_join supports inner and left joins, not {how!r}")
    if materialize and not dim.isStreaming:
        dim = write_table(dim, "lookup")
    if fits_broadcast(dim, broadcast_rows):
        return facts.join(F.broadcast(dim), keys, how)
    if facts.isStreaming:
        # A stream cannot be searched for heavy keys up front, so all its keys are spread a little.
        return _salted_join(facts, dim, keys, how, STREAM_SALTS, None)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    heavy = heavy_keys(facts.select(*keys).where(present), keys, heavy_share)
    if not heavy:
        return facts.join(dim, keys, how)
    return _salted_join(facts, dim, keys, how, SALTS, marked_keys(facts, keys, heavy))


def marked_keys(facts: DataFrame, keys: list[str], heavy: list[tuple]) -> DataFrame:
    """The few heavy keys, as ``salted`` takes them."""
    marked = facts.sparkSession.createDataFrame(heavy, facts.select(*keys).schema)
    return F.broadcast(marked.withColumn("__heavy", F.lit(True)))


def _salted_join(
    facts: DataFrame, dim: DataFrame, keys: list[str], how: str, salts: int, heavy: DataFrame | None
) -> DataFrame:
    """A shuffle join of ``salted`` sides."""
    facts, dim = salted(facts, dim, keys, salts, heavy)
    return facts.join(dim, [*keys, "__salt"], how).drop("__salt")


def salted(
    facts: DataFrame, dim: DataFrame, keys: list[str], salts: int, heavy: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``__salt`` that deals the facts of each ``heavy``
    key (of every key when None) over ``salts`` groups and repeats the key's
    dimension rows for each.

    The salt is a hash of the fact row, so a repeated task deals its rows the same way.
    """
    plain = [f.name for f in facts.schema.fields if not re.search("map<|variant", f.dataType.simpleString())]
    salt = F.pmod(F.xxhash64(*plain), F.lit(salts)).cast("int")
    every = F.sequence(F.lit(0), F.lit(salts - 1))
    if heavy is None:
        facts, dim = facts.withColumn("__salt", salt), dim.withColumn("__salt", F.explode(every))
    else:
        is_heavy = F.col("__heavy").isNotNull()
        spread = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in keys), is_heavy)
        facts = facts.join(heavy, keys, "left").withColumn("__salt", F.when(spread, salt).otherwise(0))
        dim = dim.join(heavy, keys, "left").withColumn("__salt", F.explode(F.when(is_heavy, every).otherwise(F.array(F.lit(0)))))
        facts, dim = facts.drop("__heavy"), dim.drop("__heavy")
    return facts, dim


def lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str | Sequence[str],
    value: str,
    default=None,
    strict: bool = False,
) -> DataFrame:
    """Attach ``dim``'s ``value`` to each row by key; never multiplies rows
    when ``dim`` is unique on the key.

    A miss gives ``default`` (a matched NULL stays NULL); with ``strict`` a
    miss fails the query instead.  The check sits in a filter, so pruning the
    value column cannot skip it.
    """
    keys = _keys(key)
    hit = "__lookup_hit"
    side = dim.select(*keys, F.col(value), F.lit(True).alias(hit))
    joined = lookup_join(df, side, keys, "left")
    if strict:
        joined = joined.where(
            F.when(F.col(hit).isNull(), F.raise_error(F.lit(f"lookup of {value} found no row"))).otherwise(F.lit(True))
        )
    filled = F.when(F.col(hit), F.col(value)).otherwise(F.lit(default))
    return joined.withColumn(value, filled).drop(hit)


def semi_join(facts: DataFrame, dim: DataFrame, on: str | Sequence[str], broadcast_rows: int | None = None) -> DataFrame:
    """Facts whose key exists in ``dim`` (each fact at most once)."""
    keys = _keys(on)
    dim_keys = dim.select(*keys)
    if fits_broadcast(dim_keys, broadcast_rows):
        dim_keys = F.broadcast(dim_keys)
    return facts.join(dim_keys, keys, "left_semi")


# ---------------------------------------------------------------- configured N-way joins

MAX_INPUTS = 26


def joined_columns(inputs: Sequence[tuple[str, DataFrame]]) -> list[Column]:
    """All columns of aliased inputs; a name that several of them have becomes ``<alias>_<name>``."""
    counts = Counter(c for _, df in inputs for c in df.columns)
    return [F.col(f"{a}.`{c}`").alias(c if counts[c] == 1 else f"{a}_{c}") for a, df in inputs for c in df.columns]


def join_all(inputs: Sequence[tuple[str, DataFrame]] | Sequence[DataFrame], predicate: str | None = None) -> DataFrame:
    """Join N inputs aliased ``a``, ``b``, ``c``... under one SQL predicate.

    The predicate may mix equalities and other comparisons.  The inputs are
    combined left-deep and filtered by the predicate; Catalyst pushes each
    equality into the join of the inputs it names, so linked inputs are
    equi-joined (hash or sort-merge) and only conditions without any equality
    fall back to a nested loop; ``ranges.join_within`` spares that where a value
    must lie in a range.  All columns are kept; a name present in more
    than one input becomes ``<alias>_<name>``.
    """
    if inputs and isinstance(inputs[0], DataFrame):
        inputs = [(chr(ord("a") + i), df) for i, df in enumerate(inputs)]
    if len(inputs) > MAX_INPUTS:
        raise ValueError(f"at most {MAX_INPUTS} inputs can be aliased a..z, got {len(inputs)}")
    if not inputs:
        raise ValueError("join_all needs at least one input")
    aliased = [df.alias(a) for a, df in inputs]
    joined = aliased[0]
    for nxt in aliased[1:]:
        # No condition here: the predicate below filters the combination, and
        # Catalyst moves each of its equalities into the join of the inputs
        # it names.
        joined = joined.join(nxt, how="inner")
    if predicate:
        joined = joined.where(F.expr(predicate))
    return joined.select(*joined_columns(inputs))
