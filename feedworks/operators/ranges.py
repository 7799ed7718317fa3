"""Joins on ranges: pairs of rows where a value of one lies between two of the other.

Such a join has no equality, so by itself it compares every pair.  Here each
range is put into bins about as wide as itself, rounded up to a power of two, of
which it touches few however long it is.  A value is put into its bin of every
width that occurs.  Rows are joined on equal bins and then checked against the
range, so the result is exact and no bin size has to be chosen.  Values that very
many rows share are dealt over many tasks by ``lookup_join``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.operators.joins import joined_columns, lookup_join


@dataclass(frozen=True)
class Between:
    """``value``, an expression over the left rows, lies between ``low`` and
    ``high``, expressions over the right rows, ends included.  Numbers, dates
    and times can be compared."""

    value: str
    low: str
    high: str

    @classmethod
    def from_config(cls, section: Mapping[str, str]) -> Between:
        if set(section) != {"value", "low", "high"}:
            raise ValueError(f"a range needs 'value', 'low' and 'high', got {sorted(section)}")
        return cls(**section)


def _number(df: DataFrame, expression: str) -> Column:
    """A number in the same order as the values of the expression."""
    column = F.expr(expression)
    kind = df.select(column).schema[0].dataType.simpleString()
    if kind == "date" or kind.startswith("timestamp"):
        column = F.unix_micros(column.cast("timestamp"))
    return column.cast("double")


def range_join(left: DataFrame, right: DataFrame, ranges: Sequence[Between]) -> DataFrame:
    """Every pair of rows that meets all ``ranges``, with the columns of both.

    The sides must not share a column name.  Nulls and ranges that end before
    they begin meet nothing.
    """
    shared = set(left.columns) & set(right.columns)
    if shared:
        raise ValueError(f"both sides have the columns {sorted(shared)}")
    if not ranges:
        raise ValueError("a range join needs a range")
    bins = [f"__bin_{i}" for i in range(len(ranges))]
    widths = [f"__width_{i}" for i in range(len(ranges))]
    for width, bin_, r in zip(widths, bins, ranges, strict=True):
        low, high = _number(right, r.low), _number(right, r.high)
        # The logarithm of an empty range is null; bins of width 1 suit it.
        right = right.where(low <= high).withColumn(width, F.coalesce(F.ceil(F.log2(high - low)), F.lit(0)).cast("int"))
        size = F.pow(F.lit(2.0), F.col(width))
        right = right.withColumn(bin_, F.explode(F.sequence(F.floor(low / size), F.floor(high / size))))
    # Widths are powers of two, so there are few of them, however many ranges.
    used = [tuple(row) for row in right.select(*widths).distinct().collect()]
    if not used:
        used = [(0,) * len(ranges)]
    every = F.explode(F.array(*(F.struct(*(F.lit(w).alias(c) for w, c in zip(row, widths, strict=True))) for row in used)))
    left = left.withColumn("__widths", every).select(*left.columns, "__widths.*")
    for width, bin_, r in zip(widths, bins, ranges, strict=True):
        left = left.withColumn(bin_, F.floor(_number(left, r.value) / F.pow(F.lit(2.0), F.col(width))))
    joined = lookup_join(left, right, [*widths, *bins], materialize=True)
    for r in ranges:
        joined = joined.where(f"({r.value}) BETWEEN ({r.low}) AND ({r.high})")
    return joined.drop(*widths, *bins)


def join_within(a: DataFrame, b: DataFrame, ranges: Sequence[Between], predicate: str | None = None) -> DataFrame:
    """Two inputs joined as by ``join_all``, with a value of ``a`` in each range of ``b``.

    Expressions name the columns as ``a.x`` and ``b.x``.  A ``predicate`` may
    ask for more; if it has an equality, ``join_all`` alone does better.
    """
    joined = range_join(a.select(F.struct("*").alias("a")), b.select(F.struct("*").alias("b")), ranges)
    if predicate:
        joined = joined.where(predicate)
    return joined.select(*joined_columns([("a", a), ("b", b)]))
