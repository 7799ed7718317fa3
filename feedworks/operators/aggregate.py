"""Keyed aggregation driven by configuration, and per-key collections.

All of these are Spark aggregates with map-side combine, so a key holding a
large share of the rows is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

# Aggregate names a configuration may use.
AGGREGATES = {
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "count": F.count,
    "avg": F.avg,
    "mean": F.avg,
    "stddev": F.stddev,
    "variance": F.variance,
    "count_distinct": F.count_distinct,
    "approx_count_distinct": F.approx_count_distinct,
}
_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


class AggregateConfigError(ValueError):
    """An aggregation configuration names an unknown function or column."""


def parse_pairs(spec: str) -> list[tuple[str, str]]:
    """``'amount:min, amount:max'`` -> ``[('amount', 'min'), ('amount', 'max')]``; every pair kept."""
    pairs = []
    for item in spec.split(","):
        item = item.strip()
        if not item:
            continue
        col, sep, fn = item.partition(":")
        if not sep or not col.strip() or not fn.strip():
            raise AggregateConfigError(f"expected column:function, got {item!r}")
        pairs.append((col.strip(), fn.strip().lower()))
    return pairs


def group_aggregate(df: DataFrame, keys: str | Sequence[str], aggregates: str) -> DataFrame:
    """Group by the listed keys and apply each ``column:function`` pair.

    Outputs are named ``<function>_<column>``.  Integer results of min, max
    and sum widen to bigint.  Unknown functions or columns are rejected
    before anything runs.
    """
    key_list = [k.strip() for k in keys.split(",")] if isinstance(keys, str) else list(keys)
    pairs = parse_pairs(aggregates)
    unknown = sorted({fn for _, fn in pairs if fn not in AGGREGATES})
    if unknown:
        raise AggregateConfigError(f"unknown aggregate functions: {unknown}")
    missing = sorted({c for c, _ in pairs if c not in df.columns} | {k for k in key_list if k not in df.columns})
    if missing:
        raise AggregateConfigError(f"columns not in the input: {missing}")
    types = {f.name: f.dataType for f in df.schema.fields}
    outs: list[Column] = []
    for col, fn in pairs:
        c = AGGREGATES[fn](F.col(col))
        if fn in ("min", "max", "sum") and isinstance(types[col], _INTEGRAL):
            c = c.cast("bigint")
        outs.append(c.alias(f"{fn}_{col}"))
    return df.groupBy(*key_list).agg(*outs)


def concat_by_key(df: DataFrame, key: str, value: str, order: Sequence[str], sep: str = "") -> DataFrame:
    """Values of each key concatenated in ``order``, duplicates kept."""
    ordered = F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], F.col(value).alias("__v"))))
    return df.groupBy(key).agg(F.array_join(F.transform(ordered, lambda s: s["__v"]), sep).alias(value))


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count()


def distinct_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sorted distinct values per key (distinct pairs first, then one list per key)."""
    return df.select(key, value).distinct().groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(value))


def map_by_key(df: DataFrame, keys: Sequence[str], k: str, v: str, order: Sequence[str]) -> DataFrame:
    """Per group, a map ``k -> v`` where the last row in ``order`` wins per map key."""
    latest = df.groupBy(*keys, k).agg(F.max(F.struct(*[F.col(o) for o in order], F.col(v).alias("__v"))).alias("__last"))
    return latest.groupBy(*keys).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(k), F.col("__last.__v"))))).alias("map")
    )


def min_row_by_key(df: DataFrame, keys: Sequence[str], by: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The whole row with the lowest ``by`` per key (NULL ``by`` ignored);
    ties go to the lowest ``tiebreak`` values, NULLs last.

    One ``min`` over an ordered struct: a two-phase aggregate, so a key with
    many rows is reduced in every task before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c != by and c not in tiebreak]
    order = [F.col(by)]
    for t in tiebreak:
        order += [F.col(t).isNull().alias(f"__null_{t}"), F.col(t)]
    best = F.min(F.struct(*order, *[F.col(c) for c in rest])).alias("__best")
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(*keys)
        .agg(best)
        .select(*keys, *[F.col(f"__best.{c}").alias(c) for c in df.columns if c not in keys])
    )
