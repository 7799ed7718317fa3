"""Constrained loads: a table is written only if its enum columns hold allowed names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.typing import enum_column, enum_violations
from feedworks.plans.pricing import RATING_NAMES
from feedworks.session import write_table
from feedworks.sources import tables

# The constrained columns of each table, with their allowed names.
CONSTRAINTS = {
    "sellers": {"net_value": RATING_NAMES},
    "trades": {"source_system": ["FO", "BO"], "trade_type": ["BUY", "SELL"]},
}
RESULT = "table_name string, column_name string, rows_read bigint, violations bigint, loaded boolean"


def constrained_load(df: DataFrame, name: str, columns: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Write ``df`` as table ``name`` if every value is allowed, else only the
    values that are not, with how often each occurs.

    Returns one row per constrained column: table, column, rows, violations,
    and whether the table was written.  NULL is allowed; names match exactly.
    """
    counts = [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(names))) for c, names in columns.items()]
    rows, *violations = df.agg(F.count(F.lit(1)), *counts).first()
    loaded = not any(violations)
    if loaded:
        write_table(reduce(lambda t, c: enum_column(t, c, columns[c]), columns, df), name)
    else:
        refused = [
            enum_violations(df, c, names).groupBy(F.lit(c).alias("column_name"), F.col(c).alias("value")).count()
            for c, names in columns.items()
        ]
        write_table(reduce(DataFrame.union, refused), f"{name}_refused_values")
    return [(name, c, rows, n, loaded) for c, n in zip(columns, violations, strict=True)]


def run_constrained_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each constrained table, or refuse it, and report on every constrained column."""
    found = [row for name, columns in CONSTRAINTS.items() for row in constrained_load(tables.load(spark, tables_dir, name), name, columns)]
    return spark.createDataFrame(found, RESULT)
