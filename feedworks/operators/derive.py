"""Configured output columns, each a Spark SQL expression over the input row.

Every expression is checked against the input columns alone before anything
runs, so an output can never read a sibling output, and must give one value
per row.  All outputs are then
computed in one projection (one code-generated stage, no per-row scripting).

A configuration may also declare named functions, again as SQL expressions, that
outputs and other functions use.  They exist only while the outputs are planned,
and Spark puts their expressions in place of the calls.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output type names a configuration may use, as Spark SQL types.
CTYPES = {
    "integer": "int",
    "int": "int",
    "bigint": "bigint",
    "long": "bigint",
    "double": "double",
    "string": "string",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp",
}


class ExpressionConfigError(ValueError):
    """An output expression or type cannot be used."""


def _ctype(name: str) -> str:
    n = name.strip().lower()
    if n in CTYPES:
        return CTYPES[n]
    if n.startswith("decimal(") and n.endswith(")"):
        return n
    raise ExpressionConfigError(f"unknown output type {name!r}")


def _definition(name: str, spec: Mapping) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*", name):
        raise ExpressionConfigError(f"{name!r} is no function name")
    missing = {"parameters", "ctype", "value"} - set(spec)
    if missing:
        raise ExpressionConfigError(f"function {name}: needs {sorted(missing)}")
    parameters = ", ".join(f"`{p}` {_ctype(kind)}" for p, kind in spec["parameters"].items())
    return f"CREATE TEMPORARY FUNCTION {name}({parameters}) RETURNS {_ctype(spec['ctype'])} RETURN {spec['value']}"


@contextmanager
def declared_functions(spark: SparkSession, functions: Mapping[str, Mapping]) -> Iterator[None]:
    """SQL can call these ``functions`` inside the block.

    Each maps its name to ``{"parameters": {name: type}, "ctype": type, "value":
    expression}``.  The order doesn't matter.  A function that is malformed,
    takes the name of another, or uses one that is unknown or leads back to it
    is refused.
    """
    waiting = {name: _definition(name, spec) for name, spec in functions.items()}
    for name in waiting:
        if spark.catalog.functionExists(name):
            raise ExpressionConfigError(f"function {name}: the name is taken")
    created: list[str] = []
    try:
        while waiting:
            # A function can be created once all that it uses are there.
            refused = {}
            for name in waiting:
                try:
                    spark.sql(waiting[name])
                    created.append(name)
                except (AnalysisException, ParseException) as e:
                    refused[name] = e
            if len(refused) == len(waiting):
                reasons = "; ".join(f"{name}: {str(e).splitlines()[0]}" for name, e in refused.items())
                raise ExpressionConfigError(f"functions that can't be declared: {reasons}")
            waiting = {name: waiting[name] for name in refused}
        yield
    finally:
        for name in created:
            spark.sql(f"DROP TEMPORARY FUNCTION {name}")


def derive_columns(
    df: DataFrame, outputs: Mapping[str, Mapping[str, str]], functions: Mapping[str, Mapping] | None = None
) -> DataFrame:
    """``outputs`` maps each output name to ``{"ctype": type, "value": expression}``.
    The inputs are dropped.  ``functions`` are declared as ``declared_functions`` says."""
    with declared_functions(df.sparkSession, functions or {}):
        return _derived(df, outputs)


def _derived(df: DataFrame, outputs: Mapping[str, Mapping[str, str]]) -> DataFrame:
    cols = []
    for name, spec in outputs.items():
        if "value" not in spec or "ctype" not in spec:
            raise ExpressionConfigError(f"{name}: needs 'ctype' and 'value'")
        expr = F.expr(spec["value"])
        try:
            # A filter takes one value per row, so it refuses aggregates, windows and generators.
            df.where(expr.isNotNull()).schema
        except Exception as e:
            raise ExpressionConfigError(f"{name}: {spec['value']!r} does not resolve against the input: {e}") from e
        cols.append(expr.cast(_ctype(spec["ctype"])).alias(name))
    return df.select(*cols)
