"""Typing of text columns and closed-set (enum) columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from feedworks.functions.text import WHOLE_NUMBER, parse_decimal, parse_double, trim_ctl

# Type names accepted in "name:type,..." lists; any other name means text.
TYPE_NAMES: dict[str, DataType] = {
    "INT": IntegerType(),
    "INTEGER": IntegerType(),
    "LONG": LongType(),
    "BIGINT": LongType(),
    "DOUBLE": DecimalType(38, 18),
    "AMOUNT": DecimalType(38, 18),
    "STRING": StringType(),
}


def type_of(name: str) -> DataType:
    """The Spark type for a declared type name; unknown names stay text."""
    return TYPE_NAMES.get(name.strip().upper(), StringType())


def parse_type_list(spec: str) -> list[tuple[str, DataType]]:
    """``'a:INT, b:STRING'`` -> ``[('a', IntegerType()), ('b', StringType())]``."""
    out = []
    for item in spec.split(","):
        item = item.strip()
        if not item:
            continue
        name, _, tname = item.partition(":")
        if not name.strip():
            raise ValueError(f"empty column name in type list {spec!r}")
        out.append((name.strip(), type_of(tname or "STRING")))
    return out


def schema_of_type_list(spec: str) -> StructType:
    return StructType([StructField(n, t, True) for n, t in parse_type_list(spec)])


def lenient_cast(c, to: DataType):
    """Cast text to ``to``: whole numbers must be whole and in range, decimals
    plain; anything unreadable becomes NULL.  Text stays as it is."""
    if isinstance(to, StringType):
        return c
    if isinstance(to, (IntegerType, LongType)):
        t = trim_ctl(c)
        return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(to.simpleString()))
    if isinstance(to, DecimalType):
        return parse_decimal(c, to.precision, to.scale)
    if isinstance(to, DoubleType):
        return parse_double(c)
    return trim_ctl(c).try_cast(to.simpleString())


def apply_schema(df: DataFrame, spec: str | None = None, lenient: bool = True) -> DataFrame:
    """Cast columns to a ``name:type,...`` list, or, without one, turn the
    table's own double columns into exact ``AMOUNT`` decimals.  Columns not
    listed pass through.  ``lenient=False`` uses strict casts that fail on
    unreadable text."""
    if spec is None:
        targets = {f.name: DecimalType(38, 18) for f in df.schema.fields if isinstance(f.dataType, DoubleType)}
    else:
        targets = dict(parse_type_list(spec))
    missing = [n for n in targets if n not in df.columns]
    if missing:
        raise ValueError(f"columns not in the input: {missing}")
    cols = []
    for name in df.columns:
        if name in targets:
            to = targets[name]
            c = lenient_cast(F.col(name), to) if lenient else F.col(name).cast(to)
            cols.append(c.cast(to).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def enum_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is set and not one of ``allowed`` (exact, case-sensitive)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))


def enum_column(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Constrain ``column`` to a closed set of names.

    The allowed names are recorded in the column's metadata.  Any non-NULL
    value outside the set makes the query fail.  The check sits in a filter,
    so column pruning can never skip it.
    """
    allowed = list(allowed)
    bad = F.col(column).isNotNull() & ~F.col(column).isin(allowed)
    checked = df.where(
        F.when(
            bad,
            F.raise_error(F.concat(F.lit(f"{column}: value not allowed: "), F.col(column))),
        ).otherwise(F.lit(True))
    )
    return checked.withMetadata(column, {"enum": allowed})
