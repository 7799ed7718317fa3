"""Text handling: trimming, positional fields, key=value pairs, number parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point from 0 (NUL) to 32 (space): the characters a feed's trimming removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(33))

# A whole number with an optional sign, and a plain decimal number.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ctl(c: Column | str) -> Column:
    """Strip code points 0..32 at both ends (Spark's ``trim`` keeps ``\\r`` and tabs)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty trailing fields."""
    return F.split(_col(c), re.escape(sep), -1)


def field(parts: Column, i: int) -> Column:
    """The 0-based field ``i`` of a split array, NULL when the line is too short."""
    return F.get(parts, i)


def key_value(c: Column | str) -> tuple[Column, Column]:
    """Split ``k=v`` at the first ``=``; both NULL when there is no ``=``."""
    s = _col(c)
    pos = F.instr(s, "=")
    has = pos > 0
    key = F.when(has, F.substring(s, F.lit(1), pos - 1))
    value = F.when(has, F.substring(s, pos + 1, F.length(s)))
    return key, value


def parse_long(c: Column | str) -> Column:
    """Trimmed whole number in bigint range, else NULL (``'12.5'`` and ``'ten'`` give NULL)."""
    t = trim_ctl(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """Trimmed whole number in int range, else NULL."""
    t = trim_ctl(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Trimmed plain decimal text as an exact decimal, else NULL (``'N/A'``, ``''``)."""
    t = trim_ctl(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast(f"decimal({precision},{scale})"))


def parse_double(c: Column | str) -> Column:
    """Trimmed plain decimal text as a double, else NULL (no NaN or Infinity words)."""
    t = trim_ctl(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
