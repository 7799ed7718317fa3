"""Filtering on computed columns without computing them twice.

When a filter tests a column computed by an expensive expression (parsing,
regular expressions, a Python check), Catalyst pushes the filter below the
projection and substitutes the whole expression into it; the filter and the
projection then both evaluate it for every row, and the filter path gets no
common-subexpression elimination.  ``keep_where`` instead emits the wanted
columns through a generator that yields one row when the condition holds and
none otherwise, so each expression runs once per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column, columns: Sequence[Column | str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``."""
    record = F.struct(*columns)
    return df.select(F.inline(F.when(condition, F.array(record))))
