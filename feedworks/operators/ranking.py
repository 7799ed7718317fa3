"""Winners with ties: every row whose value equals the best of its group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.session import write_table


def keep_extreme(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str] = (),
    largest: bool = True,
) -> DataFrame:
    """Rows whose ``value`` equals the max (``largest``) or min of their group.

    NULL values never win.  With ``partition_by`` the test is ``rank() == 1``
    in a window per group; callers use it after an aggregation, where a group
    is small.  Without it, ``df`` is stored, its best value found, and the rows
    filtered by that one value, so tied rows never meet in one task.
    """
    if not partition_by:
        stored = write_table(df, "ranked")
        best = stored.agg(F.max(value) if largest else F.min(value)).first()[0]
        return stored.where(F.col(value) == F.lit(best))
    order = F.col(value).desc() if largest else F.col(value).asc()
    w = Window.partitionBy(*partition_by).orderBy(order)
    return (
        df.where(F.col(value).isNotNull())
        .withColumn("__rank", F.rank().over(w))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )
