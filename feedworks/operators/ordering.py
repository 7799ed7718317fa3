"""Global positions (1, 2, 3, ...) over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark's distributed sort;
each row records its partition and its index within it; the sorted rows are
written once (so the numbering survives task retries and executor loss);
then one small aggregate gives the row count of every partition, and the
running offsets (one number per partition) are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.session import write_table

_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based, gap-free ``name`` column following ``order``.

    ``order`` must be a total order (end it with a unique column), or equal
    rows get an arbitrary but consistent relative position.
    """
    numbered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    stored = write_table(numbered, "ordered")
    counts = stored.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a tiny window, not one over the data.
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    # One row per sort partition: its size is set by the partition count, not the data.
    return (
        stored.join(F.broadcast(offsets), "__part")
        .withColumn(
            name,
            (
                F.coalesce(F.col("__offset"), F.lit(0))
                + (F.col("__mid") - F.shiftleft(F.col("__part").cast("bigint"), _SHIFT))
                + F.lit(1)
            ).cast("bigint"),
        )
        .drop("__part", "__mid", "__offset")
    )
