"""``key=value`` side files.

A line splits at its first ``=``: the key is what comes before, the value the
rest (possibly empty, possibly holding more ``=``).  Lines without ``=`` are
skipped.  When a key repeats, the line with the highest line number wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.text import key_value


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Small text files as (file, line_no, line), line numbers 1-based.

    Each file is read whole, which suits side files and metadata; large data
    files should go through ``spark.read.text``.
    """
    whole = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file"), "value")
    # A final newline ends the last line; it does not start an empty one.
    body = F.regexp_replace("value", r"\n\z", "")
    lines = whole.select("file", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
    return lines.select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def key_values(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines holding ``=`` with their untrimmed key and value."""
    k, v = key_value(F.col(column))
    return lines.withColumn("key", k).withColumn("value", v).where(F.col("key").isNotNull())


def latest_properties(
    lines: DataFrame,
    keys: Sequence[str] | None = None,
    by: Sequence[str] = ("file",),
    ignore_case: bool = True,
) -> DataFrame:
    """One row per (``by``..., key): the value of the last line for that key.

    With ``ignore_case`` keys are compared and returned lower-cased; ``keys``
    keeps only the listed ones.
    """
    kv = key_values(lines)
    if ignore_case:
        kv = kv.withColumn("key", F.lower("key"))
    if keys is not None:
        wanted = [k.lower() for k in keys] if ignore_case else list(keys)
        kv = kv.where(F.col("key").isin(wanted))
    last = F.max(F.struct(F.col("line_no"), F.col("value"))).alias("__last")
    return kv.groupBy(*by, "key").agg(last).select(*by, "key", F.col("__last.value").alias("value"))


def read_properties(
    spark: SparkSession, path: str, keys: Sequence[str] | None = None, ignore_case: bool = True
) -> DataFrame:
    """``key=value`` files as one row per (file, key), the last line winning."""
    return latest_properties(read_lines(spark, path), keys=keys, ignore_case=ignore_case)
