"""Facts and a dimension stored by their join key, so that joining them again and again needs no shuffle.

Both are written as bucketed tables of the session's catalog: rows of one key
lie in the bucket of one number on either side, sorted, and Spark merges the
buckets pair by pair.  A key that holds a large share of the facts would fill one
bucket.  Its facts are dealt over many buckets, and its dimension rows are stored
in each of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.joins import SALTS, heavy_keys, marked_keys, salted
from feedworks.session import new_output_path

# About one bucket for every 128 MB of facts keeps a bucket's share in one task's memory.
BUCKETS = 32


@dataclass(frozen=True)
class StoredJoin:
    """Two bucketed tables, by catalog name, and their join key."""

    spark: SparkSession
    facts: str
    dimension: str
    keys: tuple[str, ...]

    def join(self, how: str = "inner") -> DataFrame:
        """The facts with the columns of their dimension row, as ``lookup_join`` gives them."""
        # Merged even if the dimension is small: neither side has to move.
        dimension = self.spark.table(self.dimension).hint("merge")
        return self.spark.table(self.facts).join(dimension, [*self.keys, "__salt"], how).drop("__salt")


def store_join(
    facts: DataFrame, dim: DataFrame, on: str | Sequence[str], name: str, buckets: int = BUCKETS, heavy_share: float | None = None
) -> StoredJoin:
    """Store ``facts`` and ``dim`` as tables ``<name>_facts_...`` and ``<name>_dimension_...``."""
    spark, keys = facts.sparkSession, [on] if isinstance(on, str) else list(on)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    heavy = heavy_keys(facts.select(*keys).where(present), keys, heavy_share)
    sides = salted(facts, dim, keys, SALTS, marked_keys(facts, keys, heavy))
    version, names = uuid.uuid4().hex, []
    for side, kind in zip(sides, ("facts", "dimension"), strict=True):
        by = [*keys, "__salt"]
        names.append(f"{name}_{kind}_{version}")
        # Partitioned as the buckets are, so that each bucket is one file.
        writer = side.repartition(buckets, *by).write.bucketBy(buckets, *by).sortBy(*by)
        writer.option("path", new_output_path(spark, names[-1])).saveAsTable(names[-1])
    return StoredJoin(spark, *names, tuple(keys))
