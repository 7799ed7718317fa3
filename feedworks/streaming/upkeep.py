"""A table that a stream writes, and its upkeep: merging the small files that batches leave.

Every micro-batch is a part of its own.  A small index lists the parts, each with
the first and last batch that it holds, and readers take the parts that no other
one covers.  Upkeep writes the batches since the last one into few files, ordered
by a column, and then lists them as one part, which replaces the batches for all
later readers at once.  What was written is never rewritten a second time.

A part counts once its index entry is there, a single small file.  So a batch or
an upkeep that was stopped halfway leaves nothing that a reader would see.
Replaced files stay until the next upkeep, for readers that began before, and
only those that this process wrote are removed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.session import remove_written
from feedworks.streaming.sinks import read_if_written

FILE_ROWS = 2_000_000


@dataclass
class StreamTable:
    """The table below ``path``.  ``order_by`` names the column by which merged files divide the rows."""

    path: str
    order_by: str
    own: set[str] = field(default_factory=set)
    replaced: list[str] = field(default_factory=list)

    def _add(self, rows: DataFrame, name: str, first: int, last: int) -> None:
        """Writes a part and then lists it."""
        rows.write.mode("overwrite").parquet(f"{self.path}/parts/{name}")
        entry = rows.sparkSession.range(1).select(F.lit(first).alias("first"), F.lit(last).alias("last"), F.lit(name).alias("name"))
        entry.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/index/entry={name}")
        self.own.add(name)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._add(batch, f"batch_{batch_id}", batch_id, batch_id)

    def _parts(self, spark: SparkSession) -> list[tuple[int, int, str]]:
        """(first batch, last batch, name) of the parts that no other part covers, in order."""
        index = read_if_written(spark, f"{self.path}/index")
        listed = [] if index is None else [tuple(r) for r in index.select("first", "last", "name").collect()]
        current: list[tuple[int, int, str]] = []
        for part in sorted(listed, key=lambda p: (p[0], -p[1])):
            if not current or part[1] > current[-1][1]:
                current.append(part)
        return current

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Every row written so far, once; none, of the given ``schema``, before the first batch."""
        parts = self._parts(spark)
        if not parts:
            return spark.createDataFrame([], schema)
        return spark.read.parquet(*(f"{self.path}/parts/{name}" for *_, name in parts))

    def upkeep(self, spark: SparkSession) -> None:
        """Merges the batches since the last upkeep, and removes the files that the last one replaced."""
        for name in self.replaced:
            remove_written(spark, f"{self.path}/index/entry={name}")
            remove_written(spark, f"{self.path}/parts/{name}")
        self.own -= set(self.replaced)
        self.replaced = []
        batches = [part for part in self._parts(spark) if part[2].startswith("batch_")]
        if len(batches) < 2:
            return
        rows = spark.read.parquet(*(f"{self.path}/parts/{name}" for *_, name in batches))
        files = rows.count() // FILE_ROWS + 1
        self._add(rows.repartitionByRange(files, self.order_by), f"merged_{uuid.uuid4().hex}", batches[0][0], batches[-1][1])
        self.replaced = [name for *_, name in batches if name in self.own]


def rows_and_files_per_day(table: DataFrame, time: str) -> DataFrame:
    """For each UTC day, its rows and how many of the table's files hold some of them."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    per_file = table.groupBy(day.alias("day"), F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
    return per_file.groupBy("day").agg(F.sum("n").alias("messages"), F.count("*").alias("files"))
