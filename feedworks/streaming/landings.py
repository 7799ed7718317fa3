"""Event-driven loading: a topic announces files, and each is loaded exactly once.

Announcements are delivered at least once, so a ledger lists every loaded file.
Each micro-batch keeps the announced locations that no earlier batch has
loaded, writes their lines to the batch's own part of the table, and then its
part of the ledger.  A batch that was stopped halfway runs again under its
number and replaces both parts, so nothing is lost or loaded twice.

A file is an archive, of which every entry is loaded, or a plain text file.  A
location that can't be read stops the load, and the next start tries it again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.sources.archives import LINE_TYPES, list_entries, read_entry_lines
from feedworks.streaming.sinks import DEFAULT_TRIGGER, StreamRun, read_if_written, run_to_end, start

LEDGER_TYPES = "location string, file string, entries bigint, lines bigint"


@dataclass
class LandedFiles:
    """A table of loaded lines and the ledger of loaded files, both below ``path``.

    File names are given relative to ``root``.
    """

    path: str
    root: str | None = None

    def _ledger(self, spark: SparkSession) -> DataFrame | None:
        return read_if_written(spark, f"{self.path}/ledger")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Loads the files that this batch announces first."""
        spark = batch.sparkSession
        new = batch.where(F.col("location").isNotNull()).select(F.col("location").alias("path")).distinct()
        ledger = self._ledger(spark)
        if ledger is not None:
            loaded = ledger.where(F.col("batch_id") < batch_id).select(F.col("location").alias("path"))
            new = new.join(loaded, "path", "left_anti")
        entries = list_entries(new)
        lines = f"{self.path}/lines/batch_id={batch_id}"
        read_entry_lines(entries).write.mode("overwrite").parquet(lines)
        # Counted by entry place, as entries may be empty or share a name.
        files = entries.groupBy("path").agg(F.count("place").alias("entries"))
        counts = spark.read.schema(LINE_TYPES).parquet(lines).groupBy("archive").agg(F.count(F.lit(1)).alias("lines"))
        name = F.substring_index("path", self.root.rstrip("/") + "/", -1) if self.root else F.col("path")
        listed = files.join(counts, files.path == counts.archive, "left").select(
            F.col("path").alias("location"),
            name.alias("file"),
            "entries",
            F.coalesce("lines", F.lit(0)).alias("lines"),
        )
        listed.write.mode("overwrite").parquet(f"{self.path}/ledger/batch_id={batch_id}")

    def files(self, spark: SparkSession) -> DataFrame:
        """Every loaded file with its entries (none for a plain file) and lines."""
        ledger = self._ledger(spark)
        return spark.createDataFrame([], LEDGER_TYPES) if ledger is None else ledger.drop("batch_id")

    def lines(self, spark: SparkSession) -> DataFrame:
        """The lines of every loaded file."""
        found = read_if_written(spark, f"{self.path}/lines")
        return spark.createDataFrame([], LINE_TYPES) if found is None else found.drop("batch_id")


def load_announced_stream(
    announcements: DataFrame,
    run: StreamRun,
    root: str | None = None,
    available_now: bool = False,
    trigger: str = DEFAULT_TRIGGER,
) -> tuple[StreamingQuery, LandedFiles]:
    """Load every file whose location a message's ``value`` announces; returns (query, loaded files).

    Started again with the same ``run``, it goes on after the last finished batch.
    """
    landed = LandedFiles(run.output, root)
    locations = announcements.select(F.trim("value").alias("location"))
    return start(locations, run.checkpoint, upsert=landed, available_now=available_now, trigger=trigger), landed


def load_announced(announcements: DataFrame, run: StreamRun, root: str | None = None) -> DataFrame:
    """Load the files of all messages now available, after those of earlier
    calls with the same ``run``, and return every file loaded so far."""
    query, landed = load_announced_stream(announcements, run, root, available_now=True)
    run_to_end(query)
    return landed.files(announcements.sparkSession).select("file", "entries", "lines")
