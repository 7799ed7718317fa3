"""Shop totals kept current as transactions land.

Each micro-batch is summed up on its own, from the new transactions alone, and
added to the stored totals: units and revenue as sums, buyers as sketches that
can be united.  The outcome is stored as a new version, so readers always find
whole totals, and a batch that was stopped halfway runs again from the version
before it.  A ledger of file names keeps a file that is delivered again, even in
another folder, from being counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks.plans import sales
from feedworks.session import remove_written
from feedworks.streaming.sinks import DEFAULT_TRIGGER, StreamRun, read_if_written, run_to_end, start

TOTALS = "item_description string, location string, units bigint, revenue decimal(38,2), buyers bigint"
# Versions that stay behind the newest, for readers that began with them.
OLDER_VERSIONS = 2


@dataclass
class SalesTotals:
    """Stored totals below ``path``; customers are looked up in ``shoppers``."""

    path: str
    shoppers: DataFrame | None = None
    written: list[int] = field(default_factory=list)

    def _version(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest totals, or the newest that an earlier batch than ``before`` stored."""
        stored = read_if_written(spark, f"{self.path}/totals")
        if stored is None:
            return None
        if before is not None:
            stored = stored.where(F.col("version") < before)
        newest = stored.agg(F.max("version")).first()[0]
        return None if newest is None else stored.where(F.col("version") == newest).drop("version")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.select("file").distinct()
        counted = read_if_written(spark, f"{self.path}/files")
        if counted is not None:
            files = files.join(counted.where(F.col("batch_id") < batch_id), "file", "left_anti")
        # A micro-batch has few files, so their names go to every task.
        files.write.mode("overwrite").parquet(f"{self.path}/files/batch_id={batch_id}")
        new = spark.read.schema("file string").parquet(f"{self.path}/files/batch_id={batch_id}")
        totals = sales.sales_parts(self.shoppers, batch.join(F.broadcast(new), "file", "left_semi"))
        before = self._version(spark, batch_id)
        if before is not None:
            totals = sales.added_parts(before.unionByName(totals))
        totals.write.mode("overwrite").parquet(f"{self.path}/totals/version={batch_id}")
        if batch_id not in self.written:
            self.written.append(batch_id)
        while len(self.written) > OLDER_VERSIONS + 1:
            remove_written(spark, f"{self.path}/totals/version={self.written.pop(0)}")

    def totals(self, spark: SparkSession) -> DataFrame:
        """Units, revenue and estimated buyers per item and location so far."""
        newest = self._version(spark)
        if newest is None:
            return spark.createDataFrame([], TOTALS)
        return newest.withColumn("buyers", F.hll_sketch_estimate("buyers"))


def sales_totals_stream(
    spark: SparkSession,
    landing: str,
    shoppers: DataFrame,
    run: StreamRun,
    available_now: bool = False,
    trigger: str = DEFAULT_TRIGGER,
) -> tuple[StreamingQuery, SalesTotals]:
    """Keep totals of the Parquet transaction files that land anywhere below a
    folder; returns (query, stored totals)."""
    kinds = "transaction_id bigint, product_id bigint, customer_id bigint, sell_price string, item_description string"
    landed = spark.readStream.schema(kinds).option("recursiveFileLookup", "true").parquet(landing)
    named = landed.select("*", F.col("_metadata.file_name").alias("file"))
    sink = SalesTotals(run.output, shoppers)
    return start(named, run.checkpoint, upsert=sink, available_now=available_now, trigger=trigger), sink


def update_sales_totals(spark: SparkSession, landing: str, shoppers: DataFrame, run: StreamRun) -> DataFrame:
    """Add every file that landed since the last call with the same ``run``, and return the totals."""
    query, sink = sales_totals_stream(spark, landing, shoppers, run, available_now=True)
    run_to_end(query)
    return sink.totals(spark)
