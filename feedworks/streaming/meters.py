"""The meter jobs as Structured Streaming queries.

* ``meter_alerts_stream``: over-baseline readings per customer and sliding
  reading-time window.  The baseline is loaded once, written as a snapshot
  table and joined as a stream-static lookup.  A reading may be dated in the
  future, so reading time can't tell when a window's state may go.  Windows
  overlap, so readings are counted once, by the slot of one slide that they fall
  in, and in parts, by the hour in which a reading was known: when
  it was taken, or, if that lies ahead, when it arrived.  A 2-hour watermark on
  that time ends each part; only readings that arrived within 2 hours of being
  taken count, so it never drops a counted one.  The query runs in update mode
  into an idempotent upsert log, every 10 seconds by default, and resumes from
  its checkpoint after a stop; ``alerts`` adds up the parts and makes the windows.
* ``dedup_readings_stream``: first arrival per (customer, reading time).  A
  copy may come arbitrarily late, so the state keeps every key; the state
  store keeps it on disk (configure RocksDB on the cluster).
* ``quarantine_stream``: unreadable messages appended to their own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.times import slot_number
from feedworks.plans import meters
from feedworks.session import write_table
from feedworks.sources import tables
from feedworks.streaming.sinks import DEFAULT_TRIGGER, StreamRun, UpsertLog, run_to_end, start

SLOT_KEYS = ["customer_id", "slot"]
PART_KEYS = [*SLOT_KEYS, "known_from"]
PART = "1 hour"
PART_SCHEMA = "customer_id string, slot bigint, known_from timestamp, readings bigint"
FIRST_KEYS = ["customer_id", "reading_ts"]


def alert_parts(messages: DataFrame, baseline: DataFrame) -> DataFrame:
    """Counts of over-baseline readings per customer and slot, in parts by the hour in which they were known."""
    readings = meters.valid_readings(messages, ["customer_id", "reading_ts", "kwh", "arrival_ts"])
    readings = readings.withColumn("known_at", F.least("reading_ts", "arrival_ts")).withWatermark("known_at", meters.ALERT_LATENESS)
    joined = meters.with_baseline(readings, baseline, stored=True)
    counted = meters.timely(joined.where(F.col("kwh") > F.col("avg_kwh")))
    slot = slot_number("reading_ts", meters.ALERT_SLIDE).alias("slot")
    parts = counted.groupBy("customer_id", slot, F.window("known_at", PART).alias("known"))
    return parts.agg(F.count(F.lit(1)).alias("readings")).select(*SLOT_KEYS, F.col("known.start").alias("known_from"), "readings")


def meter_alerts_stream(
    messages: DataFrame,
    baseline_lines: DataFrame,
    run: StreamRun,
    available_now: bool = False,
    trigger: str = DEFAULT_TRIGGER,
):
    """Start the alert query; returns (query, sink of the parts).  The baseline
    snapshot is taken once, at start."""
    baseline = write_table(meters.baselines(baseline_lines), "baseline_snapshot")
    sink = UpsertLog(run.output, PART_KEYS)
    q = start(
        alert_parts(messages, baseline),
        run.checkpoint,
        upsert=sink,
        output_mode="update",
        trigger=trigger,
        available_now=available_now,
    )
    return q, sink


def alerts(spark: SparkSession, sink: UpsertLog) -> DataFrame:
    """The counts of every window so far."""
    parts = sink.latest(spark, PART_KEYS, schema=PART_SCHEMA)
    slots = parts.groupBy(*SLOT_KEYS).agg(F.sum("readings").alias("readings"))
    return meters.slot_windows(slots, meters.ALERT_WINDOW, meters.ALERT_SLIDE)


def count_alerts(messages: DataFrame, baseline_lines: DataFrame, run: StreamRun) -> DataFrame:
    """Process every message now available, after those of earlier calls with
    the same ``run``, and return the window counts over all of them."""
    q, sink = meter_alerts_stream(messages, baseline_lines, run, available_now=True)
    run_to_end(q)
    return alerts(messages.sparkSession, sink)


def dedup_readings_stream(messages: DataFrame, run: StreamRun, available_now: bool = False, trigger: str = DEFAULT_TRIGGER):
    sink = UpsertLog(run.output, FIRST_KEYS)
    first = meters.first_arrivals(messages)
    q = start(first, run.checkpoint, upsert=sink, output_mode="update", trigger=trigger, available_now=available_now)
    return q, sink


def quarantine_stream(messages: DataFrame, run: StreamRun, available_now: bool = False, trigger: str = DEFAULT_TRIGGER):
    q = start(
        meters.meter_message_quarantine(messages),
        run.checkpoint,
        path=run.output,
        output_mode="append",
        trigger=trigger,
        available_now=available_now,
    )
    return q


# ---------------------------------------------------------------- bounded runs over a folder of tables

def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load_stream(spark, tables_dir, "meter_readings")


def run_meter_alerts_stream(spark: SparkSession, tables_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Process every message now available and return the final window counts."""
    run = run or StreamRun.fresh(spark, "meter_alerts")
    return count_alerts(_stream(spark, tables_dir), tables.load(spark, tables_dir, "meter_baselines"), run)


def run_dedup_readings_stream(spark: SparkSession, tables_dir: str, run: StreamRun | None = None) -> DataFrame:
    run = run or StreamRun.fresh(spark, "dedup_readings")
    q, sink = dedup_readings_stream(_stream(spark, tables_dir), run, available_now=True)
    run_to_end(q)
    return sink.latest(spark, FIRST_KEYS, schema="customer_id string, reading_ts timestamp, kwh double, msg_id bigint").select(
        "customer_id", "reading_ts", "kwh", "msg_id"
    )


def run_meter_message_quarantine(spark: SparkSession, tables_dir: str, run: StreamRun | None = None) -> DataFrame:
    run = run or StreamRun.fresh(spark, "meter_quarantine")
    q = quarantine_stream(_stream(spark, tables_dir), run, available_now=True)
    run_to_end(q)
    return spark.read.schema("msg_id bigint, value string, reason string").parquet(run.output)
