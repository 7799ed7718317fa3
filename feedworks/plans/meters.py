"""Smart-meter readings: parsing, quarantine, baselines, windows and usage.

Messages arrive as ``customer,dd/MM/yyyy HH:mm [AM|PM],kWh`` text on a
keyless topic.  ``parse_readings`` splits them with built-in functions;
everything downstream is a DataFrame plan that works on a batch table and on
a stream alike (the streaming forms are in ``feedworks.streaming.meters``).

Scale: one meter sends a large share of all messages.  Counting and
percentiles use aggregates with map-side combine; the baseline lookup uses
``lookup_join``, which broadcasts a bounded baseline or splits heavy meters
off the shuffle; the reading-time order uses a distributed sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.text import parse_double, split_fields, trim_ctl
from feedworks.functions.times import interval_seconds, reading_time, seconds_between, slot_number, utc_date
from feedworks.operators.filtering import keep_where
from feedworks.operators.joins import lookup_join
from feedworks.operators.ordering import global_position
from feedworks.session import new_output_path, write_table
from feedworks.sources import tables

# Readings that arrive later than this after they were taken do not count towards alerts.
ALERT_LATENESS = "2 hours"
# Alert windows: one hour long, a new one every 15 minutes, on reading time.
ALERT_WINDOW = "1 hour"
ALERT_SLIDE = "15 minutes"
# The original windows: 40 seconds long, every 10 seconds, on arrival time.
ARRIVAL_WINDOW = "40 seconds"
ARRIVAL_SLIDE = "10 seconds"
# Meters report once in this time.
READING_INTERVAL = "15 minutes"
READING_SECONDS = 15 * 60


def _fields(messages: DataFrame) -> DataFrame:
    parts = split_fields(F.col("value"), ",")
    customer = trim_ctl(F.get(parts, 0))
    return messages.select(
        "*",
        F.size(parts).alias("__nf"),
        F.when(customer != F.lit(""), customer).alias("customer_id"),
        reading_time(F.get(parts, 1)).alias("reading_ts"),
        parse_double(F.get(parts, 2)).alias("kwh"),
    )


def parsed(messages: DataFrame) -> DataFrame:
    """All message columns plus customer_id, reading_ts, kwh and valid."""
    f = _fields(messages)
    valid = F.col("customer_id").isNotNull() & F.col("reading_ts").isNotNull() & F.col("kwh").isNotNull()
    return f.withColumn("valid", valid)


def parse_readings(messages: DataFrame) -> DataFrame:
    """Every message split into customer, reading time and kWh, with a validity flag."""
    return parsed(messages).select("msg_id", "customer_id", "reading_ts", "kwh", "valid")


READING_COLUMNS = ("msg_id", "customer_id", "reading_ts", "kwh", "arrival_ts")


def valid_readings(messages: DataFrame, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """Readable readings with their arrival time; every arrival kept.

    ``columns`` names what the caller uses: the rows leave through a
    generator, which the optimizer cannot prune, so unused message columns
    would otherwise still be read from storage.
    """
    f = _fields(messages)
    ok = F.col("customer_id").isNotNull() & F.col("reading_ts").isNotNull() & F.col("kwh").isNotNull()
    return keep_where(f, ok, list(columns))


def quarantine_reason() -> F.Column:
    return (
        F.when(F.col("__nf") < 3, F.lit("too_few_fields"))
        .when(F.col("customer_id").isNull(), F.lit("empty_customer"))
        .when(F.col("reading_ts").isNull(), F.lit("bad_time"))
        .when(F.col("kwh").isNull(), F.lit("bad_kwh"))
    )


def meter_message_quarantine(messages: DataFrame) -> DataFrame:
    """Unreadable messages, as received, with the first reason that applies."""
    # The reason is made from parsed columns: inside its branches, each parsing step would run again for every use.
    reason = quarantine_reason()
    return keep_where(_fields(messages), reason.isNotNull(), ["msg_id", "value", reason.alias("reason")])


def baselines(baseline_lines: DataFrame) -> DataFrame:
    """One baseline per customer: ``avg_kwh`` of its last line (highest line_no).

    A last line with a NULL average means no baseline; customers without one
    are dropped.
    """
    return (
        baseline_lines.select(trim_ctl("customer_id").alias("customer_id"), "line_no", "avg_kwh")
        .groupBy("customer_id")
        .agg(F.max_by("avg_kwh", "line_no").alias("avg_kwh"))
        .where(F.col("avg_kwh").isNotNull())
    )


def with_baseline(readings: DataFrame, baseline: DataFrame, stored: bool = False) -> DataFrame:
    """Readings of customers with a baseline, beside it.  The baseline is an
    aggregate, so it is stored once before it is sized and joined, unless
    ``stored`` says it already is."""
    return lookup_join(readings, baseline, "customer_id", "inner", materialize=not stored)


def readings_above_baseline(messages: DataFrame, baseline_lines: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Every valid reading strictly above its customer's baseline (customers
    without one are absent); ``with_arrival`` keeps the arrival time."""
    cols = ["msg_id", "customer_id", "reading_ts", "kwh"] + (["arrival_ts"] if with_arrival else [])
    joined = with_baseline(valid_readings(messages, cols), baselines(baseline_lines))
    return joined.where(F.col("kwh") > F.col("avg_kwh")).select(*cols[:4], "avg_kwh", *cols[4:])


def slot_windows(slots: DataFrame, length: str, slide: str) -> DataFrame:
    """Sliding windows from the ``readings`` of each customer and ``slot`` (see ``slot_number``), one row for each pair.

    The first slot with readings in a window gives that window, with the sum
    of the slots from there on.  So no window is found twice, and there is no
    grouping by window, which would hold every reading once for each of its windows.
    """
    step = interval_seconds(slide)
    count = interval_seconds(length) // step
    by_time = Window.partitionBy("customer_id").orderBy("slot")
    near = {f"__after{i}": F.lead(F.struct("slot", "readings"), i).over(by_time) for i in range(1, count)}
    placed = slots.select("*", F.lag("slot").over(by_time).alias("__before"), *[c.alias(name) for name, c in near.items()])

    def window(back: int) -> F.Column:
        """The window that starts ``back`` slots before this one."""
        first, total = F.col("slot") - back, F.col("readings")
        for name in list(near)[: count - 1 - back]:
            total += F.when(F.col(f"{name}.slot") < first + count, F.col(f"{name}.readings")).otherwise(0)
        return F.when(F.col("__before").isNull() | (first > F.col("__before")), F.struct(first.alias("first"), total.alias("readings")))

    found = placed.select("customer_id", F.explode(F.array(*map(window, range(count)))).alias("w")).where(F.col("w").isNotNull())
    return found.select(
        "customer_id",
        F.timestamp_seconds(F.col("w.first") * step).alias("window_start"),
        F.timestamp_seconds((F.col("w.first") + count) * step).alias("window_end"),
        F.col("w.readings").alias("readings"),
    )


def windowed_count(df: DataFrame, time_col: str, length: str, slide: str) -> DataFrame:
    """Rows per customer in sliding windows of ``time_col`` (empty windows give no row)."""
    slots = df.where(F.col(time_col).isNotNull()).groupBy("customer_id", slot_number(time_col, slide).alias("slot"))
    return slot_windows(slots.agg(F.count(F.lit(1)).alias("readings")), length, slide)


def arrival_window_counts(messages: DataFrame, baseline_lines: DataFrame) -> DataFrame:
    above = readings_above_baseline(messages, baseline_lines, with_arrival=True)
    return windowed_count(above, "arrival_ts", ARRIVAL_WINDOW, ARRIVAL_SLIDE)


def timely(df: DataFrame) -> DataFrame:
    """Readings that arrived at most ``ALERT_LATENESS`` after they were taken."""
    return df.where(F.col("arrival_ts") <= F.col("reading_ts") + F.expr(f"INTERVAL {ALERT_LATENESS}"))


def meter_alerts(messages: DataFrame, baseline: DataFrame) -> DataFrame:
    """Over-baseline readings per customer and sliding reading-time window.

    ``baseline`` is the per-customer lookup of ``baselines``.  Works on a batch
    table and on a stream; the stream form adds a watermark to bound state.
    """
    joined = with_baseline(valid_readings(messages, ["customer_id", "reading_ts", "kwh", "arrival_ts"]), baseline)
    counted = timely(joined.where(F.col("kwh") > F.col("avg_kwh")))
    return windowed_count(counted, "reading_ts", ALERT_WINDOW, ALERT_SLIDE)


def first_arrivals(messages: DataFrame) -> DataFrame:
    """One reading per (customer, reading time): the smallest msg_id wins."""
    # Fixed-width buffers (min and min_by), so Spark plans a hash aggregate.
    return (
        valid_readings(messages, ["msg_id", "customer_id", "reading_ts", "kwh"])
        .groupBy("customer_id", "reading_ts")
        .agg(F.min_by("kwh", "msg_id").alias("kwh"), F.min("msg_id").alias("msg_id"))
    )


def meter_daily_usage(first: DataFrame) -> DataFrame:
    """Readings, total and peak kWh per customer and UTC day (first arrivals only)."""
    return first.groupBy("customer_id", utc_date(F.col("reading_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("kwh").alias("kwh_total"),
        F.max("kwh").alias("kwh_max"),
    )


def late_reading_counts(messages: DataFrame) -> DataFrame:
    """Per customer: readings, those arriving over 2 hours late, and the largest delay in seconds."""
    r = valid_readings(messages, ["customer_id", "reading_ts", "arrival_ts"])
    late = F.col("arrival_ts") > F.col("reading_ts") + F.expr(f"INTERVAL {ALERT_LATENESS}")
    return r.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.max(seconds_between(F.col("arrival_ts"), F.col("reading_ts"))).alias("max_delay_seconds"),
    )


def approx_kwh_quantiles(messages: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per customer: reading count and approximate median and 95th percentile of kWh.

    The rank of each returned value is within ``n / accuracy`` of its target
    (exact below ``accuracy`` readings); the default keeps that ten times
    inside 1% of the readings.
    """
    q = F.percentile_approx("kwh", [0.5, 0.95], accuracy)
    return (
        valid_readings(messages, ["customer_id", "kwh"])
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("__q"))
        .select("customer_id", "readings", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))
    )


def baseline_recompute(first: DataFrame) -> DataFrame:
    """A fresh baseline per customer: the mean kWh of its first-arrival readings."""
    return first.groupBy("customer_id").agg(F.count(F.lit(1)).alias("readings"), F.avg("kwh").alias("avg_kwh"))


def write_baseline_file(baseline: DataFrame, path: str) -> None:
    """Comma-separated baseline file: customer, an unused field, average."""
    line = F.concat_ws(",", F.col("customer_id"), F.lit(""), F.col("avg_kwh").cast("string"))
    baseline.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_baseline_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a baseline file back as (customer_id, avg_kwh): fields 1 and 3."""
    parts = split_fields(F.col("value"), ",")
    return spark.read.text(path).select(
        trim_ctl(F.get(parts, 0)).alias("customer_id"), parse_double(F.get(parts, 2)).alias("avg_kwh")
    )


def read_reading_file(
    spark: SparkSession,
    path: str,
    fields: tuple[int, int, int] = (0, 1, 4),
    header: bool = True,
) -> DataFrame:
    """Meter history files: comma-separated lines whose fields at positions
    ``fields`` (0-based) are customer, day-first time and kWh.  Only a first
    line that does not parse as a reading is skipped as a header; every other
    line is kept, unreadable ones with NULLs."""
    parts = split_fields(F.col("value"), ",")
    c, t, k = fields
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file"),
        trim_ctl(F.get(parts, c)).alias("customer_id"),
        reading_time(F.get(parts, t)).alias("reading_ts"),
        parse_double(F.get(parts, k)).alias("kwh"),
        F.input_file_block_start().alias("__split"),
        F.monotonically_increasing_id().alias("__row"),
    )
    if header:
        # A file's first line is the first row of the split that starts at offset 0.
        first = lines.groupBy("file").agg(F.min(F.when(F.col("__split") == 0, F.col("__row"))).alias("__first"))
        lines = lookup_join(lines, first, "file", "left").where(
            ~((F.col("__row") == F.col("__first")) & F.col("reading_ts").isNull())
        )
    return lines.select("customer_id", "reading_ts", "kwh")


def sort_readings(readings: DataFrame) -> DataFrame:
    """Readable readings in reading-time order, numbered (ties by customer and kWh)."""
    ok = readings.where(F.col("reading_ts").isNotNull() & F.col("customer_id").isNotNull())
    return global_position(ok, [F.col("reading_ts"), F.col("customer_id"), F.col("kwh")])


def reading_history_order(messages: DataFrame) -> DataFrame:
    """Valid readings numbered by (reading_ts, customer_id, kwh, msg_id)."""
    r = valid_readings(messages, ["msg_id", "customer_id", "reading_ts", "kwh"])
    return global_position(r, [F.col("reading_ts"), F.col("customer_id"), F.col("kwh"), F.col("msg_id")])


# ---------------------------------------------------------------- feed quality

def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Readings delivered more than once (an at-least-once topic redelivers):
    per repeated message text, how often it came and when.  Unreadable texts
    repeat by themselves and are left out."""
    return (
        valid_readings(messages, ["value", "msg_id", "arrival_ts"]).groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("msg_id").alias("first_msg_id"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("deliveries") > 1)
    )


def meter_gap_report(messages: DataFrame) -> DataFrame:
    """Per customer, the 15-minute slots from its first to its last reading:
    how many there are, how many hold no reading, and the longest such run."""
    slot = F.window("reading_ts", READING_INTERVAL)["start"]
    slots = valid_readings(messages, ["customer_id", "reading_ts"]).select("customer_id", slot.alias("slot")).distinct()
    before = F.lag("slot").over(Window.partitionBy("customer_id").orderBy("slot"))
    steps = slots.withColumn("__step", seconds_between(F.col("slot"), before) / READING_SECONDS)
    expected = seconds_between(F.max("slot"), F.min("slot")) / READING_SECONDS + 1
    return steps.groupBy("customer_id").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        expected.cast("bigint").alias("expected"),
        (expected - F.count(F.lit(1))).cast("bigint").alias("missing"),
        F.coalesce(F.max("__step") - 1, F.lit(0)).cast("bigint").alias("longest_gap"),
    )


def conflicting_readings(messages: DataFrame) -> DataFrame:
    """(customer, reading time) pairs whose valid readings disagree on kWh."""
    r = valid_readings(messages, ["customer_id", "reading_ts", "kwh"])
    return (
        r.groupBy("customer_id", "reading_ts")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("kwh").alias("distinct_kwh"),
            F.min("kwh").alias("min_kwh"),
            F.max("kwh").alias("max_kwh"),
        )
        .where(F.col("distinct_kwh") > 1)
    )


# ---------------------------------------------------------------- jobs over a folder of tables

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "meter_readings")


def _baseline_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "meter_baselines")


def run_parse_readings(spark, tables_dir):
    return parse_readings(_messages(spark, tables_dir))


def run_readings_above_baseline(spark, tables_dir):
    return readings_above_baseline(_messages(spark, tables_dir), _baseline_lines(spark, tables_dir))


def run_arrival_window_counts(spark, tables_dir):
    return arrival_window_counts(_messages(spark, tables_dir), _baseline_lines(spark, tables_dir))


def run_meter_alerts_batch(spark, tables_dir):
    return meter_alerts(_messages(spark, tables_dir), baselines(_baseline_lines(spark, tables_dir)))


def run_reading_history_order(spark, tables_dir):
    return reading_history_order(_messages(spark, tables_dir))


def run_first_arrivals(spark, tables_dir):
    return first_arrivals(_messages(spark, tables_dir))


def run_meter_daily_usage(spark, tables_dir):
    return meter_daily_usage(first_arrivals(_messages(spark, tables_dir)))


def run_late_reading_counts(spark, tables_dir):
    return late_reading_counts(_messages(spark, tables_dir))


def run_approx_kwh_quantiles(spark, tables_dir):
    return approx_kwh_quantiles(_messages(spark, tables_dir))


def run_baseline_recompute(spark, tables_dir):
    result = baseline_recompute(first_arrivals(_messages(spark, tables_dir)))
    stored = write_table(result, "baseline_recompute")
    write_baseline_file(stored, new_output_path(spark, "baseline_file"))
    return stored


def run_redelivered_messages(spark, tables_dir):
    return redelivered_messages(_messages(spark, tables_dir))


def run_meter_gap_report(spark, tables_dir):
    return meter_gap_report(_messages(spark, tables_dir))


def run_conflicting_readings(spark, tables_dir):
    return conflicting_readings(_messages(spark, tables_dir))
