import math

import pytest
from pyspark.sql import functions as F

from feedworks.plans import meters
from feedworks.plans import meters_sql as q
from feedworks.streaming import meters as smeters
from helpers import assert_same_rows, duckdb_rows

CASES = [
    (meters.run_parse_readings, q.PARSE_READINGS_SQL),
    (meters.run_readings_above_baseline, q.READINGS_ABOVE_BASELINE_SQL),
    (meters.run_arrival_window_counts, q.ARRIVAL_WINDOW_COUNTS_SQL),
    (meters.run_meter_alerts_batch, q.METER_ALERTS_SQL),
    (meters.run_reading_history_order, q.READING_HISTORY_ORDER_SQL),
    (meters.run_first_arrivals, q.DEDUP_READINGS_SQL),
    (meters.run_meter_daily_usage, q.METER_DAILY_USAGE_SQL),
    (meters.run_late_reading_counts, q.LATE_READING_COUNTS_SQL),
    (meters.run_baseline_recompute, q.BASELINE_RECOMPUTE_SQL),
    (smeters.run_meter_alerts_stream, q.METER_ALERTS_SQL),
    (smeters.run_dedup_readings_stream, q.DEDUP_READINGS_SQL),
    (smeters.run_meter_message_quarantine, q.METER_MESSAGE_QUARANTINE_SQL),
    (meters.run_redelivered_messages, q.REDELIVERED_MESSAGES_SQL),
    (meters.run_conflicting_readings, q.CONFLICTING_READINGS_SQL),
    (meters.run_meter_gap_report, q.METER_GAP_REPORT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[f"{c[0].__module__.split('.')[-2]}.{c[0].__name__}" for c in CASES])
def test_matches_duckdb_statement_on_odd_rows(spark, odd_dir, run, sql):
    assert_same_rows(run(spark, odd_dir), odd_dir, sql)


def _messages(spark, values):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1, 12, 0)
    rows = [(i + 1, 0, i, t0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id bigint, partition int, offset bigint, arrival_ts timestamp, value string")


def test_parse_and_quarantine_reasons(spark):
    msgs = _messages(
        spark,
        [
            "C1,02/01/2026 14:30 PM,1.5",
            " C1 , 2/1/2026 9:05 ,0.25 ,extra",
            "junk",
            "",
            "c,,",
            ",02/01/2026 14:30,1",
            "C1,31/02/2026 10:00,1",
            "C1,02/01/2026 10:00,n/a",
            "C1,02/01/2026 10:00 AM",
        ],
    )
    parsed = {r.msg_id: r for r in meters.parse_readings(msgs).collect()}
    assert parsed[1].valid and parsed[1].reading_ts.isoformat() == "2026-01-02T14:30:00"
    assert parsed[2].valid and parsed[2].kwh == 0.25 and parsed[2].reading_ts.isoformat() == "2026-01-02T09:05:00"
    reasons = {r.msg_id: r.reason for r in meters.meter_message_quarantine(msgs).collect()}
    assert reasons == {3: "too_few_fields", 4: "too_few_fields", 5: "bad_time", 6: "empty_customer", 7: "bad_time",
                       8: "bad_kwh", 9: "too_few_fields"}


def test_quarantine_parses_each_field_once(spark):
    found = meters.meter_message_quarantine(_messages(spark, ["C1,02/01/2026 10:00,1", None, "junk", "junk"]))
    assert sorted(map(tuple, found.collect())) == [(2, None, "empty_customer"), (3, "junk", "too_few_fields"), (4, "junk", "too_few_fields")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert all(plan.count(f"AS {column}#") == 1 for column in ("customer_id", "reading_ts", "kwh"))


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_quantile_ranks_within_bound(spark, odd_dir, mid_dir, which):
    where = odd_dir if which == "odd" else mid_dir
    got = {r.customer_id: r for r in meters.run_approx_kwh_quantiles(spark, where).collect()}
    rows = duckdb_rows(where, q._PARSED + "SELECT customer_id, list(kwh ORDER BY kwh) FROM v GROUP BY 1")
    assert max(len(v) for _, v in rows) > 1000 or which == "odd"
    assert len(rows) == len(got)
    for cust, values in rows:
        n = len(values)
        r = got[cust]
        assert r.readings == n
        for p, v in ((0.5, r.p50), (0.95, r.p95)):
            target, tol = math.ceil(p * n), max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= tol for k in ranks), (cust, p, v)


def test_alert_stream_resumes_from_checkpoint(spark, tmp_path):
    """Two runs over the same checkpoint: the second sees only the new file."""
    src = tmp_path / "src"
    src.mkdir()
    data = spark.createDataFrame(
        [(1, 0, 0, "2026-01-01 10:05:00", "C1,01/01/2026 10:00,5.0"),
         (2, 0, 1, "2026-01-01 10:20:00", "C1,01/01/2026 10:15,5.0")],
        "msg_id bigint, partition int, offset bigint, arrival_ts string, value string",
    ).selectExpr("msg_id", "partition", "offset", "cast(arrival_ts as timestamp) as arrival_ts", "value")
    data.write.parquet(str(src / "batch1"))
    base = spark.createDataFrame([(1, "C1", "flat", 1.0)], "line_no bigint, customer_id string, tariff string, avg_kwh double")
    schema = data.schema
    run = smeters.StreamRun(str(tmp_path / "ckpt"), str(tmp_path / "out"))

    def go():
        stream = spark.readStream.schema(schema).parquet(str(src / "*"))
        qy, sink = smeters.meter_alerts_stream(stream, base, run, available_now=True)
        qy.awaitTermination()
        return {(r.window_start.isoformat(), r.readings) for r in smeters.alerts(spark, sink).collect()}

    first = go()
    assert ("2026-01-01T10:00:00", 2) in first
    spark.createDataFrame(
        [(3, 0, 2, "2026-01-01 10:35:00", "C1,01/01/2026 10:30,5.0")],
        "msg_id bigint, partition int, offset bigint, arrival_ts string, value string",
    ).selectExpr("msg_id", "partition", "offset", "cast(arrival_ts as timestamp) as arrival_ts", "value").write.parquet(
        str(src / "batch2")
    )
    second = go()
    assert ("2026-01-01T10:00:00", 3) in second
    assert ("2026-01-01T09:15:00", 1) in second
    assert ("2026-01-01T10:30:00", 1) in second


def test_future_dated_readings_close_no_window(spark, tmp_path):
    schema = "msg_id bigint, partition int, offset bigint, arrival_ts string, value string"
    rows = [
        [(1, 0, 0, "2026-01-01 10:00:00", "C1,01/03/2026 10:00,5.0"), (2, 0, 1, "2026-01-01 10:01:00", "C1,01/01/2026 10:00,5.0")],
        [(3, 0, 2, "2026-01-01 10:16:00", "C1,01/01/2026 10:15,5.0")],
    ]
    base = spark.createDataFrame([(1, "C1", None, 1.0)], "line_no bigint, customer_id string, tariff string, avg_kwh double")
    run = smeters.StreamRun(str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    for batch in rows:
        df = spark.createDataFrame(batch, schema).withColumn("arrival_ts", F.col("arrival_ts").cast("timestamp"))
        df.write.mode("append").parquet(str(tmp_path / "messages"))
        stream = spark.readStream.schema(df.schema).parquet(str(tmp_path / "messages"))
        got = smeters.count_alerts(stream, base, run)
    want = meters.meter_alerts(spark.read.parquet(str(tmp_path / "messages")), meters.baselines(base))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() == 9


def test_dedup_stream_keeps_the_first_arrival_across_restarts(spark, tmp_path):
    schema = "msg_id bigint, partition int, offset bigint, arrival_ts string, value string"

    def batch(rows, name):
        spark.createDataFrame(rows, schema).selectExpr(
            "msg_id", "partition", "offset", "cast(arrival_ts as timestamp) as arrival_ts", "value"
        ).write.parquet(str(tmp_path / "src" / name))

    batch([(10, 0, 0, "2026-01-02 10:01:00", "C1,02/01/2026 10:00,1.0"),
           (11, 0, 1, "2026-01-02 10:16:00", "C1,02/01/2026 10:15,2.0")], "b1")
    run = smeters.StreamRun(str(tmp_path / "ckpt"), str(tmp_path / "out"))
    src_schema = spark.read.parquet(str(tmp_path / "src" / "b1")).schema

    def go():
        stream = spark.readStream.schema(src_schema).parquet(str(tmp_path / "src" / "*"))
        q, sink = smeters.dedup_readings_stream(stream, run, available_now=True)
        q.awaitTermination()
        return {(r.reading_ts.isoformat(), r.kwh, r.msg_id) for r in sink.latest(spark, smeters.FIRST_KEYS).collect()}

    assert go() == {("2026-01-02T10:00:00", 1.0, 10), ("2026-01-02T10:15:00", 2.0, 11)}
    # A redelivered copy and a conflicting late value arrive days later.
    batch([(50, 0, 2, "2026-01-05 09:00:00", "C1,02/01/2026 10:00,9.0"),
           (51, 0, 3, "2026-01-05 09:00:01", "C1,02/01/2026 10:30,3.0")], "b2")
    assert go() == {("2026-01-02T10:00:00", 1.0, 10), ("2026-01-02T10:15:00", 2.0, 11), ("2026-01-02T10:30:00", 3.0, 51)}


def test_history_files_skip_only_a_header(spark, tmp_path):
    (tmp_path / "h.csv").write_text(
        "customer,time,a,b,kwh\n"
        "C2,02/01/2026 10:00 AM,x,y,1.5\n"
        "C1,01/02/2026 09:00,x,y,0.5\n"
        "C1,02/01/2026 10:00,x,y,2.5\n"
    )
    got = meters.sort_readings(meters.read_reading_file(spark, str(tmp_path / "h.csv"))).orderBy("position").collect()
    assert [(r.customer_id, r.kwh, r.position) for r in got] == [("C1", 2.5, 1), ("C2", 1.5, 2), ("C1", 0.5, 3)]


def test_history_header_found_when_a_file_spans_several_splits(spark, tmp_path):
    rows = "".join(f"C{i % 7},{1 + i % 28:02d}/01/2026 {i % 24:02d}:00,x,y,{i % 10}.5\n" for i in range(40000))
    (tmp_path / "big.csv").write_text("customer,time,a,b,kwh\n" + rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = meters.read_reading_file(spark, str(tmp_path / "big.csv"))
        assert df.count() == 40000
        assert df.where("reading_ts IS NULL").count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_alert_stream_ignores_a_late_reading_in_a_later_batch(spark, tmp_path):
    schema = "msg_id bigint, partition int, offset bigint, arrival_ts string, value string"

    def batch(rows, name):
        spark.createDataFrame(rows, schema).selectExpr(
            "msg_id", "partition", "offset", "cast(arrival_ts as timestamp) as arrival_ts", "value"
        ).write.parquet(str(tmp_path / "src" / name))

    base = spark.createDataFrame([(1, "C1", "flat", 1.0)], "line_no bigint, customer_id string, tariff string, avg_kwh double")
    batch([(1, 0, 0, "2026-01-03 12:01:00", "C1,03/01/2026 12:00,5.0")], "b1")
    # The second batch: one reading on time, one taken at 06:00 but arriving at 12:20.
    batch([(2, 0, 1, "2026-01-03 12:16:00", "C1,03/01/2026 12:15,5.0"),
           (3, 0, 2, "2026-01-03 12:20:00", "C1,03/01/2026 06:00,5.0")], "b2")
    src_schema = spark.read.parquet(str(tmp_path / "src" / "b1")).schema
    run = smeters.StreamRun(str(tmp_path / "ckpt"), str(tmp_path / "out"))
    stream = spark.readStream.schema(src_schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "src" / "*"))
    q, sink = smeters.meter_alerts_stream(stream, base, run, available_now=True)
    q.awaitTermination()
    got = {(r.window_start.isoformat(), r.readings) for r in smeters.alerts(spark, sink).collect()}
    assert ("2026-01-03T12:00:00", 2) in got and ("2026-01-03T11:15:00", 1) in got
    assert not any(w.startswith("2026-01-03T05") or w.startswith("2026-01-03T06") for w, _ in got)


def test_the_alert_stream_stores_a_reading_once_for_all_its_windows(spark, tmp_path):
    base = spark.createDataFrame([(1, "C1", None, 1.0)], "line_no bigint, customer_id string, tariff string, avg_kwh double")
    row = spark.sql("SELECT 0L msg_id, timestamp'2026-01-01 10:01:00' arrival_ts, 'C1,01/01/2026 10:00,5.0' value")
    row.write.parquet(str(tmp_path / "messages"))
    stream = spark.readStream.schema(row.schema).parquet(str(tmp_path / "messages"))
    run = smeters.StreamRun(str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    q, sink = smeters.meter_alerts_stream(stream, base, run, available_now=True)
    q.awaitTermination()
    assert sink.latest(spark, smeters.PART_KEYS).count() == 1
    assert smeters.alerts(spark, sink).count() == 4


def test_the_alert_stream_keeps_a_reading_once_also_across_a_stop(spark, tmp_path):
    schema = "msg_id bigint, partition int, offset bigint, arrival_ts timestamp, value string"
    base = spark.createDataFrame([(1, "C1", None, 1.0)], "line_no bigint, customer_id string, tariff string, avg_kwh double")
    run = smeters.StreamRun(str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    for i in (0, 1):
        row = spark.range(1).selectExpr(
            f"{i}L msg_id", "0 partition", f"{i}L offset", f"timestamp'2026-01-01 10:0{i + 1}:00' arrival_ts", f"'C1,01/01/2026 10:0{i},5.0' value"
        )
        row.write.mode("append").parquet(str(tmp_path / "messages"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "messages"))
        q, sink = smeters.meter_alerts_stream(stream, base, run, available_now=True)
        q.awaitTermination()
        assert [r.readings for r in sink.latest(spark, smeters.PART_KEYS).collect()] == [i + 1]
        assert [r.readings for r in smeters.alerts(spark, sink).collect()] == [i + 1] * 4


def test_windows_are_made_of_slots_without_a_row_per_reading_and_window(spark):
    at = [0, 5, 12, 39, 40, 41, 95, 1000, -3]
    rows = [(c, f"1970-01-02 00:{(600 + s) // 60:02d}:{(600 + s) % 60:02d}") for s in at for c in ("a", "b", "a")]
    df = spark.createDataFrame([*rows, ("a", None)], "customer_id string, at string").withColumn("at", F.col("at").cast("timestamp"))
    got = meters.windowed_count(df, "at", "40 seconds", "10 seconds")
    window = F.window("at", "40 seconds", "10 seconds")
    want = df.groupBy("customer_id", window.alias("w")).count().select("customer_id", "w.start", "w.end", "count")
    assert sorted(got.collect()) == sorted(want.collect())
    assert "Expand" not in got._jdf.queryExecution().toString()
