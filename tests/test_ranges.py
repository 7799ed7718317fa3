"""Range joins against comparing every pair, on rows that the tests make up."""

import contextlib
import io
import random

import pytest
from helpers import assert_same_rows

from feedworks.operators import joins
from feedworks.operators.ranges import Between, join_within, range_join
from feedworks.plans import trades, trades_sql


@pytest.fixture(params=["broadcast", "shuffle"])
def plan_kind(request, monkeypatch):
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    return request.param


def made_up(seed, n=300):
    rnd = random.Random(seed)
    values = [(i, rnd.choice([rnd.uniform(-1000, 1000), 5.0, 5.0])) for i in range(n)] + [(n, None), (n + 1, 1e12)]
    ranges = []
    for i in range(n):
        low = rnd.choice([rnd.uniform(-1000, 1000), 5.0])
        ranges.append((i, low, low + rnd.choice([0, 0.01, 3, 500, -1, 1e6])))
    return values, [*ranges, (n, None, 4.0), (n + 1, 1.0, None)]


def test_range_join_equals_all_pairs(spark, plan_kind):
    values, ranges = made_up(1)
    left = spark.createDataFrame(values, "i int, x double")
    right = spark.createDataFrame(ranges, "j int, low double, high double")
    found = range_join(left, right, [Between("x", "low", "high")])
    expected = [(i, j) for i, x in values for j, a, b in ranges if None not in (x, a, b) and a <= x <= b]
    assert found.columns == ["i", "x", "j", "low", "high"]
    assert sorted((r.i, r.j) for r in found.collect()) == sorted(expected)
    assert range_join(left, right.limit(0), [Between("x", "low", "high")]).count() == 0


def test_two_inequalities_need_no_nested_loop(spark, plan_kind):
    values, ranges = made_up(2)
    a = spark.createDataFrame([(i, x, i % 5) for i, x in values], "id int, x double, y int")
    b = spark.createDataFrame([(j, low, high, j % 5) for j, low, high in ranges], "id int, low double, high double, y int")
    joined = join_within(a, b, [Between("a.x", "b.low", "b.high"), Between("a.y", "b.y - 1", "b.y")], "a.id <> b.id")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        joined.explain()
    assert "NestedLoop" not in plan.getvalue() and "Cartesian" not in plan.getvalue()
    a.createOrReplaceTempView("range_a")
    b.createOrReplaceTempView("range_b")
    pairs = spark.sql(
        "SELECT a.id, b.id FROM range_a a JOIN range_b b"
        " ON a.x >= b.low AND a.x <= b.high AND a.y BETWEEN b.y - 1 AND b.y AND a.id <> b.id"
    )
    assert joined.columns == ["a_id", "x", "a_y", "b_id", "low", "high", "b_y"]
    assert sorted((r.a_id, r.b_id) for r in joined.collect()) == sorted(map(tuple, pairs.collect()))


def test_times_and_configured_ranges(spark, tmp_path):
    spark.sql("SELECT 1 id, timestamp'2026-01-02 00:00:00' at").write.parquet(str(tmp_path / "a"))
    spark.sql(
        "SELECT 7 other, date'2026-01-01' d UNION ALL SELECT 8, date'2026-01-03' UNION ALL SELECT 9, date'2026-01-09'"
    ).write.parquet(str(tmp_path / "b"))
    section = {
        "inputs": [{"location": str(tmp_path / "a")}, {"location": str(tmp_path / "b")}],
        "ranges": [{"value": "a.at", "low": "b.d - INTERVAL 1 DAY", "high": "b.d + INTERVAL 1 DAY"}],
    }
    found = trades.run_job(spark, {"joinFile": section})["joinFile"]
    assert sorted(r.other for r in found.collect()) == [7, 8]
    with pytest.raises(ValueError, match="low"):
        trades.run_job(spark, {"joinFile": {**section, "ranges": [{"value": "a.at"}]}})


@pytest.mark.parametrize("tables", ["small_dir", "mid_dir", "odd_dir"])
def test_unmatched_trade_candidates(spark, request, tables, plan_kind):
    folder = request.getfixturevalue(tables)
    assert_same_rows(trades.run_unmatched_trade_candidates(spark, folder), folder, trades_sql.UNMATCHED_TRADE_CANDIDATES_SQL)
