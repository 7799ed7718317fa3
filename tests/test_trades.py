import contextlib
import io

import pytest

from feedworks.operators.aggregate import AggregateConfigError, group_aggregate
from feedworks.operators.derive import ExpressionConfigError, derive_columns
from feedworks.operators.joins import join_all
from feedworks.operators.reconcile import Rule, RuleError, reconcile
from feedworks.plans import loads, trades
from feedworks.plans import trades_sql as q
from feedworks.plans.loads_sql import CONSTRAINED_LOAD_SQL
from feedworks.sources import tables
from helpers import assert_same_rows

CASES = [
    (trades.run_grouping, q.GROUPING_SQL),
    (trades.run_join_all_theta, q.AMOUNT_DISAGREEMENT_SQL),
    (trades.run_customer_product_join, q.CUSTOMER_PRODUCT_JOIN_SQL),
    (trades.run_trade_recon_report, q.TRADE_RECON_REPORT_SQL),
    (trades.run_recon_status_summary, q.RECON_STATUS_SUMMARY_SQL),
    (trades.run_trade_recon_with_tolerance, q.TRADE_RECON_WITH_TOLERANCE_SQL),
    (trades.run_trade_exception_report, q.TRADE_EXCEPTION_REPORT_SQL),
    (loads.run_constrained_load, CONSTRAINED_LOAD_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement_on_odd_rows(spark, odd_dir, run, sql):
    assert_same_rows(run(spark, odd_dir), odd_dir, sql)


def test_derived_columns_match(spark, odd_dir):
    df = derive_columns(tables.load(spark, odd_dir, "trades"), trades.DERIVED)
    assert_same_rows(df, odd_dir, q.DERIVED_SQL)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_equi_predicates_plan_no_cartesian_step(spark, odd_dir):
    plan = _plan(trades.run_customer_product_join(spark, odd_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    plan = _plan(trades.run_join_all_theta(spark, odd_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_join_all_limits_and_renames(spark):
    dfs = [spark.createDataFrame([(1,)], "k int") for _ in range(27)]
    with pytest.raises(ValueError):
        join_all(dfs, "a.k = b.k")
    out = join_all(dfs[:2], "a.k = b.k")
    assert out.columns == ["a_k", "b_k"]


def test_grouping_keeps_every_pair_and_rejects_unknown(spark):
    df = spark.createDataFrame([("x", 1), ("x", 5)], "k string, v int")
    got = group_aggregate(df, " k ", " v:min , v:max ").collect()[0]
    assert (got.min_v, got.max_v) == (1, 5)
    with pytest.raises(AggregateConfigError):
        group_aggregate(df, "k", "v:median_ish")


def test_expressions_cannot_see_siblings(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ExpressionConfigError):
        derive_columns(df, {"x": {"ctype": "int", "value": "a + 1"}, "y": {"ctype": "int", "value": "x + 1"}})


@pytest.mark.parametrize("value", ["sum(a)", "row_number() over (order by a)", "explode(array(a, a))"])
def test_expressions_give_one_value_per_row(spark, value):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ExpressionConfigError):
        derive_columns(df, {"x": {"ctype": "int", "value": value}})


def test_tolerance_includes_its_bound(spark):
    schema = "asset_id int, amount int"
    left = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (4, None)], schema)
    right = spark.createDataFrame([(1, 15), (2, 5), (3, 16), (4, 0)], schema)
    got = {r.asset_id: r.status for r in trades.trade_recon(left, right, trades.TOLERANT_RULE).collect()}
    assert got == {1: "match", 2: "match", 3: "break", 4: "break"}


def test_constrained_load_refuses_a_whole_table(spark):
    df = spark.createDataFrame([("A", "x"), (None, "y"), ("a", "x")], "kind string, other string")
    allowed = {"kind": ["A"], "other": ["x", "y"]}
    assert loads.constrained_load(df, "t", allowed) == [("t", "kind", 3, 1, False), ("t", "other", 3, 0, False)]
    assert loads.constrained_load(df.where("kind = 'A'"), "t", allowed)[0] == ("t", "kind", 1, 0, True)


def test_reconcile_statuses(spark):
    left = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, 1), (4, 1), (5, 7), (6, None)], "k int, amount int")
    right = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 1), (7, 3), (6, 2)], "k int, amount int")
    rule = Rule.from_config({"matchingKey": "k", "reconKey": "amount", "tolrance": {"amount": 0}})
    got = {r.k: r.status for r in reconcile(left, right, rule).collect()}
    assert got == {1: "match", 2: "break", 3: "match", 4: "duplicate", 5: "left_only", 6: "break", 7: "right_only"}
    loose = Rule.from_config({"matchingKey": "k", "reconKey": "amount", "tolerance": {"amount": 1}})
    assert {r.k: r.status for r in reconcile(left, right, loose).collect()}[2] == "match"
    with pytest.raises(RuleError):
        Rule.from_config({"matchingKey": "k", "reconKey": "amount", "tolerance": {"amount": -1}})
    with pytest.raises(RuleError):
        Rule.from_config({"matchingKey": [], "reconKey": "amount"})


def test_reconcile_compares_text_exactly(spark):
    left = spark.createDataFrame([(1, 10, "usd"), (2, 10, "eur"), (3, 5, None)], "k int, amount int, currency string")
    right = spark.createDataFrame([(1, 10, "usd"), (2, 10, "EUR"), (3, 5, None)], "k int, amount int, currency string")
    rule = Rule.from_config({"matchingKey": "k", "reconKey": "amount,currency", "tolerance": {"amount": 0}})
    got = {r.k: (r.status, r.left_currency, r.right_currency) for r in reconcile(left, right, rule).collect()}
    assert got == {1: ("match", "usd", "usd"), 2: ("break", "eur", "EUR"), 3: ("match", None, None)}
    with pytest.raises(RuleError):
        reconcile(left, right, Rule.from_config({"matchingKey": "k", "reconKey": "currency", "tolerance": {"currency": 1}}))


@pytest.mark.parametrize("tables_dir", ["small_dir", "odd_dir"])
def test_outputs_share_configured_functions(spark, request, tables_dir):
    folder = request.getfixturevalue(tables_dir)
    signed = trades.run_signed_amounts(spark, folder)
    assert dict(signed.dtypes) == {
        "RecordID": "bigint", "AssetID": "bigint", "Direction": "int", "SignedAmount": "bigint", "TradeAmount": "double"
    }
    assert_same_rows(signed, folder, q.SIGNED_AMOUNTS_SQL)
    assert not any(spark.catalog.functionExists(name) for name in trades.SIGNED_FUNCTIONS)


def one_argument(value):
    return {"parameters": {"x": "int"}, "ctype": "int", "value": value}


@pytest.mark.parametrize(
    "functions",
    [
        {"f": one_argument("x + unknown(x)")},
        {"f": one_argument("g(x)"), "g": one_argument("f(x)")},
        {"f": one_argument("f(x - 1)")},
        {"f": one_argument("x +")},
        {"f": one_argument("y")},
        {"f": one_argument("sum(x)")},
        {"f": {"value": "1"}},
        {"f(": one_argument("x")},
        {"upper": one_argument("x")},
        {"f": {"parameters": {"x": "shape"}, "ctype": "int", "value": "x"}},
    ],
    ids=["unknown", "circular", "recursive", "syntax", "other column", "aggregate", "incomplete", "name", "taken", "type"],
)
def test_unusable_functions_are_refused(spark, functions):
    df = spark.range(3)
    with pytest.raises(ExpressionConfigError):
        derive_columns(df, {"y": {"ctype": "int", "value": "id"}}, functions)
    assert not spark.catalog.functionExists("f")


def test_balances_of_configured_sources(spark):
    spark.sql(
        "SELECT * FROM VALUES ('A', 'eur', timestamp'2026-01-01 23:00:00', 5L), ('A', 'EUR', timestamp'2026-01-01 01:00:00', 2L),"
        " ('B', 'eur', timestamp'2026-01-01 01:00:00', null), ('C', 'eur', timestamp'2026-01-02 00:00:00', 1L) t(name, currency, booked_at, amount)"
    ).createOrReplaceTempView("balances")
    left, right = {"hiveQuery": "SELECT * FROM balances"}, {"hiveQuery": "SELECT * FROM balances WHERE name <> 'C' AND (amount IS NULL OR amount > 2)"}
    report = trades.balance_recon_job(spark, {"left": left, "right": right})
    rows = {r.name: (r.currency, r.left_amount, r.right_amount, r.status) for r in report.collect()}
    assert rows == {"A": ("EUR", 7, 5, "break"), "B": ("EUR", None, None, "match"), "C": ("EUR", 1, None, "left_only")}
    for bad in ({"left": left}, {"left": left, "right": {"hiveQuery": "SELECT 1 amount"}}, {"left": left, "right": {}}):
        with pytest.raises(ValueError):
            trades.balance_recon_job(spark, bad)
