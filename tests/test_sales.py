import pytest
from pyspark.sql import functions as F

from feedworks.plans import sales
from feedworks.plans import sales_sql as q
from helpers import assert_same_rows

CASES = [
    (sales.run_customer_join_skew_report, q.CUSTOMER_JOIN_SKEW_REPORT_SQL),
    (sales.run_sales_join, q.SALES_JOIN_SQL),
    (sales.run_units_by_item_location, q.UNITS_BY_ITEM_LOCATION_SQL),
    (sales.run_items_by_customer, q.ITEMS_BY_CUSTOMER_SQL),
    (sales.run_spend_by_customer, q.SPEND_BY_CUSTOMER_SQL),
    (sales.run_revenue_by_item, q.REVENUE_BY_ITEM_SQL),
    (sales.run_units_by_item, q.UNITS_BY_ITEM_SQL),
    (sales.run_sales_by_location, q.SALES_BY_LOCATION_SQL),
    (sales.run_top_location_per_item, q.TOP_LOCATION_PER_ITEM_SQL),
    (sales.run_top_customer_by_items, q.TOP_CUSTOMER_BY_ITEMS_SQL),
    (sales.run_top_customer_by_spend, q.TOP_CUSTOMER_BY_SPEND_SQL),
    (sales.run_bottom_item_by_revenue, q.BOTTOM_ITEM_BY_REVENUE_SQL),
    (sales.run_bottom_item_by_units, q.BOTTOM_ITEM_BY_UNITS_SQL),
    (sales.run_purchase_price_quarantine, q.PURCHASE_PRICE_QUARANTINE_SQL),
    (sales.run_purchase_dedup, q.PURCHASE_DEDUP_SQL),
    (sales.run_customer_item_sets, q.CUSTOMER_ITEM_SETS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement_on_odd_rows(spark, odd_dir, run, sql):
    assert_same_rows(run(spark, odd_dir), odd_dir, sql)


def _small(spark):
    customers = spark.createDataFrame(
        [(1, "a@example.com", "EN", "US"), (2, "b@example.com", "EN", " GB\r"), (3, "c@example.com", "FR", "FR")],
        "customer_id bigint, email_id string, language string, location string, profile string".replace(
            ", profile string", ""
        ),
    )
    trans = spark.createDataFrame(
        [
            (1, 1, 1, "300", "coat"),
            (2, 1, 2, "300", "coat "),
            (3, 1, 2, "300", "coat"),
            (4, 2, 3, "100", "hat"),
            (5, 2, 1, " 100 ", "hat"),
            (6, 2, 9, "100", "hat"),
            (7, 2, None, "100", "hat"),
        ],
        "transaction_id bigint, product_id bigint, customer_id bigint, sell_price string, item_description string",
    )
    return customers, trans


def test_small_case_winners_and_ties(spark):
    c, t = _small(spark)
    assert sorted(map(tuple, sales.units_by_item_location(c, t).collect())) == [
        ("coat", "GB", 2), ("coat", "US", 1), ("hat", "FR", 1), ("hat", "US", 1)
    ]
    assert sorted(map(tuple, sales.top_location_per_item(c, t).collect())) == [
        ("coat", "GB", 2), ("hat", "FR", 1), ("hat", "US", 1)
    ]
    assert sorted(r.customer_id for r in sales.top_customer_by_items(c, t).collect()) == [1, 2]
    assert [r.customer_id for r in sales.top_customer_by_spend(c, t).collect()] == [2]
    assert [r.item_description for r in sales.bottom_item_by_revenue(c, t).collect()] == ["hat"]
    assert [r.item_description for r in sales.bottom_item_by_units(c, t).collect()] == ["hat"]
    assert sales.sales_join(c, t).count() == 5


def test_price_quarantine_reasons(spark):
    rows = [(1, None), (2, " "), (3, "N/A"), (4, " 12.50 "), (5, "12"), (6, "12.5"), (7, "\t")]
    df = spark.createDataFrame(
        [(i, 1, 1, p, "x") for i, p in rows],
        "transaction_id bigint, product_id bigint, customer_id bigint, sell_price string, item_description string",
    )
    got = {r.transaction_id: r.reason for r in sales.purchase_price_quarantine(df).collect()}
    assert got == {1: "null", 2: "empty", 3: "not_a_number", 7: "empty"}


def test_join_splits_heavy_keys_without_changing_rows(spark):
    from feedworks.operators.joins import lookup_join

    facts = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50).alias("k"), F.col("id")
    )
    dim = spark.range(0, 40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    plain = facts.join(dim, "k", "inner")
    split = lookup_join(facts, dim, "k", "inner", broadcast_rows=10, heavy_share=0.05)
    assert sorted(map(tuple, split.select("k", "id", "v").collect())) == sorted(
        map(tuple, plain.select("k", "id", "v").collect())
    )
    with_nulls = facts.union(spark.range(0, 20).select(F.lit(None).cast("bigint").alias("k"), F.col("id") + 10**6))
    left = lookup_join(with_nulls, dim, "k", "left", broadcast_rows=10, heavy_share=0.05)
    plain_left = with_nulls.join(dim, "k", "left")
    assert sorted(map(tuple, left.select("k", "id", "v").collect()), key=repr) == sorted(
        map(tuple, plain_left.select("k", "id", "v").collect()), key=repr
    )


def test_approximate_buyers_within_five_percent(spark, mid_dir):
    from helpers import duckdb_rows

    got = {r.item_description: (r.buyers, r.rows) for r in sales.run_approx_distinct_buyers_per_item(spark, mid_dir).collect()}
    trim = q.trim_ctl("item_description")
    want = duckdb_rows(
        mid_dir,
        f"SELECT {trim} AS item, count(DISTINCT customer_id), count(*) FROM purchases "
        "WHERE customer_id IS NOT NULL AND item_description IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(want)
    for item, exact, rows in want:
        buyers, n = got[item]
        assert n == rows and abs(buyers - exact) <= 0.05 * exact, (item, buyers, exact)
