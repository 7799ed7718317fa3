"""Joins of stored tables."""

import contextlib
import io

import pytest
from helpers import assert_same_rows

from feedworks.operators.stored import store_join
from feedworks.plans import sales, sales_sql
from feedworks.sources import tables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_sales_join_without_exchange(spark, request, folder):
    folder = request.getfixturevalue(folder)
    stored = sales.store_sales(*(tables.load(spark, folder, n) for n in ("shoppers", "purchases")), buckets=4)
    joined = sales.stored_sales_join(stored)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        joined.explain()
    assert "Exchange" not in plan.getvalue() and "SortMergeJoin" in plan.getvalue()
    assert_same_rows(joined, folder, sales_sql.SALES_JOIN_SQL)


def test_a_heavy_key_is_dealt_over_buckets(spark):
    facts = spark.range(2000).selectExpr("if(id % 3 = 0, 7, id) k", "id v").union(spark.sql("SELECT null, -1L"))
    dim = spark.sql("SELECT * FROM VALUES (7L, 'a'), (7L, 'b'), (8L, 'c'), (5000L, 'd') t(k, w)")
    stored = store_join(facts, dim, "k", "heavy", 8, 0.1)
    sizes = [r["count"] for r in spark.table(stored.facts).where("k = 7").groupBy("_metadata.file_name").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 250
    for how in ("inner", "left"):
        assert sorted(stored.join(how).collect(), key=str) == sorted(facts.join(dim, "k", how).collect(), key=str)
