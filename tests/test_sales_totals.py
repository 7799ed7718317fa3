"""Totals kept current from landed files, against a full run over all of them."""

import os
import shutil

from pyspark.sql import functions as F

from feedworks.plans import sales
from feedworks.sources import tables
from feedworks.streaming.sales_totals import SalesTotals


def exact(shoppers, purchases):
    joined = sales.sales_join(shoppers, purchases)
    sums = joined.groupBy("item_description", "location").agg(
        F.count("*"), F.sum("sell_price").cast("decimal(38,2)"), F.count_distinct("customer_id")
    )
    return {(r[0], r[1]): tuple(r[2:]) for r in sums.collect()}


def assert_totals(found, expected):
    got = {(r.item_description, r.location): (r.units, r.revenue, r.buyers) for r in found.collect()}
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in expected.items()}
    assert all(abs(got[k][2] - v[2]) <= 0.05 * v[2] for k, v in expected.items())


def test_a_repeated_batch_starts_from_the_version_before_it(spark, small_dir, tmp_path):
    shoppers = tables.load(spark, small_dir, "shoppers")
    purchases = tables.load(spark, small_dir, "purchases")
    stored = SalesTotals(str(tmp_path / "out"), shoppers)
    assert stored.totals(spark).count() == 0
    halves = [purchases.where(F.col("transaction_id") % 2 == i).withColumn("file", F.lit(f"{i}")) for i in (0, 1)]
    for number, half in [(0, halves[0]), (1, halves[1]), (1, halves[1]), (2, halves[0]), (3, halves[1]), (4, halves[0])]:
        stored.write_batch(half, number)
    assert_totals(stored.totals(spark), exact(shoppers, purchases))
    assert len([v for v in os.listdir(tmp_path / "out" / "totals") if v.startswith("version=")]) == 3
