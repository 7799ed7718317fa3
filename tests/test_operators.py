import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedworks.operators.aggregate import concat_by_key, distinct_by_key, map_by_key, min_row_by_key
from feedworks.operators.joins import lookup
from feedworks.operators.ordering import global_position
from feedworks.operators.ranking import keep_extreme
from feedworks.operators.reconcile import Rule, reconcile


def test_lookup_default_and_strict(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (1,)], "k int")
    dim = spark.createDataFrame([(1, "a"), (3, None)], "k int, v string")
    got = sorted(map(tuple, lookup(df, dim, "k", "v", default="").collect()), key=repr)
    assert got == sorted([(1, "a"), (1, "a"), (2, ""), (None, "")], key=repr)
    with pytest.raises(Exception, match="found no row"):
        lookup(df, dim, "k", "v", strict=True).select("k").collect()
    nulls = spark.createDataFrame([(3,)], "k int")
    assert lookup(nulls, dim, "k", "v", default="x").collect()[0].v is None


def test_min_row_by_key_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, 10.0, "r2", "a"), (1, 10.0, "r1", "b"), (1, 12.0, "r0", "c"), (2, None, "r1", "d"), (2, 5.0, None, "e"),
         (2, 5.0, "z", "f")],
        "p int, price double, rival string, note string",
    )
    got = {r.p: (r.price, r.rival, r.note) for r in min_row_by_key(df, ["p"], "price", ["rival"]).collect()}
    assert got == {1: (10.0, "r1", "b"), 2: (5.0, "z", "f")}


def test_key_collections(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, "a"), ("k", 3, "a"), ("j", 1, "x")], "key string, o int, v string")
    assert {r.key: r.v for r in concat_by_key(df, "key", "v", ["o"]).collect()} == {"k": "aba", "j": "x"}
    assert {r.key: list(r.v) for r in distinct_by_key(df, "key", "v").collect()} == {"k": ["a", "b"], "j": ["x"]}
    m = map_by_key(df.withColumn("m", F.lit("only")), ["key"], "m", "v", ["o"]).collect()
    assert {r.key: r.map for r in m} == {"k": {"only": "a"}, "j": {"only": "x"}}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=40),
       st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, v int")
    spread = df.repartition(parts)
    a = sorted(map(tuple, keep_extreme(df, "v", ["k"]).collect()), key=repr)
    b = sorted(map(tuple, keep_extreme(spread, "v", ["k"]).collect()), key=repr)
    assert a == b
    rule = Rule.from_config({"matchingKey": "k", "reconKey": "v"})
    uniq = df.dropDuplicates(["k"])
    assert {r.status for r in reconcile(uniq, uniq.repartition(parts), rule).collect()} == {"match"}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60), st.integers(1, 6))
def test_global_position_is_a_gap_free_order(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(parts)
    got = global_position(df, [F.col("v"), F.col("id")]).collect()
    ordered = sorted(((r.v, r.id) for r in got))
    assert sorted(r.position for r in got) == list(range(1, len(values) + 1))
    assert [p for _, p in sorted(((r.v, r.id), r.position) for r in got)] == list(range(1, len(values) + 1))
    assert len(ordered) == len(values)


def test_broadcast_guard_measures_rows_and_bytes(spark):
    from feedworks.operators.joins import fits_broadcast

    df = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k bigint, s string")
    assert fits_broadcast(df, max_rows=50, max_bytes=50 * 108)
    assert not fits_broadcast(df, max_rows=49, max_bytes=10**9)
    assert not fits_broadcast(df, max_rows=1000, max_bytes=50 * 108 - 1)
