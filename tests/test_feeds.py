import pytest

from pyspark.sql import functions as F

from feedworks.operators.metadata import MetadataError, attach_metadata
from feedworks.plans import feeds
from feedworks.plans import feeds_sql as q
from helpers import assert_same_rows

CASES = [
    (feeds.run_archive_trade_totals, q.ARCHIVE_TRADE_TOTALS_SQL),
    (feeds.run_properties_scan, q.PROPERTIES_SCAN_SQL),
    (feeds.run_env_key_values, q.ENV_KEY_VALUES_SQL),
    (feeds.run_typed_trade_lines, q.TYPED_TRADE_LINES_SQL),
    (feeds.run_trade_line_quarantine, q.TRADE_LINE_QUARANTINE_SQL),
    (feeds.run_config_transpose_with_output, q.CONFIG_TRANSPOSE_SQL),
    (feeds.run_attach_trade_metadata, q.ATTACH_TRADE_METADATA_SQL),
    (feeds.run_player_score_maps, q.PLAYER_SCORE_MAPS_SQL),
    (feeds.run_int_player_score_maps, q.INT_PLAYER_SCORE_MAPS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement_on_odd_rows(spark, odd_dir, run, sql):
    assert_same_rows(run(spark, odd_dir), odd_dir, sql)


LINES = "file string, entry string, line_no int, line string"


def _archive(spark, env_lines, data_lines=("assetid,currency,amount,tradeType,name", "1,usd,10,BUY,acme")):
    rows = [("a.zip", "data.txt", i + 1, l) for i, l in enumerate(data_lines)]
    rows += [("a.zip", "env.txt", i + 1, l) for i, l in enumerate(env_lines)]
    return spark.createDataFrame(rows, LINES)


def test_side_file_rules(spark):
    lines = _archive(spark, ["date=20260102", "Location=zip", "note=a=b", "no equals", "LOCATION=", "filetype=eod"])
    got = {r.key: r.value for r in feeds.properties_scan(lines).collect()}
    assert got == {"date": "20260102", "location": "", "filetype": "eod"}
    row = feeds.transpose(lines).collect()[0]
    assert (row.date, row.location, row.filetype) == (20260102, "", "eod")


def test_missing_key_fails_naming_it(spark):
    lines = _archive(spark, ["date=20260102", "location=zip"])
    with pytest.raises(Exception, match="filetype"):
        feeds.transpose(lines).collect()


def test_clash_with_data_column_is_rejected(spark):
    lines = _archive(spark, ["name=x"])
    with pytest.raises(MetadataError):
        attach_metadata(feeds.data_rows(lines), feeds.side_properties(lines), "name:STRING")


def test_env_values_join_in_line_order(spark):
    rows = [("b.zip", "env.txt", 2, "k=2"), ("b.zip", "env.txt", 1, "k=1"), ("a.zip", "envelope/readme.txt", 1, "k=0"),
            ("a.zip", "data.txt", 1, "k=9"), ("b.zip", "env.txt", 3, "k=1"), ("b.zip", "env.txt", 4, "x")]
    got = feeds.env_key_values(spark.createDataFrame(rows, LINES)).collect()
    assert [(r.key, r.joined, r.n, list(r["values"])) for r in got] == [("k", "0121", 4, ["0", "1", "2"])]


def test_later_bad_score_does_not_hide_an_earlier_good_one(spark):
    rows = [("p.tsv", None, 1, "Ann\tLee\tUK\tm1\t3"), ("p.tsv", None, 2, "Ann\tLee\tUK\tm1\tten"),
            ("p.tsv", None, 3, " Ann \tLee\tUK\tm2\t5\r"), ("p.tsv", None, 4, "short\tline")]
    df = spark.createDataFrame(rows, LINES)
    text = feeds.player_score_maps(df).collect()[0]
    assert text.scores == {"m1": "ten", "m2": "5"}
    ints = feeds.int_player_score_maps(df).collect()[0]
    assert ints.scores == {"m1": 3, "m2": 5}


def test_data_columns_found_by_name_in_each_header(spark):
    rows = [("a.zip", "data.txt", 1, "assetid,currency,amount,tradeType,name"), ("a.zip", "data.txt", 2, "1,usd,10,BUY,acme"),
            ("b.zip", "data.txt", 1, "name,assetid,amount,currency,tradeType\r"), ("b.zip", "data.txt", 2, "zen,2,20,eur,SELL"),
            ("c.zip", "data.txt", 1, "assetid,amount"), ("c.zip", "data.txt", 2, "3,30"), ("c.zip", "data.txt", 3, "")]
    got = sorted(map(tuple, feeds.data_rows(spark.createDataFrame(rows, LINES)).collect()))
    assert got == [("a.zip", "1", "usd", "10", "BUY", "acme"), ("b.zip", "2", "eur", "20", "SELL", "zen"),
                   ("c.zip", "3", None, "30", None, None)]


def test_large_files_are_split_and_small_ones_kept_together(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, concat('small', id % 50), 'large') file", "id")
    tasks = feeds.spread_by_file(rows, 100).withColumn("task", F.spark_partition_id())
    assert sorted(tasks.drop("task").collect()) == sorted(rows.collect())
    counts = {r.file: r.tasks for r in tasks.groupBy("file").agg(F.count_distinct("task").alias("tasks")).collect()}
    assert counts.pop("large") > 5 and set(counts.values()) == {1}
