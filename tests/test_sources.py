"""File round trips: write a table in a format, read it back through the
reader, compare with the original."""

import io
import os
import zipfile

import pyarrow as pa
import pytest

from feedworks.operators.typing import apply_schema, parse_type_list, schema_of_type_list
from feedworks.plans import trades
from feedworks.sources import archives, tables
from feedworks.sources.properties import read_lines, read_properties
from feedworks.sources.spec import SourceSpecError, read_source


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_properties_files(spark, tmp_path):
    (tmp_path / "env1.txt").write_text("date=20260102\nLocation=zip\nno equals\nnote=a=b\nlocation=share\nempty=\n")
    got = {(r.key, r.value) for r in read_properties(spark, str(tmp_path / "env1.txt")).collect()}
    assert got == {("date", "20260102"), ("location", "share"), ("note", "a=b"), ("empty", "")}
    lines = read_lines(spark, str(tmp_path / "env1.txt"))
    assert lines.count() == 6


def _zip_bytes(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in entries:
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), "")
            else:
                z.writestr(name, text)
    return buf.getvalue()


def test_zip_reader_reads_every_entry(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "p0").mkdir(parents=True)
    (root / "p0" / "a.zip").write_bytes(
        _zip_bytes([("data.txt", "h1,h2\n1,2\n\n3,4\r\n"), ("env.txt", "date=1\ntype=x\n"), ("envelope/", ""),
                    ("envelope/readme.txt", "hello\nworld")])
    )
    (root / "p0" / "b.zip").write_bytes(_zip_bytes([("data.txt", "")]))
    (root / "notes.txt").write_text("not an archive")
    read = archives.read_zip_lines(spark, str(root), root=str(root), batch_rows=3)
    lines = {(r.archive, r.entry, r.line_no): r.line for r in read.collect()}
    assert lines == {
        ("p0/a.zip", "data.txt", 1): "h1,h2", ("p0/a.zip", "data.txt", 2): "1,2", ("p0/a.zip", "data.txt", 3): "",
        ("p0/a.zip", "data.txt", 4): "3,4\r", ("p0/a.zip", "env.txt", 1): "date=1", ("p0/a.zip", "env.txt", 2): "type=x",
        ("p0/a.zip", "envelope/readme.txt", 1): "hello", ("p0/a.zip", "envelope/readme.txt", 2): "world",
    }
    texts = {(r.archive, r.entry): r.text for r in archives.route_entries(archives.read_zip_texts(spark, str(root), root=str(root))).collect()}
    assert texts[("p0/a.zip", "env.txt")] == "date=1####type=x"
    assert texts[("p0/a.zip", "envelope/readme.txt")] == "hello####world"
    assert texts[("p0/a.zip", "data.txt")] == "h1,h2\n1,2\n\n3,4\r"
    assert texts[("p0/b.zip", "data.txt")] == ""


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_zip_entries_that_share_a_name_are_both_read(spark, tmp_path):
    (tmp_path / "twice.zip").write_bytes(_zip_bytes([("data.txt", "first\n"), ("data.txt", "second\nthird\n")]))
    lines = archives.read_zip_lines(spark, str(tmp_path)).select("entry", "line_no", "line")
    assert sorted(map(tuple, lines.collect())) == [("data.txt", 1, "first"), ("data.txt", 1, "second"), ("data.txt", 2, "third")]
    assert sorted(r.text for r in archives.read_zip_texts(spark, str(tmp_path)).collect()) == ["first", "second\nthird"]


def test_many_archives_are_listed_by_few_tasks(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    for i in range(40 * cores):
        (tmp_path / f"{i}.zip").write_bytes(_zip_bytes([("a.txt", f"{i}\n"), ("folder/", ""), ("b.txt", "")]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        paths = archives.archives_under(spark, str(tmp_path))
        assert paths.rdd.getNumPartitions() == max(40 * cores // archives.PARTITIONS_LISTED_TOGETHER, cores)
        entries = archives.list_entries(paths)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, entries.collect())) == sorted((f"file:{tmp_path}/{i}.zip", place) for i in range(40 * cores) for place in (0, 2))
    monkeypatch.setattr(archives, "BATCH_ROWS", 4)
    listed = list(archives._list_entries(iter([pa.RecordBatch.from_pylist([{"path": f"file:{tmp_path}/{i}.zip"} for i in range(5)])])))
    assert [batch.num_rows for batch in listed] == [4, 4, 2]


def test_apply_schema_casts_leniently_and_strictly(spark):
    df = spark.createDataFrame([(" 12 ", "ten", "1.50", "x")], "a string, b string, c string, d string")
    typed = apply_schema(df, "a:LONG,b:INT,c:AMOUNT,d:whatever").collect()[0]
    assert (typed.a, typed.b, str(typed.c), typed.d) == (12, None, "1.500000000000000000", "x")
    with pytest.raises(Exception):
        apply_schema(df, "b:INT", lenient=False).collect()
    doubles = spark.createDataFrame([(1.25,)], "v double")
    assert dict(apply_schema(doubles).dtypes)["v"] == "decimal(38,18)"
    assert [n for n, _ in parse_type_list("a:INT, b:STRING,")] == ["a", "b"]
    assert schema_of_type_list("x:LONG").simpleString() == "struct<x:bigint>"


def test_source_specs(spark, odd_dir):
    path = tables.table_path(odd_dir, "trades")
    fo = read_source(spark, {"datasource": "parquet", "location": path, "filter": "source_system = 'FO'"})
    assert fo.where("source_system <> 'FO'").count() == 0 and fo.count() > 0
    tables.load(spark, odd_dir, "trades").createOrReplaceTempView("trades_view")
    q = read_source(spark, {"hiveQuery": "SELECT count(*) AS n FROM trades_view"})
    assert q.collect()[0].n == tables.load(spark, odd_dir, "trades").count()
    with pytest.raises(SourceSpecError):
        read_source(spark, {"datasource": "xls", "location": path})


def test_run_job_sections(spark, odd_dir, tmp_path):
    (tmp_path / "data.csv").write_text("assetid,currency,amount,tradeType,name\n1,usd,10,BUY,acme\n2,eur,,SELL,zen\n")
    (tmp_path / "env.txt").write_text("date=20260102\nLOCATION=zip\nfiletype=eod\n")
    trades_path = tables.table_path(odd_dir, "trades")
    cfg = {
        "transposeFile": {"dataFile": str(tmp_path / "data.csv"), "envFile": str(tmp_path / "env.txt"),
                          "columns": "date:INT,location:STRING", "outputpath": str(tmp_path / "out")},
        "grouping": {"input": {"datasource": "parquet", "location": trades_path},
                     "groupByColumn": "source_system", "aggregatedColumn": "amount:sum, amount:count"},
        "joinFile": {"inputs": [{"location": trades_path, "filter": "source_system = 'FO'"},
                                {"location": trades_path, "filter": "source_system = 'BO'"}],
                     "joinCondition": "a.asset_id = b.asset_id"},
    }
    out = trades.run_job(spark, cfg)
    rows = sorted(map(tuple, out["transposeFile"].collect()))
    assert rows == [("1", "usd", "10", "BUY", "acme", 20260102, "zip"), ("2", "eur", None, "SELL", "zen", 20260102, "zip")]
    assert os.path.isdir(tmp_path / "out")
    assert {r.source_system for r in out["grouping"].collect()} == {"FO", "BO"}
    assert "a_record_id" in out["joinFile"].columns
    with pytest.raises(ValueError):
        trades.run_job(spark, {"unknownSection": {}})


def test_views_for_sql_users(spark, odd_dir):
    views = tables.register_views(spark, odd_dir, ["purchases", "shoppers"], prefix="feed_")
    assert views == ["feed_purchases", "feed_shoppers"]
    n = spark.sql(
        "SELECT count(*) AS n FROM feed_purchases p JOIN feed_shoppers s ON p.customer_id = s.customer_id"
    ).collect()[0].n
    assert n == tables.load(spark, odd_dir, "purchases").join(
        tables.load(spark, odd_dir, "shoppers").select("customer_id"), "customer_id"
    ).count()
