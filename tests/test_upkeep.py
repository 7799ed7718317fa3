"""Upkeep of stream output: nothing is lost or repeated, and storage stays bounded."""

import os

from pyspark.sql import functions as F
from feedworks.streaming.upkeep import StreamTable, rows_and_files_per_day


def files(table):
    return table.inputFiles()


def test_readers_find_every_row_once_through_upkeep(spark, tmp_path):
    table = StreamTable(str(tmp_path), "id")
    assert table.read(spark, "id bigint").count() == 0
    table.upkeep(spark)
    for batch in range(4):
        table.write_batch(spark.range(batch * 10, batch * 10 + 10), batch)
    before = table.read(spark)
    table.upkeep(spark)
    assert sorted(r.id for r in table.read(spark).collect()) == list(range(40))
    assert len(files(table.read(spark))) == 1
    assert before.count() == 40  # its files are still there
    table.write_batch(spark.range(30, 40), 3)  # comes again after a stop
    table.write_batch(spark.range(40, 50), 4)
    table.write_batch(spark.range(50, 60), 5)
    assert sorted(r.id for r in table.read(spark).collect()) == list(range(60))
    merged = set(files(table.read(spark)))
    table.upkeep(spark)
    assert sorted(r.id for r in table.read(spark).collect()) == list(range(60))
    assert len(files(table.read(spark))) == 2 and merged & set(files(table.read(spark)))
    assert not {"batch_0", "batch_1"} & set(os.listdir(tmp_path / "parts"))


def test_an_upkeep_stopped_halfway_changes_nothing(spark, tmp_path, monkeypatch):
    table = StreamTable(str(tmp_path), "id")
    for batch in range(3):
        table.write_batch(spark.range(batch, batch + 1), batch)
    # The merged files are there, but not yet listed.
    spark.range(3).write.parquet(str(tmp_path / "parts" / "merged_x"))
    assert table.read(spark).count() == 3
    again = StreamTable(str(tmp_path), "id")  # after a restart
    again.upkeep(spark)
    again.upkeep(spark)
    assert sorted(r.id for r in again.read(spark).collect()) == [0, 1, 2]
    assert "batch_0" in os.listdir(tmp_path / "parts")  # not its own to remove


def test_days_and_files(spark, tmp_path):
    rows = spark.range(48).select(F.timestamp_seconds(F.col("id") * 3600).alias("at"))
    rows.repartitionByRange(3, "at").write.parquet(str(tmp_path / "t"))
    found = rows_and_files_per_day(spark.read.parquet(str(tmp_path / "t")), "at").orderBy("day").collect()
    assert [(r.messages, r.files) for r in found] == [(24, 2), (24, 2)]
