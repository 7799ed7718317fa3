"""The event-driven load, on files that the tests write."""

import zipfile

import pytest

from feedworks.streaming.landings import LandedFiles


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "in"
    root.mkdir()
    (root / "plain.txt").write_text("a\nb\n\nc", encoding="utf-8")
    (root / "empty.txt").write_text("")
    with zipfile.ZipFile(root / "two.zip", "w") as archive:
        archive.writestr("folder/", "")
        archive.writestr("data.txt", "x\ny\n")
        archive.writestr("none.txt", "")
    return root


def announce(spark, topic, *locations):
    spark.createDataFrame([(x,) for x in locations], "value string").coalesce(1).write.mode("append").parquet(str(topic))
    return spark.readStream.schema("value string").parquet(str(topic))


def test_a_batch_that_comes_again_replaces_its_first_run(spark, landing, tmp_path):
    landed = LandedFiles(str(tmp_path / "out"), str(landing))
    assert landed.files(spark).count() == landed.lines(spark).count() == 0
    batch = spark.createDataFrame([(f"file://{landing}/two.zip",)], "location string")
    for _ in range(2):
        landed.write_batch(batch, 0)
    landed.write_batch(batch, 1)
    assert [tuple(r)[1:] for r in landed.files(spark).collect()] == [("two.zip", 2, 2)]
    assert landed.lines(spark).count() == 2
