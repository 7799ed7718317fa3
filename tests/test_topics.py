"""Topic record shapes (the Kafka connector itself is not exercised here)."""

import datetime as dt
from feedworks.streaming.topics import to_records


def test_rows_become_keyless_records(spark):
    df = spark.createDataFrame([(1, "m")], "post_id bigint, message string")
    assert to_records(df).columns == ["value"]
    assert to_records(df, key="post_id").collect()[0].key == "1"


def test_arrival_ids_follow_arrival(spark):
    from feedworks.streaming.topics import with_arrival_id

    df = spark.createDataFrame(
        [(0, 8, dt.datetime(2026, 1, 1, 0, 0, 1)), (3, 1, dt.datetime(2026, 1, 1, 0, 0, 0)),
         (1, 2, dt.datetime(2026, 1, 1, 0, 0, 1)), (0, 7, dt.datetime(2026, 1, 1, 0, 0, 1))],
        "partition int, offset bigint, arrival_ts timestamp",
    )
    ids = [(r.partition, r.offset) for r in with_arrival_id(df).orderBy("msg_id").collect()]
    assert ids == [(3, 1), (0, 7), (0, 8), (1, 2)]
