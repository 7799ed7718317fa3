"""Message topics (Kafka) as streaming sources and sinks.

A topic record becomes ``(key, value, topic, partition, offset, arrival_ts)``
with key and value as text, the shape every stream job here consumes.  The
Kafka connector must be on the cluster's classpath; the jobs themselves only
depend on that shape, so they also run on a file stream of the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Producer settings of the publishing jobs: acknowledged by all replicas, five retries.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5"}


def read_topic(
    spark: SparkSession,
    servers: str,
    topics: str,
    group: str | None = None,
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
    include_headers: bool = True,
) -> DataFrame:
    """Subscribe to ``topics`` (comma-separated).  ``group`` names the consumer
    group; offsets themselves live in the query checkpoint.
    ``min_partitions`` splits topic partitions into more tasks, for a topic
    with fewer partitions than the cluster has cores."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", str(include_headers).lower())
    )
    if group:
        reader = reader.option("kafka.group.id", group)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return as_messages(reader.load())


def as_messages(records: DataFrame) -> DataFrame:
    """Project raw topic records to text key/value plus their position,
    arrival time and (when present) headers."""
    cols = [
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("arrival_ts"),
    ]
    if "headers" in records.columns:
        cols.append("headers")
    return records.select(*cols)


def to_records(df: DataFrame, value: str = "message", key: str | None = None) -> DataFrame:
    """Rows to topic records: text value and, when given, a key (keyless otherwise)."""
    cols = [F.col(value).cast("string").alias("value")]
    if key is not None:
        cols.append(F.col(key).cast("string").alias("key"))
    return df.select(*cols)


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str, value: str = "message"):
    """Publish a stream of rows as keyless messages, at least once."""
    w = (
        to_records(df, value)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    for k, v in PRODUCER_OPTIONS.items():
        w = w.option(k, v)
    return w.start()


def with_arrival_id(messages: DataFrame) -> DataFrame:
    """Add ``msg_id``, which orders messages by arrival time, partition and
    offset; no two messages of a topic share it.  The first-arrival rules of
    the meter jobs order messages by it."""
    return messages.withColumn("msg_id", F.struct("arrival_ts", "partition", "offset"))
