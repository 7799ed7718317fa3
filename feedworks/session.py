"""Session-level helpers: where shared output goes and how tables are written.

Jobs never change session settings.  Output that must survive the loss of an
executor (result tables, quarantine tables, stream checkpoints) goes under the
folder the cluster names in ``spark.checkpoint.dir``; a machine-local
temporary folder would vanish with the machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables."""
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None  # a session without a local SparkContext (Spark Connect)
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (HDFS, object store or shared mount)"
        )
    return found.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder under the shared folder."""
    return f"{shared_dir(spark)}/feedworks/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Reading the written files back cuts the lineage, so later stages (and a
    retried task after an executor loss) start from durable files instead of
    recomputing the whole plan.
    """
    spark = df.sparkSession
    target = path or new_output_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def default_parallelism(spark: SparkSession) -> int | None:
    """Cores available to the session, or None when the session cannot tell."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return None


def partition_count(scan: DataFrame) -> int | None:
    """Partitions of a plain scan, or None when the session cannot tell.  With a shuffle in its plan, ``scan`` would run."""
    try:
        return scan.rdd.getNumPartitions()
    except Exception:
        return None


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as Python opens it if it lies in a local or mounted folder, or None for any other store."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.makeQualified(folder).toUri().getPath() if store.getUri().getScheme() == "file" else None


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder of output.  Callers pass only what they wrote themselves since they started."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
