"""Access to the raw feeds stored as Parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed table.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one feed table as a file stream (new files are picked up as they land).

    The table may be a single file or a folder of part files: the path is a
    pattern that matches either, since a stream cannot start from a file's
    own path.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def register_views(spark: SparkSession, tables_dir: str, names: list[str], prefix: str = "") -> list[str]:
    """Expose feed tables as temporary views for Spark SQL, one per name
    (``<prefix><name>``); returns the view names."""
    views = []
    for name in names:
        view = f"{prefix}{name}"
        spark.read.parquet(table_path(tables_dir, name)).createOrReplaceTempView(view)
        views.append(view)
    return views
