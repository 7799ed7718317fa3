"""Sources named by configuration: a typed file or a catalog query.

A spec is a dict with either ``hiveQuery`` (SQL over catalog tables or temp
views) or ``location`` plus ``datasource`` (``parquet``, ``csv``, ``json``,
``orc``, ``text``), an optional ``schemaDetail`` (``'name:TYPE,...'``), CSV
``sep``/``header``/``nullValue``, and an optional ``filter`` predicate that
reaches the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.typing import schema_of_type_list

FORMATS = {"parquet", "csv", "json", "orc", "text"}


class SourceSpecError(ValueError):
    """The source specification is incomplete or names an unknown format."""


def read_source(spark: SparkSession, spec: Mapping) -> DataFrame:
    if spec.get("hiveQuery"):
        df = spark.sql(spec["hiveQuery"])
    else:
        fmt = str(spec.get("datasource", "parquet")).lower()
        if fmt not in FORMATS:
            raise SourceSpecError(f"unknown datasource {fmt!r}")
        if not spec.get("location"):
            raise SourceSpecError("a file source needs a location")
        reader = spark.read.format(fmt)
        if spec.get("schemaDetail"):
            reader = reader.schema(schema_of_type_list(spec["schemaDetail"]))
        if fmt == "csv":
            reader = (
                reader.option("header", spec.get("header", True))
                .option("sep", spec.get("sep", ","))
                .option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
            )
            if spec.get("nullValue") is not None:
                reader = reader.option("nullValue", spec["nullValue"])
            if not spec.get("schemaDetail") and spec.get("inferSchema", False):
                reader = reader.option("inferSchema", True)
        df = reader.load(spec["location"])
    if spec.get("filter"):
        df = df.where(F.expr(spec["filter"]))
    return df
