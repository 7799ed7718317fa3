"""Risk measures: nested records flattened to axis points, and totals.

Flattening is one ``posexplode_outer`` (a record without points keeps one
row); totals are computed per record with array functions first and then
aggregated, so no record is ever exploded just to be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.sources import tables
from feedworks.sources.risk import read_risk_records

BASE_SCENARIO = "BASE"


def flatten_points(records: DataFrame) -> DataFrame:
    """One row per axis point (one row with NULL point fields for a record without points)."""
    exploded = records.select(
        "*", F.posexplode_outer("axisDetails.axisPoints").alias("__pos", "__point")
    )
    return exploded.select(
        F.col("riskSource.sourceIdentifier").alias("sourceIdentifier"),
        F.col("riskSource.tradeId").alias("tradeId"),
        "valuationDate",
        F.col("measure.name").alias("measure_name"),
        F.col("measure.unitName").alias("unit_name"),
        "validFrom",
        "validTo",
        (F.col("__pos") + 1).cast("int").alias("point_index"),
        F.col("__point.xAxisPoints.label").alias("x_label"),
        F.col("__point.xAxisPoints.value").alias("x_value"),
        F.col("__point.measureValue").alias("measureValue"),
    )


def _record_totals(records: DataFrame) -> DataFrame:
    """Each record's measure, scenario, number of points and total measure value."""
    points = F.col("axisDetails.axisPoints")
    values = F.filter(F.transform(points, lambda p: p["measureValue"]), lambda v: v.isNotNull())
    return records.select(
        "valuationDate",
        F.col("measure.name").alias("measure_name"),
        F.col("measure.unitName").alias("unit_name"),
        F.col("scenario.name").alias("scenario_name"),
        F.coalesce(F.array_size(points), F.lit(0)).alias("__n"),
        F.when(F.array_size(values) > 0, F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)).alias("__sum"),
    )


def stress_impact(records: DataFrame, base: str = BASE_SCENARIO) -> DataFrame:
    """How far each scenario moves a measure's total away from the ``base``
    scenario's, per valuation date, measure and unit."""
    keys = ["valuationDate", "measure_name", "unit_name"]
    totals = _record_totals(records).where(F.col("scenario_name").isNotNull()).groupBy(*keys, "scenario_name").agg(
        F.count(F.lit(1)).alias("records"), F.sum("__sum").alias("total_value")
    )
    # Only totals meet here, one for each scenario of a measure.
    base_value = F.max(F.when(F.col("scenario_name") == base, F.col("total_value"))).over(Window.partitionBy(*keys))
    return totals.withColumn("base_value", base_value).where(F.col("scenario_name") != base).select(
        F.col("valuationDate").alias("valuation_date"),
        *keys[1:],
        "scenario_name",
        "records",
        "total_value",
        "base_value",
        (F.col("total_value") - F.col("base_value")).alias("impact"),
    )


def measure_totals(records: DataFrame) -> DataFrame:
    """Per valuation date, measure and unit: records, axis points and the total measure value."""
    return _record_totals(records).groupBy("valuationDate", "measure_name", "unit_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("__n").cast("bigint").alias("points"),
        F.sum("__sum").alias("total_value"),
    )


def run_risk_record_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_points(read_risk_records(spark, tables.table_path(tables_dir, "risk_records")))


def run_risk_measure_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_totals(read_risk_records(spark, tables.table_path(tables_dir, "risk_records")))


def run_stress_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stress_impact(read_risk_records(spark, tables.table_path(tables_dir, "risk_records")))
