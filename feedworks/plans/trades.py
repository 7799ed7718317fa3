"""Trade records from two booking systems (front office ``FO``, back office
``BO``): the configuration-driven jobs and the reconciliation.

Each job takes a plain dict configuration, checks it on the driver, and turns
it into one DataFrame plan.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.times import utc_date
from feedworks.operators.aggregate import group_aggregate
from feedworks.operators.derive import derive_columns
from feedworks.operators.joins import join_all
from feedworks.operators.metadata import attach_metadata
from feedworks.operators.ranges import Between, join_within, range_join
from feedworks.operators.reconcile import Rule, exceptions, reconcile
from feedworks.session import write_table
from feedworks.sources import tables
from feedworks.sources.delimited import read_csv, write_csv
from feedworks.sources.properties import read_properties
from feedworks.sources.spec import read_source

# Grouping: trades per booking system and currency.
GROUPING = {"groupByColumn": "source_system,currency", "aggregatedColumn": "amount:min,amount:max,amount:sum,record_id:count"}

# Expression job outputs, each from the input row alone.
DERIVED = {
    "AssetID": {"ctype": "bigint", "value": "asset_id"},
    "CURRENCY": {"ctype": "string", "value": "upper(currency)"},
    "Partyname": {"ctype": "string", "value": "concat(name, '-', trade_type)"},
    "TradeAmount": {"ctype": "double", "value": "amount * 1.5"},
}

# The same with shared rules: sales count as negative.
SIGNED_FUNCTIONS = {
    "signed": {"parameters": {"value": "decimal(38,1)", "side": "string"}, "ctype": "decimal(38,1)", "value": "value * direction(side)"},
    "direction": {"parameters": {"side": "string"}, "ctype": "integer", "value": "CASE side WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END"},
}
SIGNED = {
    "RecordID": {"ctype": "bigint", "value": "record_id"},
    "AssetID": {"ctype": "bigint", "value": "asset_id"},
    "Direction": {"ctype": "int", "value": "direction(trade_type)"},
    "SignedAmount": {"ctype": "bigint", "value": "signed(amount, trade_type)"},
    "TradeAmount": {"ctype": "double", "value": "signed(amount * 1.5, trade_type)"},
}

# Join of customers, their transactions and the products sold.
CUSTOMER_PRODUCT_JOIN = "a.customer_id = b.customer_id and b.product_id = c.product_id"

# Front- and back-office trades of one asset whose amounts disagree.
AMOUNT_DISAGREEMENT = "a.asset_id = b.asset_id and a.amount <> b.amount"

# Reconciliation of front office (left) against back office (right).
RECON_RULE = {"matchingKey": ["asset_id"], "reconKey": ["amount"], "tolerance": {"amount": 0}}
# The same with small differences accepted, and with the party and trade type checked as well.
TOLERANT_RULE = {**RECON_RULE, "tolerance": {"amount": 5}}
EXCEPTION_RULE = {"matchingKey": ["asset_id", "name"], "reconKey": ["amount", "trade_type"], "tolerance": {"amount": 0}}

# What each side of a balance reconciliation must have.
BALANCE_COLUMNS = ["name", "currency", "booked_at", "amount"]

# A back-office trade that may be the counterpart of a front-office one whose asset code was mistyped.
CLOSE_TRADES = [
    Between("amount", "other_amount - 50", "other_amount + 50"),
    Between("booked_at", "other_booked_at - INTERVAL 72 HOURS", "other_booked_at + INTERVAL 72 HOURS"),
]


def load_config(text_or_dict: str | Mapping) -> dict:
    """A job configuration from JSON text or a dict."""
    return json.loads(text_or_dict) if isinstance(text_or_dict, str) else dict(text_or_dict)


# ---------------------------------------------------------------- config jobs over files

def config_grouping_job(spark: SparkSession, input_path: str, config: str | Mapping = GROUPING) -> DataFrame:
    """Read a header CSV with inferred types and apply the configured grouping."""
    cfg = load_config(config)
    df = read_csv(spark, input_path, infer=True)
    return group_aggregate(df, cfg["groupByColumn"], cfg["aggregatedColumn"])


def config_join_job(
    spark: SparkSession, sources: list[Mapping], predicate: str | None = CUSTOMER_PRODUCT_JOIN, ranges: Sequence[Mapping] = ()
) -> DataFrame:
    """Read each configured source (aliased a, b, c... in order) and join them under one predicate.

    Two inputs linked by no equality can be joined on ``ranges``, each with a
    ``value`` of a and the ``low`` and ``high`` of b that it must lie between.
    """
    if len(sources) > 26:
        raise ValueError(f"at most 26 inputs, got {len(sources)}")
    if ranges and len(sources) != 2:
        raise ValueError(f"ranges join two inputs, got {len(sources)}")
    inputs = [read_source(spark, s) for s in sources]
    return join_within(*inputs, [Between.from_config(r) for r in ranges], predicate) if ranges else join_all(inputs, predicate)


def derive_columns_job(
    spark: SparkSession, input_path: str, outputs: Mapping = DERIVED, functions: Mapping | None = None
) -> DataFrame:
    """Read a header CSV with inferred types and compute the configured outputs."""
    return derive_columns(read_csv(spark, input_path, infer=True), outputs, functions)


# ---------------------------------------------------------------- one configuration, several jobs

def transpose_files(spark: SparkSession, section: Mapping) -> DataFrame:
    """Append side-file keys to every row of a header CSV data file.

    ``section``: ``dataFile`` (header CSV, all text), ``envFile`` (``k=v``
    lines), ``columns`` (``'date:INT,...'``) and optional ``outputpath``
    (header CSV sink, skipped when absent).
    """
    data = read_csv(spark, section["dataFile"], infer=False).withColumn("__feed", F.lit(1))
    props = read_properties(spark, section["envFile"]).withColumn("__feed", F.lit(1))
    out = attach_metadata(data, props, section["columns"], by="__feed", missing="error").drop("__feed")
    if section.get("outputpath"):
        write_csv(out, section["outputpath"])
    return out


def run_job(spark: SparkSession, config: str | Mapping) -> dict[str, DataFrame]:
    """Run the ``transposeFile``, ``joinFile`` and ``grouping`` sections of a
    job configuration as independent jobs; returns each section's result.

    ``joinFile``: ``inputs`` (source specs, aliased a, b, c... in order) and
    ``joinCondition``, or ``ranges`` with or without a condition.  ``grouping``: ``input`` (a source spec),
    ``groupByColumn`` and ``aggregatedColumn``.
    """
    cfg = load_config(config)
    known = {"transposeFile", "joinFile", "grouping"}
    unknown = set(cfg) - known
    if unknown:
        raise ValueError(f"unknown job sections: {sorted(unknown)}")
    results: dict[str, DataFrame] = {}
    if "transposeFile" in cfg:
        results["transposeFile"] = transpose_files(spark, cfg["transposeFile"])
    if "joinFile" in cfg:
        section = cfg["joinFile"]
        ranges = section.get("ranges", ())
        condition = section.get("joinCondition") if ranges else section["joinCondition"]
        results["joinFile"] = config_join_job(spark, section["inputs"], condition, ranges)
    if "grouping" in cfg:
        section = cfg["grouping"]
        df = read_source(spark, section["input"])
        results["grouping"] = group_aggregate(df, section["groupByColumn"], section["aggregatedColumn"])
    return results


# ---------------------------------------------------------------- plans over tables

def side(trades: DataFrame, system: str) -> DataFrame:
    return trades.where(F.col("source_system") == F.lit(system))


def amount_disagreements(trades: DataFrame) -> DataFrame:
    pairs = join_all([side(trades, "FO"), side(trades, "BO")], AMOUNT_DISAGREEMENT)
    return pairs.select("a_record_id", "b_record_id", F.col("a_asset_id").alias("asset_id"), "a_amount", "b_amount")


def trade_recon(left: DataFrame, right: DataFrame, rule: Mapping = RECON_RULE) -> DataFrame:
    return reconcile(left, right, Rule.from_config(rule))


def unmatched_candidates(left: DataFrame, right: DataFrame, ranges: Sequence[Between] = CLOSE_TRADES) -> DataFrame:
    """Each left trade whose asset the right side lacks, with the number of
    unmatched right trades close to it and the nearest of them.

    The nearest differs least in amount, then in time, then has the lowest id.
    """
    columns = ["record_id", "asset_id", "amount", "booked_at"]
    alone = write_table(left.select(*columns).join(right.select("asset_id").distinct(), "asset_id", "left_anti"), "unmatched_left")
    others = right.select(*columns).join(left.select("asset_id").distinct(), "asset_id", "left_anti")
    pairs = range_join(alone, others.select(*(F.col(c).alias(f"other_{c}") for c in columns)), ranges)
    distance = F.struct(
        F.abs(F.col("amount") - F.col("other_amount")),
        F.abs(F.unix_micros("booked_at") - F.unix_micros("other_booked_at")),
        "other_record_id",
    )
    found = pairs.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("candidates"), F.min_by("other_record_id", distance).alias("nearest_record_id")
    )
    return alone.join(found, "record_id", "left").select(
        "record_id", "asset_id", F.coalesce("candidates", F.lit(0)).alias("candidates"), "nearest_record_id"
    )


def recon_status_summary(report: DataFrame, column: str = "amount") -> DataFrame:
    l, r = F.col(f"left_{column}"), F.col(f"right_{column}")
    diff = F.when(l.isNotNull() & r.isNotNull(), F.abs(l - r))
    return report.groupBy("status").agg(
        F.count(F.lit(1)).alias("assets"),
        F.coalesce(F.sum(diff), F.lit(0)).cast("bigint").alias("abs_difference"),
    )


def trade_recon_job(spark: SparkSession, left_spec: Mapping, right_spec: Mapping, rule: Mapping = RECON_RULE) -> DataFrame:
    """Read both sides from their sources, reconcile, write the report as a table."""
    parsed = Rule.from_config(rule)
    report = reconcile(read_source(spark, left_spec), read_source(spark, right_spec), parsed)
    return write_table(report, "trade_recon")


def trade_exception_job(spark: SparkSession, left_spec: Mapping, right_spec: Mapping, rule: Mapping = EXCEPTION_RULE) -> DataFrame:
    """Read both sides from their sources and write every exception as a table."""
    parsed = Rule.from_config(rule)
    return write_table(exceptions(read_source(spark, left_spec), read_source(spark, right_spec), parsed), "trade_exceptions")


def balance_recon(left: DataFrame, right: DataFrame) -> DataFrame:
    """Both sides' totals per party, currency and UTC day, and whether they agree.

    The sides are added up together, so no join is needed and equal nulls meet.
    """
    rows = [df.select(*BALANCE_COLUMNS, F.lit(side).alias("side")) for side, df in (("left", left), ("right", right))]
    keys = ["name", F.upper("currency").alias("currency"), utc_date(F.col("booked_at")).alias("day")]

    def of(side: str, column: Column) -> Column:
        return F.when(F.col("side") == side, column)

    totals = rows[0].union(rows[1]).groupBy(*keys).agg(
        *(F.sum(of(s, F.col("amount"))).cast("bigint").alias(f"{s}_amount") for s in ("left", "right")),
        *(F.count(of(s, F.lit(1))).alias(f"{s}_rows") for s in ("left", "right")),
    )
    status = (
        F.when(F.col("right_rows") == 0, "left_only")
        .when(F.col("left_rows") == 0, "right_only")
        .when(F.col("left_amount").eqNullSafe(F.col("right_amount")), "match")
        .otherwise("break")
    )
    return totals.select("name", "currency", "day", "left_amount", "right_amount", status.alias("status"))


def balance_recon_job(spark: SparkSession, config: str | Mapping) -> DataFrame:
    """Read the configured ``left`` and ``right`` source, compare their balances, and write the report as a table."""
    cfg = load_config(config)
    if set(cfg) != {"left", "right"}:
        raise ValueError(f"a balance reconciliation has a 'left' and a 'right' source, got {sorted(cfg)}")
    sides = {name: read_source(spark, cfg[name]) for name in ("left", "right")}
    for name, df in sides.items():
        missing = set(BALANCE_COLUMNS) - set(df.columns)
        if missing:
            raise ValueError(f"the {name} source lacks {sorted(missing)}")
    return write_table(balance_recon(**sides), "balance_recon")


# ---------------------------------------------------------------- jobs over a folder of tables

def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "trades")


def run_grouping(spark, tables_dir):
    return group_aggregate(_trades(spark, tables_dir), GROUPING["groupByColumn"], GROUPING["aggregatedColumn"])


def run_join_all_theta(spark, tables_dir):
    return amount_disagreements(_trades(spark, tables_dir))


def run_customer_product_join(spark, tables_dir):
    t = [tables.load(spark, tables_dir, n) for n in ("shoppers", "purchases", "products")]
    return join_all(t, CUSTOMER_PRODUCT_JOIN)


# The columns each booking system's side is read with.
TRADE_SIDE_SCHEMA = "record_id:LONG,source_system:STRING,asset_id:LONG,currency:STRING,amount:LONG,trade_type:STRING,name:STRING"


def recon_specs(tables_dir: str) -> tuple[dict, dict]:
    """Front office (left) and back office (right) as typed sources over the trade table."""
    path = tables.table_path(tables_dir, "trades")
    side = {"datasource": "parquet", "location": path, "schemaDetail": TRADE_SIDE_SCHEMA}
    return {**side, "filter": "source_system = 'FO'"}, {**side, "filter": "source_system = 'BO'"}


def run_trade_recon_report(spark, tables_dir):
    left, right = recon_specs(tables_dir)
    return trade_recon_job(spark, left, right).select("asset_id", "left_amount", "right_amount", "status")


def run_trade_recon_with_tolerance(spark, tables_dir):
    report = trade_recon_job(spark, *recon_specs(tables_dir), TOLERANT_RULE)
    return report.select("asset_id", "left_amount", "right_amount", "status")


def run_trade_exception_report(spark, tables_dir):
    return trade_exception_job(spark, *recon_specs(tables_dir))


def run_recon_status_summary(spark, tables_dir):
    return recon_status_summary(run_trade_recon_report(spark, tables_dir))


def run_unmatched_trade_candidates(spark, tables_dir):
    trades = _trades(spark, tables_dir)
    return unmatched_candidates(side(trades, "FO"), side(trades, "BO"))


def run_signed_amounts(spark, tables_dir):
    return derive_columns(_trades(spark, tables_dir), SIGNED, SIGNED_FUNCTIONS)
