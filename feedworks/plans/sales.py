"""Shop sales: transactions joined to the customers who made them.

Transactions (one row per unit sold) carry the price as text.  Every text
field is trimmed of code points 0..32, case kept; prices are parsed as exact
decimals, and unreadable prices are skipped in sums and quarantined on their
own.  Only transactions whose customer is known take part in the customer
join.

Scale: a few customers appear in a large share of all transactions.  Every
per-item, per-location or per-customer figure is therefore pre-aggregated on
``(customer_id, item_description)`` before the customer join, so a hot
customer contributes one row per item to the join instead of all its units.
The row-level join uses ``lookup_join``, which broadcasts a bounded customer
table or splits heavy customers off the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.text import parse_decimal, trim_ctl
from feedworks.operators.filtering import keep_where
from feedworks.operators.joins import lookup_join, semi_join
from feedworks.operators.ranking import keep_extreme
from feedworks.operators.stored import BUCKETS, StoredJoin, store_join
from feedworks.session import write_table
from feedworks.sources import tables
from feedworks.sources.delimited import read_fields

CUSTOMER_FIELDS = ["customer_id", "email_id", "language", "location"]
TRANSACTION_FIELDS = ["transaction_id", "product_id", "customer_id", "sell_price", "item_description"]


# ---------------------------------------------------------------- inputs

def customers(shoppers: DataFrame) -> DataFrame:
    """Customer key and trimmed location."""
    return shoppers.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        trim_ctl("location").alias("location"),
    )


def transactions(purchases: DataFrame) -> DataFrame:
    """Transactions with trimmed text and the price parsed as ``decimal(18,2)``."""
    return purchases.select(
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        trim_ctl("item_description").alias("item_description"),
        parse_decimal("sell_price").alias("sell_price"),
    )


def _per_customer_item(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Units and revenue per (customer, item), known customers only.

    The map-side partial aggregate collapses hot customers before any shuffle.
    """
    per = (
        transactions(purchases)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "item_description")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum("sell_price").alias("revenue"),
        )
    )
    return lookup_join(per, customers(shoppers), "customer_id", "inner")


# ---------------------------------------------------------------- row level

def sales_join(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each transaction with its customer's location (inner join, repeats kept)."""
    return _sales(lookup_join(transactions(purchases), customers(shoppers), "customer_id", "inner"))


def _sales(joined: DataFrame) -> DataFrame:
    return joined.select(
        "item_description",
        "location",
        "product_id",
        "customer_id",
        F.col("sell_price").cast("decimal(18,2)").alias("sell_price"),
    )


def store_sales(shoppers: DataFrame, purchases: DataFrame, buckets: int = BUCKETS) -> StoredJoin:
    """Transactions and customers stored by customer, for joins that need no shuffle."""
    return store_join(transactions(purchases), customers(shoppers), "customer_id", "sales", buckets)


def stored_sales_join(stored: StoredJoin) -> DataFrame:
    """``sales_join`` from stored tables."""
    return _sales(stored.join())


# ---------------------------------------------------------------- aggregates

def units_by_item_location(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Units (joined transactions) per trimmed item and customer location, NULLs as their own groups."""
    return (
        _per_customer_item(purchases, shoppers)
        .groupBy("item_description", "location")
        .agg(F.sum("units").cast("bigint").alias("units"))
    )


def items_by_customer(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Non-null items per customer with at least one joined transaction."""
    per = (
        transactions(purchases)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("item_description").alias("itemcount"))
    )
    return semi_join(per, customers(shoppers), "customer_id").select("customer_id", "itemcount")


def spend_by_customer(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Exact sum of readable prices per customer; NULL when none was readable."""
    per = (
        transactions(purchases)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("sell_price").cast("decimal(38,2)").alias("spend"))
    )
    return semi_join(per, customers(shoppers), "customer_id").select("customer_id", "spend")


def revenue_by_item(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Exact revenue per trimmed item description (not per product)."""
    return (
        _per_customer_item(purchases, shoppers)
        .groupBy("item_description")
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )


def units_by_item(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Units (joined transactions) per trimmed item description."""
    return (
        _per_customer_item(purchases, shoppers)
        .groupBy("item_description")
        .agg(F.sum("units").cast("bigint").alias("units"))
    )


def sales_by_location(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Units, distinct customers and revenue per customer location."""
    per_customer = (
        transactions(purchases)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("sell_price").alias("revenue"))
    )
    joined = lookup_join(per_customer, customers(shoppers), "customer_id", "inner")
    return joined.groupBy("location").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.count("customer_id").alias("customers"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def customer_join_skew_report(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per customer, its joined transactions and their share of all joined rows."""
    per = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions"))
    joined = write_table(semi_join(per, customers(shoppers), "customer_id"), "customer_join_skew")
    total = joined.agg(F.sum("transactions")).first()[0]
    return joined.select("customer_id", "transactions", (F.col("transactions") / F.lit(total)).alias("share"))


# ---------------------------------------------------------------- winners

def top_location_per_item(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """For each item, every location where it sold the most units (ties kept)."""
    per = units_by_item_location(shoppers, purchases)
    return keep_extreme(per, "units", partition_by=["item_description"], largest=True).select(
        "item_description", "location", "units"
    )


def top_customer_by_items(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """The customer or customers with the most items (ties kept)."""
    return keep_extreme(items_by_customer(shoppers, purchases), "itemcount", largest=True)


def top_customer_by_spend(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """The customer or customers who spent the most (NULL spend ignored, ties kept)."""
    return keep_extreme(spend_by_customer(shoppers, purchases), "spend", largest=True)


def bottom_item_by_revenue(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """The item or items with the least revenue (NULL item and NULL revenue ignored)."""
    per = revenue_by_item(shoppers, purchases).where(F.col("item_description").isNotNull())
    return keep_extreme(per, "revenue", largest=False)


def bottom_item_by_units(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """The item or items with the fewest units (NULL item ignored)."""
    per = units_by_item(shoppers, purchases).where(F.col("item_description").isNotNull())
    return keep_extreme(per, "units", largest=False)


# ---------------------------------------------------------------- feed hygiene

def price_reason() -> F.Column:
    """Why a price cannot be read, NULL when it can."""
    t = trim_ctl("sell_price")
    return (
        F.when(F.col("sell_price").isNull(), F.lit("null"))
        .when(t == F.lit(""), F.lit("empty"))
        .when(parse_decimal("sell_price").isNull(), F.lit("not_a_number"))
    )


def split_prices(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readable rows, quarantined rows with the reason)."""
    tagged = purchases.withColumn("reason", price_reason())
    readable = keep_where(tagged, F.col("reason").isNull(), purchases.columns)
    quarantined = keep_where(tagged, F.col("reason").isNotNull(), ["transaction_id", "sell_price", "reason"])
    return readable, quarantined


def purchase_price_quarantine(purchases: DataFrame, write: bool = False) -> DataFrame:
    """Transactions whose price cannot be read.  With ``write`` both the
    readable and the quarantined rows are written as separate tables."""
    readable, quarantined = split_prices(purchases)
    if not write:
        return quarantined
    write_table(readable, "purchases_readable")
    return write_table(quarantined, "purchases_price_quarantine")


def purchase_dedup(purchases: DataFrame) -> DataFrame:
    """One row per distinct purchases row, as given."""
    return purchases.select(*TRANSACTION_FIELDS).distinct()


def customer_item_sets(purchases: DataFrame) -> DataFrame:
    """Distinct trimmed items per customer, joined by ' | ' in binary order."""
    pairs = (
        purchases.select(F.col("customer_id"), trim_ctl("item_description").alias("item"))
        .where(F.col("customer_id").isNotNull() & F.col("item").isNotNull())
        .distinct()
    )
    return pairs.groupBy("customer_id").agg(
        F.array_join(F.sort_array(F.collect_list("item")), " | ").alias("items"),
        F.count(F.lit(1)).alias("n_items"),
    )


def approx_distinct_buyers_per_item(purchases: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per item, with ``2 ** precision`` registers at most."""
    rows = purchases.select("customer_id", trim_ctl("item_description").alias("item_description")).where(
        F.col("customer_id").isNotNull() & F.col("item_description").isNotNull()
    )
    return rows.groupBy("item_description").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)).alias("buyers"),
        F.count(F.lit(1)).alias("rows"),
    )


# ---------------------------------------------------------------- totals that can be added up

BUYER_PRECISION = 14


def sales_parts(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Units, revenue and a sketch of the buyers per item and location, of some of the transactions."""
    return _per_customer_item(purchases, shoppers).groupBy("item_description", "location").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.hll_sketch_agg("customer_id", BUYER_PRECISION).alias("buyers"),
    )


def added_parts(parts: DataFrame) -> DataFrame:
    """Parts of different transactions made one."""
    return parts.groupBy("item_description", "location").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.hll_union_agg("buyers").alias("buyers"),
    )


# ---------------------------------------------------------------- the sales job

def read_customer_feed(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated customer file, all text, trimmed."""
    return read_fields(spark, path, "\t", CUSTOMER_FIELDS, trim=True, null_token="\\N")


def read_transaction_feed(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated transaction file, all text, trimmed."""
    return read_fields(spark, path, "\t", TRANSACTION_FIELDS, trim=True, null_token="\\N")


def sales_units_job(spark: SparkSession, customers_path: str, transactions_path: str) -> DataFrame:
    """Read both text feeds, join transactions to customers, write units per item.

    Keys stay text as read from the feeds; the join compares them as text.
    Returns the written result table.
    """
    cust = read_customer_feed(spark, customers_path).select("customer_id").where(F.col("customer_id").isNotNull())
    trans = read_transaction_feed(spark, transactions_path).where(F.col("customer_id").isNotNull())
    per = trans.groupBy("customer_id", "item_description").agg(F.count(F.lit(1)).alias("units"))
    joined = semi_join(per, cust, "customer_id")
    result = joined.groupBy("item_description").agg(F.sum("units").cast("bigint").alias("units"))
    return write_table(result, "sales_units")


# ---------------------------------------------------------------- jobs over a folder of tables

def _sp(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.load(spark, tables_dir, "shoppers"), tables.load(spark, tables_dir, "purchases")


def run_sales_join(spark, tables_dir):
    return sales_join(*_sp(spark, tables_dir))


def run_stored_sales_join(spark, tables_dir):
    return stored_sales_join(store_sales(*_sp(spark, tables_dir)))


def run_units_by_item_location(spark, tables_dir):
    return units_by_item_location(*_sp(spark, tables_dir))


def run_items_by_customer(spark, tables_dir):
    return items_by_customer(*_sp(spark, tables_dir))


def run_spend_by_customer(spark, tables_dir):
    return spend_by_customer(*_sp(spark, tables_dir))


def run_revenue_by_item(spark, tables_dir):
    return revenue_by_item(*_sp(spark, tables_dir))


def run_units_by_item(spark, tables_dir):
    return units_by_item(*_sp(spark, tables_dir))


def run_sales_by_location(spark, tables_dir):
    return sales_by_location(*_sp(spark, tables_dir))


def run_customer_join_skew_report(spark, tables_dir):
    return customer_join_skew_report(*_sp(spark, tables_dir))


def run_top_location_per_item(spark, tables_dir):
    return top_location_per_item(*_sp(spark, tables_dir))


def run_top_customer_by_items(spark, tables_dir):
    return top_customer_by_items(*_sp(spark, tables_dir))


def run_top_customer_by_spend(spark, tables_dir):
    return top_customer_by_spend(*_sp(spark, tables_dir))


def run_bottom_item_by_revenue(spark, tables_dir):
    return bottom_item_by_revenue(*_sp(spark, tables_dir))


def run_bottom_item_by_units(spark, tables_dir):
    return bottom_item_by_units(*_sp(spark, tables_dir))


def run_purchase_price_quarantine(spark, tables_dir):
    return purchase_price_quarantine(tables.load(spark, tables_dir, "purchases"), write=True)


def run_purchase_dedup(spark, tables_dir):
    return write_table(purchase_dedup(tables.load(spark, tables_dir, "purchases")), "purchases_dedup")


def run_customer_item_sets(spark, tables_dir):
    return customer_item_sets(tables.load(spark, tables_dir, "purchases"))


def run_approx_distinct_buyers_per_item(spark, tables_dir):
    return approx_distinct_buyers_per_item(tables.load(spark, tables_dir, "purchases"))
