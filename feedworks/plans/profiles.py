"""Customer profiles: JSON documents checked against the profile schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.json_check import validate_json
from feedworks.functions.text import trim_ctl
from feedworks.operators.filtering import keep_where
from feedworks.sources import tables

# The profile schema: an object or a string; when an object, an optional
# address object with optional string city and streetAddress, an optional
# number age, and geo of any shape.  Nothing is required.
PROFILE_SCHEMA = {
    "$schema": "http://json-schema.org/draft-04/schema#",
    "type": ["object", "string"],
    "properties": {
        "address": {
            "type": "object",
            "properties": {
                "city": {"type": "string"},
                "streetAddress": {"type": "string"},
            },
        },
        "age": {"type": "number"},
        "geo": {},
    },
}


def profile_json_validation(shoppers: DataFrame, schema=PROFILE_SCHEMA, refs=None) -> DataFrame:
    """Every customer with its profile check result and the reasons when invalid."""
    checked = validate_json(shoppers.select("customer_id", "profile"), "profile", schema, refs)
    return checked.select("customer_id", "is_valid", "errors")


def shopper_profile_fields(shoppers: DataFrame, schema=PROFILE_SCHEMA, refs=None) -> DataFrame:
    """City, age and normalised location of customers whose profile is a valid object."""
    checked = validate_json(shoppers.select("customer_id", "location", "profile"), "profile", schema, refs, parsed="v")
    keep = F.col("is_valid") & F.schema_of_variant("v").startswith("OBJECT")
    return keep_where(
        checked,
        keep,
        [
            "customer_id",
            F.try_variant_get("v", "$.address.city", "string").alias("city"),
            F.try_variant_get("v", "$.age", "double").alias("age"),
            F.upper(trim_ctl("location")).alias("location"),
        ],
    )


def run_profile_json_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_json_validation(tables.load(spark, tables_dir, "shoppers"))


def run_shopper_profile_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shopper_profile_fields(tables.load(spark, tables_dir, "shoppers"))
