"""Nested risk records: one record per trade measure, with structs, maps and
an array of axis points.

The declared schema below is the record layout (field names are the feed's
own spellings).  Records are read with it from JSON or Parquet; ``validTo``
defaults to 99991231 when absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# The date a record without an end date is valid to.
OPEN_VALID_TO = 99991231


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


def _struct(*fields: StructField) -> StructType:
    return StructType(list(fields))


_MAP = MapType(StringType(), StringType(), True)
_AXIS = _struct(*_strings("axisType", "axisUnit"))
_POINT_LABEL = _struct(*_strings("label", "value"))
_RISK_FACTOR = _struct(
    *_strings("riskFactor1Type", "curveId"),
    StructField("curveName", _MAP, True),
    *_strings(
        "curveCurrency", "curveIndex", "curveTerm", "volSurface", "instrumentId", "instrumentType",
        "instrumentExpiry", "instrumentName", "instrumentSymbol", "instrumentCurrency",
    ),
)

RISK_RECORD_SCHEMA = _struct(
    StructField("valuationDate", IntegerType(), True),
    StructField(
        "riskSource",
        _struct(
            *_strings(
                "bookId", "externalTradeId", "tradeId", "tradeVersion", "tradeLegId", "counterpartyId",
                "positionId", "instrumentId", "sourceSystemClass", "sourceSystemName", "sourceIdentifier",
                "sourceFormatType", "riskSourceType",
            )
        ),
        True,
    ),
    StructField(
        "measure",
        _struct(
            *_strings("name", "class", "snapshotcode"),
            StructField("propertyMap", _MAP, True),
            *_strings("tradedRiskCode", "stateStatus", "stateMessage", "measureTypeTimespan", "unitName", "unitAssetType"),
        ),
        True,
    ),
    StructField("riskFactor1", _RISK_FACTOR, True),
    StructField("riskFactor2", _RISK_FACTOR, True),
    StructField(
        "axisDetails",
        _struct(
            StructField("xAxis", _AXIS, True),
            StructField("yAxis", _AXIS, True),
            StructField("zAxis", _AXIS, True),
            StructField(
                "axisPoints",
                ArrayType(
                    _struct(
                        StructField("xAxisPoints", _POINT_LABEL, True),
                        StructField("yAxisPoint", _POINT_LABEL, True),
                        StructField("zAxisPoint", _POINT_LABEL, True),
                        StructField("measureValue", DoubleType(), True),
                    ),
                    True,
                ),
                True,
            ),
        ),
        True,
    ),
    StructField(
        "scenario",
        _struct(
            *_strings("name", "shift", "rateShift"),
            StructField("volShift", _MAP, True),
            *_strings("spotShift", "csShift", "curveShift", "correlShift", "volTermShift", "dividendTermShift", "shiftType"),
        ),
        True,
    ),
    StructField(
        "instructionSet",
        _struct(
            *_strings("discountingMethodolgy", "refCcy", "quantityMode"),
            StructField("bucketMode", _MAP, True),
            *_strings("pricingMode"),
        ),
        True,
    ),
    StructField(
        "valuationContext",
        _struct(
            *_strings("valuationContextId", "description", "bactchName", "bactchId"),
            StructField("batcTimestamp", LongType(), True),
            StructField("transformTimestamp", LongType(), True),
            *_strings("sourceRiskEngineName", "sourceRiskEngineVersion", "quaintLibVersion", "tradeDataContext"),
        ),
        True,
    ),
    StructField("marketContext", _struct(*_strings("marketContextName", "marketContextSetId", "marketContextTimestamp")), True),
    StructField("validFrom", LongType(), True),
    StructField("validTo", LongType(), True),
)


def read_risk_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Risk records read with the declared schema, ``validTo`` defaulted."""
    if fmt not in ("parquet", "json"):
        raise ValueError("risk records are read from parquet or json")
    df = spark.read.schema(RISK_RECORD_SCHEMA).format(fmt).load(path)
    return df.withColumn("validTo", F.coalesce(F.col("validTo"), F.lit(OPEN_VALID_TO).cast("bigint")))
