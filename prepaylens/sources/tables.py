"""Typed access to the tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers always pass an explicit schema so that a file with extra or reordered
columns cannot change the types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# The sixteen text fields of the loan tape, in delivery order.
TAPE_COLUMNS = [
    "LOAN_ID",
    "ACT_PERIOD",
    "CHANNEL",
    "ORIG_RATE",
    "ORIG_UPB",
    "CURRENT_UPB",
    "ORIG_TERM",
    "OLTV",
    "DTI",
    "CSCORE_B",
    "PURPOSE",
    "STATE",
    "PRODUCT",
    "Zero_Bal_Code",
    "ZB_DTE",
    "quarter",
]

TAPE_SCHEMA = StructType([StructField(c, StringType(), True) for c in TAPE_COLUMNS])

TAPE_LINES_SCHEMA = StructType(
    [
        StructField("line_no", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("line", StringType(), True),
    ]
)

MARKET_RATES_SCHEMA = StructType(
    [StructField("year_month", StringType(), True), StructField("market_rate", DoubleType(), True)]
)

# Wide price export: one column per coupon, named fncl_<a>_<b> for coupon a.b.
PRICE_COLUMNS = [
    "fncl_2_5",
    "fncl_3_0",
    "fncl_3_5",
    "fncl_4_0",
    "fncl_4_5",
    "fncl_5_0",
    "fncl_5_5",
    "fncl_6_0",
    "fncl_6_5",
    "fncl_7_0",
]

FNCL_PRICES_SCHEMA = StructType(
    [StructField("quote_date", StringType(), True)]
    + [StructField(c, DoubleType(), True) for c in PRICE_COLUMNS]
)

SCORER_WEIGHTS_SCHEMA = StructType(
    [
        StructField("feature", StringType(), True),
        StructField("weight", DoubleType(), True),
        StructField("center", DoubleType(), True),
        StructField("scale", DoubleType(), True),
    ]
)

SCHEMAS = {
    "loan_months": TAPE_SCHEMA,
    "tape_lines": TAPE_LINES_SCHEMA,
    "market_rates": MARKET_RATES_SCHEMA,
    "fncl_prices": FNCL_PRICES_SCHEMA,
    "scorer_weights": SCORER_WEIGHTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_months")


def market_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_rates")


def fncl_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fncl_prices")


def scorer_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scorer_weights")


def tape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tape_lines")
