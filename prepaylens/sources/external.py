"""Readers for delivered files other than the Parquet tables: price exports in
CSV and literal market-rate series."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaylens.operators.prices import normalise_price_columns


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """A wide TBA price export (CSV with a header) as ``quote_date`` + ``fncl_*`` doubles.

    Every column is read as text and converted with ``try_cast`` (a bad cell is
    NULL); vendor headers are renamed by position, repeated headers keep the
    first column.  Spark suffixes repeated header names, so the names are taken
    from the file's first line.
    """
    import csv

    first = spark.read.text(path).first()
    header = next(csv.reader([first[0]])) if first is not None else []
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    if len(header) == len(raw.columns):
        raw = _rename_positional(raw.toDF(*[f"_c{i}" for i in range(len(header))]), header)
    wide = normalise_price_columns(raw)
    return wide.select(
        *[
            F.col(c) if c == "quote_date" else F.expr(f"try_cast(`{c}` AS DOUBLE)").alias(c)
            for c in wide.columns
        ]
    )


def _rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename columns by position to possibly repeated names, keeping the first of each."""
    from prepaylens.operators.prices import VENDOR_HEADERS

    seen: set[str] = set()
    cols = []
    for i, name in enumerate(names):
        new = VENDOR_HEADERS.get(name, name)
        if new in seen:
            continue
        seen.add(new)
        cols.append(F.col(df.columns[i]).alias(new))
    return df.select(*cols)


def market_rate_table(spark: SparkSession, rates: Mapping[str, float]) -> DataFrame:
    """A (year_month, market_rate) table from literal ``YYYY-MM`` -> rate pairs."""
    return spark.createDataFrame(
        [(k, float(v)) for k, v in sorted(rates.items())], "year_month string, market_rate double"
    )
