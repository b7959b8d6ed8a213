"""Raw tape text in, quarter-partitioned Parquet tape out, and reading it back.

Quarterly files are headerless, '|'-separated records.  Lines are split with
SQL string functions (no Python per row): one trailing carriage return is
dropped, fields are picked by position, and a field is NULL when the record is
too short or the field is empty or a missing-value token.  The quarter is the
file's name without ``.csv``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from prepaylens.functions.parse import month_from_mmyyyy, month_index
from prepaylens.sources.tables import TAPE_COLUMNS

# Field position (from 0) of each tape column in a raw record.
FIELD_POSITIONS = {
    "LOAN_ID": 1,
    "ACT_PERIOD": 2,
    "CHANNEL": 3,
    "ORIG_RATE": 7,
    "ORIG_UPB": 9,
    "CURRENT_UPB": 11,
    "ORIG_TERM": 12,
    "OLTV": 19,
    "DTI": 22,
    "CSCORE_B": 23,
    "PURPOSE": 26,
    "STATE": 30,
    "PRODUCT": 34,
    "Zero_Bal_Code": 43,
    "ZB_DTE": 44,
}

# Texts read as a missing value.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "#N/A"]

DEFAULT_QUARTERS = ["2022Q1", "2022Q2", "2022Q3", "2022Q4", "2023Q1", "2023Q2", "2023Q3", "2023Q4"]


def quarter_of_file(file_name: F.Column) -> F.Column:
    """``2022Q1.csv`` (with or without a folder) to ``2022Q1``."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.csv$", "")


def record_text(line: str = "line") -> Column:
    """A delivered line without the one carriage return that may end it."""
    return F.regexp_replace(F.col(line), r"\r\z", "")


def record_fields(text: str | Column) -> Column:
    return F.split(text, r"\|", -1)


def tape_fields(fields: str = "_f") -> list[Column]:
    """The tape's columns, but for the quarter, picked from an array of record fields."""
    picked = []
    for name, pos in FIELD_POSITIONS.items():
        raw = F.get(F.col(fields), F.lit(pos))
        picked.append(F.when(~raw.isin(*MISSING_TOKENS), raw).alias(name))
    return picked


def parse_tape_lines(lines: DataFrame, line: str = "line", file_name: str = "file_name") -> DataFrame:
    """(file_name, line) rows to the sixteen-column text tape; empty lines dropped.

    One carriage return at a line's end isn't part of its last field.
    """
    df = lines.where(F.col(line).isNotNull() & (F.col(line) != ""))
    df = df.select(record_fields(record_text(line)).alias("_f"), quarter_of_file(F.col(file_name)).alias("quarter"))
    return df.select(*tape_fields(), "quarter").select(*TAPE_COLUMNS)


def line_fault(text: str = "text") -> Column:
    """Why a record can't be a tape row: 'blank', 'short', 'no_loan' or 'bad_month'; NULL when it can."""
    f = record_fields(text)
    loan, month = F.get(f, F.lit(FIELD_POSITIONS["LOAN_ID"])), F.get(f, F.lit(FIELD_POSITIONS["ACT_PERIOD"]))
    return (
        F.when(F.col(text).isNull() | (F.col(text) == ""), "blank")
        .when(F.size(f) <= max(FIELD_POSITIONS.values()), "short")
        .when(loan.isin(*MISSING_TOKENS), "no_loan")
        .when(month_index(month).isNull(), "bad_month")
    )


def quarantine_lines(lines: DataFrame, tape_dir: str, quarantine_dir: str) -> DataFrame:
    """Write usable lines as tape rows and the others, with a reason, to a quarantine.

    ``lines`` holds (line_no, file_name, line) with unique line numbers.  Of equal
    records in one file the first is usable and the others are 'repeat'.  The
    tape also keeps each row's ``line_no``.  First lines are found by a partial
    aggregate, so a record repeated very often costs no more to shuffle than
    another; the quarantine then looks up line numbers, which spread evenly.
    Returns the written quarantine.
    """
    read = lines.select("line_no", "file_name", "line", record_text().alias("text"))
    read = read.withColumn("fault", line_fault())
    usable = read.where(F.col("fault").isNull()).groupBy("file_name", "text").agg(F.min("line_no").alias("line_no"))
    tape = usable.select(
        record_fields("text").alias("_f"), quarter_of_file(F.col("file_name")).alias("quarter"), "line_no"
    )
    write_tape(tape.select(*tape_fields(), "line_no", "quarter"), tape_dir)
    kept = lines.sparkSession.read.schema("line_no bigint").parquet(tape_dir).select("line_no")
    rejected = read.join(kept, "line_no", "left_anti")
    rejected = rejected.select("line_no", "file_name", F.coalesce("fault", F.lit("repeat")).alias("reason"), "line")
    rejected.write.parquet(quarantine_dir)
    return lines.sparkSession.read.schema(rejected.schema).parquet(quarantine_dir)


def origination_fields(lines: DataFrame) -> DataFrame:
    """Distinct (loan_id, act_period) rows with their origination-side months and loan age.

    Months come as ``MMYYYY``, the age as whole months; anything else is NULL.
    Lines without a loan id are left out.
    """
    f = record_fields(record_text())
    at = {"loan_id": 1, "act_period": 2, "orig": 13, "first": 14, "matures": 18, "age": 15}
    raw = lines.select(*[F.get(f, F.lit(i)).alias(name) for name, i in at.items()])
    raw = raw.select(*[F.when(~F.col(name).isin(*MISSING_TOKENS), F.col(name)).alias(name) for name in at])
    return raw.where("loan_id IS NOT NULL").select(
        "loan_id",
        "act_period",
        month_from_mmyyyy("orig").alias("orig_date_dt"),
        month_from_mmyyyy("first").alias("first_pay_date_dt"),
        month_from_mmyyyy("matures").alias("maturity_date_dt"),
        F.when(F.col("age").rlike(r"^[0-9]+\z"), F.expr("try_cast(age AS int)")).alias("loan_age"),
    ).distinct()


def read_raw_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read quarterly text files as (file_name, line) rows."""
    df = spark.read.text(list(paths))
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def write_tape(tape: DataFrame, out_dir: str) -> None:
    """Write the tape partitioned by quarter, replacing only the quarters present.

    Dynamic partition overwrite stages the new files and swaps each written
    quarter in at job commit, so a rerun after a failure leaves every quarter
    loaded exactly once and quarters not in this load untouched.
    """
    (
        tape.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("quarter")
        .parquet(out_dir)
    )


def ingest_lines(
    lines: DataFrame, out_dir: str, quarters: Sequence[str] | None = None
) -> DataFrame:
    """Parse the lines of all files, or of the listed quarters' files, and write them as the tape.

    Listed quarters whose file is absent are skipped; when no file is present the
    load fails.  Returns the written tape read back.
    """
    picked = lines if quarters is None else lines.where(quarter_of_file(F.col("file_name")).isin(*quarters))
    if picked.isEmpty():
        raise FileNotFoundError(f"no quarter file is present of {'any' if quarters is None else list(quarters)}")
    write_tape(parse_tape_lines(picked), out_dir)
    return read_tape(lines.sparkSession, out_dir)


def read_tape(spark: SparkSession, tape_dir: str) -> DataFrame:
    """Read a quarter-partitioned tape with the sixteen text columns."""
    schema = StructType([StructField(c, StringType(), True) for c in TAPE_COLUMNS])  # the folder may hold no file yet
    df = spark.read.schema(schema).option("basePath", tape_dir).parquet(tape_dir)
    return df.select(*[F.col(c).cast("string") for c in TAPE_COLUMNS])


def union_quarters(tapes: Sequence[DataFrame]) -> DataFrame:
    """Stack quarterly tapes by column name, keeping repeats; absent columns are NULL."""
    if not tapes:
        raise ValueError("no quarterly tapes to combine")
    out = tapes[0]
    for t in tapes[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def load_quarters(tape: DataFrame, quarters: Sequence[str] = DEFAULT_QUARTERS) -> DataFrame:
    """Rows of the listed quarters, repeats kept; fails when none of them has rows.

    On a quarter-partitioned tape the filter prunes partitions.
    """
    picked = tape.where(F.col("quarter").isin(*quarters))
    if picked.isEmpty():
        raise FileNotFoundError(f"no rows for any of the quarters {list(quarters)}")
    return picked
