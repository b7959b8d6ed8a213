"""The loan-month model panel: labels, features and complete rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaylens.operators.cleaning import distinct_by_loan, parse_rows
from prepaylens.operators.features import history_features, loan_history, ltv_balance, rate_incentive, select_panel
from prepaylens.operators.labels import censor, label_columns
from prepaylens.operators.market import attach_market_rate, rate_lookup
from prepaylens.session import scratch_path
from prepaylens.sources.tables import loan_months, market_rates, table_path

# Delivered columns the panel is built from.
PANEL_SOURCE_COLUMNS = [
    "LOAN_ID",
    "ACT_PERIOD",
    "ORIG_RATE",
    "ORIG_UPB",
    "CURRENT_UPB",
    "OLTV",
    "DTI",
    "CSCORE_B",
    "Zero_Bal_Code",
    "ZB_DTE",
    "STATE",
    "PURPOSE",
    "CHANNEL",
]


def featured_loan_months(tape: DataFrame, rates: DataFrame) -> DataFrame:
    """Labelled, censored fixed-rate loan-months with every feature.

    Rows without a valid reporting month are dropped before the loan window:
    they sort last in a loan and never carry an event, so no kept row's label,
    age or burnout depends on them.

    Features that don't look along the loan come before its window: a filter on a
    finished column is one comparison, on an expression it computes that once more.
    """
    rows = parse_rows(distinct_by_loan(tape, PANEL_SOURCE_COLUMNS))
    rows = rows.where(F.col("month_idx").isNotNull())
    df = ltv_balance(rate_incentive(attach_market_rate(rows, rate_lookup(rates))))
    df = loan_history(label_columns(df))
    return history_features(censor(df))


def build_panel(tape: DataFrame, rates: DataFrame) -> DataFrame:
    """The 28-column model panel (lazy)."""
    return select_panel(featured_loan_months(tape, rates))


def write_panel(panel: DataFrame, path: str) -> DataFrame:
    """Write the panel as Parquet and return it read back (lineage cut)."""
    panel.write.mode("overwrite").parquet(path)
    return panel.sparkSession.read.parquet(path)


@dataclass(frozen=True)
class PreparedPanel:
    panel_path: str
    levels: dict[str, list[str]]


_PANELS: dict[tuple, PreparedPanel] = {}


def _path_stamp(spark: SparkSession, path: str) -> tuple:
    """(path, modification time, bytes) of every file at or below a path, on any Hadoop file system."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return (path,)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), int(f.getModificationTime()), int(f.getLen())))
    return tuple(sorted(found))


def input_key(spark: SparkSession, data_dir: str) -> tuple:
    """Identity of a panel's inputs: the application, the folder and the input files' stamps."""
    stamp = tuple(_path_stamp(spark, table_path(data_dir, name)) for name in ("loan_months", "market_rates"))
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), stamp)


def prepared_panel(spark: SparkSession, data_dir: str) -> PreparedPanel:
    """The model panel of a data folder, written once per application, and its category levels.

    Jobs that profile, score or fit the panel read the written copy; it is
    rebuilt when the input files change.
    """
    from prepaylens.operators.model import dummy_levels

    key = input_key(spark, data_dir)
    if key not in _PANELS:
        path = scratch_path(spark, "model_panel")
        panel = write_panel(build_panel(loan_months(spark, data_dir), market_rates(spark, data_dir)), path)
        _PANELS[key] = PreparedPanel(path, dummy_levels(panel))
    return _PANELS[key]
