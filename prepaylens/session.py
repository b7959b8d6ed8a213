"""Session-level helpers: where to put durable intermediate data, and when a
small dimension may be broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be shipped to every executor.
BROADCAST_ROW_LIMIT = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the SparkContext (set through ``spark.checkpoint.dir`` or
    ``setCheckpointDir``).  Jobs that must survive executor loss write their
    intermediate tables and streaming progress below it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (a folder shared by the cluster)"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/prepaylens/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the reliable checkpoint folder.

    Used before iterative work (model fitting) and where a long plan would be
    recomputed many times; a lost executor then re-reads the checkpoint instead
    of replaying the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back.

    Like ``cut_lineage``, for tables that may grow with the data: files are
    compressed by column, and readers scan only the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``limit`` rows.

    The row count is checked with a bounded scan (``limit + 1`` rows).  Larger
    inputs are returned unchanged so the planner falls back to a shuffle join.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
