"""Helpers that the corpus operators share: input columns, files in shared storage, lineage."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaylens.session import scratch_path


def utf8(text: str | Column) -> Column:
    """The UTF-8 bytes of a text column; a null text counts as an empty one."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("binary"), F.lit(b"").cast("binary"))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text as bytes) of every row; other columns of the input don't matter."""
    return docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the cluster's shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_store(uri: str):
    """(file system, path) of a folder or file named by a URI or an absolute path.

    Works inside tasks and for every store that pyarrow knows (local or mounted
    folders, HDFS, S3, GCS), so files lie where all executors can reach them.
    """
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for files that tasks write themselves, below the checkpoint folder."""
    path = scratch_path(spark, name)
    store, local = file_store(path)
    store.create_dir(local, recursive=True)
    return path


__all__ = ["file_store", "id_and_text", "shared_folder", "stored", "utf8"]
