"""From raw documents to packed training sequences, in stages that are written one after the other.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepaylens.llm.common import stored
from prepaylens.llm.decontaminate import drop_contaminated
from prepaylens.llm.language import fit_languages, keep_recognised
from prepaylens.llm.line_dedup import drop_repeated_lines
from prepaylens.llm.packing import pack_documents
from prepaylens.llm.simhash import drop_near_duplicates


def recognised_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones are in."""
    return keep_recognised(docs, fit_languages(docs))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that two or more others share, which stay in one of them."""
    return drop_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", recognised_languages),
    ("line_dedup", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet in the shared folder and read by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
