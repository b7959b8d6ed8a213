"""Corpus jobs over a data folder: each applies one operator to a whole table.

Every job takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaylens.llm.decontaminate import find_benchmark_items
from prepaylens.llm.language import fit_languages, identify_languages, in_training_part
from prepaylens.llm.licenses import scan_licenses
from prepaylens.llm.line_dedup import drop_repeated_lines
from prepaylens.llm.mixing import mix_sources, word_count
from prepaylens.llm.packing import pack_documents
from prepaylens.llm.phrases import collocations, frequent_phrases
from prepaylens.llm.sharding import shard_documents
from prepaylens.llm.simhash import near_duplicates
from prepaylens.llm.token_files import read_token_files, write_token_files
from prepaylens.llm.topk import top_k
from prepaylens.llm.warc import read_captures, write_archives


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per document before and after dropping those that three or more documents share, with the rest's SHA-256."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, counts=("n_lines", "n_dropped"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of a document in training sequences of 4,096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    pages = table(spark, data_dir, "pages")
    return read_captures(write_archives(pages), pages)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written to token files and read back from them."""
    return read_token_files(write_token_files(table(spark, data_dir, "documents")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licence; a source counts as a directory of its documents."""
    docs = table(spark, data_dir, "documents")
    return scan_licenses(docs.withColumn("path", F.concat_ws("/", "source", "doc_id")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to 24 shards of near-equal bytes, equal texts together."""
    dealt = shard_documents(table(spark, data_dir, "documents"), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language, learnt from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(in_training_part())))
    return found.select("doc_id", (~in_training_part()).alias("held_out"), "lang_pred", "score", "accepted")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and its group of near duplicates."""
    return near_duplicates(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector, out of all."""
    vectors = table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_benchmark_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1 in turn and has 1.5 times all words."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mix = mix_sources(docs, weights=(5, 2, 1), share=1.5, most=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most prefer each other's company."""
    return collocations(frequent_phrases(table(spark, data_dir, "documents"), least=100, longest=5), best=2000)
