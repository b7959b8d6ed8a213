"""Running row and distinct-loan counts per delivered quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepaylens.sources.tables import TAPE_SCHEMA
from prepaylens.streaming.common import file_stream, read_if_exists, run_available


def quarter_counts(partials: DataFrame) -> DataFrame:
    """Fold per-batch (quarter, LOAN_ID, n) partials into per-quarter counts."""
    return partials.groupBy("quarter").agg(
        F.sum("n").cast("long").alias("n_rows"), F.countDistinct("LOAN_ID").cast("long").alias("n_loans")
    )


def stream_quarter_row_counts(
    spark: SparkSession, tape_path: str, state_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain per-quarter row and loan counts while tape files arrive.

    Each micro-batch is reduced to (quarter, LOAN_ID, rows) and written to a
    folder named by its batch id (overwritten if the batch is replayed).  The
    current counts fold those partials; a loan seen in several batches counts
    once.
    """
    rows = file_stream(spark, tape_path, TAPE_SCHEMA, files_per_batch)
    partial_dir = f"{state_dir}/partials"

    def update(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("quarter", "LOAN_ID").agg(F.count(F.lit(1)).alias("n"))
        part.write.mode("overwrite").parquet(f"{partial_dir}/batch_id={batch_id}")

    query = rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    run_available(query)
    partials = read_if_exists(spark, partial_dir)
    if partials is None:
        return spark.createDataFrame([], "quarter string, n_rows bigint, n_loans bigint")
    return quarter_counts(partials)
