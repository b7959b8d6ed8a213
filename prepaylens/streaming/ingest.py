"""Streaming ingest of raw tape lines into the quarter-partitioned tape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepaylens.sources.tables import TAPE_LINES_SCHEMA
from prepaylens.sources.tape import parse_tape_lines, read_tape
from prepaylens.streaming.common import file_stream, run_available


def stream_tape_ingest(
    spark: SparkSession, lines_path: str, tape_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parse (line_no, file_name, line) files as they arrive and append to the tape.

    The file sink commits each micro-batch through its metadata log, so the
    tape read back holds every line exactly once even across restarts.
    Processes what is available now and returns the tape.
    """
    lines = file_stream(spark, lines_path, TAPE_LINES_SCHEMA, files_per_batch)
    query = (
        parse_tape_lines(lines)
        .writeStream.format("parquet")
        .partitionBy("quarter")
        .option("path", tape_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_tape(spark, tape_dir)
