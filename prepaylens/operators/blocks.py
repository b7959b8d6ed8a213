"""Numeric rows kept as compressed blocks, for methods that pass over them many times.

A block is one Arrow batch.  It is turned from rows into columns once; later
passes hand it to NumPy as it is, so a pass costs little more than its arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame


def packed(df: DataFrame) -> RDD:
    """The rows of ``df`` as compressed Arrow batches, one ``bytes`` each (lazy, not yet persisted)."""

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(batch)
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block"])

    return df.mapInArrow(pack, "block binary").rdd.map(lambda row: bytes(row[0]))


def unpacked(blocks: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        yield from pa.ipc.open_stream(block)


def column(batch: pa.RecordBatch, name: str, kind=float) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False).astype(kind, copy=False)


def matrix(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """The named columns as the rows of one matrix."""
    return np.array([column(batch, n) for n in names]).reshape(len(names), batch.num_rows)
