"""Pack documents of very different lengths into training sequences of one fixed length.

Each document is encoded and cut into full sequences and one remainder.  Pieces
are packed by first-fit decreasing: the longest first, each into the first
sequence that still has room.  A tournament tree over the sequences' free room
finds that sequence in logarithmic time.  Documents are dealt at random into
groups of bounded size that are packed apart, so the work spreads over the
cluster while every group keeps enough short pieces to fill the gaps.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepaylens.llm.common import id_and_text
from prepaylens.llm.tokens import encoder, tokenizer_json

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, pack_group long"
PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset within it) of each item, none longer than ``capacity``.

    The tree's leaves hold the free room of the bins in order, inner nodes the
    larger of their children; unopened bins are empty, so opening one is no
    special case.  Items of equal length keep their order.
    """
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(n, np.int64), np.empty(n, np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            left, right = room[2 * node], room[2 * node + 1]
            room[node] = left if left > right else right
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 4096,
    end_id: int = 2,
    group_documents: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it starts there, its length, and its place in a sequence.

    ``ids_crc32`` checks the piece's ids, taken as little-endian 32-bit integers.
    A null or empty text is one piece that holds only the end id.  A null id is
    kept; repeated rows are packed as often as they come.  An empty table gives
    no rows.  ``group_documents`` is the mean number of documents packed together.
    """
    tokenizer = tokenizer_json(tokenizer_path, "word_bpe_49k.json")
    groups = -(-docs.count() // group_documents) or 1

    def cut(batches):
        enc = encoder(tokenizer, end_id)
        for batch in batches:
            rows = []
            deal, texts = batch.column("deal").to_pylist(), batch.column("text").to_pylist()
            for doc, group, ids in zip(batch.column("doc_id").to_pylist(), deal, enc.encode(texts)):
                step, view = 4 * sequence_length, memoryview(ids)
                for at in range(0, len(ids), step):
                    piece = view[at : at + step]
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, group))
            columns = list(zip(*rows)) or [[]] * 6
            names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "pack_group")
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "start", "length", "ids_crc32"], kind="stable")
        bins, offsets = first_fit_decreasing(pieces["length"].to_numpy(), sequence_length)
        pieces["sequence_id"] = pieces["pack_group"].to_numpy() * (1 << 32) + bins
        pieces["offset"] = offsets
        return pieces.drop(columns="pack_group")

    texts = id_and_text(docs, id_col, text_col).select(
        F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)).alias("deal")
    )
    packed = texts.mapInArrow(cut, PIECES).groupBy("pack_group").applyInPandas(pack, PACKED)
    return packed
