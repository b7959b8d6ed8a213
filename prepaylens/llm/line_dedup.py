"""Drop lines that repeat across documents, keeping them in one document.

Most lines of a corpus occur once, and those should not travel.  A pair of Bloom
filters holds the hashes seen once and those seen twice.  Each task fills a small
pair for its own documents and sends it as sorted bit positions; merging sets a
bit in the second filter where two tasks have it in their first.  Lines whose bit
is set in the second filter may be repeated: only they are shuffled, to be counted
exactly and to choose the document that keeps them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from prepaylens.llm.common import id_and_text, stored

#: Most bits of each filter, as a power of two.  The second one, then 128 MB, is sent to all tasks.
#: In a corpus of far more lines than that, more unrepeated lines are suspected; results don't change.
MOST_BITS = 30

#: Bits of the slices in which filters are merged, as a power of two, and fewest bits of a filter.
SLICE_BITS = 23

#: Bit positions that a task holds before it sends them.
HELD = 4_000_000


def line_keys(text: bytes, min_chars: int) -> list[bytes]:
    """The key of each line: ASCII white space stripped, A-Z in lower case; empty if under ``min_chars`` characters."""
    keys = [line.strip() for line in text.lower().split(b"\n")]
    return [k if len(k) >= min_chars and (k.isascii() or len(k.decode("utf-8", "replace")) >= min_chars) else b"" for k in keys]


def filter_bits(texts: DataFrame, min_chars: int) -> int:
    """Bits of a filter, as a power of two: at least 8 for every line that the texts have room for."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MOST_BITS, max(SLICE_BITS, (8 * size // (min_chars + 1)).bit_length()))


def _positions(keys: set[bytes], bits: int) -> list[int]:
    keys.discard(b"")
    return [xxh3_64_intdigest(k) >> (64 - bits) for k in keys]


def twice_seen(texts: DataFrame, min_chars: int, size: int) -> np.ndarray:
    """The second filter's bytes: one of its 2 ** ``size`` bits is set if two documents have lines with its hash."""
    names = ["slice", "once", "twice"]

    def fill(batches):
        def send(held):
            bits, n = np.unique(np.array(held, np.int64), return_counts=True)
            cuts = np.searchsorted(bits, np.arange(0, (1 << size) + 1, 1 << SLICE_BITS))
            rows = []
            for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    within = (bits[a:b] & ((1 << SLICE_BITS) - 1)).astype("<u4")
                    rows.append((s, within.tobytes(), within[n[a:b] > 1].tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], names=names)

        held: list[int] = []
        for batch in batches:
            column = batch.column("text")
            for at in range(0, batch.num_rows, 256):
                for text in column.slice(at, 256).to_pylist():
                    held += _positions(set(line_keys(text, min_chars)), size)
                if len(held) > HELD:
                    yield send(held)
                    held = []
        if held:
            yield send(held)

    def merge(batches):
        filters: dict[int, np.ndarray] = {}
        for batch in batches:
            for s, once, twice in zip(*(batch.column(c).to_pylist() for c in names)):
                seen = filters.setdefault(s, np.zeros((2, 1 << SLICE_BITS), bool))
                once, twice = np.frombuffer(once, "<u4"), np.frombuffer(twice, "<u4")
                seen[1, once] |= seen[0, once]
                seen[1, twice] = True
                seen[0, once] = True
        for s, seen in filters.items():
            yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([np.packbits(seen[1], bitorder="little").tobytes()])], names=["slice", "bits"])

    slices = 1 << (size - SLICE_BITS)
    sent = texts.mapInArrow(fill, "slice int, once binary, twice binary")
    merged = sent.repartition(slices, "slice").mapInArrow(merge, "slice int, bits binary").toArrow()
    out = np.zeros((slices, 1 << (SLICE_BITS - 3)), np.uint8)  # at most 2 ** MOST_BITS bits
    for s, bits in zip(merged.column("slice").to_pylist(), merged.column("bits").to_pylist()):
        out[s] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, line) for lines that a document has to give up: digests of keys found in ``min_docs`` documents.

    The document with the largest id keeps its lines.  Rows without id count as
    documents but never keep or lose a line.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2: the filters only tell repeated lines")
    texts = id_and_text(docs, id_col, text_col)
    size = filter_bits(texts, min_chars)
    sent = docs.sparkSession.sparkContext.broadcast(twice_seen(texts, min_chars, size))

    def suspect(batches):
        bits = sent.value
        for batch in batches:
            ids, column, rows, lines = batch.column("doc_id"), batch.column("text"), [], []
            for at in range(0, batch.num_rows, 256):
                for i, text in enumerate(column.slice(at, 256).to_pylist(), at):
                    keys = set(line_keys(text, min_chars))
                    where = np.array(_positions(keys, size), np.int64)
                    found = bits[where >> 3] >> (where & 7).astype(np.uint8) & 1
                    lines += [_digest(k) for k, hit in zip(keys, found.tolist()) if hit]
                    rows += [i] * int(found.sum())
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows, pa.int64())), pa.array(lines, pa.binary())], names=["doc_id", "line"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    suspects = stored(texts.mapInArrow(suspect, f"doc_id {kind}, line binary"), "suspected-lines")
    counted = suspects.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
    # Written apart from the count, so that the join may split a line that very many documents share.
    repeated = stored(counted.where(F.col("docs") >= min_docs).select("line", "keeper"), "repeated-lines")
    return suspects.join(repeated, "line").where("doc_id <> keeper").select("doc_id", "line")


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text", counts: tuple[str, str] | None = None
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share, but for the document with the largest id.

    Lines are compared without white space at their ends and with A-Z in lower
    case; shorter ones than ``min_chars`` characters stay.  The other lines keep
    their order and form.  A null text stays null and has one empty line.  Rows
    that share an id lose the same lines.  An empty table stays empty.  Columns stay as they are; ``counts``
    names two further ones, for the number of lines before and of those dropped.
    """
    drops = repeated_lines(docs, min_docs, min_chars, id_col, text_col)
    prefix = "_" * max(map(len, docs.columns))  # so that no column of the input has these names
    dropping, lines_of = prefix + "dropping_id", prefix + "dropped_lines"
    drops = drops.groupBy(F.col("doc_id").alias(dropping)).agg(F.collect_set("line").alias(lines_of))
    joined = docs.join(drops, docs[id_col] == drops[dropping], "left").drop(dropping)
    names = docs.columns

    def rewrite(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts, before, gone = part.column(text_col).to_pylist(), [], []
                for i, dropped in enumerate(part.column(lines_of).to_pylist()):
                    lines = (texts[i] or "").split("\n")
                    before.append(len(lines))
                    if dropped:
                        dropped, keys = set(dropped), line_keys(texts[i].encode(), min_chars)
                        lines = [line for line, k in zip(lines, keys) if not k or _digest(k) not in dropped]
                        texts[i] = "\n".join(lines)
                    gone.append(before[-1] - len(lines))
                columns = [pa.array(texts, part.schema.field(text_col).type) if c == text_col else part.column(c) for c in names]
                columns += [pa.array(before, pa.int64()), pa.array(gone, pa.int64())] if counts else []
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *(counts or ())])

    schema = StructType([*docs.schema.fields, *(StructField(c, LongType()) for c in counts or ())])
    return joined.mapInArrow(rewrite, schema)
