"""Write a corpus as files of token ids with compact document boundaries, and read them back.

A file holds the ids of its documents one after another, 16 bits each if the
vocabulary allows, else 32.  Document boundaries and document ids are rising
sequences, stored in Elias-Fano form: about two bits plus log2(range / count)
for each value.  ``select`` returns the i-th value straight from the bits.

Layout: the header ``HEADER``; the boundaries' and the ids' Elias-Fano bytes;
then the token ids.  All integers are little-endian.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepaylens.llm.common import file_store, id_and_text, shared_folder, stored
from prepaylens.llm.tokens import encoder, tokenizer_json, vocabulary_size

#: Magic, bytes per token id, documents, leading documents without id, smallest id, sizes of the two sequences in bytes.
HEADER = "<8sQQQqQQ"
MAGIC = b"tokfile1"

#: Every so many set bits, ``select`` keeps the word it starts from.
SAMPLED = 64


class EliasFano:
    """A non-falling sequence of non-negative integers in near-minimal space.

    The low bits of each value stand packed; the high bits are a unary bit
    string in which value i sets bit (value >> low) + i.
    """

    HEAD = struct.Struct("<QQQ")

    def __init__(self, data: bytes | memoryview):
        self.n, self.low, words = self.HEAD.unpack_from(data)
        at = self.HEAD.size
        self.high = np.frombuffer(data, "<u8", words, at)
        self.lows = np.frombuffer(data, "<u8", offset=at + 8 * words)
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        self.before = np.concatenate([[0], ones])  # set bits before each word; rebuilt on opening, not stored
        self.starts = np.searchsorted(ones, np.arange(0, self.n, SAMPLED), side="right")

    @classmethod
    def pack(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low = max(0, (top // n).bit_length() - 1) if n else 0
        ones = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
        high = np.zeros(((int(ones[-1]) >> 6) + 1 if n else 0) * 8, np.uint8)
        np.bitwise_or.at(high, ones >> 3, (1 << (ones & 7)).astype(np.uint8))
        bits = ((values[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        lows = np.packbits(bits.ravel(), bitorder="little").tobytes()
        lows += b"\0" * (8 - len(lows) % 8 + 8)  # a spare word, so that a value may straddle two
        return cls.HEAD.pack(n, low, len(high) // 8) + high.tobytes() + lows

    def select(self, i: int) -> int:
        """The i-th value."""
        word = int(self.starts[i // SAMPLED])
        while self.before[word + 1] <= i:
            word += 1
        bits = int(self.high[word])
        for _ in range(i - int(self.before[word])):
            bits &= bits - 1
        high = 64 * word + (bits & -bits).bit_length() - 1 - i
        at, shift = divmod(i * self.low, 64)
        pair = int(self.lows[at]) | int(self.lows[at + 1]) << 64
        return high << self.low | pair >> shift & (1 << self.low) - 1

    def __len__(self) -> int:
        return self.n


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text, write token files in ascending document order, and return the files' list.

    The list has a row per file: file, first_doc, n_docs, n_tokens and ``start``,
    the number of ids in all files before it.  A null text is an empty one and
    leaves just the end id.  Documents without id come first; repeated rows are
    written as often as they come.  An empty table gives no files.  A task that
    runs twice writes two files, of which the list names one.
    """
    folder = shared_folder(docs.sparkSession, "tokens")
    tokenizer = tokenizer_json(tokenizer_path, "byte_bpe_50k.json")
    wide = max(vocabulary_size(tokenizer), end_id + 1) > 1 << 16

    def write(batches):
        enc, ids, lengths, spool = encoder(tokenizer, end_id), [], [], []
        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            column = batch.column("text")
            for at in range(0, len(column), 256):
                for tokens in enc.encode(column.slice(at, 256).to_pylist()):
                    lengths.append(len(tokens) // 4)
                    spool.append(tokens if wide else np.frombuffer(tokens, "<u4").astype("<u2").tobytes())
        if not ids:
            return
        unnamed = ids.count(None)
        first = ids[unnamed] if unnamed < len(ids) else 0
        ends = EliasFano.pack(np.cumsum(lengths))
        names = EliasFano.pack(np.array(ids[unnamed:], np.int64) - first)
        name = f"{folder}/part-{uuid.uuid4().hex}.tok"
        store, path = file_store(name)
        with store.open_output_stream(path) as out:
            out.write(struct.pack(HEADER, MAGIC, 4 if wide else 2, len(ids), unnamed, first, len(ends), len(names)) + ends + names)
            for tokens in spool:
                out.write(tokens)
        row = [[name], [None if unnamed else first], [len(ids)], [sum(lengths)]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, (pa.string(), *[pa.int64()] * 3))], names=["file", "first_doc", "n_docs", "n_tokens"])

    texts = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(in_order.mapInArrow(write, "file string, first_doc long, n_docs long, n_tokens long"), "token-files")
    # One row per file, so the running total over all of them is small.
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: doc_id, start, n_tokens and the CRC-32 of its 32-bit ids."""

    def read(batches):
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                store, path = file_store(name)
                with store.open_input_file(path) as f:
                    _, width, n, unnamed, first, size, named = struct.unpack(HEADER, f.read(struct.calcsize(HEADER)))
                    ends, names = EliasFano(f.read(size)), EliasFano(f.read(named))
                    for at in range(0, n, 2000):
                        bounds = [ends.select(i - 1) if i else 0 for i in range(at, min(n, at + 2000) + 1)]
                        raw = np.frombuffer(f.read(width * (bounds[-1] - bounds[0])), f"<u{width}").astype("<u4").tobytes()
                        spans = [(4 * (a - bounds[0]), 4 * (b - bounds[0])) for a, b in zip(bounds, bounds[1:])]
                        columns = (
                            [names.select(i - unnamed) + first if i >= unnamed else None for i in range(at, at + len(spans))],
                            [start + a for a in bounds[:-1]],
                            [(b - a) // 4 for a, b in spans],
                            [zlib.crc32(memoryview(raw)[a:b]) for a, b in spans],
                        )
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
