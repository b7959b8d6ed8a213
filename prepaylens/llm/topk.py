"""Exact top-k search by inner product over integer vectors, with a bit-sliced index.

Each block of vectors keeps, for every dimension, the leading bits of its values
as bit slices: one bitmap over the block's rows per bit.  The query's weights are
applied by adding slices with bitmap logic (carry-save adders), which gives an
approximate score of all rows at once, again in slices.  Walking these from the
most significant slice down finds the k-th largest approximate score.  Rows that
could still be among the best, by a bound on the approximation's error, are
scored exactly.  So no result is lost, and few rows need the full product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Leading bits that the index keeps of each value, and of each query weight.
VALUE_BITS, WEIGHT_BITS = 5, 4

#: Vectors in an index block, and queries that are sent to the executors at once.
BLOCK_ROWS, QUERY_BLOCK = 1 << 16, 20_000

HITS = "query_id long, vec_id long, score long"


def _unpack(bits: np.ndarray, n: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bits.view(np.uint8), count=n, bitorder="little"))


class BitSlicedIndex:
    """An index over the rows of an integer matrix."""

    def __init__(self, values: np.ndarray):
        self.values = values
        n, dims = values.shape
        low, high = int(values.min(initial=0)), int(values.max(initial=0))
        self.largest = max(-low, high)
        self.step = max(1, -(-(high - low + 1) >> VALUE_BITS)) if high > low else 1
        self.low = low
        coarse = ((values - low) // self.step).astype(np.uint8)
        # Values are taken as the middle of their step; what is left over bounds the error.
        centre = low + coarse * float(self.step) + (self.step - 1) / 2
        self.rest = float(np.sqrt(((values - centre) ** 2).sum(1).max(initial=0)))
        self.norm = float(np.sqrt((values.astype(float) ** 2).sum(1).max(initial=0)))
        width = -(-n // 64) * 8
        self.slices = np.zeros((dims, VALUE_BITS, width), np.uint8)
        for bit in range(VALUE_BITS):
            packed = np.packbits((coarse.T >> bit) & 1, axis=1, bitorder="little")
            self.slices[:, bit, : packed.shape[1]] = packed
        self.slices = self.slices.view(np.uint64)
        self.rows = np.zeros(width, np.uint8)
        every = np.packbits(np.ones(n, np.uint8), bitorder="little")
        self.rows[: len(every)] = every
        self.rows = self.rows.view(np.uint64)

    def _scores(self, weights: list[int]) -> list[np.ndarray]:
        """Slices of the sum of |weight| * value, with values counted from the other end for negative weights."""
        columns: list[list[np.ndarray]] = [[] for _ in range(WEIGHT_BITS + VALUE_BITS + 32)]
        for d, w in enumerate(weights):
            for b in range(WEIGHT_BITS):
                if abs(w) >> b & 1:
                    for v in range(VALUE_BITS):
                        columns[b + v].append(self.slices[d, v] if w > 0 else ~self.slices[d, v])
        total = []
        for c, column in enumerate(columns):
            while len(column) > 1:  # full adder; the last two need a half adder
                x, y = column.pop(), column.pop()
                half = x ^ y
                if column:
                    z = column.pop()
                    columns[c + 1].append((x & y) | (half & z))
                    half = half ^ z
                else:
                    columns[c + 1].append(x & y)
                column.insert(0, half)
            total.append(column[0] if column else None)
        while total and total[-1] is None:
            total.pop()
        return [np.zeros_like(self.rows) if t is None else t for t in total]

    def _kth(self, scores: list[np.ndarray], k: int) -> int:
        """The k-th largest score, from the most significant slice down."""
        chosen, tied, value = np.zeros_like(self.rows), self.rows, 0
        for bit in range(len(scores) - 1, -1, -1):
            more = tied & scores[bit]
            if int(np.bitwise_count(chosen | more).sum()) >= k:
                tied, value = more, value | 1 << bit
            else:
                chosen, tied = chosen | more, tied & ~scores[bit]
        return value

    def _at_least(self, scores: list[np.ndarray], bound: int) -> np.ndarray:
        """Bitmap of the rows that score ``bound`` or more."""
        if bound <= 0:
            return self.rows
        if bound >> len(scores):
            return np.zeros_like(self.rows)
        above, equal = np.zeros_like(self.rows), self.rows
        for bit in range(len(scores) - 1, -1, -1):
            if bound >> bit & 1:
                equal = equal & scores[bit]
            else:
                above, equal = above | (equal & scores[bit]), equal & ~scores[bit]
        return above | equal

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Numbers of all rows that can be among the k best, ties included."""
        n = len(self.values)
        if k >= n:
            return np.arange(n)
        scale = max(1.0, float(np.abs(query).max(initial=0)) / ((1 << WEIGHT_BITS) - 1))
        weights = np.rint(query / scale).astype(np.int64)
        scores = self._scores(weights.tolist())
        error = float(np.linalg.norm(query - weights * scale)) * self.norm + float(np.linalg.norm(weights * scale)) * self.rest
        # A step of the sliced score is worth scale * step; both sides of the comparison may err.
        slack = int(2 * error * (1 + 1e-9) / (scale * self.step)) + 2
        return _unpack(self._at_least(scores, self._kth(scores, k) - slack), n)

    def exact(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Inner products of the given rows, as integers of any size if 64 bits could overflow."""
        if self.largest * float(np.abs(query).astype(float).sum()) < 1 << 62:
            return self.values[rows] @ query
        found = self.values[rows].astype(object) @ query.astype(object)
        return np.array([min(max(int(x), -(1 << 63)), (1 << 63) - 1) for x in found], np.int64)


def _matrix(vectors: pa.Array, dims: int = 0) -> np.ndarray:
    """Integer matrix of list values, shorter rows filled with zeros."""
    lengths = np.asarray(vectors.value_lengths())
    dims = max(dims, int(lengths.max(initial=0)))
    flat = np.asarray(vectors.flatten())
    if len(lengths) and (lengths == dims).all():
        return flat.reshape(-1, dims)
    out = np.zeros((len(lengths), dims), np.int64)
    out[np.arange(dims) < lengths[:, None]] = flat
    return out


def integer_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, v) with v = floor(scale * x); rows whose vector is null or has null or non-finite parts are left out."""
    x = F.col(vector_col).cast("array<double>")
    usable = F.col(id_col).isNotNull() & x.isNotNull() & ~F.exists(x, lambda a: a.isNull() | F.isnan(a) | (F.abs(a) == float("inf")))
    limit = float(1 << 60)  # beyond it a component counts as this large
    whole = F.transform(x, lambda a: F.floor(F.least(F.greatest(a * scale, F.lit(-limit)), F.lit(limit))).cast("long"))
    return vectors.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("v"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product for each query: (query_id, rank, vec_id, score).

    Vectors are compared as integers floor(scale * x).  Equal scores rank by the
    smaller id.  A row with the query's own id is no candidate.  A shorter vector
    counts as filled with zeros.  Vectors without id, null vectors and those with
    null or non-finite parts take no part; scores stay within 64 bits.
    """
    asked = integer_vectors(queries, scale, id_col, vector_col).distinct()
    rows = integer_vectors(vectors, scale, id_col, vector_col)
    blocks = -(-asked.count() // QUERY_BLOCK)
    hits = None
    for b in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow()
        found = _search(rows, some, k)
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        hits = _no_hits(rows)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _no_hits(rows: DataFrame) -> DataFrame:
    """No hits, for a search without queries."""
    return rows.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0).cast("long").alias("score")).where("false")


def _search(rows: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The k best rows of each block of vectors for each query of a bounded block."""
    sent = rows.sparkSession.sparkContext.broadcast(queries)

    def best(ids: np.ndarray, values: np.ndarray, asked: np.ndarray, weights: np.ndarray):
        index, out = BitSlicedIndex(values), []
        for own, query in zip(asked, weights):
            near = index.candidates(query, k + int((ids == own).sum()))
            near = near[ids[near] != own]
            scores = index.exact(query, near)
            top = np.lexsort((ids[near], ~scores))[:k]
            out.append((np.full(len(top), own), ids[near][top], scores[top]))
        columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (zip(*out) if out else [[]] * 3)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    def search(batches):
        asked = sent.value.column("vec_id").to_numpy()
        lists = sent.value.column("v").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        held, n = [], 0

        def block():
            table = pa.Table.from_batches(held).combine_chunks()
            vectors = table.column("v").chunk(0)
            values = _matrix(vectors, int(np.asarray(lists.value_lengths()).max(initial=0)))
            return best(table.column("vec_id").to_numpy(), values, asked, _matrix(lists, values.shape[1]))

        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield block()
                held, n = [], 0
        if n:
            yield block()

    return rows.mapInArrow(search, HITS)
