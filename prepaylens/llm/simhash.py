"""Near-duplicate documents by SimHash: fingerprints a few bits apart are linked, and links form groups.

Pairs of close fingerprints are found by the generalised pigeonhole principle.
The 64 bits are split into parts; if two fingerprints differ in at most r bits
and the parts' thresholds sum to r - parts + 1, then in some part they differ by
at most its threshold.  So each fingerprint is listed, for each part, under all
values within the threshold, and only fingerprints that share an entry are
compared.  Bits that tend to agree go to the same part, so the others stay
selective.  A dynamic programme gives each part the threshold that keeps the
expected number of entries and comparisons smallest.
"""

from __future__ import annotations

import math
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from prepaylens.llm.common import id_and_text, stored
from prepaylens.llm.graph import connected_components

BITS = 64

#: Comparisons that cost as much as listing a fingerprint under one more value.
COMPARISONS_PER_ENTRY = 50.0

#: Fingerprints compared in one go; longer lists are split into pairs of slices.
LIST_ROWS = 20_000

#: For each byte value its eight bits, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the word shingles' hashes."""
    words = text.lower().split()  # for bytes, both know ASCII only
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(k))))
    n = len(words) - k + 1
    counts = np.zeros(8 * 256, np.int64)
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    for at in range(0, n, 1 << 16):
        some = np.fromiter(islice(hashes, 1 << 16), "<u8", min(1 << 16, n - at))
        lanes = some.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(lanes.ravel(), minlength=2048)
    ones = (counts.reshape(8, 256) @ BYTE_BITS).ravel()
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp) of every row; ``fp`` is the fingerprint as a signed 64-bit integer."""

    def run(batches):
        for batch in batches:
            column, out = batch.column("text"), np.zeros(batch.num_rows, np.uint64)
            for at in range(0, batch.num_rows, 256):
                for i, text in enumerate(column.slice(at, 256).to_pylist(), at):
                    out[i] = fingerprint(text, shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out.view(np.int64))], names=["doc_id", "fp"])

    texts = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    return texts.mapInArrow(run, "doc_id long, fp long")


def bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """(n, counts) over all fingerprints: ``counts[i, j]`` is how many have both bit i and bit j set."""

    def run(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            raw = batch.column("fp").to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total, n = total + bits.T @ bits, n + len(bits)
        cells = np.append(total.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "n"])

    cells = fps.select("fp").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    flat = np.zeros(BITS * BITS + 1)  # one number per pair of bits, whatever the corpus
    flat[cells["cell"]] = cells["n"]
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def group_bits(n: int, counts: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of near-equal width, each grown from the bits that correlate most."""
    p = np.diag(counts) / max(n, 1)
    spread = np.sqrt(np.maximum(np.outer(p * (1 - p), p * (1 - p)), 1e-12))
    tie = np.abs(counts / max(n, 1) - np.outer(p, p)) / spread
    np.fill_diagonal(tie, 0)
    free, out = list(range(BITS)), []
    for k in range(parts):
        width = BITS // parts + (k < BITS % parts)
        part = [max(free, key=lambda b: tie[b, free].max())]
        free.remove(part[0])
        while len(part) < width:
            part.append(max(free, key=lambda b: tie[b, part].sum()))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def plan_parts(n: int, counts: np.ndarray, radius: int) -> list[tuple[list[int], int]]:
    """The (bits, threshold) of each part that is to be listed, for the least expected work on n fingerprints."""
    p = np.diag(counts) / max(n, 1)
    agree = p * p + (1 - p) * (1 - p)
    best: tuple[float, list] = (math.inf, [])
    for parts in range(1, radius + 2):
        groups, budget = group_bits(n, counts, parts), radius - parts + 1
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}  # by the sum of (threshold + 1) so far
        for bits in groups:
            differ = np.array([1.0])  # chances that two fingerprints differ in 0, 1, ... of these bits
            for b in bits:
                differ = np.convolve(differ, [agree[b], 1 - agree[b]])
            costs = [0.0]
            for t in range(budget + parts):
                entries = sum(math.comb(len(bits), i) for i in range(t + 1))
                costs.append(n * entries * COMPARISONS_PER_ENTRY + entries * n * n / 2 * differ[: t + 1].sum())
            grown: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in plans.items():
                for t, more in enumerate(costs, -1):
                    total = spent + t + 1
                    if total <= budget + parts and cost + more < grown.get(total, (math.inf,))[0]:
                        grown[total] = (cost + more, [*chosen, (bits, t)])
            plans = grown
        best = min(best, plans[budget + parts], key=lambda x: x[0])
    return [(bits, t) for bits, t in best[1] if t >= 0]


def _linked(fp: np.ndarray, node: np.ndarray, radius: int) -> tuple[list, list]:
    """Links that connect whatever is connected within one list, one less than members in each group.

    Fingerprints that a group has taken in leave the rest, so a list of close
    copies costs few comparisons, and no list yields all its pairs.
    """
    rest, a, b = np.arange(len(fp)), [], []
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            i = todo.pop()
            near = np.bitwise_count(fp[rest] ^ fp[i]) <= radius
            found = rest[near]
            if len(found):
                a.append(np.full(len(found), node[i]))
                b.append(node[found])
                todo.extend(found.tolist())
                rest = rest[~near]
    return a, b


def close_pairs(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in at most ``radius`` bits.

    ``distinct`` has (fp, node), each fingerprint once.  Not every close pair is
    returned, but enough of them that exactly the same nodes are connected.
    """
    n, counts = bit_statistics(distinct)
    plan = [(bits, [m for t in range(most + 1) for m in combinations(range(len(bits)), t)]) for bits, most in plan_parts(n, counts, radius)]

    def listed(batches):
        for batch in batches:
            fp, keys = batch.column("fp").to_numpy(), []
            for number, (bits, flips) in enumerate(plan):
                value = np.zeros(len(fp), np.int64)
                for i, b in enumerate(bits):
                    value |= ((fp >> b) & 1) << i
                keys += [np.stack([np.full(len(fp), number), value ^ sum(1 << i for i in flip)]) for flip in flips]
            part, value = np.concatenate(keys, axis=1) if keys else np.zeros((2, 0), np.int64)
            columns = (part, value, np.tile(fp, len(keys)), np.tile(batch.column("node").to_numpy(), len(keys)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "value", "fp", "node"])

    entries = distinct.select("fp", "node").mapInArrow(listed, "part long, value long, fp long, node long")
    entries = entries.withColumn("list", F.xxhash64("part", "value")).drop("part", "value")
    long = entries.groupBy("list").count().where(F.col("count") > LIST_ROWS)
    long = long.select("list", F.ceil(F.col("count") * 2 / LIST_ROWS).cast("int").alias("slices"))
    # Each member of a long list meets every slice of it once, in the task of that pair of slices.
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda s: F.xxhash64("list", F.least(s, own), F.greatest(s, own)))
    dealt = entries.join(long, "list", "left").select(F.explode(F.when(F.col("slices").isNull(), F.array("list")).otherwise(others)).alias("list"), "fp", "node")

    def compare(batches):
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = np.stack([batch.column(c).to_numpy() for c in ("list", "fp", "node")])
                rows = rows if held is None else np.concatenate([held, rows], axis=1)
                if not rows.shape[1]:
                    continue
                whole = np.searchsorted(rows[0], rows[0, -1])  # the last list may go on in the next batch
                held, rows = rows[:, whole:], rows[:, :whole]
            else:
                rows, held = held if held is not None else np.zeros((3, 0), np.int64), None
            key, fp, node = rows[0], np.ascontiguousarray(rows[1]).view(np.uint64), rows[2]
            starts = np.flatnonzero(np.diff(key, prepend=key[:1] - 1)) if len(key) else np.zeros(0, np.int64)
            sizes = np.diff(starts, append=len(key))
            a, b = [], []
            short = np.repeat(sizes <= 16, sizes)  # short lists: all at once, by distance within the list
            for d in range(1, 16):
                near = np.flatnonzero(short[d:] & (key[d:] == key[:-d]) & (np.bitwise_count(fp[d:] ^ fp[:-d]) <= radius)) if len(key) > d else []
                a.append(node[near] if len(near) else node[:0])
                b.append(node[near + d] if len(near) else node[:0])
            for at, size in zip(starts[sizes > 16].tolist(), sizes[sizes > 16].tolist()):
                x, y = _linked(fp[at : at + size], node[at : at + size], radius)
                a, b = a + x, b + y
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c) if c else np.zeros(0, np.int64)) for c in (a, b)], names=["a", "b"])

    return dealt.repartition("list").sortWithinPartitions("list").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Texts are compared as words in lower case (A-Z) between ASCII white space.  A
    text without words has fingerprint zero and is linked like any other.  The
    component is named by its smallest id; rows without id get the component of
    their fingerprint but link nothing, and have a null component if no row with
    an id shares it.  Repeated rows are returned as often as they come.
    """
    fps = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(fps.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(close_pairs(distinct, radius))
    named = distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return fps.join(named, "fp", "left").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group left, the one with the smallest id.

    Columns stay as they are.  Rows that share an id count as one document and
    stay or go together; rows without id stay.
    """
    found = near_duplicates(docs, shingle_words, radius, id_col, text_col)
    later = found.where("component_id <> doc_id").select(F.col("doc_id").alias("_later_id")).distinct()
    return docs.join(later, docs[id_col].cast("long") == later["_later_id"], "left_anti")
