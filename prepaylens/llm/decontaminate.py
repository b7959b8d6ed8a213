"""Find benchmark items in documents, so that no model is trained on its tests.

A window as long as the item slides over each document.  Items and windows get a
64-bit SimHash of their five-word shingles.  An index of the items' fingerprints
is split into eight blocks of eight bits: fingerprints within ``RADIUS`` bits agree
to two bits in some block, so looking up each block finds all of them.  Each item
found is then compared exactly, by weighted Jaccard similarity of the shingles.

An item of fewer than five words is a single shingle of that many words, and is found
where the same words stand.  In scripts without blanks each character is a word.

Only windows with at least one shingle of some item are fingerprinted, as others
have similarity zero.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from prepaylens.llm.common import id_and_text, utf8

SHINGLE_WORDS = 5

#: At similarity 0.8 two fingerprints differ in 10 bits on average, and in more than 20 less than once in 2,000 times.
RADIUS = 20

#: Characters of benchmark text that are sent to the executors at once.
BLOCK_CHARS = 20_000_000

#: Words are runs of ASCII letters, digits and characters beyond ASCII, in lower case.
WORDS = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

#: Per byte distance up to RADIUS // 8, the byte values that close to each value.
CLOSE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // 8

#: Shingles whose windows are fingerprinted together.
REGION = 1 << 15

LEAKS = "item_id long, similarity double, start_word long, n_words long"


#: Characters of scripts that are written without blanks, in UTF-8: Thai and Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile(rb"((?:\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|\xe3[\x81-\xbf]|[\xe4-\xe9][\x80-\xbf]|\xf0[\xa0-\xbf][\x80-\xbf])[\x80-\xbf])")

#: Punctuation of those scripts, from the ideographic blank on, and full-width signs.
SIGNS = re.compile(rb"\xe3\x80[\x80-\xbf]|\xef\xbc[\x81-\x8f\x9a-\xa0]")


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word."""
    if not text.isascii():
        text = UNSPACED.sub(rb" \1 ", SIGNS.sub(b" ", text))
    words = text.translate(WORDS).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of each run of ``size`` words, given those of the words; none for shorter texts."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    out ^= out >> np.uint64(32)  # spread each word's influence over all bits
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity, each shingle weighing as often as it occurs."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    both = sum((x & y).values())
    return both / (len(a) + len(b) - both)


def _sums(hashes: np.ndarray) -> np.ndarray:
    """Running count of set bits, one column per bit, starting from zero."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


class ItemIndex:
    """Benchmark items by number of shingles, with the tables of their fingerprints' blocks."""

    def __init__(self, items: list[tuple[int, bytes]], least: float):
        self.least, self.by_size = least, {}
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words: the items of each hash
        sizes: dict[int, list] = {}
        for item, text in items:
            words = word_hashes(text)
            hashes = shingles(words)
            if 0 < len(words) < SHINGLE_WORDS:
                self.short.setdefault(len(words), {}).setdefault(int(shingles(words, len(words))[0]), []).append(item)
            elif len(words):
                sizes.setdefault(len(hashes), []).append((item, hashes))
        for n, group in sorted(sizes.items()):
            prints = np.stack([np.packbits(_sums(h)[-1] * 2 > n, bitorder="little") for _, h in group])
            tables = np.stack([CLOSE[:, prints[:, block]] for block in range(8)])  # block, byte value, item
            self.by_size[n] = (group, prints, tables)
        self.shingles = np.unique(np.concatenate([h for g in sizes.values() for _, h in g])) if sizes else np.zeros(0, np.uint64)
        self.short_hashes = {n: np.array(sorted(items), np.uint64) for n, items in self.short.items()}
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.shingles >> np.uint64(42)] = True

    def find(self, text: bytes) -> list[tuple[int, float, int, int]]:
        """(item, similarity, first word, words) of the best window of each item found in a text."""
        words = word_hashes(text)
        hashes = shingles(words)
        best: dict[int, tuple[float, int, int]] = {}
        for n, wanted in self.short_hashes.items():
            found, first = np.unique(shingles(words, n), return_index=True)
            same = np.isin(found, wanted)
            for h, at in zip(found[same].tolist(), first[same].tolist()):
                best |= dict.fromkeys(self.short[n][h], (1.0, at, n))
        hits = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        if len(hits):
            at = np.minimum(np.searchsorted(self.shingles, hashes[hits]), len(self.shingles) - 1)
            hits = hits[self.shingles[at] == hashes[hits]]
        longest = max(self.by_size, default=0)
        while len(hits):
            here, hits = hits[hits < hits[0] + REGION], hits[hits >= hits[0] + REGION]
            start = max(0, int(here[0]) - longest)
            self._region(hashes[start : here[-1] + longest + 1], here - start, start, best)
        return [(item, *found) for item, found in sorted(best.items())]

    def _region(self, hashes: np.ndarray, hits: np.ndarray, start: int, best: dict) -> None:
        sums, n_hits = _sums(hashes), np.zeros(len(hashes) + 1, np.int64)
        n_hits[hits + 1] = 1
        n_hits = np.cumsum(n_hits)
        for n, (group, prints, tables) in self.by_size.items():
            need = int(np.ceil(self.least * n))  # a window cut off by the text's end has to be this long
            a = np.arange(need - n, len(hashes) - need + 1)
            a, b = np.maximum(a, 0), np.minimum(a + n, len(hashes))
            some = n_hits[b] > n_hits[a]
            a, b = a[some], b[some]
            windows = np.packbits((sums[b] - sums[a]) * 2 > (b - a)[:, None], axis=1, bitorder="little")
            found = np.zeros((len(a), len(group)), bool)
            for block in range(8):
                found |= tables[block, windows[:, block]]
            w, i = np.nonzero(found)
            close = np.bitwise_count(windows[w] ^ prints[i]).sum(1) <= RADIUS
            for w, i in zip(w[close].tolist(), i[close].tolist()):
                item, own = group[i]
                like = similarity(hashes[a[w] : b[w]], own)
                if like >= self.least and like > best.get(item, (0,))[0]:
                    best[item] = (like, int(a[w]) + start, int(b[w] - a[w]) + SHINGLE_WORDS - 1)


def _indexes(benchmark: DataFrame, least: float, item_col: str, text_col: str):
    """Indexes over all benchmark items, each of a bounded amount of text, one after the other."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), utf8(text_col).alias("text")).where("item_id IS NOT NULL")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_CHARS)
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex([(r[0], bytes(r[1])) for r in rows], least))


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """(doc_id, item_id, similarity, start_word, n_words) for each benchmark item that a document holds.

    Case, punctuation and white space don't matter.  The row describes the most
    similar window; ``similarity`` is at least ``min_similarity``.  Items of fewer
    than five words are found where exactly these words stand.  Items without id or
    without any word are passed over, and so are null texts.
    Rows without id and repeated rows are searched like any other; an empty table
    on either side gives no rows.
    """
    texts = id_and_text(docs, id_col, text_col)
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {LEAKS}"
    out = texts.sparkSession.createDataFrame([], schema)
    for sent in _indexes(benchmark, min_similarity, item_col, "text"):

        def run(batches, sent=sent):
            for batch in batches:
                ids, column, rows, found = batch.column("doc_id"), batch.column("text"), [], []
                for at in range(0, batch.num_rows, 256):
                    for i, text in enumerate(column.slice(at, 256).to_pylist(), at):
                        leaks = sent.value.find(text)
                        found += leaks
                        rows += [i] * len(leaks)
                columns = zip(zip(*found) if found else [[]] * 4, (pa.int64(), pa.float64(), pa.int64(), pa.int64()))
                arrays = [ids.take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in columns)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "item_id", "similarity", "start_word", "n_words"])

        out = out.unionByName(texts.mapInArrow(run, schema))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; columns stay as they are.  Null texts hold none."""
    for sent in _indexes(benchmark, min_similarity, item_col, "text"):

        def run(batches, sent=sent):
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    clean = [not (t and sent.value.find(t.encode())) for t in part.column(text_col).to_pylist()]
                    yield part.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
