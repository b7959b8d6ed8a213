"""Find periodic runs of words in texts, such as a phrase or a paragraph repeated over and over.

Each run repeats a Lyndon word: one that is smaller than all its proper suffixes,
either in the order of the words' numbers or in the reverse order.  The first phase
of Baier's suffix sorter groups the suffixes of a sequence by their longest Lyndon
prefix, so it yields that prefix's length at each place.  It is run under both
orders.  Each prefix is then extended to both sides as far as the text keeps its
period, by longest-common-extension queries, and becomes a run if it is repeated
often enough.

A word of a run with exponent e occurs floor(e) times within it, so stretches are
first split at words that occur less often there; only what is left is searched.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Bytes of text that a task searches together; a longer text is searched by itself.
TOGETHER = 4_000_000

RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    Suffixes begin in groups by their first symbol, in ascending order.  From the
    highest group down, each suffix of a group points to the nearest place before
    it that lies in a lower group.  The prefix at that place grows by the group's
    own prefix, once for each pointer, and its suffix moves to a new group right
    behind its old one.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.diff(symbols[order], prepend=symbols[order[:1]] - 1))
    sizes = np.diff(np.append(first, n))
    group = np.empty(n, np.int64)
    group[order] = np.repeat(first, sizes)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    order, group, place = order.tolist(), group.tolist(), place.tolist()  # single elements of lists are faster
    end = dict(zip(first.tolist(), (first + sizes).tolist()))
    lengths, before = [1] * n, list(range(-1, n - 1))
    top = n
    while top:
        low = group[order[top - 1]]
        own = lengths[order[low]]
        pointers: dict[int, int] = {}
        for i in sorted(order[low:top]):
            at = before[i]
            while at >= 0 and group[at] >= low:
                at = before[at]
            before[i] = at
            if at >= 0:
                pointers[at] = pointers.get(at, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for at, times in pointers.items():
            moves.setdefault((-times, group[at]), []).append(at)
        for (times, old), members in sorted(moves.items()):
            stop = end[old]
            new = stop - len(members)
            for at in members:  # to the end of the old group, which becomes the new one
                stop -= 1
                here, other = place[at], order[stop]
                order[here], place[other] = other, here
                order[stop], place[at] = at, stop
                lengths[at] -= times * own
            if new > old:
                end[old], end[new] = new, end[old]
                for at in members:
                    group[at] = new
        top = low
    return np.array(lengths, np.int64)


class Extensions:
    """How far two places of a sequence agree, forwards and backwards.

    Stretches of 1, 2, 4, ... symbols are numbered so that equal ones share a
    number; any agreement is a sum of such stretches.
    """

    def __init__(self, symbols: np.ndarray):
        self.names = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
        while len(self.names[-1]) > (step := 1 << len(self.names) - 1):
            last = self.names[-1]
            pairs, names = np.unique(last[:-step] << 32 | last[step:], return_inverse=True)
            if len(pairs) == len(names):  # no stretch of this length occurs twice
                break
            self.names.append(names)

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of symbols from places ``a`` that equal those from ``b``, where a < b."""
        total = np.zeros_like(a)
        for level in reversed(range(len(self.names))):
            names = self.names[level]
            x, y = a + total, b + total
            same = y < len(names)
            same[same] = names[x[same]] == names[y[same]]
            total[same] += 1 << level
        return total

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of symbols before places ``a`` that equal those before ``b``, where a < b."""
        total = np.zeros_like(a)
        for level in reversed(range(len(self.names))):
            names, size = self.names[level], 1 << level
            x, y = a - total - size, b - total - size
            same = x >= 0
            same[same] = names[x[same]] == names[y[same]]
            total[same] += size
        return total


def _dense(symbols: np.ndarray, ends: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in stretches of ``least`` symbols or more in which every symbol occurs ``times`` times, and their stretch."""
    at = np.arange(len(symbols))
    stretch = np.searchsorted(ends, at, "right")
    while len(at):
        _, inverse, n = np.unique(stretch << 32 | symbols[at], return_inverse=True, return_counts=True)
        keep = n[inverse] >= times
        kept, old = at[keep], stretch[keep]
        fresh = np.cumsum((np.diff(kept, prepend=-2) > 1) | (np.diff(old, prepend=-1) != 0))
        long = np.bincount(fresh)[fresh] >= least if len(fresh) else np.zeros(0, bool)
        if keep.all() and long.all():
            break
        at, stretch = kept[long], fresh[long]
    return at, stretch


def find_runs(texts: list[np.ndarray], least_length: int, least_exponent: int) -> list[np.ndarray]:
    """(start, length, period) of all runs of each sequence of numbers, by start, then period."""
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    at, stretch = _dense(np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int64), ends, max(least_length, least_exponent), least_exponent)
    found = np.zeros((0, 3), np.int64)
    if len(at):
        # Stretches are joined with a symbol between them that is smaller than all others in both orders.
        symbols = np.concatenate(texts).astype(np.int64)[at]
        shift = np.cumsum(np.diff(stretch, prepend=stretch[0]) != 0)
        where = np.arange(len(at)) + shift
        ranks = np.unique(symbols, return_inverse=True)[1] + 1
        joined = np.zeros(where[-1] + 1, np.int64)
        origin = np.full(len(joined), -1)
        origin[where] = at
        joined[where] = ranks
        reverse = np.where(joined > 0, ranks.max() + 1 - joined, 0)
        apart = np.where(joined > 0, joined, -1 - np.arange(len(joined)))
        extend = Extensions(apart)
        for order in (joined, reverse):
            period = lyndon_lengths(order)
            i = np.flatnonzero((joined > 0) & (np.arange(len(joined)) + period < len(joined)))
            i = i[apart[i] == apart[i + period[i]]]
            p = period[i]
            start = i - extend.backwards(i, i + p)
            length = i + p + extend.forwards(i, i + p) - start
            runs = length >= np.maximum(least_length, least_exponent * p)
            found = np.concatenate([found, np.stack([origin[start], length, p], 1)[runs]])
        found = np.unique(found, axis=0)
        found = found[np.lexsort((found[:, 2], found[:, 0]))]
    cuts = np.searchsorted(found[:, 0], ends)
    return [found[a:b] - [begin, 0, 0] for a, b, begin in zip([0, *cuts[:-1]], cuts, [0, *ends[:-1]])]


def repeated_part(n: int, runs: np.ndarray) -> np.ndarray:
    """Whether each of ``n`` words lies in a run behind the run's first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def periodic_runs(
    docs: DataFrame, least_length: int = 6, least_exponent: int = 4, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed"
) -> DataFrame:
    """``docs`` with each text's periodic runs and the text with every run cut back to its first period.

    A run is a stretch of words with smallest period p, at least ``least_length``
    and ``least_exponent`` times p words long, that can't be extended with that
    period.  Words are what ASCII white space separates, compared exactly.  Runs
    come as (start, length, period), counted in words from 0, by start, then
    period; in the collapsed text, one blank joins the words.  Null, empty and
    blank texts have no runs and collapse to an empty text.  Each row is searched
    by itself, whether others repeat it or not; other columns stay as they are, but
    for those that have the new columns' names.  A task holds the words of one text
    at a time, or of several short ones.
    """
    if least_exponent < 2:
        raise ValueError("a run repeats its period at least twice")

    def search(texts: list[str | None]):
        split, known, numbers = [(t or "").encode().split() for t in texts], {}, count()
        fresh = known.setdefault
        coded = [np.fromiter(map(fresh, words, numbers), np.int64, len(words)) for words in split]
        for words, runs in zip(split, find_runs(coded, least_length, least_exponent)):
            if len(runs):
                gone = repeated_part(len(words), runs).tolist()
                words = [w for w, g in zip(words, gone) if not g]
            yield [dict(zip(RUN.names, r)) for r in runs.tolist()], b" ".join(words).decode()

    others = [f for f in docs.schema.fields if f.name not in (runs_col, collapsed_col)]
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in RUN.names]))

    def run(batches):
        for batch in batches:
            sizes = pc.binary_length(batch.column(text_col)).fill_null(0).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // TOGETHER)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(a, b - a)
                runs, collapsed = zip(*search(part.column(text_col).to_pylist())) if b > a else ((), ())
                columns = [*(part.column(f.name) for f in others), pa.array(runs, kind), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in others), runs_col, collapsed_col])

    schema = StructType([*others, StructField(runs_col, ArrayType(RUN)), StructField(collapsed_col, StringType())])
    return docs.mapInArrow(run, schema)


def describe_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each document's strongest run, with digests of all its runs and of its collapsed text.

    ``found`` comes from ``periodic_runs``.  The strongest run repeats its period most
    often; of equal ones the first counts, then the one with the shorter period.
    """
    stronger = "r.length * best.period > best.length * r.period"  # without division, so exactly
    best = found.select(
        F.col(id_col).alias("doc_id"), "runs", "collapsed", F.expr(f"aggregate(runs, get(runs, 0), (best, r) -> IF({stronger}, r, best))").alias("best")
    )
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
