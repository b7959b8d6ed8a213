"""Find phrases whose words keep company far more often than chance would have it.

Frequent phrases are found by Toivonen's method.  A sample of the documents
proposes phrases.  One pass over all documents then counts the proposals exactly,
and with them their negative border: phrases that weren't proposed although the
same phrase without its first word and without its last word both were.  If no
phrase of the border is frequent, no frequent phrase was missed.  Otherwise an
expansion pass counts those found and the border that they open up.  It takes
phrases that it meets for the first time to be frequent and counts longer ones
along with them, so it leaves no further border behind.

Most border phrases are rare, and there are very many.  They are counted by a short
key, a hash, and only keys that reach the threshold have their phrases counted
by their words in the expansion pass.  Phrases that share a key, like the false
alarms of the Bloom filter that tells tasks what was proposed, only let a few more
phrases be counted.
"""

from __future__ import annotations

import zlib
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from prepaylens.llm.common import stored, utf8

#: Part of the documents that proposes phrases, as one in so many.
SAMPLE = 8

#: A phrase is proposed if the sample holds this part of the occurrences to be expected at the threshold.
LOWERED = 0.4

#: Filter bits per proposed phrase, and the most bits a filter may have, as a power of two (64 MB).
BITS_PER_PHRASE, MOST_BITS = 16, 29

#: Parts of a filter that are filled apart, a power of two.
SLICES = 64

#: Words whose phrases a task counts together.
TOGETHER = 1_500_000

#: Lower case for A-Z, blanks for tabs; punctuation and line ends become a byte that UTF-8 doesn't use.
BREAK = b"\xff"
SIGNS = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else BREAK[0] if b in b".,;:!?\n\v\f\r" else b for b in range(256))

#: Bits of a phrase's key.
KEY_BITS = 42

#: Mean number of words whose border phrases one task sums up at a time.
LOT = 4_000_000

#: ``phrase`` is null for phrases that are counted by their key only.
COUNTS = "key long, lang string, phrase string, n long"

#: On their way, the phrases of one lot are packed: their keys, less the lot's number, or a language's
#: phrases by their words, and their counts.  A row for each would take several times the room.
SENT = "lot int, lang string, phrases binary, keys binary, counts binary"

#: Parts in which a language's phrases are ranked before the best of each part meet.
PARTS = 64


class Numbers(dict):
    """Numbers words from 0 as they are first looked up; it starts with one entry, for breaks."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number


def _longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of all their words but the last, and of the last."""
    h = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words
    h *= np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


def _hashed(texts: list) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, texts), np.uint64, len(texts))


class PhraseFilter:
    """A Bloom filter of phrase hashes, with two bits for each in one of ``SLICES`` equal parts."""

    def __init__(self, bits: int = 16):
        self.width = bits - SLICES.bit_length() + 1
        self.data = np.zeros((SLICES, 1 << (self.width - 3)), np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found, (part, places) = np.ones(len(keys), bool), _places(keys, self.width)
        for at, bit in places:
            found &= self.data[part, at] & bit > 0
        return found


def _places(keys: np.ndarray, width: int):
    """The slice of each key, and (byte, bit) of both its bits there."""
    spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    spread ^= spread >> np.uint64(32)
    spread *= np.uint64(0xD6E8FEB86659FD93)
    within = [(spread >> np.uint64(shift)) & np.uint64((1 << width) - 1) for shift in (0, 28)]
    places = [((at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)) for at in within]
    return (spread >> np.uint64(65 - SLICES.bit_length())).astype(np.int64), places


def phrase_filter(phrases: DataFrame) -> PhraseFilter:
    """A filter of the column ``key``.  Its size follows the number of rows, up to ``MOST_BITS``.

    Keys are dealt to tasks by slice, so that no two tasks fill the same part.
    """
    out = PhraseFilter(min(MOST_BITS, max(16, (BITS_PER_PHRASE * phrases.count()).bit_length())))
    width = out.width

    def place(batches):
        for batch in batches:
            part, _ = _places(batch.column("key").to_numpy(), width)
            yield pa.RecordBatch.from_arrays([pa.array(part), batch.column("key")], names=["slice", "key"])

    def fill(batches):
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            slices, places = _places(batch.column("key").to_numpy(), width)
            for s in np.unique(slices).tolist():
                part, here = parts.setdefault(s, np.zeros(1 << (width - 3), np.uint8)), slices == s
                for at, bit in places:
                    np.bitwise_or.at(part, at[here], bit[here])
        yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int64()), pa.array([p.tobytes() for p in parts.values()], pa.binary())], names=["slice", "data"])

    rows = phrases.select("key").mapInArrow(place, "slice long, key long")
    filled = rows.repartition("slice").mapInArrow(fill, "slice long, data binary").toArrow()
    for s, data in zip(*(filled.column(c).to_pylist() for c in ("slice", "data"))):
        out.data[s] = np.frombuffer(data, np.uint8)
    return out


def _count(lang: str, ids: np.ndarray, words: list[bytes], longest: int, held: PhraseFilter, before: PhraseFilter | None, what: str):
    """(keys, phrases or None, counts) of a language's phrases, by length.

    ``ids`` numbers the words of all pieces, with -1 between pieces.  A phrase is
    looked at if both its parts without an end word are in ``held``.  It was seen in
    an earlier pass if both are in ``before``.  ``what`` is to be counted:

    * ``sample``: by key, phrases that weren't seen;
    * ``all``: phrases in ``held``, and by key those of their border;
    * ``missed``: phrases that were added to ``held``, and those that weren't seen.
      The latter are taken to be frequent.
    """
    texts, hashes = pa.array(words, pa.string()), _hashed(words)
    at = np.flatnonzero(ids >= 0)
    names, phrases = ids[at], texts
    here = _longer(np.full(len(words), xxh3_64_intdigest(lang), np.uint64), hashes)
    n, seen = np.bincount(names, minlength=len(words)), np.full(len(words), before is not None)
    if what == "all":
        yield np.zeros(1, np.int64), pa.array([""]), np.array([len(at)])
    for k in range(1, longest + 1):
        keys = (here >> np.uint64(64 - KEY_BITS)).astype(np.int64)
        frequent = held.holds(keys)
        old = seen & before.holds(keys) if before else seen
        by_key = {"sample": ~seen, "all": ~frequent, "missed": np.zeros(len(keys), bool)}[what]
        by_words = {"sample": np.zeros(len(keys), bool), "all": frequent, "missed": ~seen | (frequent & ~old)}[what]
        yield keys[by_key], None, n[by_key]
        if by_words.any():
            yield keys[by_words], phrases.filter(pa.array(by_words)), n[by_words]
        if k == longest:
            return
        if what == "missed":
            frequent |= ~seen
        flags = np.zeros((2, len(ids) + 1), bool)
        flags[0, at], flags[1, at] = frequent[names], old[names]
        go = flags[0, at] & flags[0, at + 1]
        at, names = at[go], names[go]
        pairs, first, inverse, n = np.unique(names << 32 | ids[at + k], return_index=True, return_inverse=True, return_counts=True)
        last = pairs & 0xFFFFFFFF
        here = _longer(here[pairs >> 32], hashes[last])
        if what != "sample":
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(pairs >> 32)), texts.take(pa.array(last)), " ")
        names, seen = inverse.astype(np.int64), flags[1, at[first]] & flags[1, at[first] + 1]


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, compressed byte by byte, as the high bytes of sorted or small numbers hardly vary."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view("<u4")[:, 0]


def _by_lot(keys: np.ndarray, n: np.ndarray, within: int, lang: str | None = None, phrases: pa.Array | None = None) -> pa.RecordBatch:
    """Counted phrases as ``SENT`` rows, one per lot: by their words if ``phrases`` are given, else by key."""
    order = np.argsort(keys if phrases is None else keys >> within, kind="stable")
    lots, keys, n = keys[order] >> within, keys[order] & ((1 << within) - 1), n[order]
    starts = np.flatnonzero(np.diff(lots, prepend=-1))
    parts = [slice(a, b) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(lots)])]
    texts = packed = pa.nulls(len(parts), pa.binary())
    if phrases is None:
        packed = pa.array([_packed(keys[part]) for part in parts], pa.binary())
    else:
        lists = pa.ListArray.from_arrays(pa.array([*starts.tolist(), len(lots)], pa.int32()), phrases.take(pa.array(order)))
        texts = pa.array([zlib.compress(text.encode(), 1) for text in pc.binary_join(lists, "\n").to_pylist()], pa.binary())
    counts = pa.array([_packed(n[part]) for part in parts], pa.binary())
    columns = [pa.array(lots[starts], pa.int32()), pa.array([lang] * len(parts), pa.string()), texts, packed, counts]
    return pa.RecordBatch.from_arrays(columns, names=["lot", "lang", "phrases", "keys", "counts"])


def _keys(langs: pa.Array, phrases: pa.Array) -> np.ndarray:
    """The keys that ``_count`` gives to phrases."""
    words = pc.split_pattern(phrases, " ")
    length, hashes = pc.list_value_length(words).to_numpy(), _hashed(words.flatten().to_pylist())
    first, here = np.cumsum(length) - length, _hashed(langs.to_pylist())
    for k in range(length.max(initial=0)):
        longer = length > k
        here[longer] = _longer(here[longer], hashes[first[longer] + k])
    return (here >> np.uint64(64 - KEY_BITS)).astype(np.int64)


def count_phrases(docs: DataFrame, longest: int, what: str, least: int, held: PhraseFilter, before: PhraseFilter | None = None) -> DataFrame:
    """(key, lang, phrase, n) of phrases that occur ``least`` times, over (lang, text as bytes) rows.

    See ``_count`` for what is counted.  An empty phrase has the number of words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lots = (size // 6 // LOT).bit_length()
    # Bits of a key within its lot.  Fewer lots do for phrases by their words, which compress better together.
    within, within_named = (KEY_BITS - min(24, max(least_bits, lots)) for least_bits in (10, 7))
    sent = docs.sparkSession.sparkContext.broadcast((held, before))

    def run(batches):
        held, before = sent.value
        waiting: dict[str, list[np.ndarray]] = {}
        known, size = Numbers({BREAK: -1}), 0

        def flush():
            words, by_key = list(known)[1:], []
            for lang, parts in waiting.items():
                ids, used = np.concatenate(parts), np.zeros(len(words) + 1, bool)
                used[ids] = True  # -1 is the last place
                renumbered = np.append(np.cumsum(used[:-1]) - 1, -1)
                own = list(compress(words, used.tolist()))
                named = []
                for keys, phrases, n in _count(lang, renumbered[ids], own, longest, held, before, what):
                    if phrases is None:
                        by_key.append((keys, n))
                    else:
                        named.append((keys, n, phrases))
                if named:
                    keys, n, phrases = zip(*named)
                    yield _by_lot(np.concatenate(keys), np.concatenate(n), within_named, lang, pa.concat_arrays(phrases))
            if by_key:
                yield _by_lot(*map(np.concatenate, zip(*by_key)), within)

        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for i, lang in enumerate(langs):
                words = (batch.column("text")[i].as_py().translate(SIGNS) + BREAK).replace(BREAK, b" \xff ").split()
                waiting.setdefault(lang, []).append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size > TOGETHER:
                    yield from flush()
                    waiting, known, size = {}, Numbers({BREAK: -1}), 0
        yield from flush()

    def merge(batches):
        """Sums each lot's phrases."""
        lot, by_key, named = -1, [], []

        def summed():
            if by_key:
                keys, counts = map(np.concatenate, zip(*by_key))
                every, inverse = np.unique(keys, return_inverse=True)
                n = np.bincount(inverse, counts).astype(np.int64)
                often = n >= least
                nothing = pa.nulls(int(often.sum()), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array((lot << within) + every[often].astype(np.int64)), nothing, nothing, pa.array(n[often])], names=names)
            if named:
                table = pa.concat_tables(named).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
                table = table.filter((pc.field("n_sum") >= least) | (pc.field("phrase") == ""))
                lang, phrase, n = (table.column(c).combine_chunks() for c in ("lang", "phrase", "n_sum"))
                yield pa.RecordBatch.from_arrays([pa.array(_keys(lang, phrase)), lang, phrase, n], names=names)

        for batch in batches:
            for here, lang, phrases, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if here != lot:
                    yield from summed()
                    lot, by_key, named = here, [], []
                n = _unpacked(counts)
                if phrases is None:
                    by_key.append((_unpacked(keys), n))
                else:
                    texts = pa.array(zlib.decompress(phrases).decode().split("\n"), pa.string())
                    named.append(pa.table([pa.array([lang] * len(n), pa.string()), texts, pa.array(n.astype(np.int64))], names=names[1:]))
        yield from summed()

    names = ["key", "lang", "phrase", "n"]
    return docs.mapInArrow(run, SENT).repartition("lot").sortWithinPartitions("lot").mapInArrow(merge, COUNTS)


def _proposals(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Keys of the phrases that occur ``least`` times in a sample, found one length after the other."""
    held, before, found = PhraseFilter(), None, None
    for _ in range(longest):
        more = stored(count_phrases(docs, longest, "sample", least, held, before).select("key"), "sampled-phrases")
        if more.isEmpty():
            break
        found = more if found is None else found.unionByName(more)
        held, before = phrase_filter(found), held
    return more if found is None else found


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, n_words, phrase, n) of every phrase of up to ``longest`` words that occurs ``least`` times in its language.

    Phrases lie within pieces of text between punctuation marks ``.,;:!?`` and line
    ends; words are separated by blanks and tabs, with A-Z in lower case.
    Overlapping occurrences count.  The row with ``n_words`` 0 has the number of all
    words of the language.  A null language is ``und``, a null text empty.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), utf8(text_col).alias("text"))
    drawn = stored(texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(SAMPLE)) == 0).drop("id"), "phrase-sample")
    texts = texts.drop("id")
    proposals = _proposals(drawn, longest, max(2, int(least / SAMPLE * LOWERED)))

    held = phrase_filter(proposals)
    counts = stored(count_phrases(texts, longest, "all", least, held), "phrase-counts")
    found = counts.where("phrase IS NOT NULL")
    if not counts.where("phrase IS NULL").isEmpty():
        more = phrase_filter(counts.select("key").unionByName(proposals))
        found = found.unionByName(stored(count_phrases(texts, longest, "missed", least, more, held), "missed-phrases"))
    return found.select("lang", F.expr("IF(phrase = '', 0, size(split(phrase, ' ')))").alias("n_words"), "phrase", "n")


def collocations(frequent: DataFrame, best: int = 2000, absorbed_percent: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's ``best`` phrases by score.

    ``frequent`` comes from ``frequent_phrases``.  A phrase that occurs ``a`` times
    is cut in two parts that occur ``l`` and ``r`` times; with n words in the
    language, 1000 a n / (l r), rounded down, is a thousand times the ratio to the
    occurrences to be expected of unrelated parts.  The cut with the lowest score counts, the
    first of equal ones.  A phrase is left out if a longer one that holds it occurs
    at least ``absorbed_percent`` percent as often.  Equal scores are ranked by
    ``a``, then by the phrase's bytes.  A language without frequent phrases has no rows.
    """
    totals = frequent.where("n_words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    parts = frequent.where("n_words > 0").select("lang", "phrase", "n")
    phrases = frequent.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))

    cuts = phrases.select("*", F.explode(F.expr("sequence(1, n_words - 1)")).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring_index(phrase, ' ', cut - n_words)"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang")
    score = F.expr("(CAST(1000 * a AS DECIMAL(19)) * CAST(n AS DECIMAL(19))) DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("low")
    scored = cuts.groupBy("lang", "phrase", "n_words", "a").agg(lowest)

    inner = F.expr("flatten(transform(sequence(2, n_words - 1), k -> transform(sequence(1, n_words - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))")
    longer = phrases.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"within IS NULL OR 100 * within < {int(absorbed_percent)} * a")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    kept = kept.select("lang", "phrase", "a", "low.l", "low.r", "low.n", "low.score", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("part"))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return kept.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
