"""Tell the language of texts by the nearest of several centroids per language.

A text becomes a vector of byte trigrams, weighted by TF-IDF and normalised.
Each language's sample is clustered on the sphere, as one language comes in
several registers, and a text gets the language of the centroid with the largest
cosine.  A text that comes no closer to any centroid than texts of one language come
to those of another is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepaylens.llm.common import utf8

#: Hashed trigram dimensions as a power of two.
DIMENSIONS = 12

UNKNOWN = "und"

#: Texts of fewer than 2 ** (SHORT - 1) trigrams say too little to be rejected.
SHORT = 7

#: A centroid stands for at least this part of its language's sample, so that odd or mislabelled texts get none.
LEAST_SHARE = 0.02

#: ASCII letters in lower case and bytes of other characters stay; all else is a blank.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def trigram_counts(text: bytes) -> np.ndarray:
    """Counts of the hashed byte trigrams of a whole text, white space and signs as single blanks."""
    b = np.frombuffer(b" " + text.translate(LETTERS) + b" ", np.uint8)
    b = b[np.append(True, (b[1:] != 32) | (b[:-1] != 32))].astype(np.uint32)
    if len(b) < 3:
        return np.zeros(1 << DIMENSIONS, np.int64)
    grams = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(32 - DIMENSIONS)
    return np.bincount(grams, minlength=1 << DIMENSIONS)


def has_letter(text: bytes) -> bool:
    """Whether a text has a letter of any script."""
    return any(97 <= b <= 122 for b in set(text.lower())) or (not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "replace"))))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _size_class(counts: np.ndarray) -> np.ndarray:
    """Texts of like length share a class: the bit length of their number of trigrams."""
    return np.ceil(np.log2(counts.sum(-1) + 1)).astype(int)


@dataclass
class LanguageModel:
    """Centroids with their languages, term weights, and the smallest cosine accepted."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: float

    def similarities(self, counts: np.ndarray) -> np.ndarray:
        return _unit((np.log1p(counts) * self.weights).astype(np.float32)) @ self.centroids.T

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and acceptance of each text."""
        counts = np.stack([trigram_counts(t) for t in texts])
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        near = self.similarities(counts)
        best = near.argmax(1)
        score = np.clip(near[np.arange(len(near)), best].astype(float), 0, 1)
        known = np.array([has_letter(t) for t in texts], bool)
        languages = [self.languages[i] if k else UNKNOWN for i, k in zip(best.tolist(), known.tolist())]
        return languages, np.where(known, score, 0), known & ((score >= self.least) | (_size_class(counts) < SHORT))


def _cluster(rows: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means without clusters of few rows; gives the same result every time.

    It starts from the mean and from rows far from it and each other, though not the
    farthest, which are odd ones.
    """
    centres = _unit(rows.mean(0, keepdims=True))
    few = max(2, int(np.ceil(LEAST_SHARE * len(rows))))
    while len(centres) < min(k, len(rows)):
        far = np.argsort((rows @ centres.T).max(1), kind="stable")[min(2 * few, len(rows) - 1)]
        centres = np.concatenate([centres, rows[far : far + 1]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        centres = np.stack([_unit(rows[nearest == i].sum(0)) if (nearest == i).any() else centres[i] for i in range(len(centres))])
    members = np.bincount((rows @ centres.T).argmax(1), minlength=len(centres))
    return centres[members >= min(few, members.max())]


def _least_cosine(near: np.ndarray, own: np.ndarray, long: np.ndarray, strictness: float, floor: float) -> float:
    """The bound below which a text is in none of the languages.

    ``near`` has the cosines of sample texts to all centroids, ``own`` tells which of
    these are of the text's language, and ``long`` which texts can be rejected.
    """
    long = long if long.any() else ~long
    near, own = near[long], own[long]
    lowest = floor * float(np.median(near.max(1)))
    if own.all():
        return lowest
    mine, other = np.where(own, near, -1).max(1), np.where(own, -1, near).max(1)
    right = other < mine  # others may be labelled wrongly
    return max(lowest, float(np.quantile(other[right] if right.any() else other, strictness)))


def learn(counts: np.ndarray, langs: np.ndarray, centroids: int = 4, strictness: float = 0.99, floor: float = 0.25) -> LanguageModel:
    """The model of sample texts, given by their trigram counts and languages."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    rows = _unit((np.log1p(counts) * weights).astype(np.float32))
    names, centres = [], []
    for lang in sorted(set(langs)):
        own = _cluster(rows[langs == lang], centroids)
        names += [lang] * len(own)
        centres.append(own)
    if not names:
        return LanguageModel([], np.zeros((0, 1 << DIMENSIONS)), weights, 0.0)
    centres = np.concatenate(centres)
    least = _least_cosine(rows @ centres.T, langs[:, None] == np.array(names, object), _size_class(counts) >= SHORT, strictness, floor)
    return LanguageModel(names, centres, weights, least)


def fit_languages(
    docs: DataFrame, sample_rows: int = 2000, centroids: int = 4, strictness: float = 0.99, floor: float = 0.25,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> LanguageModel:
    """Learn from about ``sample_rows`` labelled texts, an even share of them from each language.

    Rows without language or text don't count.  Texts are accepted down to
    the cosine that the part ``strictness`` of the sample texts stays below with all
    centroids of other languages, but never below ``floor`` times the median cosine to
    the nearest centroid: with one language, or a few very unlike ones, others tell
    too little.  Very short texts are always accepted.
    """
    usable = docs.where(F.col(lang_col).isNotNull() & (F.octet_length(text_col) > 0))
    per_lang = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}  # a row per language
    if not per_lang:
        return LanguageModel([], np.zeros((0, 1 << DIMENSIONS)), np.zeros(1 << DIMENSIONS), 0.0)
    share = sample_rows / len(per_lang)
    part = F.create_map(*[F.lit(x) for lang, n in sorted(per_lang.items()) for x in (lang, min(1.0, share / n))])
    drawn = F.pmod(F.xxhash64(F.col(id_col), F.octet_length(text_col)), F.lit(1 << 30)) < part[F.col(lang_col)] * (1 << 30)

    def count(batches):
        for batch in batches:
            cells = [trigram_counts(t) for t in batch.column("text").to_pylist()]
            full = [np.flatnonzero(c) for c in cells]
            columns = [[f.astype("<u2").tobytes() for f in full], [c[f].astype("<u4").tobytes() for c, f in zip(cells, full)]]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), *(pa.array(c, pa.binary()) for c in columns)], names=["lang", "cells", "n"])

    sample = usable.where(drawn).select(F.col(lang_col).alias("lang"), utf8(text_col).alias("text")).mapInArrow(count, "lang string, cells binary, n binary").toArrow()
    counts = np.zeros((sample.num_rows, 1 << DIMENSIONS), np.float32)
    for i, (cells, n) in enumerate(zip(sample.column("cells").to_pylist(), sample.column("n").to_pylist())):
        counts[i, np.frombuffer(cells, "<u2")] = np.frombuffer(n, "<u4")
    return learn(counts, np.array(sample.column("lang").to_pylist(), object), centroids, strictness, floor)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, accepted) of every row, from its whole text.

    A null text or one without a letter is ``und`` with score 0 and not accepted.
    Without any labelled text to learn from, every text is.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                langs, score, accepted = sent.value.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(langs), pa.array(score), pa.array(accepted)], names=["doc_id", "lang_pred", "score", "accepted"])

    texts = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, accepted boolean")


def keep_recognised(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is accepted as one of the model's languages; columns stay as they are."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [(t or "").encode() for t in part.column(text_col).to_pylist()]
                yield part.filter(pa.array(sent.value.predict(texts)[2]))

    return docs.mapInArrow(run, docs.schema)


def in_training_part(id_col: str | Column = "doc_id") -> Column:
    """Three quarters of the ids by CRC-32, for learning; the others are held out."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 != 2, F.lit(True))
