"""Periodic runs, source mixes and collocations against plain Python, on small made-up tables."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from prepaylens.llm import phrases
from prepaylens.llm.mixing import mix_sources, repeat_documents, source_targets, word_count
from prepaylens.llm.phrases import collocations, frequent_phrases
from prepaylens.llm.repeats import describe_runs, find_runs, lyndon_lengths, periodic_runs

# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size string, runs long, n long, copies int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, "clash", 1, 2, 3) for i, t, lang, source in rows], SCHEMA)


def plain_runs(s, least_length, least_exponent):
    s, found = list(s), []
    for p in range(1, len(s) // least_exponent + 1):
        i = 0
        while i + p < len(s):
            j = i
            while j + p < len(s) and s[j] == s[j + p]:
                j += 1
            stretch = s[i : j + p]
            shorter = any(all(a == b for a, b in zip(stretch, stretch[q:])) for q in range(1, p))
            if j > i and len(stretch) >= max(least_length, least_exponent * p) and not shorter:
                found.append((i, len(stretch), p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_longest_lyndon_words_match_their_definition():
    draw = np.random.default_rng(3)
    for _ in range(400):
        s = draw.integers(0, draw.integers(1, 4) + 1, draw.integers(1, 25))
        w = s.tolist()
        expected = [next((j for j in range(i + 1, len(w)) if w[j:] < w[i:]), len(w)) - i for i in range(len(w))]
        assert lyndon_lengths(s).tolist() == expected


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (5, 3)])
def test_runs_match_a_search_of_all_periods(least):
    draw = np.random.default_rng(least[0])
    for _ in range(200):
        texts = []
        for _ in range(draw.integers(1, 5)):
            w = draw.integers(0, draw.integers(1, 4) + 1, draw.integers(0, 40))
            texts.append(np.concatenate([w[:5], np.tile(w[: draw.integers(1, 6)], draw.integers(2, 9)), w[-4:]]))
        assert [[tuple(r) for r in runs.tolist()] for runs in find_runs(texts, *least)] == [plain_runs(t, *least) for t in texts]


def test_runs_are_cut_back_to_one_period(spark):
    long = "start " + "one two three " * 30_000 + "end"
    rows = [
        (1, "a b\tc a b\nc a b c a b c a d", "en", "s"), (2, None, None, None), (3, " \n", "en", "s"), (4, "x x x x x", "en", "s"),
        (5, "x x x x x x y y y y y y y", "en", "s"), (6, long, "en", "s"), (7, long, "en", "s"), (None, "é é é é é é É", "en", "s"),
    ]
    docs = table(spark, rows)
    found = periodic_runs(docs)
    assert set(found.columns) == {*docs.columns, "collapsed"}
    got = {r.doc_id: (r.collapsed, [tuple(x) for x in r.runs]) for r in found.collect()}
    assert got[1] == ("a b c d", [(0, 13, 3)])
    assert got[2] == got[3] == ("", []) and got[4] == ("x x x x x", [])
    assert got[5] == ("x y", [(0, 6, 1), (6, 7, 1)])
    assert got[6] == got[7] == ("start one two three end", [(1, 90_000, 3)])
    assert got[None] == ("é É", [(0, 6, 1)])
    best = {r.doc_id: tuple(r)[1:6] for r in describe_runs(found).collect()}
    assert best[5] == (2, 6, 7, 1, 7000) and best[1] == (1, 0, 13, 3, 4333) and best[2] == (0, None, None, None, None)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_excess_of_small_sources_goes_to_the_others(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sources, (5, 2, 1), 1.5, 2.0).collect()}
    # 1,665 in all: a and b reach 20 and 200, so c, which weighs least, gets all the rest.
    assert got == pytest.approx({"a": 20, "b": 200, "c": 1445, None: 0})


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr("prepaylens.llm.mixing.GROUP_ROWS", 300)  # so that sources span several groups
    draw = np.random.default_rng(0)
    sizes = draw.integers(0, 200, 3000).tolist()
    rows = [(i, " \n".join(["w"] * n), None, [None, "b", "a", "a"][i % 4]) for i, n in enumerate(sizes)]
    docs = table(spark, [*rows, (None, None, None, "a"), (None, None, None, "a"), (9999, "", None, "empty")]).withColumn("size", word_count("text"))
    mix = mix_sources(docs)
    got = mix.collect()
    assert len(got) == docs.count()
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 200 * 5
        rate = own[0].target / own[0].source_size if own[0].source_size else 0
        assert {r.copies for r in own} <= {int(rate), int(rate) + (rate % 1 > 0)} and rate <= 2
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(sizes))
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    assert sorted(map(str, got)) != sorted(map(str, mix_sources(docs, seed=1).collect()))
    named = docs.where("doc_id IS NOT NULL")
    taken = repeat_documents(named, mix)
    assert taken.columns == docs.columns
    assert Counter(r.doc_id for r in taken.collect()) == {r.doc_id: r.copies for r in got if r.copies and r.doc_id is not None}
    assert mix_sources(docs.limit(0)).count() == 0


def plain_collocations(rows, least, best, absorbed):
    counts, out = {}, []
    for lang, text in rows:
        c = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            c.update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    for lang, c in counts.items():
        total = sum(a for p, a in c.items() if len(p) == 1)
        found, inside, rows = {p: a for p, a in c.items() if len(p) > 1 and a >= least}, Counter(), []
        for p, a in found.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        for p, a in found.items():
            score, k = min((1000 * a * total // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < absorbed * a:
                rows.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        ranked = enumerate(sorted(rows)[:best], 1)
        out += [(lang, i, phrase.decode(), -a, left, right, total, -score) for i, (score, a, phrase, left, right) in ranked]
    return sorted(out)


@pytest.fixture(scope="module")
def spoken():
    draw = np.random.default_rng(5)
    words = np.array(["To", "be", "or", "not", "é", "New\tYork", "city,", "city", "a.b", "¡x!", "\n", "zz"])
    texts = [" ".join(draw.choice(words, draw.integers(0, 60), p=None)) for _ in range(300)]
    texts += ["not only but also " * 3] * 20 + ["only here one phrase stands very often " * 60, None, "", " \t\n", "stop stop stop stop stop stop"]
    return [(i, t, [None, "en", "fr"][i % 3], None) for i, t in enumerate(texts)]


@pytest.mark.parametrize("least, together, absorbed", [(5, 3_000_000, 100), (20, 500, 100), (50, 3_000_000, 80)])
def test_collocations_match_a_count_of_all_phrases(spark, spoken, monkeypatch, least, together, absorbed):
    monkeypatch.setattr(phrases, "TOGETHER", together)
    docs = table(spark, [*spoken, (None, "to be or not to be", "fr", None)])
    expected = plain_collocations([(r.lang, r.text) for r in docs.collect()], least, 40, absorbed)
    found = frequent_phrases(docs, least)
    assert sorted(map(tuple, collocations(found, 40, absorbed).collect())) == expected


def test_filter_that_always_says_yes_changes_nothing(spark, spoken, monkeypatch):
    monkeypatch.setattr(phrases.PhraseFilter, "holds", lambda self, hashes: np.ones(len(hashes), bool))
    docs = table(spark, spoken)
    expected = plain_collocations([(r.lang, r.text) for r in docs.collect()], 10, 100, 100)
    assert sorted(map(tuple, collocations(frequent_phrases(docs, 10), 100).collect())) == expected


def test_phrases_of_a_lot_share_a_row():
    keys, n = np.array([5, 1 << 32 | 7, 3, 9 << 32]), np.array([1, 2, 4, 70_000])
    by_key = phrases._by_lot(keys, n, 32).to_pylist()
    assert [(r["lot"], phrases._unpacked(r["keys"]).tolist(), phrases._unpacked(r["counts"]).tolist()) for r in by_key] == [(0, [3, 5], [4, 1]), (1, [7], [2]), (9, [0], [70_000])]
    named = phrases._by_lot(keys, n, 32, "en", pa.array(["to be", "é", "", "or"])).to_pylist()
    assert [(r["lot"], r["lang"], zlib.decompress(r["phrases"]).decode()) for r in named] == [(0, "en", "to be\n"), (1, "en", "é"), (9, "en", "or")]


def test_no_documents_have_no_collocations(spark, spoken):
    assert collocations(frequent_phrases(table(spark, spoken).limit(0))).count() == 0
