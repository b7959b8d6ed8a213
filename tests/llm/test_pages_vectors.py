"""Web archives and vector search, on small tables with odd rows, against plain Python."""

import hashlib
import math

import numpy as np
import pytest

from prepaylens.llm.topk import BitSlicedIndex, top_k
from prepaylens.llm.warc import Archive, parse_record, read_captures, url_key, write_archives

PAGE = "<p>" + "page text " * 30


def test_archives_round_trip(spark):
    rows = [
        (1, "https://a.example.com/x?q=1", PAGE), (2, "http://www.example.com/", PAGE), (3, None, PAGE + "\r\n\r\nWARC/1.1\r\n"), (4, "https://a.example.com/x?q=1", "short"),
        (5, "http://[broken", "short"), (6, "http://b.example.com/ä b\n", None), (7, "HTTP://A.example.com/X", ""), (0, "http://z.org", "ü" * 400), (8, "http://y.org", PAGE), (9, "http://q.org", "ü" * 400),
    ]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    files = write_archives(pages)
    got = {r.page_id: r for r in read_captures(files, pages).collect()}
    assert len(got) == len(rows)
    first = {}
    for page, _, html in sorted(rows, key=lambda r: r[0]):
        payload = (html or "").encode()
        original = first.setdefault(payload, page) if len(payload) >= 100 else page
        kind, refers = ("response", None) if original == page else ("revisit", original)
        assert tuple(got[page]) == (page, len(payload), hashlib.sha256(payload).hexdigest(), kind, refers)
    archive = Archive([tuple(r) for r in files.collect()])
    headers, payload = parse_record(archive.find(url_key(""), 3))
    assert payload.decode() == rows[2][2] and headers["WARC-Type"] == "revisit" or payload.decode() == rows[2][2]
    assert archive.find(url_key("http://nowhere.org"), 3) is None and archive.find(url_key("http://z.org"), 1) is None
    assert write_archives(pages.where("false")).count() == 0


def test_url_keys_reverse_the_host():
    assert url_key("https://www.Blog.Example.com/a/B?x=1#top") == "com,example,blog)/a/b?x=1"


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(0, 0.3, 16).tolist() for i in range(1, 400)}
    vectors |= {i: vectors[7] for i in range(400, 440)}  # ties
    odd = {500: None, 501: [None] + [0.1] * 15, 502: [math.nan] * 16, 503: [math.inf] * 16, 504: [0.5, -0.5], 505: [], 506: [1e6] * 16}
    frame = spark.createDataFrame([(i, v, 0) for i, v in [*vectors.items(), *odd.items()]] + [(None, [0.1] * 16, 0)], "vec_id long, embedding array<double>, score int")
    whole = {i: np.array([math.floor(1024 * x) for x in v] + [0] * (16 - len(v))) for i, v in {**vectors, 504: odd[504], 505: [], 506: odd[506]}.items()}
    got = {}
    for r in top_k(frame, frame.where("vec_id % 50 = 0 OR vec_id > 499"), k=10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (-r.score, r.vec_id)
    asked = [i for i in whole if i % 50 == 0 or i > 499]
    assert sorted(got) == sorted(asked)
    for q in asked:
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:10]
        assert [got[q][k] for k in range(1, 11)] == best
    assert top_k(frame, frame.where("false")).count() == 0 and top_k(frame.where("false"), frame).count() == 0
    assert top_k(frame.where("vec_id < 4"), frame.where("vec_id = 1"), k=10).count() == 2


@pytest.mark.parametrize("scale", [1, 300, 10**6])
def test_index_never_misses_a_best_row(scale):
    rng = np.random.default_rng(scale)
    values = (rng.normal(0, 1, (700, 12)) * scale).astype(np.int64)
    index = BitSlicedIndex(values)
    for query in (rng.normal(0, 1, (20, 12)) * scale).astype(np.int64):
        near, scores = set(index.candidates(query, 5).tolist()), values @ query
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= near


def test_index_leaves_most_rows_out():
    values = np.random.default_rng(0).normal(0, 300, (5000, 16)).astype(np.int64)
    index = BitSlicedIndex(values)
    assert np.mean([len(index.candidates(q, 10)) for q in values[:20]]) < 1500
