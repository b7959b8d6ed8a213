"""Token ids behind every letter, and benchmark items against a search of all windows (texts made up for the tests)."""

import sys
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from prepaylens.llm import tokens
from prepaylens.llm.decontaminate import drop_contaminated, find_benchmark_items, shingles, similarity, word_hashes
from prepaylens.llm.tokens import Encoder, tokenizer_json


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_signs_behind_every_letter_get_the_tokenizers_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 100_000)  # so that the worker forgets on the way
    content = tokenizer_json(None, name)
    plain, encoder = Tokenizer.from_str(content), Encoder(content)
    letters = [c for c in map(chr, range(0x20, sys.maxunicode)) if unicodedata.category(c)[0] in "LN"]
    letters = [c for c in letters if not ("一" < c < "鿿" or "가" < c < "힣" or c > "\U00017000")] + ["一", "中", "힢", "𠀀"]
    texts = [f"ab{c}, c{c}. {c}., d" for c in letters]
    expected = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in texts])]
    assert [t for t, a, b in zip(texts, got, expected) if a != b] == []


ITEMS = [
    (1, "Name the capital"), (2, "日本の首都はどこですか。それは東京です。"), (3, "Why?"), (4, "中国的首都"), (5, "สวัสดีครับผมชื่อ"), (6, ""), (7, None),
    (8, "which of these five rivers flows through the most countries of them all today"), (None, "never looked for"),
]
DOCS = [
    "Name the capital", "... NAME, the\ncapital! ...", "name a capital", "前文。日本の首都はどこですか それは東京です。後文", "中国的首都", "中国首都", "สวัสดีครับผมชื่อ",
    "well which of these five rivers flows through the most countries of them all then today", "which of these", "", None, "why", "x " * 50_000 + "why not",
]


def test_items_match_a_search_of_all_windows(spark):
    docs = spark.createDataFrame(list(enumerate(DOCS)), "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS similarity")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = set()
    for item, text in ITEMS:
        own = word_hashes((text or "").encode())
        size = min(5, len(own))
        for doc, other in enumerate(DOCS):
            words = word_hashes((other or "").encode())
            windows = [words[max(0, a) : a + len(own)] for a in range(-len(own), len(words))] if size and item is not None else []
            if any(similarity(shingles(w, size), shingles(own, size)) >= 0.8 for w in windows if len(w) >= size):
                expected.add((doc, item))
    assert {(0, 1), (1, 1), (3, 2), (4, 4), (6, 5), (11, 3), (12, 3)} <= expected
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, items).collect()} == expected
    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(DOCS))) - {d for d, _ in expected}
