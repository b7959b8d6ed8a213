"""Operators over documents, on small tables with odd rows, against plain Python."""

import hashlib
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64

from prepaylens.llm import language, simhash
from prepaylens.llm.decontaminate import drop_contaminated, find_benchmark_items
from prepaylens.llm.graph import connected_components
from prepaylens.llm.language import fit_languages, identify_languages, keep_recognised
from prepaylens.llm.licenses import scan_licenses
from prepaylens.llm.line_dedup import drop_repeated_lines, filter_bits
from prepaylens.llm.packing import first_fit_decreasing, pack_documents
from prepaylens.llm.sharding import near_equal, shard_documents
from prepaylens.llm.simhash import drop_near_duplicates, near_duplicates
from prepaylens.llm.token_files import EliasFano, read_token_files, write_token_files
from prepaylens.llm.tokens import Encoder, tokenizer_json

# Texts made up for the tests; the schema has columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, line string, node long"
LONG = " ".join(f"word{i % 97} and{i % 89}" for i in range(6000))
SHARED = "This line stands in many of the documents."
TEXTS = [
    None, "", " ", "\n\n", "one", "A b", SHARED, f"{SHARED}\nfirst own line here, long enough", f"  {SHARED.upper()}\t\n{SHARED}\nsecond",
    LONG, LONG + " end", LONG, "naïve café – ÀÉ  double  blanks\r\nit 's 12,5 %. Σας", "x" * 9000, "the same short text", "the same short text",
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 4 else "en", "clash", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, SHARED, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def named(docs):
    return docs.where("doc_id IS NOT NULL")


def test_repeated_lines_stay_in_the_last_document_only(named):
    holders = defaultdict(set)
    lines = {i: [(x, lower(x.strip(" \t\n\v\f\r"))) for x in (t or "").split("\n")] for i, t in enumerate(TEXTS)}
    for i, pairs in lines.items():
        for _, key in pairs:
            holders[key].add(i)
    got = {r.doc_id: r for r in drop_repeated_lines(named, counts=("before", "gone")).collect()}
    for i, pairs in lines.items():
        kept = [x for x, k in pairs if len(k) < 20 or len(holders[k]) < 3 or i == max(holders[k])]
        assert (got[i].before, got[i].gone, got[i].text or "") == (len(pairs), len(pairs) - len(kept), "\n".join(kept))
    assert got[0].text is None and got[8].gone == 0 and got[6].text == ""


def test_lines_are_dropped_beside_columns_of_any_name(spark):
    shared = "a line that three documents share"
    rows = [(i, f"{shared}\nown line {i}", "kept", i) for i in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _dropped_lines string, _dropping_id long")
    got = sorted(map(tuple, drop_repeated_lines(df).collect()))
    assert got == [(0, "own line 0", "kept", 0), (1, "own line 1", "kept", 1), rows[2]]


def test_line_filters_grow_with_the_texts(spark):
    def bits(size):
        return filter_bits(spark.createDataFrame([(bytearray(size),)], "text binary"), 20)

    assert [bits(n) for n in (0, 20_000_000, 40_000_000)] == [23, 23, 24]


def test_rows_without_id_keep_their_lines_but_count(docs):
    rows = drop_repeated_lines(docs, min_docs=4).collect()
    assert {r.text for r in rows if r.doc_id is None} == {SHARED}
    assert next(r.text for r in rows if r.doc_id == 6) == ""


def test_bit_majority_fingerprint_matches_definition():
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint((text or "").encode()) == expected


def components(nodes, linked):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    found[a] = found[b] = min(found[a], found[b])
    return found


def test_near_duplicate_groups_match_all_pairs(docs):
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in enumerate(TEXTS)}
    expected = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == expected
    assert {r.doc_id: r.fingerprint for r in rows if r.doc_id is not None} == {i: f"{p:016x}" for i, p in prints.items()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(expected.values()))


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_close_fingerprints_are_all_found(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "LIST_ROWS", 40)  # so that long lists are split
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 1 << 62, 12).tolist()
    prints = {c ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 5), False)) for c in centres for _ in range(30)}
    prints = sorted(prints)
    pairs = simhash.close_pairs(spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fp long, node long"), radius)
    found = {r.node: r.component for r in connected_components(pairs).collect()}
    array, expected = np.array(prints, np.uint64), list(range(len(prints)))
    for _ in range(30):
        for i in range(len(prints)):
            near = np.flatnonzero(np.bitwise_count(array ^ array[i]) <= radius)
            low = min(expected[j] for j in near)
            for j in near:
                expected[j] = low
    assert [found.get(i, i) for i in range(len(prints))] == expected


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([*((i, i + 1) for i in range(1, 60)), (70, 71), (80, 80), (None, 3)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**dict.fromkeys(range(2, 61), 1), 71: 70}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_equals_whole_texts(name):
    content = tokenizer_json(None, name)
    plain, cached = Tokenizer.from_str(content), Encoder(content, 2)
    texts = [t or "" for t in TEXTS] + ["a \n b\n\nc", "don't it 's _x_. y", "\x1c a\x85 b c", "a b c", "tab\tand  two. .5 ,"]
    for _ in range(2):
        got = cached.encode([t.encode() for t in texts])
        assert got == [np.array([*plain.encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes() for t in texts]


def test_packed_pieces_cover_documents_and_fill_sequences(named):
    plain = Tokenizer.from_str(tokenizer_json(None, "word_bpe_49k.json"))
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in enumerate(TEXTS)}
    pieces = pack_documents(named, sequence_length=512, group_documents=6).collect()
    sequences = defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) and p.doc_tokens == len(ids[p.doc_id])
        sequences[p.sequence_id].append((p.offset, p.length))
        ids[p.doc_id] = ids[p.doc_id].copy()
    assert {i: sum(p.length for p in pieces if p.doc_id == i) for i in ids} == {i: len(x) for i, x in ids.items()}
    for spans in sequences.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 512


def test_first_fit_takes_the_first_bin_with_room():
    bins, offsets = first_fit_decreasing(np.array([4, 8, 1, 4, 2, 1]), 10)
    assert bins.tolist() == [1, 0, 1, 1, 0, 1] and offsets.tolist() == [0, 0, 8, 4, 8, 9]


def test_token_files_round_trip(docs, named):
    plain = Tokenizer.from_str(tokenizer_json(None, "byte_bpe_50k.json"))
    got = {r.doc_id: r for r in read_token_files(write_token_files(named)).collect()}
    start = 0
    for i, t in enumerate(TEXTS):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id for r in read_token_files(write_token_files(docs)).collect()} == {None, *range(len(TEXTS))}


@pytest.mark.parametrize("values", [[], [0], [7], [0, 0, 0], [1, 2, 2, 900_000], [1 << 40, 1 << 40, 1 << 41], list(range(0, 90_000, 17))])
def test_elias_fano_selects_every_value(values):
    packed = EliasFano(EliasFano.pack(np.array(values, np.int64)))
    assert [packed.select(i) for i in range(len(packed))] == values


def test_shards_keep_equal_texts_together_and_number_their_rows(docs):
    rows = shard_documents(docs, shards=3).collect()
    assert len(rows) == len(TEXTS) + 1
    for s in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[9] == shard[11] and shard[14] == shard[15] and shard[0] == shard[1]
    assert all(r.size == len((TEXTS[r.doc_id] or "").encode()) + 8 for r in rows if r.doc_id is not None)


def test_near_equal_shards():
    sizes = [*range(1, 200)]
    loads = np.bincount(near_equal(sizes, 7), sizes)
    assert len(loads) == 7 and loads.max() - loads.min() <= 7
    assert np.bincount(near_equal([1000, 5, 5, 5, 5], 3), [1000, 5, 5, 5, 5]).tolist() == [1000, 10, 10]
    assert near_equal([], 3) == [] and near_equal([0, 0], 2) == near_equal([0, 0], 2)


# Made-up samples of three languages.
WORDS = {"en": "the house and with that there this from have which", "de": "das Haus und mit dass dort dieser von haben welche", "fi": "talo ja kanssa että siellä tämä joka ovat mutta kuin"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(WORDS[lang].split(), 40)), lang) for i, lang in enumerate([*WORDS] * 60)]
    return spark.createDataFrame([*rows, (900, None, "en"), (901, "12 345 !", "en"), (902, "", None), (None, "the house and that", None)], "doc_id long, text string, lang string")


def test_languages_of_held_out_texts(labelled):
    model = fit_languages(labelled.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in identify_languages(labelled, model).collect()}
    held = [r for r in labelled.where("doc_id % 4 = 2 AND doc_id < 900").collect()]
    assert all(got[r.doc_id].lang_pred == r.lang for r in held)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (900, 901, 902, None)] == ["und", "und", "und", "en"]
    kept = keep_recognised(labelled, model)
    assert kept.columns == labelled.columns and kept.where("doc_id < 900").count() == 180 and kept.where("doc_id >= 900").count() == 0


def test_far_texts_are_rejected_and_no_labels_give_no_language(labelled):
    model = fit_languages(labelled)
    strange = " ".join("zqxj" + c * 3 + "vwk" for c in "bcdfghjklmnpqrstvwxz" * 20)
    assert model.predict([strange.encode()])[2].tolist() == [False]
    unlabelled = fit_languages(labelled.where("false"))
    assert {r.lang_pred for r in identify_languages(labelled, unlabelled).collect()} == {language.UNKNOWN}


@pytest.mark.parametrize("unlearnt", [*WORDS])
def test_texts_of_a_language_left_out_of_training_are_rejected(spark, labelled, unlearnt):
    # Made-up odd texts: one word over and over, and one with the wrong language.
    others = [lang for lang in WORDS if lang != unlearnt]
    odd = spark.createDataFrame([(910, "qua " * 400, others[0]), (911, " ".join(WORDS[unlearnt].split() * 5), others[1])], labelled.schema)
    usual = labelled.where("doc_id < 900 AND text IS NOT NULL")
    model = fit_languages(usual.where(f"lang <> '{unlearnt}' AND doc_id % 4 <> 2").union(odd))
    kept = {r.lang: r["count"] for r in keep_recognised(usual.where(f"lang = '{unlearnt}' OR doc_id % 4 = 2"), model).groupBy("lang").count().collect()}
    assert kept == {lang: 15 for lang in others}
    alone = fit_languages(usual.where(f"lang = '{others[0]}'"))
    assert {r.lang for r in keep_recognised(usual, alone).select("lang").distinct().collect()} == {others[0]}


ITEM = "Which of the seven rivers flows past the old mill, and how long did the miller wait for its water to rise?"


def test_benchmark_items_are_found_and_clean_documents_left_alone(spark):
    filler = " ".join(f"filler{i}" for i in range(300))
    texts = {
        1: f"{filler} {ITEM} {filler}", 2: f"{filler}\n{ITEM.upper().replace(' ', '  ')}", 3: filler, 4: None, 5: "", 6: ITEM, 7: " ".join(ITEM.split()[:12]),
        8: ITEM.replace("Which of", "Tell which of"), 9: " ".join(ITEM.split()[1:]) + " " + filler,
    }
    docs = spark.createDataFrame([*texts.items(), (None, ITEM)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None), (None, filler), (4, ITEM + " Explain.")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_benchmark_items(docs, benchmark).collect()}
    assert {d for d, i in found if i == 1} == {1, 2, 6, 8, 9, None} and {i for _, i in found} == {1, 4}
    assert found[1, 1] == found[2, 1] == 1.0 and 0.8 <= found[9, 1] < 1
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, 7}
    assert drop_contaminated(docs, benchmark.where("false")).count() == docs.count()


def test_licenses_from_notices_and_directories(spark):
    code = "import this\nprint(1)"
    files = [
        (1, "a/LICENSE", "Released under the MIT License.\nMore conditions follow here."), (2, "a/b/c.py", code), (3, "a/b/d.py", f"# Licensed under the Apache License, Version 2.0.\n{code}"),
        (4, "x/y.py", code), (5, "a/b/e/COPYING", "This work is licensed under the GNU General Public License, version 3."), (6, "a/b/e/f/g.py", None), (7, None, code), (7, None, code),
        (8, "ab/h.py", "The licence of this text is a long story about something else"),
    ]
    got = sorted((r.doc_id, r.license, r.found_in) for r in scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect() if r.license)
    assert got == [(1, "MIT", "licence file"), (2, "MIT", "directory"), (3, "Apache-2.0", "notice"), (5, "GPL-3.0", "licence file"), (6, "GPL-3.0", "directory")]
    assert scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).count() == len(files)


GPL_HEADER = """{0} This program is free software: you can redistribute it and/or modify
{0} it under the terms of the GNU General Public License as published by
{0} the Free Software Foundation, either version {1} of the License, or
{0} (at your option) any later version.
{0}
{0} This program is distributed in the hope that it will be useful,
{0} but WITHOUT ANY WARRANTY; without even the implied warranty of
{0} MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
import this
"""
LICENSE_FOLDER = Path("/usr/share/common-licenses")


def test_licenses_of_wrapped_headers(spark):
    texts = {"GPL-3.0": GPL_HEADER.format("#", 3), "GPL-2.0": GPL_HEADER.format("//", 2), "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0"}
    files = spark.createDataFrame([(name, f"{name}/a.py", text) for name, text in texts.items()], "doc_id string, path string, text string")
    assert {r.doc_id: r.license for r in scan_licenses(files).collect()} == {name: name for name in texts}


@pytest.mark.skipif(not LICENSE_FOLDER.is_dir(), reason="needs the licence texts of a Debian system")
def test_licenses_of_whole_texts_cover_their_directories(spark):
    names = {"GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause"}
    files = [row for name in names for row in ((name, f"{name}/COPYING", (LICENSE_FOLDER / name).read_text()), (name, f"{name}/src/a.py", "import this"))]
    got = {(r.doc_id, r.license, r.found_in) for r in scan_licenses(spark.createDataFrame(files, "doc_id string, path string, text string")).collect()}
    assert got == {(name, license, where) for name, license in names.items() for where in ("licence file", "directory")}


def test_empty_tables_give_empty_results(docs, labelled):
    none = docs.where("false")
    for result in (
        drop_repeated_lines(none), near_duplicates(none), drop_near_duplicates(none), pack_documents(none), read_token_files(write_token_files(none)), shard_documents(none),
        identify_languages(none, fit_languages(labelled)), scan_licenses(none.withColumn("path", docs["text"])), find_benchmark_items(none, none.withColumnRenamed("doc_id", "item_id")),
    ):
        assert result.count() == 0


def test_kept_digest_is_of_utf8(named):
    row = next(r for r in drop_repeated_lines(named).collect() if r.doc_id == 12)
    assert hashlib.sha256(row.text.encode()).hexdigest() == hashlib.sha256(TEXTS[12].encode()).hexdigest()
