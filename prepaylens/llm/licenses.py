"""Tell each file's licence from its notices, or from the licence file of its nearest directory.

Sentences, also those wrapped over several lines, are compared with licence notices
by the cosine of sparse TF-IDF vectors, and so are whole files with whole licence
texts.  A file that is named like a licence, or holds nothing but notices or a licence's text, is a
licence file and covers its directory; files without a notice take the licence of the nearest ancestor
directory that has one.  Everything is joins and aggregates of Spark SQL.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepaylens.llm.common import stored

#: Licence identifiers with sentences by which files declare them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in compliance with the License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
]

#: Licence identifiers with the term counts of their whole texts, without copyright lines.
TEXTS = json.loads(Path(__file__).with_name("license_texts.json").read_text())

#: Lines that name the holder, not the licence.
COPYRIGHT_LINE = r"(?im)^\W*(copyright|all rights reserved).*$"

#: A line feed inside a paragraph, with the comment sign that the next line begins with.
WRAP = r"(?<=\S)[ \t\r]*\n[ \t]*(?:[#*;%]+|//+|--+)?[ \t]*(?=[^\s#*;%/-])"

#: Sentences end at a line feed, or at white space behind a full stop, exclamation or question mark.
SENTENCE_END = r"\n|(?<=[.!?])\s+"

#: Names of licence files, with or without an ending.
LICENSE_NAME = r"(?i)(^|/)(licen[cs]e|unlicense|copying|notice)([-._][^/]*)?$"


def terms(text: str | Column) -> Column:
    """Runs of ASCII letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != "")


def _anchors(weights: dict[str, float], least: float) -> set[str]:
    """Terms of a notice without which a sentence can't reach the cosine ``least``.

    Long ones come first, then the heaviest, as "to" or "the" would select nearly every sentence.
    """
    norm, rest = math.hypot(*weights.values()), dict(weights)
    out = set()
    while rest and math.hypot(*rest.values()) >= least * norm:
        out.add(heaviest := max(sorted(rest), key=lambda t: (len(t) > 5, rest[t])))
        del rest[heaviest]
    return out


def _text_templates() -> tuple[list[tuple[int, str, str, float]], dict[str, float]]:
    """Unit vectors of the whole licence texts, and the weight of each term by how few of them hold it."""
    held = Counter(t for count in TEXTS.values() for t in count)
    rarity = {t: math.log((1 + len(TEXTS)) / (0.5 + n)) for t, n in held.items()}
    out = []
    for number, (name, count) in enumerate(TEXTS.items()):
        norm = math.hypot(*(c * rarity[t] for t, c in count.items()))
        out += [(number, name, t, c * rarity[t] / norm) for t, c in count.items()]
    return out, rarity


def _cosines(pieces: DataFrame, key: list[str], templates: list[tuple[int, str, str, float]], rarity: dict[str, float], unseen: float, least: float) -> DataFrame:
    """(key, license, similarity) of each piece's ``terms`` and each template at least so similar."""
    spark = pieces.sparkSession
    # Both tables have a row per term of the templates, whatever the corpus.
    templates = spark.createDataFrame(templates, "notice int, license string, term string, weight double")
    rarities = spark.createDataFrame(list(rarity.items()), "term string, rarity double")
    vectors = pieces.select(*key, F.explode("terms").alias("term")).groupBy(*key, "term").agg(F.count(F.lit(1)).alias("n"))
    vectors = vectors.join(F.broadcast(rarities), "term", "left").withColumn("weight", F.col("n") * F.coalesce("rarity", F.lit(unseen)))
    norms = vectors.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"), F.collect_list(F.struct("term", "weight")).alias("vector"))
    dots = norms.select(*key, "norm", F.explode("vector").alias("own")).select(*key, "norm", F.col("own.term").alias("term"), F.col("own.weight").alias("own_weight"))
    dots = dots.join(F.broadcast(templates), "term").groupBy(*key, "norm", "notice", "license").agg(F.sum(F.col("own_weight") * F.col("weight")).alias("dot"))
    return dots.withColumn("similarity", F.least(F.col("dot") / F.col("norm"), F.lit(1.0))).where(F.col("similarity") >= least)


def scan_licenses(
    files: DataFrame, notices: list[tuple[str, str]] | None = None, min_similarity: float = 0.7, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text"
) -> DataFrame:
    """(doc_id, license, similarity, found_in) of every row.

    ``found_in`` is ``notice`` for a sentence in the file, ``licence file`` if the
    file is one, ``directory`` if it is inherited, and
    null with the license if there is none.  A whole licence text counts before
    notices, of several notices the most similar, then the first by name.  Files without path inherit nothing, null and
    empty texts hold no notice.  Rows with equal id and path count as one file;
    repeated rows are returned as often as they come.
    """
    notices = notices or NOTICES
    rows = files.select(F.col(id_col).alias("doc_id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    counted = [(name, Counter(re.findall("[a-z0-9]+", text.lower()))) for name, text in notices]
    vocabulary = sorted({t for _, c in counted for t in c})
    # How many texts hold each term of the notices: one row per term, and one for all texts.
    held = F.array_intersect(F.concat(terms(F.coalesce("text", F.lit(""))), F.array(F.lit("*"))), F.array(*map(F.lit, [*vocabulary, "*"])))
    frequency = dict(map(tuple, rows.select(F.explode(held).alias("term")).groupBy("term").count().collect()))
    n = frequency.get("*", 0)
    rarity = {t: math.log((1 + n) / (1 + frequency.get(t, 0))) + 1 for t in vocabulary}
    unseen = math.log(1 + n) + 1
    template_terms, anchors = [], set()
    for number, (name, count) in enumerate(counted):
        weights = {t: c * rarity[t] for t, c in count.items()}
        norm = math.hypot(*weights.values())
        template_terms += [(number, name, t, w / norm) for t, w in weights.items()]
        anchors |= _anchors(weights, min_similarity)

    lowered = F.lower("text")
    suspects = rows.where(F.greatest(*[F.contains(lowered, F.lit(a)) for a in sorted(anchors)], F.lit(False)))
    # Cut twice, as a notice may share its paragraph with code or go over several lines.
    cuts = F.array(*[F.filter(F.split(t, SENTENCE_END), lambda s: F.length(F.trim(s)) > 0) for t in (F.col("text"), F.regexp_replace("text", WRAP, " "))])
    cut = suspects.select("doc_id", "path", F.posexplode(F.array_distinct(cuts)).alias("cut", "sentences"))
    cut = cut.select("doc_id", "path", "cut", F.size("sentences").alias("n_sentences"), F.posexplode("sentences").alias("place", "sentence"))
    split = cut.select("doc_id", "path", "cut", "n_sentences", "place", terms("sentence").alias("terms"))
    split = split.where(F.arrays_overlap("terms", F.array(*map(F.lit, sorted(anchors)))))
    file = ["doc_id", "path", "cut", "n_sentences"]
    best = F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("best")
    noticed = _cosines(split, [*file, "place"], template_terms, rarity, unseen, min_similarity).groupBy(*file).agg(best, F.count_distinct("place").alias("n_notices"))
    named = F.coalesce(F.col("path").rlike(LICENSE_NAME), F.lit(False))
    noticed = noticed.select("doc_id", "path", F.lit(1).alias("rank"), "best", ((F.col("n_notices") == F.col("n_sentences")) | named).alias("whole"))
    # Every licence text disclaims warranties.
    texts = rows.where(F.contains(lowered, F.lit("warrant"))).select("doc_id", "path", F.xxhash64("text").alias("copy"), terms(F.regexp_replace("text", COPYRIGHT_LINE, "")).alias("terms")).distinct()
    full = _cosines(texts, ["doc_id", "path", "copy"], *_text_templates(), 1.0, min_similarity).groupBy("doc_id", "path").agg(best)
    found = noticed.unionByName(full.select("doc_id", "path", F.lit(0).alias("rank"), "best", F.lit(True).alias("whole")))
    own = found.groupBy("doc_id", "path").agg(F.min(F.struct("rank", "best")).alias("own"), F.max("whole").alias("whole"))
    own = own.select("doc_id", "path", F.col("own.best.license").alias("license"), (-F.col("own.best.s")).alias("similarity"), "whole")
    # Stored, as directories and files both take their licences from it.
    return _inherited(rows.select("doc_id", "path"), stored(own, "licence_notices"))


def _inherited(files: DataFrame, own: DataFrame) -> DataFrame:
    """Add the licence of the nearest ancestor directory to files that have none of their own."""
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    covered = own.where("whole AND path IS NOT NULL").groupBy(folder.alias("folder")).agg(
        F.min(F.struct((-F.col("similarity")).alias("s"), "license", "path")).alias("from")
    ).select("folder", F.col("from.license").alias("folder_license"), (-F.col("from.s")).alias("folder_similarity"))
    # Distinct directories are looked up, not files: each with itself and all directories above it.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.struct(i.alias("depth"), F.array_join(F.slice(steps, 1, i), "/").alias("up")))
    folders = files.where("path IS NOT NULL").select(folder.alias("folder")).distinct()
    nearest = (
        folders.select("folder", F.explode(above).alias("a"))
        .join(covered.withColumnRenamed("folder", "up"), F.col("a.up") == F.col("up"))
        .groupBy("folder")
        .agg(F.max(F.struct("a.depth", "folder_license", "folder_similarity")).alias("got"))
    )
    key = [files["doc_id"].eqNullSafe(own["doc_id"]), files["path"].eqNullSafe(own["path"])]
    joined = files.join(own, key, "left").select(files["doc_id"], files["path"], "license", "similarity", "whole").withColumn("folder", folder)
    # Stored, so that the join may split a directory with very many files.
    joined = joined.join(stored(nearest, "directory_licenses"), "folder", "left")
    where = F.when(F.col("whole"), "licence file").when(F.col("license").isNotNull(), "notice").when(F.col("got").isNotNull(), "directory")
    return joined.select(
        "doc_id", F.coalesce("license", "got.folder_license").alias("license"), F.coalesce("similarity", "got.folder_similarity").alias("similarity"), where.alias("found_in")
    )
