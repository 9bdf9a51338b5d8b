"""Find licence notices in texts, as SQL expressions only.

Texts and notices are cut into overlapping windows of words. A window's MinHash values are
its bands, of one row each: a window that shares half of its shingles with a window of a
notice agrees in at least one of ten bands with a probability above 99.9 %. Notices
retrieved this way are verified: their shingles must really stand near the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordclean.llm.expressions import let
from recordclean.sources.io import stage

_CC = {"": "", "-NC": "-NonCommercial", "-ND": "-NoDerivatives", "-SA": "-ShareAlike", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}
_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)


def _gnu(name: str, version: str) -> str:
    return f"you can redistribute it and/or modify it under the terms of the {_GNU[name]} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."


#: Usual wording of licence notices, by SPDX identifier. Notices that begin alike go on to where they differ.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", _BSD + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-3-Clause", _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    *((f"{name}-{version}", f"This work is licensed under the {_GNU[name]}, version {version.removesuffix('.0')}.") for name, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))),
    *((f"{name}-{version}", _gnu(name, version.removesuffix(".0"))) for name, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    *((f"CC-BY{short}-4.0", f"Licensed under CC BY{short} 4.0.") for short in _CC),
    *((f"CC-BY{short}-4.0", f"This work is licensed under a Creative Commons Attribution{long} 4.0 International License.") for short, long in _CC.items()),
)

SHINGLE = 3
WINDOW = 6
STRIDE = 4
BANDS = 10


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: letters and digits, in lower case."""
    return F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.hash(w))


def shingle_hashes(words: Column) -> Column:
    """Hashes of all runs of three words; fewer words have none."""

    def runs(w: Column) -> Column:
        inner = F.slice(w, 1, F.greatest(F.size(w) - SHINGLE + 1, F.lit(0)))
        return F.transform(inner, lambda x, i: F.hash(x, *[F.get(w, i + k) for k in range(1, SHINGLE)]))

    return let(words, runs)


def band(held: Column, number: int) -> Column:
    """MinHash of a window under one hash function; bands of different functions don't meet."""
    return F.hash(F.array_min(F.transform(held, lambda x: F.hash(x, F.lit(number)))), F.lit(number))


def window_bands(shingles: Column, stride: int) -> Column:
    """Per window its place and its ``BANDS`` bands."""
    last = F.greatest(F.size(shingles) - 1, F.lit(0))
    starts = F.when(F.size(shingles) > 0, F.sequence(F.lit(0), last, F.lit(stride))).otherwise(F.array().cast("array<int>"))
    bands = lambda at: let(F.slice(shingles, at + 1, WINDOW), lambda held: F.array(*[band(held, k) for k in range(BANDS)]))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), bands(at).alias("bands")))


def notice_index(spark: SparkSession, notices=NOTICES) -> DataFrame:
    """Notices with their shingles and the bands of every window they hold.

    ``telling`` has, for each notice of another licence that is worded much alike, the shingles
    that tell the two apart.
    """
    table = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(notices)], "notice int, license string, wording string")
    held = table.select("notice", "license", F.array_distinct(shingle_hashes(word_hashes(F.col("wording")))).alias("wanted")).withColumn(
        "index", F.array_distinct(F.flatten(window_bands(F.col("wanted"), 1)["bands"]))
    )
    other = held.select(F.col("license").alias("other_license"), F.col("wanted").alias("other_wanted"))
    own = F.array_except("wanted", "other_wanted")
    alike = (F.col("license") != F.col("other_license")) & (2 * F.size(own) <= F.size("wanted"))
    telling = held.crossJoin(other).filter(alike).groupBy("notice").agg(F.collect_set(own).alias("telling"))
    return held.join(telling, "notice", "left")


def scan_licenses(docs: DataFrame, notices=NOTICES, percent: int = 80) -> DataFrame:
    """``doc_id, license, first_word, containment`` for every licence that a text names.

    ``containment`` is the share of a notice's three-word shingles that stand within its own
    length around the place found, at least ``percent``; ``first_word`` counts words from 0 to
    the first window that led there. Of licences worded alike, only those count whose own
    shingles stand there, more than half of them. Texts without a notice, null or empty ones have no row.
    Equal rows give one result. Only ``doc_id`` and ``text`` are read.
    """
    index = F.broadcast(stage(notice_index(docs.sparkSession, notices), "notices"))
    # All bands of all notices: some hundred numbers per notice given.
    entries = sorted({b for row in index.select("index").collect() for b in row["index"]})
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(F.array(shingle_hashes(word_hashes(F.col("text").cast("string"))))).alias("shingles"))
    windows = F.filter(window_bands(F.col("shingles"), STRIDE), lambda w: F.exists(w["bands"], lambda b: b.isin(entries)))
    hits = texts.select("doc_id", "shingles", F.explode(windows).alias("w")).join(index, F.arrays_overlap(F.col("w.bands"), F.col("index")))
    around = F.slice("shingles", F.greatest(F.col("w.at") - F.size("wanted"), F.lit(0)) + 1, 2 * F.size("wanted") + WINDOW)
    share = F.size(F.array_intersect("wanted", around)) / F.size("wanted")
    own = F.forall(F.coalesce("telling", F.array().cast("array<array<int>>")), lambda t: (F.size(t) == 0) | (2 * F.size(F.array_intersect(t, around)) > F.size(t)))
    found = hits.filter(own).select("doc_id", "license", F.col("w.at").alias("first_word"), share.alias("containment")).filter(F.col("containment") * 100 >= percent)
    return found.groupBy("doc_id", "license").agg(F.min("first_word").alias("first_word"), F.max("containment").alias("containment"))
