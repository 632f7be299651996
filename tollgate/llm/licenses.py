"""License notices in documents, found with min-hash bands over overlapping text windows.

Texts and license templates are hashed into shingles of three words.  Every
document is read through short windows that overlap by half.  A window and a
piece of a template that lies in it have the same smallest shingle under a hash
function with a probability equal to their similarity, so with enough hash
functions (bands of one value) a window next to a template is all but sure to
retrieve it.  The template's full shingle set is then compared with the text
around the window.  Everything runs as built-in column functions.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.session import scratch_dir

SHINGLE_WORDS = 3
WINDOW = 8  # shingles in a text window; the next window starts half a window later
PIECE = 5  # shingles of a template that always lie together in some window

# A piece of 2 shingles, the least that a template below has, is missed by all bands with a probability of (6/8)^40, about 1 in 100,000.
BANDS = 40
CONTAINED = 0.75

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {name}General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version"
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Public license texts: identifier and the words that grant the license, from short notices, file headers and full texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. \"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: " + _GNU.format(name="", version="3")),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "This program is free software; " + _GNU.format(name="", version="2")),
    ("GPL-2.0", "This License applies to any program or other work which contains a notice placed by the copyright holder saying it may be distributed under the terms of this General Public License"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "This library is free software: " + _GNU.format(name="Lesser ", version="3")),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below"),
    ("LGPL-2.1", "This library is free software; " + _GNU.format(name="Lesser ", version="2.1")),
    ("AGPL-3.0", "This program is free software: " + _GNU.format(name="Affero ", version="3")),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0") for kind in _CREATIVE),
    *((f"CC-{kind}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License") for kind, name in _CREATIVE.items()),
]
# File headers that name the license by its short identifier.
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in TEMPLATES} - {"BSD"})]

# Rows of template pieces up to which they are sent to every task; more are joined by a shuffle.
BROADCAST_PIECES = 200_000


def shingles(docs: DataFrame, text: str, *keep: Column | str) -> DataFrame:
    """The columns `keep`, then `shingles`: hashes of all runs of three words (letters a-z and digits), in text order.

    Empty for shorter texts.  A text that starts or ends with another character
    has an empty word there.
    """
    words = docs.select(*keep, F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+").alias("_words"))
    names = words.columns[:-1]
    places = F.slice(F.sequence(F.lit(1 - SHINGLE_WORDS), F.size("_words") - SHINGLE_WORDS), SHINGLE_WORDS, F.size("_words"))
    hashes = F.transform(places, lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(SHINGLE_WORDS))))
    return words.select(*names, hashes.alias("shingles"))


def _stored(rows: DataFrame, label: str) -> DataFrame:
    path = scratch_dir(rows.sparkSession, label)
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _bands() -> Column:
    """One random mask per band; XOR with it puts the hashes in another order."""
    draw = Random(BANDS)
    return F.explode(F.array(*(F.lit(draw.getrandbits(63)).cast("long") for _ in range(BANDS))))


def scan(docs: DataFrame, templates: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licenses that documents contain: id, license, containment, and start (its first shingle's place in the text).

    `templates` has license and text; one license may have several.  A template
    is found where at least CONTAINED of its shingles occur in one stretch of
    the document, about twice as long as the template.  Each license is
    reported once per `id`, at its best place and the first of equally good
    ones, and similar templates that fit overlapping places give way to the best.
    Templates under three words are never found, and neither is anything in NULL
    or shorter texts.
    """
    known = shingles(templates, "text", "license").withColumnRenamed("shingles", "template").where(F.size("template") > 0)
    known = known.withColumn("key", F.xxhash64("license", "template")).dropDuplicates(["key"])
    spans = known.select("key", "template", F.explode(F.sequence(F.lit(0), F.greatest(F.size("template") - PIECE, F.lit(0)), F.lit(PIECE))).alias("at"))
    pieces = spans.select("key", "template", "at", _bands().alias("band")).select(
        "key", "at", F.array_min(F.transform(F.slice("template", F.col("at") + 1, PIECE), lambda h: h.bitwiseXOR(F.col("band")))).alias("least")
    )
    pieces = pieces.select("key", "at", "least").distinct()
    if pieces.count() <= BROADCAST_PIECES:
        pieces, known = F.broadcast(pieces), F.broadcast(known)

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    hashes = shingles(rows, "text", "id")
    windows = hashes.select("id", "shingles", F.explode(F.sequence(F.lit(0), F.greatest(F.size("shingles") - 1, F.lit(0)), F.lit(WINDOW // 2))).alias("start"))
    inside = [F.coalesce(F.get("shingles", F.col("start") + k), F.get("shingles", "start")) for k in range(WINDOW)]
    least = windows.select("id", "start", *(v.alias(f"_{k}") for k, v in enumerate(inside)), _bands().alias("band")).select(
        "id", "start", F.coalesce(F.least(*(F.col(f"_{k}").bitwiseXOR(F.col("band")) for k in range(WINDOW))), F.lit(0)).alias("least")
    )
    place = F.greatest(F.col("start") - F.col("at") - WINDOW, F.lit(0))
    found = _stored(least.join(pieces, "least").select("id", "key", place.alias("first")).distinct(), "license-candidates")

    # only texts with candidates are hashed again, to compare the templates in full
    ids = _stored(found.select("id").distinct(), "license-documents")  # small, so that texts needn't be shuffled to meet them
    again = shingles(rows.join(ids, "id", "left_semi"), "text", "id")
    stretch = F.slice("shingles", F.col("first") + 1, 2 * F.size("template") + 2 * WINDOW)
    checked = again.join(found, "id").join(known, "key").select(
        "id",
        "license",
        (F.size(F.array_intersect("template", stretch)) / F.size(F.array_distinct("template"))).alias("containment"),
        F.size("template").alias("size"),
        (F.col("first") + F.greatest(F.array_position(stretch, F.get("template", F.lit(0))) - 1, F.lit(0))).alias("start"),
    )
    best = checked.where(F.col("containment") >= CONTAINED).groupBy("id", "license").agg(F.max(F.struct("containment", "size", (-F.col("start")).alias("before"))).alias("best"))
    places = best.groupBy("id").agg(F.collect_list(F.struct("best.containment", "best.size", "license", (-F.col("best.before")).alias("start"))).alias("all"))
    overlap = lambda a, b: (a["start"] < b["start"] + b["size"]) & (b["start"] < a["start"] + a["size"])
    alone = F.filter("all", lambda a: ~F.exists("all", lambda b: (b > a) & overlap(a, b)))
    closest = places.select("id", F.explode(alone).alias("l"))
    return closest.select(F.col("id").alias(id), "l.license", "l.containment", "l.start")
