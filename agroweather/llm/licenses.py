"""Finding license notices in documents.

Notices are retrieved by MinHash: each text is read in overlapping windows of 4
runs of three words, and per band a window is filed under the run whose hash
comes first in the band's order.  A template's windows are filed the same way.
The 3 runs of a five-word notice lie in one window, so it shares a given band
with a probability of 3/4 or more, and all ``BANDS`` bands miss it with a chance
of one in a thousand; longer notices have several windows to match.
Every candidate is then checked
exactly: the share of the template's five-word shingles that the text around
the window holds must reach the threshold.  Licenses of one family share most of
their wording, so a notice counts for the license whose template it holds most of.
Lines with an SPDX identifier name their licenses and are read as they stand.

The template library is a fixed list, so its table is sent to every task and no
text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroweather.llm.columns import free_name, let, words_of

SHINGLE, CONTAINED = 5, 0.8
# Words in a run, runs in a window and between the starts of two windows.
RUN, WINDOW, STEP = 3, 4, 2
BANDS = 5

# Templates of two licenses are rivals from this share of common shingles on.
ALIKE = 0.3
# Words by which a notice may be shifted against its template.
SHIFT = 2 * WINDOW


def _gnu(license_name: str, version: str, short: str, published: str) -> tuple[str, ...]:
    """The notices of one version of a GNU license, and the head of its text
    with the date it was published and the years of its copyright."""
    terms = f"you can redistribute it and/or modify it under the terms of the {license_name}"
    whole = version.removesuffix(".0")
    return (
        f"{license_name} Version {whole}, {published} Free Software Foundation, Inc.",
        f"This work is licensed under the {license_name}, version {whole}.",
        f"Licensed under the {license_name} v{version}", f"Released under the {license_name} v{whole}",
        f"Licensed under the {short} version {whole} license", f"Released under the {short}v{whole} license",
        *(f"This {kind} is free software: {terms} as published by the Free Software Foundation, "
          f"{either}version {whole} of the License" for kind in ("program", "library") for either in ("either ", "")),
        f"This program is free software; {terms} version {whole} as published by the Free Software Foundation",
    )


def _creative_commons(kind: str, short: str, version: str) -> tuple[str, ...]:
    """The notices of one Creative Commons license."""
    area = "International" if version == "4.0" else "Unported"
    return (f"This work is licensed under a Creative Commons {kind} {version} {area} License.",
            f"Licensed under CC {short} {version}.", f"This work is licensed under CC {short} {version}.")


CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Notices by license, in the wording that projects put into their files.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Released under the Apache License 2.0", "Released under the Apache 2.0 License",
        "Licensed under the Apache 2.0 License",
    ),
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "ISC": (
        "Released under the ISC License.", "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "GPL-1.0": _gnu("GNU General Public License", "1.0", "GPL", "February 1989 Copyright (C) 1989"),
    "GPL-2.0": _gnu("GNU General Public License", "2.0", "GPL", "June 1991 Copyright (C) 1989, 1991"),
    "GPL-3.0": _gnu("GNU General Public License", "3.0", "GPL", "29 June 2007 Copyright (C) 2007"),
    "LGPL-2.0": _gnu("GNU Library General Public License", "2.0", "LGPL", "June 1991 Copyright (C) 1991"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1", "LGPL", "February 1999 Copyright (C) 1991, 1999"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3.0", "LGPL", "29 June 2007 Copyright (C) 2007"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3.0", "AGPL", "19 November 2007 Copyright (C) 2007"),
    **{f"GFDL-{version}": (
        f"GNU Free Documentation License Version {version}, {published} Free Software Foundation, Inc.",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        f"Documentation License, Version {version}",
    ) for version, published in (("1.2", "November 2002 Copyright (C) 2000,2001,2002"),
                                 ("1.3", "3 November 2008 Copyright (C) 2000, 2001, 2002, 2007, 2008"))},
    "Artistic-1.0": (
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "Licensed under the Mozilla Public License, version 1.1",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0", "Released under the Mozilla Public License 2.0",
    ),
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License v1.0",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License v2.0",
    ),
    # The two-, three- and four-clause licenses begin alike.
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Released under the BSD License.", "Licensed under the BSD License.",
        "Use of this source code is governed by a BSD-style license",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": (
        "This work is dedicated to the public domain under CC0 1.0",
        "CC0 1.0 Universal Creative Commons Corporation is not a law firm and does not provide legal services",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work",
    ),
    **{f"CC-{short}-{version}": _creative_commons(kind, short, version)
       for version in ("3.0", "4.0") for short, kind in CREATIVE_COMMONS.items()},
}
SPDX_TAG = "SPDX-License-Identifier:"
SPDX_NAME = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
SPDX_LINE = rf"({SPDX_TAG}[ \t]*{SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_NAME})*)"
TEMPLATE_SCHEMA = "license string, template int, notice string"


def template_table(spark: SparkSession, templates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """(license, template, notice) for each wording."""
    rows = [(name, notice) for name, notices in (templates or TEMPLATES).items() for notice in notices]
    entries = [F.struct(F.lit(name).alias("license"), F.lit(i).alias("template"), F.lit(notice).alias("notice"))
               for i, (name, notice) in enumerate(rows)]
    return spark.range(1).select(F.inline(F.array(*entries)))


def normal_words(text: Column) -> Column:
    """Lower-case words; punctuation at their ends does not count."""
    return words_of(F.lower(text), r"[\p{L}\p{N}](?:[^\x20\x09-\x0D]*[\p{L}\p{N}])?")


def runs(words: Column, length: int) -> Column:
    """The hash of each run of ``length`` words, of all words if fewer."""
    none = F.array().cast("array<bigint>")

    def hashed(each: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(each) - length, F.lit(0)))
        return F.when(F.size(each) == 0, none).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*[F.get(each, i + j) for j in range(length)])))

    return let(words, hashed)


def band_orders() -> list[int]:
    """One constant per band, evenly spread: XOR with it reorders hashes, and
    the first in each order comes from another part of the range."""
    return [((2 * b + 1) << 63) // BANDS - (1 << 63) for b in range(BANDS)]


def signatures(hashes: Column) -> Column:
    """Per band, the value of each window of a text's word runs.  Values of
    different bands do not meet, as each band changes its hashes."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - 1, F.lit(0)), F.lit(STEP))
    orders = F.array(*[F.lit(order) for order in band_orders()])

    def of_band(ordered: Column, at: Column) -> Column:
        return F.transform(at, lambda start: F.least(*[F.get(ordered, start + i) for i in range(WINDOW)]))

    return let(starts, lambda at: F.transform(orders, lambda order: let(
        F.transform(hashes, lambda h: h.bitwiseXOR(order)), lambda ordered: of_band(ordered, at))))


def with_starts(bands: Column) -> Column:
    """(start, value) of every window in every band."""
    return F.flatten(F.transform(bands, lambda band: F.transform(band, lambda value, i: F.struct(
        (i * STEP).alias("start"), value.alias("value")))))


def declared_licenses(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, license, start, containment) for the licenses in SPDX lines.
    Exceptions and "or later" are left out, so names are those of the library."""
    text = F.col("text")
    lines = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter(
        text.contains(SPDX_TAG)).select("id", "text", F.explode(F.array_distinct(
            F.regexp_extract_all("text", F.lit(SPDX_LINE), F.lit(1)))).alias("line"))
    before = F.substring(text, F.lit(1), F.instr(text, F.col("line")) - 1)
    plain = F.regexp_replace(F.substring_index("line", SPDX_TAG, -1), r"[ \t]+WITH[ \t]+[^ \t]+|[()]", "")
    names = F.transform(F.split(F.trim(plain), r"[ \t]+(?:AND|OR)[ \t]+"), lambda name: F.regexp_replace(
        F.regexp_replace(name, r"(?:-only|-or-later|\+|[.:-]+)$", ""), r"^BSD-\d-Clause.*", "BSD"))
    return lines.select("id", F.explode(names).alias("license"), F.size(normal_words(before)).alias("start"),
                        F.lit(1.0).alias("containment"))


def filed_templates(templates: DataFrame) -> DataFrame:
    """(license, shingles, length, rivals, value, offset): each window value of
    each template, the words before that window, and the shingles of similar
    templates of other licenses."""
    words = templates.withColumn("words", normal_words(F.col("notice"))).filter(F.size("words") > 0)
    rows = words.select("license", "words", F.array_distinct(runs(F.col("words"), SHINGLE)).alias("shingles"))
    others = rows.select(F.col("license").alias("other"), F.col("shingles").alias("rival"))
    alike = F.size(F.array_intersect("shingles", "rival")) >= ALIKE * F.least(F.size("shingles"), F.size("rival"))
    rows = rows.join(others, (F.col("license") != F.col("other")) & alike, "left").groupBy(
        "license", "words", "shingles").agg(F.collect_set("rival").alias("rivals"))
    return rows.select("license", "shingles", F.size("words").alias("length"), "rivals", F.inline(
        let(let(runs(F.col("words"), RUN), signatures), with_starts))).withColumnRenamed("start", "offset").distinct()


def find_notices(documents: DataFrame, templates: DataFrame | None = None, id_column: str = "doc_id",
                 text_column: str = "text", contained: float = CONTAINED) -> DataFrame:
    """One row per document and license whose notice the text holds: the id,
    ``license``, ``first_word`` (where the first match's window begins, counted
    in words) and ``containment`` (the best share of shingles found).

    NULL and empty texts hold none.  Rows that share an id are judged as one
    document.  Punctuation and case do not matter.  Where notices of several
    licenses match the same place, the best match counts.  SPDX lines are read
    unless ``templates`` are given."""
    spark = documents.sparkSession
    filed = filed_templates(template_table(spark) if templates is None else templates)
    # A template library is small, so it is sent to every task as a local table.
    rows = filed.collect()
    filed = spark.createDataFrame(rows, filed.schema)
    # Its values fit into the query itself.
    known = F.array(*[F.lit(value) for value in sorted({row["value"] for row in rows})]).cast("array<bigint>")

    def retrieved(bands: Column) -> Column:
        values = F.flatten(bands)
        return F.when(F.arrays_overlap(values, known), let(F.array_intersect(values, known), lambda hits: F.filter(
            with_starts(bands), lambda window: F.array_contains(hits, window["value"]))))

    texts = documents.select(F.col(id_column).alias("id"), normal_words(F.col(text_column)).alias("words"))
    found = texts.select("id", "words", F.inline_outer(let(let(runs(F.col("words"), RUN), signatures), retrieved)))
    found = found.join(F.broadcast(filed), "value")

    def held(before: Column, after: Column) -> Column:
        first = F.greatest(F.col("start") - before, F.lit(0))
        return runs(F.slice("words", first + 1, F.col("start") + after - first), SHINGLE)

    def share(shingles: Column, of: str) -> Column:
        return F.size(F.array_intersect(shingles, F.col(of))) / F.size(shingles)

    def match(shingles: Column) -> Column:
        return F.struct(share(shingles, "place"), share(shingles, "around"))

    length, offset = F.col("length"), F.col("offset")
    found = found.withColumn("around", held(length, length + 2 * WINDOW))
    found = found.withColumn("containment", share(F.col("shingles"), "around")).filter(F.col("containment") >= contained)
    # Another notice may stand close by, so rivals are compared at this one's place first.
    found = found.withColumn("place", held(offset + SHIFT, length - offset + SHIFT))
    own = match(F.col("shingles"))
    found = found.filter(~F.exists("rivals", lambda rival: match(rival) > own))
    found = found.select("id", "license", "start", "containment")
    if templates is None:
        found = found.unionByName(declared_licenses(documents, id_column, text_column))
    return (found.groupBy("id", "license").agg(F.min("start").cast("long").alias("first_word"),
                                               F.max("containment").alias("containment"))
            .withColumnRenamed("id", id_column))
