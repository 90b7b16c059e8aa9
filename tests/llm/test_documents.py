"""Document jobs against brute force, on small rows made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from agroweather.llm import extendible_shards, licenses, mixing, quality, repeats, simhash, syncmers
from agroweather.llm.columns import count_words

SCHEMA = "doc_id long, text string, source string, text_hash string, shard string"


def words(seed, n):
    random.seed(seed)
    return " ".join("".join(random.choices("abcdeéñ", k=random.randint(1, 9))) for _ in range(n))


def odd_texts():
    """Copies, edits, shared passages, no text, one word, long words, ties."""
    base, shared = words(1, 300), words(2, 60)
    edited = base.replace(base.split()[150], "other", 1)
    return [base, base, edited, None, "", " \n", "word", "x" * 5000, "ab " * 400, words(3, 40) + shared + words(4, 30),
            shared, words(5, 9) + shared + shared, "é" * 130, "Released under the MIT License.", "� tail"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 4}" if i % 5 else None, "taken name", "x") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[0], rows[9], (None, words(2, 60), "s1", None, None)], SCHEMA)


def test_equal_texts_share_a_fingerprint_and_edits_keep_most(docs):
    prints = docs.select("doc_id", syncmers.fingerprint(F.col("text")).alias("p"))
    pairs = prints.crossJoin(prints.toDF("other", "q")).select(
        "doc_id", "other", syncmers.likeness(F.col("p"), F.col("q")).alias("likeness"))
    near = {(r.doc_id, r.other): r.likeness for r in pairs.collect()}
    assert near[0, 1] == 1 and near[3, 4] == 1 and 0.9 < near[0, 2] <= 1 and near[0, 9] == 0 and near[0, 3] == 0
    assert all(0 <= v <= 1 for v in near.values())


def test_syncmers_match_their_definition(spark):
    text = words(8, 200)
    row = spark.createDataFrame([(text,)], "text string").select(
        syncmers.syncmers(F.col("text"), 5, 2).alias("found"),
        F.transform(F.split("text", " "), lambda w: F.xxhash64(w)).alias("w")).first()
    inner = [r[0] for r in spark.createDataFrame([(a, b) for a, b in zip(row.w, row.w[1:])], "a long, b long").select(
        F.xxhash64("a", "b")).collect()]
    want = [i for i in range(len(inner) - 3) if min(inner[i:i + 4]) in (inner[i], inner[i + 3])]
    assert [a.position for a in row.found] == want


def test_near_duplicate_groups_match_all_pairs(spark, docs):
    many = [(100 + i, words(9, 80).replace("a", "b", i % 7) + " end" * (i % 3), None, None, None) for i in range(90)]
    rows = docs.unionByName(spark.createDataFrame(many, SCHEMA))
    got = simhash.near_duplicate_groups(rows).collect()
    prints = {r.fingerprint for r in got}
    group = {p: p for p in prints}
    for _ in prints:
        group = {p: min(group[q] for q in prints if ((p ^ q) & (1 << 64) - 1).bit_count() <= 2) for p in prints}
    for r in got:
        ids = [x.id for x in got if group[x.fingerprint] == group[r.fingerprint] and x.id is not None]
        assert r.component == min(ids, default=None)
    kept = simhash.drop_near_duplicates(rows)
    assert kept.columns == rows.columns and kept.count() == len(set(group.values()))


def test_large_buckets_give_the_same_links(spark):
    random.seed(3)
    centre = random.getrandbits(63)
    prints = {centre ^ 1 << random.randrange(63) ^ 1 << random.randrange(63) for _ in range(150)}
    distinct = spark.createDataFrame([(p,) for p in prints], "fingerprint long")

    def groups(limit):
        found = simhash.connected_components(simhash.links(distinct, limit), "a", "b")
        return sorted(map(tuple, found.collect()))

    assert groups(1) == groups(1000)


def test_repeats_match_brute_force(docs):
    got = {(r.doc_id, r.text): r.cut for r in repeats.cut_repeats(docs).collect()}
    order = sorted({(r.doc_id if r.doc_id is not None else 1 << 62, r.text or "", r.doc_id, r.text)
                    for r in docs.select("doc_id", "text").collect()}, key=lambda r: r[:2])
    seen = set()
    for _, text, doc_id, key in order:
        data = text.encode()
        covered = set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                covered.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        cut = got[doc_id, key]
        assert bytes(cut.kept) == bytes(b for i, b in enumerate(data) if i not in covered), doc_id
        assert cut.n_removed == len(covered) and cut.n_bytes == len(data)
        assert cut.n_spans == sum(i - 1 not in covered for i in covered)
    rest = repeats.drop_repeats(docs)
    assert rest.columns == docs.columns and rest.count() == docs.count()


def test_only_characters_cut_in_half_are_trimmed(spark):
    # The broken characters are made up.  "é" and "è" share their first byte, "é" and "ĩ" their second.
    shared = words(2, 40)
    texts = ["é" + shared + "é", "a \ufffd b ĩ" + shared + "è \ufffd c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in repeats.drop_repeats(docs).orderBy("doc_id").collect()] == [texts[0], "a \ufffd b  \ufffd c"]


def test_shards_fit_and_hold_every_document(docs):
    rows = extendible_shards.with_shards(docs, byte_limit=6000, into="place").select("doc_id", "text", "place.*").collect()
    assert len(rows) == docs.count()
    shards = {}
    for r in rows:
        shards.setdefault(r.name, []).append(r)
    assert len(shards) > 1
    for name, held in shards.items():
        assert sum(len((r.text or "").encode()) for r in held) == held[0].shard_bytes
        assert held[0].shard_bytes <= 6000 or len({(r.doc_id, r.text) for r in held}) == 1
        assert not any(other != name and other.startswith(name) for other in shards)


def test_mix_comes_near_its_targets(spark):
    sizes = {"a": 400, "b": 40, "c": 300, None: 200}
    rows = [(i * 1000 + j, words(j, 20 + j % 9), s) for i, (s, n) in enumerate(sizes.items()) for j in range(n)]
    docs = spark.createDataFrame([*rows, (9_999_999, None, "c")], "doc_id long, text string, source string")
    mix = mixing.with_mix_plan(docs, shards=8).select("source", "mix.*", count_words(F.col("text")).alias("n")).collect()
    assert mix == mixing.with_mix_plan(docs, shards=8).select(
        "source", "mix.*", count_words(F.col("text")).alias("n")).collect()
    total = sum(r.n for r in mix)
    targets = {r.source: r.target for r in mix}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in mix if r.source == source]
        assert target <= 3 * own[0].source_size and own[0].source_size == sum(r.n for r in own)
        assert sum(r.n * len(r.shards) for r in own) == pytest.approx(target, abs=25)
    assert mixing.mixed_documents(docs, shards=8).count() == sum(len(r.shards) for r in mix)


def test_license_notices_are_found_once(spark):
    noise = words(6, 50)
    texts = [noise, f"{noise} Licensed under the Apache License, Version 2.0. {noise}", "released under the MIT license",
             f"{noise}\nthis work is licensed under the GNU General Public License, version 3", None, "",
             "released under the license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in licenses.find_notices(docs).collect()) == [
        (1, "Apache-2.0"), (2, "MIT"), (3, "GPL-3.0")]


def test_each_notice_counts_for_its_own_license(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as "
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later "
           "version.")
    gpl2, gpl3 = (gnu.format("program", "General Public", v) for v in "23")
    cases = [
        (gpl2, "GPL-2.0"), (gpl3, "GPL-3.0"), (gnu.format("library", "Lesser General Public", "2.1"), "LGPL-2.1"),
        (gnu.format("program", "Lesser General Public", 3), "LGPL-3.0"), (gpl3 + " " + gpl2, "GPL-2.0 GPL-3.0"),
        (gnu.format("program", "Affero General Public", 3), "AGPL-3.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.", "MPL-2.0"),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
         "granted, provided that the above copyright notice and this permission notice appear in all copies.", "ISC"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
         "CC-BY-SA-4.0"),
        ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        ("# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR BSD-3-Clause\n", "BSD GPL-2.0")]
    noise = words(6, 41)
    docs = spark.createDataFrame([(i, f"{noise}\n{t} {noise}") for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {}
    for row in licenses.find_notices(docs).collect():
        found.setdefault(row.doc_id, []).append(row.license)
        assert abs(row.first_word - 41) < 90
    assert [" ".join(sorted(found.get(i, []))) for i in range(len(cases))] == [want for _, want in cases]


def test_quality_on_held_out_labels(spark, sf01_texts):
    docs, labels = sf01_texts
    scored = quality.score_documents(docs, labels).join(labels, "doc_id").filter(quality.held_out(F.col("doc_id")))
    rows = scored.select("score", "quality").collect()
    right = sum((r.score >= quality.ACCEPT) == (r.quality == 1) for r in rows)
    assert len(rows) > 500 and right / len(rows) > 0.97


def test_scores_without_labels_or_text(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_documents(docs, labels).collect()} == {0.5}
    assert quality.keep_good(docs, labels).count() == docs.count()


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert simhash.drop_near_duplicates(none).count() == 0
    assert repeats.drop_repeats(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert extendible_shards.with_shards(none, into="place").count() == 0
    assert licenses.find_notices(none).count() == 0
