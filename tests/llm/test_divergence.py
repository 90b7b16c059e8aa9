"""Source divergence against plain counting, on rows made up for the test."""

import random
import re
from collections import Counter, defaultdict

from agroweather.llm.divergence import source_divergence

SHAPE = "doc_id long, text string, lang string, source string, term string, count long"


def plain(rows, least=3, top=200):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        counts[lang, source].update(words)
        held[lang].update(set(words))
    out = []
    for lang, source in counts:
        kept = [w for w, n in held[lang].items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 1) // (total + len(kept)) for w in kept}

        whole, own = shares(sum(groups.values(), Counter())), shares(groups[source])
        pairs = []
        for other in groups.keys() - {source}:
            q = shares(groups[other])
            pairs.append((-sum((own[w] - q[w]) ** 2 // q[w] for w in kept), other))
        terms = [(-((own[w] - whole[w]) ** 2 // whole[w]), w) for w in kept
                 if groups[source][w] and own[w] > whole[w]]
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            found.sort(key=lambda x: (x[0], x[1].encode()))
            out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found[:most], 1)]
    return sorted(out)


def made_up_rows(n=300):
    random.seed(5)
    words = ["Aa", "aA", "é", "É", "b2c", "日本", "zebra", "😀x", "ﬁ", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400))]
    rows = []
    for i in range(n):
        text = " ,.\n"[i % 4].join(random.choices(words, k=random.randint(0, 60), weights=range(len(words), 0, -1)))
        rows.append((i, text, random.choice(["en", "de", None]), random.choice(["a", "b", "é", "z", None, ""]), "x", 1))
    rows += [(1, None, "en", "a", None, None), (2, "", "xx", "only", None, None), (None, "rare word", "xx", "two", None, 1)]
    return rows + rows[:40] + [(9, "hot hot words " * 3000, "en", "a", None, None)] * 3


def test_equals_plain_counting(spark):
    rows = made_up_rows()
    found = source_divergence(spark.createDataFrame(rows, SHAPE).repartition(5))
    assert sorted(map(tuple, found.select("lang", "source", "part", "item", "value", "rank").collect())) == plain(rows)


def test_only_the_first_terms_are_listed(spark):
    rows = made_up_rows(150)
    found = source_divergence(spark.createDataFrame(rows, SHAPE), top=7)
    assert sorted(map(tuple, found.collect())) == plain(rows, top=7)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SHAPE)).count() == 0
