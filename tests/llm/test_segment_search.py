"""Which pairs of vectors are scored in full, against scores of all pairs."""

import numpy as np
import pytest

from agroweather.llm import segment_search


@pytest.mark.parametrize("width", [1, 3, 16, 50, 64])
def test_no_bound_drops_one_of_the_best(width):
    chance = np.random.default_rng(width)
    rows = chance.integers(-40, 40, (900, width)).astype(float)
    rows[300:400] = rows[:100]
    ids = np.arange(len(rows))
    queries = ids % 9 == 0
    found = {}
    for query, row, score in segment_search.best_in_block(rows[queries], rows, ids[queries], ids, 6):
        for q, r, s in zip(query.tolist(), row.tolist(), score.tolist()):
            found.setdefault(q, set()).add((r, s))
    for query in ids[queries].tolist():
        scores = rows @ rows[query]
        scores[query] = -np.inf
        want = np.flatnonzero(scores >= np.sort(scores)[-6])
        assert found[query] == {(r, scores[r]) for r in want.tolist()}


def test_few_rows_are_scored_where_vectors_lie_in_groups():
    chance = np.random.default_rng(5)
    groups = chance.normal(0, 30, (40, 64))
    rows = np.floor(groups[chance.integers(0, 40, 4000)] + chance.normal(0, 4, (4000, 64)))
    statistics = segment_search.segment_statistics(rows)
    own = np.arange(50)[:, None] == np.arange(4000)
    which, _, _ = segment_search.survivors(rows[:50], rows, statistics[:50], statistics, own, 10)
    assert len(which) < 0.05 * own.size


def test_every_block_of_queries_meets_every_block_of_rows(spark, monkeypatch):
    monkeypatch.setattr(segment_search, "QUERY_VALUES", 20)
    monkeypatch.setattr(segment_search, "ROW_VALUES", 60)
    vectors = [(i, [i * 7 % 11 - 5, i * 5 % 13 - 6]) for i in range(120)]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    found = {}
    for row in segment_search.top_products(df.filter("vec_id % 3 = 0"), df, 4).collect():
        found.setdefault(row.query_id, []).append((row["rank"], -row.score, row.id))
    for i, (a, b) in vectors[::3]:
        want = sorted((-(a * c + b * d), j) for j, (c, d) in vectors if j != i)[:4]
        assert sorted(found[i]) == [(n, *w) for n, w in enumerate(want, 1)]
