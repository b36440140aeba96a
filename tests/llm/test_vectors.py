"""Vector search and de-duplication against brute force over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from salesframe.llm import vector_dedup, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, links string, home string"
ODD = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]


def table(spark, vectors, labels=None):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 0 if labels is None else labels[i], "", "")
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def test_search_recalls_true_neighbours(spark):
    vectors = np.random.default_rng(3).standard_normal((3000, 16)).astype("f4")
    vectors[5] = vectors[4]
    rows = table(spark, [*vectors, *ODD])
    found = {}
    for r in vector_search.nearest_vectors(rows, rows.filter("vec_id % 50 = 0"), 10).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = []
    for query, ranked in found.items():
        scores = vectors.astype("f8") @ vectors[query].astype("f8")
        scores[query] = -np.inf
        want = np.lexsort((np.arange(3000), -scores))[:10]
        assert sorted(ranked) == list(range(1, 11))
        hits.append(len(set(want) & set(ranked.values())) / 10)
    assert len(found) == 60 and np.mean(hits) >= 0.9


def test_search_returns_all_of_few_candidates(spark):
    rows = table(spark, [[1, 0], [1, 0], [0, 1], [-1, 0], None])
    found = vector_search.nearest_vectors(rows, rows.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 1.0), (2, 0.0), (3, -1.0)]
    assert vector_search.nearest_vectors(rows.limit(0), rows).count() == 0


def test_probes_find_every_code_within_the_radius():
    codes = np.random.default_rng(2).integers(0, 256, (500, 4), dtype=np.uint8)
    codes[100:200] = codes[:100] ^ np.uint8(1)
    index = vector_search.SubstringIndex(codes)
    for radius in (0, 3, 4, 9, 32):
        for code in codes[:50]:
            near = np.bitwise_count(codes ^ code).sum(axis=1) <= radius
            assert index.within(code, radius).tolist() == np.flatnonzero(near).tolist()


def test_cells_are_visited_nearest_first():
    random = np.random.default_rng(4)
    for _ in range(50):
        first, second = random.random(7), random.random(5)
        first[random.integers(7)] = second[random.integers(5)] = 0
        total = (first[:, None] + second[None, :]).ravel()
        seen = [*vector_dedup.nearest_cells(first, second, 0.6)]
        assert sorted(seen) == np.flatnonzero(total <= 0.6).tolist() and (np.diff(total[seen]) >= 0).all()


def test_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (7, [1.0, 0.0], 1), (8, [1.0, 0.01], 1), (9, [0.0, 1.0], 1),
                                  (9, None, 1), (None, [1.0, 0.0], 1)], "vec_id long, embedding array<float>, label int")
    found = vector_search.nearest_vectors(rows, rows, 2).filter("query_id in (5, 7)").orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(5, 1, 7), (5, 2, 8), (7, 1, 5), (7, 2, 8)]
    linked = sorted(map(tuple, vector_dedup.deduplicate_vectors(rows).collect()), key=repr)
    assert linked == sorted([(5, 2, 5, True)] * 2 + [(7, 2, 5, False), (8, 2, 5, False)] + [(9, 0, 9, True)] * 2 + [(None, 0, None, True)], key=repr)


@pytest.mark.parametrize("size", [3, 16, 64])
def test_links_equal_brute_force(spark, size):
    random = np.random.default_rng(size)
    centres = random.standard_normal((40, size))
    vectors = (centres[random.integers(0, 40, 2500)] + 0.08 * random.standard_normal((2500, size))).astype("f4")
    vectors[:1200] = centres[0] + 0.03 * random.standard_normal((1200, size))  # a group of nearly half the rows
    labels = [None if i % 97 == 0 else int(i % 2) for i in range(2500 + len(ODD))]
    rows = {r.vec_id: r for r in vector_dedup.deduplicate_vectors(table(spark, [*vectors, *ODD], labels)).collect()}
    units = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1)[:, None]
    marks = np.array([-1 - i if x is None else x for i, x in enumerate(labels[:2500])])
    linked = (units @ units.T >= 0.98) & (marks[:, None] == marks[None, :])
    np.fill_diagonal(linked, False)
    assert [rows[i].n_links for i in range(2500)] == linked.sum(axis=1).tolist()
    least = np.arange(2500)
    while True:
        new = np.array([min(least[i], least[linked[i]].min(initial=9999)) for i in range(2500)])
        if (new == least).all():
            break
        least = new
    assert [rows[i].component_id for i in range(2500)] == least.tolist()
    assert all(rows[2500 + i].n_links == 0 and rows[2500 + i].kept for i in range(len(ODD)))
    assert vector_dedup.deduplicate_vectors(table(spark, [])).count() == 0
