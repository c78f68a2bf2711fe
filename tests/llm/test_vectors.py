"""Links and neighbours of vectors against a comparison of all pairs."""

import math

import numpy as np
import pytest

from tallyho.llm import inner_lists, near_vectors, nearest

ODD = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]


def made_up(spark, rows, kind="float"):
    """Vectors of the given rows, odd ones after them, with columns whose names clash."""
    data = [(i, list(map(float, row))) for i, row in enumerate(rows)] + [(10_000 + i, v) for i, v in enumerate(ODD)]
    return spark.createDataFrame(data, f"vec_id long, embedding array<{kind}>").selectExpr("*", "1 as id", "2 as size", "'x' as vector")


@pytest.fixture
def rows():
    rng = np.random.default_rng(11)
    spread = rng.standard_normal((900, 16))
    near = spread[:60].repeat(4, axis=0) + 0.25 * rng.standard_normal((240, 16))
    crowd = rng.standard_normal(16) + 0.12 * rng.standard_normal((300, 16))
    return np.concatenate([spread, near, crowd, spread[5:15].repeat(3, axis=0)]).astype("f4").astype(float)


def test_links_and_components_equal_those_of_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 64)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 128)
    found = {r.id: r for r in near_vectors.near_duplicates(made_up(spark, rows)).collect()}
    assert len(found) == len(rows) + len(ODD)
    assert all(found[10_000 + i][1:] == (0, 10_000 + i) for i in range(len(ODD)))
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    mine = np.array([found[i].n_links for i in range(len(rows))])
    assert (mine <= linked.sum(1)).all() and mine.sum() >= 0.995 * linked.sum()
    expected = near_vectors.labels(linked, np.arange(len(rows)))
    assert np.mean([found[i].component == expected[i] for i in range(len(rows))]) > 0.99


def test_pairs_of_a_crowd_are_counted_without_comparing_them(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 64)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 128)
    rng = np.random.default_rng(5)
    middle = rng.standard_normal(16)
    crowd = middle + 0.05 * rng.standard_normal((1200, 16))
    border = middle + 0.3 * rng.standard_normal((60, 16))
    rows = np.concatenate([rng.standard_normal((600, 16)), border, crowd]).astype("f4").astype(float)
    compared = []
    monkeypatch.setattr(near_vectors, "crowds", lambda *given, find=near_vectors.crowds: compared.append(find(*given)) or compared[0])
    found = {r.id: r for r in near_vectors.near_duplicates(made_up(spark, rows)).collect()}
    assert compared[0].count() >= 1000
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    mine = np.array([found[i].n_links for i in range(len(rows))])
    assert (mine <= linked.sum(1)).all() and mine.sum() >= 0.999 * linked.sum()
    assert len({found[i].component for i in range(660, len(rows))}) == 1


def test_windows_pair_each_two_rows_once():
    places = np.random.default_rng(2).integers(0, 9 * near_vectors.STEPS, 700)
    pairs = [frozenset(p) for one, two in near_vectors.window_pairs(places) for p in zip(one.tolist(), two.tolist())]
    near = np.argwhere(np.triu(np.abs(places[:, None] - places) <= near_vectors.STEPS, 1))
    assert len(pairs) == len(set(pairs)) and set(pairs) == {frozenset(p) for p in near.tolist()}


def test_equal_vectors_count_each_other(spark):
    found = near_vectors.near_duplicates(made_up(spark, [[1, 2, 3]] * 5 + [[-1, 0, 0], [2, 4, 6]])).collect()
    assert {r.id: (r.n_links, r.component) for r in found if r.id < 100} == {i: (5, 0) for i in (0, 1, 2, 3, 4, 6)} | {5: (0, 5)}
    assert near_vectors.near_duplicates(made_up(spark, []).limit(0)).count() == 0


def test_repeated_rows_are_returned_once_each(spark):
    rows = made_up(spark, [[1, 2, 3], [-1, 0, 0]]).where("vec_id < 100 or vec_id = 10000")
    found = near_vectors.near_duplicates(rows.union(rows)).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 0)] * 2 + [(1, 1, 1)] * 2 + [(10_000, 0, 10_000)] * 2


@pytest.mark.parametrize("per_list", [8, 200])
def test_neighbours_reach_the_recall(spark, rows, monkeypatch, per_list):
    """With more sample rows for each centre there are fewer lists, and they are divided."""
    monkeypatch.setattr(nearest, "SAMPLE_PER_LIST", per_list)
    monkeypatch.setattr(inner_lists, "CHUNK_ROWS", 100)
    monkeypatch.setattr(nearest, "LIST_ROWS", 40)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 300)
    monkeypatch.setattr(nearest, "BLOCK_READINGS", 500)
    monkeypatch.setattr(nearest, "QUERIES_AT_ONCE", 10)
    rows = rows * np.linspace(0.5, 2, len(rows))[:, None]
    stored = made_up(spark, rows, "double")
    found = nearest.search(stored, stored.where("vec_id % 10 = 0"), k=10).collect()
    asked = range(0, len(rows), 10)
    assert len(found) == 10 * len(asked)
    hits = 0
    for q in asked:
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert [(r.score, -r.id) for r in own] == sorted(((r.score, -r.id) for r in own), reverse=True)
        scores = rows @ rows[q]
        assert np.allclose([r.score for r in own], scores[[r.id for r in own]], atol=1e-12)
        scores[q] = -np.inf
        hits += len({r.id for r in own} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * len(found)


def test_inner_lists_stay_short_as_the_input_grows(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_ROWS", 50)
    monkeypatch.setattr(nearest, "SAMPLE_PER_LIST", 1000)
    seen = []
    stored = inner_lists.InnerLists.stored
    monkeypatch.setattr(inner_lists.InnerLists, "stored", lambda self, rows: seen.append(stored(self, rows)) or seen[-1])
    for n in (2000, 6000):
        vectors = made_up(spark, np.random.default_rng(3).standard_normal((n, 8))).where("vec_id < 10000 or vec_id > 10010")
        found = nearest.search(vectors, vectors.where("vec_id % 500 = 0"), k=60)
        # Each query gets all it asks for, also where its nearest inner lists hold fewer.
        assert found.count() == 60 * n // 500
        sizes = [r["count"] for r in seen[-1].groupBy("list").count().collect()]
        assert sum(sizes) >= n and np.mean(sizes) < 3 * 50 and max(sizes) < 8 * 50


@pytest.mark.parametrize(("n", "at_once"), [(0, 9), (3, 9), (60, 1), (60, 1 << 19)])
def test_queries_of_a_list_are_ranked_together(monkeypatch, n, at_once):
    """With many copies of one vector, a repeated id, and queries that are stored themselves."""
    rng = np.random.default_rng(4)
    rows, ids = rng.standard_normal((n, 8)), rng.permutation(200)[:n]
    rows[n // 2:], ids[-1:] = rows[:1], ids[:1]
    asking, keys = np.concatenate([rows[:40], rng.standard_normal((30, 8))]), np.append(ids[:40], np.arange(300, 330))
    sorts, lexsort = [], np.lexsort
    monkeypatch.setattr(nearest, "SCORES_AT_ONCE", at_once)
    monkeypatch.setattr(np, "lexsort", lambda by: sorts.append(1) or lexsort(by))
    found = nearest.best_matches(ids, rows, keys, asking, 7).to_pydict()
    expected = []
    for key, query in zip(keys.tolist(), asking):
        ranked = sorted((-score, i) for score, i in zip((rows * query).sum(1).tolist(), ids.tolist()) if i != key)
        expected += [(key, i, -score) for score, i in ranked[:7]]
    assert list(zip(found["query_id"], found["id"], found["score"])) == expected
    assert len(sorts) == 1 or at_once < n * len(keys) or not n


def test_few_vectors_and_ties(spark):
    stored = made_up(spark, [[1, 0], [1, 0], [1, 0], [0, 1]])
    found = nearest.search(stored.where("vec_id < 100"), stored.where("vec_id in (0, 3)"), k=2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.id, r.score) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (3, 1, 0, 0.0), (3, 2, 1, 0.0)]
    assert nearest.search(stored.limit(0), stored).count() == 0


def test_repeated_rows_are_one_vector_and_one_query(spark):
    stored = made_up(spark, [[1, 0], [2, 0], [0, 1]]).where("vec_id < 100")
    found = nearest.search(stored.union(stored), stored.where("vec_id = 0").union(stored.where("vec_id = 0")), k=5).collect()
    assert sorted((r.query_id, r.rank, r.id, r.score) for r in found) == [(0, 1, 1, 2.0), (0, 2, 2, 0.0)]
