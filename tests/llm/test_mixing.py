"""The mixture keeps every source within one block of its weight, and every row."""

import random

import pytest

from tallyho.llm import mixing


def strays(blocks, weights, slots):
    """How far any source gets from its share of the slots given, in blocks."""
    total, done, most = sum(weights), [0] * len(weights), 0
    for slot, i in zip(range(slots), mixing.served(blocks, weights)):
        # The distance is greatest just before and just after a source is served.
        most = max(most, abs(done[i] - weights[i] / total * slot))
        done[i] += 1
        most = max(most, abs(done[i] - weights[i] / total * (slot + 1)))
    return max(most, *(abs(n - w / total * slots) for n, w in zip(done, weights)))


@pytest.mark.parametrize("seed", range(5))
def test_no_source_strays_by_a_block(seed):
    rng = random.Random(seed)
    weights = [rng.random() ** 3 for _ in range(rng.randrange(1, 30))]
    assert strays([10 ** 6] * len(weights), weights, 50_000) < 1


def test_long_mixtures_and_thousands_of_sources_keep_their_weights():
    assert strays([10 ** 7] * 20, [0.5 ** 0.5] + [0.04 ** 0.5] * 19, 200_000) < 1
    assert strays([10 ** 6] * 3001, [3000.0] + [1.0] * 3000, 50_000) < 1


@pytest.mark.parametrize("length", [37, 1000])
def test_no_source_strays_by_two_halves_across_stretches(monkeypatch, length):
    monkeypatch.setattr(mixing, "STRETCH", length)
    rng = random.Random(length)
    for n in (2, 3, 5, 20, 300):
        for power in (0, 1, 4):
            weights = [rng.random() ** power + 1e-6 for _ in range(n)]
            assert strays([10 ** 6] * n, weights, 20_000) < 2
    assert strays([10 ** 6] * 3001, [3000.0] + [1.0] * 3000, 20_000) < 2


def test_stretches_serve_every_block_once(monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH", 50)
    rng = random.Random(6)
    blocks, weights = [rng.randrange(0, 90) for _ in range(40)], [rng.choice([0, rng.random()]) for _ in range(40)]
    order = list(mixing.served(blocks, weights))
    assert [order.count(i) for i in range(40)] == blocks


def test_sources_that_end_leave_the_others_in_proportion():
    rng = random.Random(8)
    blocks, weights = [rng.randrange(1, 100) for _ in range(50)], [rng.random() for _ in range(50)]
    order = list(mixing.served(blocks, weights))
    assert [order.count(i) for i in range(50)] == blocks
    done, time = [0] * 50, 0.0
    for i in order:
        done[i] += 1
        slot = sum(done)
        while True:  # the time at which the ideal has served as many blocks
            left = [w for n, w in zip(blocks, weights) if w * time < n]
            short = slot - sum(min(w * time, n) for n, w in zip(blocks, weights))
            if short < 1e-9 or not left:
                break
            time += short / sum(left)
        assert all(abs(d - min(w * time, n)) < 1 + 1e-6 for d, n, w in zip(done, blocks, weights))


@pytest.mark.parametrize("length", [60, 1 << 18])
def test_every_row_gets_a_place_of_its_own(spark, monkeypatch, length):
    monkeypatch.setattr(mixing, "STRETCH", length)
    monkeypatch.setattr(mixing, "RUN", 16)
    sources = ["a"] * 700 + ["b"] * 200 + ["c"] * 90 + [None] * 9 + ["late"] * 11
    docs = spark.createDataFrame(list(enumerate(sources)) + [(0, "a")], "doc_id long, source string").selectExpr("*", "0 as first", "1 as name")
    rows = mixing.mix(docs, {"a": 0.5, "b": 0.3, "c": 0.2}, block_rows=4).collect()
    assert len(rows) == len(sources) + 1
    assert len({r.place for r in rows}) == len(rows)
    blocks = sorted({(r.slot, r.source) for r in rows}, key=lambda b: b[0])
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    first = [source for _, source in blocks[:100]]
    assert abs(first.count("a") - 50) <= 1 and abs(first.count("b") - 30) <= 1
    assert {source for _, source in blocks[-6:]} == {None, "late"}
    assert mixing.mix(docs.limit(0)).count() == 0


def test_texts_are_shuffled_once_for_their_places(spark, scratch):
    docs = spark.range(300).selectExpr("id as doc_id", "cast(id % 3 as string) as source", "repeat('x', 9) as text")
    docs.write.parquet(f"{scratch}/docs")
    plan = mixing.mix(spark.read.parquet(f"{scratch}/docs"))._jdf.queryExecution().executedPlan().toString()
    # Above the first scan, that of the texts, stand only the steps that its rows go through.
    assert plan.split("FileScan")[0].count("Exchange hashpartitioning") == 1


def test_files_follow_the_mixture(spark, scratch):
    docs = spark.range(300).selectExpr("id as doc_id", "cast(id % 3 as string) as source", "'x' as place")
    out = mixing.mixed_layout(docs)
    assert out.columns == docs.columns
    assert out.count() == 300
