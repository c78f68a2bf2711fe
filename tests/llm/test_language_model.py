"""Scores against plain counts of word pairs, and whether they separate two kinds of text."""

import math
import random
from collections import Counter

import pytest

from tallyho.llm import language_model


def made_up(rng, good):
    words = ["measure", "history", "careful", "garden", "reason"] if good else ["!!!", "buy", "WIN", "click", "$$$", "now"]
    return " ".join(rng.choices([*words, "the", "a"], k=rng.randrange(20, 60)))


def pairs(text):
    words = (text or "").encode().lower().split()
    return Counter(zip([None, *words], words))


def plain(rows, wanted):
    """Words and both losses of each document, by counting all pairs in one place."""
    u, every, target = language_model.UNSEEN, Counter(), Counter()
    for doc, text in rows:
        every.update(pairs(text))
        if doc in wanted:
            target.update(pairs(text))
    b, t = every.total(), target.total()
    out = {}
    for doc, text in rows:
        own, near, far = pairs(text), 0.0, 0.0
        for pair, n in own.items():
            near -= n * math.log2((target[pair] - n * (doc in wanted) + u) / (t + u * b))
            far -= n * math.log2(((every[pair] - n) * t / b + u) / (t + u * b))
        out[doc] = (own.total(), near / own.total(), far / own.total()) if own else (0, None, None)
    return out


def test_losses_equal_those_of_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(language_model, "BLOCK_PAIRS", 700)
    monkeypatch.setattr(language_model, "ASKING", 3)
    rng = random.Random(3)
    # Made-up texts: odd ones, a very long one, and two scripts that few others use.
    rows = [(i, made_up(rng, i % 2 == 0)) for i in range(200)] + [
        (900, None), (901, ""), (902, " \n"), (903, "слово дело слово"), (904, "漢字 仮名 漢字"), (905, "слово дело"), (906, "long text " * 9000)]
    wanted = {*range(0, 150, 2), 905}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).selectExpr("*", "true as wanted", "1 as id", "2 as chunk")
    marks = spark.createDataFrame([(i,) for i in wanted] * 2 + [(12345,)], "doc_id long")
    found = {r.id: r for r in language_model.cross_entropy_difference(docs, marks).collect()}
    expected = plain(rows, wanted)
    assert found.keys() == expected.keys()
    for doc, (tokens, near, far) in expected.items():
        assert found[doc].tokens == tokens
        if tokens:
            assert found[doc].target_loss == pytest.approx(near, abs=1e-4) and found[doc].background_loss == pytest.approx(far, abs=1e-4)
        else:
            assert found[doc].score is None
    assert abs(found[903].score - found[904].score) > 0.5
    # The second half of the wanted kind was not named as wanted.
    assert max(found[i].score for i in range(150, 200, 2)) < min(found[i].score for i in range(151, 200, 2))


def test_repeated_rows_and_no_wanted_texts(spark):
    docs = spark.createDataFrame([("a", "one two"), ("a", "one two"), (None, "one three")], "doc_id string, text string")
    found = language_model.cross_entropy_difference(docs, docs.limit(0)).collect()
    assert sorted(str(r.id) for r in found) == ["None", "a", "a"]
    assert len({r.target_loss for r in found}) == 1 and len({r.background_loss for r in found}) == 2
    assert language_model.cross_entropy_difference(docs.limit(0), docs).count() == 0
