"""Repeated passages against a plain search of every window."""

import random

import numpy as np

from tallyho.llm import passages


def plain(rows, window):
    """(words, words removed, text left) of each document, by looking up every window."""
    seen, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i:i + window]), (doc, i)) != (doc, i):
                gone.update(range(i, i + window))
        out[doc] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def made_up(seed, n=300):
    """Documents that share passages of all lengths, repeat themselves or are copies."""
    rng = random.Random(seed)

    def word():
        return rng.choice("abcdefghij") + str(rng.randrange(30))

    shared = [[word() for _ in range(rng.randrange(3, 80))] for _ in range(12)]
    rows = []
    for i in range(n):
        words = []
        for _ in range(rng.randrange(6)):
            words += rng.choice([*shared, [word() for _ in range(rng.randrange(40))], ["la"] * rng.randrange(30)])
        rows.append((i, rng.choice([" ", "\n", "\t \x0b"]).join(words)))
    return rows + [(n, None), (n + 1, ""), (n + 2, " \n"), (n + 3, rows[5][1]), (n + 4, "no break " * 9000), (-7, rows[9][1])]


def test_removed_words_equal_those_of_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(passages, "CHUNK_BYTES", 9000)
    rows = made_up(2)
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).selectExpr("*", "1 as id", "2 as start", "3 as block")
    for window in (20, 7):
        found = {r.id: (r.n_words, r.n_removed, r.text) for r in passages.remove_repeated_passages(docs, window).collect()}
        assert found == plain(rows, window)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (None, text), (None, None), (2, "x " + text), (2, "other text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.id or 0, r.n_words, r.n_removed, r.text) for r in passages.remove_repeated_passages(docs).collect())
    # The one without an id comes first, so it keeps the passage.
    assert found == [(0, 0, 0, ""), (0, 30, 0, text), (1, 30, 30, ""), (1, 30, 30, ""), (2, 2, 0, "other text"), (2, 31, 30, "x")]
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_hashes_of_stretches():
    values = np.random.default_rng(1).integers(0, 99, 200).astype(np.uint64)
    for length in (1, 2, 3, 8, 13, 20):
        least = passages.over_stretches(values, length, np.minimum)
        assert least.tolist() == [min(values[i:i + length]) for i in range(len(values) - length + 1)]
        hashes = passages.over_stretches(values, length, passages.joined)
        again = passages.over_stretches(values[7:7 + length], length, passages.joined)
        assert len(hashes) == len(values) - length + 1 and hashes[7] == again[0]
        assert len(set(hashes.tolist())) == len({tuple(values[i:i + length]) for i in range(len(hashes))})
