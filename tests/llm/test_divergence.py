"""Divergence of sources against a plain count of every term."""

import random
import re
from collections import Counter, defaultdict

from tallyho.llm import divergence


def plain(rows, min_docs, top):
    """The expected rows, in whole numbers of any size."""
    used, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]
        used[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = []
    for lang in used.keys() | {g[0] for g in counts}:
        kept = [t for t, n in used[lang].items() if n >= min_docs]
        own = {s: {t: c[t] for t in kept} for (la, s), c in counts.items() if la == lang}
        whole = {t: sum(c[t] for c in own.values()) for t in kept}

        def share(c, t):
            return 1 + 10 ** 9 * (c[t] + 1) // (sum(c.values()) + len(kept))

        for source, c in own.items():
            pairs = [(-sum((share(c, t) - share(d, t)) ** 2 // share(d, t) for t in kept), o) for o, d in own.items() if o != source]
            terms = [(-((share(c, t) - share(whole, t)) ** 2 // share(whole, t)), t) for t in kept if c[t] and share(c, t) > share(whole, t)]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


def test_shares_and_terms_equal_those_of_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_TERMS", 40)
    monkeypatch.setattr(divergence, "PASS_BYTES", 4000)
    monkeypatch.setattr(divergence, "HELD_TERMS", 300)
    monkeypatch.setattr(divergence, "HELD_SLOTS", 500)
    rng = random.Random(3)
    # Made-up terms: several scripts, mixed case, very long ones, and separators of all kinds.
    words = [rng.choice(["wort", "Été", "слово", "漢字", "x" * 99, "A"]) + "".join(rng.choices("abcDEé", k=2)) for _ in range(500)]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]),
             rng.choice([" ", "-", "1\n", "[_]"]).join(rng.choices(words, weights=range(500), k=rng.randrange(60)))) for _ in range(400)]
    rows += [("fr", "a", "once only"), ("fr", "b", None), ("fr", None, "12 34"), ("it", "a", "")] + rows[:5]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4).selectExpr("*", "1 as term", "2 as shard")
    found = divergence.source_divergence(docs, min_docs=3, top=15)
    assert sorted(tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()) == plain(rows, 3, 15)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_perfect_hash_finds_its_terms_only():
    keys = [f"term{i}".encode() for i in range(5000)]
    made, slots = divergence.PerfectHash.of(keys)
    assert sorted(slots.tolist()) == list(range(5000))
    assert made.find(keys).tolist() == slots.tolist()
    assert set(made.find([f"other{i}".encode() for i in range(5000)]).tolist()) == {-1}
