"""Every order of the filters against filters applied one after another."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from tallyho.llm import filter_audit, queries


def applied(docs, fails, marks):
    """Rows of the audit by applying the filters of each order to the documents of a part."""
    names, rows = sorted(fails), []
    for order in permutations(names):
        left = list(docs)
        for step, name in enumerate(order, 1):
            gone = [d for d in left if fails[name](d)]
            left = [d for d in left if not fails[name](d)]
            every = [d for d in docs if fails[name](d)]
            alone = [d for d in every if not any(fails[n](d) for n in names if n != name)]
            rows.append(("".join(order), step, name, len(left), len(gone), len(every) - len(gone), len(alone),
                         *(sum(map(mark, gone)) for mark in marks)))
    total = {name: sum(r[4] for r in rows if r[2] == name) for name in names}
    return sorted(r + (total[r[2]],) for r in rows)


def test_neighbour_swaps_visit_every_order():
    for n in range(1, 6):
        order, seen = list(range(n)), set()
        for at in [None, *filter_audit.neighbour_swaps(n)]:
            if at is not None:
                order[at:at + 2] = order[at + 1], order[at]
            seen.add(tuple(order))
        assert len(seen) == len(filter_audit.neighbour_swaps(n)) + 1 == len(list(permutations(range(n))))


def test_all_orders_equal_filters_applied_in_turn(spark):
    # Made-up documents: repeated texts across parts, null texts, parts and flags, and very long ones.
    rng = random.Random(4)
    rows = [(i, rng.choice(["en", "de", None]), rng.choice([None, "", "x" * 50_000, *map(str, range(40))]),
             rng.choice([True, False, None]), rng.choice([True, False])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, short boolean, odd boolean").selectExpr(
        "*", "1 as mask", "2 as copies", "3 as part")
    found = filter_audit.audit_filters(docs.repartition(5), {"S": F.col("short"), "O": F.col("odd")}, repeats="R",
                                       marks={"third": F.col("doc_id") % 3 == 0})
    firsts = {}
    for row in rows:
        firsts.setdefault(row[2] or "", row[0])
    fails = {"S": lambda d: bool(d[3]), "O": lambda d: d[4], "R": lambda d: firsts[d[2] or ""] != d[0]}
    for part in ("en", "de", ""):
        own = sorted((r.filter_order, r.step, r["filter"], r.kept, r.removed, r.redundant, r.unique_fails, r.lost_third, r.shapley)
                     for r in found.where(F.col("part") == part).collect())
        assert own == applied([r for r in rows if (r[1] or "") == part], fails, [lambda d: d[0] % 3 == 0])


def test_rows_without_repeats_filter_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, "en", "a")], "doc_id long, lang string, text string")
    first = filter_audit.audit_filters(docs, {"A": F.lit(False)}).collect()
    assert [(r.kept, r.removed) for r in first] == [(3, 0)]
    copies = filter_audit.audit_filters(docs, {}, repeats="R").collect()
    assert [(r.kept, r.removed) for r in copies] == [(1, 2)]
    assert filter_audit.audit_filters(docs.limit(0), {"A": F.lit(True)}, repeats="R").count() == 0


def test_filters_of_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "lang", "text").collect()
    labels = {r.doc_id: r for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    rows, firsts = [], {}
    for doc_id, lang, text in sorted((tuple(d) for d in docs), key=lambda d: d[0]):
        text = text or ""
        words = text.encode().split()
        label = labels.get(doc_id)
        rows.append({
            "lang": lang or "", "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in text for c in "#$%&*|"),
            "E": text in firsts, "good": bool(label and label.quality == 1), "toxic": bool(label and label.toxic == 1),
        })
        firsts.setdefault(text, doc_id)
    found = queries.filter_interactions(spark, odd_dir).collect()
    fails = {name: (lambda d, name=name: d[name]) for name in "ABCDE"}
    assert {r.part for r in found} == {r["lang"] for r in rows}
    for part in {r["lang"] for r in rows}:
        own = sorted((r.filter_order, r.step, r.filter_order[r.step - 1], r.kept, r.removed, r.redundant, r.unique_fails,
                      r.good_lost, r.toxic_lost, r.shapley) for r in found if r.part == part)
        assert own == applied([r for r in rows if r["lang"] == part], fails, [lambda d: d["good"], lambda d: d["toxic"]])
