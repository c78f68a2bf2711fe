"""The stages keep the documents' columns, and each one's decisions take effect."""

import corpus_pipeline
from tallyho.llm.tokens import encoder, tokenizer_file

# Made up for the test.
NOTICE = "This notice stands on every page of every site."


def test_stages_in_turn(spark):
    own = [f"Entry {i} tells of the river and {i * 7} boats near town {i * 31}, with their crews and {i + 5} dogs." for i in range(60)]
    rows = [(i, f"{t}\n{NOTICE}", "en", f"s{i % 12}", i) for i, t in enumerate(own)]
    rows += [(100, own[3], None, "s1", 0), (101, own[3], "en", "s2", 0), (102, "123 456", "en", "s2", 0), (103, None, "en", "s3", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns, name
    kept = kept.collect()
    assert {r.doc_id: r.text for r in kept} == dict(enumerate(own))
    packed = corpus_pipeline.packed_sequences(spark, spark.createDataFrame(kept, docs.schema), "").collect()
    assert sum(p.length for p in packed) == sum(len(encoder(tokenizer_file())(t)) + 1 for t in own)


def stored(spark, scratch, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_a_corpus_without_labels_passes(spark, scratch):
    rows = [(i, f"Report {i} on boat {i * 7} near town {i * 31}, its crew and {i + 5} dogs.", None, f"s{i % 3}", i) for i in range(40)]
    found = corpus_pipeline.run(spark, stored(spark, scratch, [*rows, (99, "12 34", None, "s1", 5)]))
    assert {r.doc_id for r in found.collect()} == set(range(40))


def test_an_empty_corpus_stays_empty(spark, scratch):
    assert corpus_pipeline.run(spark, stored(spark, scratch, [])).count() == 0


def test_missing_languages_are_filled_in(spark):
    texts = {"en": "the river and the boats of this town were there with their crew", "fr": "les bateaux de cette ville et leur rivière sont dans le port"}
    rows = [(i, f"{texts[lang]} {i}", None if i > 50 else lang, "s", 1) for i in range(60) for lang in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.with_a_language(spark, docs, "")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    found = kept.collect()
    assert len(found) == len(rows) and all(r.text.startswith(texts[r.lang]) for r in found)


def test_a_stopped_run_goes_on_after_its_last_stage(spark, scratch, monkeypatch):
    rows = [(i, f"Report {i} on boat {i * 7} near town {i * 31}, its crew and {i + 5} dogs.", "en", "s1", i) for i in range(20)]
    data, calls = stored(spark, scratch, rows), []
    stages = [(name, lambda *a, f=f, name=name: calls.append(name) or f(*a)) for name, f in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2])
    corpus_pipeline.run(spark, data, f"{scratch}/out")
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert corpus_pipeline.run(spark, data, f"{scratch}/out").select("doc_id").distinct().count() == 20
    assert calls == [name for name, _ in stages]
