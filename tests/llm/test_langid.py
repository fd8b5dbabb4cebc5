"""Held-out accuracy, mixed texts and odd rows."""

from playlog.llm.langid import UNKNOWN, detect_languages, train_languages


def test_held_out_accuracy(documents):
    model = train_languages(documents.where("doc_id % 3 > 0"))
    rows = detect_languages(documents.where("doc_id % 3 = 0"), model).collect()
    labelled = [r for r in rows if r.lang and r.text]
    assert sum(r.lang == r.lang_pred for r in labelled) / len(labelled) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixed_text_names_both_languages(spark, documents):
    model = train_languages(documents)
    whole = {r.lang: r.text for r in documents.where("lang in ('en', 'fr') and n_chars > 2000").collect()}
    both = spark.createDataFrame([(1, whole["en"][:1000] + "\n" + whole["fr"][:1000])], "doc_id long, text string")
    found = detect_languages(both, model).first()
    assert {x.lang for x in found.languages} == {"en", "fr"}
    assert all(0.3 < x.share < 0.7 for x in found.languages)


def test_every_language_of_a_text_is_named(spark, documents):
    model = train_languages(documents)
    whole = {r.lang: r.text for r in documents.where("lang is not null and n_chars > 2000").collect()}
    assert len(whole) > 3
    text = "\n".join(t[:1500] for t in whole.values())
    found = detect_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert {x.lang for x in found.languages} == set(whole)


def test_odd_rows(odd_docs, no_docs, documents):
    model = train_languages(documents)
    rows = detect_languages(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id for r in rows if r.lang_pred == UNKNOWN} == {1, 2, 3, 9}
    assert detect_languages(no_docs, model).collect() == []
    untrained = train_languages(no_docs)
    assert {r.lang_pred for r in detect_languages(odd_docs, untrained).collect()} == {UNKNOWN}
