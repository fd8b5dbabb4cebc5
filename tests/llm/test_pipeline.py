"""Stages of the corpus pipeline."""

from pyspark.sql import functions as F

import corpus_pipeline
from playlog.session import work_path


def test_texts_in_several_languages_stay(spark, documents):
    whole = {r.lang: r.text for r in documents.where("lang is not null and n_chars > 2000").collect()}
    assert len(whole) > 2
    mixed = "\n".join(text[:1000] for _, text in sorted(whole.items())[:3])
    rows = [(-1, mixed, None, "a", len(mixed)), (-2, "1234 !!! 5678", None, "a", 13)]
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = documents.select(*columns).union(spark.createDataFrame(rows, documents.select(*columns).schema))
    kept = corpus_pipeline.identify_language(spark, docs, "").where("doc_id < 0").collect()
    assert [r.doc_id for r in kept] == [-1] and kept[0].lang in whole


def test_all_stages_on_odd_rows(spark, odd_docs, no_docs):
    # further made-up rows with personal data, so that every stage has something to do
    more = [(20 + i, f"Write to person{i}@mail.example about the plan number {i}. " * (i + 1), "en", "ab"[i % 2]) for i in range(12)]
    more = spark.createDataFrame(more, "doc_id long, text string, lang string, source string")
    clashing = [c for c in odd_docs.columns if c not in more.columns]
    docs = odd_docs.unionByName(more.select("*", *(F.lit("y").alias(c) for c in clashing))).withColumn("n_chars", F.length("text").cast("long"))
    given = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        path = work_path(spark, "stage")
        stage(spark, docs, "").write.parquet(path)
        out = spark.read.parquet(path)
        if name != "packing":
            assert out.columns == docs.columns, name
        rows = out.collect()
        assert rows and {r.doc_id for r in rows} <= given, name
        if name == "near-duplicates":
            assert [r.doc_id for r in rows].count(7) == 1 and 8 not in {r.doc_id for r in rows}
        if name == "personal data":
            assert not any("@mail.example" in r.text for r in rows)
        docs = out
    assert {r.doc_tokens > 0 for r in rows} == {True}


def test_empty_table(spark, no_docs):
    docs = no_docs.withColumn("n_chars", F.lit(0).cast("long"))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
