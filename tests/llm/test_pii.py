"""Spans of personal data against Python's regular expressions, labelers, and masking."""

import re

from pyspark.sql import functions as F

from playlog.llm import pii

# all addresses, numbers and tokens here are made up
TEXTS = [
    None,
    "",
    "write to a.b@mail.example or c@x, d@e.f_g@h.i now",
    "from 10.0.0.1, 300.1.1.1, 001.2.3.4 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 or 41111111111111111111",
    "call +1 (524) 555-7373 or +12 or +49 30 1234567890123456",
    "éé 🎵 ünï x@y.zz 🎵 +1 555 0100 22",
    "1 2 3 4 5 6 7 8 9 " * 3000,
    "a" * 50_000 + " " + "b." * 20_000 + "@",
    "7 " * 40 + "+ + +1",
]


def luhn(digits):
    each = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in each) % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m[0])]


def test_base_spans_match_plain_patterns(spark, documents):
    made_up = spark.createDataFrame(list(enumerate(TEXTS[:8] + TEXTS[9:])), "doc_id long, text string")
    for docs in (made_up, documents):
        text = F.coalesce("text", F.lit(""))
        for r in docs.select("text", pii.base_spans(text).alias("spans")).collect():
            assert [tuple(s) for s in r.spans] == plain(r.text), (r.text or "")[:200]


def test_long_runs_are_not_tried_at_every_character(spark):
    docs = spark.createDataFrame([(1, TEXTS[8])], "doc_id long, text string")
    assert docs.select(F.size(pii.base_spans(F.col("text")))).first()[0] == 0


def test_many_matches_in_one_text(spark):
    """Positions stay right over tens of thousands of matches, in time that grows with the text."""
    n = 30_000
    docs = spark.createDataFrame([(1, "é 10.0.0.1 id AB12CD34EF " * n)], "doc_id long, text string")
    found = pii.find_personal_data(docs, pii.SpanModel(1.0, {"-": 0.0})).select("spans").first()[0]
    assert [(s.start, s.end) for s in found[:n]] == [(25 * i + 2, 25 * i + 10) for i in range(n)]
    assert [(s.start, s.end) for s in found[n:]] == [(25 * i + 14, 25 * i + 24) for i in range(n)]


def test_classifier_adds_tokens_and_keeps_base_spans(documents, odd_docs, no_docs):
    model = pii.fit_span_model(documents)
    found = pii.find_personal_data(documents, model).collect()
    tokens = total = 0
    for r in found:
        spans = [tuple(s) for s in r.spans]
        assert spans[: len(r.base_spans)] == [tuple(s) for s in r.base_spans]
        for m in re.finditer(r'token = "([0-9a-f]{40})"', r.text or ""):
            total += 1
            tokens += (4, *m.span(1)) in spans
    assert total and tokens == total
    assert len(pii.find_personal_data(odd_docs, model).collect()) == odd_docs.count()
    assert pii.find_personal_data(no_docs, pii.fit_span_model(no_docs)).collect() == []


def test_names_addresses_and_grouped_identifiers(spark, documents):
    # all names, addresses, numbers and passwords here are made up
    planted = [
        ("set password={} and go", "hunter2x", "secret"),
        ("IBAN {} was charged", "DE89 3704 0044 0532 0130 00", "secret"),
        ("yesterday {} came by", "Alice Quillfeather", "name"),
        ("ask Mr. {} about it", "Zebulon Quick", "name"),
        ("she lives at {} now", "12 Old Mill Road", "address"),
        ("er wohnt in der {} dort", "Lindenstraße 5", "address"),
    ]
    rows = [(-1 - i, text.format(value)) for i, (text, value, _) in enumerate(planted)]
    rows += [(-100, "see page 1234567 and version 2.10.4567 in 10 20 30 boxes")]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = pii.find_personal_data(docs, pii.fit_span_model(docs)).where("doc_id < 0").collect()
    got = {r.doc_id: [(pii.KINDS[s.kind], r.text[s.start : s.end]) for s in r.spans] for r in found}
    assert got == {-100: [], **{-1 - i: [(kind, value)] for i, (_, value, kind) in enumerate(planted)}}


def test_masking(spark):
    docs = spark.createDataFrame([(1, "🎵 to x@y.zz, +1 555 0100 22."), (2, None), (3, "clean")], "doc_id long, text string")
    found = pii.find_personal_data(docs, pii.SpanModel(0.0, {}))
    masked = [r[0] for r in found.orderBy("doc_id").select(pii.masked(F.col("text"), F.col("spans"))).collect()]
    assert masked == ["🎵 to <EMAIL>, <PHONE>.", None, "clean"]


def test_reliabilities_follow_agreement():
    votes = {(1, 1, 0): 80, (-1, -1, 0): 200, (1, -1, 1): 5, (0, 0, 0): 10}
    truth = pii.label_reliability(votes)
    assert truth[(1, 1, 0)] > 0.9 > 0.1 > truth[(-1, -1, 0)]
