"""Removal of repeated lines against a brute-force version."""

import random

from playlog.llm.lines import SPACE, SortedRuns, drop_repeated_lines


def brute_force(docs, min_chars, min_docs):
    fold = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    holders = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(fold(line), set()).add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        stays = [
            line
            for line in lines
            if len(fold(line)) < min_chars or len(holders[fold(line)]) < min_docs or max(holders[fold(line)]) == doc_id
        ]
        out.append((doc_id, "\n".join(stays), len(lines), len(lines) - len(stays)))
    return out


def test_equals_brute_force(spark):
    # made-up lines: some are shared by most documents, some differ in case, accents or spaces at their ends
    rng = random.Random(3)
    pool = [f"Shared line {i} ÉÀ" for i in range(12)] + [f"  SHARED line {i} ÉÀ\t" for i in range(12)] + ["", "x", "shared LINE 3 éà"]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(12)))) for i in range(60)]
    docs += [(100, None), (101, "\n\n"), (102, "Shared line 1 ÉÀ\nShared line 1 ÉÀ")]
    docs += [docs[5], docs[5]]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for min_chars, min_docs in ((10, 5), (1, 2), (15, 30)):
        found = drop_repeated_lines(df, min_chars, min_docs, batches=6)
        got = sorted(tuple(r) for r in found.select("doc_id", "text", "n_lines", "n_dropped").collect())
        assert got == sorted(brute_force(docs, min_chars, min_docs))


def test_odd_rows(spark, odd_docs, no_docs):
    found = drop_repeated_lines(odd_docs, min_chars=10, min_docs=2)
    assert found.count() == odd_docs.count()
    assert found.columns == [*odd_docs.columns, "n_lines", "n_dropped"]
    assert {r.n_dropped for r in found.where("doc_id = 7").collect()} == {2}
    assert found.where("doc_id = 8").first().n_dropped == 0
    assert drop_repeated_lines(no_docs).count() == 0
    nameless = spark.createDataFrame([(None, "same text here")] * 9, "doc_id long, text string")
    assert drop_repeated_lines(nameless, 5, 2).where("n_dropped = 0").count() == 9


def test_runs_keep_the_first_row_of_each_hash(spark):
    seen = SortedRuns(spark, fan=3)
    for i in range(11):
        seen.add(spark.range(i * 5, i * 5 + 20).selectExpr("id AS hash", "0L AS hash2", f"{i} AS batch"))
        assert all(len(level) < 3 for level in seen.levels)
    rows = {r.hash: r.batch for r in seen.close().collect()}
    assert rows == {h: max(0, (h - 15) // 5) for h in range(70)}
