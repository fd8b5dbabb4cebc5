"""Merkle manifests against a plain recursive version."""

import hashlib
import random

from pyspark.sql import functions as F

from playlog.llm.manifest import fold, merkle_manifest, proof_digest, row_digest


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(level):
    """Root of some nodes and the siblings of each, level by level."""
    where, paths = list(range(len(level))), [""] * len(level)
    while len(level) > 1:
        for leaf, i in enumerate(where):
            first = i // 3 * 3
            paths[leaf] += "".join(level[first:i] + level[i + 1 : first + 3])
        level = [H(*level[i : i + 3]) for i in range(0, len(level), 3)]
        where = [i // 3 for i in where]
    return level[0], paths


def brute_force(rows):
    groups = {}
    for doc_id, source, leaf in rows:
        groups.setdefault(source, []).append((doc_id, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf for _, leaf in sorted(groups[s])]) for s in names}
    root, tops = climb([trees[s][0] for s in names])
    return sorted(
        (doc_id, leaf, trees[s][0], root, H(path + top))
        for s, top in zip(names, tops)
        for (doc_id, leaf), path in zip(sorted(groups[s]), trees[s][1])
    )


def check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, leaf string")
    found = merkle_manifest(df, "source", "doc_id", "leaf")
    out = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")), fold(F.col("leaf"), F.col("path")).alias("folded"))
    got = out.collect()
    assert all(r.folded == r.root for r in got)
    assert sorted(tuple(r)[:5] for r in got) == brute_force(rows)


def test_equals_recursive_version(spark):
    rng = random.Random(5)
    rows = []
    # one source holds most rows; sizes around full blocks and single leaves
    for source, n in [("hot", 7000), (None, 82), ("", 81), ("a", 1), ("é", 2), ("z", 4), ("B", 243)]:
        rows += [(i * 3, source, H(str(source), str(i))) for i in range(n)]
    rng.shuffle(rows)
    check(spark, rows)


def test_single_row_and_many_sources(spark):
    check(spark, [(1, "a", H("x"))])
    check(spark, [(i, f"host{i % 90}", H(str(i))) for i in range(200)] + [(5, "host5", H("again"))] * 2)


def test_row_digest_tells_nulls_from_texts(spark):
    row = spark.createDataFrame([(7, None, "é")], "a long, b string, c string")
    assert row.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == H("1:7-2:é")


def test_odd_rows(spark, odd_docs, no_docs):
    leaf = row_digest(F.col("doc_id"), F.col("text"))
    found = merkle_manifest(odd_docs.withColumn("leaf", leaf), "source", "doc_id", "leaf")
    assert found.columns == [*odd_docs.columns, "leaf", "subroot", "root", "path"]
    assert found.count() == odd_docs.count() and found.select("root").distinct().count() == 1
    changed = found.withColumn("leaf", row_digest(F.col("doc_id"), F.concat(F.col("text"), F.lit(" "))))
    # a null text stays null, all others changed
    assert [r.doc_id for r in changed.where(fold(F.col("leaf"), F.col("path")) == F.col("root")).collect()] == [1]
    assert merkle_manifest(no_docs.withColumn("leaf", leaf), "source", "doc_id", "leaf").count() == 0
