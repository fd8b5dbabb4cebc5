"""Recall against brute force, and odd vectors."""

import numpy as np
import pytest

from playlog.llm import neighbours
from playlog.llm.neighbours import nearest_neighbours

EVERY_50TH = "vec_id % 50 = 0"


def brute(vectors, k=5):
    ids = np.array([r.vec_id for r in vectors])
    x = np.array([r.embedding for r in vectors], float)
    size = np.linalg.norm(x, axis=1)
    out = {}
    for i in np.flatnonzero(ids % 50 == 0):
        score = (x @ x[i]) / (size * size[i])
        order = [j for j in np.lexsort((ids, -np.round(score, 12))) if ids[j] != ids[i]][:k]
        out[int(ids[i])] = [(int(ids[j]), score[j]) for j in order]
    return out


def as_lists(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_recall_with_partitions(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    expected = brute(vectors.collect())
    got = as_lists(nearest_neighbours(vectors, EVERY_50TH, sample_rows=1500, partition_rows=200))
    hits = sum(len({i for i, _ in expected[q]} & {i for i, _ in got[q]}) for q in expected)
    assert hits / sum(map(len, expected.values())) >= 0.9


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_small_tables_are_partitioned_too(spark, data_root, monkeypatch, size):
    made = []
    fit = neighbours.fit_partitions
    monkeypatch.setattr(neighbours, "fit_partitions", lambda sample, parts, *rest: made.append(parts) or fit(sample, parts, *rest))
    vectors = spark.read.parquet(f"{data_root}/{size}/embeddings.parquet")
    expected, got = brute(vectors.collect()), as_lists(nearest_neighbours(vectors, EVERY_50TH))
    hits = sum(len({i for i, _ in expected[q]} & {i for i, _ in got[q]}) for q in expected)
    assert hits / sum(map(len, expected.values())) >= 0.9
    assert made and made[0] >= 4


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (50, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0])]
    rows += [(5, [float("inf"), 1.0])] + [(10 + i, [1.0, 1.0]) for i in range(9)] + [(100, [0.0, -3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = as_lists(nearest_neighbours(vectors, EVERY_50TH))
    assert [i for i, _ in got[0]] == [50, 10, 11, 12, 13] and [i for i, _ in got[50]] == [0, 10, 11, 12, 13]
    assert [i for i, _ in got[100]] == [0, 50, 10, 11, 12]
    assert abs(got[0][1][1] - 0.5**0.5) < 1e-15
    few = as_lists(nearest_neighbours(vectors.where("vec_id in (0, 50, 1)"), EVERY_50TH))
    assert few == {0: [(50, 1.0)], 50: [(0, 1.0)]}
    assert nearest_neighbours(vectors.where("vec_id < 0"), EVERY_50TH).collect() == []


def test_blocks_of_queries_and_rows_give_the_same_result(spark, data_root, monkeypatch):
    vectors = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    search = lambda: as_lists(nearest_neighbours(vectors, "vec_id % 5 = 0", sample_rows=400, partition_rows=100))
    whole = search()
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 17)
    split = search()
    assert {q: [i for i, _ in found] for q, found in split.items()} == {q: [i for i, _ in found] for q, found in whole.items()}
