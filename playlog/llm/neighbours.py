"""Approximate nearest neighbours through learned partitions.

A neighbour graph over a bounded sample is cut into equal parts with few edges
between them, and a small network learns to tell a vector's part from its
components.  It places every row in a partition and routes each query to its
most probable ones, where the exact cosine ranks the candidates.  How many
partitions a query visits follows from the recall reached on sample vectors
that took no part in the training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that train the partitions, and the most partitions that so many can tell apart.
SAMPLE_ROWS = 8192
MOST_PARTITIONS = 256
#: Most rows, and most queries, that one task compares with each other (on average of a hash).
BLOCK_ROWS = 8192


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _nearest(queries: np.ndarray, rows: np.ndarray, k: int, first: int | None = None) -> np.ndarray:
    """Positions of the k rows with the largest cosine; ``first``: the queries are rows themselves, from there on."""
    found = []
    for at in range(0, len(queries), 512):
        score = queries[at : at + 512] @ rows.T
        if first is not None:
            own = np.arange(len(score))
            score[own, first + at + own] = -np.inf
        found.append(np.argpartition(-score, min(k, score.shape[1] - 1), axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(neighbours: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cuts a neighbour graph into equal parts (a power of two) by repeated bisection.

    Each bisection orders the nodes by the graph's slowest-mixing direction and
    splits them in the middle, then swaps the pairs of nodes that have more
    neighbours on the other side.
    """
    part = np.zeros(len(neighbours), np.int64)
    edge_from = np.repeat(np.arange(len(neighbours)), neighbours.shape[1])
    edge_to = neighbours.ravel()
    width = 1
    while width < parts:
        inside = part[edge_from] == part[edge_to]
        a, b = edge_from[inside], edge_to[inside]
        degree = np.bincount(a, minlength=len(part)) + np.bincount(b, minlength=len(part)) + 1.0
        size = np.bincount(part, minlength=width)
        value = rng.standard_normal(len(part))
        for _ in range(60):
            moved = value + np.bincount(a, value[b], len(part)) + np.bincount(b, value[a], len(part))
            value = 0.5 * value + 0.5 * moved / degree
            value -= (np.bincount(part, value, width) / size)[part]
            value /= np.sqrt(np.bincount(part, value**2, width) / size)[part] + 1e-12
        order = np.lexsort((value, part))
        rank = np.empty(len(part), np.int64)
        rank[order] = np.arange(len(part)) - np.repeat(np.cumsum(size) - size, size)
        side = (rank >= (size[part] // 2)).astype(np.int64)
        for _ in range(4):
            other = np.bincount(a, side[b] != side[a], len(part)) + np.bincount(b, side[b] != side[a], len(part))
            gain = 2 * other - degree + 1
            for p in range(width):
                left, right = (np.flatnonzero((part == p) & (side == s)) for s in (0, 1))
                left, right = left[np.argsort(-gain[left])], right[np.argsort(-gain[right])]
                n = min(len(left), len(right))
                # half of the promising pairs at a time, as neighbours that swap together gain nothing
                swap = np.flatnonzero(gain[left[:n]] + gain[right[:n]] > 0)[: max(1, n // 8)]
                side[left[swap]], side[right[swap]] = 1, 0
        part = 2 * part + side
        width *= 2
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives the probability of each partition."""

    hidden: np.ndarray
    output: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        inner = np.maximum(np.c_[x, np.ones(len(x))] @ self.hidden, 0)
        odds = np.c_[inner, np.ones(len(x))] @ self.output
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_router(x: np.ndarray, wanted: np.ndarray, rng: np.random.Generator, width: int = 128, epochs: int = 25) -> Router:
    """Trains the network on unit vectors and the shares of the partitions among their neighbours."""
    weights = [
        rng.standard_normal((x.shape[1] + 1, width)) * np.sqrt(2 / x.shape[1]) * np.sqrt(x.shape[1]) ** 0.5,
        np.zeros((width + 1, wanted.shape[1])),
    ]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            pick = order[at : at + 256]
            step += 1
            outer = np.c_[x[pick], np.ones(len(pick))]
            inner = np.maximum(outer @ weights[0], 0)
            full = np.c_[inner, np.ones(len(pick))]
            error = (Router(*weights).probabilities(x[pick]) - wanted[pick]) / len(pick)
            back = (error @ weights[1][:-1].T) * (inner > 0)
            for i, gradient in enumerate((outer.T @ back, full.T @ error)):
                first[i] += 0.1 * (gradient - first[i])
                second[i] += 0.001 * (gradient**2 - second[i])
                scale = np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8
                weights[i] -= 0.003 * first[i] / (1 - 0.9**step) / scale
    return Router(*weights)


def fit_partitions(sample: np.ndarray, parts: int, k: int, recall: float, seed: int = 3) -> tuple[Router, int]:
    """The router, and the number of partitions a query must visit to reach the recall on held-out sample vectors."""
    rng = np.random.default_rng(seed)
    x = _unit(sample)[rng.permutation(len(sample))]
    held = len(x) // 8
    base = x[held:]
    neighbours = _nearest(base, base, 10, first=0)
    part = balanced_parts(neighbours, parts, rng)
    wanted = np.zeros((len(base), parts))
    for column in (np.arange(len(base))[:, None], neighbours):
        for j in range(column.shape[1]):
            np.add.at(wanted, (np.arange(len(base)), part[column[:, j]]), 1 / (1 + neighbours.shape[1]))
    router = fit_router(base, wanted, rng)
    own = router.probabilities(base).argmax(axis=1)
    order = np.argsort(-router.probabilities(x[:held]), axis=1)
    visit = np.argsort(order, axis=1)  # when a query visits each partition
    nearest = _nearest(x[:held], base, k)
    when = np.take_along_axis(visit, own[nearest], axis=1)
    reached = [(when < probes).mean() for probes in range(1, parts + 1)]
    return router, int(np.argmax(np.array(reached) >= recall)) + 1


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: str,
    k: int = 5,
    recall: float = 0.97,
    sample_rows: int = SAMPLE_ROWS,
    partition_rows: int | None = None,
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k rows nearest to each query by cosine.

    ``vectors`` needs vec_id and embedding (an array of numbers, all of one
    length); ``queries`` is an SQL condition that picks the query rows.  Every row
    other than the query's own is a candidate; ties go to the smaller vec_id.
    Vectors that are null, zero, or hold null or non-finite components take no
    part.  A query gets fewer rows only if there are fewer candidates.

    At most ``sample_rows`` vectors, chosen by a hash, train the partitions;
    every row is indexed.  A partition holds ``partition_rows`` on average, by
    default four times the square root of all rows, so that the work of choosing
    partitions and that of searching them grow alike.  Of equal vectors, no result can hold more than the
    k + 1 smallest ids, so the others are left out before any comparison.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.expr(queries).alias("asks"))
    rows = rows.where(_usable(F.col("embedding")))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = rows.select("vec_id", "embedding").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    asking = rows.where("asks").select("vec_id", "embedding")

    n, n_asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    partition_rows = partition_rows or max(1, 4 * math.isqrt(n))
    parts = 1 << max(0, min(MOST_PARTITIONS, n // partition_rows).bit_length() - 1)
    router, probes = None, 1
    if parts > 1:
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
        flat = sample["embedding"].combine_chunks()
        router, probes = fit_partitions(flat.flatten().to_numpy().reshape(len(flat), -1), parts, k, recall)

    def route(visits: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                flat = batch.column("embedding")
                x = _unit(flat.flatten().to_numpy().reshape(len(flat), -1))
                chance = router.probabilities(x) if router else np.ones((len(x), 1))
                order = np.argsort(-chance, axis=1, kind="stable")[:, :visits].astype(np.int32)
                at = pa.array(np.arange(len(order) + 1) * order.shape[1], pa.int32())
                parts_of = pa.ListArray.from_arrays(at, pa.array(order.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), flat, parts_of], names=["vec_id", "embedding", "parts"]
                )

        return run

    schema = "vec_id long, embedding array<double>, parts array<int>"
    placed = indexed.select("vec_id", "embedding").mapInArrow(route(1), schema).withColumn("part", F.col("parts")[0])
    sizes = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}
    blocks = [max(1, -(-sizes.get(p, 0) // BLOCK_ROWS)) for p in range(parts)]
    # a partition with too few rows for k results adds the next ones to every query that visits it
    if min((sizes.get(p, 0) for p in range(parts)), default=0) <= k:
        probes = max(probes, min(parts, probes + sum(sizes.get(p, 0) <= k for p in range(parts))))
    routed = asking.mapInArrow(route(probes), schema).select("vec_id", "embedding", F.explode("parts").alias("part"))
    turns = [1] * parts
    if n_asking > BLOCK_ROWS:
        for r in routed.groupBy("part").count().collect():
            turns[r["part"]] = -(-r["count"] // BLOCK_ROWS)

    # every block of a partition's rows meets every block of the queries that visit it
    own = lambda counts, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.get(F.array(*map(F.lit, counts)), "part"))
    each = lambda counts: F.explode(F.sequence(F.lit(0), F.get(F.array(*map(F.lit, counts)), "part") - 1).cast("array<long>"))
    held = placed.withColumn("block", own(blocks, 0)).withColumn("turn", each(turns))
    routed = routed.withColumn("turn", own(turns, 1)).withColumn("block", each(blocks))

    def compare(some: pa.Table, candidates: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if len(some) and len(candidates):
            matrix = lambda t: t["embedding"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            x, y = matrix(some), matrix(candidates)
            ids, others = some["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
            length_x, length_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
            for at in range(0, len(x), 256):
                rough = (x[at : at + 256] / length_x[at : at + 256, None]) @ (y / length_y[:, None]).T
                rough[ids[at : at + 256, None] == others[None, :]] = -np.inf
                last = np.partition(rough, max(0, rough.shape[1] - k), axis=1)[:, max(0, rough.shape[1] - k)]
                i, j = np.nonzero((rough >= last[:, None] - 1e-9) & (rough > -np.inf))
                score = np.einsum("ij,ij->i", x[at + i], y[j]) / (length_x[at + i] * length_y[j])
                order = np.lexsort((others[j], -score, i))
                i, j, score = i[order], j[order], score[order]
                rank = np.arange(len(i)) - np.searchsorted(i, i)
                for held_values, v in zip(out, (ids[at + i], others[j], score)):
                    held_values.append(v[rank < k])
        kinds = (np.int64, np.int64, np.float64)
        columns = [pa.array(np.concatenate([np.zeros(0, t), *v]).astype(t)) for v, t in zip(out, kinds)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    found = (
        routed.groupBy("part", "block", "turn")
        .cogroup(held.select("part", "block", "turn", "vec_id", "embedding").groupBy("part", "block", "turn"))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
