"""Iterative graph computations as DataFrame joins and aggregates.

Each iteration is one join of the edge list with the current node values and
one grouped aggregate; the driver only reads a convergence scalar per round.
Node values are written to the shared folder every few rounds, which bounds the
plan and the lineage a lost executor would replay; older rounds are deleted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.session import WorkTables

CHECKPOINT_EVERY = 5


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every (src, dst) edge, self loops removed."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) with component = smallest id reachable.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst``.  In each
    round every node takes the smallest label among its neighbours' and also
    passes it to the node that its old label names, so whole groups merge at
    once; then each label jumps to its own label's label.  Labels only decrease
    and always name a node of the same component, so the loop ends exactly
    when a round changes nothing, after a number of rounds that grows with the
    logarithm of the longest path.  Nodes without edges skip the rounds.
    """
    work = WorkTables(nodes.sparkSession, "components")
    adj = work.save(undirected(edges))
    linked = adj.select(F.col("src").alias("id")).distinct()
    labels = work.save(linked.select("id", F.col("id").alias("label"), F.lit(True).alias("changed")))
    while True:
        seen = adj.join(labels.select(F.col("id").alias("src"), "label"), "src")
        offered = seen.groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer"))
        lower = labels.join(offered, "id").where(F.col("offer") < F.col("label"))
        offers = (
            lower.select("id", "offer")
            .unionByName(lower.select(F.col("label").alias("id"), "offer"))
            .groupBy("id")
            .agg(F.min("offer").alias("offer"))
        )
        step = work.save(
            labels.join(offers, "id", "left").select(
                "id", F.least("label", "offer").alias("label"), F.col("label").alias("old")
            )
        )
        hop = step.select(F.col("id").alias("label"), F.col("label").alias("hop"))
        new = work.save(
            step.join(hop, "label").select("id", F.col("hop").alias("label"), (F.col("hop") < F.col("old")).alias("changed"))
        )
        work.drop(step)
        work.drop(labels)
        labels = new
        if labels.where("changed").isEmpty():
            break
    work.drop(adj)
    return (
        nodes.select("id")
        .distinct()
        .join(labels.select("id", "label"), "id", "left")
        .select("id", F.coalesce("label", "id").alias("component"))
    )


def stationary_scores(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Damped stationary scores of a weighted directed graph (PageRank).

    score(v) = (1 - d) / N + d * (sum over u->v of score(u) w(u,v) / out(u)
    + sum over nodes without out-edges of score(u) / N); scores sum to 1.
    ``edges`` has ``src``, ``dst`` and ``weight``.  Iterates until no score
    moves by more than ``tol``, which a damping below 1 always reaches.

    The edges are partitioned by source once and cached, so a round shuffles
    only the scores and the partial sums per target.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("score"))
    work = WorkTables(spark, "scores")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    norm = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("out")).alias("p"))
        .repartition(parts, "src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    scores = work.save(
        nodes.select("id")
        .join(has_out, "id", "left")
        .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("score"))
    )
    dangling = scores.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    base_table = scores
    round_no, held = 0, None
    while True:
        round_no += 1
        flow = norm.join(scores.select(F.col("id").alias("src"), "score"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("p") * F.col("score")).alias("inflow")
        )
        moved = F.lit((1.0 - damping) / n + damping * dangling / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
        new = scores.join(flow, "id", "left").select(
            "id", "has_out", moved.alias("score"), F.abs(moved - F.col("score")).alias("delta")
        )
        cut = round_no % CHECKPOINT_EVERY == 0
        new = work.save(new) if cut else new.persist(StorageLevel.MEMORY_AND_DISK)
        delta, dangling = new.agg(F.max("delta"), F.sum(F.when(~F.col("has_out"), F.col("score")))).first()
        dangling = dangling or 0.0
        if held is not None:
            held.unpersist()
        held = None if cut else new
        scores = new.drop("delta")
        if delta <= tol:
            break
        if cut:
            work.drop(base_table)
            base_table = new
    norm.unpersist()
    return scores.select("id", "score")
