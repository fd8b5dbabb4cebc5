"""Mixing sources to target weights through a splitting tree.

Every source is cut into random blocks of documents of about equal size, and a
source's target says how many blocks the mix draws from it, some of them twice.
A binary tree splits these exact block counts among the output shards by
multivariate hypergeometric draws, as if all blocks were dealt from one
shuffled deck.  Each shard follows its own path from the root, seeded by the
nodes it passes, so shards are planned independently and their blocks never
overlap.  Rows are then shuffled within their shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.session import WorkTables

#: Words of a block and of an output shard.
BLOCK_WORDS = 20_000
SHARD_WORDS = 2_000_000
#: Blocks dealt at once.
DECK = 5 * 10**8
#: Columns that mix_sources adds.
ADDED = ("size", "source_size", "target", "taken", "draws")
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Splits ``share`` of all sizes by weight; no source gets over ``most`` times its size.

    What a capped source leaves goes to the others by their weights, until none
    is above its cap.
    """
    total, targets = share * sum(sizes), [0.0] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda i: most * sizes[i] / weights[i])
    weight = math.fsum(weights)
    for i in order:
        targets[i] = min(most * sizes[i], max(0.0, total) * weights[i] / weight) if weight > 0 else 0.0
        total -= targets[i]
        weight = weight - weights[i]
    return targets


def _draw(rng: np.random.Generator, held: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` blocks drawn from all held ones come from each source.

    The generator takes less than 10^9 blocks at once.  Larger decks are dealt as
    several equal ones, each giving its share of the draw.
    """
    total = int(held.sum())
    decks = total // DECK + 1
    cut = np.array([[int(h) * i // decks for h in held] for i in range(decks + 1)], np.int64).reshape(decks + 1, len(held))
    due = [int(c) * n // max(1, total) for c in cut.sum(axis=1)]
    left = np.zeros_like(held)
    for deck, m in zip(np.diff(cut, axis=0), np.diff(due)):
        if m:
            left += rng.multivariate_hypergeometric(deck, m, method="marginals")
    return left


def shard_quotas(blocks: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, count) of the blocks of each source that one shard draws."""
    low, high = 0, shards
    first, held = np.zeros(len(blocks), np.int64), blocks.astype(np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        n = int(held.sum()) * (middle - low) // (high - low)
        left = _draw(rng, held, n)
        if shard < middle:
            high, held = middle, left
        else:
            low, first, held = middle, first + left, held - left
    return first, held


def _overlap(start: Column, size: Column, end: Column) -> Column:
    """Part of [start, start + size) that lies before ``end``."""
    return F.greatest(F.lit(0).cast("long"), F.least(size, end - start))


def _fill(rows: Column, due: Column, goal: Column) -> Column:
    """Words taken from each of a block's rows so that whole ones make up the words due as nearly as they fit.

    Rows come as (outweighs, less), the larger ones first and those that
    outweigh the source's whole target last: only these can be cut, where over a
    hundredth of the target would be missing.
    """

    def take(state: Column, row: Column) -> Column:
        size, left = -row["less"], state["left"]
        words = F.when(size <= left, size).when(row["outweighs"] & (left * 100 > goal), left).otherwise(F.lit(0).cast("long"))
        return F.struct((left - words).alias("left"), F.array_append(state["words"], words).alias("words"))

    start = F.struct(due.alias("left"), F.array().cast("array<bigint>").alias("words"))
    return F.aggregate(rows, start, take, lambda state: state["words"])


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 11,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Plans a mix of all sources; every row of ``docs`` comes back once.

    ``docs`` needs doc_id, text and source; its columns are kept, other than
    those added here: size (words of the text), source_size, target (words the
    mix takes from the source), taken (words it takes from this row) and draws,
    an array of the row's parts in the mix: shard, order (sorts the shard's
    rows) and words (all of the text's, or its first ones if the row is cut).

    Sources are ordered by code point, null last, and take ``weights`` in turn.
    The targets add up to ``share`` of all words; a source gives at most
    ``most`` (up to 2) times its words.  Rows are drawn whole, and the words taken
    miss the target by less than one row.  Only a row with more words than its
    source's whole target can be cut.  Null and
    empty texts have size 0 and no draws.  The same rows give the same mix; of
    repeated rows each takes part.  The driver and each task hold one number
    for each source, never anything for each row.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c not in ("doc_id", "text", "source", *ADDED)]
    sized = docs.select(
        "doc_id",
        "text",
        F.col("source").cast("string").alias("source"),
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("others"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    work = WorkTables(spark, "mixing")
    counted = work.save(sized.select("doc_id", "source", "size"))
    totals = counted.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source))
    sizes = [r.source_size for r in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    n_blocks = [max(1, round(s / block_words)) for s in sizes]
    plan = spark.createDataFrame(
        pa.table(
            {
                "source_no": pa.array(range(len(totals)), pa.int64()),
                "name": pa.array([r.source for r in totals], pa.string()),
                "source_size": pa.array(sizes, pa.int64()),
                "target": pa.array(targets, pa.float64()),
                "goal": pa.array([round(t) for t in targets], pa.int64()),
                "blocks": pa.array(n_blocks, pa.int64()),
            }
        )
    )

    def in_blocks(rows: DataFrame) -> DataFrame:
        rows = rows.join(plan, F.col("source").eqNullSafe(F.col("name")))
        rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks")))
        return rows.withColumn("outweighs", F.col("size") > F.col("goal")).withColumn("less", -F.col("size"))

    place = F.xxhash64("doc_id", F.lit(seed + 1))

    # blocks in random order lie end to end on one line of words for each source, which the mix reads up to its
    # target: once through, then again from the start.  The line is summed up in 1,024 stretches, so that no task
    # sorts all blocks of a large source.
    blocks = work.save(
        in_blocks(counted)
        .groupBy("source_no", "block")
        .agg(F.sum("size").alias("words"), *(F.first(c).alias(c) for c in ("source_size", "goal")))
        .where("words > 0")
        .withColumn("place", F.xxhash64("source_no", "block", F.lit(seed + 2)))
        .withColumn("stretch", F.shiftright("place", 54))
    )
    ahead = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    stretches = (
        blocks.groupBy("source_no", "stretch")
        .agg(F.sum("words").alias("words"), F.count("*").alias("n"))
        .select(
            "source_no",
            "stretch",
            (F.sum("words").over(ahead) - F.col("words")).alias("words_ahead"),
            (F.sum("n").over(ahead) - F.col("n")).alias("blocks_ahead"),
        )
    )
    line = Window.partitionBy("source_no", "stretch").orderBy("place", "block")
    blocks = (
        blocks.join(stretches, ["source_no", "stretch"])
        .withColumn("begin", F.col("words_ahead") + F.sum("words").over(line) - F.col("words"))
        .withColumn("rank", F.col("blocks_ahead") + F.row_number().over(line) - 1)
        .withColumn("once", _overlap(F.col("begin"), F.col("words"), F.col("goal")))
        .withColumn("twice", _overlap(F.col("begin"), F.col("words"), F.col("goal") - F.col("source_size")))
    )
    blocks = work.save(blocks.select("source_no", "block", "rank", "words", "once", "twice"))
    drawn = blocks.groupBy("source_no").agg(
        F.count(F.when(F.col("once") > 0, 1)).alias("once"), F.count(F.when(F.col("twice") > 0, 1)).alias("twice")
    )
    quotas, again = np.zeros(len(totals), np.int64), np.zeros(len(totals), np.int64)
    for r in drawn.collect():
        quotas[r.source_no], again[r.source_no] = r.once + r.twice, r.once
    shards = max(1, round(sum(targets) / shard_words))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                first, count = shard_quotas(quotas, shards, int(shard), seed)
                source_no = np.repeat(np.arange(len(count)), count)
                card = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[source_no]
                twice = card >= again[source_no]
                yield pd.DataFrame(
                    {"source_no": source_no, "rank": card - twice * again[source_no], "turn": twice * 1, "shard": shard}
                )

    dealt = spark.range(shards).mapInPandas(deal, "source_no long, rank long, turn int, shard long")
    dealt = dealt.groupBy("source_no", "rank").agg(
        F.max(F.when(F.col("turn") == 0, F.col("shard"))).alias("shard_once"),
        F.max(F.when(F.col("turn") == 1, F.col("shard"))).alias("shard_twice"),
    )
    blocks = blocks.join(dealt, ["source_no", "rank"], "left").drop("rank")

    # the mix takes part of at most two blocks of each source, the last ones of each turn
    cut = blocks.where("once > 0 and once < words or twice > 0 and twice < words").select("source_no", "block", "once", "twice")
    parts = (
        in_blocks(counted.where("size > 0"))
        .join(cut, ["source_no", "block"])
        .groupBy("source_no", "block", "once", "twice", "goal")
        .agg(F.array_sort(F.collect_list(F.struct("outweighs", "less"))).alias("rows"))
        .select(
            "source_no",
            "block",
            *(_fill(F.col("rows"), F.col(c), F.col("goal")).alias(f"{c}_rows") for c in ("once", "twice")),
        )
    )
    blocks = blocks.join(parts, ["source_no", "block"], "left").drop("words")

    within = Window.partitionBy("source_no", "block").orderBy("outweighs", "less", place, "doc_id")
    out = in_blocks(sized).withColumn("nth", F.row_number().over(within)).join(blocks, ["source_no", "block"], "left")

    def draw(words: str, shard: str, turn: int) -> Column:
        order = F.xxhash64("doc_id", F.lit(seed + 3 + turn))
        whole = F.when(F.col(words) > 0, F.col("size"))
        taken = F.when(F.col(f"{words}_rows").isNull(), whole).otherwise(F.get(f"{words}_rows", F.col("nth") - 1))
        return F.struct(F.col(shard).alias("shard"), order.alias("order"), F.coalesce(taken, F.lit(0)).cast("long").alias("words"))

    draws = F.filter(F.array(draw("once", "shard_once", 0), draw("twice", "shard_twice", 1)), lambda d: d["words"] > 0)
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return out.withColumn("draws", draws).withColumn("taken", taken).select(
        "doc_id", "text", "source", *(F.col("others")[c].alias(c) for c in others), *ADDED
    )


def mixed_rows(mix: DataFrame) -> DataFrame:
    """The rows of the mix with their text cut to the words drawn, shard by shard in shuffled order."""
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.array_join(F.slice(words, 1, F.col("draw.words").cast("int")), "")
    text = F.when(F.col("draw.words") < F.col("size"), cut).otherwise(F.col("text"))
    return (
        mix.withColumn("draw", F.explode("draws"))
        .withColumn("text", text)
        .repartition("draw.shard")
        .sortWithinPartitions("draw.shard", "draw.order", "doc_id")
        .select(*(c for c in mix.columns if c not in ADDED))
    )
