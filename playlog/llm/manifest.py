"""Merkle trees over the rows of a dataset, with a proof for every row.

The rows of a group, in order, are the leaves of the group's tree; the roots of
all groups are the leaves of the dataset's.  Every three neighbouring nodes are
hashed into their parent, the last parent of a level taking what is left.

Levels are built in aligned blocks of 81 nodes.  A block keeps each of its levels
as one string of hexadecimal digests, so three siblings are a substring of fixed
width that SQL hashes into their parent, and what stands left and right of a node
in it is the node's part of the proof.  The top nodes of all blocks are the next
round's leaves, until every tree has one node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.session import WorkTables

#: Children of a node, and levels that a block spans.
ARITY = 3
LEVELS = 4
DIGEST = 64


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; a null is a hyphen."""
    values = [c.cast("string") for c in columns]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)))


def ranked(rows: DataFrame, group: str, order: list[str], work: WorkTables) -> DataFrame:
    """Adds ``pos``, the row's place in its group from 0, and ``n``, the group's size.

    Rows are cut into ranges of the whole order, so no task needs all rows of a
    large group; the ranges' sizes place the rows of each.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = work.save(rows.repartitionByRange(parts, group, *order).withColumn("range", F.spark_partition_id()))
    sizes = cut.groupBy(group, "range").agg(F.count("*").alias("rows"))
    ahead = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        group,
        "range",
        F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("ahead"),
        F.sum("rows").over(Window.partitionBy(group)).alias("n"),
    )
    within = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order))
    return cut.withColumn("at", within).join(sizes, [group, "range"]).withColumn("pos", F.col("ahead") + F.col("at") - 1).drop(
        "range", "at", "ahead"
    )


def _parents(level: Column) -> Column:
    """The next level of a block: each run of ARITY digests hashed into one."""
    width = ARITY * DIGEST
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / width).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: digest(F.substring(level, i * width + 1, F.lit(width)))), "")


def _siblings(levels: Column, pos: Column) -> Column:
    """What stands left and right of node ``pos`` and of each of its ancestors among their siblings in a block."""

    def beside(level: Column, k: Column) -> Column:
        node = F.floor(pos / F.pow(F.lit(ARITY), k)).cast("int")
        first, own = F.floor(node / ARITY).cast("int") * (ARITY * DIGEST), node * DIGEST
        return F.struct(
            F.substring(level, first + 1, own - first).alias("left"),
            F.substring(level, own + DIGEST + 1, first + (ARITY - 1) * DIGEST - own).alias("right"),
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _prove(nodes: DataFrame, work: WorkTables, finish) -> DataFrame:
    """Adds ``path`` (siblings up to the root) and what ``finish`` adds to the trees' roots.

    ``nodes`` has tree, pos, n (nodes of the tree), hash and item, which is kept.
    """
    if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
        return finish(nodes)
    size = ARITY**LEVELS
    blocks = nodes.groupBy("tree", F.floor(F.col("pos") / size).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("pos", F.struct("hash", "item").alias("node")))).alias("nodes"), F.first("n").alias("n")
    )
    # levels that the tree still needs, at most those of a block
    steps = F.size(F.filter(F.array(*(F.lit(ARITY**k) for k in range(LEVELS))), lambda width: width < F.col("n")))
    bottom = F.array_join(F.transform("nodes", lambda x: x["node"]["hash"]), "")
    climb = lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))
    counted = F.filter(F.sequence(F.lit(0), F.lit(LEVELS)), lambda k: (k > 0) & (k <= steps))
    blocks = work.save(blocks.withColumn("levels", F.aggregate(counted, F.array(bottom), climb)))
    tops = blocks.select(
        "tree",
        F.col("block").alias("pos"),
        F.ceil(F.col("n") / size).alias("n"),
        F.element_at("levels", -1).alias("hash"),
        F.lit(None).cast("string").alias("item"),
    )
    above = _prove(tops, work, finish).drop("hash", "item", "n").withColumnRenamed("pos", "block").withColumnRenamed("path", "above")
    added = [c for c in above.columns if c not in ("tree", "block", "above")]
    node = blocks.join(above, ["tree", "block"]).select(
        "tree", "block", "n", "levels", "above", *added, F.posexplode("nodes").alias("at", "x")
    )
    return node.select(
        "tree",
        (F.col("block") * size + F.col("at")).alias("pos"),
        "n",
        F.col("x.node.hash").alias("hash"),
        F.col("x.node.item").alias("item"),
        F.concat(_siblings(F.col("levels"), F.col("at")), "above").alias("path"),
        *added,
    )


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Adds subroot (of the row's group), root (of all) and path to each row.

    ``leaf`` is the column with the rows' digests.  Leaves of a group ascend by
    ``order``, nulls first, then by digest; groups ascend by their name's bytes,
    null first, and a null group is a group like others.  ``path`` lists, from
    the leaf up to the root, the digests left and right of each node among its
    siblings; see :func:`proof_digest` and :func:`fold`.

    Repeated rows are leaves of their own.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    work = WorkTables(spark, "manifest")
    given = F.struct(*(F.col(f"`{c}`") for c in rows.columns))
    # names keep their order behind a common first letter
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("hash"), given.alias("item"))

    def join_groups(subroots: DataFrame) -> DataFrame:
        tops = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "hash", F.struct("tree", "pos", "n", "item").alias("item"))
        whole = lambda top: top.withColumn("root", F.col("hash")).withColumn("path", F.array().cast(PATH))
        proved = _prove(ranked(tops, "tree", ["key"], work).drop("key"), work, whole)
        return proved.select("item.*", "hash", F.col("hash").alias("subroot"), "root", "path")

    nodes = ranked(leaves, "tree", ["key", "hash"], work).drop("key")
    return _prove(nodes, work, join_groups).select("item.*", "subroot", "root", "path")


PATH = "array<struct<left string, right string>>"


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf upwards and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to: it equals the manifest's only if the row is the one that was listed."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))
