"""Row-to-row logic over one global order, without a single-task window.

A listener's history is one sequence, so "the previous play" has no natural
partition key, and a window without ``partitionBy`` would pull every row into
one task.  Instead the rows are range-partitioned on the full (unique) order
key into balanced slices; a hot timestamp is split too, because the key
includes a unique tie-breaker.  Each slice runs an ordinary window, and the
first row of a slice takes its predecessor from a per-slice summary that has
one row per slice, a size bounded by the slice count, so it is broadcast.

The sliced rows are checkpointed to the shared checkpoint folder: that pins
the slice of every row (range bounds come from sampling) and cuts lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.session import WorkTables, checkpoint_dir

SLICE = "_slice"
PLACE = "_place"


def slice_in_order(df: DataFrame, order: list[str], slices: int | None = None) -> DataFrame:
    """Add ``_slice``: contiguous, ordered, balanced ranges of the global order."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
    return ranged.withColumn(SLICE, F.spark_partition_id()).checkpoint(eager=True)


def place_in_order(df: DataFrame, order: list[str]) -> DataFrame:
    """Slices of the global order whose rows carry ``_place``, a number that rises along it, instead of the order's
    last column.

    A long tie-breaker is then shuffled once, not with every later step.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
    ranged = ranged.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
    placed = ranged.select("*", F.spark_partition_id().alias(SLICE), F.monotonically_increasing_id().alias(PLACE))
    return WorkTables(spark, "places").save(placed.drop(order[-1]))


def _in_slice(order: list[str]) -> Window:
    return Window.partitionBy(SLICE).orderBy(*order)


def previous(sliced: DataFrame, order: list[str], cols: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the previous row of the global order."""
    w = _in_slice(order)
    # by range, one slice to a task; hashing the slice numbers would put several on one task and none on others
    even = sliced.repartitionByRange(SLICE)
    lagged = even.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols], F.row_number().over(w).alias("_rn"))
    last = sliced.groupBy(SLICE).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
    carry = last.select(SLICE, F.lag("_last").over(Window.orderBy(SLICE)).alias("_carry"))
    joined = lagged.join(F.broadcast(carry), SLICE, "left")
    filled = [
        F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in cols
    ]
    keep = [c for c in lagged.columns if c != "_rn" and not (c.startswith("prev_") and c[5:] in cols)]
    return joined.select(*keep, *filled)


def following(sliced: DataFrame, order: list[str], cols: list[str]) -> DataFrame:
    """Add ``next_<c>`` for each column: its value on the next row of the global order (null after the last)."""
    even = sliced.repartitionByRange(SLICE)
    led = even.withColumn("_next", F.lead(F.struct(*cols)).over(_in_slice(order)))
    first = sliced.groupBy(SLICE).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_first"))
    carry = first.select(SLICE, F.lead("_first").over(Window.orderBy(SLICE)).alias("_carry"))
    after = led.join(F.broadcast(carry), SLICE, "left").withColumn("_next", F.coalesce("_next", "_carry"))
    return after.select(*sliced.columns, *(F.col(f"_next.{c}").alias(f"next_{c}") for c in cols))


def fill_forward(sliced: DataFrame, order: list[str], marker: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``marker`` at or before each row of the global order."""
    marked = sliced.withColumn("_mark", marker)
    w = _in_slice(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = marked.withColumn(out, F.last("_mark", ignorenulls=True).over(w))
    # every slice gets a row, also one without marks, so its rows still inherit
    marked_order = F.when(F.col("_mark").isNotNull(), F.struct(*order))
    last = marked.groupBy(SLICE).agg(F.max_by("_mark", marked_order).alias("_slice_last"))
    before = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(SLICE, F.last("_slice_last", ignorenulls=True).over(before).alias("_carry"))
    joined = within.join(F.broadcast(carry), SLICE, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_mark", "_carry")
