"""Top-n rankings with a fixed tie order.

Highest count first; ties break by the grouping names ascending, nulls
first, in code-point order (Spark compares strings by UTF-8 bytes, which is
code-point order); the cut is exact even inside a tie.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_order(count: str, by):
    return [F.col(count).desc()] + [F.col(c).asc_nulls_first() for c in by]


def top_n(counts: DataFrame, by, n: int = 10, count: str = "play_count") -> DataFrame:
    """The first ``n`` rows (TakeOrderedAndProject: a bounded top-n per task)."""
    return counts.orderBy(*rank_order(count, by)).limit(n)


def top_n_per(counts: DataFrame, group: str, by, n: int = 10, count: str = "play_count") -> DataFrame:
    """Ranks 1..n within each group; ``rank`` is an int column."""
    w = Window.partitionBy(group).orderBy(*rank_order(count, by))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))
