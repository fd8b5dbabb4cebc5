"""Keep the first row per key.

The first row in ``(batch_id, item_pos)`` order wins, which equals loading
pages one at a time in fetch order.  It is computed as a grouped minimum of a
struct that leads with the order columns: map-side partial aggregation
collapses a hot key (one track played thousands of times) before the
shuffle, and exact repeated rows collapse into one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.normalize import ORDER


def keep_first(rows: DataFrame, key: str, order=ORDER, keep_order: bool = False) -> DataFrame:
    others = [c for c in rows.columns if c != key and c not in order]
    first = F.min(F.struct(*order, *others)).alias("_first")
    out = rows.where(F.col(key).isNotNull()).groupBy(key).agg(first)
    cols = [key] + [F.col(f"_first.{c}").alias(c) for c in (list(order) if keep_order else []) + others]
    return out.select(*cols)
