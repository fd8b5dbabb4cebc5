"""Warehouse constraints, checked before anything is stored.

Each extracted row either passes or gets one reason, the first that applies:
``null_key`` (the key, or a play's track id, is null), ``too_long`` (a text
column exceeds 255 characters) or ``bad_duration`` (a track length outside
the INT range).  Rejected rows are written aside with their reason.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.checks import any_too_long
from playlog.operators.dedup import keep_first
from playlog.operators.normalize import EXTRACT, ORDER, duration_in_range
from playlog.schemas import LOAD_ORDER, TABLES


def _text_columns(table: str) -> list[str]:
    schema, _ = TABLES[table]
    return [f.name for f in schema.fields if f.dataType.typeName() == "string"]


def reason(table: str) -> Column:
    """The first failed check of a row of ``table``, or null when it is valid."""
    _, key = TABLES[table]
    null_key = F.col(key).isNull()
    if table == "tracks_played":
        null_key = null_key | F.col("track_id").isNull()
    expr = F.when(null_key, F.lit("null_key")).when(any_too_long(*_text_columns(table)), F.lit("too_long"))
    if table == "tracks":
        bad = F.col("duration_ms").isNotNull() & ~duration_in_range("duration_ms")
        expr = expr.when(bad, F.lit("bad_duration"))
    return expr


def with_reason(table: str, rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", reason(table))


def split_valid(table: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without helper columns, rejected rows with a reason)."""
    checked = with_reason(table, rows)
    schema, _ = TABLES[table]
    keep = [c for c in rows.columns if c in ORDER or c in schema.fieldNames()]
    valid = checked.where(F.col("reason").isNull()).select(*keep)
    rejected = checked.where(F.col("reason").isNotNull())
    return valid, rejected


def valid_rows(table: str, items: DataFrame) -> DataFrame:
    return split_valid(table, EXTRACT[table](items))[0]


def kept_rows(table: str, extracted: DataFrame, *keep: str) -> DataFrame:
    """The valid row that a load would keep for each key, with the further columns ``keep`` and its place in the pages."""
    _, key = TABLES[table]
    valid = with_reason(table, extracted).where(F.col("reason").isNull())
    return keep_first(valid.select(*ORDER, key, *(c for c in keep if c != key)), key, keep_order=True)


def rejected_rows(items: DataFrame) -> DataFrame:
    """table_name, batch_id, item_pos, reason for every failing (item, table)."""
    parts = [
        with_reason(t, EXTRACT[t](items))
        .where(F.col("reason").isNotNull())
        .select(F.lit(t).alias("table_name"), *ORDER, "reason")
        for t in LOAD_ORDER
    ]
    return reduce(DataFrame.unionByName, parts)
