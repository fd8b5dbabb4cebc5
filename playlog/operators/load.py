"""Insert-only loading: append the rows whose key the table lacks.

The whole load for a batch of pages, in the order the warehouse has always
been loaded: albums, artists, tracks, then plays.  Each table's rows go
through extract -> check -> keep-first -> staging (overwritten); once all are
staged, each table goes through anti join against the table as it stands ->
append.  Nothing is ever updated or deleted, so a second run over the same
pages adds nothing, and a run that stopped after some tables completes when
rerun.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions.time import EASTERN
from playlog.operators.dedup import keep_first
from playlog.operators.normalize import EXTRACT, ORDER, extract_plays, flatten_items
from playlog.operators.validate import rejected_rows, split_valid
from playlog.schemas import LOAD_ORDER, TABLES


def new_rows(batch: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``existing`` (exact comparison)."""
    return batch.join(existing.select(key), on=key, how="left_anti")


def staged_rows(table: str, items: DataFrame, tz: str = EASTERN) -> DataFrame:
    """The valid, first-per-key rows of one table, in table column order."""
    extract = (lambda i: extract_plays(i, tz)) if table == "tracks_played" else EXTRACT[table]
    valid, _ = split_valid(table, extract(items))
    schema, key = TABLES[table]
    return keep_first(valid, key).select(*schema.fieldNames())


def stage(items: DataFrame, warehouse, table: str, tz: str = EASTERN) -> DataFrame:
    """Replace a table's staging table by this load's rows and return it read back."""
    return warehouse.replace_aux(f"{table}_staging", staged_rows(table, items, tz))


def load_table(items: DataFrame, warehouse, table: str, tz: str = EASTERN) -> DataFrame:
    """Load one table and return the appended rows, which are kept as ``<table>_added``."""
    added = warehouse.replace_aux(f"{table}_added", warehouse.unseen(table, stage(items, warehouse, table, tz)))
    warehouse.append(table, added)
    return added


def ingest_items(
    items: DataFrame,
    warehouse,
    tz: str = EASTERN,
    tables: Iterable[str] = LOAD_ORDER,
    load_id: int | None = None,
    before_append: Callable[[dict[str, DataFrame]], None] | None = None,
) -> DataFrame:
    """Load flat items into ``warehouse``; return table_name, rows_added, rows_rejected.

    ``items`` may hold repeated page copies: keep-first collapses them, and
    rejections are counted once per item.  Rejected rows are kept under
    ``load_id``, by default the time of the load in nanoseconds.
    ``before_append`` is called with the staging tables while the warehouse
    still has none of their new rows.
    """
    spark = items.sparkSession
    warehouse.create()
    rejected = rejected_rows(items).dropDuplicates(["table_name", *ORDER])
    rejected = warehouse.keep_rejected(rejected, time.time_ns() if load_id is None else load_id)
    rejected_counts = dict(rejected.groupBy("table_name").count().collect())
    staged = {table: stage(items, warehouse, table, tz) for table in tables}
    if before_append:
        before_append(staged)
    summary = []
    for table, rows in staged.items():
        added = warehouse.append(table, warehouse.unseen(table, rows))
        summary.append((table, added, rejected_counts.get(table, 0)))
    return spark.createDataFrame(summary, SUMMARY)


SUMMARY = "table_name string, rows_added bigint, rows_rejected bigint"


def ingest(
    pages: DataFrame,
    warehouse,
    tz: str = EASTERN,
    load_id: int | None = None,
    before_append: Callable[[dict[str, DataFrame]], None] | None = None,
) -> DataFrame:
    """Normalize ``pages`` and load them; see :func:`ingest_items`.

    The flat items feed five writes (rejected rows and four staging tables),
    so they are kept (memory, then disk) for the length of the load instead
    of re-reading and re-exploding the pages each time; a lost block is
    recomputed from the pages.
    """
    items = flatten_items(pages, distinct=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # one job fills the cache: the checks of the four tables read it at the same time,
        # and executors that find it empty would each parse the same pages
        items.count()
        return ingest_items(items, warehouse, tz, load_id=load_id, before_append=before_append)
    finally:
        items.unpersist()
