"""Jobs that correct what insert-only loads leave behind: old attributes, plays in the future, many small files, local times."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.time import EASTERN, local_play_time, play_seconds, wall_clock_seconds
from playlog.operators.dedup import keep_first
from playlog.operators.load import ingest, load_table
from playlog.operators.normalize import flatten_items
from playlog.operators.validate import valid_rows
from playlog.plans.ingest import appended_sql, both_sources, working_warehouse
from playlog.plans.pages import BOTH_ITEMS_CTE, CHECKED_CTE, FIRST_VALID, checked_cte, recent_pages
from playlog.plans.reports import today
from playlog.schemas import LOAD_ORDER, TABLES
from playlog.session import work_path
from playlog.sources.warehouse import Warehouse, read_tables


def own_warehouse(spark: SparkSession, data_dir: str, tables: Iterable[str] = LOAD_ORDER) -> Warehouse:
    """A new warehouse in the shared folder with its own copy of some tables, for jobs that rewrite stored rows."""
    given = read_tables(spark, data_dir)
    return Warehouse(spark, work_path(spark, "warehouse")).restore({name: given[name] for name in tables})


# ------------------------------------------------------ attributes

#: What saved pages can correct.  An album's artist depends on the track that was played, so it stays.
CORRECTED = {
    "artists": ["artist_name", "artist_url"],
    "albums": ["album_name", "release_date", "album_url"],
    "tracks": ["track_name", "duration", "track_url", "album_id", "artist_id"],
}


def correct_attributes(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Brings the attributes of known artists, albums and tracks up to date; one row for each replaced value.

    The newest valid row of each key counts: that of the largest batch_id, and
    in it the smallest position, as pages list the newest play first.  Its nulls
    replace nothing.  A table is rewritten only if something in it changes.
    """
    warehouse.require_own_rows()
    items = flatten_items(pages, distinct=False)
    replaced = []
    for table, columns in CORRECTED.items():
        schema, key = TABLES[table]
        # with the batches negated, the newest row is the first
        newest = keep_first(valid_rows(table, items).withColumn("batch_id", -F.col("batch_id")), key)
        newest = newest.select(key, F.struct(*columns).alias("new"))
        differs = lambda c: F.col(f"new.{c}").isNotNull() & ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
        compared = warehouse.table(table).select(key, F.struct(*columns).alias("old")).join(newest, key)
        changed = warehouse.replace_aux(
            f"{table}_corrected", compared.where(reduce(lambda a, b: a | b, (differs(c) for c in columns)))
        )
        if not changed.isEmpty():
            value = lambda c: F.coalesce(f"new.{c}", c).alias(c) if c in columns else F.col(c)
            merged = warehouse.table(table).join(changed.select(key, "new"), key, "left")
            warehouse.rewrite(table, merged.select(*(value(c) for c in schema.fieldNames())))
        each = F.array(
            *(
                F.when(
                    differs(c),
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"old.{c}").cast("string").alias("old_value"),
                        F.col(f"new.{c}").cast("string").alias("new_value"),
                    ),
                )
                for c in columns
            )
        )
        rows = changed.select(F.lit(table).alias("table_name"), F.col(key).alias("key"), F.explode(F.array_compact(each)).alias("c"))
        replaced.append(rows.select("table_name", "key", "c.*"))
    return reduce(DataFrame.unionByName, replaced)


def refresh_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the stored attributes from recent_pages."""
    return correct_attributes(recent_pages(spark, data_dir), own_warehouse(spark, data_dir, CORRECTED))


# ------------------------------------------------------ plays in the future


def quarantine_future_plays(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Load recent_pages, then move the plays after the day ``as_of`` (today by default) out of the play table.

    Returns all plays in quarantine.  Later loads do not add them again.
    """
    warehouse = own_warehouse(spark, data_dir)
    ingest(recent_pages(spark, data_dir), warehouse)
    return warehouse.quarantine_since((as_of or today()) + dt.timedelta(days=1))


# ------------------------------------------------------ small files


def merge_small_files(warehouse: Warehouse) -> DataFrame:
    """Merges the small files of all four tables; returns each table's rows, and its files before and after."""
    rows = []
    for table in LOAD_ORDER:
        before = warehouse.files(table).count()
        warehouse.compact(table)
        rows.append((table, warehouse.table(table).count(), before, warehouse.files(table).count()))
    return warehouse.spark.createDataFrame(
        rows, "table_name string, row_count bigint, files_before bigint, files_after bigint"
    )


# ------------------------------------------------------ exact instants


def exact_instants(plays: DataFrame, items: DataFrame, tz: str = EASTERN) -> DataFrame:
    """unique_id, track_id, played_at and certain: the instants of plays stored in the wall-clock time of ``tz``.

    A wall time that occurred twice, as daylight saving ended, gets every
    instant at which an item shows the track with that local time, or else the
    earlier one, uncertain.  One that was skipped in spring is read with the
    offset before the change, uncertain too.  A null time has no instant.
    """
    utc = lambda local: F.convert_timezone(F.lit(tz), F.lit("UTC"), local)
    local = lambda instant: F.convert_timezone(F.lit("UTC"), F.lit(tz), instant)
    hour = F.expr("INTERVAL '1' HOUR")
    # the conversion takes the earlier of two instants
    twice = lambda wall: F.coalesce(local(utc(wall) + hour) == wall, F.lit(False))

    shown = items.select("track_id", local_play_time("played_at", tz).alias("time_played"), play_seconds("played_at").alias("seen"))
    # only items of the repeated hours are compared with plays
    shown = shown.where(twice(F.col("time_played"))).distinct()
    found = plays.join(shown, ["track_id", "time_played"], "left")
    first = utc(F.col("time_played"))
    once = local(first).eqNullSafe(F.col("time_played")) & ~twice(F.col("time_played"))
    return found.select(
        "unique_id",
        "track_id",
        F.timestamp_seconds(F.coalesce("seen", wall_clock_seconds(first))).alias("played_at"),
        (F.col("time_played").isNotNull() & (once | F.col("seen").isNotNull())).alias("certain"),
    )


def plays_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the plays of both collectors and convert all stored ones to exact instants."""
    warehouse = working_warehouse(spark, data_dir)
    items = flatten_items(both_sources(spark, data_dir), distinct=False)
    load_table(items, warehouse, "tracks_played")
    return exact_instants(warehouse.table("tracks_played"), items)


# ------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what the jobs above return; the tests compare the two.


def _replaced_sql(table: str) -> str:
    columns, key, reason = FIRST_VALID[table]
    newest = f"""SELECT {columns} FROM chk WHERE {reason} IS NULL
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_id DESC, item_pos) = 1"""
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, o.{key} AS key, '{c}' AS column_name,
  CAST(o.{c} AS VARCHAR) AS old_value, CAST(n.{c} AS VARCHAR) AS new_value
FROM {table} o JOIN ({newest}) n ON n.{key} = o.{key} WHERE n.{c} IS NOT NULL AND n.{c} IS DISTINCT FROM o.{c}"""
        for c in CORRECTED[table]
    )


REFRESH_ATTRIBUTES_SQL = f"WITH {CHECKED_CTE} " + " UNION ALL ".join(_replaced_sql(t) for t in CORRECTED)

#: Plays dated after 1 July 2024.
QUARANTINE_FUTURE_PLAYS_SQL = f"""
SELECT unique_id, track_id, time_played
FROM (SELECT * FROM tracks_played UNION ALL SELECT * FROM ({appended_sql(CHECKED_CTE, "tracks_played")}))
WHERE time_played >= TIMESTAMP '2024-07-02 00:00:00'"""

PLAYS_TO_UTC_SQL = f"""WITH {BOTH_ITEMS_CTE},
plays AS (
  SELECT * FROM tracks_played
  UNION ALL SELECT * FROM ({appended_sql(checked_cte(BOTH_ITEMS_CTE), "tracks_played")})),
seen AS (SELECT DISTINCT track_id, time_played, date_trunc('second', timezone('UTC', instant)) AS utc FROM ex),
-- the zone is four hours behind in summer and five in winter; a time is possible if it converts back to itself
tried AS (
  SELECT *, time_played + INTERVAL 4 HOUR AS summer, time_played + INTERVAL 5 HOUR AS winter,
    timezone('US/Eastern', timezone('UTC', time_played + INTERVAL 4 HOUR)) = time_played AS in_summer,
    timezone('US/Eastern', timezone('UTC', time_played + INTERVAL 5 HOUR)) = time_played AS in_winter
  FROM plays)
SELECT unique_id, t.track_id,
  CASE WHEN in_summer AND in_winter THEN coalesce(s.utc, summer) WHEN in_summer THEN summer ELSE winter END AS played_at,
  coalesce(in_summer <> in_winter OR (in_summer AND s.utc IS NOT NULL), false) AS certain
FROM tried t LEFT JOIN seen s ON in_summer AND in_winter AND s.track_id = t.track_id AND s.time_played = t.time_played"""

REFERENCE_SQL = {
    "refresh_attributes": REFRESH_ATTRIBUTES_SQL,
    "quarantine_future_plays": QUARANTINE_FUTURE_PLAYS_SQL,
    "plays_to_utc": PLAYS_TO_UTC_SQL,
}
