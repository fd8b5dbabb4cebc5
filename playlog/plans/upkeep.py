"""Keeping a stored warehouse in order between loads: derived tables, missing rows, the weekly digest."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.functions.checks import any_too_long
from playlog.functions.time import week_start
from playlog.operators.load import ingest, new_rows, staged_rows
from playlog.operators.normalize import ORDER, flatten_items
from playlog.operators.ranking import rank_order
from playlog.plans import reports
from playlog.plans.ingest import appended_sql, working_warehouse
from playlog.plans.pages import BOTH_ITEMS_CTE, CHECKED_CTE, checked_cte, first_valid_sql, recent_pages, response_log
from playlog.schemas import CREDITED_ITEM, LOAD_ORDER, TABLES
from playlog.sources.pages import read_recent_pages, response_pages
from playlog.sources.warehouse import Warehouse, date_ranges

# ------------------------------------------------------ weekly history

WEEKS = "weekly_history"
WEEK_ROW = "plays bigint, total_ms bigint, week_start date"
CHANGES = "week_start date, plays bigint, total_ms bigint, plays_before bigint, total_ms_before bigint"


def weeks_touched(staged: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Weeks whose totals appending the ``staged`` rows of a load can change.

    These are the weeks of the load's own plays, and those of stored plays whose
    track the warehouse lacks but the load has.
    """
    own = staged["tracks_played"].select("time_played")
    new_tracks = new_rows(staged["tracks"].select("track_id"), warehouse.table("tracks"), "track_id")
    # stored, their size is known: few new tracks are sent to the plays, which then need no shuffle
    new_tracks = warehouse.replace_aux("tracks_new", new_tracks)
    waiting = warehouse.table("tracks_played").join(new_tracks, "track_id", "left_semi").select("time_played")
    return own.unionByName(waiting).select(week_start("time_played").alias("week_start")).distinct()


def refresh_history(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Loads ``pages`` and brings the stored weekly history up to date; one row for each changed week.

    The weeks that the load can change are noted before it adds any row and struck off
    when their new totals are stored, so a run that stops in between is completed
    by the next one.  Only the play dates of these weeks are read again, and only
    weeks with other totals are rewritten.
    """
    if warehouse.stored(WEEKS, WEEK_ROW) is None:
        everything = reports.weekly_totals(warehouse.table("tracks_played"), warehouse.table("tracks"))
        warehouse.replace_partitions(WEEKS, everything, "week_start")

    def note_weeks(staged: dict[str, DataFrame]) -> None:
        weeks_touched(staged, warehouse).write.mode("append").parquet(warehouse.path("weeks_due"))

    ingest(pages, warehouse, before_append=note_weeks)

    due = warehouse.stored("weeks_due", "week_start date").where(F.col("week_start").isNotNull()).distinct()
    days = due.select(F.explode(F.sequence("week_start", F.date_add("week_start", 6))).alias("time_played"))
    plays = warehouse.plays_on(date_ranges(days))
    # the ranges of dates can span further weeks
    now = reports.weekly_totals(plays, warehouse.table("tracks")).join(due, "week_start", "left_semi")
    before = warehouse.stored(WEEKS, WEEK_ROW).select(
        "week_start", F.col("plays").alias("plays_before"), F.col("total_ms").alias("total_ms_before")
    )
    compared = now.join(before, "week_start", "left").fillna(0, ["plays_before", "total_ms_before"])
    changed = (F.col("plays") != F.col("plays_before")) | (F.col("total_ms") != F.col("total_ms_before"))
    changes = warehouse.replace_aux("weekly_history_changes", compared.where(changed))
    warehouse.replace_partitions(WEEKS, changes.select("plays", "total_ms", "week_start"), "week_start")
    warehouse.replace_aux("weeks_due", warehouse.spark.createDataFrame([], "week_start date"))
    return changes.select(*(field.split()[0] for field in CHANGES.split(", ")))


def refresh_weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recent_pages and report the weeks of the stored history that changed."""
    return refresh_history(recent_pages(spark, data_dir), working_warehouse(spark, data_dir))


# ------------------------------------------------------ missing references

#: Where each table's rows are referred to.
REFERRED = {
    "tracks": [("tracks_played", "track_id")],
    "albums": [("tracks", "album_id")],
    "artists": [("tracks", "artist_id"), ("albums", "artist_id")],
}


def missing_ids(warehouse: Warehouse, table: str) -> DataFrame:
    """Ids that stored rows refer to but ``table`` lacks."""
    _, key = TABLES[table]
    named = [warehouse.table(source).select(F.col(column).alias(key)).distinct() for source, column in REFERRED[table]]
    named = reduce(DataFrame.unionByName, named).where(F.col(key).isNotNull()).distinct()
    return new_rows(named, warehouse.table(table), key)


def first_credits(items: DataFrame) -> DataFrame:
    """Artist rows from each artist's first credit, on a track or an album, whatever its place in the list."""

    def credited(column: str, on_album: int) -> DataFrame:
        listed = items.select(*ORDER, F.lit(on_album).alias("on_album"), F.posexplode(column).alias("place", "artist"))
        url = F.col("artist.external_urls.web")
        return listed.select(
            *ORDER,
            "on_album",
            "place",
            F.col("artist.id").alias("artist_id"),
            F.col("artist.name").alias("artist_name"),
            F.when(~any_too_long("artist.external_urls.web"), url).alias("artist_url"),
        )

    credits = credited("track_credits", 0).unionByName(credited("album_credits", 1))
    credits = credits.where(F.col("artist_id").isNotNull() & ~any_too_long("artist_id", "artist_name"))
    first = F.min(F.struct(*ORDER, "on_album", "place", "artist_name", "artist_url")).alias("c")
    return credits.groupBy("artist_id").agg(first).select("artist_id", "c.artist_name", "c.artist_url")


def fill_references(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Adds the rows that stored rows refer to, as far as ``pages`` show them; one row for each missing id.

    Tracks come first, then albums, then artists, so what an added row refers to
    is looked for as well.  Pages are cut down to the missing ids before their
    first rows are sought.  Existing rows stay as they are.
    """
    items = flatten_items(
        pages,
        distinct=False,
        track_credits=lambda item: item["track"]["artists"],
        album_credits=lambda item: item["track"]["album"]["artists"],
    )
    reports_ = []
    for table in REFERRED:
        schema, key = TABLES[table]
        missing = warehouse.replace_aux(f"{table}_missing", missing_ids(warehouse, table))
        if table == "artists":
            found = first_credits(items).join(missing, key, "left_semi")
        else:
            found = staged_rows(table, items.join(missing, key, "left_semi"))
        added = warehouse.replace_aux(f"{table}_backfill", found.select(*schema.fieldNames()))
        if not added.isEmpty():
            warehouse.append(table, added)
        name = F.col(schema.fieldNames()[1])
        filled = missing.join(added.withColumn("filled", F.lit(True)), key, "left")
        reports_.append(
            filled.select(
                F.lit(table).alias("table_name"),
                F.col(key).alias("missing_id"),
                F.coalesce("filled", F.lit(False)).alias("filled"),
                name.alias("name"),
            )
        )
    return reduce(DataFrame.unionByName, reports_)


def backfill_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the warehouse from the saved pages of both collectors."""
    cols = ["batch_id", "fetched_at", "saved_at", "items"]
    decoded = read_recent_pages(spark, f"{data_dir}/recent_pages.parquet", CREDITED_ITEM).select(*cols)
    pages = decoded.unionByName(response_pages(response_log(spark, data_dir), CREDITED_ITEM))
    return fill_references(pages, working_warehouse(spark, data_dir))


# ------------------------------------------------------ digest and tables


def digest(tables: dict[str, DataFrame], as_of: dt.date | None = None, days: int = reports.REPORT_DAYS) -> DataFrame:
    """The four weekly reports as one table, a row for each of their rows."""
    total = reports.listening_total(reports.recent(tables["tracks_played"], as_of, days), tables["tracks"])
    parts = [total.select(F.lit("listening_time").alias("report"), F.lit(1).alias("position"), *reports.hours_minutes())]
    for report, rank, names in (
        ("top_tracks", reports.top_tracks, ["track_name", "artist_name"]),
        ("top_albums", reports.top_albums, ["album_name", "artist_name"]),
        ("top_artists", reports.top_artists, ["artist_name"]),
    ):
        # at most ten rows: numbering them in one task is no burden
        position = F.row_number().over(Window.orderBy(*rank_order("play_count", names)))
        rows = rank(tables, as_of, days).withColumn("position", position).withColumn("report", F.lit(report))
        parts.append(rows.withColumnsRenamed({"track_name": "name", "album_name": "name"}))
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return whole.select("report", "position", "name", "artist_name", "play_count", "hours", "minutes")


def weekly_digest(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, days: int = reports.REPORT_DAYS
) -> DataFrame:
    """Load recent_pages, then write the weekly report of the loaded warehouse."""
    warehouse = working_warehouse(spark, data_dir)
    ingest(recent_pages(spark, data_dir), warehouse)
    return warehouse.replace_aux("weekly_digest", digest(warehouse.tables(reports.first_day(as_of, days)), as_of, days))


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Columns, types and row counts of the four tables as they are read back."""
    rows = []
    for name in sorted(LOAD_ORDER):
        table = warehouse.table(name)
        count = table.count()
        rows += [(name, i, column, kind, count) for i, (column, kind) in enumerate(table.dtypes, 1)]
    return warehouse.spark.createDataFrame(
        rows, "table_name string, column_position int, column_name string, column_type string, row_count bigint"
    )


# ------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what the jobs above return; the tests compare the two.


def _history_sql(plays: str, tracks: str) -> str:
    return f"""SELECT CAST(date_trunc('week', time_played) AS DATE) AS week_start, count(*) AS plays,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_ms
FROM ({plays}) p JOIN ({tracks}) t USING (track_id) WHERE time_played IS NOT NULL GROUP BY 1"""


_LOADED = {t: f"SELECT * FROM {t} UNION ALL SELECT * FROM ({appended_sql(CHECKED_CTE, t)})" for t in LOAD_ORDER}

REFRESH_WEEKLY_HISTORY_SQL = f"""
SELECT week_start, a.plays, a.total_ms, coalesce(b.plays, 0) AS plays_before, coalesce(b.total_ms, 0) AS total_ms_before
FROM ({_history_sql(_LOADED["tracks_played"], _LOADED["tracks"])}) a
LEFT JOIN ({_history_sql("SELECT * FROM tracks_played", "SELECT * FROM tracks")}) b USING (week_start)
WHERE a.plays IS DISTINCT FROM b.plays OR a.total_ms IS DISTINCT FROM b.total_ms"""

_BOTH = checked_cte(BOTH_ITEMS_CTE)
# albums in responses carry the names of their artists only here, so credits are read from the documents again
_CREDITS = """
docs AS (
  SELECT DISTINCT ON (batch_id) batch_id, CAST(to_json(items) AS JSON) AS items FROM recent_pages
  UNION ALL
  SELECT DISTINCT ON (batch_id) batch_id, json_extract(body, '$.items') FROM response_log
  WHERE coalesce(json_valid(body), false)),
shown AS (
  SELECT batch_id, unnest(generate_series(0, CAST(json_array_length(items) AS BIGINT) - 1)) AS item_pos,
         unnest(CAST(items AS JSON[])) AS item FROM docs WHERE json_type(items) = 'ARRAY'),
listed AS (
  SELECT batch_id, item_pos, 0 AS on_album, unnest(CAST(item->'$.track.artists' AS JSON[])) AS artist,
         unnest(generate_series(0, CAST(json_array_length(item, '$.track.artists') AS BIGINT) - 1)) AS place
  FROM shown WHERE json_type(item, '$.track.artists') = 'ARRAY'
  UNION ALL
  SELECT batch_id, item_pos, 1, unnest(CAST(item->'$.track.album.artists' AS JSON[])),
         unnest(generate_series(0, CAST(json_array_length(item, '$.track.album.artists') AS BIGINT) - 1))
  FROM shown WHERE json_type(item, '$.track.album.artists') = 'ARRAY'),
credits AS (
  SELECT artist->>'$.id' AS id, artist->>'$.name' AS name FROM listed
  WHERE artist->>'$.id' IS NOT NULL AND coalesce(length(artist->>'$.name'), 0) <= 255
  QUALIFY row_number() OVER (PARTITION BY artist->>'$.id' ORDER BY batch_id, item_pos, on_album, place) = 1)"""

BACKFILL_REFERENCES_SQL = f"""WITH {_CREDITS},
track_rows AS ({first_valid_sql(_BOTH, "tracks")}),
album_rows AS ({first_valid_sql(_BOTH, "albums")}),
no_track AS (SELECT DISTINCT track_id AS id FROM tracks_played WHERE track_id NOT IN (SELECT track_id FROM tracks)),
all_tracks AS (
  SELECT album_id, artist_id FROM tracks
  UNION ALL SELECT album_id, artist_id FROM track_rows WHERE track_id IN (SELECT id FROM no_track)),
no_album AS (
  SELECT DISTINCT album_id AS id FROM all_tracks WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM albums)),
named AS (
  SELECT artist_id AS id FROM all_tracks UNION SELECT artist_id FROM albums
  UNION SELECT artist_id FROM album_rows WHERE album_id IN (SELECT id FROM no_album)),
no_artist AS (SELECT id FROM named WHERE id IS NOT NULL AND id NOT IN (SELECT artist_id FROM artists))
SELECT 'tracks' AS table_name, id AS missing_id, r.track_id IS NOT NULL AS filled, r.track_name AS name
FROM no_track LEFT JOIN track_rows r ON r.track_id = id
UNION ALL
SELECT 'albums', n.id, r.album_id IS NOT NULL, r.album_name FROM no_album n LEFT JOIN album_rows r ON r.album_id = n.id
UNION ALL
SELECT 'artists', n.id, c.id IS NOT NULL, c.name FROM no_artist n LEFT JOIN credits c ON c.id = n.id"""

REFERENCE_SQL = {
    "refresh_weekly_history": REFRESH_WEEKLY_HISTORY_SQL,
    "backfill_references": BACKFILL_REFERENCES_SQL,
}
