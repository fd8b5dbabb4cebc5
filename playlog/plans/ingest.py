"""Loading jobs: saved pages into the warehouse, insert-only.

The jobs take the warehouse's current state from ``<data_dir>/<table>.parquet``
as a read-only snapshot and append to a working warehouse below the session's
checkpoint folder, so the input folder is never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.time import local_date
from playlog.operators.load import SUMMARY, ingest, ingest_items, load_table, staged_rows
from playlog.operators.normalize import flatten_items
from playlog.plans.pages import (
    BODY_IS_OBJECT,
    BOTH_ITEMS_CTE,
    CHECKED_CTE,
    RESPONSE_ITEMS_CTE,
    checked_cte,
    first_valid_sql,
    recent_pages,
    rejected_sql,
    response_log,
)
from playlog.schemas import LOAD_ORDER, PLAYS
from playlog.session import work_path
from playlog.sources.pages import parse_responses, response_pages
from playlog.sources.warehouse import Warehouse, read_tables


def working_warehouse(spark: SparkSession, data_dir: str | None) -> Warehouse:
    """A new warehouse in the shared folder whose tables start as those of
    ``data_dir`` (read in place, never copied), or empty when it is None."""
    return Warehouse(spark, work_path(spark, "warehouse"), base=data_dir).create()


def both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of both collectors as one page table (batch ids never coincide)."""
    cols = ["batch_id", "fetched_at", "saved_at", "items"]
    return recent_pages(spark, data_dir).select(*cols).unionByName(response_pages(response_log(spark, data_dir)))


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recent_pages into the warehouse; one summary row per table."""
    return ingest(recent_pages(spark, data_dir), working_warehouse(spark, data_dir))


def ingest_json_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw responses; corrupt bodies are counted in a ``corrupt`` row."""
    parsed = parse_responses(response_log(spark, data_dir))
    summary = ingest(parsed.select("batch_id", "fetched_at", "saved_at", "items"), working_warehouse(spark, data_dir))
    corrupt = parsed.where("corrupt").agg(F.count_distinct("batch_id")).first()[0]
    extra = spark.createDataFrame([("corrupt", 0, corrupt)], SUMMARY)
    return summary.unionByName(extra)


def ingest_both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both collectors together so a play seen by both is stored once."""
    return ingest(both_sources(spark, data_dir), working_warehouse(spark, data_dir))


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four tables from scratch out of every saved page of both collectors."""
    summary = ingest(both_sources(spark, data_dir), working_warehouse(spark, None))
    return summary.select("table_name", F.col("rows_added").alias("row_count"))


def staging_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the four staging tables with the batch's valid first-per-key rows."""
    wh = Warehouse(spark, work_path(spark, "staging"))
    items = flatten_items(recent_pages(spark, data_dir), distinct=False)
    counts = []
    for table in LOAD_ORDER:
        staged = wh.replace_aux(f"{table}_staging", staged_rows(table, items))
        counts.append((f"{table}_staging", staged.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _load_one(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    wh = working_warehouse(spark, data_dir)
    return load_table(flatten_items(recent_pages(spark, data_dir), distinct=False), wh, table)


def load_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """The album rows the load appends (ids the warehouse lacks)."""
    return _load_one(spark, data_dir, "albums")


def load_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "artists")


def load_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "tracks")


def load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "tracks_played")


def rerun_ingest(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rerun a load over the same pages: only rows still missing are appended."""
    return ingest(pages, warehouse).select("table_name", "rows_added")


def write_plays_by_date(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite tracks_played partitioned by local play date; rows per partition."""
    out = out or work_path(spark, "plays_by_date")
    plays = spark.read.schema(PLAYS).parquet(f"{data_dir}/tracks_played.parquet")
    dated = plays.withColumn("play_date", local_date("time_played"))
    (
        dated.repartitionByRange("play_date", "unique_id")
        .write.mode("overwrite")
        .partitionBy("play_date")
        .parquet(out)
    )
    return spark.read.parquet(out).groupBy("play_date").agg(F.count("*").alias("row_count"))


__all__ = [
    "both_sources",
    "ingest_batch",
    "ingest_both_sources",
    "ingest_items",
    "ingest_json_responses",
    "load_albums",
    "load_artists",
    "load_plays",
    "load_tracks",
    "rebuild_warehouse",
    "rerun_ingest",
    "staging_replace",
    "write_plays_by_date",
]


def jdbc_load(spark: SparkSession, data_dir: str, url: str | None = None, driver: str | None = None) -> DataFrame:
    """Load recent_pages into a warehouse kept over JDBC.

    The database at ``url`` keeps what it holds.  Without ``url`` the warehouse
    is an in-memory embedded Derby database that lives inside this Spark
    process (a local session's executors share it), seeded with the tables of
    ``data_dir``.
    """
    import uuid

    from playlog.sources.jdbc import JdbcWarehouse

    embedded = url is None
    if embedded:
        url = f"jdbc:derby:memory:playlog_{uuid.uuid4().hex[:12]};create=true"
        driver = driver or "org.apache.derby.jdbc.EmbeddedDriver"
    wh = JdbcWarehouse(spark, url, driver)
    if embedded:
        wh.restore(read_tables(spark, data_dir))
    return ingest(recent_pages(spark, data_dir), wh)


# ------------------------------------------------- reference SQL (DuckDB)
# What the loads append and report, stated over the given tables.


_KEYS = {"albums": "album_id", "artists": "artist_id", "tracks": "track_id", "tracks_played": "unique_id"}


def appended_sql(checked: str, table: str, against_given: bool = True) -> str:
    """Rows the load appends to ``table``: first valid per key, key absent from the given table."""
    first = first_valid_sql(checked, table)
    if not against_given:
        return first
    key = _KEYS[table]
    return f"SELECT * FROM ({first}) d WHERE d.{key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)"


def summary_sql(checked: str, against_given: bool = True) -> str:
    """table_name, rows_added, rows_rejected of one load, in load order."""
    rejected = f"SELECT table_name, count(*) AS n FROM ({rejected_sql(checked)}) GROUP BY 1"
    return " UNION ALL ".join(
        f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM ({appended_sql(checked, t, against_given)})) AS rows_added,
  coalesce((SELECT n FROM ({rejected}) r WHERE r.table_name = '{t}'), 0) AS rows_rejected"""
        for t in LOAD_ORDER
    )


LOAD_ALBUMS_SQL = appended_sql(CHECKED_CTE, "albums")
LOAD_ARTISTS_SQL = appended_sql(CHECKED_CTE, "artists")
LOAD_TRACKS_SQL = appended_sql(CHECKED_CTE, "tracks")
LOAD_PLAYS_SQL = appended_sql(CHECKED_CTE, "tracks_played")

INGEST_BATCH_SQL = summary_sql(CHECKED_CTE)

INGEST_JSON_RESPONSES_SQL = f"""{summary_sql(checked_cte(RESPONSE_ITEMS_CTE))}
UNION ALL
SELECT 'corrupt', 0, count(DISTINCT batch_id) FROM response_log WHERE NOT ({BODY_IS_OBJECT})"""

INGEST_BOTH_SOURCES_SQL = summary_sql(checked_cte(BOTH_ITEMS_CTE))

REBUILD_WAREHOUSE_SQL = (
    f"SELECT table_name, rows_added AS row_count FROM ({summary_sql(checked_cte(BOTH_ITEMS_CTE), False)})"
)

STAGING_REPLACE_SQL = " UNION ALL ".join(
    f"SELECT '{t}_staging' AS table_name, (SELECT count(*) FROM ({first_valid_sql(CHECKED_CTE, t)})) AS row_count"
    for t in LOAD_ORDER
)

WRITE_PLAYS_BY_DATE_SQL = """
SELECT CAST(time_played AS DATE) AS play_date, count(*) AS row_count FROM tracks_played GROUP BY 1"""

REFERENCE_SQL = {
    "write_plays_by_date": WRITE_PLAYS_BY_DATE_SQL,
    "load_albums": LOAD_ALBUMS_SQL,
    "load_artists": LOAD_ARTISTS_SQL,
    "load_tracks": LOAD_TRACKS_SQL,
    "load_plays": LOAD_PLAYS_SQL,
    "ingest_batch": INGEST_BATCH_SQL,
    "ingest_json_responses": INGEST_JSON_RESPONSES_SQL,
    "ingest_both_sources": INGEST_BOTH_SOURCES_SQL,
    "rebuild_warehouse": REBUILD_WAREHOUSE_SQL,
    "jdbc_load": INGEST_BATCH_SQL,
    "staging_replace": STAGING_REPLACE_SQL,
}
