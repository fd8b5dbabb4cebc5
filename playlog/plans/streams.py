"""Streaming jobs run to completion over the saved pages (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.plans.ingest import INGEST_BATCH_SQL, working_warehouse
from playlog.plans.pages import CHECKED_CTE
from playlog.schemas import LOAD_ORDER
from playlog.session import work_path
from playlog.streaming.ingest import start_ingest_stream, table_files
from playlog.streaming.running import (
    listening_per_day,
    plays_per_track,
    running_sessions,
    running_totals,
    start_play_totals,
    start_sessions,
)


def _counts(warehouse) -> dict[str, int]:
    return {t: warehouse.table(t).count() for t in LOAD_ORDER}


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream recent_pages into the warehouse; rows added per table."""
    wh = working_warehouse(spark, data_dir)
    before = _counts(wh)
    folder, pattern = table_files(spark, f"{data_dir}/recent_pages.parquet")
    query = start_ingest_stream(spark, folder, wh, work_path(spark, "ingest-checkpoint"), pattern=pattern)
    query.awaitTermination()
    after = _counts(wh)
    rows = [(t, after[t] - before[t]) for t in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint")


def stream_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running play counts per track over the page stream, each play once."""
    state = work_path(spark, "track-counts")
    folder, pattern = table_files(spark, f"{data_dir}/recent_pages.parquet")
    q = start_play_totals(spark, folder, state, plays_per_track, f"{state}/checkpoint", pattern=pattern)
    q.awaitTermination()
    return running_totals(spark, state, ["track_id"], plays_per_track)


def stream_daily_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-day plays and listened milliseconds over the page stream."""
    state = work_path(spark, "daily-listening")
    folder, pattern = table_files(spark, f"{data_dir}/recent_pages.parquet")
    q = start_play_totals(spark, folder, state, listening_per_day, f"{state}/checkpoint", pattern=pattern)
    q.awaitTermination()
    return running_totals(spark, state, ["play_date"], listening_per_day).select("play_date", "plays", F.col("listened_ms"))


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening sessions over the page stream, corrected for late plays."""
    state = work_path(spark, "listening-sessions")
    folder, pattern = table_files(spark, f"{data_dir}/recent_pages.parquet")
    start_sessions(spark, folder, state, f"{state}/checkpoint", pattern=pattern).awaitTermination()
    return running_sessions(spark, state)


# ------------------------------------------------- reference SQL (DuckDB)
# The totals once the whole table has streamed in equal these batch statements.

_FIRST_VALID_PLAYS = f"""WITH {CHECKED_CTE}
SELECT unique_id, track_id, time_played, duration_ms FROM chk WHERE r_plays IS NULL
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY batch_id, item_pos) = 1"""

STREAM_TRACK_COUNTS_SQL = f"SELECT track_id, count(*) AS plays FROM ({_FIRST_VALID_PLAYS}) GROUP BY 1"

STREAM_DAILY_LISTENING_SQL = f"""SELECT CAST(time_played AS DATE) AS play_date, count(*) AS plays,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS listened_ms
FROM ({_FIRST_VALID_PLAYS}) GROUP BY 1"""

STREAM_LISTENING_SESSIONS_SQL = f"""
WITH plays AS ({_FIRST_VALID_PLAYS}),
numbered AS (
  SELECT *, count(*) FILTER (goes_on IS NOT true) OVER (ORDER BY time_played, unique_id ROWS UNBOUNDED PRECEDING) AS session FROM (
    SELECT unique_id, track_id, time_played,
           time_played - lag(time_played) OVER (ORDER BY time_played, unique_id) <= INTERVAL 30 MINUTE AS goes_on FROM plays))
SELECT min(time_played) AS session_start, max(time_played) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS distinct_tracks
FROM numbered GROUP BY session"""

INGEST_STREAM_SQL = f"SELECT table_name, rows_added FROM ({INGEST_BATCH_SQL})"

REFERENCE_SQL = {
    "ingest_stream": INGEST_STREAM_SQL,
    "stream_track_counts": STREAM_TRACK_COUNTS_SQL,
    "stream_listening_sessions": STREAM_LISTENING_SESSIONS_SQL,
    "stream_daily_listening": STREAM_DAILY_LISTENING_SQL,
}
