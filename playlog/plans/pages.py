"""Jobs over saved pages: the normalized per-item rows and their checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.time import local_play_time, play_key
from playlog.operators import normalize
from playlog.operators.dedup import keep_first
from playlog.operators.normalize import flatten_items
from playlog.operators.validate import rejected_rows as rejected_rows_of
from playlog.operators.validate import valid_rows
from playlog.schemas import TABLES
from playlog.sources.pages import parse_responses, read_recent_pages, read_response_log


def recent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_recent_pages(spark, f"{data_dir}/recent_pages.parquet")


def response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_response_log(spark, f"{data_dir}/response_log.parquet")


def items_of(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    return flatten_items(recent_pages(spark, data_dir), distinct=distinct)


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of every saved page: batch_id, item_pos, played_at, track_id."""
    return normalize.explode_items(recent_pages(spark, data_dir))


def extract_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.extract_albums(items_of(spark, data_dir))


def extract_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.extract_artists(items_of(spark, data_dir))


def extract_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.extract_tracks(items_of(spark, data_dir))


def extract_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.extract_plays(items_of(spark, data_dir))


def release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (album, date text, precision) with its completed date."""
    albums = items_of(spark, data_dir, distinct=False).where(F.col("album_id").isNotNull())
    distinct = albums.select("album_id", "release_date_raw", "precision_raw").distinct()
    return distinct.withColumn(
        "release_date", normalize.complete_release_date("release_date_raw", "precision_raw")
    )


def local_play_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct played_at text with its US/Eastern wall-clock time."""
    texts = items_of(spark, data_dir, distinct=False).select("played_at").distinct()
    return texts.withColumn("time_played", local_play_time("played_at"))


def play_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (track id, played_at) with the play key it gives."""
    pairs = items_of(spark, data_dir, distinct=False).select("track_id", "played_at").distinct()
    return pairs.withColumn("unique_id", play_key("track_id", local_play_time("played_at")))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted rows that break a warehouse constraint, with the reason."""
    return rejected_rows_of(items_of(spark, data_dir))


def _dedup(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    schema, key = TABLES[table]
    valid = valid_rows(table, items_of(spark, data_dir, distinct=False))
    return keep_first(valid, key).select(*schema.fieldNames())


def dedup_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dedup(spark, data_dir, "albums")


def dedup_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dedup(spark, data_dir, "artists")


def dedup_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dedup(spark, data_dir, "tracks")


def dedup_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dedup(spark, data_dir, "tracks_played")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved raw response as batch_id, item_count and a corrupt flag."""
    parsed = parse_responses(response_log(spark, data_dir))
    count = F.when(~F.col("corrupt"), F.coalesce(F.size("items"), F.lit(0)))
    return parsed.select("batch_id", count.cast("int").alias("item_count"), "corrupt")


def corrupt_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved responses whose body is null or not a JSON object, once per batch."""
    parsed = parse_responses(response_log(spark, data_dir)).where("corrupt")
    return parsed.select("batch_id", "fetched_at", "status", "reason").dropDuplicates(["batch_id"])


# ------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over the same tables
# registered as views under their names; the tests compare the two.

RECENT_PAGES_SOURCE = "SELECT DISTINCT ON (batch_id) batch_id, fetched_at, items FROM recent_pages"

# Raw bodies parsed with the item fields the load uses; corrupt bodies give no items.
_BODY_STRUCTURE = (
    '{"items": [{"played_at": "VARCHAR", "track": {"id": "VARCHAR", "name": "VARCHAR", "duration_ms": "BIGINT", '
    '"external_urls": {"web": "VARCHAR"}, "artists": [{"id": "VARCHAR", "name": "VARCHAR", '
    '"external_urls": {"web": "VARCHAR"}}], "album": {"id": "VARCHAR", "name": "VARCHAR", '
    '"release_date": "VARCHAR", "release_date_precision": "VARCHAR", "external_urls": {"web": "VARCHAR"}, '
    '"artists": [{"id": "VARCHAR"}]}}}]}'
)
BODY_IS_OBJECT = "body IS NOT NULL AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'"
RESPONSE_PAGES_SOURCE = f"""SELECT DISTINCT ON (batch_id) batch_id, fetched_at,
  CASE WHEN {BODY_IS_OBJECT} THEN from_json(body, '{_BODY_STRUCTURE}').items END AS items
FROM response_log"""


def flat_cte(source: str, prefix: str = "") -> str:
    """CTEs ``<prefix>pg`` (pages), ``<prefix>it`` (items) and ``<prefix>fl`` (flat item fields)."""
    p = prefix
    return rf"""
{p}pg AS ({source}),
{p}it AS (
  SELECT batch_id, fetched_at, CAST(unnest(generate_series(0, len(items) - 1)) AS INTEGER) AS item_pos,
         unnest(items) AS item
  FROM {p}pg),
{p}fl AS (
  SELECT batch_id, item_pos, fetched_at, item.played_at AS played_at,
         item.track.id AS track_id, item.track.name AS track_name, item.track.duration_ms AS duration_ms,
         item.track.external_urls.web AS track_url, item.track.album.id AS album_id,
         item.track.album.name AS album_name, item.track.album.release_date AS release_date_raw,
         item.track.album.release_date_precision AS precision_raw,
         item.track.album.external_urls.web AS album_url, item.track.album.artists[1].id AS album_artist_id,
         item.track.artists[1].id AS artist_id, item.track.artists[1].name AS artist_name,
         item.track.artists[1].external_urls.web AS artist_url,
         CASE WHEN regexp_full_match(item.played_at,
                   '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})')
              THEN TRY_CAST(item.played_at AS TIMESTAMPTZ) END AS instant
  FROM {p}it)"""


def derived_cte(flat: str = "fl") -> str:
    """CTEs ``pl``, ``items`` and ``ex``: local time, play key, duration and release date."""
    return rf"""
pl AS (SELECT *, date_trunc('second', timezone('US/Eastern', instant)) AS time_played FROM {flat}),
items AS (
  SELECT *, track_id || '|' || CAST(epoch(time_played) AS BIGINT) AS unique_id,
         CASE lower(precision_raw) WHEN 'day' THEN release_date_raw
              WHEN 'month' THEN release_date_raw || '-01' WHEN 'year' THEN release_date_raw || '-01-01' END AS padded,
         CASE WHEN duration_ms BETWEEN -2147483648 AND 2147483647 THEN CAST(duration_ms AS INTEGER) END AS duration
  FROM pl),
ex AS (
  SELECT *, CASE WHEN regexp_full_match(padded, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST(padded AS DATE) END AS release_date
  FROM items)"""


ITEMS_CTE = flat_cte(RECENT_PAGES_SOURCE) + "," + derived_cte()
RESPONSE_ITEMS_CTE = flat_cte(RESPONSE_PAGES_SOURCE) + "," + derived_cte()
BOTH_ITEMS_CTE = (
    flat_cte(RECENT_PAGES_SOURCE, "r_")
    + ","
    + flat_cte(RESPONSE_PAGES_SOURCE, "j_")
    + ",\nfl AS (SELECT * FROM r_fl UNION ALL SELECT * FROM j_fl),"
    + derived_cte()
)

EXPLODE_ITEMS_SQL = f"WITH {ITEMS_CTE} SELECT batch_id, item_pos, played_at, track_id FROM ex"

EXTRACT_ALBUMS_SQL = f"""WITH {ITEMS_CTE}
SELECT batch_id, item_pos, album_id, album_name, release_date, album_url, artist_id FROM ex"""

EXTRACT_ARTISTS_SQL = f"""WITH {ITEMS_CTE}
SELECT batch_id, item_pos, artist_id, artist_name, artist_url FROM ex"""

EXTRACT_TRACKS_SQL = f"""WITH {ITEMS_CTE}
SELECT batch_id, item_pos, track_id, track_name, duration, track_url, album_id, album_artist_id AS artist_id FROM ex"""

EXTRACT_PLAYS_SQL = f"""WITH {ITEMS_CTE}
SELECT batch_id, item_pos, unique_id, track_id, time_played FROM ex"""

RELEASE_DATES_SQL = f"""WITH {ITEMS_CTE}
SELECT DISTINCT album_id, release_date_raw, precision_raw, release_date FROM ex WHERE album_id IS NOT NULL"""

LOCAL_PLAY_TIMES_SQL = f"WITH {ITEMS_CTE} SELECT DISTINCT played_at, time_played FROM ex"

PLAY_KEYS_SQL = f"WITH {ITEMS_CTE} SELECT DISTINCT track_id, played_at, unique_id FROM ex"

_LONG = "length({}) > 255"


def _too_long(*cols: str) -> str:
    return " OR ".join(_LONG.format(c) for c in cols)


def checked_cte(items_cte: str) -> str:
    """``items_cte`` plus ``chk``: the first failed check of each item per table (null when valid)."""
    return f"""{items_cte},
chk AS (
  SELECT *,
    CASE WHEN album_id IS NULL THEN 'null_key'
         WHEN {_too_long("album_id", "album_name", "album_url", "artist_id")} THEN 'too_long' END AS r_albums,
    CASE WHEN artist_id IS NULL THEN 'null_key'
         WHEN {_too_long("artist_id", "artist_name", "artist_url")} THEN 'too_long' END AS r_artists,
    CASE WHEN track_id IS NULL THEN 'null_key'
         WHEN {_too_long("track_id", "track_name", "track_url", "album_id", "album_artist_id")} THEN 'too_long'
         WHEN duration_ms IS NOT NULL AND duration IS NULL THEN 'bad_duration' END AS r_tracks,
    CASE WHEN unique_id IS NULL OR track_id IS NULL THEN 'null_key'
         WHEN {_too_long("unique_id", "track_id")} THEN 'too_long' END AS r_plays
  FROM ex)"""


CHECKED_CTE = checked_cte(ITEMS_CTE)


def rejected_sql(checked: str) -> str:
    return f"""WITH {checked}
SELECT 'albums' AS table_name, batch_id, item_pos, r_albums AS reason FROM chk WHERE r_albums IS NOT NULL
UNION ALL SELECT 'artists', batch_id, item_pos, r_artists FROM chk WHERE r_artists IS NOT NULL
UNION ALL SELECT 'tracks', batch_id, item_pos, r_tracks FROM chk WHERE r_tracks IS NOT NULL
UNION ALL SELECT 'tracks_played', batch_id, item_pos, r_plays FROM chk WHERE r_plays IS NOT NULL"""


REJECTED_ROWS_SQL = rejected_sql(CHECKED_CTE)


# the warehouse columns and key of each table, as selected from ``chk``
FIRST_VALID = {
    "albums": ("album_id, album_name, release_date, album_url, artist_id", "album_id", "r_albums"),
    "artists": ("artist_id, artist_name, artist_url", "artist_id", "r_artists"),
    "tracks": ("track_id, track_name, duration, track_url, album_id, album_artist_id AS artist_id", "track_id", "r_tracks"),
    "tracks_played": ("unique_id, track_id, time_played", "unique_id", "r_plays"),
}


def first_valid_sql(checked: str, table: str) -> str:
    """The first valid row per key in (batch_id, item_pos) order."""
    cols, key, reason = FIRST_VALID[table]
    return f"""WITH {checked}
SELECT {cols} FROM chk WHERE {reason} IS NULL
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_id, item_pos) = 1"""


DEDUP_ALBUMS_SQL = first_valid_sql(CHECKED_CTE, "albums")
DEDUP_ARTISTS_SQL = first_valid_sql(CHECKED_CTE, "artists")
DEDUP_TRACKS_SQL = first_valid_sql(CHECKED_CTE, "tracks")
DEDUP_PLAYS_SQL = first_valid_sql(CHECKED_CTE, "tracks_played")

READ_PAGES_SQL = """
SELECT batch_id,
       CASE WHEN body IS NULL OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN NULL
            WHEN json_type(body, '$.items') = 'ARRAY' THEN CAST(json_array_length(body, '$.items') AS INTEGER)
            ELSE 0 END AS item_count,
       body IS NULL OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' AS corrupt
FROM response_log"""

CORRUPT_RESPONSES_SQL = """
SELECT DISTINCT batch_id, fetched_at, status, CASE WHEN body IS NULL THEN 'null_body' ELSE 'malformed' END AS reason
FROM response_log
WHERE body IS NULL OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT'"""

REFERENCE_SQL = {
    "explode_items": EXPLODE_ITEMS_SQL,
    "extract_albums": EXTRACT_ALBUMS_SQL,
    "extract_artists": EXTRACT_ARTISTS_SQL,
    "extract_tracks": EXTRACT_TRACKS_SQL,
    "extract_plays": EXTRACT_PLAYS_SQL,
    "release_dates": RELEASE_DATES_SQL,
    "local_play_times": LOCAL_PLAY_TIMES_SQL,
    "play_keys": PLAY_KEYS_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "dedup_albums": DEDUP_ALBUMS_SQL,
    "dedup_artists": DEDUP_ARTISTS_SQL,
    "dedup_tracks": DEDUP_TRACKS_SQL,
    "dedup_plays": DEDUP_PLAYS_SQL,
    "read_pages": READ_PAGES_SQL,
    "corrupt_responses": CORRUPT_RESPONSES_SQL,
}
