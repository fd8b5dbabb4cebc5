"""What the saved pages know beyond the warehouse: dated track details, all credits, listening contexts.

Loads keep the first details of a track and its first credit only.  These jobs
go back to the pages, where every play carries the details of its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.time import EASTERN
from playlog.operators.normalize import extract_plays, extract_tracks, flatten_items
from playlog.operators.sequence import fill_forward, following, previous, slice_in_order
from playlog.operators.validate import kept_rows
from playlog.plans.pages import CHECKED_CTE, recent_pages
from playlog.schemas import CONTEXT_ITEM
from playlog.session import work_path
from playlog.sources.pages import read_recent_pages
from playlog.sources.warehouse import read_tables

DETAILS = ["track_name", "duration_ms", "album_id"]


def kept_plays(items: DataFrame, *more: str) -> DataFrame:
    """Each play once, as the first page that shows it has it, with further item columns."""
    return kept_rows("tracks_played", extract_plays(items, EASTERN, *more), "track_id", "time_played", *more)


# ---------------------------------------------------------------- versions


def track_versions(plays: DataFrame) -> DataFrame:
    """Runs of plays of a track with the same details, and whether a run is the track's first.

    The plays are cut into even slices of the order (track, time), so a track
    that makes a large part of all plays spreads over several tasks; runs that
    cross slices are stitched.
    """
    order = ["track_id", "time_played"]
    sliced = slice_in_order(plays.select(*order, *DETAILS), order)
    prev = previous(sliced, order, ["track_id", *DETAILS])
    first = ~F.col("prev_track_id").eqNullSafe(F.col("track_id"))
    same = F.struct(*DETAILS).eqNullSafe(F.struct(*(F.col(f"prev_{c}").alias(c) for c in DETAILS)))
    started = fill_forward(prev.withColumn("first", first), order, F.when(first | ~same, F.col("time_played")), "valid_from")
    # a row's successor in the order ends its version when it is of the same track; the last row's one counts
    nxt = following(started, order, order)
    ends = F.when(F.col("next_track_id") == F.col("track_id"), F.col("next_time_played"))
    out = nxt.groupBy("track_id", "valid_from").agg(
        F.max_by(ends, "time_played").alias("valid_to"),
        *(F.min(c).alias(c) for c in DETAILS),
        F.count("*").alias("plays"),
        F.bool_or("first").alias("first"),
    )
    return out


def track_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names, lengths and albums each track has had, and from when to when."""
    plays = kept_plays(flatten_items(recent_pages(spark, data_dir), distinct=False), *DETAILS)
    return track_versions(plays).select("track_id", "valid_from", "valid_to", *DETAILS, "plays")


def as_of_versions(plays: DataFrame, versions: DataFrame) -> DataFrame:
    """Adds to each play the version of its track at its time; a play older than all gets the first.

    Versions and plays are put in one order of track and time, and each play
    takes the last version before it.  A first version stands before all plays
    of its track.  Plays without a time, or of a track without versions, get
    nulls.
    """
    version = F.struct("track_id", *DETAILS, "valid_from")
    marks = versions.select(
        "track_id", F.when(~F.col("first"), F.col("valid_from")).alias("at"), F.lit("").alias("unique_id"), version.alias("version")
    )
    timed = plays.select("track_id", F.col("time_played").alias("at"), "unique_id", F.lit(None).cast(marks.schema["version"].dataType).alias("version"))
    # a play's key is never empty, so at the same second the version comes first
    order = ["track_id", "at", "unique_id"]
    sliced = slice_in_order(marks.unionByName(timed), order)
    filled = fill_forward(sliced, order, F.col("version"), "last").where(F.col("version").isNull())
    known = F.col("at").isNotNull() & (F.col("last.track_id") == F.col("track_id"))
    values = [F.when(known, F.col(f"last.{c}")).alias(c) for c in (*DETAILS, "valid_from")]
    return filled.select("unique_id", "track_id", F.col("at").alias("time_played"), *values)


def plays_with_track_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored play with its track's name, length and album as they were when it was played."""
    plays = kept_plays(flatten_items(recent_pages(spark, data_dir), distinct=False), *DETAILS)
    return as_of_versions(read_tables(spark, data_dir)["tracks_played"], track_versions(plays))


# ---------------------------------------------------------------- credits


def track_credits(pages: DataFrame) -> DataFrame:
    """track_id, artist_id, artist_name, lead and the credit's place in the pages, one row for each artist of a track.

    A track's credits are those of the item that a load keeps for it.  The first
    in the list leads.  Credits without an id are nobody's; an artist named twice
    has the earlier credit.
    """
    items = flatten_items(pages, distinct=False, credits=lambda item: item["track"]["artists"])
    tracks = kept_rows("tracks", extract_tracks(items, True, "credits"), "credits")
    credit = tracks.select("track_id", "batch_id", "item_pos", F.posexplode("credits").alias("place", "artist"))
    credit = credit.where(F.col("artist.id").isNotNull())
    first = F.min(F.struct("place", F.col("artist.name").alias("name"), "batch_id", "item_pos")).alias("c")
    return credit.groupBy("track_id", F.col("artist.id").alias("artist_id")).agg(first).select(
        "track_id", "artist_id", F.col("c.name").alias("artist_name"), (F.col("c.place") == 0).alias("lead"), "c.batch_id", "c.item_pos", "c.place"
    )


def artist_credit_plays(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Plays of every artist as lead and as featured artist; writes the credits of all tracks to ``out``."""
    out = out or work_path(spark, "track_credits")
    track_credits(recent_pages(spark, data_dir)).write.parquet(out)
    credits = spark.read.parquet(out)
    counts = read_tables(spark, data_dir)["tracks_played"].groupBy("track_id").agg(F.count("*").alias("n"))
    # artists are named by their first credit, whether that track was played or not
    per_artist = credits.join(counts, "track_id", "left").groupBy("artist_id").agg(
        F.min(F.struct("batch_id", "item_pos", "place", "artist_name"))["artist_name"].alias("artist_name"),
        F.coalesce(F.sum(F.when(F.col("lead"), F.col("n"))), F.lit(0)).alias("lead_plays"),
        F.coalesce(F.sum(F.when(~F.col("lead"), F.col("n"))), F.lit(0)).alias("featured_plays"),
        F.count("n").alias("distinct_tracks"),
    )
    return per_artist.where(F.col("distinct_tracks") > 0)


# ---------------------------------------------------------------- contexts


def listening_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and time by the playlist, album page or artist page that they were started from."""
    pages = read_recent_pages(spark, f"{data_dir}/recent_pages.parquet", CONTEXT_ITEM)
    items = flatten_items(
        pages, False, context_type=lambda item: item["context"]["type"], context_uri=lambda item: item["context"]["uri"]
    )
    plays = kept_plays(items, "context_type", "context_uri", "duration_ms")
    return plays.groupBy("context_type", "context_uri").agg(
        F.count("*").alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).alias("listened_ms"),
        F.max("time_played").alias("last_played"),
    )


# ------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what the jobs above return; the tests compare the two.

_VERSIONS = f"""WITH {CHECKED_CTE},
kept AS (
  SELECT * FROM chk WHERE r_plays IS NULL
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY batch_id, item_pos) = 1),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(track_name) OVER w IS DISTINCT FROM track_name
                   OR lag(duration_ms) OVER w IS DISTINCT FROM duration_ms
                   OR lag(album_id) OVER w IS DISTINCT FROM album_id THEN 1 ELSE 0 END AS starts
  FROM kept WINDOW w AS (PARTITION BY track_id ORDER BY time_played)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY track_id ORDER BY time_played) AS version FROM marked),
versions AS (
  SELECT track_id, min(time_played) AS valid_from, any_value(track_name) AS track_name,
         any_value(duration_ms) AS duration_ms, any_value(album_id) AS album_id, count(*) AS plays
  FROM numbered GROUP BY track_id, version)"""

TRACK_HISTORY_SQL = f"""{_VERSIONS}
SELECT track_id, valid_from, lead(valid_from) OVER (PARTITION BY track_id ORDER BY valid_from) AS valid_to,
       track_name, duration_ms, album_id, plays FROM versions"""

PLAYS_WITH_TRACK_VERSIONS_SQL = f"""{_VERSIONS}
SELECT p.unique_id, p.track_id, p.time_played, v.track_name, v.duration_ms, v.album_id, v.valid_from
FROM tracks_played p LEFT JOIN versions v ON v.track_id = p.track_id AND p.time_played IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.unique_id
  ORDER BY v.valid_from > p.time_played, CASE WHEN v.valid_from > p.time_played THEN v.valid_from END, v.valid_from DESC) = 1"""

ARTIST_CREDIT_PLAYS_SQL = f"""WITH {CHECKED_CTE},
kept AS (
  SELECT batch_id, item_pos, track_id FROM chk WHERE r_tracks IS NULL
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY batch_id, item_pos) = 1),
listed AS (
  SELECT k.*, unnest(it.item.track.artists) AS artist, unnest(range(len(it.item.track.artists))) AS place
  FROM kept k JOIN it USING (batch_id, item_pos)),
credits AS (
  SELECT track_id, artist.id AS artist_id, artist.name AS artist_name, place, batch_id, item_pos FROM listed
  WHERE artist.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY track_id, artist.id ORDER BY place) = 1),
names AS (
  SELECT artist_id, artist_name FROM credits
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY batch_id, item_pos, place) = 1)
SELECT c.artist_id, any_value(n.artist_name) AS artist_name, count(*) FILTER (place = 0) AS lead_plays,
       count(*) FILTER (place > 0) AS featured_plays, count(DISTINCT c.track_id) AS distinct_tracks
FROM tracks_played JOIN credits c USING (track_id) JOIN names n USING (artist_id) GROUP BY 1"""

LISTENING_CONTEXTS_SQL = f"""WITH {CHECKED_CTE},
kept AS (
  SELECT * FROM chk WHERE r_plays IS NULL
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY batch_id, item_pos) = 1)
SELECT it.item.context.type AS context_type, it.item.context.uri AS context_uri, count(*) AS plays,
       count(DISTINCT track_id) AS distinct_tracks, CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS listened_ms,
       max(time_played) AS last_played
FROM kept JOIN it USING (batch_id, item_pos) GROUP BY 1, 2"""

REFERENCE_SQL = {
    "track_history": TRACK_HISTORY_SQL,
    "plays_with_track_versions": PLAYS_WITH_TRACK_VERSIONS_SQL,
    "artist_credit_plays": ARTIST_CREDIT_PLAYS_SQL,
    "listening_contexts": LISTENING_CONTEXTS_SQL,
}
