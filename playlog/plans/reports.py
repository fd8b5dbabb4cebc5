"""Listening reports over the warehouse tables.

The weekly reports answer "last week" as every play at or after midnight
``days`` days before ``as_of``, with no upper bound, so rows stamped in the
future still count.  Rankings group by *names*, so different ids with equal
names merge, and keep the two artist routes (see ``operators.joins``).

Plan shape: the play table is filtered (the bound reaches the Parquet scan),
reduced to one count per track id, and only then joined to the dimensions;
the name-level aggregate and a bounded top-n finish the report.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.functions.time import EASTERN, local_date, week_start
from playlog.operators.joins import plays_per_track, with_albums, with_track_artists, with_tracks
from playlog.operators.ranking import top_n, top_n_per
from playlog.sources.warehouse import read_tables

REPORT_DAYS = 7
TOP = 10


def floor_div(x, n: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    x = F.col(x) if isinstance(x, str) else x
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def today(tz: str = EASTERN) -> dt.date:
    """The listener's date: reports without a date are about the last week up to now."""
    return dt.datetime.now(ZoneInfo(tz)).date()


def first_day(as_of: dt.date | None, days: int) -> dt.date:
    """The date ``days`` days before ``as_of``, by default before today."""
    return (as_of or today()) - dt.timedelta(days=days)


def cutoff(as_of: dt.date | None, days: int) -> Column:
    """Midnight of the first day, as a zone-less timestamp."""
    return F.lit(first_day(as_of, days)).cast("date").cast("timestamp_ntz")


def recent(plays: DataFrame, as_of=None, days: int = REPORT_DAYS) -> DataFrame:
    """Plays at or after the cutoff, no upper bound; null times never qualify."""
    return plays.where(F.col("time_played") >= cutoff(as_of, days))


# ---------------------------------------------------------------- operators


def track_counts(plays: DataFrame, *keys: str) -> DataFrame:
    """Plays per (keys..., track_id); the reduced input of every play report."""
    return plays.groupBy(*keys, "track_id").agg(F.count("*").alias("n"))


def listening_total(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row: total_ms of full track lengths over plays of known tracks (null if none)."""
    joined = with_tracks(plays_per_track(plays), tracks.select("track_id", "duration"))
    return joined.agg(F.sum(F.col("n") * F.col("duration")).alias("total_ms"))


def hours_minutes(total: str = "total_ms", wrap_hours: bool = True) -> list[Column]:
    hours = floor_div(total, 3_600_000)
    if wrap_hours:
        hours = hours % 24
    return [hours.alias("hours"), (floor_div(total, 60_000) % 60).alias("minutes")]


def track_artist_counts(plays: DataFrame, tracks: DataFrame, artists: DataFrame, *keys: str) -> DataFrame:
    """(keys..., track_name, artist_name, n) reached through each track's artist."""
    counts = track_counts(plays, *keys)
    t = tracks.select("track_id", "track_name", "artist_id")
    a = artists.select("artist_id", "artist_name")
    return with_track_artists(counts, t, a)


def album_artist_counts(plays, tracks, albums, artists, *keys: str) -> DataFrame:
    counts = track_counts(plays, *keys)
    return with_albums(
        counts,
        tracks.select("track_id", "album_id", "artist_id"),
        albums.select("album_id", "album_name", "artist_id"),
        artists.select("artist_id", "artist_name"),
    )


def name_counts(joined: DataFrame, by, *keys: str) -> DataFrame:
    return joined.groupBy(*keys, *by).agg(F.sum("n").alias("play_count"))


def collated_counts(joined: DataFrame, by, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Counts grouped by names under ``collation``; a group shows its smallest member."""
    keys = [F.collate(F.col(c), collation).alias(f"_k_{c}") for c in by]
    shown = [F.min(c).alias(c) for c in by]
    grouped = joined.groupBy(*keys).agg(*shown, F.sum("n").alias("play_count"))
    return grouped.select(*by, "play_count")


def top_tracks(tables, as_of=None, days=REPORT_DAYS, n=TOP, collation=None) -> DataFrame:
    plays = recent(tables["tracks_played"], as_of, days)
    joined = track_artist_counts(plays, tables["tracks"], tables["artists"])
    by = ["track_name", "artist_name"]
    counts = collated_counts(joined, by, collation) if collation else name_counts(joined, by)
    return top_n(counts, by, n)


def top_albums(tables, as_of=None, days=REPORT_DAYS, n=TOP, collation=None) -> DataFrame:
    plays = recent(tables["tracks_played"], as_of, days)
    joined = album_artist_counts(plays, tables["tracks"], tables["albums"], tables["artists"])
    by = ["album_name", "artist_name"]
    counts = collated_counts(joined, by, collation) if collation else name_counts(joined, by)
    return top_n(counts, by, n)


def top_artists(tables, as_of=None, days=REPORT_DAYS, n=TOP, collation=None) -> DataFrame:
    plays = recent(tables["tracks_played"], as_of, days)
    joined = track_artist_counts(plays, tables["tracks"], tables["artists"])
    by = ["artist_name"]
    counts = collated_counts(joined, by, collation) if collation else name_counts(joined, by)
    return top_n(counts, by, n)


# ---------------------------------------------------------------- jobs


def recent_plays(spark: SparkSession, data_dir: str, as_of=None, days: int = REPORT_DAYS) -> DataFrame:
    """Stored plays at or after midnight ``days`` days before ``as_of``."""
    return recent(read_tables(spark, data_dir)["tracks_played"], as_of, days)


def weekly_listening_time(spark: SparkSession, data_dir: str, as_of=None, days=REPORT_DAYS) -> DataFrame:
    """Last week's listening time; hours wrap at 24 as the report always has."""
    t = read_tables(spark, data_dir)
    total = listening_total(recent(t["tracks_played"], as_of, days), t["tracks"])
    return total.select(*hours_minutes())


def listening_time_unwrapped(spark: SparkSession, data_dir: str, as_of=None, days=REPORT_DAYS) -> DataFrame:
    """Last week's listening time with the exact total and unwrapped hours."""
    t = read_tables(spark, data_dir)
    total = listening_total(recent(t["tracks_played"], as_of, days), t["tracks"])
    return total.select("total_ms", *hours_minutes(wrap_hours=False))


def play_counts(spark: SparkSession, data_dir: str, as_of=None, days=REPORT_DAYS) -> DataFrame:
    """The full (track name, artist name) ranking behind the top-tracks report."""
    t = read_tables(spark, data_dir)
    joined = track_artist_counts(recent(t["tracks_played"], as_of, days), t["tracks"], t["artists"])
    return name_counts(joined, ["track_name", "artist_name"])


def weekly_top_tracks(spark: SparkSession, data_dir: str, as_of=None, days=REPORT_DAYS) -> DataFrame:
    return top_tracks(read_tables(spark, data_dir), as_of, days)


def weekly_top_albums(spark: SparkSession, data_dir: str, as_of=None, days=REPORT_DAYS) -> DataFrame:
    return top_albums(read_tables(spark, data_dir), as_of, days)


def weekly_top_artists(spark: SparkSession, data_dir: str, as_of=None, days=REPORT_DAYS) -> DataFrame:
    return top_artists(read_tables(spark, data_dir), as_of, days)


def weekly_top_tracks_ci(spark: SparkSession, data_dir: str, as_of=None, days=REPORT_DAYS) -> DataFrame:
    """Weekly top tracks with names compared regardless of case and accents."""
    return top_tracks(read_tables(spark, data_dir), as_of, days, collation="UNICODE_CI_AI")


def weekly_top_albums_ci(spark: SparkSession, data_dir: str, as_of=None, days=REPORT_DAYS) -> DataFrame:
    return top_albums(read_tables(spark, data_dir), as_of, days, collation="UNICODE_CI_AI")


def weekly_top_artists_ci(spark: SparkSession, data_dir: str, as_of=None, days=REPORT_DAYS) -> DataFrame:
    return top_artists(read_tables(spark, data_dir), as_of, days, collation="UNICODE_CI_AI")


def all_time_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    joined = track_artist_counts(t["tracks_played"], t["tracks"], t["artists"])
    by = ["track_name", "artist_name"]
    return top_n(name_counts(joined, by), by)


def all_time_top_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    joined = album_artist_counts(t["tracks_played"], t["tracks"], t["albums"], t["artists"])
    by = ["album_name", "artist_name"]
    return top_n(name_counts(joined, by), by)


def all_time_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    joined = track_artist_counts(t["tracks_played"], t["tracks"], t["artists"])
    return top_n(name_counts(joined, ["artist_name"]), ["artist_name"])


def plays_with_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored play of a known track, with the track's details."""
    t = read_tables(spark, data_dir)
    tracks = t["tracks"].select("track_id", "track_name", "duration", "album_id", "artist_id")
    joined = with_tracks(t["tracks_played"], tracks)
    return joined.select("unique_id", "track_id", "time_played", "track_name", "duration", "album_id", "artist_id")


def plays_with_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with the artist reached through the track row."""
    t = read_tables(spark, data_dir)
    tracks = t["tracks"].select("track_id", "track_name", "duration", "artist_id")
    joined = with_track_artists(t["tracks_played"], tracks, t["artists"].select("artist_id", "artist_name"))
    return joined.select("unique_id", "time_played", "track_id", "track_name", "duration", "artist_id", "artist_name")


def plays_with_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with the album and the artist reached through the album row."""
    t = read_tables(spark, data_dir)
    joined = with_albums(
        t["tracks_played"],
        t["tracks"].select("track_id", "album_id", "artist_id"),
        t["albums"].select("album_id", "album_name", "artist_id"),
        t["artists"].select("artist_id", "artist_name"),
    )
    return joined.select("unique_id", "time_played", "track_id", "album_id", "album_name", "artist_id", "artist_name")


def compilation_dropouts(spark: SparkSession, data_dir: str, as_of=None, days=REPORT_DAYS) -> DataFrame:
    """Last week's plays that count for time and albums but not for track or artist rankings."""
    t = read_tables(spark, data_dir)
    known = t["artists"].select("artist_id", F.lit(True).alias("_known")).dropDuplicates(["artist_id"])
    # Decide per track first (dimension-sized), then pick the plays of those tracks.
    tracks = t["tracks"].select("track_id", F.col("artist_id").alias("track_artist_id"))
    dropped = (
        tracks.join(known, tracks.track_artist_id == known.artist_id, "left")
        .where(F.col("_known").isNull())
        .select(
            "track_id",
            "track_artist_id",
            F.when(F.col("track_artist_id").isNull(), "null_artist").otherwise("no_artist_row").alias("reason"),
        )
    )
    plays = recent(t["tracks_played"], as_of, days)
    out = plays.join(dropped, "track_id", "inner")
    return out.select("unique_id", "track_id", "time_played", "track_artist_id", "reason")


# ------------------------------------------------------------ history views


def weekly_top_tracks_history(spark: SparkSession, data_dir: str, n: int = TOP) -> DataFrame:
    """The top tracks of every Monday-based week, ranked 1..n."""
    t = read_tables(spark, data_dir)
    plays = t["tracks_played"].where(F.col("time_played").isNotNull()).withColumn("week_start", week_start("time_played"))
    joined = track_artist_counts(plays, t["tracks"], t["artists"], "week_start")
    by = ["track_name", "artist_name"]
    ranked = top_n_per(name_counts(joined, by, "week_start"), "week_start", by, n)
    return ranked.select("week_start", "rank", *by, "play_count")


def weekly_totals(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """week_start, plays and total_ms over plays of known tracks."""
    timed = plays.where(F.col("time_played").isNotNull()).withColumn("week_start", week_start("time_played"))
    joined = with_tracks(track_counts(timed, "week_start"), tracks.select("track_id", "duration"))
    return joined.groupBy("week_start").agg(
        F.sum("n").alias("plays"),
        F.coalesce(F.sum(F.col("n") * F.col("duration")), F.lit(0)).cast("long").alias("total_ms"),
    )


def weekly_listening_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening time of every week, hours not wrapped."""
    t = read_tables(spark, data_dir)
    weekly = weekly_totals(t["tracks_played"], t["tracks"])
    return weekly.select("week_start", "plays", "total_ms", *hours_minutes(wrap_hours=False))


def daily_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wall-clock date: plays, plays of known tracks, listened ms, distinct tracks."""
    t = read_tables(spark, data_dir)
    plays = t["tracks_played"].where(F.col("time_played").isNotNull()).withColumn("play_date", local_date("time_played"))
    counts = track_counts(plays, "play_date")
    tracks = t["tracks"].select("track_id", "duration", F.lit(1).alias("_known"))
    joined = counts.join(tracks, "track_id", "left")
    return joined.groupBy("play_date").agg(
        F.sum("n").alias("plays"),
        F.coalesce(F.sum(F.col("n") * F.col("_known")), F.lit(0)).cast("long").alias("known_plays"),
        F.coalesce(F.sum(F.col("n") * F.col("duration")), F.lit(0)).cast("long").alias("listened_ms"),
        F.count_distinct("track_id").alias("distinct_tracks"),
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per (weekday 1=Monday..7, hour) with their share of all timed plays."""
    plays = read_tables(spark, data_dir)["tracks_played"].where(F.col("time_played").isNotNull())
    weekday = ((F.dayofweek("time_played") + 5) % 7 + 1).cast("int")
    cells = plays.groupBy(weekday.alias("weekday"), F.hour("time_played").cast("int").alias("hour")).agg(
        F.count("*").alias("plays")
    )
    # at most 168 cells, so the total over all of them is a small single-task window
    total = F.sum("plays").over(Window.partitionBy())
    return cells.withColumn("share", F.col("plays") / total)


def monthly_top_artists(spark: SparkSession, data_dir: str, n: int = TOP) -> DataFrame:
    t = read_tables(spark, data_dir)
    plays = t["tracks_played"].where(F.col("time_played").isNotNull())
    plays = plays.withColumn("month_start", F.trunc(local_date("time_played"), "month"))
    joined = track_artist_counts(plays, t["tracks"], t["artists"], "month_start")
    ranked = top_n_per(name_counts(joined, ["artist_name"], "month_start"), "month_start", ["artist_name"], n)
    return ranked.select("month_start", "rank", "artist_name", "play_count")


def _top_name_per(joined: DataFrame, group: str, name: str) -> DataFrame:
    counts = joined.groupBy(group, name).agg(F.sum("n").alias("play_count"))
    return top_n_per(counts, group, [name], 1).select(group, name)


def year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: plays, listened ms, distinct tracks, favourite track and artist names."""
    t = read_tables(spark, data_dir)
    plays = t["tracks_played"].where(F.col("time_played").isNotNull())
    counts = track_counts(plays.withColumn("year", F.year("time_played").cast("int")), "year")
    tracks = t["tracks"].select("track_id", "track_name", "duration", "artist_id")
    with_t = with_tracks(counts, tracks)
    with_a = with_t.join(t["artists"].select("artist_id", "artist_name"), "artist_id", "inner")
    base = counts.groupBy("year").agg(F.sum("n").alias("plays"), F.count_distinct("track_id").alias("distinct_tracks"))
    listened = with_t.groupBy("year").agg(F.sum(F.col("n") * F.col("duration")).alias("listened_ms"))
    top_track = _top_name_per(with_t, "year", "track_name").withColumnRenamed("track_name", "top_track_name")
    top_artist = _top_name_per(with_a, "year", "artist_name").withColumnRenamed("artist_name", "top_artist_name")
    out = base.join(listened, "year", "left").join(top_track, "year", "left").join(top_artist, "year", "left")
    return out.select(
        "year",
        "plays",
        F.coalesce("listened_ms", F.lit(0)).cast("long").alias("listened_ms"),
        "distinct_tracks",
        "top_track_name",
        "top_artist_name",
    )


def release_decade_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listened ms and distinct albums per release decade of the played albums."""
    t = read_tables(spark, data_dir)
    joined = with_tracks(plays_per_track(t["tracks_played"]), t["tracks"].select("track_id", "duration", "album_id"))
    joined = joined.join(t["albums"].select("album_id", "release_date"), "album_id", "inner")
    decade = (F.floor(F.year("release_date") / 10) * 10).cast("int")
    return joined.groupBy(decade.alias("decade")).agg(
        F.sum("n").alias("plays"),
        F.coalesce(F.sum(F.col("n") * F.col("duration")), F.lit(0)).cast("long").alias("listened_ms"),
        F.count_distinct("album_id").alias("distinct_albums"),
    )


def track_first_last_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored track id: first and last play, plays, distinct listening days."""
    plays = read_tables(spark, data_dir)["tracks_played"]
    return plays.groupBy("track_id").agg(
        F.min("time_played").alias("first_played"),
        F.max("time_played").alias("last_played"),
        F.count("*").alias("plays"),
        F.count_distinct(local_date("time_played")).alias("distinct_days"),
    )


def _discoveries(t) -> DataFrame:
    plays = t["tracks_played"]
    timed = F.when(F.col("time_played").isNotNull(), F.struct("time_played", "unique_id"))
    per_track = plays.groupBy("track_id").agg(F.count("*").alias("n"), F.min(timed).alias("first"))
    joined = with_track_artists(
        per_track, t["tracks"].select("track_id", "artist_id"), t["artists"].select("artist_id", "artist_name")
    )
    first = F.min(
        F.when(
            F.col("first").isNotNull(),
            F.struct(F.col("first.time_played").alias("t"), F.col("first.unique_id").alias("u"), F.col("track_id")),
        )
    )
    out = joined.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"), first.alias("f"), F.sum("n").alias("plays"))
    return out.select(
        "artist_id",
        "artist_name",
        F.col("f.t").alias("first_played"),
        F.col("f.track_id").alias("first_track_id"),
        "plays",
    )


def artist_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each artist was first heard (through the track route), and by which track."""
    return _discoveries(read_tables(spark, data_dir))


def weekly_new_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists first heard in each week, and their plays in that week."""
    t = read_tables(spark, data_dir)
    first = _discoveries(t).where(F.col("first_played").isNotNull())
    first = first.select("artist_id", week_start("first_played").alias("week_start"))
    plays = t["tracks_played"].where(F.col("time_played").isNotNull()).withColumn("week_start", week_start("time_played"))
    joined = with_track_artists(
        track_counts(plays, "week_start"), t["tracks"].select("track_id", "artist_id"), t["artists"].select("artist_id")
    )
    per_artist_week = joined.groupBy("artist_id", "week_start").agg(F.sum("n").alias("n"))
    in_first_week = first.join(per_artist_week, ["artist_id", "week_start"], "left")
    return in_first_week.groupBy("week_start").agg(
        F.count("*").alias("new_artists"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("new_artist_plays"),
    )


# ------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over the same tables
# registered as views under their names; the tests compare the two.

# The names that a track leads to, through its own artist or through its album's.
_CREDITED = """(
  SELECT track_id, track_name, duration, artist_id, artist_name FROM tracks JOIN artists USING (artist_id)) credited"""
_RELEASED = """(
  SELECT track_id, album_id, album_name, artist_id, artist_name
  FROM (SELECT track_id, album_id FROM tracks) JOIN albums USING (album_id) JOIN artists USING (artist_id)) released"""

RECENT_PLAYS_SQL = "SELECT * FROM tracks_played WHERE time_played >= TIMESTAMP '2024-05-31 00:00:00'"

PLAYS_WITH_TRACKS_SQL = """
SELECT unique_id, track_id, time_played, track_name, duration, album_id, artist_id FROM tracks_played JOIN tracks USING (track_id)"""

PLAYS_WITH_ARTISTS_SQL = f"""
SELECT unique_id, time_played, track_id, track_name, duration, artist_id, artist_name
FROM tracks_played JOIN {_CREDITED} USING (track_id)"""

PLAYS_WITH_ALBUMS_SQL = f"""
SELECT unique_id, time_played, track_id, album_id, album_name, artist_id, artist_name
FROM tracks_played JOIN {_RELEASED} USING (track_id)"""

COMPILATION_DROPOUTS_SQL = f"""
WITH recent AS ({RECENT_PLAYS_SQL})
SELECT unique_id, track_id, time_played, artist_id AS track_artist_id,
       CASE WHEN artist_id IS NULL THEN 'null_artist' ELSE 'no_artist_row' END AS reason
FROM recent JOIN tracks USING (track_id) WHERE artist_id IS NULL OR artist_id NOT IN (SELECT artist_id FROM artists)"""

WEEKLY_TOP_TRACKS_HISTORY_SQL = f"""
WITH counted AS (
  SELECT CAST(date_trunc('week', time_played) AS DATE) AS week_start, track_name, artist_name, count(*) AS play_count
  FROM tracks_played JOIN {_CREDITED} USING (track_id) WHERE time_played IS NOT NULL GROUP BY ALL)
SELECT week_start, CAST(row_number() OVER ranking AS INTEGER) AS rank, track_name, artist_name, play_count FROM counted
WINDOW ranking AS (PARTITION BY week_start ORDER BY play_count DESC, track_name NULLS FIRST, artist_name NULLS FIRST)
QUALIFY rank <= 10"""

WEEKLY_LISTENING_HISTORY_SQL = """
WITH totals AS (
  SELECT CAST(date_trunc('week', time_played) AS DATE) AS week_start, count(*) AS plays,
         CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_ms
  FROM tracks_played JOIN tracks USING (track_id) WHERE time_played IS NOT NULL GROUP BY ALL)
SELECT *, total_ms // 3600000 AS hours, total_ms // 60000 % 60 AS minutes FROM totals"""

DAILY_LISTENING_SQL = """
WITH lengths AS (SELECT track_id, true AS known, duration FROM tracks)
SELECT CAST(time_played AS DATE) AS play_date, count(*) AS plays, count(known) AS known_plays,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS listened_ms, count(DISTINCT track_id) AS distinct_tracks
FROM tracks_played LEFT JOIN lengths USING (track_id) WHERE time_played IS NOT NULL GROUP BY ALL"""

HOUR_OF_WEEK_PROFILE_SQL = """
SELECT CAST(isodow(time_played) AS INTEGER) AS weekday, CAST(hour(time_played) AS INTEGER) AS hour,
       count(*) AS plays, count(*) / sum(count(*)) OVER () AS share
FROM tracks_played WHERE time_played IS NOT NULL GROUP BY 1, 2"""

MONTHLY_TOP_ARTISTS_SQL = f"""
WITH counted AS (
  SELECT CAST(date_trunc('month', time_played) AS DATE) AS month_start, artist_name, count(*) AS play_count
  FROM tracks_played JOIN {_CREDITED} USING (track_id) WHERE time_played IS NOT NULL GROUP BY ALL)
SELECT month_start, CAST(row_number() OVER ranking AS INTEGER) AS rank, artist_name, play_count FROM counted
WINDOW ranking AS (PARTITION BY month_start ORDER BY play_count DESC, artist_name NULLS FIRST)
QUALIFY rank <= 10"""

YEAR_IN_REVIEW_SQL = f"""
WITH dated AS (SELECT track_id, CAST(year(time_played) AS INTEGER) AS year FROM tracks_played WHERE time_played IS NOT NULL),
per_track AS (SELECT year, track_id, count(*) AS n FROM dated GROUP BY ALL),
totals AS (
  SELECT year, CAST(sum(n) AS BIGINT) AS plays, CAST(coalesce(sum(n * duration), 0) AS BIGINT) AS listened_ms,
         count(*) AS distinct_tracks
  FROM per_track LEFT JOIN (SELECT track_id, duration FROM tracks) USING (track_id) GROUP BY year),
songs AS (
  SELECT year, track_name AS top_track_name FROM per_track JOIN tracks USING (track_id) GROUP BY year, track_name
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY sum(n) DESC, track_name NULLS FIRST) = 1),
stars AS (
  SELECT year, artist_name AS top_artist_name FROM per_track JOIN {_CREDITED} USING (track_id) GROUP BY year, artist_name
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY sum(n) DESC, artist_name NULLS FIRST) = 1)
SELECT * FROM totals LEFT JOIN songs USING (year) LEFT JOIN stars USING (year)"""

RELEASE_DECADE_PLAYS_SQL = """
WITH dated AS (
  SELECT track_id, duration, album_id, CAST(year(release_date) // 10 * 10 AS INTEGER) AS decade
  FROM (SELECT track_id, duration, album_id FROM tracks) JOIN albums USING (album_id))
SELECT decade, count(*) AS plays, CAST(coalesce(sum(duration), 0) AS BIGINT) AS listened_ms,
       count(DISTINCT album_id) AS distinct_albums
FROM tracks_played JOIN dated USING (track_id) GROUP BY decade"""

TRACK_FIRST_LAST_PLAY_SQL = """
SELECT track_id, min(time_played) AS first_played, max(time_played) AS last_played, count(*) AS plays,
       count(DISTINCT CAST(time_played AS DATE)) AS distinct_days
FROM tracks_played GROUP BY 1"""

ARTIST_DISCOVERIES_SQL = f"""
SELECT artist_id, min(artist_name) AS artist_name, min(time_played) AS first_played,
       arg_min(track_id, (time_played, unique_id)) FILTER (time_played IS NOT NULL) AS first_track_id, count(*) AS plays
FROM tracks_played JOIN {_CREDITED} USING (track_id) GROUP BY artist_id"""

WEEKLY_NEW_ARTISTS_SQL = f"""
WITH by_week AS (
  SELECT artist_id, CAST(date_trunc('week', time_played) AS DATE) AS week_start, count(*) AS n
  FROM tracks_played JOIN {_CREDITED} USING (track_id) WHERE time_played IS NOT NULL GROUP BY ALL),
debut AS (SELECT * FROM by_week QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY week_start) = 1)
SELECT week_start, count(*) AS new_artists, CAST(sum(n) AS BIGINT) AS new_artist_plays FROM debut GROUP BY week_start"""

REFERENCE_SQL = {
    "recent_plays": RECENT_PLAYS_SQL,
    "plays_with_tracks": PLAYS_WITH_TRACKS_SQL,
    "plays_with_artists": PLAYS_WITH_ARTISTS_SQL,
    "plays_with_albums": PLAYS_WITH_ALBUMS_SQL,
    "compilation_dropouts": COMPILATION_DROPOUTS_SQL,
    "weekly_top_tracks_history": WEEKLY_TOP_TRACKS_HISTORY_SQL,
    "weekly_listening_history": WEEKLY_LISTENING_HISTORY_SQL,
    "daily_listening": DAILY_LISTENING_SQL,
    "hour_of_week_profile": HOUR_OF_WEEK_PROFILE_SQL,
    "monthly_top_artists": MONTHLY_TOP_ARTISTS_SQL,
    "year_in_review": YEAR_IN_REVIEW_SQL,
    "release_decade_plays": RELEASE_DECADE_PLAYS_SQL,
    "track_first_last_play": TRACK_FIRST_LAST_PLAY_SQL,
    "artist_discoveries": ARTIST_DISCOVERIES_SQL,
    "weekly_new_artists": WEEKLY_NEW_ARTISTS_SQL,
}
