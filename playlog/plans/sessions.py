"""Listening sessions, repeat runs, transitions and day streaks.

Plays with a time are taken in the order (time_played, unique_id).  A session
starts at the first play and after every pause of more than 30 minutes,
measured on the stored wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.time import local_date, wall_clock_seconds
from playlog.operators.sequence import PLACE, fill_forward, following, place_in_order, previous, slice_in_order
from playlog.session import WorkTables
from playlog.sources.warehouse import read_tables

ORDER = ["time_played", "unique_id"]
SESSION_GAP_SECONDS = 1800


def timed_plays(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("time_played").isNotNull()).select("time_played", "unique_id", "track_id")


def after_gap(later: str, earlier: str, seconds: int = SESSION_GAP_SECONDS):
    # zone-less arithmetic: the stored wall clock is compared as it is
    return F.col(later) > F.col(earlier) + F.make_dt_interval(secs=F.lit(seconds))


def with_previous_play(plays: DataFrame) -> DataFrame:
    """Timed plays with the previous play's time and track, in global order."""
    return previous(place_in_order(timed_plays(plays), ORDER), [PLACE], ["time_played", "track_id"])


def sessionize(plays: DataFrame) -> DataFrame:
    """Timed plays with ``session_start``: the time of their session's first play."""
    prev = with_previous_play(plays)
    starts = F.col("prev_time_played").isNull() | after_gap("time_played", "prev_time_played")
    return fill_forward(prev, [PLACE], F.when(starts, F.col("time_played")), "session_start")


def sessions(plays: DataFrame) -> DataFrame:
    return sessionize(plays).groupBy("session_start").agg(
        F.max("time_played").alias("session_end"),
        F.count("*").alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
    )


def transitions(plays: DataFrame) -> DataFrame:
    """(from_track_id, to_track_id, transitions) over consecutive plays of one session."""
    prev = with_previous_play(plays)
    same_session = F.col("prev_time_played").isNotNull() & ~after_gap("time_played", "prev_time_played")
    pairs = prev.where(same_session).select(
        F.col("prev_track_id").alias("from_track_id"), F.col("track_id").alias("to_track_id")
    )
    return pairs.groupBy("from_track_id", "to_track_id").agg(F.count("*").alias("transitions"))


def transition_graph(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tracks of all timed plays, numbered in the order of their ids, and the transitions between them.

    Returns (id, track_id) and (src, dst, weight), both written out.  Graph
    computations pass these rows around many times, and a number is a fraction
    of a text id.  A null track keeps a null number.
    """
    work = WorkTables(plays.sparkSession, "transitions")
    timed = timed_plays(plays)
    ids = timed.select("track_id").distinct().repartitionByRange("track_id").sortWithinPartitions("track_id")
    number = F.when(F.col("track_id").isNotNull(), F.monotonically_increasing_id())
    tracks = work.save(ids.select(number.alias("id"), "track_id"))
    numbered = timed.join(tracks, "track_id", "left").select("time_played", "unique_id", F.col("id").alias("track_id"))
    pairs = transitions(numbered)
    return tracks, work.save(pairs.toDF("src", "dst", "weight"))


def runs(plays: DataFrame, min_length: int = 2) -> DataFrame:
    """Maximal runs of consecutive plays of one track, of at least ``min_length``."""
    prev = with_previous_play(plays)
    starts = F.col("prev_track_id").isNull() | (F.col("prev_track_id") != F.col("track_id"))
    marked = fill_forward(prev, [PLACE], F.when(starts, F.col(PLACE)), "_run")
    out = marked.groupBy("_run").agg(
        F.min("track_id").alias("track_id"),
        F.min("time_played").alias("run_start"),
        F.max("time_played").alias("run_end"),
        F.count("*").alias("run_length"),
    )
    return out.where(F.col("run_length") >= min_length).drop("_run")


def streaks(plays: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days with plays."""
    days = (
        plays.where(F.col("time_played").isNotNull())
        .groupBy(local_date("time_played").alias("day"))
        .agg(F.count("*").alias("plays"))
    )
    sliced = slice_in_order(days, ["day"])
    prev = previous(sliced, ["day"], ["day"])
    starts = F.col("prev_day").isNull() | (F.col("day") > F.date_add("prev_day", 1))
    marked = fill_forward(prev, ["day"], F.when(starts, F.col("day")), "streak_start")
    return marked.groupBy("streak_start").agg(
        F.max("day").alias("streak_end"),
        F.count("*").alias("days"),
        F.sum("plays").alias("plays"),
    )


def heard(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays, skips and heard milliseconds per track: a play ends with its track or when the next one starts.

    A play is skipped when less than half of its track was heard.  Plays of
    unknown tracks, or of tracks without a positive length, are not reported but
    still end the play before them.  Plays are first counted by track and time
    to the next play, so the join has few rows even for a hot track.
    """
    timed = following(slice_in_order(timed_plays(plays), ORDER), ORDER, ["time_played"])
    pause = wall_clock_seconds("next_time_played") - wall_clock_seconds("time_played")
    # no track is longer than an INT of milliseconds
    counts = timed.groupBy("track_id", F.least(pause, F.lit(2**31 // 1000 + 1)).alias("pause")).agg(F.count("*").alias("n"))
    known = tracks.where(F.col("duration") > 0).select("track_id", F.col("duration").cast("long").alias("duration"))
    joined = counts.join(known, "track_id").withColumn("heard", F.least("duration", F.col("pause") * 1000))
    return joined.groupBy("track_id").agg(
        F.sum("n").alias("plays"),
        F.sum(F.when(F.col("heard") * 2 < F.col("duration"), F.col("n")).otherwise(0)).alias("skips"),
        F.sum(F.col("n") * F.col("heard")).alias("heard_ms"),
    )


def track_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each track was really heard, and how often it was skipped."""
    tables = read_tables(spark, data_dir)
    return heard(tables["tracks_played"], tables["tracks"])


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the play history split at pauses longer than thirty minutes."""
    return sessions(read_tables(spark, data_dir)["tracks_played"])


def repeat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs where one track was played two or more times in a row."""
    return runs(read_tables(spark, data_dir)["tracks_played"])


def track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one track directly follows another within a session."""
    return transitions(read_tables(spark, data_dir)["tracks_played"])


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaks(read_tables(spark, data_dir)["tracks_played"])


# ------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of what the jobs above return (a single global window
# is fine for a check on small tables); the tests compare the two.

_ORDERED = """
p AS (SELECT * FROM tracks_played WHERE time_played IS NOT NULL),
o AS (SELECT *, lag(time_played) OVER w AS prev_time, lag(track_id) OVER w AS prev_track
      FROM p WINDOW w AS (ORDER BY time_played, unique_id))"""

LISTENING_SESSIONS_SQL = f"""WITH {_ORDERED},
s AS (SELECT *, sum(CASE WHEN prev_time IS NULL OR time_played > prev_time + INTERVAL 1800 SECOND THEN 1 ELSE 0 END)
        OVER (ORDER BY time_played, unique_id ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT min(time_played) AS session_start, max(time_played) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS distinct_tracks
FROM s GROUP BY sid"""

REPEAT_RUNS_SQL = f"""WITH {_ORDERED},
r AS (SELECT *, sum(CASE WHEN prev_track IS NULL OR prev_track <> track_id THEN 1 ELSE 0 END)
        OVER (ORDER BY time_played, unique_id ROWS UNBOUNDED PRECEDING) AS rid FROM o)
SELECT any_value(track_id) AS track_id, min(time_played) AS run_start, max(time_played) AS run_end,
       count(*) AS run_length
FROM r GROUP BY rid HAVING count(*) >= 2"""

TRACK_TRANSITIONS_SQL = f"""WITH {_ORDERED}
SELECT prev_track AS from_track_id, track_id AS to_track_id, count(*) AS transitions
FROM o WHERE prev_time IS NOT NULL AND time_played <= prev_time + INTERVAL 1800 SECOND
GROUP BY 1, 2"""

LISTENING_STREAKS_SQL = """
WITH d AS (SELECT CAST(time_played AS DATE) AS day, count(*) AS plays
           FROM tracks_played WHERE time_played IS NOT NULL GROUP BY 1),
g AS (SELECT *, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT min(day) AS streak_start, max(day) AS streak_end, count(*) AS days, CAST(sum(plays) AS BIGINT) AS plays
FROM g GROUP BY grp"""

TRACK_SKIPS_SQL = """
WITH o AS (
  SELECT track_id, epoch_ms(lead(time_played) OVER (ORDER BY time_played, unique_id)) - epoch_ms(time_played) AS pause
  FROM tracks_played WHERE time_played IS NOT NULL),
h AS (SELECT track_id, duration, least(duration, coalesce(pause, duration)) AS heard FROM o JOIN tracks USING (track_id) WHERE duration > 0)
SELECT track_id, count(*) AS plays, count(*) FILTER (2 * heard < duration) AS skips, CAST(sum(heard) AS BIGINT) AS heard_ms
FROM h GROUP BY 1"""

REFERENCE_SQL = {
    "track_skips": TRACK_SKIPS_SQL,
    "listening_sessions": LISTENING_SESSIONS_SQL,
    "repeat_runs": REPEAT_RUNS_SQL,
    "track_transitions": TRACK_TRANSITIONS_SQL,
    "listening_streaks": LISTENING_STREAKS_SQL,
}
