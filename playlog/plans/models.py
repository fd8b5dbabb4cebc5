"""Models learned from the play history: transition graph, next-track
probabilities, collaboration components, taste clusters and a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators.graph import connected_components, stationary_scores
from playlog.plans.pages import items_of
from playlog.plans.reports import floor_div, today
from playlog.plans.sessions import transition_graph, transitions
from playlog.functions.time import week_start
from playlog.operators.joins import with_tracks
from playlog.sources.warehouse import read_tables


def next_track_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-order next-track probabilities (maximum likelihood, unsmoothed)."""
    pairs = transitions(read_tables(spark, data_dir)["tracks_played"])
    out = pairs.groupBy("from_track_id").agg(F.sum("transitions").alias("_out"))
    # one row per source track: sized like the track dimension, not the play table
    joined = pairs.join(out, "from_track_id")
    return joined.select(
        "from_track_id", "to_track_id", (F.col("transitions") / F.col("_out")).cast("double").alias("probability")
    )


def track_transition_rank(spark: SparkSession, data_dir: str, tol: float = 1e-12) -> DataFrame:
    """Stationary score of every played track in the session transition graph."""
    plays = read_tables(spark, data_dir)["tracks_played"]
    tracks, edges = transition_graph(plays)
    scores = stationary_scores(tracks.select("id"), edges, tol=tol)
    return scores.join(tracks, scores["id"].eqNullSafe(tracks["id"])).select("track_id", "score")


def artist_collab_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists connected through shared track credits, with component id and size."""
    items = items_of(spark, data_dir, distinct=False)
    credits = items.select(F.array_distinct(F.filter("artist_ids", lambda x: x.isNotNull())).alias("ids"))
    nodes = credits.select(F.explode("ids").alias("id")).distinct()
    # A star from each item's smallest id connects the same artists as every pair would.
    star = credits.where(F.size("ids") >= 2).select(F.array_min("ids").alias("src"), F.explode("ids").alias("dst"))
    comp = connected_components(nodes, star.distinct())
    sizes = comp.groupBy("component").agg(F.count("*").alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("artist_id"), F.col("component").alias("component_id"), "component_size"
    )


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks grouped by how they are listened to together within sessions.

    Consecutive plays of a session link two tracks, weighted by how often they
    follow each other in either direction.  The weight is normalized by both
    tracks' total link weight (w / sqrt(deg u * deg v)), so a track played
    everywhere does not attract every other track.  Every track joins the
    track it is linked to most strongly (ties: the smallest id); tracks joined
    directly or through others form a cluster.  ``cluster_id`` is the smallest
    track id of the cluster; only tracks without any link stand alone.
    """
    t = read_tables(spark, data_dir)
    tracks, pairs = transition_graph(t["tracks_played"])
    pairs = pairs.where("src <> dst")
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    w = both.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    deg = w.groupBy("src").agg(F.sum("w").alias("deg"))
    scored = (
        w.join(deg, "src")
        .join(deg.select(F.col("src").alias("dst"), F.col("deg").alias("deg_dst")), "dst")
        .select("src", "dst", (F.col("w") / F.sqrt(F.col("deg") * F.col("deg_dst"))).alias("s"))
    )
    strongest = scored.groupBy("src").agg(F.min(F.struct((-F.col("s")).alias("s"), "dst"))["dst"].alias("dst"))
    comp = connected_components(tracks.select("id"), strongest)
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    name = lambda number, out: tracks.select(F.col("id").alias(number), F.col("track_id").alias(out))
    named = comp.join(sizes, "component").join(name("id", "track_id"), "id").join(name("component", "cluster_id"), "component")
    named = named.join(t["tracks"].select("track_id", "track_name", "artist_id"), "track_id", "left")
    named = named.join(t["artists"].select("artist_id", "artist_name"), "artist_id", "left")
    return named.select("track_id", "cluster_id", "cluster_size", "track_name", "artist_name")


def listening_forecast(spark: SparkSession, data_dir: str, as_of=None, fade: float = 0.9) -> DataFrame:
    """Listening time of the week after the one that holds ``as_of``.

    Fits a least-squares line through the totals of all complete weeks before
    that week, from the first play on (weeks without plays count as zero), and
    extends it.  Each week weighs ``fade`` times the week after it.  The result
    is floored at zero; the mean with the same weights is returned beside it.
    """
    t = read_tables(spark, data_dir)
    this_week = F.trunc(F.lit(as_of or today()).cast("date"), "week")
    weeks_ago = (F.datediff(this_week, week_start("time_played")) / 7).cast("long")
    plays = t["tracks_played"].withColumn("x", -weeks_ago).where("x < 0")
    totals = with_tracks(
        plays.groupBy("x", "track_id").agg(F.count("*").alias("n")), t["tracks"].select("track_id", "duration")
    )
    totals = totals.groupBy("x").agg(F.coalesce(F.sum(F.col("n") * F.col("duration")), F.lit(0)).cast("double").alias("y"))
    first = plays.agg(F.min("x")).first()[0] or 0
    series = spark.range(first, 0).withColumnRenamed("id", "x").join(totals, "x", "left").fillna(0.0, ["y"])
    w, x, y = F.pow(F.lit(fade), -F.col("x")), F.col("x").cast("double"), F.col("y")
    sums = series.agg(
        *(F.sum(v).alias(k) for k, v in {"w": w, "wx": w * x, "wy": w * y, "wxx": w * x * x, "wxy": w * x * y}.items()),
        F.count("*").cast("int").alias("weeks_used"),
    )
    spread = F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")
    slope = F.when(spread > 1e-9, (F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy")) / spread).otherwise(0.0)
    mean = F.col("wy") / F.col("w")
    predicted = F.greatest(F.lit(0.0), mean + slope * (1 - F.col("wx") / F.col("w"))).cast("long")
    return sums.select(
        F.date_add(this_week, 7).alias("week_start"),
        predicted.alias("forecast_ms"),
        floor_div(predicted, 3_600_000).alias("forecast_hours"),
        (floor_div(predicted, 60_000) % 60).alias("forecast_minutes"),
        mean.cast("long").alias("mean_ms"),
        "weeks_used",
    )


# ------------------------------------------------- reference SQL (DuckDB)

NEXT_TRACK_MODEL_SQL = """
WITH p AS (SELECT * FROM tracks_played WHERE time_played IS NOT NULL),
o AS (SELECT *, lag(time_played) OVER w AS prev_time, lag(track_id) OVER w AS prev_track
      FROM p WINDOW w AS (ORDER BY time_played, unique_id)),
t AS (SELECT prev_track AS from_track_id, track_id AS to_track_id, count(*) AS n
      FROM o WHERE prev_time IS NOT NULL AND time_played <= prev_time + INTERVAL 1800 SECOND GROUP BY 1, 2)
SELECT from_track_id, to_track_id, n / sum(n) OVER (PARTITION BY from_track_id) AS probability FROM t"""

REFERENCE_SQL = {"next_track_model": NEXT_TRACK_MODEL_SQL}
