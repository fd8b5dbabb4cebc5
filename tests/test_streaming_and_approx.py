"""Streaming loads stop and resume without loss or repeats; sketches stay in bounds."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from playlog.operators.load import ingest
from playlog.plans import approx, pages, reports, streams
from playlog.schemas import LOAD_ORDER, PAGE
from playlog.session import work_path
from playlog.sources.warehouse import Warehouse
from playlog.streaming.ingest import start_ingest_stream
from playlog.streaming.running import (
    listening_per_day,
    plays_per_track,
    running_sessions,
    running_totals,
    start_play_totals,
    start_sessions,
)
from playlog.streaming.state import StateRuns
from tests.helpers import assert_same, duck, duck_rows, spark_rows


def _split_pages(spark, data_dir, parts=4):
    """Write recent_pages as several files, in saved_at order, to stream from."""
    folder = work_path(spark, "t-pages")
    df = spark.read.schema(PAGE).parquet(f"{data_dir}/recent_pages.parquet")
    ids = [r[0] for r in df.select("saved_at").orderBy("saved_at").collect()]
    bounds = [ids[len(ids) * i // parts] for i in range(1, parts)]
    pieces, lo = [], None
    for hi in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("saved_at") >= lo)
        if hi is not None:
            cond = cond & (F.col("saved_at") < hi)
        pieces.append(df.where(cond))
        lo = hi
    return folder, pieces


def _state(wh):
    return {t: sorted(tuple(r) for r in wh.table(t).select(wh.table(t).columns[0]).collect()) for t in LOAD_ORDER}


def test_stream_restart_equals_batch_keys(spark, sf001):
    folder, pieces = _split_pages(spark, sf001)
    wh = Warehouse(spark, work_path(spark, "t-stream"), base=sf001).create()
    checkpoint = work_path(spark, "t-ckpt")
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("append").parquet(folder)
        q = start_ingest_stream(spark, folder, wh, checkpoint, max_files=1)
        q.awaitTermination()
        if i == 1:
            # the same pages again in a new file: nothing may be added twice
            piece.coalesce(1).write.mode("append").parquet(folder)
    batch = Warehouse(spark, work_path(spark, "t-batch"), base=sf001).create()
    ingest(pages.recent_pages(spark, sf001), batch)
    assert _state(wh) == _state(batch)


def test_running_counts_survive_restart(spark, sf001):
    folder, pieces = _split_pages(spark, sf001, parts=3)
    state = work_path(spark, "t-counts")
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(folder)
        start_play_totals(spark, folder, state, plays_per_track, f"{state}/checkpoint").awaitTermination()
    got = dict(running_totals(spark, state, ["track_id"], plays_per_track).collect())
    plays = pages.dedup_plays(spark, sf001).groupBy("track_id").count()
    assert got == dict(plays.collect())


def test_totals_are_empty_before_any_play(spark):
    state = work_path(spark, "t-empty-totals")
    assert running_totals(spark, state, ["track_id"], plays_per_track).count() == 0


def test_weekly_distinct_estimate_within_five_percent(spark, sf001):
    est = dict(approx.approx_weekly_distinct_tracks(spark, sf001).collect())
    p = pd.read_parquet(f"{sf001}/tracks_played.parquet")
    p = p[p.time_played.notna()]
    week = (p.time_played.dt.normalize() - pd.to_timedelta(p.time_played.dt.weekday, unit="D")).dt.date
    exact = p.groupby(week).track_id.nunique()
    assert set(est) == set(exact.index)
    for w, n in exact.items():
        assert abs(est[w] - n) <= 0.05 * n


def test_heavy_hitters_cover_one_percent(spark, sf001):
    got = dict(approx.approx_top_tracks(spark, sf001).collect())
    counts = pd.read_parquet(f"{sf001}/tracks_played.parquet").track_id.value_counts()
    total = counts.sum()
    for t, n in counts.items():
        if n >= 0.01 * total:
            assert abs(got[t] - n) <= 0.02 * n
        if n < 0.005 * total:
            assert t not in got


def test_daily_minutes_quantiles_in_rank_bounds(spark, sf001):
    got = dict(approx.approx_daily_minutes_quantiles(spark, sf001).collect())
    values = sorted(r.listened_ms / 60000.0 for r in reports.daily_listening(spark, sf001).collect())
    n = len(values)

    def rank(p):
        import math

        return values[max(1, math.ceil(p * n)) - 1]

    for p, v in got.items():
        assert rank(max(p - 0.01, 0)) <= v <= rank(min(p + 0.01, 1))


def test_streamed_state_stays_small_and_equals_batch(spark, sf0001):
    # pages arrive in reverse, so later files hold the earlier pages of plays already counted
    _, pieces = _split_pages(spark, sf0001, parts=6)
    folder, sessions, totals = (work_path(spark, f"t-{x}") for x in ("late", "sessions", "totals"))
    for piece in reversed(pieces):
        piece.coalesce(1).write.mode("append").parquet(folder)
        start_sessions(spark, folder, sessions, f"{sessions}/checkpoint").awaitTermination()
        start_play_totals(spark, folder, totals, listening_per_day, f"{totals}/checkpoint").awaitTermination()
    con = duck(sf0001)
    assert_same(spark_rows(running_sessions(spark, sessions)), duck_rows(con, streams.STREAM_LISTENING_SESSIONS_SQL))
    got = running_totals(spark, totals, ["play_date"], listening_per_day).select("play_date", "plays", "listened_ms")
    assert_same(spark_rows(got), duck_rows(con, streams.STREAM_DAILY_LISTENING_SQL))


def test_runs_are_merged_and_repeated_batches_count_once(spark):
    root = work_path(spark, "t-runs")
    state = StateRuns(spark, root, "n bigint", lambda rows: rows, fan=3)
    for epoch in range(14):
        for _ in range(2 if epoch in (2, 8, 9) else 1):  # some micro-batches run twice
            state.write(spark.range(epoch, epoch + 1).withColumnRenamed("id", "n"), epoch)
            assert state.read(epoch).count() == epoch
            state.merge(epoch)
        assert len(state.runs()) <= 6
    assert sorted(r.n for r in state.read().collect()) == list(range(14))
    # another object continues the state and leaves the files of the first
    again = StateRuns(spark, root, "n bigint", lambda rows: rows, fan=3)
    again.write(spark.range(14, 15).withColumnRenamed("id", "n"), 14)
    again.merge(14)
    assert sorted(r.n for r in again.read().collect()) == list(range(15))


def test_rolling_distinct_tracks_within_five_percent(spark, odd):
    # made-up plays: 30 days with thousands of tracks each, a gap, and two lone days years away
    days = spark.range(40).where("id < 12 OR id > 20").selectExpr("id AS day").union(spark.sql("SELECT -9000L UNION ALL SELECT 3000L"))
    many = days.selectExpr("day", "explode(sequence(day * 150, day * 150 + 4000)) AS t")
    many = many.selectExpr("concat('t', t) AS track_id", "CAST(date_add(DATE'2024-01-01', CAST(day AS INT)) AS TIMESTAMP_NTZ) AS time_played")
    for plays in (many, spark.read.parquet(f"{odd}/tracks_played.parquet")):
        found = approx.distinct_over_periods(approx.daily_track_sketches(plays)).toPandas()
        exact = plays.dropna(subset=["time_played"]).selectExpr("CAST(time_played AS DATE) AS day", "track_id").distinct().toPandas()
        ids = exact.groupby("day").track_id.agg(set)
        assert len(found) == 3 * len(ids)
        for r in found.itertuples():
            held = set().union(*ids[(ids.index <= r.period_end) & (ids.index > r.period_end - dt.timedelta(days=r.days))])
            assert abs(r.distinct_tracks_estimate - len(held)) <= 0.05 * len(held)
