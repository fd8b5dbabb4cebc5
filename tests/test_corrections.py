"""Corrections of a stored warehouse against plain SQL run by DuckDB, and their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlog.operators.load import ingest
from playlog.plans import corrections
from playlog.plans.pages import recent_pages
from playlog.schemas import LOAD_ORDER, PLAYS
from playlog.session import work_path
from playlog.sources.warehouse import SMALL_FILE, Warehouse, read_tables
from tests.helpers import assert_same, duck, duck_rows, spark_rows

AS_OF = dt.date(2024, 7, 1)


def _warehouse(spark, d):
    """Of the plays only the last weeks, as every date takes a file."""
    given = read_tables(spark, d)
    given["tracks_played"] = given["tracks_played"].where(F.col("time_played") >= "2024-05-20")
    return Warehouse(spark, work_path(spark, "t-corrections")).restore(given)


@pytest.mark.parametrize("name", sorted(corrections.REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, which):
    d = request.getfixturevalue(which)
    dated = {"as_of": AS_OF} if name == "quarantine_future_plays" else {}
    found = getattr(corrections, name)(spark, d, **dated)
    if name == "plays_to_utc":
        # as wall-clock UTC, which does not depend on a session's zone
        found = found.withColumn("played_at", F.timestamp_add("SECOND", F.unix_seconds("played_at"), F.lit("1970-01-01").cast("timestamp_ntz")))
    assert_same(spark_rows(found), duck_rows(duck(d), corrections.REFERENCE_SQL[name]))


def _same_rows(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_second_correction_changes_nothing(spark, sf001):
    wh, pages = corrections.own_warehouse(spark, sf001, corrections.CORRECTED), recent_pages(spark, sf001)
    counts = {t: wh.table(t).count() for t in corrections.CORRECTED}
    assert corrections.correct_attributes(pages, wh).count() > 0
    assert corrections.correct_attributes(pages.repartition(3), wh).count() == 0
    assert {t: wh.table(t).count() for t in counts} == counts


def test_quarantined_plays_stay_away(spark, sf0001):
    wh, pages = _warehouse(spark, sf0001), recent_pages(spark, sf0001)
    day = dt.date(2024, 6, 3)
    ingest(pages, wh)
    whole = spark.createDataFrame(wh.table("tracks_played").collect(), PLAYS)
    first = spark_rows(wh.quarantine_since(day))
    left = wh.table("tracks_played")
    assert first and _same_rows(left.unionByName(wh.quarantined()), whole)
    assert left.where(F.col("time_played") >= day).count() == 0
    ingest(pages, wh)
    assert_same(spark_rows(wh.quarantine_since(day)), first)
    assert _same_rows(wh.table("tracks_played").unionByName(wh.quarantined()), whole)


def _small(wh, table):
    return wh.files(table).where(F.col("length") < SMALL_FILE).groupBy("folder").count().where("count > 1").count()


def test_merged_files_hold_the_same_rows(spark, sf0001, monkeypatch):
    wh, pages = _warehouse(spark, sf0001), recent_pages(spark, sf0001)
    ingest(pages, wh)
    for t in ("tracks", "tracks_played"):  # every file gets a second one with made-up keys
        first = wh.table(t).columns[0]
        wh.append(t, spark.createDataFrame(wh.table(t).withColumn(first, F.concat(first, F.lit("x"))).collect(), wh.table(t).schema))
    before = {t: spark.createDataFrame(wh.table(t).collect(), wh.table(t).schema) for t in LOAD_ORDER}
    assert all(_small(wh, t) for t in ("tracks", "tracks_played"))

    # stops after the new rows of the plays are written, with some of the old files gone
    with monkeypatch.context() as m:
        m.setattr(wh, "_finish_rewrite", lambda table: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.compact("tracks_played")
    day = wh.table("tracks_played").select(F.to_date("time_played")).where("time_played is not null").first()[0]
    wh._no_rows(PLAYS).write.mode("overwrite").parquet(f"{wh.path('tracks_played')}/play_date={day}")
    wh.create()

    for r in corrections.merge_small_files(wh).collect():
        assert r.files_after <= r.files_before and r.row_count == before[r.table_name].count()
    files = {t: set(wh.files(t).select("path").collect()) for t in LOAD_ORDER}
    for t in LOAD_ORDER:
        assert _same_rows(wh.table(t), before[t]) and not _small(wh, t), t
    corrections.merge_small_files(wh)
    assert {t: set(wh.files(t).select("path").collect()) for t in LOAD_ORDER} == files
    assert {r.rows_added for r in ingest(pages, wh).collect()} == {0}


def test_repeated_hour_and_skipped_hour(spark):
    # made-up plays: one in the repeated hour that two items show, one that none shows, one in the skipped hour
    times = ["2023-11-05 01:30:00", "2023-11-05 01:40:00", "2024-03-10 02:30:00", "2024-01-01 12:00:00", None]
    plays = spark.createDataFrame([(str(i), "t", t) for i, t in enumerate(times)], "unique_id string, track_id string, t string")
    plays = plays.select("unique_id", "track_id", F.col("t").cast("timestamp_ntz").alias("time_played"))
    shown = ["2023-11-05T05:30:00.250Z", "2023-11-05T06:30:00Z", "2023-11-05T05:30:00Z", "2024-01-01T17:00:00Z"]
    items = spark.createDataFrame([("t", s) for s in shown], "track_id string, played_at string")
    found = corrections.exact_instants(plays, items).select("unique_id", F.unix_seconds("played_at"), "certain")
    second = lambda text: int(dt.datetime.fromisoformat(text + "+00:00").timestamp())
    assert_same(
        spark_rows(found),
        [
            ("0", second("2023-11-05T05:30:00"), True),
            ("0", second("2023-11-05T06:30:00"), True),
            ("1", second("2023-11-05T05:40:00"), False),
            ("2", second("2024-03-10T07:30:00"), False),
            ("3", second("2024-01-01T17:00:00"), True),
            ("4", None, False),
        ],
    )
