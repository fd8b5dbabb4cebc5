"""Upkeep of a stored warehouse against plain SQL run by DuckDB, and its laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlog.operators import load, normalize
from playlog.operators.load import ingest
from playlog.plans import diagnostics, reports, upkeep
from playlog.plans.ingest import working_warehouse
from playlog.plans.pages import recent_pages
from playlog.schemas import CREDITED_ITEM, LOAD_ORDER, PAGE, PLAYS, TABLES
from playlog.session import work_path
from playlog.sources.pages import read_recent_pages
from playlog.sources.warehouse import Warehouse
from tests.helpers import assert_same, duck, duck_rows, spark_rows

AS_OF = dt.date(2024, 6, 7)


@pytest.mark.parametrize("name", sorted(upkeep.REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, which):
    d = request.getfixturevalue(which)
    assert_same(spark_rows(getattr(upkeep, name)(spark, d)), duck_rows(duck(d), upkeep.REFERENCE_SQL[name]))


def _files(warehouse, table):
    return {r[0] for r in warehouse.spark.read.parquet(warehouse.path(table)).select(F.input_file_name()).distinct().collect()}


def test_history_follows_every_load(spark, sf001):
    pages = recent_pages(spark, sf001)
    cut = pages.agg(F.percentile_approx("batch_id", 0.9)).first()[0]
    wh = working_warehouse(spark, sf001)
    assert upkeep.refresh_history(pages.where(F.col("batch_id") <= cut), wh).count() > 0
    files = _files(wh, upkeep.WEEKS)
    changed = upkeep.refresh_history(pages, wh).count()
    after = _files(wh, upkeep.WEEKS)
    # a week is a partition of one file; the others keep theirs
    assert 0 < changed < len(files) and len(after - files) == changed
    whole = reports.weekly_totals(wh.table("tracks_played"), wh.table("tracks"))
    stored = wh.stored(upkeep.WEEKS, upkeep.WEEK_ROW)
    assert_same(spark_rows(stored.select(whole.columns)), spark_rows(whole))
    assert upkeep.refresh_history(pages, wh).count() == 0


def test_refresh_flattens_the_pages_once(spark, sf0001, monkeypatch):
    flattened = []
    for module in (load, upkeep):
        monkeypatch.setattr(module, "flatten_items", lambda *a, **k: flattened.append(a) or normalize.flatten_items(*a, **k))
    assert upkeep.refresh_weekly_history(spark, sf0001).count() > 0
    assert len(flattened) == 1


def test_stored_plays_are_not_shuffled_to_find_those_of_few_new_tracks(spark, sf001):
    wh = working_warehouse(spark, sf001)
    items = normalize.flatten_items(recent_pages(spark, sf001))
    staged = {table: load.stage(items, wh, table) for table in ("tracks", "tracks_played")}
    # below the size of all staged track ids, above that of the new ones
    threshold = sum(f.length for f in wh.files("tracks_staging").collect()) // 10
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        weeks = upkeep.weeks_touched(staged, wh)
        plan = weeks._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_weeks_of_plays_that_waited_for_their_track_change(spark):
    # made-up plays: "t1" is unknown to the warehouse until a page shows it, played in another week
    wh = Warehouse(spark, work_path(spark, "t-waiting")).create()
    old, new = dt.datetime(2024, 1, 2, 12), dt.datetime(2024, 3, 5, 12)
    wh.append("tracks_played", spark.createDataFrame([("t1|1", "t1", old), ("t2|1", "t2", old), ("t1|2", "t1", None)], PLAYS))
    upkeep.refresh_history(spark.createDataFrame([], PAGE), wh)
    track = {"id": "t1", "name": "a", "duration_ms": 1000}
    items = [{"played_at": f"{new.isoformat()}Z", "track": track}, {"played_at": None, "track": track}, {"played_at": None, "track": None}]
    pages = spark.createDataFrame([(1, new, new, items), (1, new, new, items), (2, new, new, None), (3, new, new, [])], PAGE)
    changed = upkeep.refresh_history(pages, wh).collect()
    assert sorted((r.week_start, r.plays, r.total_ms, r.plays_before) for r in changed) == [
        (dt.date(2024, 1, 1), 1, 1000, 0),
        (dt.date(2024, 3, 4), 1, 1000, 0),
    ]
    assert upkeep.refresh_history(pages, wh).count() == 0


def test_history_recovers_from_a_stopped_refresh(spark, sf0001, monkeypatch):
    wh = working_warehouse(spark, sf0001)
    pages = recent_pages(spark, sf0001)
    upkeep.refresh_history(pages.where("false"), wh)
    with monkeypatch.context() as m:
        m.setattr(wh, "plays_on", lambda ranges: 1 / 0)
        # fails while loading the plays, after albums, artists and tracks
        with pytest.raises(ZeroDivisionError):
            upkeep.refresh_history(pages, wh)
    ingest(pages, wh)
    assert upkeep.refresh_history(pages.where("false"), wh).count() > 0
    whole = reports.weekly_totals(wh.table("tracks_played"), wh.table("tracks"))
    assert_same(spark_rows(wh.stored(upkeep.WEEKS, upkeep.WEEK_ROW).select(whole.columns)), spark_rows(whole))


def test_backfill_leaves_only_unknown_ids(spark, sf001):
    wh = working_warehouse(spark, sf001)
    pages = read_recent_pages(spark, f"{sf001}/recent_pages.parquet", CREDITED_ITEM)
    first = upkeep.fill_references(pages, wh).collect()
    assert {r.table_name for r in first if r.filled} >= {"tracks", "artists"}
    second = upkeep.fill_references(pages, wh).collect()
    assert sorted(r.missing_id for r in second) == sorted(r.missing_id for r in first if not r.filled)
    assert not any(r.filled for r in second)
    dangling = {r.ref_id for r in diagnostics.dangling(wh.tables()).collect()}
    assert dangling == {r.missing_id for r in second}
    for table in LOAD_ORDER:
        key = TABLES[table][1]
        assert wh.table(table).groupBy(key).count().where("count > 1").count() == 0


def test_digest_holds_the_four_reports(spark, sf001):
    wh = working_warehouse(spark, sf001)
    ingest(recent_pages(spark, sf001), wh)
    tables = wh.tables()
    rows = {}
    for r in upkeep.weekly_digest(spark, sf001, AS_OF).collect():
        rows.setdefault(r.report, {})[r.position] = r
    ranked = lambda report: [rows[report][i + 1] for i in range(len(rows[report]))]
    assert [(r.name, r.artist_name, r.play_count) for r in ranked("top_tracks")] == [tuple(r) for r in reports.top_tracks(tables, AS_OF).collect()]
    assert [(r.name, r.artist_name, r.play_count) for r in ranked("top_albums")] == [tuple(r) for r in reports.top_albums(tables, AS_OF).collect()]
    assert [(r.artist_name, r.play_count) for r in ranked("top_artists")] == [tuple(r) for r in reports.top_artists(tables, AS_OF).collect()]
    assert [r.hours is not None for r in ranked("listening_time")] == [True]
    empty = upkeep.digest(tables, dt.date(2090, 1, 1)).collect()
    assert [(r.report, r.position, r.hours) for r in empty] == [("listening_time", 1, None)]


def test_recent_plays_of_a_warehouse_prune_partitions(spark, sf001):
    wh = Warehouse(spark, work_path(spark, "t-since")).create()
    plays = spark.read.parquet(f"{sf001}/tracks_played.parquet")
    wh.append("tracks_played", plays)
    found = reports.recent(wh.tables(reports.first_day(AS_OF, 7))["tracks_played"], AS_OF)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "play_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert found.count() == reports.recent(plays, AS_OF).count() > 0


def test_missing_tables_are_created_empty(spark, sf0001):
    wh = Warehouse(spark, work_path(spark, "t-create"))
    for table in ("artists", "tracks"):
        wh.replace(table, spark.read.parquet(f"{sf0001}/{table}.parquet"))
    files = _files(wh, "tracks")
    found = {(r.table_name, r.column_name): (r.column_type, r.row_count) for r in upkeep.describe_tables(wh.create()).collect()}
    assert found["albums", "release_date"] == ("date", 0) and found["tracks_played", "time_played"] == ("timestamp_ntz", 0)
    assert found["tracks", "duration"] == ("int", spark.read.parquet(f"{sf0001}/tracks.parquet").count())
    assert _files(wh.create(), "tracks") == files
