"""Bodies and times at the edge of what counts as valid; all rows here are made up."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from playlog.functions.time import local_play_time
from playlog.operators.graph import connected_components
from playlog.operators.normalize import flatten_items
from playlog.plans import reports
from playlog.plans.ingest import jdbc_load
from playlog.schemas import LOAD_ORDER
from playlog.sources.pages import parse_responses, response_pages
from playlog.sources.warehouse import Warehouse, read_tables
from playlog.session import work_path


def test_bodies(spark):
    item = '{"played_at": "2024-01-01T00:00:00Z", "track": {"id": "t1", "name": "a"}}'
    bodies = {
        f'{{"items": [{item}, "text", 5, null, {item}]}}': 5,
        f'{{"items": [{item}]}} xyz': None,
        f'{{"items": [{item}]}}{{"items": []}}': None,
        '{"items": []}, {}': None,
        '{"items": []}] []': None,
        '[{"items": []}]': None,
        "{'items': []}": None,
        '{"items": [], "next": \'\'}': None,
        '{"items": []}, "next": 1': None,
        '{"error": "it\'s busy"}': 0,
        "": None,
    }
    rows = spark.createDataFrame(list(enumerate(bodies)), "batch_id long, body string").selectExpr(
        "*", "current_timestamp() fetched_at", "current_timestamp() saved_at", "200 status"
    )
    got = {r.batch_id: r for r in parse_responses(rows).collect()}
    for i, n in enumerate(bodies.values()):
        assert got[i].corrupt == (n is None), i
        assert len(got[i]["items"] or []) == (n or 0), i
    first = got[0]["items"]
    assert first[0].track.id == first[4].track.id == "t1" and not (first[1] and first[1].played_at)


def test_a_body_is_parsed_once_to_flatten_its_items(spark):
    item = '{"played_at": "2024-01-01T00:00:00Z", "track": {"id": "t1"}}'
    bodies = [f'{{"items": [{item}, null, {item}]}}', '{"items": []}', '{"items": null}', "{}", "no page", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "batch_id long, body string").selectExpr(
        "*", "current_timestamp() fetched_at", "current_timestamp() saved_at", "200 status"
    )
    items = flatten_items(response_pages(rows), distinct=False)
    got = sorted((r.batch_id, r.item_pos, r.track_id, r.track_is_null) for r in items.collect())
    assert got == [(0, 0, "t1", False), (0, 1, None, True), (0, 2, "t1", False)]
    plan = items._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(items,") == 1


def test_fields_of_another_type_are_null(spark):
    track = '{"id": 5, "name": "5", "duration_ms": 9, "artists": [{"id": "a1", "name": true}, 3], "album": "none"}'
    body = f'{{"items": [{{"played_at": 7, "track": {track}}}]}}'
    rows = spark.createDataFrame([(1, body)], "batch_id long, body string").selectExpr(
        "*", "current_timestamp() fetched_at", "current_timestamp() saved_at", "200 status"
    )
    item = parse_responses(rows).first()["items"][0]
    assert (item.played_at, item.track.id, item.track.name, item.track.duration_ms) == (None, None, "5", 9)
    assert item.track.album is None


def test_times_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("2024-01-01T12:00:00Z",), ("2024-01-01T12:00:00Z\n",)], "t string")
    assert [r[0] is None for r in texts.select(local_play_time("t")).collect()] == [False, True]


def test_zigzag_path_is_one_component(spark):
    up = list(range(0, 64, 2)) + list(range(63, 0, -2))
    edges = spark.createDataFrame(list(zip(up, up[1:])), "src long, dst long")
    nodes = spark.range(70)
    got = dict(connected_components(nodes, edges).collect())
    assert got == {i: 0 if i < 64 else i for i in range(70)}


def test_new_tables_are_readable_and_kept(spark, sf0001):
    wh = Warehouse(spark, work_path(spark, "t-create")).create()
    assert all(spark.read.parquet(wh.path(t)).count() == 0 for t in LOAD_ORDER)
    wh.append("tracks_played", read_tables(spark, sf0001)["tracks_played"])
    n = wh.table("tracks_played").count()
    assert wh.create().table("tracks_played").count() == n > 0


def test_weekly_reports_take_a_date(spark, sf001):
    early = reports.weekly_top_albums_ci(spark, sf001, as_of=dt.date(2023, 6, 1), days=30)
    assert early.count() == 10
    assert reports.weekly_top_tracks(spark, sf001, as_of=dt.date(2090, 1, 1)).count() == 0
    assert early.agg(F.max("play_count")).first()[0] > 1
