"""A small hand-derived history, loaded and reported end to end.

All values are made up for the test.  Two pages hold seven items; the
expected tables and reports were worked out by hand from the load rules.
"""

import datetime as dt
import json

import pytest

from playlog.operators.load import ingest
from playlog.plans import reports
from playlog.schemas import PAGE
from playlog.session import work_path
from playlog.sources.pages import read_json_pages
from playlog.sources.warehouse import Warehouse

URL = "https://example.test/{}"
ARTISTS = {"ar0": "Various", "ar1": "Ash", "ar2": "Birch", "ar3": "Cedar"}
ALBUMS = {
    "al1": ("North", "ar1", "2020-05-17", "day"),
    "al2": ("South", "ar1", "1999", "YEAR"),
    "al3": ("Mix", "ar0", "2011-07", "month"),
}
TRACKS = {
    "t1": ("Dawn", 200000, ["ar1"], "al1"),
    "t2": ("Dusk", 185500, ["ar2", "ar1"], "al1"),
    "t3": ("Dawn", 240000, ["ar1"], "al2"),
    "t4": ("Noon", 3600000, ["ar3"], "al3"),
}


def _item(track_id, played_at, name=None):
    tname, duration, artists, album_id = TRACKS[track_id]
    aname, album_artist, date, precision = ALBUMS[album_id]
    return {
        "played_at": played_at,
        "track": {
            "id": track_id,
            "name": name or tname,
            "duration_ms": duration,
            "external_urls": {"web": URL.format(track_id)},
            "artists": [{"id": a, "name": ARTISTS[a], "external_urls": {"web": URL.format(a)}} for a in artists],
            "album": {
                "id": album_id,
                "name": aname,
                "release_date": date,
                "release_date_precision": precision,
                "external_urls": {"web": URL.format(album_id)},
                "artists": [{"id": album_artist}],
            },
        },
    }


PAGES = [
    (0, [
        _item("t2", "2024-01-30T15:00:00.250Z"),
        _item("t1", "2024-01-29T02:30:10.999Z"),
        _item("t4", "2024-01-28T12:00:00.100Z"),
        _item("t3", "2024-01-23T05:00:00.001Z"),
        _item("t1", "2024-01-23T04:59:59.999Z"),
    ]),
    (1, [
        _item("t1", "2024-01-30T18:00:00.500Z", name="Dawn (Remaster)"),
        _item("t2", "2024-01-30T15:00:00.250Z"),
    ]),
]


@pytest.fixture(scope="module")
def loaded(spark):
    now = dt.datetime(2024, 1, 31)
    pages = spark.createDataFrame([(b, now, now, items) for b, items in PAGES], PAGE)
    wh = Warehouse(spark, work_path(spark, "golden")).create()
    summary = {r.table_name: r.rows_added for r in ingest(pages, wh).collect()}
    return wh, summary


def test_tables(loaded):
    wh, summary = loaded
    assert summary == {"albums": 3, "artists": 3, "tracks": 4, "tracks_played": 6}
    artists = sorted(r.artist_id for r in wh.table("artists").collect())
    assert artists == ["ar1", "ar2", "ar3"]
    albums = sorted((r.album_id, r.release_date, r.artist_id) for r in wh.table("albums").collect())
    assert albums == [
        ("al1", dt.date(2020, 5, 17), "ar2"),
        ("al2", dt.date(1999, 1, 1), "ar1"),
        ("al3", dt.date(2011, 7, 1), "ar3"),
    ]
    tracks = sorted((r.track_id, r.track_name, r.artist_id) for r in wh.table("tracks").collect())
    assert tracks == [("t1", "Dawn", "ar1"), ("t2", "Dusk", "ar1"), ("t3", "Dawn", "ar1"), ("t4", "Noon", "ar0")]
    plays = {r.unique_id: r.time_played for r in wh.table("tracks_played").collect()}
    assert plays["t2|1706608800"] == dt.datetime(2024, 1, 30, 10, 0, 0)
    assert plays["t1|1706477410"] == dt.datetime(2024, 1, 28, 21, 30, 10)
    assert plays["t1|1705967999"] == dt.datetime(2024, 1, 22, 23, 59, 59)


def test_reports(loaded):
    wh, _ = loaded
    t = wh.tables()
    as_of = dt.date(2024, 1, 30)
    total = reports.listening_total(reports.recent(t["tracks_played"], as_of, 7), t["tracks"]).first()[0]
    assert total == 4_425_500
    hm = reports.listening_total(reports.recent(t["tracks_played"], as_of, 7), t["tracks"])
    assert tuple(hm.select(*reports.hours_minutes()).first()) == (1, 13)
    assert [tuple(r) for r in reports.top_tracks(t, as_of).collect()] == [("Dawn", "Ash", 3), ("Dusk", "Ash", 1)]
    assert [tuple(r) for r in reports.top_albums(t, as_of).collect()] == [
        ("North", "Birch", 3), ("Mix", "Cedar", 1), ("South", "Ash", 1),
    ]
    assert [tuple(r) for r in reports.top_artists(t, as_of).collect()] == [("Ash", 4)]


def test_report_jobs(spark, loaded):
    wh, _ = loaded
    folder = work_path(spark, "golden-tables")
    for name, table in wh.tables().items():
        table.write.parquet(f"{folder}/{name}.parquet")
    got = lambda job, **date: [tuple(r) for r in job(spark, folder, **date).collect()]
    # the track of the mix has an artist that the warehouse lacks
    assert got(reports.all_time_top_tracks) == [("Dawn", "Ash", 4), ("Dusk", "Ash", 1)]
    assert got(reports.all_time_top_albums) == [("North", "Birch", 4), ("Mix", "Cedar", 1), ("South", "Ash", 1)]
    assert got(reports.all_time_top_artists) == [("Ash", 5)]
    as_of = dt.date(2024, 1, 30)
    assert got(reports.listening_time_unwrapped, as_of=as_of) == [(4_425_500, 1, 13)]
    assert sorted(got(reports.play_counts, as_of=as_of)) == [("Dawn", "Ash", 3), ("Dusk", "Ash", 1)]


def test_replay_adds_nothing(spark, loaded):
    wh, _ = loaded
    now = dt.datetime(2024, 1, 31)
    pages = spark.createDataFrame([(b, now, now, items) for b, items in PAGES], PAGE)
    again = {r.table_name: r.rows_added for r in ingest(pages, wh).collect()}
    assert set(again.values()) == {0}


def test_json_lines_keep_malformed_lines_visible(spark, tmp_path):
    lines = [json.dumps({"batch_id": b, "items": items}) for b, items in PAGES]
    lines.insert(1, '{"batch_id": 7, "items": [{"played_at": ')  # a truncated line, made up
    path = tmp_path / "pages.json"
    path.write_text("\n".join(lines) + "\n")
    df = read_json_pages(spark, str(path)).cache()
    assert df.where("_corrupt_record IS NOT NULL").count() == 1
    good = df.where("_corrupt_record IS NULL")
    assert sorted(r.batch_id for r in good.collect()) == [0, 1]
