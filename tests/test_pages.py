"""Page normalization against DuckDB SQL over the nested pages, plus made-up edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlog.functions.dates import complete_release_date
from playlog.functions.time import local_play_time, play_key
from playlog.operators.normalize import flatten_items
from playlog.plans import pages
from tests.helpers import assert_same, duck, duck_rows, spark_rows

@pytest.mark.parametrize("name", sorted(pages.REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_page_job_matches_sql(spark, request, name, which):
    d = request.getfixturevalue(which)
    actual = spark_rows(getattr(pages, name)(spark, d))
    assert_same(actual, duck_rows(duck(d), pages.REFERENCE_SQL[name]))


def test_local_times_and_keys_ignore_session_zone(spark):
    # made-up instants covering daylight-saving edges and zone forms
    cases = [
        ("2024-01-15T03:04:05Z", dt.datetime(2024, 1, 14, 22, 4, 5), "t|1705269845"),
        ("2024-01-29T02:30:10.999Z", dt.datetime(2024, 1, 28, 21, 30, 10), "t|1706477410"),
        ("2024-03-10T06:59:59.999Z", dt.datetime(2024, 3, 10, 1, 59, 59), None),
        ("2024-03-10T07:00:00.001Z", dt.datetime(2024, 3, 10, 3, 0, 0), None),
        ("2024-11-03T05:30:00.100Z", dt.datetime(2024, 11, 3, 1, 30, 0), "t|1730597400"),
        ("2024-11-03T06:30:00.100Z", dt.datetime(2024, 11, 3, 1, 30, 0), "t|1730597400"),
        ("2024-03-31T06:30:00.250Z", dt.datetime(2024, 3, 31, 2, 30, 0), "t|1711852200"),
        ("2024-01-30T15:00:00.250000+00:00", dt.datetime(2024, 1, 30, 10, 0, 0), "t|1706608800"),
        ("2024-01-15T03:04:05.123", None, None),
        ("2024-02-30T03:04:05Z", None, None),
        ("", None, None),
        ("garbage", None, None),
        (None, None, None),
    ]
    for zone in ["UTC", "Europe/Berlin", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame([(c[0],) for c in cases], "p string")
        local = local_play_time("p")
        got = df.select(local.alias("l"), play_key(F.lit("t"), local).alias("k")).collect()
        for case, row in zip(cases, got):
            assert row.l == case[1], (zone, case)
            if case[2]:
                assert row.k == case[2], (zone, case)
            if case[1] is None:
                assert row.k is None
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_release_dates(spark):
    cases = [
        ("2020-05-17", "day", dt.date(2020, 5, 17)),
        ("1999", "YEAR", dt.date(1999, 1, 1)),
        ("2011-07", "month", dt.date(2011, 7, 1)),
        ("2019-02-30", "day", None),
        ("2019-13", "month", None),
        ("199", "decade", None),
        ("2001", "", None),
        ("2001", None, None),
        (None, "day", None),
    ]
    df = spark.createDataFrame([c[:2] for c in cases], "t string, p string")
    got = [r[0] for r in df.select(complete_release_date("t", "p")).collect()]
    assert got == [c[2] for c in cases]


def test_rejected_reasons(spark):
    # made-up items: a null track, an empty artist list, an over-long name, a huge duration
    schema = "batch_id bigint, fetched_at timestamp, saved_at timestamp, items array<struct<played_at:string," \
        "track:struct<id:string,name:string,duration_ms:bigint,external_urls:struct<web:string>," \
        "artists:array<struct<id:string,name:string,external_urls:struct<web:string>>>," \
        "album:struct<id:string,name:string,release_date:string,release_date_precision:string," \
        "external_urls:struct<web:string>,artists:array<struct<id:string>>>>>>"
    album = {"id": "al", "name": "A", "release_date": "2020", "release_date_precision": "year",
             "external_urls": {"web": "u"}, "artists": [{"id": "ar"}]}
    artist = [{"id": "ar", "name": "N", "external_urls": {"web": "u"}}]

    def track(tid, name="x", dur=1000, artists=artist):
        return {"id": tid, "name": name, "duration_ms": dur, "external_urls": {"web": "u"}, "artists": artists,
                "album": album}

    items = [
        {"played_at": "2024-01-01T00:00:00Z", "track": None},
        {"played_at": "2024-01-01T00:01:00Z", "track": track("t1", artists=[])},
        {"played_at": "2024-01-01T00:02:00Z", "track": track("t2", name="n" * 256)},
        {"played_at": "2024-01-01T00:03:00Z", "track": track("t3", name="n" * 255)},
        {"played_at": "2024-01-01T00:04:00Z", "track": track("t4", dur=2**40)},
        {"played_at": "no time", "track": track("t5")},
    ]
    now = dt.datetime(2024, 1, 2)
    df = spark.createDataFrame([(1, now, now, items)], schema)
    from playlog.operators.validate import rejected_rows

    got = sorted((r.table_name, r.item_pos, r.reason) for r in rejected_rows(flatten_items(df)).collect())
    assert got == sorted(
        [
            ("albums", 0, "null_key"), ("artists", 0, "null_key"), ("tracks", 0, "null_key"),
            ("tracks_played", 0, "null_key"), ("artists", 1, "null_key"), ("tracks", 2, "too_long"),
            ("tracks", 4, "bad_duration"), ("tracks_played", 5, "null_key"),
        ]
    )
