"""Track versions, credits and contexts against plain SQL run by DuckDB, and their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlog.operators.sequence import slice_in_order
from playlog.plans import history, pages, sessions
from tests.helpers import assert_same, duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", sorted(history.REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, which):
    d = request.getfixturevalue(which)
    assert_same(spark_rows(getattr(history, name)(spark, d)), duck_rows(duck(d), history.REFERENCE_SQL[name]))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_skips_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(spark_rows(sessions.track_skips(spark, d)), duck_rows(duck(d), sessions.TRACK_SKIPS_SQL))


def test_versions_cover_all_plays(spark, sf001):
    versions = history.track_history(spark, sf001).collect()
    assert sum(v.plays for v in versions) == pages.dedup_plays(spark, sf001).count()
    assert len({v.track_id for v in versions}) < len(versions)


def test_one_hot_track_with_returning_name(spark):
    # made-up plays of one track, a name change every ten plays, over more slices than one
    start = dt.datetime(2024, 1, 1)
    rows = [("t", start + dt.timedelta(minutes=i), "AB"[i // 10 % 2], 1000, None) for i in range(200)]
    plays = spark.createDataFrame(rows, "track_id string, time_played timestamp_ntz, track_name string, duration_ms long, album_id string")
    assert slice_in_order(plays, ["track_id", "time_played"]).select("_slice").distinct().count() > 1
    found = sorted(history.track_versions(plays).collect(), key=lambda v: v.valid_from)
    assert [v.track_name for v in found] == ["A", "B"] * 10
    assert {v.plays for v in found} == {10}
    assert [v.valid_to for v in found] == [v.valid_from for v in found[1:]] + [None]
    assert [v.first for v in found] == [True] + [False] * 19
    at = lambda m: start + dt.timedelta(minutes=m)
    asked = [("a", "t", at(-5)), ("b", "t", at(10)), ("c", "t", at(19.5)), ("d", "t", None), ("e", "u", at(3))]
    asked = spark.createDataFrame(asked, "unique_id string, track_id string, time_played timestamp_ntz")
    got = {r.unique_id: r.track_name for r in history.as_of_versions(asked, history.track_versions(plays)).collect()}
    assert got == {"a": "A", "b": "B", "c": "B", "d": None, "e": None}


def test_play_gets_the_details_of_its_own_item(spark, sf001):
    items = history.flatten_items(pages.recent_pages(spark, sf001), distinct=False)
    own = history.kept_plays(items, *history.DETAILS).select("unique_id", F.struct(*history.DETAILS).alias("own"))
    found = history.plays_with_track_versions(spark, sf001).join(own, "unique_id")
    assert found.count() > 0
    assert found.where(~F.struct(*history.DETAILS).eqNullSafe(F.col("own"))).count() == 0
