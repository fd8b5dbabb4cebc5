"""Reports against plain SQL run by DuckDB over the same tables."""

import datetime as dt
import inspect

import pytest

from playlog.plans import reports
from tests.helpers import assert_same, duck, duck_rows, spark_rows

# the date that the statements are written for
AS_OF = dt.date(2024, 6, 7)
ORDERED = {name for name, sql in reports.REFERENCE_SQL.items() if "LIMIT" in sql}


@pytest.mark.parametrize("name", sorted(reports.REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    job = getattr(reports, name)
    date = {"as_of": AS_OF} if "as_of" in inspect.signature(job).parameters else {}
    actual = spark_rows(job(spark, data_dir, **date))
    expected = duck_rows(duck(data_dir), reports.REFERENCE_SQL[name])
    assert_same(actual, expected, ordered=name in ORDERED)


def test_weekly_reports_have_rows(spark, sf001):
    assert reports.weekly_top_tracks(spark, sf001, AS_OF).count() == 10
    assert reports.weekly_listening_time(spark, sf001, AS_OF).count() == 1


def test_reports_are_about_today_by_default():
    assert abs((reports.first_day(None, 7) + dt.timedelta(days=7) - dt.date.today()).days) <= 1
