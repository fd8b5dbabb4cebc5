"""Physical plans: built-in expressions only, filters at the scan, pruned partitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlog.plans import diagnostics, pages, reports
from playlog.plans.sessions import sessionize
from playlog.session import work_path
from playlog.sources.warehouse import Warehouse, date_ranges, read_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.weekly_top_tracks,
        reports.weekly_top_albums,
        reports.weekly_listening_time,
        reports.year_in_review,
        pages.dedup_plays,
        pages.rejected_rows,
        diagnostics.late_items,
        diagnostics.attribute_drift,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_weekly_bound_reaches_the_scan(spark, sf001):
    plan = _plan(reports.weekly_top_tracks(spark, sf001))
    scan = next(line for line in plan.splitlines() if "tracks_played" in line and "FileScan" in line)
    assert "time_played" in scan.split("PushedFilters:")[1]
    # only the two columns the report needs are read
    assert "ReadSchema: struct<track_id:string,time_played:timestamp_ntz>" in scan


def test_reports_reduce_plays_before_joining(spark, sf001):
    plan = _plan(reports.weekly_top_tracks(spark, sf001))
    lines = plan.splitlines()
    first_join = next(i for i, line in enumerate(lines) if "Join" in line)
    below = "\n".join(lines[first_join:])
    assert "partial_count" in below


def test_integrity_looks_up_each_reference_once(spark, sf001):
    """Plays are joined with tracks by distinct track ids, never row by row with their own keys."""
    plan = _plan(diagnostics.warehouse_integrity(spark, sf001))
    scans = [line for line in plan.splitlines() if "tracks_played" in line and "FileScan" in line]
    assert any("ReadSchema: struct<track_id:string>" in line for line in scans)


def test_play_date_partitions_are_pruned(spark, sf001):
    wh = Warehouse(spark, work_path(spark, "t-prune")).create()
    plays = spark.read.parquet(f"{sf001}/tracks_played.parquet")
    wh.append("tracks_played", plays)
    days = [(dt.date(1969, 12, 31), dt.date(1969, 12, 31)), (dt.date(2024, 6, 1), dt.date(2024, 6, 2))]
    found = wh.plays_on(days)
    plan = _plan(found)
    assert "PartitionFilters: [" in plan and "play_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    inside = F.col("time_played").isNull() | F.to_date("time_played").isin(dt.date(1969, 12, 31), *days[1])
    assert found.count() == plays.where(inside).count() > 0


def test_ordered_plays_are_not_hashed_by_slice(spark, sf0001):
    plan = _plan(sessionize(read_tables(spark, sf0001)["tracks_played"]))
    lines = plan.splitlines()
    assert "rangepartitioning(_slice" in plan
    # only summaries of one row a slice are hashed
    hashed = [i for i, line in enumerate(lines) if "hashpartitioning(_slice" in line]
    assert all("Aggregate" in lines[i + 1] and "partial_" in lines[i + 1] for i in hashed)


def test_a_batch_names_its_own_dates_only(spark):
    days = ["1970-01-01", "2024-05-01", "2024-05-02", None, "2024-05-09", "2024-06-30"]
    plays = spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("time_played"))
    day = dt.date.fromisoformat
    single = [(day(d), day(d)) for d in ("1970-01-01", "2024-05-09", "2024-06-30")]
    assert date_ranges(plays) == sorted([*single, (day("2024-05-01"), day("2024-05-02"))])
    assert date_ranges(plays, most=2) == [single[0], (day("2024-05-01"), day("2024-06-30"))]
    assert date_ranges(plays.where("time_played is null")) == []
