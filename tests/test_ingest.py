"""Laws of the insert-only load: replays add nothing, split runs equal one run."""

from pyspark.sql import functions as F

from playlog.operators import load
from playlog.operators.load import ingest, staged_rows
from playlog.operators.normalize import flatten_items
from playlog.plans import ingest as jobs
from playlog.plans.pages import recent_pages
from playlog.schemas import LOAD_ORDER, TABLES
from playlog.session import work_path
from playlog.sources.warehouse import Warehouse


def _keys(wh, table):
    _, key = TABLES[table]
    return sorted(r[0] for r in wh.table(table).select(key).collect())


def _snapshot(wh):
    return {t: sorted(tuple(r) for r in wh.table(t).collect()) for t in LOAD_ORDER}


def test_second_run_adds_nothing_and_keys_stay_unique(spark, sf001):
    wh = Warehouse(spark, work_path(spark, "t-wh"), base=sf001).create()
    pages = recent_pages(spark, sf001)
    first = {r.table_name: r.rows_added for r in ingest(pages, wh).collect()}
    assert first["tracks_played"] > 0
    second = {r.table_name: r.rows_added for r in ingest(pages, wh).collect()}
    assert all(v == 0 for v in second.values())
    for t in LOAD_ORDER:
        keys = _keys(wh, t)
        assert len(keys) == len(set(keys))


def test_split_runs_equal_one_run(spark, sf001):
    pages = recent_pages(spark, sf001)
    ids = sorted(r[0] for r in pages.select("batch_id").distinct().collect())
    cut = ids[len(ids) // 2]
    one = Warehouse(spark, work_path(spark, "t-one"), base=sf001).create()
    ingest(pages, one)
    two = Warehouse(spark, work_path(spark, "t-two"), base=sf001).create()
    ingest(pages.where(F.col("batch_id") < cut), two)
    ingest(pages.where(F.col("batch_id") >= cut), two)
    assert _snapshot(one) == _snapshot(two)


def test_staging_is_replaced_and_rejected_rows_are_kept(spark, sf001):
    wh = Warehouse(spark, work_path(spark, "t-again")).create()
    pages = recent_pages(spark, sf001)
    cut = pages.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    first, second = pages.where(F.col("batch_id") <= cut), pages.where(F.col("batch_id") > cut)
    rejected = {}
    for load_id, part in ((1, first), (2, second), (2, second)):
        rejected[load_id] = sum(r.rows_rejected for r in ingest(part, wh, load_id=load_id).collect())
    kept = spark.read.parquet(wh.path("rejected")).groupBy("load_id").count()
    assert dict(kept.collect()) == rejected and all(rejected.values())
    staged = spark.read.parquet(wh.path("artists_staging"))
    alone = staged_rows("artists", flatten_items(second))
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, alone.collect()))


def test_items_are_cached_whole_before_any_check_reads_them(spark, sf0001, monkeypatch):
    cached = []

    def noted(items, *args, **kwargs):
        found = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        cached.extend((rdd.numCachedPartitions(), rdd.numPartitions()) for rdd in found)
        return load_items(items, *args, **kwargs)

    load_items = load.ingest_items
    monkeypatch.setattr(load, "ingest_items", noted)
    spark.catalog.clearCache()
    jobs.ingest_both_sources(spark, sf0001)
    assert cached and all(done == parts > 0 for done, parts in cached)


def test_summary_matches_added_rows(spark, sf001):
    summary = {r.table_name: r.rows_added for r in jobs.ingest_batch(spark, sf001).collect()}
    assert summary["tracks_played"] == jobs.load_plays(spark, sf001).count()
    assert summary["albums"] == jobs.load_albums(spark, sf001).count()


def test_rebuild_equals_loading_both_sources_into_empty_tables(spark, sf001):
    rebuilt = {r.table_name: r.row_count for r in jobs.rebuild_warehouse(spark, sf001).collect()}
    empty = Warehouse(spark, work_path(spark, "t-empty")).create()
    loaded = {r.table_name: r.rows_added for r in ingest(jobs.both_sources(spark, sf001), empty).collect()}
    assert rebuilt == loaded


def test_jdbc_load_equals_parquet_load(spark, sf0001):
    a = sorted(tuple(r) for r in jobs.jdbc_load(spark, sf0001).collect())
    b = sorted(tuple(r) for r in jobs.ingest_batch(spark, sf0001).collect())
    assert a == b


def test_write_plays_by_date_round_trip(spark, sf001):
    out = work_path(spark, "t-by-date")
    counts = jobs.write_plays_by_date(spark, sf001, out)
    plays = spark.read.parquet(f"{sf001}/tracks_played.parquet")
    assert counts.agg(F.sum("row_count")).first()[0] == plays.count()
    jobs.write_plays_by_date(spark, sf001, out)
    back = spark.read.parquet(out).drop("play_date")
    assert back.exceptAll(plays).count() == 0 and plays.exceptAll(back).count() == 0
