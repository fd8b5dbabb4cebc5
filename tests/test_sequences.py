"""Sessions, runs, transitions, streaks and graph models against brute force."""

import datetime as dt

import numpy as np
import pandas as pd

from playlog.plans import models, sessions
from playlog.sources.warehouse import read_tables
from tests.helpers import assert_same, rows


def _plays(d):
    p = pd.read_parquet(f"{d}/tracks_played.parquet")
    p = p[p.time_played.notna()].sort_values(["time_played", "unique_id"]).reset_index(drop=True)
    new_session = p.time_played.diff().isna() | (p.time_played.diff() > pd.Timedelta(seconds=1800))
    return p, new_session


def test_sessions_brute_force(spark, sf001):
    p, new = _plays(sf001)
    g = p.groupby(new.cumsum())
    expected = pd.DataFrame({
        "s": g.time_played.min(), "e": g.time_played.max(), "n": g.size(), "d": g.track_id.nunique()
    })
    actual = sessions.listening_sessions(spark, sf001).collect()
    assert_same(rows(actual), rows(expected.itertuples(index=False)))


def test_runs_and_transitions_brute_force(spark, sf001):
    p, new = _plays(sf001)
    run = (p.track_id != p.track_id.shift()).cumsum()
    g = p.groupby(run)
    runs = pd.DataFrame({"t": g.track_id.first(), "s": g.time_played.min(), "e": g.time_played.max(), "n": g.size()})
    runs = runs[runs.n >= 2]
    assert_same(rows(sessions.repeat_runs(spark, sf001).collect()), rows(runs.itertuples(index=False)))
    pairs = pd.DataFrame({"f": p.track_id.shift()[~new], "t": p.track_id[~new]})
    trans = pairs.groupby(["f", "t"]).size().reset_index()
    assert_same(rows(sessions.track_transitions(spark, sf001).collect()), rows(trans.itertuples(index=False)))


def test_streaks_brute_force(spark, odd):
    p, _ = _plays(odd)
    days = p.groupby(p.time_played.dt.date).size()
    idx = pd.Series(days.index)
    start = (idx.diff() != pd.Timedelta(days=1)).cumsum()
    expected = [(g.iloc[0], g.iloc[-1], len(g), int(days.loc[list(g)].sum())) for _, g in idx.groupby(start)]
    assert_same(rows(sessions.listening_streaks(spark, odd).collect()), rows(expected))


def test_next_track_probabilities_sum_to_one(spark, sf0001):
    m = models.next_track_model(spark, sf0001).toPandas()
    sums = m.groupby("from_track_id").probability.sum()
    assert np.allclose(sums.values, 1.0)


def test_transition_rank_matches_dense_power_iteration(spark, sf0001):
    p, new = _plays(sf0001)
    nodes = sorted(p.track_id.unique())
    ix = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for f, t in zip(p.track_id.shift()[~new], p.track_id[~new]):
        w[ix[f], ix[t]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = (s[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        nxt = 0.15 / n + 0.85 * (flow + s[out == 0].sum() / n)
        if np.abs(nxt - s).max() <= 1e-13:
            s = nxt
            break
        s = nxt
    got = dict(models.track_transition_rank(spark, sf0001).collect())
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[t] - s[ix[t]]) for t in nodes) < 1e-10


def test_components_match_union_find(spark, sf001):
    items = pd.read_parquet(f"{sf001}/recent_pages.parquet").drop_duplicates("batch_id")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for page in items["items"]:
        for item in page:
            track = item["track"]
            if track is None or track["artists"] is None:
                continue
            ids = [a["id"] for a in track["artists"] if a is not None and a["id"] is not None]
            for i in ids:
                parent.setdefault(i, i)
            for a, b in zip(ids, ids[1:]):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    expected = [(x, min(g), len(g)) for g in groups.values() for x in g]
    assert_same(rows(models.artist_collab_components(spark, sf001).collect()), rows(expected))


def test_ordered_plays_carry_no_keys(spark, sf0001):
    """The play key orders plays once; the steps after that shuffle a number in its place."""
    found = sessions.transitions(read_tables(spark, sf0001)["tracks_played"])
    assert "unique_id" not in found._jdf.queryExecution().executedPlan().toString()


def test_transition_graph_numbers_tracks_in_order(spark):
    at = lambda minute: dt.datetime(2024, 5, 1, 12, minute)
    rows = [("k1", "b", at(0)), ("k3", "a", at(5)), ("k2", "c", at(5)), ("k4", None, at(6)), ("k5", "b", at(50)), ("k6", "d", None)]
    plays = spark.createDataFrame(rows, "unique_id string, track_id string, time_played timestamp_ntz")
    tracks, pairs = (x.collect() for x in sessions.transition_graph(plays))
    name = {r.id: r.track_id for r in tracks}
    assert [name[i] for i in sorted(i for i in name if i is not None)] == ["a", "b", "c"] and name[None] is None
    assert sorted((name[r.src], name[r.dst] or "", r.weight) for r in pairs) == [("a", "", 1), ("b", "c", 1), ("c", "a", 1)]
