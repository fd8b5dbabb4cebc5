"""Taste clusters are a partition of the played tracks with consistent ids and sizes."""

import pandas as pd

from playlog.plans import models, sessions


def test_clusters_partition_played_tracks(spark, sf001):
    got = models.taste_clusters(spark, sf001).toPandas()
    plays = pd.read_parquet(f"{sf001}/tracks_played.parquet").dropna(subset=["time_played"])
    assert sorted(got.track_id) == sorted(plays.track_id.unique())
    for cid, members in got.groupby("cluster_id"):
        assert cid == min(members.track_id)
        assert (members.cluster_size == len(members)).all()
    steps = sessions.track_transitions(spark, sf001).toPandas()
    steps = steps[steps.from_track_id != steps.to_track_id]
    linked = {*steps.from_track_id, *steps.to_track_id}
    assert (got.cluster_size[got.track_id.isin(linked)] > 1).all()
    assert got.cluster_id.nunique() > 10


def test_clusters_find_transitions_once(spark, sf0001, monkeypatch):
    """All steps read the written links between numbered tracks; none goes back to the plays."""
    seen = []
    found = models.connected_components
    monkeypatch.setattr(models, "connected_components", lambda nodes, edges: seen.append((nodes, edges)) or found(nodes, edges))
    assert models.taste_clusters(spark, sf0001).count() > 0
    for df in seen[0]:
        assert {t for _, t in df.dtypes} == {"bigint"}
        assert "tracks_played" not in df._jdf.queryExecution().executedPlan().toString()
