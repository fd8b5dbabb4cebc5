"""Targets by water-filling, disjoint shard quotas and the words a mix takes."""

import re

import numpy as np
import pytest

from playlog.llm.mixing import mix_sources, mixed_rows, shard_quotas, source_targets


def test_targets():
    assert source_targets([100, 100, 100], [5, 2, 1], 1.5, 2.0) == pytest.approx([200, 500 / 3, 250 / 3])
    assert source_targets([100, 10, 0], [1, 1, 1], 1.5, 2.0) == pytest.approx([145, 20, 0])
    assert source_targets([0], [1], 1.5, 2.0) == [0.0]


def test_quotas_cover_every_block_once():
    blocks = np.array([7, 0, 120, 33])
    parts = [shard_quotas(blocks, 11, s, 5) for s in range(11)]
    for source, n in enumerate(blocks):
        drawn = [i for first, count in parts for i in range(first[source], first[source] + count[source])]
        assert sorted(drawn) == list(range(n))
    sizes = [int(count.sum()) for _, count in parts]
    assert max(sizes) - min(sizes) <= 4


def test_huge_decks_are_dealt_whole():
    blocks = np.array([6 * 10**9, 1, 4 * 10**9, 0])
    parts = [shard_quotas(blocks, 3, s, 5) for s in range(3)]
    assert (sum(count for _, count in parts) == blocks).all()
    assert (parts[1][0] == parts[0][1]).all()
    sizes = [int(count.sum()) for _, count in parts]
    assert max(sizes) - min(sizes) <= 2
    assert abs(parts[0][1][0] / sizes[0] - 0.6) < 0.001


def test_taken_words(documents, odd_docs):
    for docs in (documents, odd_docs):
        mix = mix_sources(docs, block_words=1000, shard_words=20_000)
        assert set(docs.columns) <= set(mix.columns)
        rows = mix.collect()
        assert len(rows) == docs.count()
        by_source = {}
        for r in rows:
            assert r.taken <= 2 * r["size"] and r.taken == sum(d.words for d in r.draws)
            by_source.setdefault(r.source, []).append(r)
        for own in by_source.values():
            assert own[0].source_size == sum(r["size"] for r in own)
            assert all(d.words == r["size"] or r["size"] > r.target for r in own for d in r.draws)
            missed = own[0].target - sum(r.taken for r in own)
            assert -0.5 <= missed <= max(0.5 + max(r["size"] for r in own), 0.01 * own[0].target)
            if len(own) > 20:
                assert missed <= 0.02 * own[0].target
        words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        drawn = mixed_rows(mix).collect()
        assert sum(words(r.text) for r in drawn) == sum(r.taken for r in rows)
        again = mix_sources(docs.repartition(5), block_words=1000, shard_words=20_000).collect()
        key = lambda r: (r.doc_id, r.source or "", r.taken, str(r.draws))
        assert sorted(map(key, again)) == sorted(map(key, rows))


def test_only_rows_that_outweigh_their_target_are_cut(spark):
    sizes = {"a": [5000, 30, 20], "b": [40] * 10, "c": [7, 9]}
    rows = [(i, " ".join(["w"] * n), s) for s, own in sizes.items() for i, n in enumerate(own, 100 * ord(s))]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 9, 9), share=0.2)
    taken = {}
    for r in mix.collect():
        taken.setdefault(r.source, []).append((r["size"], r.taken, r.target))
    target = taken["a"][0][2]
    assert sorted(t for _, t, _ in taken["a"])[:2] == [20, 30] and 50 < target < 5000
    assert sum(t for _, t, _ in taken["a"]) == round(target)
    assert all(t in (0, size, 2 * size) for s in "bc" for size, t, _ in taken[s])


def test_no_rows(no_docs):
    assert mix_sources(no_docs).collect() == []
