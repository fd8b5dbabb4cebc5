"""SimHash groups against fingerprints made word by word and compared pair by pair."""

import re

import numpy as np
import pytest
import xxhash

from playlog.llm.simhash import GolayKeys, near_duplicates


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = {}
    for doc_id, text in rows:
        prints.setdefault(plain_fingerprint(text), []).append(doc_id)
    known = list(prints)
    group = {p: min(prints[p]) for p in known}
    changed = True
    while changed:
        changed = False
        for i, p in enumerate(known):
            for q in known[:i]:
                if (p ^ q).bit_count() <= 3 and group[p] != group[q]:
                    group[p] = group[q] = min(group[p], group[q])
                    changed = True
    return sorted((d, p, group[p]) for p, ids in prints.items() for d in ids)


def test_groups_match_all_pairs(spark, documents, odd_docs):
    text = documents.where("doc_id = 3").first().text.split()
    # made-up near copies: one word changed at a time
    copies = [(10_000 + i, " ".join(text[:i] + ["changed"] + text[i + 1 :])) for i in range(60)]
    near = spark.createDataFrame(copies, "doc_id long, text string")
    for docs in (documents.select("doc_id", "text").union(near), odd_docs):
        got = sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs).collect())
        assert got == plain_groups([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_close_fingerprints_always_share_a_key():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    y = x.copy()
    for i in range(len(y)):
        for bit in rng.choice(64, 3, replace=False):
            y[i] ^= np.uint64(1 << int(bit))
    golay = GolayKeys()
    keys = [set(zip(*(a.tolist() for a in golay.keys(p)))) for p in (x, y)]
    assert {i for i, _ in keys[0] & keys[1]} == set(range(len(x)))


def test_no_rows_and_bad_distance(no_docs):
    assert near_duplicates(no_docs).collect() == []
    with pytest.raises(ValueError):
        near_duplicates(no_docs, max_distance=4)
