"""Words, lines and hashes of texts do not depend on the size of the blocks they are read in."""

import random
import re

import numpy as np
import pytest

from playlog.llm import text
from playlog.llm.text import Texts, repeated


def blocks_of(monkeypatch, size):
    monkeypatch.setattr(text, "CHUNK_BYTES", size)
    monkeypatch.setattr(text, "_POWERS", {})


@pytest.mark.parametrize("size", [1, 7, 50, 1 << 20])
def test_blocks_of_any_size(monkeypatch, size):
    rng = random.Random(3)
    seen = {}
    for _ in range(60):
        docs = ["".join(rng.choice("aB \n\té世") for _ in range(rng.choice((0, 1, 5, 80)))) for _ in range(rng.randrange(1, 6))]
        data = "".join(docs).encode()
        bounds = np.cumsum([0, *(len(d.encode()) for d in docs)])
        blocks_of(monkeypatch, 1 << 20)
        whole = Texts(np.frombuffer(data, np.uint8), bounds).word_hashes(fold_case=True)
        blocks_of(monkeypatch, size)
        found = Texts(np.frombuffer(data, np.uint8), bounds)
        words = [re.findall(rb"[^\x20\x09-\x0D]+", d.encode()) for d in docs]
        assert found.n_words.tolist() == [len(w) for w in words]
        flat = [w for own in words for w in own]
        assert [data[a:b] for a, b in zip(found.starts, found.ends)] == flat
        assert (found.word_hashes(fold_case=True) == whole).all()
        for word, value in zip(flat, found.word_hashes().tolist()):
            assert seen.setdefault(word, value) == value
        assert found.count(text.WORD_CHARACTERS).tolist() == [sum(len(w.decode()) for w in own) for own in words]
    assert len(set(seen.values())) == len(seen)


def test_repeated_keys(monkeypatch):
    blocks_of(monkeypatch, 2)
    assert repeated(np.array([5, 1, 5, 2, 9, 1])).tolist() == [True, True, True, False, False, True]
    assert repeated(np.array([3])).tolist() == [False]
