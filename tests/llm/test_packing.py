"""Packed sequences give back every document's ids, without gaps or overlap."""

import numpy as np
from tokenizers import Tokenizer

from playlog.llm.packing import first_fit_decreasing, pack_sequences


def test_round_trip(documents, odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    for docs in (documents, odd_docs.dropDuplicates(["doc_id"])):
        rows = pack_sequences(docs, path, documents_per_group=300).collect()
        pieces, sequences = {}, {}
        for r in rows:
            ids = np.frombuffer(r.ids, "<u4")
            pieces.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
            sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
        for r in docs.select("doc_id", "text").collect():
            expected = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
            own = sorted(pieces.pop(r.doc_id), key=lambda p: p[0])
            assert np.concatenate([p[1] for p in own]).tolist() == expected
            assert [p[0] for p in own] == np.cumsum([0] + [len(p[1]) for p in own[:-1]]).tolist()
            assert all(p[2] == len(expected) for p in own)
        assert not pieces
        for parts in sequences.values():
            at = 0
            for offset, n in sorted(parts):
                assert offset == at
                at += n
            assert at <= 4096


def test_first_fit_decreasing_matches_a_plain_search():
    sizes = np.random.default_rng(3).integers(1, 101, 400)
    room, expected = [], np.zeros(400, int)
    for i in np.argsort(-sizes, kind="stable"):
        at = next((b for b, r in enumerate(room) if r >= sizes[i]), len(room))
        if at == len(room):
            room.append(100)
        room[at] -= sizes[i]
        expected[i] = at
    assert first_fit_decreasing(sizes, 100)[0].tolist() == expected.tolist()


def test_repeated_rows_and_no_rows(odd_docs, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    twice = pack_sequences(odd_docs.where("doc_id = 7"), path).collect()
    assert len({(r.sequence_id, r.offset) for r in twice}) == len(twice) == 2
    assert pack_sequences(no_docs, path).collect() == []
