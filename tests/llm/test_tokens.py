"""Section counts against a character-by-character attribution of whole encodings."""

import re

import numpy as np
import pytest

from playlog.llm import tokens
from playlog.llm.tokens import encoder, section_tokens


def plain(text, encoding, rule):
    """Tokens of each line, with each token's characters followed one by one."""
    line, lines = 0, []
    for c in text:
        lines.append(line)
        line += c == "\n"
    counts, at = {i: 0 for i in range((max(lines) if lines else 0) + 1)}, 0
    raw = text.encode()
    for token in encoding.encode_ordinary(text):
        size = len(encoding.decode_single_token_bytes(token))
        inside = [i for i in range(at, at + size) if raw[i] & 0xC0 != 0x80]
        owners = [lines[len(raw[:i].decode(errors="ignore"))] for i in inside] or [None]
        if owners[0] is not None:
            counts[max(sorted(set(owners)), key=owners.count) if rule == "most" else owners[0]] += 1
        at += size
    return counts


@pytest.mark.parametrize("rule", ["first", "most"])
def test_lines(spark, tokenizer_dir, rule):
    path = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    encoding, _ = encoder(path)
    texts = ["one two\n\n\n three\nfour", "a \n \n\n\n  b", "\n", "last line\n", "no break", "x\n\n\n\ny"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in section_tokens(docs, path, rule=rule).collect():
        got.setdefault(r.doc_id, {})[r.section] = r.n_tokens
    for i, text in enumerate(texts):
        assert got[i] == plain(text, encoding, rule), text


def test_sections_add_up(documents, odd_docs, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    encoding, _ = encoder(path)
    for docs in (documents, odd_docs.dropDuplicates(["doc_id"])):
        found = {}
        for r in section_tokens(docs, path).collect():
            found.setdefault(r.doc_id, []).append(r)
        for r in docs.select("doc_id", "text").collect():
            own = sorted(found.pop(r.doc_id), key=lambda s: s.section)
            assert sum(s.n_tokens for s in own) == own[0].doc_tokens == len(encoding.encode_ordinary(r.text or ""))
            assert np.array_equal([s.start for s in own], np.cumsum([0] + [s.length for s in own[:-1]]))
            assert own[-1].start + own[-1].length == len(r.text or "")
    assert section_tokens(no_docs, path).collect() == []


def test_given_sections(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, "Title Body of text", [0, 6])], "doc_id long, text string, fields array<int>")
    rows = section_tokens(docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken", sections="fields").collect()
    assert [(r.start, r.length) for r in rows] == [(0, 6), (6, 12)]
    # the token " Body" starts with the title's last character but lies mostly in the body
    assert [r.n_tokens for r in rows] == [1, 3] and rows[0].n_crossing == 1
    with pytest.raises(ValueError):
        section_tokens(docs, "ranks", rule="last")


def test_long_runs_of_blanks(tokenizer_dir, monkeypatch):
    encoding, _ = encoder(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    texts = ["one" + " " * 60 + "two", "\n" * 50, "a" + "\t \n" * 30 + "　é", " " * 51 + "\nx  y" + " " * 70]
    whole = [encoding.encode_ordinary(t) for t in texts]
    monkeypatch.setattr(tokens, "LONG_BLANK", re.compile(tokens.LONG_BLANK.pattern.replace("50000", "50")))
    assert [encoding.encode_ordinary(t) for t in texts] == whole
    monkeypatch.undo()
    assert len(encoding.encode_ordinary("x" + " " * 2_000_000 + "y")) > 2
