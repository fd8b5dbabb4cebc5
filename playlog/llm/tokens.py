"""Token counts of document sections by offset-mapped attribution.

A document is encoded once, as a whole: encoding its sections one by one would
give other tokens at their edges.  The tokens' character spans are joined with
the sections' spans, and a token that crosses a boundary goes to one section by
an explicit rule.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: How a byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space too long for the look-ahead of SPLIT, which fails at about a million characters.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
RULES = ("first", "most")


class Encoder(tiktoken.Encoding):
    """The encoding of a rank file, for texts with any run of white space."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode_ordinary(self, text: str) -> list[int]:
        """Token ids of a text; a long run of white space is encoded apart, which gives the same ids."""
        ids: list[int] = []
        at = 0
        for run in LONG_BLANK.finditer(text):
            # the last blank before a word is split off the run, and may belong to the word
            end = run.end() - (run.end() < len(text))
            ids += super().encode_ordinary(text[at : run.start()])
            ids += self.blanks.encode_ordinary(text[run.start() : end])
            at = end
        return ids + super().encode_ordinary(text[at:])


_ENCODERS: dict[str, tuple[Encoder, np.ndarray]] = {}


def encoder(ranks_file: str) -> tuple[Encoder, np.ndarray]:
    """The encoder of a rank file, and the number of bytes of each token."""
    if ranks_file not in _ENCODERS:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        size = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            size[rank] = len(token)
        _ENCODERS[ranks_file] = Encoder(ranks), size
    return _ENCODERS[ranks_file]


def attribute(ends: np.ndarray, bounds: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and tokens that cross out of each section.

    ``ends`` are the ends of the tokens, which cover the text without gaps;
    ``bounds`` the sections' starts and the end of the last.  By the rule
    ``first`` a token belongs to the section of its first character, by
    ``most`` to the one that holds most of it, the earlier if they tie.  A
    token that ends inside a character has the characters that begin in it.
    """
    starts = np.concatenate([[0], ends[:-1]])
    n = len(bounds) - 1
    first = np.clip(np.searchsorted(bounds, starts, "right") - 1, 0, n - 1)
    last = np.clip(np.searchsorted(bounds, np.maximum(ends - 1, starts), "right") - 1, 0, n - 1)
    crossing = np.flatnonzero(first != last)
    owner = first.copy()
    if rule == "most":
        for i in crossing.tolist():
            inner = np.clip(bounds[first[i] : last[i] + 2], starts[i], ends[i])
            owner[i] = first[i] + int(np.argmax(np.diff(inner)))
    return np.bincount(owner, minlength=n), np.bincount(first[crossing], minlength=n)


def section_tokens(docs: DataFrame, ranks_file: str, sections: str | None = None, rule: str = "most") -> DataFrame:
    """Token counts of the sections of every document.

    ``docs`` needs doc_id and text.  ``sections`` names a column with the
    ascending start positions (in code points) of a text's sections; without
    it, every line with its line break is a section.  What lies before the
    first start belongs to the first section.  ``ranks_file`` is the path, on
    every machine, of a byte-level BPE rank file.

    One row comes back for each section: doc_id, section (from 0), start and
    length in code points, n_tokens, n_crossing (tokens that begin here and end
    in a later section) and doc_tokens.  The sections' n_tokens add up to
    doc_tokens.  Null and empty texts are one empty section; repeated rows are
    counted each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = encoder(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                starts_given = part.column("sections").to_pylist() if sections else [None] * part.num_rows
                columns: list[list[np.ndarray]] = [[] for _ in range(6)]
                counts = []
                for text, starts in zip(part.column("text").to_pylist(), starts_given):
                    text = text or ""
                    data = np.frombuffer(text.encode(), np.uint8)
                    ids = np.array(encoding.encode_ordinary(text), np.int64)
                    # characters that begin before each byte
                    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    ends = before[np.cumsum(sizes[ids])]
                    if starts is None:
                        starts = before[np.flatnonzero(data == 10) + 1]
                    starts = np.unique(np.asarray(starts, np.int64))
                    starts = np.concatenate([[0], starts[(starts > 0) & (starts < len(text))]]).astype(np.int64)
                    bounds = np.append(starts, len(text))
                    tokens, crossing = attribute(ends, bounds, rule) if len(ids) else (np.zeros(1, int), np.zeros(1, int))
                    counts.append(len(starts))
                    values = np.arange(len(starts)), starts, np.diff(bounds), tokens, crossing, np.full(len(starts), len(ids))
                    for held, v in zip(columns, values):
                        held.append(v)
                ids_out = part.column("doc_id").take(pa.array(np.repeat(np.arange(part.num_rows), counts)))
                yield pa.RecordBatch.from_arrays(
                    [ids_out, *(pa.array(np.concatenate(c).astype(np.int64)) for c in columns)],
                    names=["doc_id", "section", "start", "length", "n_tokens", "n_crossing", "doc_tokens"],
                )

    columns = ["doc_id", "text"] + ([docs[sections].cast("array<long>").alias("sections")] if sections else [])
    return docs.select(*columns).mapInArrow(
        run,
        "doc_id long, section long, start long, length long, n_tokens long, n_crossing long, doc_tokens long",
    )
