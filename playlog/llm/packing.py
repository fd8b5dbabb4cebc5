"""Packing token sequences to a fixed length by first-fit decreasing.

Documents are tokenized, longer ones are cut at the sequence length, and the
pieces are packed in randomised groups that know nothing of each other.  Within
a group a tournament tree over the free room of the bins finds the first bin
that a piece fits in, in logarithmic time.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCUMENTS_PER_GROUP = 2048
#: Encoded parts of texts that a worker remembers at once, in about 80 MB.
CACHED_PARTS = 300_000
_ENCODERS: dict[str, "PartEncoder"] = {}
#: Parts of plain characters: composed, with one-to-one lower case, and no special token.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
_PROBE = ("It's", "we'LL", 'Élan,"\'s', "x2023-y!?", "(Größe)", "don't.", "#a$$1")


def _byte_letters() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PartEncoder(dict):
    """Token ids of texts under a tokenizer that drops white space.

    Such a tokenizer never looks across white space, so the ids of a text are
    those of its space-separated parts in order.  Parts repeat a lot, so this
    dictionary encodes each when it is first asked for.  Where the tokenizer
    lower-cases and splits words as ``_WORDS`` does, plain parts go straight to
    its merge model.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.direct = True
        self.direct = all(self[p] == self.whole(p) for p in _PROBE)
        self.clear()

    def whole(self, part: str) -> bytes:
        return np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        ids = self.get(word)
        if ids is None:
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = self[word] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])
        return ids

    def __missing__(self, part: str) -> bytes:
        plain = part.isprintable() if part.isascii() else _PLAIN.fullmatch(part)
        if not self.direct or not plain or "<|" in part:
            ids = self.whole(part)
        elif part.isalpha():
            ids = self._word(part.lower())
        else:
            ids = b"".join(map(self._word, _WORDS.findall(part.lower())))
        self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text."""
        # str.split() also splits at these four, which are no white space to the tokenizer
        odd = "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text
        parts = re.split(r"[^\S\x1c-\x1f]+", text) if odd else text.split()
        if len(self) > CACHED_PARTS:
            self.clear()
        return b"".join(map(self.__getitem__, parts))


def encoder(path: str) -> PartEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _ENCODERS:
        _ENCODERS[path] = PartEncoder(path)
    return _ENCODERS[path]


class TournamentTree:
    """Free room of bins in order; every inner node holds the most room below it."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Puts a piece into the first bin with room for it and returns that bin."""
        most, at = self.most, 1
        while at < self.leaves:
            at = 2 * at if most[2 * at] >= size else 2 * at + 1
        most[at] -= size
        chosen = at - self.leaves
        while at > 1:
            at >>= 1
            most[at] = max(most[2 * at], most[2 * at + 1])
        return chosen


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset in it of every piece; no piece is larger than ``room``."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree = TournamentTree(len(sizes), room)
    used = [0] * len(sizes)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = tree.take(size)
        bins[i], offsets[i] = at, used[at]
        used[at] += size
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, groups: int, seed: int) -> DataFrame:
    """Pieces of at most ``length`` ids of each document, with its random group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [words.encode(t or "") + end for t in part.column("text").to_pylist()]
                cuts = [(i, s) for i, x in enumerate(ids) for s in range(0, len(x), 4 * length)]
                row = pa.array([i for i, _ in cuts], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(row),
                        part.column("pack").take(row),
                        pa.array([s // 4 for _, s in cuts], pa.int64()),
                        pa.array([len(ids[i]) // 4 for i, _ in cuts], pa.int64()),
                        pa.array([ids[i][s : s + 4 * length] for i, s in cuts], pa.binary()),
                    ],
                    names=["doc_id", "pack", "start", "doc_tokens", "ids"],
                )

    pack = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups))
    return docs.select("doc_id", "text", pack.alias("pack")).mapInArrow(
        run, "doc_id long, pack long, start long, doc_tokens long, ids binary"
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    length: int = 4096,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
    seed: int = 7,
) -> DataFrame:
    """Packs the tokens of all documents into sequences of at most ``length`` ids.

    ``docs`` needs doc_id and text; ``tokenizer`` is the path, on every machine,
    of a tokenizer file whose tokenizer drops white space.  A document is its
    ids followed by ``end_id``.  One row comes back for each piece: doc_id,
    start (ids of the document before it), doc_tokens, ids (little-endian
    unsigned 32-bit), sequence_id, and offset in the sequence.

    Null and empty texts are the end id alone.  Rows are grouped by a hash of
    doc_id, so reruns agree; repeated rows are packed as often as they occur.
    A group holds ``documents_per_group`` documents on average.
    """
    groups = max(1, math.ceil(docs.count() / documents_per_group))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sizes = table["ids"].combine_chunks().cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]) // 4
        bins, offsets = first_fit_decreasing(sizes, length)
        sequence = table["pack"].to_numpy() << 32 | bins
        return table.drop_columns("pack").append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offsets)
        )

    pieces = token_pieces(docs, tokenizer, end_id, length, groups, seed)
    return pieces.groupBy("pack").applyInArrow(
        pack, "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long"
    )
