"""SimHash near-duplicates found through a Golay code.

Fingerprints that differ in few bits are joined without comparing all pairs.
The perfect binary Golay code (23 bits, 12 of them free) puts every 23-bit word
within three bits of exactly one codeword.  If two words differ in at most one
bit, the codeword nearest to the one lies within four bits of the other, and
there are at most six such codewords.  A 64-bit fingerprint is cut into three
segments; three differing bits leave at least two segments with at most one
error each, so keys that pair the codeword numbers of two segments bring every
close pair together.  The pairs are then verified by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.text import mix
from playlog.operators.graph import connected_components
from playlog.session import WorkTables

MAX_DISTANCE = 3
#: Larger groups of equal keys report a spanning tree of their links instead of every link.
SMALL_GROUP = 8
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_SEGMENTS = ((0, 21), (21, 21), (42, 22))


def _syndrome(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def _near_errors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the up to six error patterns of at most four bits, the lightest first; and their number."""
    units = [_syndrome(1 << b) for b in range(23)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            s = e = 0
            for b in bits:
                s ^= units[b]
                e |= 1 << b
            found[s].append(e)
    errors = np.array([x + [x[0]] * (6 - len(x)) for x in found], np.uint32)
    return errors, np.array([len(x) for x in found])


class GolayKeys:
    """Codeword numbers near the segments of fingerprints."""

    def __init__(self) -> None:
        self.errors, self.counts = _near_errors()
        low = np.array([_syndrome(x) for x in range(4096)], np.uint32)
        high = np.array([_syndrome(x << 12) for x in range(2048)], np.uint32)
        self.tables = low, high

    def near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Six codeword numbers for each word, the nearest first; how many of them differ."""
        s = self.tables[0][words & 4095] ^ self.tables[1][words >> 12]
        return ((words[:, None] ^ self.errors[s]) >> 11).astype(np.int64), self.counts[s]

    def keys(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the fingerprint, key): close fingerprints share a key."""
        (a, na), (b, nb), (c, nc) = (
            self.near((prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.uint32)) for at, n in _SEGMENTS
        )
        rows, keys = [], []

        def put(kind: int, x: np.ndarray, y: np.ndarray, there: np.ndarray) -> None:
            at = np.flatnonzero(there)
            rows.append(at)
            keys.append(kind << 24 | x[at] << 12 | y[at])

        everywhere = np.ones(len(prints), bool)
        # one error at most in both of the first two segments
        for i in range(6):
            for j in range(6):
                put(0, a[:, i], b[:, j], (i < na) & (j < nb))
        # else the last segment and one other have one error between them, so one of them is equal
        for kind, (x, nx) in ((1, (a, na)), (2, (b, nb))):
            put(kind, x[:, 0], c[:, 0], everywhere)
            for i in range(1, 6):
                put(kind, x[:, i], c[:, 0], i < nx)
                put(kind, x[:, 0], c[:, i], i < nc)
        return np.concatenate(rows), np.concatenate(keys)


_GOLAY: list[GolayKeys] = []


def golay() -> GolayKeys:
    if not _GOLAY:
        _GOLAY.append(GolayKeys())
    return _GOLAY[0]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: bit i is set if over half of the shingles' hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    hashed = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return hashed(b" ".join(words), 42)
    grams = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.fromiter((hashed(b" ".join(g), 42) for g in grams), np.uint64, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a long) of every row; ``docs`` needs doc_id and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            prints = np.fromiter(
                (fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1 << 14):
            part = batch.slice(at, 1 << 14)
            prints = part.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            rows, keys = golay().keys(prints)
            ids = part.column("id").to_numpy(zero_copy_only=False)
            # keys are spread evenly over the long range, so that they sort and hash well
            keys = mix(keys.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(prints[rows].view(np.int64)), pa.array(ids[rows])],
                names=["key", "fingerprint", "id"],
            )


def _spanning_links(prints: np.ndarray, ids: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever the close pairs of one group connect."""
    found = []
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_distance
            hit = left[near]
            if len(hit):
                found.append((np.full(len(hit), ids[at]), ids[hit]))
                reached.extend(hit)
                left = left[~near]
    return found


def _link(max_distance: int):
    def links(key: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.concatenate([starts, [len(key)]]))
        found = []
        small = np.repeat(sizes, sizes) <= SMALL_GROUP
        for lag in range(1, SMALL_GROUP):
            near = (key[lag:] == key[:-lag]) & small[lag:]
            at = np.flatnonzero(near)
            at = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= max_distance]
            found.append((ids[at], ids[at + lag]))
        for at, n in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
            found += _spanning_links(prints[at : at + n], ids[at : at + n], max_distance)
        src, dst = (np.concatenate(x) for x in zip(*found))
        if len(src):
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "fingerprint", "id")]
            if not len(new[0]):
                continue
            if held and new[0][0] == new[0][-1] == held[-1][0][-1]:
                held.append(new)  # one group goes on through the whole batch
                continue
            key, prints, ids = (np.concatenate(x) for x in zip(*held, new)) if held else new
            last = int(np.searchsorted(key, key[-1]))
            if last:
                yield from links(key[:last], prints[:last].view(np.uint64), ids[:last])
            held = [[key[last:], prints[last:], ids[last:]]]
        if held:
            key, prints, ids = (np.concatenate(x) for x in zip(*held))
            yield from links(key, prints.view(np.uint64), ids)

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` (up to 3) bits; component_id is the smallest doc_id
    reachable over links.  Equal fingerprints are first reduced to their
    smallest doc_id, so copies cost one row however many there are, and a group
    of close fingerprints yields a spanning tree rather than all its pairs.

    Null, empty and white-space-only texts have the fingerprint zero and are
    linked like any other.  Other columns of ``docs`` are ignored.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    work = WorkTables(docs.sparkSession, "simhash")
    prints = work.save(fingerprints(docs, shingle_words))
    distinct = work.save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    keyed = distinct.mapInArrow(_emit_keys, "key long, fingerprint long, id long")
    links = work.save(
        keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_link(max_distance), "src long, dst long").distinct()
    )
    linked = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    groups = distinct.join(connected_components(linked, links), "id", "left")
    return prints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
