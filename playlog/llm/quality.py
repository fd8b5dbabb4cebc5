"""Quality rules: word statistics and cross-document line frequency.

Boilerplate shows as lines that many different documents of one host share.
Lines are normalised (case and spacing), hashed, and counted by the distinct
texts of a host that hold them; lines above the limit are removed, and a
document left with too few of its words is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.text import WORD_CHARACTERS, Texts, mix, repeated, span_hashes, sums_between, text_chunks
from playlog.session import WorkTables

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
WINDOW = 8
#: Most words of a line that many texts may hold by chance.
SHORT_LINE = 3
_STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, boilerplate_words long"


def _filled_lines(texts: Texts) -> tuple[np.ndarray, ...]:
    """Start, end, document, first word and word after the last of every line that has words."""
    starts, ends, doc = texts.lines()
    first, last = np.searchsorted(texts.starts, starts), np.searchsorted(texts.starts, ends)
    filled = last > first
    return tuple(x[filled] for x in (starts, ends, doc, first, last))


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct normalised lines of every document."""
    for batch, texts in text_chunks(batches):
        _, _, doc, first, last = _filled_lines(texts)
        line = span_hashes(texts.word_hashes(fold_case=True), first, last)
        order = np.lexsort((line, doc))
        doc, line, size = doc[order], line[order], (last - first)[order]
        fresh = np.ones(len(line), bool)
        fresh[1:] = (doc[1:] != doc[:-1]) | (line[1:] != line[:-1])
        at = np.flatnonzero(fresh)
        counts = np.bincount(doc[at], minlength=texts.n)
        lines = pa.StructArray.from_arrays(
            [pa.array(line[at].view(np.int64)), pa.array(size[at] <= SHORT_LINE)], names=["hash", "short"]
        )
        lines = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), lines)
        columns = [batch.column(c) for c in ("doc_id", "host", "text_hash")]
        yield pa.RecordBatch.from_arrays([*columns, lines], names=["doc_id", "host", "text_hash", "lines"])


def _without(texts: Texts, starts: np.ndarray, ends: np.ndarray, doc: np.ndarray) -> pa.Array:
    """The texts without the given lines, which come in order; the other lines stay joined by \\n."""
    stays = np.ones(len(texts.data), bool)
    run = after = -1
    for start, end, text_start, text_end in zip(*(x.tolist() for x in (starts, ends, texts.bounds[doc], texts.bounds[doc + 1]))):
        # lines that follow each other go as one run, each with the \n behind it
        run = start if start != after or start == text_start else run
        after = min(end + 1, text_end)
        stays[start:after] = False
        if end == text_end and run > text_start:
            stays[run - 1] = False
    bounds = np.concatenate([[0], np.cumsum(sums_between(stays, texts.bounds))])
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(texts.data[stays])]
    return pa.Array.from_buffers(pa.large_string(), texts.n, buffers).cast(pa.string())


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word statistics of every text, and the text without its boilerplate lines."""
    for batch, texts in text_chunks(batches):
        n_words = texts.n_words
        salt = mix(np.arange(1, texts.n + 1, dtype=np.uint64))

        # windows begin at all but the last words of each document
        begins = np.maximum(n_words - WINDOW + 1, 0)
        doc_of_window = np.repeat(np.arange(texts.n, dtype=np.int32), begins)
        begin = np.arange(begins.sum(), dtype=np.int32)
        begin += (texts.first[:-1] - np.cumsum(begins) + begins).astype(np.int32)[doc_of_window]
        windows = span_hashes(texts.word_hashes(), begin, begin + WINDOW)
        windows ^= salt[doc_of_window]
        begin = begin[repeated(windows)]
        del windows, doc_of_window
        edges = np.zeros(len(texts.starts) + 1, np.int32)
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + WINDOW, -1)
        covered = np.cumsum(edges[:-1], dtype=np.int32) > 0
        del begin, edges

        starts, ends, doc, first, last = _filled_lines(texts)
        raw = texts.byte_hashes(starts, ends) ^ salt[doc]
        unlike = np.unique(raw, return_index=True)[1]
        n_dup_lines = np.bincount(doc, minlength=texts.n) - np.bincount(doc[unlike], minlength=texts.n)

        text, n_boilerplate = batch.column("text"), np.zeros(texts.n, np.int64)
        shared = batch.column("boilerplate")
        if len(shared.flatten()):
            holder = np.repeat(np.arange(texts.n), shared.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            known = shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ salt[holder]
            gone = np.isin(span_hashes(texts.word_hashes(fold_case=True), first, last) ^ salt[doc], known)
            np.add.at(n_boilerplate, doc[gone], (last - first)[gone])
            text = _without(texts, starts[gone], ends[gone], doc[gone])
            text = pc.if_else(batch.column("text").is_valid(), text, pa.scalar(None, pa.string()))
        per_doc = {
            "n_words": n_words,
            "word_chars": texts.count(WORD_CHARACTERS),
            "n_symbols": texts.count(_SYMBOL),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": sums_between(covered, texts.first),
            "boilerplate_words": n_boilerplate,
        }
        columns = [batch.column("doc_id"), *(pa.array(np.asarray(v, np.int64)) for v in per_doc.values()), text]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *per_doc, "text"])


def line_frequency_rules(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_texts: int = 20,
    max_text_share: float = 0.02,
    min_left: float = 0.3,
) -> DataFrame:
    """Every document without its boilerplate lines, its word statistics and whether the rules keep it.

    ``docs`` needs doc_id, text and the host column; other columns are ignored.
    A line is boilerplate when more than ``max_texts`` distinct texts of its
    host hold it; a line of up to SHORT_LINE words, which can recur by chance,
    must also be in more than ``max_text_share`` of the host's distinct texts.
    Exact copies count once: they are for deduplication to handle.  A
    document fails the base rules below ``min_words`` words or with more than
    ``max_repeat_percent`` of its words in repeated 8-word windows; otherwise
    it is kept if more than ``min_left`` of its words remain without boilerplate.
    The statistics describe the whole text; the column text holds what remains.

    Null texts count as empty, so they fail, and stay null; null hosts form one host; every input
    row gives one row, repeated rows included.
    """
    work = WorkTables(docs.sparkSession, "line-frequency")
    text_hash = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    rows = docs.select("doc_id", "text", F.xxhash64(host).alias("host"), text_hash)
    scanned = work.save(
        rows.mapInArrow(
            _line_hashes, "doc_id long, host long, text_hash long, lines array<struct<hash: long, short: boolean>>"
        )
    )
    lines = scanned.select("doc_id", "host", "text_hash", F.explode("lines").alias("line")).select(
        "doc_id", "host", "text_hash", "line.*"
    )
    texts = scanned.groupBy("host").agg(F.countDistinct("text_hash").alias("host_texts"))
    shared = lines.groupBy("host", "hash", "short").agg(F.countDistinct("text_hash").alias("texts")).where(F.col("texts") > max_texts)
    boilerplate = work.save(
        shared.join(texts, "host")
        .where(~F.col("short") | (F.col("texts") > F.col("host_texts") * max_text_share))
        .select("host", "hash", "texts")
    )
    removed = (
        lines.join(boilerplate, ["host", "hash"])
        .groupBy("doc_id", "host", "text_hash")
        .agg(F.collect_set("hash").alias("boilerplate"))
    )
    same = rows["doc_id"].eqNullSafe(removed["doc_id"])
    for key in ("host", "text_hash"):
        same &= rows[key] == removed[key]
    judged = rows.join(removed, same, "left").select(rows["doc_id"], "text", "boilerplate")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("boilerplate_words")
    return (
        judged.mapInArrow(_clean, f"doc_id long, {_STATS}, text string")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left > min_left * F.col("n_words")))
        .select("doc_id", *(c.split()[0] for c in _STATS.split(", ")), "base_failed", "kept", "text")
    )
