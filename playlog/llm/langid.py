"""Language identification by multilingual mixture inference.

A text is taken as words drawn from several languages.  A byte trigram model of
each language gives every word a likelihood, expectation-maximisation estimates
the proportions of the languages, and a penalised likelihood selects how many
languages the text really holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.text import CHUNK_BYTES, Texts, mix, text_chunks

#: Slots of the hashed trigram tables, for each language.
SLOTS = 1 << 17
UNKNOWN = "und"
_ROUNDS = 8
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


@dataclass
class LanguageModel:
    """Log-likelihood of the hashed byte trigrams, by slot and language."""

    languages: list[str]
    log_likelihood: np.ndarray


def _trigrams(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the byte trigrams of some words framed by spaces, and where each word's first one is."""
    size = ends - starts + 3
    at = np.concatenate([[0], np.cumsum(size)])
    framed = np.full(at[-1], 32, np.uint32)
    inside = np.arange((ends - starts).sum()) - np.repeat(np.cumsum(ends - starts) - (ends - starts), ends - starts)
    letters = texts.data[np.repeat(starts, ends - starts) + inside].astype(np.uint32)
    letters[(letters > 64) & (letters < 91)] += 32
    framed[np.repeat(at[:-1] + 2, ends - starts) + inside] = letters
    whole = np.ones(len(framed), bool)
    whole[at[1:] - 1] = whole[at[1:] - 2] = False
    whole = whole[:-2]
    slot = (mix((framed[:-2] << 16 | framed[1:-1] << 8 | framed[2:])[whole]) % np.uint64(SLOTS)).astype(np.int64)
    return slot, np.cumsum(np.concatenate([[0], size - 2]))[:-1]


def _parts(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Stretches (first, last, starts, ends) of the words with at most CHUNK_BYTES bytes; longer words come in pieces."""
    sizes = np.cumsum(ends - starts, dtype=np.int64)
    i = 0
    while i < len(starts):
        before = int(sizes[i - 1]) if i else 0
        j = int(np.searchsorted(sizes, before + CHUNK_BYTES, "right"))
        if j > i:
            yield i, j, starts[i:j], ends[i:j]
        else:
            j = i + 1
            for at in range(int(starts[i]), int(ends[i]), CHUNK_BYTES):
                yield i, j, np.array([at]), np.array([min(at + CHUNK_BYTES, int(ends[i]))])
        i = j


def _word_likelihoods(texts: Texts, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Likelihood of each word in every language, relative to the language it fits best."""
    logs = np.zeros((len(starts), table.shape[1]), np.float32)
    for first, last, begin, end in _parts(starts, ends):
        slot, at = _trigrams(texts, begin, end)
        logs[first:last] += np.add.reduceat(table[slot], at)
    # a word far from every language says little about which one it is
    return np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -30))


def train_languages(labelled: DataFrame, texts_per_language: int = 4000) -> LanguageModel:
    """Learns a model from the columns doc_id, text and lang.

    Rows without text or lang are left out.  About ``texts_per_language`` whole
    texts of each language are used, chosen by a hash of doc_id; that bound is
    all that limits the training data.  The driver holds one table of fixed
    size for each language.
    """
    rows = labelled.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).dropna()
    share = {r["lang"]: texts_per_language / r["count"] for r in rows.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    languages = sorted(share)
    rates = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, share[lang]))))
    place = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) / (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch, texts in text_chunks(batches):
            langs = np.array(batch.column("lang").to_pylist())
            for lang in set(langs.tolist()):
                own = np.repeat(langs == lang, texts.n_words)
                for _, _, starts, ends in _parts(texts.starts[own], texts.ends[own]):
                    slot, _ = _trigrams(texts, starts, ends)
                    counts[lang] = counts.get(lang, 0) + np.bincount(slot, minlength=SLOTS)
        for lang, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(found[at])], names=["lang", "slot", "n"]
            )

    counts = (
        rows.where(place < F.element_at(rates, F.col("lang")))
        .mapInArrow(count, "lang string, slot long, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = np.full((SLOTS, len(languages)), 0.1)
    table[counts["slot"], counts["lang"].map(languages.index)] += counts["n"]
    table /= table.sum(axis=0)
    return LanguageModel(languages, np.log(table).astype(np.float32))


def _infer(
    likelihood: np.ndarray, times: np.ndarray, doc: np.ndarray, n: int, first: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each document, and the log-likelihood they reach.

    Each distinct word of a document comes once, with the number of times it occurs.
    """
    filled = first[1:] > first[:-1]
    count = np.ones((n, 1))
    count[filled, 0] = np.add.reduceat(times, first[:-1][filled])
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(_ROUNDS):
        joint = likelihood * shares[doc]
        joint *= (times / joint.sum(axis=1))[:, None]
        shares = np.zeros_like(shares)
        shares[filled] = np.add.reduceat(joint, first[:-1][filled])
        shares /= count
    reached = np.zeros(n)
    reached[filled] = np.add.reduceat(times * np.log((likelihood * shares[doc]).sum(axis=1)), first[:-1][filled])
    return shares, reached


def detect_languages(docs: DataFrame, model: LanguageModel, penalty: float = 2.0) -> DataFrame:
    """Adds lang_pred, score and languages to every row of ``docs``, which needs a text.

    languages holds the selected languages with their share of the words,
    largest first; lang_pred is the first of them and score its share before
    the selection, from 0 to 1.  A language is added only while it raises the
    log-likelihood by more than ``penalty`` times the logarithm of the number
    of words.  Texts that are null or hold no letter, and all texts if the
    model knows no language, get ``und``, score 0 and no languages.  Columns of
    these names in ``docs`` are replaced, all others are kept.
    """
    added = ("lang_pred", "score", "languages")
    kept = docs.drop(*added)
    names, table = model.languages, model.log_likelihood

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            n = texts.n
            has_letter = texts.count(_LETTER) > 0
            column = batch.column("text")
            for i in np.flatnonzero(~has_letter):
                has_letter[i] = any(c.isalpha() for c in column[int(i)].as_py() or "")
            predicted, score, spoken = [UNKNOWN] * n, np.zeros(n), [[] for _ in range(n)]
            if names and has_letter.any():
                _, one, word = np.unique(texts.word_hashes(), return_index=True, return_inverse=True)
                in_doc = np.repeat(np.arange(n) * len(one), texts.n_words)
                in_doc += word
                pairs, times = np.unique(in_doc, return_counts=True)
                del word, in_doc
                doc, word = np.divmod(pairs, len(one))
                first = np.searchsorted(doc, np.arange(n + 1))
                likelihood = _word_likelihoods(texts, texts.starts[one], texts.ends[one], table)[word]
                everything = np.ones((n, len(names)), np.float32)
                shares, _ = _infer(likelihood, times, doc, n, first, everything)
                order = np.argsort(-shares, axis=1, kind="stable")
                best, chosen = np.full(n, -np.inf), np.zeros((n, len(names)))
                for k in range(1, len(names) + 1):
                    cost = penalty * k * np.log(np.maximum(texts.n_words, 2))
                    # no log-likelihood is above 0, so further languages cannot pay off once their cost is too high
                    if (-cost <= best).all():
                        break
                    allowed = np.zeros_like(everything)
                    np.put_along_axis(allowed, order[:, :k], 1, axis=1)
                    mixture, reached = _infer(likelihood, times, doc, n, first, allowed)
                    better = reached - cost > best
                    best[better], chosen[better] = (reached - cost)[better], mixture[better]
                top = chosen.argmax(axis=1)
                score = np.where(has_letter, np.clip(shares[np.arange(n), top], 0, 1), 0.0)
                for i in np.flatnonzero(has_letter):
                    predicted[i] = names[top[i]]
                    spoken[i] = [
                        {"lang": names[j], "share": float(chosen[i, j])} for j in np.argsort(-chosen[i], kind="stable") if chosen[i, j] > 0
                    ]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(predicted, pa.string()),
                    pa.array(score, pa.float64()),
                    pa.array(spoken, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
                ],
                names=[*batch.schema.names, *added],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(
        run, f"{schema}, lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    )
