"""The corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import langid, lines, mixing, neighbours, packing, passages, pii, quality, simhash, tokens, warc
from playlog.session import work_path

#: Tokenizers of the packed sequences and of the token counts, files in the folder that TOKENIZER_DIR names.
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of each document, whether it survives the removal of its host's boilerplate lines,
    and a digest of what remains."""
    cleaned = quality.line_frequency_rules(_documents(spark, data_dir))
    return cleaned.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_documents(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    packed = packing.pack_sequences(_documents(spark, data_dir), tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, against the target of its source."""
    mix = mixing.mix_sources(_documents(spark, data_dir).select("doc_id", "text", "source"))
    shards = F.transform("draws", lambda d: d["shard"]).alias("shards")
    return mix.select("doc_id", "source", "size", "source_size", "target", "taken", shards)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document by a model that never saw the held-out quarter."""
    docs = _documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = langid.train_languages(docs.where(~F.col("held_out")))
    return langid.detect_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the fixed kinds, a digest of their spans, and all spans."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit_span_model(docs))
    counts = (
        F.size(F.filter("base_spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kind}")
        for k, kind in enumerate(pii.KINDS[:4])
    )
    base = F.sha2(pii.listed(F.col("base_spans")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, pii.listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, "vec_id % 50 = 0")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and reports what their records say when read back."""
    path = work_path(spark, "archives")
    warc.write_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = warc.read_archives(spark, path, payloads=False)
    page = lambda urn: F.substring_index(urn, ":", -1).cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "target_uri",
    )


def section_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each line of each document costs when the document is encoded as a whole."""
    return tokens.section_tokens(_documents(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares, changed words allowed, with another document."""
    return passages.repeated_passages(_documents(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses as repeated, and a digest of what stays."""
    cut = lines.drop_repeated_lines(_documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
