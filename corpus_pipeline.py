"""Prepares ``documents`` for training: keep readable languages, drop near-duplicates, mask personal data, mix, pack.

Each stage takes (spark, docs, data folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's docs.  All stages but the
last return the columns of ``documents``, and further ones if there are any.

Null and empty texts have no letters, so the first stage drops them; a null
source is a source of its own.  Repeated rows stay until the near-duplicates,
which keep one.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import jobs, langid, mixing, packing, pii, simhash
from playlog.session import WorkTables, limit_batches


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sets lang to the largest language of each document, however many it mixes; drops texts without any letters."""
    limit_batches(spark)
    found = langid.detect_languages(docs, langid.train_languages(docs))
    return found.where(F.col("lang_pred") != langid.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of near-duplicates, once if its row is repeated."""
    limit_batches(spark)
    groups = simhash.near_duplicates(docs)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").agg(F.count("*").alias("rows"))
    # only texts of repeated rows are compared by doc_id; without any, the second part reads nothing
    once = docs.join(kept.where("rows = 1"), "doc_id", "left_semi")
    again = docs.join(kept.where("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(again)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces every span of personal data by its kind."""
    found = pii.find_personal_data(docs, pii.fit_span_model(docs))
    text = pii.masked(F.col("text"), F.col("spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws every source to its target weight; a document can come twice, or cut if it outweighs the whole target."""
    limit_batches(spark)
    read = ["doc_id", "text", "source"]
    # inside a struct, other columns can have any name
    others = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in docs.columns if c not in read))
    mixed = mixing.mixed_rows(mixing.mix_sources(docs.select(*read, others.alias("others"))))
    columns = [F.col(c) if c in read else F.col("others")[c].alias(c) for c in docs.columns]
    return mixed.select(*columns).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the tokens into training sequences, one row for each piece of a document."""
    limit_batches(spark)
    return packing.pack_sequences(docs, jobs.tokenizer_file(jobs.PACKING_TOKENIZER))


STAGES = [
    ("language ID", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    work = WorkTables(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, data_dir))
    return docs
