import os

import pytest
from pyspark.sql import functions as F

# made-up rows: null, empty and blank texts, one very long text, repeated rows, null attributes
ODD = [
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, " \t\n ", None, None),
    (4, "one", "en", "b"),
    (5, "Two words", "fr", None),
    (6, "the cat sat on the mat. " * 4000, "en", "a"),
    (7, "same text here\nsame text here\n\n éàü ñ", "fr", "a"),
    (7, "same text here\nsame text here\n\n éàü ñ", "fr", "a"),
    (8, "same text here\nsame text here\n\n éàü ñ", "fr", "b"),
    (9, "1234 !!! 5678", None, "c"),
]
CLASHING = ["size", "words", "host", "line", "block", "rank", "begin", "key", "id", "value", "start", "component", "pack"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd rows and extra columns whose names the operators may use inside."""
    df = spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string")
    return df.select("*", *(F.lit("x").alias(c) for c in CLASHING))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
