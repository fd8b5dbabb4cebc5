"""Saved "recently played" responses, as typed page rows.

Two collectors save the same listening history: one stores decoded pages
(nested Parquet), the other the raw response text.  Both become rows with
``batch_id``, ``fetched_at``, ``saved_at`` and an ``items`` array of the
fixed item schema, so every later step is shared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.schemas import ITEM, PAGE, RESPONSE


def read_recent_pages(spark: SparkSession, path: str, item: T.StructType = ITEM) -> DataFrame:
    """Decoded pages; only the item fields named are read from the files, by default those the load uses."""
    fields = [T.StructField("items", T.ArrayType(item)) if f.name == "items" else f for f in PAGE.fields]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def read_response_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESPONSE).parquet(path)


def read_json_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages saved as JSON lines, one document per line with a ``batch_id``.

    Malformed lines stay visible in ``_corrupt_record`` instead of failing the scan.
    """
    schema = T.StructType(PAGE.fields + [T.StructField("_corrupt_record", T.StringType())])
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )


def _with_variants(kind: T.DataType) -> T.DataType:
    """The type with variants in place of texts: a text field would take any JSON value, a variant keeps its type."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_variants(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_variants(f.dataType)) for f in kind.fields])
    return kind


def _only_texts(value: Column, kind: T.DataType) -> Column:
    """A value of ``_with_variants(kind)`` as ``kind``; what is not a text where one belongs is null."""
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda v: _only_texts(v, kind.elementType))
    if isinstance(kind, T.StructType):
        fields = (_only_texts(value[f.name], f.dataType).alias(f.name) for f in kind.fields)
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def parse_responses(responses: DataFrame, item: T.StructType = ITEM) -> DataFrame:
    """Parse raw bodies with the fixed page schema.

    Adds ``corrupt`` (body is null, or not a JSON object: HTML, truncated or
    empty text), ``reason`` (``null_body`` / ``malformed``) and ``items``.
    A parsed document without an items array, such as an error reply, has
    no items and is not corrupt; an item that is no object, or a field of
    another type than the schema's, is null.  The HTTP status is not consulted.
    """
    body = F.col("body")
    # inside an array and an object the body must be exactly one value, so text after it shows
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_bad"}
    wrapped = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "_bad string", strict)
    alone = (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1) & wrapped["_bad"].isNull()
    is_object = F.coalesce(F.json_object_keys(body).isNotNull() & alone, F.lit(False))
    corrupt = body.isNull() | ~is_object
    # items are read one by one, so that one of another type costs only itself
    raw = F.from_json(body, "items array<string>")["items"]
    parsed = F.transform(raw, lambda text: F.from_json(text, _with_variants(item)))
    items = F.transform(parsed, lambda value: _only_texts(value, item))
    return responses.select(
        "batch_id",
        "fetched_at",
        "saved_at",
        "status",
        corrupt.alias("corrupt"),
        F.when(body.isNull(), F.lit("null_body")).when(~is_object, F.lit("malformed")).alias("reason"),
        F.when(is_object, items).alias("items"),
    )


def response_pages(responses: DataFrame, item: T.StructType = ITEM) -> DataFrame:
    """Raw responses as page rows (corrupt bodies give pages without items)."""
    return parse_responses(responses, item).select("batch_id", "fetched_at", "saved_at", "items")
