"""Column helpers for the document schema that operators expect: an integer ``doc_id`` and a ``text``.

Both columns are nullable and IDs need not be unique. Other columns are ignored, regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

# Type of the document key once materialized. Joining on a stricter type would add a cast and another shuffle.
KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return ``text``, or an empty string if null. Invalid UTF-8 bytes become replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, or empty bytes if null."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def document_key() -> Column:
    """Return a non-null composite key shared only by rows with the same ID and text."""
    return (
        struct(document_id(), xxhash64("text").alias("text_hash"))
        .cast(KEY_TYPE)
        .alias("document")
    )


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each row's ``document`` key, with all columns nested in a ``row`` struct to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))
