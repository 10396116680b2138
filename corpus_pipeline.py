"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of corpus tables.
All stages except the last preserve the input columns, regardless of their names. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm import recipe
from tillwatch.llm.language_id import train_language_model
from tillwatch.llm.packing import chunk_documents, assign_chunks_to_sequences
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.llm.tokenizing import vocabulary_path
from tillwatch.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the ``lang`` column and drop documents that match no known language.

    Null texts and texts without letters are always dropped. If ``lang`` is entirely null, nothing else is dropped.
    """
    return train_language_model(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster, also removing exact duplicate rows."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and documents without credentials are unchanged."""
    return recipe.create_secret_scanner().redact(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weights. If no documents are labelled, all are kept."""
    return recipe.fit_quality_mixture(
        docs, recipe.read_corpus_table(spark, sf_dir, "labels")
    ).resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    chunks = chunk_documents(
        docs, vocabulary_path(recipe.PACKING_VOCABULARY), recipe.PACKING_END_ID
    )
    return assign_chunks_to_sequences(recipe.with_checksum(chunks))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("domain_mixing", mix_domains),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to the shared directory for the next stage."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
