"""Production settings shared by the queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from tillwatch.llm.domains import train_domain_model
from tillwatch.llm.mixing import Mixture, fit_mixture
from tillwatch.llm.secret_scan import SecretScanner
from tillwatch.llm.tokenizing import vocabulary_path
from tillwatch.sources.folder import table_path

# Vocabulary files in the tokenizer directory, and their end-of-document token ids.
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
EXPORT_VOCABULARY = "word_bpe_49k.json"
EXPORT_END_ID = 2
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"

# Target fraction of tokens per domain. Some low-quality and toxic text is kept so a model learns to recognize it.
DOMAIN_WEIGHTS = {"clean": 0.94, "low_quality": 0.04, "toxic": 0.02}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(table_path(data_dir, table))


def create_secret_scanner(tokenizer_dir: str | None = None) -> SecretScanner:
    """Create a secret scanner that uses the production vocabulary."""
    return SecretScanner(vocabulary_path(SECRET_VOCABULARY, tokenizer_dir))


def fit_quality_mixture(documents: DataFrame, labels: DataFrame) -> Mixture:
    """Fit the largest mixture that matches the target weights without upsampling.

    ``labels`` holds 0/1 ``quality`` and ``toxic`` flags for a subset of the documents. A label is ignored
    if a null flag leaves its domain undetermined.
    """
    non_toxic_domain = when(col("quality") == 1, "clean").when(
        col("quality") == 0, "low_quality"
    )
    domain = when(col("toxic") == 1, "toxic").when(col("toxic") == 0, non_toxic_domain)
    model = train_domain_model(
        documents, labels.select("doc_id", domain.alias("domain"))
    )
    return fit_mixture(documents, model, DOMAIN_WEIGHTS)


def with_checksum(df: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum column so readers can verify ``token_ids``."""
    return df.withColumn("ids_crc32", crc32("token_ids"))
