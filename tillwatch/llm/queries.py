"""Queries that run each operator with its production settings on a full table from a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    sha2,
    size,
    transform,
)

from tillwatch.llm import recipe
from tillwatch.llm.embedding_dedup import group_similar_embeddings
from tillwatch.llm.language_id import train_language_model
from tillwatch.llm.packing import chunk_documents, assign_chunks_to_sequences
from tillwatch.llm.recipe import read_corpus_table
from tillwatch.llm.secret_scan import PATTERN_KINDS
from tillwatch.llm.simhash import group_by_simhash
from tillwatch.llm.substring_dedup import remove_repeated_substrings
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.tokenizing import vocabulary_path
from tillwatch.llm.top_k import quantize, top_inner_products
from tillwatch.session import resolve_output_dir


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_language_model(documents.filter(~held_out))
    return model.identify(documents).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every document chunk to a training sequence and include a checksum of its token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        documents,
        vocabulary_path(recipe.PACKING_VOCABULARY, tokenizer_dir),
        recipe.PACKING_END_ID,
    )
    return assign_chunks_to_sequences(recipe.with_checksum(chunks).drop("token_ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9, and flag one per group to keep."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to match the target domain weights."""
    documents, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    mixture = recipe.fit_quality_mixture(documents, labels)
    domains = lit(list(mixture.target_tokens)).cast("array<string>")
    posteriors = map_from_arrays(domains, "posteriors").alias("posteriors")
    return mixture.rates.select(
        "document.doc_id", "n_rows", "n_tokens", posteriors, "rate", "copies"
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token shards, then read them back and list their documents."""
    export_dir = resolve_output_dir(spark, output_dir, "tokens")
    tokenizer_file = vocabulary_path(recipe.EXPORT_VOCABULARY, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        export_dir,
        tokenizer_file,
        recipe.EXPORT_END_ID,
    )
    return recipe.with_checksum(read_token_files(spark, export_dir)).drop("token_ids")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values."""
    scan_results = recipe.create_secret_scanner(tokenizer_dir).scan(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scan_results.select(
        "doc_id",
        *(
            size(_filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(_format_findings(_filter_findings(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_findings(col("findings")).alias("spans"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 3."""
    groups = group_by_simhash(read_corpus_table(spark, data_dir, "documents"))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 200-byte substring, and summarize the removed and retained text per document."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _filter_findings(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))


def _format_findings(findings: Column) -> Column:
    spans = transform(
        findings,
        lambda finding: concat_ws(
            ":", finding["kind"], finding["start"], finding["end"]
        ),
    )
    return array_join(spans, ",")
