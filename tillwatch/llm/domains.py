"""Estimate document domain probabilities with a naive Bayes classifier using only Spark SQL functions.

The classifier is multinomial over a document's distinct words. Words are hashed into a fixed number of
features, which bounds the model size so it can be broadcast. Uninformative features are pooled into one.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    pmod,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.documents import document_id, document_key, document_text
from tillwatch.llm.lots import sample_by_hash
from tillwatch.session import materialize

_NUM_FEATURES = 1 << 18

# Feature selection threshold: the minimum chi-squared statistic, per domain, for a word to be informative.
_MIN_SIGNIFICANCE_SCORE = 10.0

# Additive smoothing pseudocount for each word, split across domains in proportion to their sizes.
_SMOOTHING_PSEUDOCOUNT = 3.0


@dataclass(frozen=True)
class DomainModel:
    """Per-domain log priors and log-likelihoods of pooled words (``pooled``) and informative words (``evidence``)."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    pooled: tuple[float, ...]
    evidence: DataFrame

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Return ``n_rows``, ``n_tokens`` (word count) and a ``posteriors`` array per distinct ``document`` key.

        A null or blank text has no tokens, so its posteriors equal each domain's share of the training examples.
        A document's words are aggregated within one task, so only one row per document is shuffled.
        """
        domain_indices = range(len(self.domains))
        words = (
            documents.select(document_key(), _words().alias("words"))
            .select(
                "document.*",
                size("words").alias("n_tokens"),
                array_distinct("words").alias("words"),
            )
            .select(
                "doc_id",
                "text_hash",
                "n_tokens",
                posexplode_outer("words").alias("place", "word"),
            )
            .withColumn("feature", _feature_index(col("word")))
        )
        log_likelihoods = (
            F.sum(coalesce(col("evidence")[i], _zero_if_no_word(self.pooled[i])))
            for i in domain_indices
        )
        document_totals = (
            words.join(broadcast(self.evidence), "feature", "left")
            .groupBy("doc_id", "text_hash", "n_tokens")
            .agg(
                (count("*") - count_if(col("place") > 0)).alias("n_rows"),
                _double_array(log_likelihoods).alias("evidence"),
            )
        )
        logits = _double_array(
            self.priors[i] + col("evidence")[i] / col("n_rows") for i in domain_indices
        )
        odds = _double_array(
            exp(col("logits")[i] - array_max("logits")) for i in domain_indices
        )
        posteriors = _double_array(
            col("odds")[i] / sum(col("odds")[j] for j in domain_indices)
            for i in domain_indices
        )
        return (
            document_totals.withColumn("logits", logits)
            .withColumn("odds", odds)
            .select(
                struct("doc_id", "text_hash").alias("document"),
                "n_rows",
                col("n_tokens").cast("long"),
                posteriors.alias("posteriors"),
            )
        )


def train_domain_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DomainModel:
    """Train the classifier from ``labels``, which maps a subset of ``doc_id`` values to a ``domain``.

    At most ``max_examples`` distinct label rows are sampled by hash. Labels with a null or no matching document
    are ignored, duplicate texts count once, and a document with two domains is an example of both.
    """
    distinct_labels = (
        labels.select(document_id(), col("domain").cast("string")).dropna().distinct()
    )
    matched_labels = materialize(
        distinct_labels.join(
            documents.select(document_id()).distinct(), "doc_id", "left_semi"
        ),
        "labels",
    )
    sampled_labels = sample_by_hash(
        matched_labels, "doc_id", max_examples, matched_labels.count()
    )
    features = array_distinct(transform(_words(), _feature_index)).alias("features")
    labelled_texts = documents.select(document_id(), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled_texts.select("domain", features).distinct(), "examples"
    )
    domain_sizes = (
        examples.groupBy("domain")
        .agg(count("*"), F.sum(size("features")) + 1)
        .collect()
    )
    domains, n_examples, n_words = (
        zip(*sorted(domain_sizes), strict=True) if domain_sizes else ((), (), ())
    )
    domain_indices = range(len(domains))
    word_shares = [word_count / sum(n_words) for word_count in n_words]

    def compute_log_likelihoods(counts: list[Column]) -> Column:
        return _double_array(
            log((counts[i] + _SMOOTHING_PSEUDOCOUNT * word_shares[i]) / n_words[i])
            for i in domain_indices
        )

    feature_counts = (
        examples.select("domain", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            count("*").alias("all"),
            _double_array(count_if(col("domain") == name) for name in domains).alias(
                "seen"
            ),
        )
    )
    observed = [col("seen")[i] for i in domain_indices]
    expected = [col("all") * share for share in word_shares]
    chi_squared = sum(
        ((observed[i] - expected[i]) ** 2 / (expected[i] + 1) for i in domain_indices),
        lit(0.0),
    )
    selected_features = materialize(
        feature_counts.filter(chi_squared >= _MIN_SIGNIFICANCE_SCORE * len(domains)),
        "telling-words",
    )
    pooled = selected_features.agg(
        count("*"),
        compute_log_likelihoods(
            [n_words[i] - zeroifnull(F.sum(observed[i])) for i in domain_indices]
        ),
    )
    log_likelihoods = selected_features.select(
        "feature", compute_log_likelihoods(observed).alias("evidence")
    )
    return DomainModel(
        domains,
        tuple(map(math.log, n_examples)),
        tuple(pooled.first()[1]),
        log_likelihoods,
    )


def _words() -> Column:
    return array_remove(split(document_text(), r"\s"), "")


def _feature_index(word: Column) -> Column:
    return when(word.isNotNull(), pmod(xxhash64(word), lit(_NUM_FEATURES)))


def _zero_if_no_word(value: float) -> Column:
    """Return ``value``, or zero for the placeholder row of a document with no words."""
    return when(col("feature").isNotNull(), value).otherwise(0.0)


def _double_array(values: Iterable[Column]) -> Column:
    return array(*values).cast("array<double>")
