"""Language identification by logistic regression on TF-IDF character n-grams.

N-grams are hashed into a fixed number of features, so a model's size does not depend on the corpus and
it can be sent to every task. Inference requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from tillwatch.llm.documents import document_id, document_text
from tillwatch.llm.ftrl import Ftrl, fit_temperature, softmax
from tillwatch.llm.lots import lot
from tillwatch.llm.tasks import Batches, Columns, map_batches, map_column
from tillwatch.session import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_LONGEST_NGRAM = 3
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 1 << 20
_EXAMPLES_PER_SHARD = 1000
_CALIBRATION_ONE_IN = 6

# Map ASCII non-letters (digits, punctuation, whitespace) to a space and leave other UTF-8 bytes unchanged.
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language classifier with its labels, per-feature IDF and weights, and calibration temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, the most likely language of its full text (``lang_pred``) and a ``score``.

        The score is a probability. Text that is null or has no letters gets ``und`` with score 0, as does all
        text if the model has no languages. Ties go to the language that sorts first. Every row is returned, even
        with a null or duplicate ID. Other columns are ignored, and empty input produces empty output.
        """
        return documents.select(document_id(), self.prediction().alias("guess")).select(
            "doc_id", "guess.*"
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Filter to rows whose language is identified with a score of at least ``min_score``.

        A model with no languages cannot score text, so it keeps every row whose text contains a letter.
        """
        if not self.languages:
            return documents.filter(document_text().rlike(_LETTER))

        def is_identified(texts: pa.Array) -> list[bool]:
            return [
                language != UNDETERMINED and score >= min_score
                for language, score in self._predict(texts)
            ]

        return documents.filter(map_column(document_text(), is_identified, "boolean"))

    def prediction(self) -> Column:
        """Return a struct column with the ``lang_pred`` and ``score`` for ``text``."""
        return map_column(
            document_text(), self._predict, "struct<lang_pred: string, score: double>"
        )

    def _predict(self, texts: pa.Array) -> list[tuple[str, float]]:
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        for row in (
            np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
            if self.languages
            else ()
        ):
            probabilities = softmax(
                self._logits(*_tf_idf(texts[row].as_py(), self.idf)) / self.temperature
            )
            predictions[row] = self.languages[probabilities.argmax()], float(
                probabilities.max()
            )
        return predictions

    def _logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return (values @ self.weights.take(features, axis=0)).astype(np.float64)

    def _calibrated(self, held_out: DataFrame) -> "LanguageModel":
        def score_batches(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                vectors = zip(batch["features"], batch["values"], strict=True)
                yield batch["label"], [
                    self._logits(*(part.values.to_numpy() for part in vector))
                    for vector in vectors
                ]

        scored = map_batches(
            held_out, score_batches, "label int, logits array<double>"
        ).toArrow()
        logits = (
            pc.list_flatten(scored["logits"])
            .to_numpy()
            .reshape(-1, len(self.languages))
        )
        return replace(
            self, temperature=fit_temperature(logits, scored["label"].to_numpy())
        )


def train_language_model(
    documents: DataFrame, examples_per_language: int = 3000, learner: Ftrl | None = None
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` of rows with a non-null ``lang``.

    Document frequencies are computed over all labelled rows. The weights are fitted on about
    ``examples_per_language`` rows per language (or all, if there are fewer), sampled by text hash and
    deduplicated. One sixth of the sample is held out to fit the temperature.
    """
    labelled = documents.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), document_text()
    )
    language_counts = dict(labelled.groupBy("lang").count().collect())
    languages = tuple(sorted(language_counts))
    if not languages:
        return LanguageModel(
            (), np.ones(_FEATURES, np.float32), np.zeros((_FEATURES, 0), np.float32)
        )

    idf = _compute_idf(labelled, sum(language_counts.values()))
    n_examples = sum(
        min(count, examples_per_language) for count in language_counts.values()
    )
    n_shards = math.ceil(n_examples / _EXAMPLES_PER_SHARD)
    label = array_position(lit(list(languages)), col("lang")).cast("int") - 1
    sample_fraction = get(
        lit(
            [
                examples_per_language / language_counts[language]
                for language in languages
            ]
        ),
        label,
    )
    sample = labelled.filter(lot("text") < sample_fraction).distinct()
    examples = map_batches(
        sample.select(
            label.alias("label"), xxhash64("text", lit("order")).alias("lot"), "text"
        ),
        partial(_vectorize_examples, idf=idf),
        "label int, lot long, features array<int>, values array<float>",
    )
    examples = materialize(
        examples.withColumn("shard", pmod(xxhash64("lot"), lit(n_shards))), "examples"
    )

    # Skip the holdout for languages with very few texts, which need all of them for training.
    can_hold_out = get(
        lit(
            [language_counts[language] > _CALIBRATION_ONE_IN for language in languages]
        ),
        col("label"),
    )
    is_held_out = can_hold_out & (pmod("lot", lit(_CALIBRATION_ONE_IN)) == 0)
    weights = (learner or Ftrl()).fit(
        examples.filter(~is_held_out), n_shards, _FEATURES, len(languages)
    )
    return LanguageModel(languages, idf, weights)._calibrated(
        examples.filter(is_held_out)
    )


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and counts of the text's lowercased character n-grams of length one to three."""
    normalized = f" {text.lower().encode().translate(_LETTERS_ONLY).decode()} "
    if len(normalized) <= _CHARACTERS_AT_ONCE:
        return np.unique(_ngram_features(normalized), return_counts=True)
    counts = np.zeros(_FEATURES, np.int64)
    for start in range(0, len(normalized), _CHARACTERS_AT_ONCE):
        chunk = normalized[start : start + _CHARACTERS_AT_ONCE + _LONGEST_NGRAM - 1]
        counts += np.bincount(_ngram_features(chunk), minlength=_FEATURES)
    return np.flatnonzero(counts), counts[counts > 0]


def _ngram_features(chunk: str) -> np.ndarray:
    """Return the feature index of each n-gram, skipping those that are all spaces or start in the next chunk."""
    codes = np.frombuffer(chunk.encode("utf-32-le"), "<u4") - ord(" ")
    hashes = [codes * _HASH_MULTIPLIER]
    for offset in range(1, _LONGEST_NGRAM):
        hashes.append(
            ((hashes[-1][:-1] >> 3) + codes[offset:])
            * (_HASH_MULTIPLIER + np.uint32(offset << 20))
        )
    hashes = np.concatenate(
        [ngram_hashes[:_CHARACTERS_AT_ONCE] for ngram_hashes in hashes]
    )
    return (hashes[hashes != 0] >> 32 - _FEATURE_BITS).view(np.int32)


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an L2-normalized sparse TF-IDF vector with sublinear (logarithmic) term frequencies."""
    features, counts = ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / (np.linalg.norm(values) or 1)


def _compute_idf(labelled: DataFrame, n_documents: int) -> np.ndarray:
    partial_counts = map_batches(
        labelled.select("text"),
        _count_document_frequencies,
        "feature int, documents long",
    )
    features, totals = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    frequencies = np.zeros(_FEATURES)
    frequencies[features.to_numpy()] = totals.to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + frequencies))).astype(np.float32)


def _count_document_frequencies(batches: Batches) -> Iterator[Columns]:
    frequencies = np.zeros(_FEATURES, np.int32)
    for text in chain.from_iterable(batch["text"] for batch in batches):
        frequencies[ngram_counts(text.as_py())[0]] += 1
    yield np.flatnonzero(frequencies), frequencies[frequencies > 0]


def _vectorize_examples(batches: Batches, idf: np.ndarray) -> Iterator[Columns]:
    for batch in batches:
        vectors = [_tf_idf(text.as_py(), idf) for text in batch["text"]]
        yield batch["label"], batch["lot"], [features for features, _ in vectors], [
            values for _, values in vectors
        ]
