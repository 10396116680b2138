"""Resample a corpus to match target domain weights, using soft domain assignments.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected ``r * t * p[d]``
tokens to domain ``d``. Rates are fitted to the per-domain targets by least squares subject to
``0 <= r <= max_rate``, using projected gradient descent. Each step is a single aggregation over a narrow
DataFrame, and only per-domain totals are collected to the driver. No Python code runs on the executors
during these steps.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    zeroifnull,
)

from tillwatch.llm.documents import to_keyed_rows
from tillwatch.llm.domains import DomainModel
from tillwatch.llm.lots import lot
from tillwatch.session import materialize

_STEP_SIZES = (1, 4, 16, 64)
_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class Mixture:
    """Target and expected token counts per domain, with the fitted sampling ``rates``.

    ``rates`` has one row per distinct ``document`` key, with ``n_rows``, ``n_tokens``, ``posteriors`` (in
    domain order), ``rate``, and ``copies``, the integer number of times each matching row is sampled.
    """

    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    rates: DataFrame

    def resample(self, documents: DataFrame) -> DataFrame:
        """Return each row of the fitted documents ``copies`` times, with all columns unchanged."""
        copy_counts = self.rates.filter(col("copies") > 0).select("document", "copies")
        copies = explode(sequence(lit(1), "copies"))
        return (
            to_keyed_rows(documents)
            .join(copy_counts, "document")
            .select("row", copies)
            .select("row.*")
        )


def fit_mixture(
    documents: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_steps: int = 40,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates that allocate ``total_tokens`` across the model's domains in proportion to ``weights``.

    ``total_tokens`` defaults to the largest total the limiting domain can support. A ``max_rate`` above 1
    allows upsampling. Fitting stops early when every domain's error is within ``tolerance * total_tokens``,
    or when progress stalls on infeasible targets. Domains missing from ``weights`` get a target of zero, and
    the weight of a domain with no tokens is redistributed. If no weighted domain has tokens, all rates are 1.

    Null and blank texts have no tokens and follow the most frequent domains. Rows with the same id and text
    share a rate and a random draw; ids may be null. Other columns are ignored. Empty input yields no rates.
    """
    if min(weights.values(), default=-1) < 0 or not 0 < max_rate < np.inf:
        raise ValueError(
            "Give weights, none of them negative, and a finite max_rate above zero"
        )
    domain_ids = range(len(model.domains))
    df = materialize(model.memberships(documents), "memberships")
    flat_overlaps = _weighted_token_totals(
        df, [_posterior(i) * _posterior(j) for i in domain_ids for j in domain_ids]
    )
    overlaps = flat_overlaps.reshape(len(domain_ids), len(domain_ids))
    available = overlaps.sum(axis=1)
    effective_weights = np.array(
        [weights.get(domain, 0.0) for domain in model.domains]
    ) * (available >= 1)

    if effective_weights.any():
        proportions = effective_weights / effective_weights.sum()
        if total_tokens is None:
            total_tokens = (
                max_rate
                * (available[proportions > 0] / proportions[proportions > 0]).min()
            )
        targets = proportions * total_tokens
        df, expected = _run_gradient_descent(
            df, overlaps, targets, max_rate, tolerance * total_tokens, max_steps
        )
    else:
        df, targets, expected = df.withColumn("rate", lit(1.0)), available, available

    should_round_up = lot("document", lit(seed)) < col("rate") % 1
    rates = df.withColumn("copies", floor("rate") + should_round_up.cast("long"))
    return Mixture(
        *(
            dict(zip(model.domains, tokens.tolist(), strict=True))
            for tokens in (targets, expected)
        ),
        rates
    )


def _run_gradient_descent(
    df: DataFrame,
    overlaps: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    abs_tol: float,
    max_steps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Run projected gradient descent from uniform rates. Return ``df`` with ``rate``, and the expected token counts.

    Squared residuals are weighted by the inverse of the domain overlap matrix, and each rate by its token count.
    With this scaling a step size of 1 is always stable, and reaches the targets unless a rate is clipped. Once
    most rates are clipped the rest need larger steps, so each iteration runs a line search over several sizes.
    """
    domain_ids = range(len(targets))
    inverse_overlaps = np.linalg.pinv(overlaps, rcond=1e-9)
    initial_rate = float(min(max_rate, targets.sum() / overlaps.sum()))
    df = df.withColumn("rate", lit(initial_rate))
    expected = initial_rate * overlaps.sum(axis=1)
    for step in range(1, max_steps + 1):
        domain_gradients = (inverse_overlaps @ (expected - targets)).tolist()
        gradient = sum(_posterior(i) * domain_gradients[i] for i in domain_ids)
        candidate_rates = [
            _clip_rate(col("rate") - step_size * gradient, max_rate)
            for step_size in _STEP_SIZES
        ]
        totals = _weighted_token_totals(
            df, [rate * _posterior(i) for rate in candidate_rates for i in domain_ids]
        )
        residuals = totals.reshape(len(candidate_rates), -1) - targets
        best = np.argmin((residuals @ inverse_overlaps * residuals).sum(axis=1))

        prev_expected = expected
        expected = targets + residuals[best]
        df = df.withColumn("rate", candidate_rates[best])
        if (
            np.abs(residuals[best]).max() <= abs_tol
            or np.abs(expected - prev_expected).max() <= abs_tol / max_steps
        ):
            break
        if step % _STEPS_PER_CHECKPOINT == 0:
            df = materialize(df, "rates")
    return df, expected


def _clip_rate(rate: Column, max_rate: float) -> Column:
    return least(greatest(rate, lit(0.0)), lit(float(max_rate)))


def _posterior(domain_id: int) -> Column:
    return col("posteriors")[domain_id]


def _weighted_token_totals(df: DataFrame, factors: Sequence[Column]) -> np.ndarray:
    """Return the sum of ``n_rows * n_tokens * factor`` for each factor."""
    tokens = col("n_rows") * col("n_tokens")
    totals = [zeroifnull(F.sum(tokens * factor)) for factor in factors]
    return np.array(df.agg(*totals).first() if totals else (), np.float64)
