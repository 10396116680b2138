"""Sparse multinomial logistic regression with follow-the-regularised-leader (FTRL) and temperature scaling.

FTRL-Proximal (McMahan et al., 2013) derives each weight from two accumulators; its L1 penalty makes most
weights exactly zero. Spark tasks train on shards of the examples in parallel, and their accumulators are
averaged after every epoch (McDonald, Hall and Mann, 2010).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.tasks import Columns, map_groups

_TEMPERATURE_GRID = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with learning rate ``alpha``, smoothing term ``beta``, elastic-net penalties and epoch count."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: DataFrame, n_shards: int, n_features: int, n_classes: int
    ) -> np.ndarray:
        """Fit the model and return a weight matrix of shape ``(n_features, n_classes)``.

        Each example has a ``shard``, a ``lot`` (its sort key within the shard), a ``label``, and ``features`` with
        their ``values``. Only the accumulators, which scale with the model size, are collected to the driver.
        """
        accumulators = np.zeros((2, n_features * n_classes), np.float32)
        for _ in range(self.epochs):
            train_shard = partial(
                self._learn_shard, before=accumulators.reshape(2, n_features, n_classes)
            )
            shard_deltas = map_groups(
                examples,
                ["shard"],
                train_shard,
                "cell long, gradients double, squares double",
            )
            totals = (
                shard_deltas.groupBy("cell")
                .agg(F.sum("gradients"), F.sum("squares"))
                .toArrow()
            )
            indices, *deltas = (column.to_numpy() for column in totals.columns)
            accumulators[:, indices] += np.array(deltas) / n_shards
        return self._weights(accumulators[0], np.sqrt(accumulators[1])).reshape(
            n_features, n_classes
        )

    def _learn_shard(self, shard: pa.Table, before: np.ndarray) -> Columns:
        """Run one online training pass over a shard and return the sparse accumulator deltas."""
        linear_acc, squared_acc = accumulators = before.copy()
        labels = shard["label"].to_numpy()
        for row in np.lexsort((labels, shard["lot"].to_numpy())):
            features, values = (
                shard[name][row].values.to_numpy() for name in ("features", "values")
            )
            linear = linear_acc.take(features, axis=0)
            squared = squared_acc.take(features, axis=0)
            grad_norms = np.sqrt(squared)
            weights = self._weights(linear, grad_norms)
            errors = softmax(values @ weights)
            errors[labels[row]] -= 1
            gradient = np.outer(values, errors)
            squared += gradient**2
            linear_acc[features] = (
                linear
                + gradient
                - (np.sqrt(squared) - grad_norms) / self.alpha * weights
            )
            squared_acc[features] = squared
        deltas = (accumulators - before).reshape(2, -1)
        indices = np.flatnonzero(deltas.any(axis=0))
        return indices, *deltas[:, indices]

    def _weights(self, linear: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        return (np.clip(linear, -self.l1, self.l1) - linear) / (
            (self.beta + grad_norms) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises held-out cross-entropy (Guo et al., 2017), or 1 for empty input.

    Smoothing the labels with one pseudocount per class stops perfect accuracy from driving the temperature to zero.
    """
    n_examples, n_classes = logits.shape
    if n_examples == 0:
        return 1.0
    targets = (n_examples * np.eye(n_classes)[labels] + 1) / (n_examples + n_classes)
    losses = [
        -(targets * np.log(softmax(logits / t) + np.finfo(float).tiny)).sum()
        for t in _TEMPERATURE_GRID
    ]
    return float(_TEMPERATURE_GRID[np.argmin(losses)])
