"""Decompose forecast error into restaurant and day effects using ridge regression.

Given the day effects, each restaurant's effect depends only on its own observations. Substituting it
into the normal equations leaves one equation per calendar day, which the conjugate gradient method
solves in a few iterations. Each iteration is one pass over the restaurants; only vectors with one
entry per day are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    date_from_unix_date,
    exp,
    explode,
    get,
    lit,
    log,
    posexplode,
    unix_date,
)

from tillwatch.functions.literals import numeric_array_literal
from tillwatch.operators.stacking import union_by_name
from tillwatch.session import materialize

# L2 regularization strength: the weight of the squared effects relative to the squared residuals.
PENALTY = 1

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 1_000


def fit_error_effects(scored: DataFrame) -> DataFrame:
    """Estimate each restaurant's and each day's multiplicative ``factor`` on the actual-to-forecast ratio."""
    log_ratio = log(col("actual").cast("double") / col("forecast").cast("double"))
    positive_days = scored.filter((col("actual") > 0) & (col("forecast") > 0))
    log_ratios = materialize(
        positive_days.select("restaurant", "day", log_ratio.alias("y")), "log-ratios"
    )
    daily_stats = log_ratios.groupBy(unix_date("day")).agg(count("*"), F.sum("y"))
    epoch_days, counts, sums = (
        np.array(sorted(daily_stats.collect()), dtype=float).reshape(-1, 3).T
    )
    global_mean = float(sums.sum() / max(counts.sum(), 1))

    day_index = (
        scored.sparkSession.range(1)
        .select(posexplode(numeric_array_literal(epoch_days)).alias("index", "number"))
        .select("index", date_from_unix_date(col("number").cast("int")).alias("day"))
    )
    restaurants = materialize(
        log_ratios.join(broadcast(day_index), "day")
        .groupBy("restaurant")
        .agg(
            count("*").alias("observations"),
            F.sum(col("y") - global_mean).alias("y"),
            collect_list("index").alias("indexes"),
        ),
        "restaurant-days",
    )
    day_effects = _fit_day_effects(restaurants, counts, sums - global_mean * counts)

    day_counts = day_index.withColumn(
        "observations", get(numeric_array_literal(counts), "index").cast("long")
    )
    return union_by_name(
        [
            _effect_rows(
                restaurants,
                "restaurant",
                _regularized_effect(col("y") - _sum_over_observed_days(day_effects)),
            ),
            _effect_rows(
                day_counts, "day", get(numeric_array_literal(day_effects), "index")
            ),
        ]
    )


def _fit_day_effects(
    restaurants: DataFrame, counts: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Solve for the day effects, given each day's restaurant count and sum of centered log ratios ``y``."""

    def sum_by_day(value: Column) -> np.ndarray:
        """Sum ``value`` over the restaurants observed on each day."""
        exploded = restaurants.select(value.alias("share"), "indexes").withColumn(
            "index", explode("indexes")
        )
        return np.array(
            [
                day_sum
                for _, day_sum in sorted(
                    exploded.groupBy("index").sum("share").collect()
                )
            ]
        )

    diagonal = counts + PENALTY
    return _conjugate_gradients(
        lambda effects: diagonal * effects
        - sum_by_day(_regularized_effect(_sum_over_observed_days(effects))),
        y - sum_by_day(_regularized_effect(col("y"))),
        diagonal,
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, with ``diagonal`` as the preconditioner."""
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    for _ in range(_MAX_ITERATIONS):
        if np.all(np.abs(residual / diagonal) < _TOLERANCE):
            return solution
        residual_norm_sq = residual @ (residual / diagonal)
        matvec_product = matvec(direction)
        step_size = residual_norm_sq / (direction @ matvec_product)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_product
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / residual_norm_sq * direction
        )
    raise ArithmeticError(
        f"The day effects did not settle within {_MAX_ITERATIONS} steps"
    )


def _sum_over_observed_days(daily_values: np.ndarray) -> Column:
    values = numeric_array_literal(daily_values)
    return aggregate("indexes", lit(0.0), lambda acc, index: acc + get(values, index))


def _regularized_effect(residual_sum: Column) -> Column:
    """Return the ridge estimate of a restaurant's effect from its sum of residuals."""
    return residual_sum / (col("observations") + PENALTY)


def _effect_rows(df: DataFrame, kind: str, effect: Column) -> DataFrame:
    return df.select(
        lit(kind).alias("effect_kind"),
        col(kind).cast("string").alias("member"),
        "observations",
        exp(effect).alias("factor"),
    )
