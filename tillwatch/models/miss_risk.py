"""Estimate the probability of a large forecast miss using logistic regression.

All features are available on the morning of the forecast date: the restaurant's historical miss rates,
the forecast's deviation from recent sales on the same weekday, and whether it has duplicate rows.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log,
    weekday,
    when,
)

from tillwatch.functions.money import ratio
from tillwatch.functions.nulls import all_not_null

MISS_THRESHOLD_PCT = 20
FEATURES = ("past_miss_odds", "recent_miss_odds", "gap_to_weekday", "is_repeated")

_RECENT_DAYS = 14
_RECENT_WEEKS = 6
_PENALTY = 0.001


def with_features(
    outcomes: DataFrame, threshold_pct: int = MISS_THRESHOLD_PCT
) -> DataFrame:
    """Add the ``missed`` label and the features, which use only prior days' sales to avoid target leakage."""
    history_window = Window.partitionBy("restaurant").orderBy("day")
    weekday_window = Window.partitionBy("restaurant", weekday("day")).orderBy("day")
    weekday_mean = avg(col("actual").cast("double")).over(
        weekday_window.rowsBetween(-_RECENT_WEEKS, -1)
    )
    relative_gap = coalesce(
        F.abs(ratio(weekday_mean, col("forecast")) - 1), lit(threshold_pct / 100)
    )
    is_miss = (
        F.abs(col("actual") - col("forecast")) * 100 > col("forecast") * threshold_pct
    )
    return outcomes.withColumn("missed", is_miss).withColumns(
        {
            "past_miss_odds": _miss_odds(
                history_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "recent_miss_odds": _miss_odds(
                history_window.rowsBetween(-_RECENT_DAYS, -1)
            ),
            "gap_to_weekday": least(relative_gap, lit(1.0)),
            "is_repeated": (col("tied_rows") > 1).cast("double"),
        }
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit the model and return one row with the ``intercept`` and the weight of each feature.

    Falls back to an intercept-only model unless both classes are present in the training data.
    """
    labelled = examples.filter(all_not_null("missed"))
    if labelled.select("missed").distinct().count() < 2:
        log_odds = _log_odds(count_if("missed"), count("missed"))
        return labelled.agg(
            log_odds.alias("intercept"), *(lit(0.0).alias(name) for name in FEATURES)
        )
    train_df = labelled.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("missed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_PENALTY, tol=1e-4).fit(train_df)
    weights = {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients, strict=True)),
    }
    return examples.sparkSession.range(1).select(
        *(lit(float(value)).alias(name) for name, value in weights.items())
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``miss_probability``."""
    weights = model.first()
    log_odds = sum(
        (col(name) * weights[name] for name in FEATURES), lit(weights["intercept"])
    )
    return examples.withColumn("miss_probability", 1 / (1 + exp(-log_odds)))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the predicted and observed miss rates."""
    labelled = predictions.filter(all_not_null("missed")).withColumn(
        "label", col("missed").cast("double")
    )
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="miss_probability"
    ).evaluate(labelled)
    return labelled.agg(
        count("*").alias("compared_days"),
        when(F.min("label") < F.max("label"), lit(roc_auc)).alias("roc_area"),
        avg("miss_probability").alias("mean_probability"),
        avg("label").alias("miss_share"),
    )


def _miss_odds(window: WindowSpec) -> Column:
    return _log_odds(count_if("missed").over(window), count("missed").over(window))


def _log_odds(miss_count: Column, day_count: Column) -> Column:
    """Return the log odds of a miss with Laplace (add-one) smoothing."""
    return log((miss_count + 1) / (day_count - miss_count + 1))
