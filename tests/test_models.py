"""Tests for models with no SQL equivalent, checked against brute force or by accuracy on held-out days."""

import itertools
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.building import stringify_rows, create_dataframe
from tests.comparing import assert_rows, connect_duckdb
from tillwatch.models import (
    bands,
    clusters,
    cusum,
    level_shifts,
    miss_risk,
    queries,
    topics,
)
from tillwatch.models.quality import read_quality
from tillwatch.operators.sql import SCORED_CTE
from tillwatch.sources.folder import read_table, table_path
from tillwatch.sources.stored import StoredTable

MONDAY = date(2024, 12, 2)
ACTUALS_SCHEMA = "restaurant string, day date, actual decimal(28,2)"


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_duckdb(data_dir, statement):
    return (
        connect_duckdb(data_dir)
        .execute(f"WITH {SCORED_CTE} {statement}")
        .df(date_as_object=True)
    )


def with_actuals(result, data_dir):
    rows = pd.DataFrame(result.collect(), columns=result.columns)
    actuals = query_duckdb(
        data_dir, "SELECT restaurant, day AS forecast_date, actual FROM actuals"
    )
    return rows.merge(actuals, how="left")


def copy_with_tripled_sales(spark, data_dir, start_date, folder):
    """Copy the sales and predictions tables to ``folder``, tripling sales on or after ``start_date``."""
    sales = read_table(spark, data_dir, "sales_data")
    net = when(sales.gastronomic_day >= start_date, sales.total_net * 3).otherwise(
        sales.total_net
    )
    sales.withColumn("total_net", net.cast("decimal(18,2)")).write.parquet(
        table_path(folder, "sales_data")
    )
    read_table(spark, data_dir, "predictions").write.parquet(
        table_path(folder, "predictions")
    )
    return folder


def test_error_effects_match_dense_ridge_regression(spark, data_dir):
    log_ratios = query_duckdb(
        data_dir,
        "SELECT restaurant, day::TEXT AS day, ln(actual / forecast) AS y FROM scored WHERE least(actual, forecast) > 0",
    )
    design = pd.get_dummies(
        log_ratios[["restaurant", "day"]], prefix_sep="\t", dtype=float
    )
    matrix = design.to_numpy()
    effects = np.linalg.solve(
        matrix.T @ matrix + np.eye(matrix.shape[1]),
        matrix.T @ (log_ratios.y - log_ratios.y.mean()),
    )
    expected = [
        (*name.split("\t"), int(design[name].sum()), float(np.exp(effect)))
        for name, effect in zip(design, effects, strict=True)
    ]
    assert_rows(queries.site_day_error_effects(spark, data_dir), expected)


def test_level_shifts_match_recursive_binary_segmentation(spark, data_dir):
    def find_change_points(x, days, depth):
        if len(x) < 28:
            return []
        split = min(
            range(14, len(x) - 13),
            key=lambda i: x[:i].var() * i + x[i:].var() * (len(x) - i),
        )
        shift = x[split:].mean() - x[:split].mean()
        if abs(shift) <= 0.2:
            return []
        children = find_change_points(
            x[:split], days[:split], depth + 1
        ) + find_change_points(x[split:], days[split:], depth + 1)
        return [(days[split], depth, float(np.exp(shift))), *children]

    series = query_duckdb(
        data_dir,
        """SELECT restaurant, day, ln(actual) - avg(ln(actual)) OVER (PARTITION BY restaurant, isodow(day)) AS x
        FROM actuals WHERE actual > 0 ORDER BY day""",
    )
    expected = [
        (name, *point)
        for name, group in series.groupby("restaurant")
        for point in find_change_points(group.x.values, group.day.values, 1)
    ]
    assert expected
    assert_rows(queries.sales_level_shifts(spark, data_dir), expected)


def test_level_shifts_break_ties_by_earliest_split(spark):
    sales = [100] * 14 + [200] * 14 + [100] * 14
    actuals = create_dataframe(
        spark,
        ACTUALS_SCHEMA,
        [("Pier", MONDAY + timedelta(n), net) for n, net in enumerate(sales)],
    )
    expected = [
        ("Pier", MONDAY + timedelta(14), 1, 2**0.5),
        ("Pier", MONDAY + timedelta(28), 2, 0.5),
    ]
    assert_rows(level_shifts.detect_level_shifts(actuals), expected)


def test_cusum_alarms_only_above_threshold_and_resets_after_alarm(spark):
    errors = [60, 60, "10.01", 60, -70, -70]
    scored = create_dataframe(
        spark,
        "restaurant string, day date, forecast decimal(28,2), error decimal(28,2)",
        [
            ("Pier", date(2025, 1, day), 100, error)
            for day, error in enumerate(errors, start=1)
        ],
    )
    assert stringify_rows(cusum.cusum_alarms(scored)) == [
        ("Pier", "2025-01-03", 1, "too_low", "100.01"),
        ("Pier", "2025-01-06", 2, "too_high", "120.00"),
    ]


def test_challenger_beats_naive_baseline_without_leakage(
    spark, sample_dir, tmp_path, folder
):
    result = queries.challenger_sales_forecast(spark, sample_dir, folder)
    rows = with_actuals(result, sample_dir)
    eligible = query_duckdb(
        sample_dir,
        "SELECT restaurant FROM actuals WHERE day <= '2025-03-05' GROUP BY ALL HAVING count(actual) >= 28",
    )
    assert sorted(rows.restaurant) == sorted(list(eligible.restaurant) * 14)
    assert rows.predicted_net.between(0, 1e18).all()

    holdout = rows.dropna().astype({"naive_net": float})
    model_mae, naive_mae = (
        (holdout.actual - holdout[column]).abs().mean()
        for column in ("predicted_net", "naive_net")
    )
    assert model_mae <= 0.95 * naive_mae
    assert read_quality(spark, folder) == pytest.approx(
        (len(holdout), model_mae, naive_mae)
    )

    perturbed_dir = copy_with_tripled_sales(
        spark, sample_dir, date(2025, 3, 6), str(tmp_path)
    )
    assert_rows(queries.challenger_sales_forecast(spark, perturbed_dir), result)


def test_bands_have_80_percent_coverage_and_beat_pooled_baseline(
    spark, sample_dir, tmp_path, folder
):
    result = queries.forecast_error_bands(spark, sample_dir, folder)
    rows = with_actuals(result, sample_dir).astype({"forecast": float})
    assert len(rows) == len(
        query_duckdb(
            sample_dir, "FROM forecasts WHERE forecast > 0 AND day > '2025-02-28'"
        )
    )
    assert (rows.lower_net <= rows.upper_net).all()

    holdout = rows.dropna()
    coverage = holdout.actual.between(holdout.lower_net, holdout.upper_net).mean()
    assert 0.73 <= coverage <= 0.87
    assert read_quality(spark, folder).coverage == pytest.approx(coverage)

    def compute_interval_score(lower, upper):
        exceedance = (lower - holdout.actual).clip(lower=0) + (
            holdout.actual - upper
        ).clip(lower=0)
        return ((upper - lower + 10 * exceedance) / holdout.forecast).mean()

    training = query_duckdb(
        sample_dir, "FROM scored WHERE forecast > 0 AND day <= '2025-02-28'"
    )
    pooled_bounds = [
        holdout.forecast * quantile
        for quantile in (training.actual / training.forecast).quantile([0.1, 0.9])
    ]
    assert compute_interval_score(
        holdout.lower_net, holdout.upper_net
    ) < compute_interval_score(*pooled_bounds)

    perturbed_dir = copy_with_tripled_sales(
        spark, sample_dir, date(2025, 3, 1), str(tmp_path)
    )
    assert_rows(queries.forecast_error_bands(spark, perturbed_dir), result)


def test_pooled_band_quantiles_are_not_clipped_for_extreme_ratios(spark):
    ratios = spark.range(11).selectExpr(
        "'Pier' restaurant", "100 * id - 200 actual", "1 forecast", "1 tied_rows"
    )
    assert bands.train(ratios).where(
        "restaurant IS NULL"
    ).first().quantiles == pytest.approx([-100, 700], rel=1e-3)


def test_miss_risk_meets_auc_and_calibration_targets_without_leakage(
    spark, sample_dir, tmp_path, folder
):
    result = queries.forecast_miss_risk(spark, sample_dir, folder)
    labels = query_duckdb(
        sample_dir,
        """SELECT abs(actual - forecast) * 5 > forecast AS missed
        FROM forecasts LEFT JOIN actuals USING (restaurant, day) WHERE forecast > 0 AND day > '2025-02-28'""",
    )
    rows = with_actuals(result, sample_dir)
    holdout = rows.dropna().astype({"missed": bool})
    assert (len(rows), len(holdout), holdout.missed.sum()) == (
        len(labels),
        labels.missed.count(),
        labels.missed.sum(),
    )
    assert rows.miss_probability.between(0, 1).all()

    miss_scores, hit_scores = (
        holdout.miss_probability[holdout.missed == missed].to_numpy()
        for missed in (True, False)
    )
    auc = (np.sign(miss_scores[:, None] - hit_scores).mean() + 1) / 2
    assert auc >= 0.6
    assert abs(holdout.miss_probability.mean() - holdout.missed.mean()) <= 0.08
    assert read_quality(spark, folder).roc_area == pytest.approx(auc, abs=0.005)

    cutoff = date(2025, 3, 10)
    perturbed = queries.forecast_miss_risk(
        spark, copy_with_tripled_sales(spark, sample_dir, cutoff, str(tmp_path))
    )
    assert_rows(
        *(
            risks.where(col("forecast_date") <= cutoff).drop("missed")
            for risks in (perturbed, result)
        )
    )


def test_miss_risk_is_constant_and_low_when_training_data_has_no_misses(spark):
    rows = [("Pier", MONDAY + timedelta(n), 100, 100, 1) for n in range(8)]
    examples = miss_risk.with_features(
        create_dataframe(
            spark, f"{ACTUALS_SCHEMA}, forecast decimal(28,2), tied_rows long", rows
        )
    )
    assert_rows(
        miss_risk.predict(miss_risk.train(examples), examples).select(
            "miss_probability"
        ),
        [(0.1,)] * 8,
    )


def test_clusters_are_compact_and_assign_restaurants_to_nearest_centroid(
    spark, sample_dir, folder
):
    rows = (
        queries.site_pattern_clusters(spark, sample_dir, folder)
        .toPandas()
        .set_index("restaurant")
        .sort_index()
    )
    sales = query_duckdb(
        sample_dir,
        "FROM actuals WHERE actual > 0 QUALIFY count(*) OVER (PARTITION BY restaurant) >= 28",
    )
    shares = rows[list(clusters.SHARE_COLUMNS)]
    expected = pd.crosstab(
        sales.restaurant,
        sales.day.map(date.weekday),
        sales.actual,
        aggfunc="sum",
        normalize="index",
    )
    np.testing.assert_allclose(shares, expected)

    centroids = shares.groupby(rows.cluster_id).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == rows.cluster_id).mean() >= 0.98
    assert (
        distances.min(axis=1).sum()
        <= 0.35 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )
    assert_rows(StoredTable(spark, f"{folder}/model").read(), centroids.itertuples())


def test_rare_profile_gets_own_cluster_with_four_distinct_profiles(spark):
    profile_ids = [0, 1, 2] * 40 + [3]
    profiles = create_dataframe(
        spark,
        ", ".join(
            [
                "restaurant string",
                *(f"{share} double" for share in clusters.SHARE_COLUMNS),
            ]
        ),
        [
            (
                str(profile_id),
                0.5 + profile_id / 100,
                0.5 - profile_id / 100,
                *[0.0] * 5,
            )
            for profile_id in profile_ids
        ],
    )
    assignments = clusters.assign(profiles, clusters.fit_centroids(profiles)).select(
        "restaurant", "cluster_id"
    )
    assert_rows(
        assignments.distinct(),
        [(str(profile_id), profile_id) for profile_id in range(4)],
    )


@pytest.mark.parametrize(
    ("query", "results"),
    [
        (queries.challenger_sales_forecast, ["predicted_net"]),
        (queries.forecast_error_bands, ["lower_net", "upper_net"]),
        (queries.forecast_miss_risk, ["miss_probability"]),
        (queries.site_pattern_clusters, ["cluster_id"]),
    ],
)
def test_models_return_finite_values_on_edge_case_data(
    spark, awkward_dir, query, results
):
    values = np.array(query(spark, awkward_dir).select(*results).collect(), dtype=float)
    assert values.size and np.isfinite(values).all()


def test_topics_extract_reasons_and_ignore_boilerplate(table):
    # These comments are synthetic test data.
    reasons = [
        "heavy snow",
        "parade in town",
        "strømbrudd",
        "snow plough broke",
        "tour bus",
        "lift closed",
    ]
    prefixes = ["", "Note: ", "The chef says "]
    suffixes = ["", "!", ", thank you", " <b>urgent</b>"]
    cases = [
        (f"{prefix}{reason.upper()}{suffix}", reason)
        for prefix, reason, suffix in itertools.product(prefixes, reasons, suffixes)
    ]
    cases += [("bla " * 5000 + "tour bus", "tour bus"), ("said only once", None)]
    comments = [comment for comment, _ in cases] + [None, "", " 42 "]
    result = topics.with_topic(
        table("user_predictions", "comment_text", *((comment,) for comment in comments))
    )
    assert_rows(result.select("comment_text", "topic"), cases)


def test_topic_counts_include_every_comment_containing_a_word(spark, data_dir):
    rows = queries.override_comment_topics(spark, data_dir).collect()
    comments_with_words = query_duckdb(
        data_dir, r"FROM user_predictions WHERE regexp_matches(comment_text, '\pL')"
    )
    assert sum(row.comment_count for row in rows) == len(comments_with_words)
    assert all(
        word in row.example.lower()
        for row in rows
        for word in (row.topic or "").split()
    )


def test_comments_contain_assigned_topic_and_only_quoted_threads_contain_others(
    spark, sample_dir
):
    entries = topics.with_topic(
        read_table(spark, sample_dir, "user_predictions")
    ).collect()
    all_topics = {entry.topic for entry in entries}
    for entry in entries:
        matched_topics = {
            topic for topic in all_topics if topic in entry.comment_text.lower()
        }
        assert entry.topic in matched_topics
        assert len(matched_topics) == 1 or "\n> " in entry.comment_text
