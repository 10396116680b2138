"""Check the rows and output types of analyses, backfills and small models against hand-calculated results.

Each example has rows on both sides of its query's boundary conditions: ties, nulls and strict comparisons.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from tests.building import create_dataframe, write_source_table
from tests.comparing import assert_rows
from tillwatch.analysis import queries as analysis
from tillwatch.loading import queries as loading
from tillwatch.models import queries as models
from tillwatch.plans import queries as plans
from tillwatch.sources.schemas import SCHEMAS

SALES_COLUMNS = "restaurant gastronomic_day total_net"
FORECAST_COLUMNS = "restaurant forecast_date total_gross created_at"
RULE_COLUMNS = "restaurant_id day_of_week start_hour end_hour start_date end_date"
T1 = "2025-02-01 01:00"
T2 = "2025-02-02 01:00"
T3 = "2025-02-03 01:00"
MON = "2025-03-03"
TUE = "2025-03-04"
WED = "2025-03-05"
THU = "2025-03-06"
PIER = ("restaurant_name", ("Pier",))


class Example(NamedTuple):
    """``tables`` gives for each table its filled columns and then its rows; ``total`` stands for decimal(28,2)."""

    query: object
    tables: dict
    columns: str
    rows: list
    options: dict = {}


def march(day):
    return f"2025-03-{day:02d}"


def build_comparison_tables(*records):
    """Build tables with one sale and one forecast for each (restaurant, day, actual, forecast) record."""
    return {
        "sales_data": (SALES_COLUMNS, *(record[:3] for record in records)),
        "predictions": (
            FORECAST_COLUMNS,
            *((name, day, forecast, T1) for name, day, _, forecast in records),
        ),
    }


EXAMPLES = [
    Example(
        analysis.monthly_accuracy_scorecard,
        {
            "sales_data": (
                SALES_COLUMNS,
                ("Pier", MON, 60),
                ("Pier", MON, 60),
                ("Pier", TUE, -40),
                ("Pier", WED, 5),
            ),
            "predictions": (
                FORECAST_COLUMNS,
                *[
                    ("Pier", MON, 999, T1),
                    ("Pier", MON, 45, T2),
                    ("Pier", MON, 45, T2),
                    ("Pier", MON, 1, None),
                ],
                *[("Pier", TUE, 0, T1), ("Pier", WED, 5, T1), ("Pier", WED, None, T2)],
            ),
        },
        "restaurant string, month_start date, scored_days long, actual_sum total, forecast_sum total, mae double,"
        " rmse double, mape_pct double, wape_pct double, bias_pct double",
        [("Pier", march(1), 2, 80, 90, 35.0, math.sqrt(1250), 100 / 3, 43.75, -12.5)],
    ),
    Example(
        analysis.worst_forecast_misses,
        build_comparison_tables(
            *((name, MON, 1, 0) for name in "aBCDEFGHIJ"),
            ("z", MON, 0, 10),
            ("z", TUE, 3, 3),
        ),
        "gastronomic_day date, miss_rank int, restaurant string, actual total, forecast total, abs_error total,"
        " error_share_pct double",
        [
            (MON, 1, "z", 0, 10, 10, 50.0),
            *(
                (MON, rank, name, 1, 0, 1, 5.0)
                for rank, name in enumerate("BCDEFGHIJ", start=2)
            ),
            (TUE, 1, "z", 3, 3, 0, None),
        ],
    ),
    Example(
        analysis.forecast_bias_streaks,
        build_comparison_tables(
            *(("Pier", march(day), 2, None if day == 4 else 1) for day in range(1, 9)),
            ("Pier", march(9), 1, 1),
            *(("Pier", march(day), 2, 1) for day in range(10, 16)),
            *(("Loft", march(day), 1, 3) for day in range(1, 8)),
        ),
        "restaurant string, first_day date, last_day date, direction string, scored_days long, net_error total,"
        " ongoing boolean",
        [
            ("Pier", march(1), march(8), "too_low", 7, 7, False),
            ("Loft", march(1), march(7), "too_high", 7, -14, True),
        ],
    ),
    Example(
        analysis.rolling_week_sales_vs_forecast,
        {
            "sales_data": (
                SALES_COLUMNS,
                ("Pier", march(1), 10),
                ("Pier", march(7), 30),
                ("Pier", march(8), None),
            ),
            "predictions": (FORECAST_COLUMNS, ("Pier", march(2), 15, T1)),
        },
        "restaurant string, to_day date, sales_days int, forecast_days int, sales_sum total, prediction_sum total,"
        " percentage_change double",
        [
            ("Pier", march(1), 1, 0, 10, None, None),
            ("Pier", march(7), 2, 1, 40, 15, 62.5),
            ("Pier", march(8), 1, 1, 30, 15, 50.0),
        ],
    ),
    Example(
        analysis.forecast_skill_vs_naive,
        build_comparison_tables(
            *[
                ("Pier", march(3), 10, 1),
                ("Pier", march(10), 18, 16),
                ("Pier", march(24), 99, 1),
            ],
            *[("Pier", march(9), 5, 1), ("Pier", march(16), 5, 4)],
        ),
        "restaurant string, day_of_week int, compared_days long, forecast_abs_error total, naive_abs_error total,"
        " error_ratio double",
        [("Pier", 0, 1, 2, 8, 0.25), ("Pier", 6, 1, 1, 0, None)],
    ),
    Example(
        analysis.accuracy_by_lead_time,
        {
            "sales_data": (SALES_COLUMNS, ("Pier", THU, 100)),
            "predictions": (
                FORECAST_COLUMNS,
                ("Pier", THU, 150, f"{TUE} 23:59:59.999999"),
                *[("Pier", THU, 45, f"{THU} 00:00")] * 2,
                ("Pier", THU, 100, f"{march(7)} 00:00"),
            ),
        },
        "restaurant string, lead_days int, scored_days long, abs_error total, net_error total, wape_pct double",
        [
            ("Pier", 0, 1, 10, 10, 10.0),
            ("Pier", 1, 1, 50, -50, 50.0),
            ("Pier", 2, 1, 50, -50, 50.0),
        ],
    ),
    Example(
        analysis.hourly_forecast_accuracy,
        {
            "sales_data": (
                f"{SALES_COLUMNS} sold_at",
                *[
                    ("Pier", MON, 40, f"{MON} 12:59:59"),
                    ("Pier", MON, 5, f"{TUE} 01:00"),
                    ("Pier", MON, 9, None),
                ],
                ("Pier", TUE, 77, f"{TUE} 12:00"),
            ),
            "hourly_predictions": (
                f"{FORECAST_COLUMNS} forecast_hour",
                *[
                    ("Pier", MON, 99, T1, 12),
                    ("Pier", MON, 30, T2, 12),
                    ("Pier", MON, 7, T1, 13),
                ],
            ),
        },
        "restaurant string, clock_hour int, cell_count long, actual_sum total, forecast_sum total, abs_error total,"
        " wape_pct double",
        [
            ("Pier", 1, 1, 5, 0, 5, 100.0),
            ("Pier", 12, 1, 40, 30, 10, 25.0),
            ("Pier", 13, 1, 0, 7, 7, None),
        ],
    ),
    Example(
        analysis.category_forecast_accuracy,
        {
            "sales_data": (
                f"{SALES_COLUMNS} order_type",
                *[
                    ("Pier", MON, 30, "in"),
                    ("Pier", MON, 10, ""),
                    ("Pier", MON, 9, None),
                ],
            ),
            "type_predictions": (
                f"{FORECAST_COLUMNS} order_type",
                ("Pier", MON, 20, T1, "in"),
                ("Pier", MON, None, T1, "IN"),
            ),
        },
        "family string, restaurant string, category string, cell_count long, actual_sum total, forecast_sum total,"
        " abs_error total, actual_share double, forecast_share double",
        [
            ("type", "Pier", "in", 1, 30, 20, 10, 0.75, 1.0),
            ("type", "Pier", "", 1, 10, 0, 10, 0.25, 0.0),
            ("type", "Pier", "IN", 1, 0, 0, 0, 0.0, 0.0),
        ],
    ),
    Example(
        analysis.family_reconciliation,
        {
            "predictions": (FORECAST_COLUMNS, ("Pier", MON, 50, T1)),
            "hourly_predictions": (
                f"{FORECAST_COLUMNS} forecast_hour",
                *[
                    ("Pier", MON, 99, T1, 12),
                    ("Pier", MON, 30, T3, 12),
                    ("Pier", MON, 10, T2, None),
                ],
                ("Pier", TUE, 1, T1, 12),
            ),
        },
        "family string, restaurant string, forecast_date date, slot_count long, family_gross total, daily_gross total,"
        " gap total, gap_pct double",
        [
            ("hourly", "Pier", MON, 2, 40, 50, -10, -20.0),
            ("hourly", "Pier", TUE, 1, 1, None, None, None),
        ],
    ),
    Example(
        analysis.company_accuracy_rollup,
        {
            "sales_data": (SALES_COLUMNS, ("Pier", MON, 10), ("Loft", MON, 30)),
            "predictions": (
                f"{FORECAST_COLUMNS} company parent_restaurant",
                *[
                    ("Pier", MON, 6, T1, "Old", "Hub"),
                    ("Pier", MON, 6, T1, "New", None),
                ],
                ("Loft", MON, 24, T1, "New", None),
            ),
        },
        "rollup_level string, company string, parent_restaurant string, restaurant string, scored_days long,"
        " actual_sum total, forecast_sum total, abs_error total, wape_pct double",
        [
            ("restaurant", "New", None, "Pier", 1, 10, 12, 2, 20.0),
            ("restaurant", "New", None, "Loft", 1, 30, 24, 6, 20.0),
            ("parent", "New", None, None, 2, 40, 36, 8, 20.0),
            ("company", "New", None, None, 2, 40, 36, 8, 20.0),
            ("total", None, None, None, 2, 40, 36, 8, 20.0),
        ],
    ),
    Example(
        analysis.forecast_version_history,
        {
            "predictions": (
                FORECAST_COLUMNS,
                *(
                    ("Pier", MON, *version)
                    for version in [(None, T2), (5, T1), (7, T1), (9, None)]
                ),
            )
        },
        "id long, restaurant string, forecast_date date, version_no long, total_gross amount,"
        " previous_total_gross amount, change_amount total, valid_from timestamp_ntz, valid_to timestamp_ntz",
        [
            (2, "Pier", MON, 1, 5, None, None, T1, T1),
            (3, "Pier", MON, 2, 7, 5, 2, T1, T2),
            (1, "Pier", MON, 3, None, 7, None, T2, None),
        ],
    ),
    Example(
        analysis.forecast_as_known_at,
        {
            "predictions": (
                FORECAST_COLUMNS,
                ("Pier", MON, 1, T1),
                *[("Pier", MON, None, "2025-03-01 04:15")] * 2,
                ("Pier", MON, 2, "2025-03-01 04:15:00.000001"),
            )
        },
        "id long, restaurant string, forecast_date date, total_gross amount, created_at timestamp_ntz, company string,"
        " parent_restaurant string",
        [
            (row_id, "Pier", MON, None, "2025-03-01 04:15", None, None)
            for row_id in (2, 3)
        ],
    ),
    Example(
        analysis.stored_change_audit,
        {
            "predictions": (
                f"{FORECAST_COLUMNS} percentage_difference",
                *(
                    ("Pier", MON, amount, T1, stored_pct)
                    for amount, stored_pct in [
                        (10, math.nan),
                        (20, 100.005),
                        (40, 100.007),
                        (0, None),
                        (5, None),
                    ]
                ),
            )
        },
        "id long, restaurant string, forecast_date date, created_at timestamp_ntz, stored_pct double,"
        " recomputed_pct double, issue string",
        [
            (1, "Pier", MON, T1, math.nan, None, "unexpected"),
            (3, "Pier", MON, T1, 100.007, 100.0, "different"),
            (4, "Pier", MON, T1, None, -100.0, "missing"),
        ],
    ),
    Example(
        analysis.forecast_revision_value,
        {
            "sales_data": (
                SALES_COLUMNS,
                *(("Pier", day, 10) for day in (MON, TUE, WED, THU)),
            ),
            "predictions": (
                FORECAST_COLUMNS,
                *[
                    ("Pier", MON, 9, T2),
                    ("Pier", MON, 5, T1),
                    ("Pier", TUE, 8, T1),
                    ("Pier", TUE, 12, T1),
                ],
                *[
                    ("Pier", WED, 10, T1),
                    ("Pier", WED, 13, T1),
                    ("Pier", THU, 1, T1),
                    ("Pier", THU, None, T2),
                ],
            ),
        },
        "restaurant string, compared_days long, improved_days long, worsened_days long, unchanged_days long,"
        " first_abs_error total, last_abs_error total",
        [("Pier", 3, 1, 1, 1, 7, 6)],
    ),
    Example(
        analysis.alert_threshold_backtest,
        {
            "sales_data": (SALES_COLUMNS, ("Pier", MON, 10)),
            "predictions": (
                f"{FORECAST_COLUMNS} percentage_difference",
                *[
                    ("Pier", MON, 8, T1, math.nan),
                    ("Pier", MON, 12, T2, 20.0),
                    ("Pier", MON, 13, T2, -50.0),
                ],
            ),
        },
        "threshold int, alert_count long, alerted_site_days long, judged_count long, worsened_count long",
        [
            (10, 3, 2, 2, 1),
            (20, 2, 2, 1, 1),
            (30, 2, 2, 1, 1),
            *((threshold, 1, 1, 0, 0) for threshold in (50, 75, 100)),
        ],
    ),
    Example(
        analysis.forecast_jump_reversals,
        {
            "predictions": (
                FORECAST_COLUMNS,
                *(
                    ("Pier", MON, n, T1)
                    for n in (100, "150.01", None, "110.01", 110, 165, 0, 5)
                ),
            )
        },
        "id long, restaurant string, forecast_date date, created_at timestamp_ntz, before_gross amount,"
        " total_gross amount, reverted_at timestamp_ntz, versions_until_reverted long",
        [
            (2, "Pier", MON, T1, 100, "150.01", T1, 2),
            (7, "Pier", MON, T1, 165, 0, None, None),
        ],
    ),
    Example(
        analysis.effective_forecast,
        {
            "predictions": (
                FORECAST_COLUMNS,
                *[
                    ("Pier", MON, 4, T2),
                    ("Pier", MON, 5, T2),
                    ("Pier", TUE, 6, T2),
                    ("Pier", WED, 7, T1),
                ],
            ),
            "user_predictions": (
                FORECAST_COLUMNS,
                *[
                    ("Pier", MON, 3, T2),
                    ("Pier", MON, 0, T2),
                    ("Pier", TUE, 2, T1),
                    ("Pier", WED, None, T3),
                ],
            ),
        },
        "restaurant string, forecast_date date, model_gross total, user_gross amount, effective_gross total,"
        " origin string, model_is_newer boolean",
        [
            ("Pier", MON, 9, 0, 0, "user", False),
            ("Pier", TUE, 6, 2, 2, "user", True),
            ("Pier", WED, 7, None, 7, "model", False),
        ],
    ),
    Example(
        analysis.override_value_added,
        {
            "sales_data": (SALES_COLUMNS, ("Pier", MON, 10)),
            "predictions": (
                FORECAST_COLUMNS,
                ("Pier", MON, 2, T2),
                ("Pier", MON, 3, T2),
                ("Pier", MON, 10, T3),
            ),
            "user_predictions": (
                FORECAST_COLUMNS,
                ("Pier", MON, 9, T2),
                ("Pier", MON, 9, T1),
                ("Pier", MON, 9, None),
            ),
        },
        "id long, restaurant string, forecast_date date, user_gross amount, model_gross total, actual total,"
        " value_added total",
        [
            (1, "Pier", MON, 9, 5, 10, 4),
            (2, "Pier", MON, 9, None, 10, None),
            (3, "Pier", MON, 9, None, 10, None),
        ],
    ),
    Example(
        analysis.opening_hours_conflicts,
        {
            "opening_hours": (
                RULE_COLUMNS,
                *[
                    (1, 0, 9, 17, MON, None),
                    (1, 0, 9, 18, TUE, march(9)),
                    (1, 0, 9, None, TUE, march(17)),
                ],
                *[(1, 0, 9, None, march(17), None), (2, 0, 1, 2, MON, None)],
            )
        },
        "first_id long, second_id long, restaurant_id long, day_of_week int, first_day date, conflict_days long",
        [(1, 3, 1, 0, march(10), 2), (1, 4, 1, 0, march(17), None)],
    ),
    Example(
        analysis.forecast_calendar_mismatches,
        {
            "restaurants": PIER,
            "opening_hours": (
                RULE_COLUMNS,
                *((1, weekday, 0, 0, MON, "2025-04-02") for weekday in range(7)),
                *[(1, 4, 9, 17, MON, None), (1, 5, 9, 25, TUE, None)],
            ),
            "predictions": (
                FORECAST_COLUMNS,
                *(
                    ("Pier", march(day), gross, T1)
                    for day, gross in [(21, 0), (22, 1), (28, 1)]
                ),
            ),
        },
        "restaurant string, forecast_date date, issue string, rule_id long, forecast total",
        [
            ("Pier", march(21), "open_without_forecast", 8, 0),
            ("Pier", march(22), "closed_with_forecast", 6, 1),
            ("Pier", "2025-04-03", "no_hours", None, None),
        ],
    ),
    Example(
        analysis.hours_change_forecast_impact,
        {
            "restaurants": PIER,
            "opening_hours": (
                RULE_COLUMNS,
                (1, 4, 9, 17, MON, march(21)),
                (1, 5, 9, 18, march(29), None),
            ),
            "opening_hours_baseline": (
                f"id {RULE_COLUMNS}",
                (1, 1, 4, 9, 17, MON, None),
                (1, 1, 4, 8, 20, MON, None),
            ),
            "predictions": (FORECAST_COLUMNS, ("Pier", march(28), 5, T1)),
        },
        "restaurant string, forecast_date date, old_start_hour int, old_end_hour int, new_start_hour int,"
        " new_end_hour int, forecast total",
        [
            ("Pier", march(28), 9, 17, None, None, 5),
            ("Pier", march(29), None, None, 9, 18, None),
        ],
    ),
    Example(
        analysis.sales_outside_opening_hours,
        {
            "restaurants": PIER,
            "opening_hours": (
                RULE_COLUMNS,
                (1, 0, 18, 2, "2020-01-01", None),
                (1, 0, 9, 9, march(10), march(10)),
            ),
            "sales_data": (
                f"{SALES_COLUMNS} sold_at",
                *[
                    ("Pier", MON, 1, f"{MON} 17:59:59"),
                    ("Pier", MON, 2, f"{MON} 18:00"),
                    ("Pier", MON, 16, None),
                ],
                *[
                    ("Pier", MON, 4, f"{TUE} 01:59:59"),
                    ("Pier", MON, 8, f"{TUE} 02:00"),
                    ("Pier", TUE, 1, T1),
                ],
                *[
                    ("Pier", march(10), None, f"{march(10)} 19:00"),
                    ("Pier", march(17), 1, f"{march(17)} 19:00"),
                ],
            ),
        },
        "restaurant string, gastronomic_day date, rule_id long, judged_lines long, outside_lines long,"
        " outside_net total",
        [("Pier", MON, 1, 4, 2, 9), ("Pier", march(10), 2, 1, 1, None)],
    ),
    Example(
        analysis.missing_sales_days,
        {
            "restaurants": PIER,
            "opening_hours": (
                RULE_COLUMNS,
                (1, 0, 9, 17, MON, None),
                (1, 1, 9, 9, MON, None),
            ),
            "sales_data": (
                SALES_COLUMNS,
                ("Pier", march(10), None),
                ("Pier", "2031-01-01", 1),
            ),
        },
        "restaurant string, gastronomic_day date, previous_sales_day date, next_sales_day date",
        [("Pier", MON, None, march(10)), ("Pier", march(17), march(10), "2031-01-01")],
    ),
    Example(
        analysis.late_sales_restatement,
        {
            "sales_data": (
                f"{SALES_COLUMNS} created_at",
                *[
                    ("Pier", MON, 1, None),
                    ("Pier", MON, 2, f"{TUE} 04:15"),
                    ("Pier", MON, 1, f"{TUE} 04:15:00.000001"),
                ],
                *[
                    ("Pier", TUE, None, f"{THU} 00:00"),
                    ("Pier", WED, 5, f"{THU} 00:00"),
                ],
            )
        },
        "restaurant string, gastronomic_day date, late_lines long, reported_net total, final_net total,"
        " restated_pct double, settled_at timestamp_ntz",
        [
            ("Pier", MON, 1, 3, 4, 25.0, f"{TUE} 04:15:00.000001"),
            ("Pier", TUE, 1, 0, 0, None, f"{THU} 00:00"),
        ],
    ),
    Example(
        analysis.sales_outlier_days,
        {
            "sales_data": (
                SALES_COLUMNS,
                *(
                    (name, day, amount)
                    for name, amounts in {
                        "Pier": [3, 9, 10, 11, 12, 19],
                        "Loft": [9, 10, 11, 12, 99, None],
                    }.items()
                    for day, amount in zip(
                        ["2025-02-24", *map(march, range(3, 32, 7))],
                        amounts,
                        strict=True,
                    )
                ),
            )
        },
        "restaurant string, gastronomic_day date, actual total, median_net double, mad_net double, score double",
        [("Pier", march(31), 19, 10.5, 1.5, 17 / 3)],
    ),
    Example(
        analysis.forecast_run_outages,
        {
            "predictions": (
                "restaurant created_at",
                *(("Pier", f"{march(day)} 23:59") for day in (14, 15, 18, 21)),
            ),
            "type_predictions": (
                "restaurant created_at",
                ("Pier", f"{march(20)} 00:00"),
                ("Loft", None),
            ),
        },
        "family string, restaurant string, first_missed date, last_missed date, missed_days int, ongoing boolean",
        [
            ("daily", "Pier", march(16), march(17), 2, False),
            ("daily", "Pier", march(19), march(20), 2, True),
        ],
    ),
    Example(
        analysis.watch_list_coverage,
        {
            "watch_list": (
                "ord restaurant",
                (5, "Åsen"),
                (2, "Åsen"),
                (3, "åsen"),
                (9, "Loft"),
            ),
            "restaurants": ("restaurant_name", ("Åsen",), ("Åsen",)),
            "sales_data": ("restaurant", ("Åsen",), (" ÅSEN ",), ("Åsen\t",), (None,)),
            "predictions": ("restaurant", ("åsen",)),
        },
        "restaurant string, ord long, times_listed long, registered_ids long, sales_rows long, forecast_rows long,"
        " near_sales_rows long, near_forecast_rows long",
        [
            ("Åsen", 2, 2, 2, 1, 0, 1, 1),
            ("åsen", 3, 1, 0, 0, 1, 2, 0),
            ("Loft", 9, 1, 0, 0, 0, 0, 0),
        ],
    ),
    Example(
        analysis.alert_incident_groups,
        {
            "predictions": (
                "restaurant created_at company percentage_difference",
                *[
                    ("Pier", MON, None, 60.0),
                    ("Pier", TUE, "North", -60.0),
                    ("Loft", TUE, "North", math.nan),
                ],
                *[
                    ("Loft", WED, "North", 50.0),
                    ("Loft", THU, None, 60.0),
                    *[("Mill", MON, None, 60.0)] * 2,
                ],
            )
        },
        "restaurant string, alert_date date, alert_count long, incident_start date, incident_restaurant string,"
        " incident_end date, incident_sites long",
        [
            *(
                (name, day, 1, MON, "Pier", TUE, 2)
                for name, day in [("Pier", MON), ("Pier", TUE), ("Loft", TUE)]
            ),
            ("Loft", THU, 1, THU, "Loft", THU, 1),
            ("Mill", MON, 2, MON, "Mill", MON, 1),
        ],
    ),
    Example(
        analysis.site_hierarchy_rollup,
        {
            "predictions": (
                "restaurant parent_restaurant created_at",
                *[
                    ("Pier", "Old", T1),
                    ("Pier", "Hub", T1),
                    ("Pier", "Undated", None),
                    ("Solo", "Solo", T1),
                ],
                *[("Ebb", "Flow", T1), ("Flow", "Ebb", T1), ("Tail", "Ebb", T1)],
            ),
            "sales_data": (
                SALES_COLUMNS,
                ("Pier", None, 1),
                ("Hub", MON, 2),
                ("Tail", MON, 4),
            ),
        },
        "restaurant string, parent_restaurant string, root_restaurant string, depth int, subtree_sites long,"
        " subtree_net total",
        [
            *[
                ("Pier", "Hub", "Hub", 1, 1, 1),
                ("Hub", None, "Hub", 0, 2, 3),
                ("Solo", None, "Solo", 0, 1, 0),
            ],
            *[
                ("Ebb", "Flow", None, None, 3, 4),
                ("Flow", "Ebb", None, None, 3, 4),
                ("Tail", "Ebb", None, None, 1, 4),
            ],
        ],
    ),
    Example(
        plans.month_error_backfill,
        {
            "sales_data": (
                f"{SALES_COLUMNS} created_at",
                *[
                    ("Pier", "2025-02-27", 10, None),
                    ("Pier", "2025-02-27", 10, "2025-02-28 04:15:00.000001"),
                ],
                *[("Pier", march(1), 3, None), ("Loft", march(1), 3, None)],
            ),
            "predictions": (
                FORECAST_COLUMNS,
                *[
                    ("Pier", "2025-02-27", 8, T1),
                    *[("Pier", "2025-02-27", 40, "2025-03-01 04:15")] * 2,
                ],
                *[
                    ("Pier", march(1), 2, T1),
                    ("Pier", march(1), 0, f"{MON} 01:00"),
                    ("Loft", march(1), 2, T1),
                ],
            ),
        },
        "run_date date, restaurant string, pair_count long, sales_sum total, prediction_sum total,"
        " avg_pct_difference double",
        [
            ("2025-02-28", "Pier", 1, 10, 8, 25.0),
            (march(1), "Pier", 2, 40, 80, 50.0),
            (march(2), "Pier", 1, 3, 2, 50.0),
        ],
        {"watch": ["Pier", "Pier"]},
    ),
    Example(
        plans.forecast_trend_backfill,
        {
            "predictions": (
                FORECAST_COLUMNS,
                *[
                    ("Pier", march(18), 800, T1),
                    ("Pier", march(18), 801, f"{WED} 04:15"),
                ],
                ("Pier", march(20), 9, None),
            )
        },
        "run_date date, restaurant string, days_compared int, mean_change double, trend string",
        [
            (MON, "Pier", 0, None, "No Data"),
            (TUE, "Pier", 1, 0.0, "Stable"),
            (WED, "Pier", 1, 0.13, "Increasing"),
            (THU, "Pier", 2, 0.065, "Increasing"),
        ],
        {
            "watch": ["Pier"],
            "first_run": date(2025, 3, 3),
            "run_date": date(2025, 3, 6),
        },
    ),
    Example(
        loading.forecast_history_archive,
        {
            "hourly_predictions": (
                f"{FORECAST_COLUMNS} forecast_hour",
                *[
                    ("Pier", MON, 1, T1, None),
                    *[("Pier", MON, 2, T2, None)] * 2,
                    ("Pier", MON, 4, T1, 12),
                ],
                *[
                    ("Pier", MON, 8, None, 12),
                    ("Pier", march(20), 16, T1, 12),
                    ("Pier", march(20), 32, T2, 12),
                ],
                *[
                    ("Loft", MON, 1, f"{march(20)} 00:00", 12),
                    ("Loft", MON, 2, f"{march(20)} 01:00", 12),
                ],
                *[(None, MON, 1, T1, 12), (None, MON, None, T2, 12)],
            )
        },
        "family string, restaurant string, kept_rows long, archived_rows long, kept_gross total, archived_gross total",
        [
            ("hourly", "Pier", 6, 1, 64, 1),
            ("hourly", "Loft", 2, 0, 3, None),
            ("hourly", None, 2, 0, 1, None),
        ],
    ),
    Example(
        models.smoothed_sales_baseline,
        {
            "sales_data": (
                SALES_COLUMNS,
                *[
                    ("Pier", march(3), 0),
                    ("Pier", march(10), 100),
                    ("Pier", march(31), 30),
                    ("Pier", TUE, 7),
                ],
                *[
                    ("Loft", march(3), 10),
                    ("Loft", march(10), 20),
                    ("Loft", march(17), None),
                ],
            )
        },
        "restaurant string, day_of_week int, observations long, alpha double, baseline_net double",
        [
            ("Pier", 0, 3, 0.3, 30.0),
            ("Pier", 1, 1, 0.3, 7.0),
            ("Loft", 0, 2, 0.1, 11.0),
        ],
    ),
    Example(
        models.forecast_calibration_fit,
        build_comparison_tables(
            *(
                ("Pier", march(day), *((7, 10) if day % 2 else (23, 20)))
                for day in range(1, 15)
            ),
            ("Pier", march(15), 99, 0),
            *(("Loft", march(day), day, day) for day in range(1, 14)),
            *(("Mill", march(day), day, 5) for day in range(1, 15)),
        ),
        "restaurant string, training_days long, intercept double, slope double, rmse_before double, rmse_after double",
        [("Pier", 14, -9.0, 1.6, 3.0, 0.0)],
    ),
]


@pytest.fixture(scope="module")
def started(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, because a single example leaves most cores idle."""

    def run_example(example, data_dir):
        for table in SCHEMAS:
            write_source_table(data_dir, table, *example.tables.get(table, [""]))
        result = example.query(spark, data_dir, **example.options)
        return result.dtypes, result.collect()

    selected = [
        item.callspec.params["example"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        example.query: pool.submit(
            run_example, example, str(tmp_path_factory.mktemp("example"))
        )
        for example in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "example", EXAMPLES, ids=lambda example: example.query.__name__
)
def test_query_returns_expected_schema_and_rows(spark, started, example):
    aliases = {"total": "decimal(28,2)", "amount": "decimal(18,2)"}
    columns = map(str.split, example.columns.split(","))
    expected = create_dataframe(
        spark,
        ", ".join(f"{name} {aliases.get(dtype, dtype)}" for name, dtype in columns),
        example.rows,
    )
    dtypes, rows = started[example.query].result()
    assert dtypes == expected.dtypes
    assert_rows(rows, expected)
