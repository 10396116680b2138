"""Small synthetic source tables with a high density of edge cases.

Values are sampled from short lists, so ties, duplicates, nulls, zeros and values exactly on a
threshold or cutoff all occur frequently.
"""

import math
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.sources.folder import table_path
from tillwatch.sources.schemas import SCHEMAS, SLOT_FAMILIES

FREQUENT_NAMES = ["Pier", 'Åsen, "Annex"', "Loft"]
NAMES = [
    *FREQUENT_NAMES * 6,
    "pier",
    "Pier ",
    "",
    "Trial Kitchen A",
    "\U0001f355 Hut",
    "Ａ Hut",
    "Mill",
    "Quay",
    None,
]
AMOUNTS = [
    "0",
    "-20",
    "0.01",
    "8",
    "8.01",
    "50",
    "90",
    "100",
    "100",
    "110",
    "110.01",
    "150",
    "150.01",
    "400",
    None,
]
PERCENTAGES = [
    0.0,
    10.0,
    20.5,
    50.0,
    -50.0,
    50.01,
    -50.01,
    100.0,
    300.0,
    math.nan,
    math.inf,
    None,
]
TIMES = [
    time(0),
    time(1, 1),
    time(1, 1, 0, 1),
    time(1, 6),
    time(2, 30),
    time(4, 15),
    time(4, 15, 0, 1),
    time(4, 20, 0, 2),
    time(12),
    time(22),
    time(23, 59, 59, 999_999),
]
CATEGORIES = ["Food", "Drink", "drink", "", None]
COMMENTS = [
    None,
    "",
    " ",
    "rain",
    '"no", twice',
    "a\nb",
    "a\r\nb\r",
    "back\\slash\\",
    "\ttab ",
    "#1 \U0001f642",
    '""',
]
EDGE_CASE_DATES = [
    date(1500, 3, 1),
    date(1969, 12, 31),
    date(2024, 11, 30),
    date(2024, 12, 1),
    date(2026, 1, 1),
]

# Synthetic feed lines, each covering a different malformed input or valid boundary case.
EDGE_CASE_LINES = [
    None,
    "",
    "\t\t\t",
    "forecast_date\trestaurant\ttotal_gross\tcreated_at",
    "2025-03-21\tPier\t1\t2025-03-20 01:00:00\t",
    "2025-02-29\tPier\t1\t2025-03-20 01:00:00",
    "0000-01-01\tPier\t1\t2025-03-20 01:00:00",
    "0001-01-01\t Pier\t-0\t9999-12-31 23:59:59.999999",
    "1582-10-10\tPier\t9999999999999999.99\t1582-10-10 00:00:00.5",
    "2025-3-21\tPier\t1\t2025-03-20 01:00:00",
    "2025-03-21\t\t1\t2025-03-20 01:00:00",
    *(
        f"2025-03-21\tPier\t{text}\t2025-03-09 02:30:00"
        for text in ("", "1,5", "1.", ".5", "1.234", "+1", "1e3", "٣")
    ),
    *(
        f"2025-03-21\tPier\t1\t2025-03-20{suffix}"
        for suffix in ("", " 24:00:00", " 01:00:60", "T01:00:00", " 01:00:00\n")
    ),
]


def write_parquet_table(data_dir: str, table: str, rows: list[dict]) -> None:
    """Write rows to a source table as a single Parquet file. Omitted columns are null."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])),
        table_path(data_dir, table),
    )


def write_edge_case_tables(data_dir: str, seed: int = 0) -> None:
    """Generate all source tables and write them to ``data_dir``."""
    for table, rows in _TestDataGenerator(seed).tables().items():
        write_parquet_table(data_dir, table, rows)


class _TestDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        predictions = self.numbered([self.version() for _ in range(1500)])
        rules = self.numbered([self.rule() for _ in range(200)])
        restaurant_names = [*FREQUENT_NAMES, "Pier", "", "Mill", "Planned", None]
        watch_list_names = [
            "Loft",
            "Pier",
            "Unknown",
            "Loft",
            "",
            "PIER",
            "Mill",
            "\U0001f355 Hut",
            FREQUENT_NAMES[1],
        ]
        return {
            "sales_data": self.sales(),
            "predictions": predictions,
            **{
                family.table: self.slot_forecasts(family.slot)
                for family in SLOT_FAMILIES
            },
            "user_predictions": self.numbered(
                [
                    self.forecast() | {"comment_text": self.pick(COMMENTS)}
                    for _ in range(500)
                ]
            ),
            "opening_hours": rules,
            "opening_hours_baseline": self.baseline(rules),
            "restaurants": [
                {"id": row_id, "restaurant_name": name}
                for row_id, name in enumerate(restaurant_names)
            ],
            "watch_list": [
                {"ord": 3 * index - 4, "restaurant": name}
                for index, name in enumerate(watch_list_names)
            ],
            "prediction_feed": self.feed(predictions),
        }

    def numbered(self, rows: list[dict]) -> list[dict]:
        """Add 10% duplicate rows, shuffle, and assign unique ids."""
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return [row | {"id": row_id} for row_id, row in enumerate(rows, start=-5)]

    def or_none(self, value: object) -> object:
        return None if self.random.random() < 0.05 else value

    def day(self) -> date:
        if self.random.random() < 0.005:
            return self.pick(EDGE_CASE_DATES)
        return date(2025, 1, 28) + timedelta(self.random.randrange(68))

    def moment(self, day: date, *day_offsets: int) -> datetime | None:
        return self.or_none(
            datetime.combine(day + timedelta(self.pick(day_offsets)), self.pick(TIMES))
        )

    def amount(self) -> Decimal | None:
        text = self.pick(AMOUNTS)
        return text and Decimal(text)

    def forecast(self) -> dict:
        day = self.day()
        return {
            "restaurant": self.pick(NAMES),
            "forecast_date": self.or_none(day),
            "total_gross": self.amount(),
            "created_at": self.moment(
                max(day, date(2024, 11, 1)), -15, -14, -3, -1, -1, -1, 0, 0, 1
            ),
        }

    def version(self) -> dict:
        return self.forecast() | {
            "company": self.pick(["North", "South", "East", "", None]),
            "parent_restaurant": self.pick([*NAMES, "Holding"]),
            "percentage_difference": self.pick(PERCENTAGES + [0.0] * 20),
        }

    def slot_forecasts(self, slot: str) -> list[dict]:
        values = [0, 1, 4, 12, 25, None] if slot == "forecast_hour" else CATEGORIES
        return self.numbered(
            [self.forecast() | {slot: self.pick(values)} for _ in range(400)]
        )

    def sale(self) -> dict:
        day = min(self.day(), date(2025, 3, 21))
        return {
            "id": self.random.randrange(1000),
            "restaurant": self.pick(NAMES),
            "gastronomic_day": self.or_none(day),
            "total_net": self.amount(),
            "sold_at": self.moment(day, -1, 0, 0, 0, 1, 3),
            **{
                slot: self.pick(CATEGORIES)
                for slot in ("supergroup", "product_group", "order_type")
            },
            "created_at": self.moment(day, 0, 1, 1, 2, 20),
        }

    def sales(self) -> list[dict]:
        rows = [self.sale() for _ in range(900)]
        redelivered = [
            row | {"created_at": self.moment(self.day(), 0)}
            for row in self.random.choices(rows, k=100)
        ]
        return self.random.sample(rows + rows[:60] + redelivered, k=len(rows) + 160)

    def rule(self) -> dict:
        start = self.pick([date(2024, 1, 1), self.day(), self.day()])
        return {
            "restaurant_id": self.or_none(self.pick([0, 0, 0, 1, 2, 3, 4, 6, 7, 99])),
            "start_hour": self.pick([0, 4, 12, 12, 25, None]),
            "end_hour": self.pick([0, 1, 12, 22, 22, None]),
            "start_date": self.or_none(start),
            "end_date": self.pick(
                [
                    None,
                    date(9999, 12, 31),
                    *(start + timedelta(days) for days in (-1, 0, 6, 30)),
                ]
            ),
            "day_of_week": self.or_none(self.random.randrange(8)),
        }

    def baseline(self, rules: list[dict]) -> list[dict]:
        modified = [rule | {"end_hour": 23} for rule in rules[150:180]]
        return (
            rules[:160]
            + rules[:10]
            + modified
            + [self.rule() | {"id": 1000 + n // 2} for n in range(30)]
        )

    def feed(self, predictions: list[dict]) -> list[dict]:
        versions = [
            *predictions[:80],
            *(row | {"total_gross": self.amount()} for row in predictions[60:140]),
        ]
        fields = ("forecast_date", "restaurant", "total_gross", "created_at")
        lines = [
            "\t".join("" if row[field] is None else str(row[field]) for field in fields)
            for row in [*versions, *(self.forecast() for _ in range(80))]
        ]
        return [
            {
                "line_no": line_no,
                "file_name": f"dump-{line_no // 50}.tsv",
                "raw_line": line,
            }
            for line_no, line in enumerate(lines + EDGE_CASE_LINES, start=1)
        ]
