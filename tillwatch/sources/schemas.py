"""Source table schemas and input schema validation."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID_TYPE = LongType()
_INT_TYPE = IntegerType()
_STRING_TYPE = StringType()
_DATE_TYPE = DateType()
_TIMESTAMP_TYPE = TimestampNTZType()
_MONEY_TYPE = DecimalType(18, 2)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


class ForecastFamily(NamedTuple):
    """A type of model forecast, with its table and the column that breaks each day down into slots."""

    name: str
    table: str
    slot: str | None


DAILY = ForecastFamily("daily", "predictions", None)
HOURLY = ForecastFamily("hourly", "hourly_predictions", "forecast_hour")
CATEGORY_FAMILIES = (
    ForecastFamily("supergroup", "supergroup_predictions", "supergroup"),
    ForecastFamily("product_mix", "product_mix_predictions", "product_group"),
    ForecastFamily("type", "type_predictions", "order_type"),
)
SLOT_FAMILIES = (HOURLY, *CATEGORY_FAMILIES)
FAMILIES = (DAILY, *SLOT_FAMILIES)
FAMILY_TABLES = tuple(family.table for family in FAMILIES)


class FactTable(NamedTuple):
    """A fact table and the names of its date and amount columns."""

    table: str
    day: str
    amount: str


FACTS = (
    FactTable("sales_data", "gastronomic_day", "total_net"),
    *(
        FactTable(table, "forecast_date", "total_gross")
        for table in (*FAMILY_TABLES, "user_predictions")
    ),
)
FACT_TABLES = tuple(fact.table for fact in FACTS)
DATABASE_TABLES = (
    *FACT_TABLES,
    "opening_hours",
    "opening_hours_baseline",
    "restaurants",
)
SMALL_TABLES = ("opening_hours", "opening_hours_baseline", "restaurants", "watch_list")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_slot_forecast_schema(**slot_column: DataType) -> StructType:
    return _build_schema(
        id=_ID_TYPE,
        forecast_date=_DATE_TYPE,
        restaurant=_STRING_TYPE,
        **slot_column,
        total_gross=_MONEY_TYPE,
        created_at=_TIMESTAMP_TYPE,
    )


_OPENING_HOURS_SCHEMA = _build_schema(
    id=_ID_TYPE,
    restaurant_id=_ID_TYPE,
    start_hour=_INT_TYPE,
    end_hour=_INT_TYPE,
    start_date=_DATE_TYPE,
    end_date=_DATE_TYPE,
    day_of_week=_INT_TYPE,
)

SCHEMAS = {
    "sales_data": _build_schema(
        id=_ID_TYPE,
        gastronomic_day=_DATE_TYPE,
        restaurant=_STRING_TYPE,
        total_net=_MONEY_TYPE,
        sold_at=_TIMESTAMP_TYPE,
        supergroup=_STRING_TYPE,
        product_group=_STRING_TYPE,
        order_type=_STRING_TYPE,
        created_at=_TIMESTAMP_TYPE,
    ),
    "predictions": _build_schema(
        id=_ID_TYPE,
        forecast_date=_DATE_TYPE,
        restaurant=_STRING_TYPE,
        total_gross=_MONEY_TYPE,
        created_at=_TIMESTAMP_TYPE,
        company=_STRING_TYPE,
        parent_restaurant=_STRING_TYPE,
        percentage_difference=DoubleType(),
    ),
    "hourly_predictions": _build_slot_forecast_schema(forecast_hour=_INT_TYPE),
    "supergroup_predictions": _build_slot_forecast_schema(supergroup=_STRING_TYPE),
    "product_mix_predictions": _build_slot_forecast_schema(product_group=_STRING_TYPE),
    "type_predictions": _build_slot_forecast_schema(order_type=_STRING_TYPE),
    "user_predictions": _build_schema(
        id=_ID_TYPE,
        forecast_date=_DATE_TYPE,
        restaurant=_STRING_TYPE,
        total_gross=_MONEY_TYPE,
        comment_text=_STRING_TYPE,
        created_at=_TIMESTAMP_TYPE,
    ),
    "opening_hours": _OPENING_HOURS_SCHEMA,
    "opening_hours_baseline": _OPENING_HOURS_SCHEMA,
    "restaurants": _build_schema(id=_ID_TYPE, restaurant_name=_STRING_TYPE),
    "watch_list": _build_schema(ord=_ID_TYPE, restaurant=_STRING_TYPE),
    "prediction_feed": _build_schema(
        line_no=_ID_TYPE, file_name=_STRING_TYPE, raw_line=_STRING_TYPE
    ),
}

# Deduplication key: rows that match on these columns are the same sales line, however often it was loaded.
SALES_LINE_COLUMNS = [
    name for name in SCHEMAS["sales_data"].names if name != "created_at"
]


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in order, or raise ``SchemaError`` listing every mismatch."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.select(*SCHEMAS[table].names)
