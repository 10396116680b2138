"""Helpers for building small DataFrames from literals. Dates, timestamps and decimals may be given as strings."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.sources.folder import table_path
from tillwatch.sources.schemas import SCHEMAS

_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def create_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(
            struct, [dict(zip(struct.names, row, strict=True)) for row in rows]
        ),
        struct,
    )


def create_source_table(
    spark: SparkSession, table: str, columns: str, *rows: Sequence
) -> DataFrame:
    """Create a source table with only the given columns populated. ``id`` defaults to the row number."""
    return spark.createDataFrame(
        _build_source_rows(table, columns, rows), SCHEMAS[table]
    )


def write_source_table(
    data_dir: str, table: str, columns: str, *rows: Sequence
) -> None:
    """Write the table that ``create_source_table`` would build to ``data_dir`` as a single Parquet file."""
    pq.write_table(
        _build_source_rows(table, columns, rows), table_path(data_dir, table)
    )


def stringify_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order, converting dates, timestamps and decimals to strings."""

    def format_value(value: object) -> object:
        return str(value) if isinstance(value, date | Decimal) else value

    return [
        tuple(map(format_value, row))
        for row in df.select(*(columns or df.columns)).collect()
    ]


def _build_source_rows(table: str, columns: str, rows: Sequence[Sequence]) -> pa.Table:
    records = [
        {"id": row_id} | dict(zip(columns.split(), row, strict=True))
        for row_id, row in enumerate(rows, 1)
    ]
    return _to_arrow_table(SCHEMAS[table], records)


def _to_arrow_table(schema: StructType, records: list[dict]) -> pa.Table:
    def parse_value(value: object, data_type: DataType) -> object:
        parser = _PARSERS.get(type(data_type))
        return parser(str(value)) if parser and value is not None else value

    rows = [
        {
            field.name: parse_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in records
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
