"""Helpers for running NumPy code on Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillwatch.session import new_temp_dir, get_shuffle_partitions
from tillwatch.sources.files import FileSystem

Batches = Iterable[pa.RecordBatch]

# One array or list per output column, in schema order.
Columns = Sequence

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 500

_ship_lock = Lock()


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``transform`` to the Arrow batches of each partition."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_transform(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply_transform, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each group. The caller must bound the group size.

    Groups are expensive to process relative to their size, so their partitions are not coalesced by size.
    """
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_transform(group: pa.Table) -> pa.Table:
        return pa.table(list(transform(group)), schema=arrow_schema)

    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(apply_transform, schema)
    )


def map_column(
    column: Column, transform: Callable[[pa.Array], Sequence], result_type: str
) -> Column:
    """Apply ``transform`` to each batch of ``column`` as an Arrow UDF. It must return one value per row."""
    _ship_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_transform(values: pa.Array) -> pa.Array:
        return pa.array(transform(values), arrow_type)

    return arrow_udf(apply_transform, result_type)(column)


def batch_rows(
    rows: Iterable[tuple], size_of: Callable[[tuple], int] = lambda row: 0
) -> Iterator[Columns]:
    """Group rows into columnar batches of a few megabytes. ``size_of`` returns the byte size of a row's large values."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_BYTES + size_of(row)
        if buffered_bytes >= _BATCH_BYTES:
            yield list(zip(*buffer, strict=True))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(zip(*buffer, strict=True))


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed.

    Skipped if the package was imported from an archive, which ``spark-submit`` has already distributed.
    """
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    archive_name = f"{package_dir.name}.zip"
    with _ship_lock:
        if not package_dir.is_dir() or any(
            path.endswith(f"/{archive_name}") for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_temp_dir(spark, 'library')}/{archive_name}"
        filesystem = FileSystem(spark, path)
        filesystem.create(path, buffer.getvalue())
        sc.addPyFile(filesystem.qualified(path))
