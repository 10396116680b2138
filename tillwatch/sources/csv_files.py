"""Read and write spreadsheet-compatible CSV files that round-trip losslessly.

Quoting follows RFC 4180. Nulls are written as empty fields and empty strings as a pair of quotes.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, failing on any record that does not match the schema.

    Spark substitutes ``nullValue`` for empty fields, then converts every field equal to it to null. The
    default would also match quoted empty strings, so a random sentinel is used instead.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        folder, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
