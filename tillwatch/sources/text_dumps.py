"""Read a directory of raw text files as the ``prediction_feed`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from tillwatch.operators.numbering import number_rows
from tillwatch.operators.skew import lookup


def read_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines and number them consecutively across files, in file name order.

    ``line_no`` shifts when a new file sorts before existing ones. ``file_line``, the line number within a file,
    is stable and identifies a line together with ``file_name``. Large files are split across tasks.
    """
    lines_df = spark.read.text(folder).select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_block"),
        col("value").alias("raw_line"),
    )
    numbered_df = number_rows(
        lines_df, ["file_name", "file_block_start", "place_in_block"], "line_no"
    )
    file_offsets_df = numbered_df.groupBy("file_name").agg(
        (F.min("line_no") - 1).alias("lines_before")
    )
    file_line = (col("line_no") - col("lines_before")).alias("file_line")
    return lookup(numbered_df, file_offsets_df, ["file_name"]).select(
        "line_no", "file_name", "raw_line", file_line
    )
