"""Tests for schema enforcement, stored tables, atomic publishing and CSV I/O."""

import itertools
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests.building import create_dataframe
from tests.comparing import assert_rows
from tillwatch.session import CHECKPOINT_DIR_CONF, get_checkpoint_dir
from tillwatch.sources import stored
from tillwatch.sources.csv_files import read_csv, write_csv
from tillwatch.sources.files import FileSystem, publishing
from tillwatch.sources.schemas import SchemaError, enforce_schema
from tillwatch.sources.stored import StoredTable
from tillwatch.sources.text_dumps import read_dumps


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, "month string, n long", values)


@pytest.fixture
def open_table(spark, folder):
    return lambda: StoredTable(spark, folder, col("month"))


def test_enforce_schema_requires_declared_columns_and_types(spark):
    extra_column_df = create_dataframe(
        spark, "extra int, restaurant string, ord long", []
    )
    assert enforce_schema(extra_column_df, "watch_list").columns == [
        "ord",
        "restaurant",
    ]
    with pytest.raises(
        SchemaError, match="ord is int, not bigint; column restaurant is missing"
    ):
        enforce_schema(create_dataframe(spark, "ord int", []), "watch_list")


def test_cluster_requires_configured_checkpoint_dir():
    def mock_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            mock_cluster_session({CHECKPOINT_DIR_CONF: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(mock_cluster_session({}))


def test_partition_overwrite_preserves_files_of_other_partitions(open_table, rows):
    open_table().replace(rows(("jan", 1), ("feb", 2), ("mar", 3)))
    january_files = open_table().read(["jan"]).inputFiles()
    open_table().replace(rows(("feb", 20)), ["feb", "mar"])
    assert_rows(open_table().read(), [("jan", 1), ("feb", 20)])
    assert open_table().read(["jan"]).inputFiles() == january_files
    assert sorted(os.path.basename(path) for path in open_table().unused_folders()) == [
        "part=feb",
        "part=mar",
    ]


def test_merge_commits_rows_and_progress_atomically(open_table, rows):
    def sum_by_month(df):
        return df.groupBy("month").agg(F.sum("n").alias("n"))

    open_table().merge(rows(("jan", 1), ("feb", 2)), sum_by_month, progress=0)
    open_table().merge(rows(("feb", 5), ("mar", 7)), sum_by_month, progress=1)
    with pytest.raises(Exception, match="disk full"):
        open_table().merge(
            rows(("jan", 1)).withColumn("n", raise_error("disk full").cast("long")),
            sum_by_month,
            progress=2,
        )

    assert_rows(open_table().read(), [("jan", 1), ("feb", 7), ("mar", 7)])
    assert [commit.progress for commit in open_table().history()] == [0, 1]


def test_stale_writer_cannot_commit(open_table, rows):
    stale_writer = open_table()
    open_table().replace(rows(("jan", 1)))
    with pytest.raises(FileExistsError):
        stale_writer.replace(rows(("jan", 2)))
    assert_rows(open_table().read(), [("jan", 1)])


def test_frequent_appends_trigger_compaction(open_table, rows, monkeypatch):
    monkeypatch.setattr(stored, "MOST_FOLDERS_PER_PART", 2)
    for n in range(5):
        open_table().append(rows(("jan", n)))
    assert_rows(open_table().read(), [("jan", n) for n in range(5)])
    assert len(open_table().commit.folders["jan"]) <= 2


def test_compaction_skips_large_folders_and_other_partitions(
    open_table, rows, monkeypatch
):
    monkeypatch.setattr(stored, "MOST_FOLDERS_PER_PART", 2)
    open_table().append(rows(("feb", 0), *(("jan", n) for n in range(5000))))
    initial_files = set(open_table().read().inputFiles())
    for n in range(3):
        open_table().append(rows(("jan", -n)))
    assert initial_files < set(open_table().read().inputFiles())
    assert (open_table().read().count(), len(open_table().commit.folders["jan"])) == (
        5004,
        2,
    )


def test_empty_table_preserves_schema_and_missing_table_raises(open_table, rows):
    with pytest.raises(FileNotFoundError):
        open_table().read()
    open_table().replace(rows())
    assert open_table().read().dtypes == rows().dtypes
    assert open_table().read().isEmpty()


def test_publishing_is_atomic(spark, folder):
    fs = FileSystem(spark, folder)
    target_dir = f"{folder}/today"
    with publishing(spark, target_dir) as staging_dir:
        fs.create_text(f"{staging_dir}/first", "1")
        assert not fs.exists(target_dir)
    with pytest.raises(InterruptedError), publishing(spark, target_dir) as staging_dir:
        fs.create_text(f"{staging_dir}/second", "2")
        raise InterruptedError
    assert fs.names_in(target_dir) == ["first"]
    with publishing(spark, target_dir) as staging_dir:
        fs.create_text(f"{staging_dir}/third", "3 ø")
    assert fs.names_in(target_dir) == ["third"]
    assert fs.read_text(f"{target_dir}/third") == "3 ø"


def test_dump_lines_are_numbered_in_order_across_files_and_splits(
    spark, tmp_path, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 100, "spark.sql.files.openCostInBytes": 1}
    )
    files = {
        "dump-1.tsv": [f"line\t{n} ø" for n in range(120)],
        "dump-2.tsv": ["first", "", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    expected = [
        (name, line, line_no)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_rows(
        read_dumps(spark, str(tmp_path)),
        [(number, *line) for number, line in enumerate(expected, start=1)],
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, folder):
    fragments = [
        "",
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "\U0001f642",
    ]
    texts = [
        None,
        "x" * 100_000,
        "null",
        *map("".join, itertools.product(fragments, repeat=3)),
    ]
    df = create_dataframe(
        spark,
        "first string, n int, last string",
        [(text, n, text) for n, text in enumerate(texts)],
    )
    write_csv(df, folder)
    assert_rows(read_csv(spark, folder, df.schema), df)


def test_csv_round_trip_preserves_numbers_dates_and_timestamps(spark, folder):
    df = create_dataframe(
        spark,
        "day date, at timestamp_ntz, amount decimal(28,2), share double",
        [
            ("1582-10-10", "2025-03-09 02:30:00.000001", "-0.10", 0.1 + 0.2),
            ("0001-01-01", "9999-12-31 23:59:59.999999", "9" * 26, float("nan")),
            (None, None, None, float("-inf")),
            (None, None, None, None),
        ],
    )
    write_csv(df, folder)
    assert_rows(read_csv(spark, folder, df.schema), df)
