"""Test helpers for inspecting the physical plan of a DataFrame."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

_ACTIONS = {
    ClassicDataFrame: ["checkpoint", "collect", "count", "isEmpty", "toArrow"],
    DataFrameWriter: ["parquet", "csv"],
}


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output, which includes the final executed plan once an action has run."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), mode
    )


@contextmanager
def inspecting_actions(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``inspect`` on each DataFrame before the block writes, checkpoints or fetches results from it."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            inspect(target._df if isinstance(target, DataFrameWriter) else target)
            return action(target, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in _ACTIONS.items():
            for name in method_names:
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield


def count_table_scans(job: Callable[[], DataFrame]) -> Counter:
    """Count the planned scans of each Parquet table across a job's actions, including collecting its result."""
    scans = Counter()

    def record_scans(df: DataFrame) -> None:
        scans.update(
            re.findall(
                r"Location: .*/(\w+)\.parquet\]",
                get_query_plan(df.select("*"), "formatted"),
            )
        )

    with inspecting_actions(record_scans):
        job().collect()
    return scans


class ShuffleMetrics(NamedTuple):
    """The columns, row count and number of output partitions of one shuffle."""

    columns: list[str]
    rows: int
    tasks: int


def collect_shuffle_metrics(job: Callable[[], object]) -> list[ShuffleMetrics]:
    """Collect metrics for every shuffle in a job by executing each of its plans one extra time."""
    shuffles = []

    def visit(node: JavaObject) -> None:
        name = node.nodeName()
        if name == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append(
                ShuffleMetrics(
                    list(node.schema().fieldNames()),
                    records_written,
                    node.numPartitions(),
                )
            )
        if name == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        if name.endswith("QueryStage"):
            visit(node.plan())
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def record_shuffles(df: DataFrame) -> None:
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        visit(execution.executedPlan())

    with inspecting_actions(record_shuffles):
        job()
    return shuffles


def count_shuffled_rows(shuffles: list[ShuffleMetrics], column: str) -> int:
    """Return the total row count of all shuffles that include ``column``."""
    return sum(shuffle.rows for shuffle in shuffles if column in shuffle.columns)


def assert_scalable(rows: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join, scalar Python UDF or single-partition sort."""
    plan = get_query_plan(rows)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan
    ), plan
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan), plan
