"""Test helpers for comparing tables and running SQL on a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lonepine.plans.common_sql import CLEAN_BARS_SQL
from lonepine.session import BROADCAST_BYTES, ROWS_PER_TASK

SMALL_TASKS_CONF = {ROWS_PER_TASK: "150"}
NO_BROADCAST_CONF = {BROADCAST_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def read_clean_bars_pandas(data_dir: str) -> pd.DataFrame:
    """Read the clean daily bars, ordered by bar_id, without using Spark."""
    return run_sql(
        f"SELECT * FROM {CLEAN_BARS_SQL} ORDER BY bar_id", data_dir
    ).to_pandas()


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_selected_jobs(request, spark, data_dir):
    """Run the selected tests' jobs concurrently, since each one barely saturates a core."""
    selected = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(6) as executor:
        return {
            job: executor.submit(lambda job=job: job(spark, data_dir).toArrow())
            for job in (item.callspec.params["job"] for item in selected)
        }


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df, run_sql(sql, data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual = _to_sorted_arrow(actual)
    expected = _to_sorted_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance / 10, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def count_rows_on_disk(folder: Path | str) -> int:
    """Count the rows in all Parquet files under a folder, including unreferenced files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_scan_metrics(df: DataFrame, column: str = "") -> dict[str, int]:
    """Execute the query and count the files and rows read by scans that output the column."""
    counts = {"files": 0, "rows": 0}
    for node in _iter_executed_nodes(df, "FileSourceScanExec"):
        if column in node.output().toString():
            counts["files"] += node.metrics().apply("numFiles").value()
            counts["rows"] += node.metrics().apply("numOutputRows").value()
    return counts


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and count the shuffle records written."""
    shuffles = _iter_executed_nodes(df, "ShuffleExchangeExec")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def _iter_executed_nodes(df: DataFrame, target_type: str) -> Iterator:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        children = node.children()
        stack += map(children.apply, range(children.size()))
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type == target_type:
            yield node


def _to_sorted_arrow(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    fields = [
        (
            field.name,
            (
                pa.timestamp("us", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    # Sort by floating-point columns last, so that rounding errors rarely affect row order.
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
