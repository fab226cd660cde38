"""Test helpers for comparing results and inspecting query plans."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from earshot.session import GROUP_LIMIT_SETTING

# These settings make groups of just a few rows exercise the hot-key code paths.
SPLIT_SMALL_GROUPS = {
    GROUP_LIMIT_SETTING: "7",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


def precompute_test_results(request, run_job):
    """Run ``run_job(name)`` for each selected test that uses the requesting fixture.

    Return the completed futures, keyed by name. Query planning dominates the runtime of tiny
    jobs, so running them concurrently saves minutes.
    """
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, name) for name in sorted(names, reverse=True)
        }


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(data_dir, **dataframes):
    """Return a DuckDB connection with the tables in ``data_dir``, a ``clean_rows`` view and the given DataFrames."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    connection.execute(
        "CREATE VIEW clean_rows AS SELECT DISTINCT * FROM user_scrobbles "
        "WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0"
    )
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


def scalar(connection, sql):
    return connection.sql(sql).fetchall()[0][0]


def collect_sorted_rows(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return _to_sorted_rows(df.toArrow())


def assert_matches_sql(df, connection, sql):
    actual = df.toArrow()
    expected = pa.table(connection.sql(sql))
    assert actual.column_names == expected.column_names
    assert_same_rows(_to_sorted_rows(actual), _to_sorted_rows(expected))


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def collect_factor_matrix(factors_df):
    """Return the sorted ids and corresponding factor matrix for a model's users or items."""
    rows = sorted(factors_df.select(factors_df.columns[0], "features").collect())
    return np.array([row[0] for row in rows]), np.array([row[1] for row in rows])


def final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df):
    """Count the rows output by the plan's Parquet scans, after page skipping and before any filter."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (replanned_df := df.select("*")).collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "Scan parquet" in leaves.apply(i).nodeName()
    ]
    assert scans
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def sum_shuffle_metric(df, metric="dataSize"):
    """Sum a metric over all shuffle exchanges in the plan. Defaults to uncompressed bytes."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (replanned_df := df.select("*")).collect()
    nodes = [replanned_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


def _to_sorted_rows(table):
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row):
    return [
        (value is None, value) for value in row if not isinstance(value, (float, list))
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _is_close(list(actual.items()), list(expected.items()), tolerance)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected
