"""Test helpers for building small tables, running SQL queries and comparing results."""

import datetime
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from countercheck.scale.skew import MIN_SLICE_ROWS_SETTING
from countercheck.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def require_dataset_dir(scale: str) -> str:
    """The folder of the given tables at a scale. Tests that need it are skipped without it."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR does not name the folder of the given tables")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def create_large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session with a low salting threshold and no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def submit_parametrized_runs(
    request: pytest.FixtureRequest, run_case: Callable[..., object]
) -> dict[tuple, Future]:
    """Call `run_case` with the parameters of each selected test in the module that uses the fixture.

    Tiny Spark jobs leave most cores idle, so the cases run concurrently. Each test then gets its
    result or exception from the future keyed by its parameters.
    """
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    dependent_items = (
        item for item in module_items if request.fixturename in item.fixturenames
    )
    cases = {tuple(item.callspec.params.values()) for item in dependent_items}
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_case, *case) for case in sorted(cases)}


@contextmanager
def work_done(spark: SparkSession, folder: Path) -> Iterator[dict[str, int]]:
    """Collect task metrics for the Spark jobs that run inside the `with` block.

    The yielded dict is populated on exit with `read` (input rows), `shuffled` (shuffle rows
    written) and `shuffled_bytes`. The metrics come from an event log written to `folder`, which
    must not exist yet.
    """
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        log_conf.set(f"spark.eventLog.{option}", "false")
    folder.mkdir()
    listener_args = "work", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    scheduler = jvm.org.apache.spark.scheduler
    listener = scheduler.EventLoggingListener(
        *listener_args, log_conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.addSparkListener(listener)
    totals = {"read": 0, "shuffled": 0, "shuffled_bytes": 0}
    try:
        yield totals
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "work").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table. `schema` is a DDL string (`name type, ...`) or a known table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from `rows`, filling missing trailing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all known tables to `folder` as Parquet. Any missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a table's rows without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def _normalize_value(value):
    return (
        value.astimezone(datetime.UTC)
        if isinstance(value, datetime.datetime)
        else value
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles may differ by rounding."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert actual.columns == columns, f"{actual.columns} are not {columns}"
    assert_rows_equal(actual, rows)
