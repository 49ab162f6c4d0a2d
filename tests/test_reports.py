"""Tests that reports match their reference SQL and that their physical plans scale."""

import inspect
import threading
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row

from countercheck import rules
from countercheck.plans.catalog import REPORTS
from tests.support import (
    create_large_scale_session,
    assert_rows_equal,
    submit_parametrized_runs,
    run_sql,
)

REFERENCE_QUERIES = {
    name: sql
    for name, report in REPORTS.items()
    if (sql := getattr(inspect.getmodule(report), f"{name.upper()}_SQL", None))
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "Broadcast", "BatchEvalPython")


class Result(NamedTuple):
    frame: DataFrame
    rows: list[Row]
    plans: list[str]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the reports, using a large-scale session on the messy tables to cover all salted paths.

    Physical plans are captured for the final result and every materialized intermediate table.
    """
    thread_state = threading.local()
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        if hasattr(thread_state, "plans"):
            thread_state.plans.append(get_executed_plan(df))
        original_init(writer, df)

    def run_report(name: str, tables: str) -> Result:
        session, thread_state.plans = (
            create_large_scale_session(spark) if tables == "messy" else spark
        ), []
        report_df = REPORTS[name](session, folders[tables])
        return Result(
            report_df,
            report_df.collect(),
            [*thread_state.plans, get_executed_plan(report_df)],
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", capture_plan)
        return submit_parametrized_runs(request, run_report)


def with_numbers_parsed(record: tuple) -> tuple:
    """Parse numeric strings for comparison, since Spark and DuckDB format doubles differently."""
    *text_fields, deviation, status, difference = record
    non_numeric = (None, rules.ABSENT_MARKERS["deviation"])
    numbers = (
        value if value in non_numeric else float(value)
        for value in (deviation, difference)
    )
    return *text_fields, status, *numbers


@pytest.mark.parametrize("tables", ["small", "messy", "nameless", "empty"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_report_matches_reference_sql(results, folders, name, tables):
    report_df, rows, _ = results[name, tables].result()
    columns, expected = run_sql(REFERENCE_QUERIES[name], folders[tables])
    if name == "detail_report":
        rows = map(with_numbers_parsed, rows)
        expected = map(with_numbers_parsed, expected)
    assert report_df.columns == columns
    assert_rows_equal(rows, expected)


@pytest.mark.parametrize("tables", ["messy"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_rows_without_unscalable_operators(results, name, tables):
    _, rows, plans = results[name, tables].result()
    assert rows
    assert [
        operator for operator in UNSCALABLE_OPERATORS if operator in "".join(plans)
    ] == []


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(REPORTS.keys() - REFERENCE_QUERIES.keys()))
def test_report_without_reference_sql_handles_empty_tables(results, name, tables):
    expected_by_report = {
        "approx_kpi_coverage": [(None, 0, 0, 0)],
        "sampled_red_share": [("Critical", 0, 0, None), ("Optional", 0, 0, None)],
    }
    assert_rows_equal(
        results[name, tables].result().rows, expected_by_report.get(name, [])
    )
