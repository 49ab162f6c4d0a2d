"""Temporary views for running ad hoc SQL queries on reconciliation inputs."""

import threading

from pyspark.sql import DataFrame

from countercheck import rules
from countercheck.operators.reconciliation import classify

# Temp views are session-scoped, so a query must resolve them before another thread replaces them.
_VIEW_LOCK = threading.Lock()


def create_views(
    baseline: DataFrame, candidate: DataFrame, report_kpis: DataFrame
) -> None:
    """Register the five temporary views in `rules.VIEWS`, using export headers as column names.

    The three input views retain duplicates. The critical and optional baseline views are
    deduplicated.
    """
    inputs = {"baseline": baseline, "candidate": candidate, "reports": report_kpis}
    classified = classify(baseline, report_kpis)
    for view_name, (export_kind, status) in rules.VIEWS.items():
        df = (
            classified.filter(f"status = '{status}'") if status else inputs[export_kind]
        )
        headers = rules.EXPORT_HEADERS[export_kind]
        df.select(*headers).toDF(*headers.values()).createOrReplaceTempView(view_name)


def query_views(
    baseline: DataFrame, candidate: DataFrame, report_kpis: DataFrame, query: str
) -> DataFrame:
    """Register the inputs as temporary views and run a Spark SQL query against them."""
    with _VIEW_LOCK:
        create_views(baseline, candidate, report_kpis)
        return baseline.sparkSession.sql(query)
