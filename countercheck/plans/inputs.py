"""Shared helpers for loading report inputs from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from countercheck.operators.daily import daily_values
from countercheck.operators.reconciliation import Reconciliation
from countercheck.sources.tables import (
    DAILY_FACT_TABLES,
    PERIOD_END_FACT_TABLES,
    read_tables,
)


def read_period_end_tables(spark: SparkSession, tables: str) -> list[DataFrame]:
    """Read the period-end baseline and candidate tables and the report KPI list."""
    return read_tables(spark, tables, *PERIOD_END_FACT_TABLES, "report_kpis")


def build_period_end_reconciliation(spark: SparkSession, tables: str) -> Reconciliation:
    """Build a `Reconciliation` from the period-end tables."""
    return Reconciliation(*read_period_end_tables(spark, tables))


def load_daily_values(spark: SparkSession, tables: str) -> DataFrame:
    """Load baseline and candidate values per KPI and day."""
    return daily_values(*read_tables(spark, tables, *DAILY_FACT_TABLES))
