"""Estimates and samples of the period-end reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from countercheck.operators import estimates
from countercheck.plans.inputs import (
    build_period_end_reconciliation,
    read_period_end_tables,
)
from countercheck.sources.tables import PERIOD_END_FACT_TABLES, read_tables


def approx_kpi_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct KPI count per domain, for each system and for both combined."""
    return estimates.estimate_kpi_coverage(
        *read_tables(spark, tables, *PERIOD_END_FACT_TABLES)
    )


def approx_deviation_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate deviation percentiles per status to show the distribution underlying the bands."""
    return estimates.estimate_deviation_quantiles(
        build_period_end_reconciliation(spark, tables).pairs()
    )


def sampled_red_share(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the share of red KPIs per status from a 10% sample of KPI names."""
    return estimates.sampled_red_share(*read_period_end_tables(spark, tables))


def review_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Return a deterministic sample of 50 pairs per status and band for manual review."""
    return estimates.sample_for_review(
        build_period_end_reconciliation(spark, tables).pairs()
    )
