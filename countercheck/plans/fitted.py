"""Reports from fitted models."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from countercheck.models import bridging, defects, forecast, patterns
from countercheck.plans.inputs import load_daily_values, read_period_end_tables
from countercheck.plans.sql_terms import DAILY_CTES
from countercheck.sources.tables import DAILY_FACT_TABLES, read_table, read_tables

CUTOVER = datetime.date(2025, 3, 25)


def bridging_factors(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a least-squares factor per KPI that scales candidate values to the baseline."""
    return bridging.fit_bridging_factors(load_daily_values(spark, tables))


BRIDGING_FACTORS_SQL = f"""
WITH {DAILY_CTES},
factors AS (
    SELECT kpi, sum(a * b) / sum(b * b) AS factor FROM matched_days
    GROUP BY kpi HAVING count(*) >= 14 AND bool_or(b <> 0))
SELECT kpi, count(*) AS matched_days, factor,
       count(*) FILTER (abs(a - b) <= 0.001 * abs(a)) AS close_before,
       count(*) FILTER (abs(a - factor * b) <= 0.001 * abs(a)) AS close_after
FROM matched_days JOIN factors USING (kpi) GROUP BY kpi, factor"""


def defect_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each KPI's defect probability using a classifier trained on analyst labels."""
    features = defects.build_kpi_features(*read_period_end_tables(spark, tables))
    labels = defects.latest_labels(read_table(spark, tables, "review_verdicts"))
    return defects.score_defects(features, labels)


def deviation_pattern_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster KPIs into six groups by their daily deviation profiles."""
    return patterns.cluster_profiles(
        patterns.deviation_profiles(load_daily_values(spark, tables))
    )


def post_cutover_forecast(
    spark: SparkSession, tables: str, cutover: datetime.date = CUTOVER
) -> DataFrame:
    """Forecast baseline values for the week after cutover."""
    return forecast.forecast_baseline(
        *read_tables(spark, tables, *DAILY_FACT_TABLES), cutover
    )
