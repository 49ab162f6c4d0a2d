"""Reports defined as SQL queries over views of the reconciliation inputs."""

from pyspark.sql import DataFrame, SparkSession

from countercheck.operators.views import query_views
from countercheck.plans.inputs import read_period_end_tables
from countercheck.plans.sql_terms import PERIOD_END_CTES

# Pre-aggregate by KPI and date before joining on KPI, so a hot key does not skew the join.
CONTROL_COUNTS = """
WITH tagged AS (
    SELECT date, kpi, 'baseline' AS origin FROM firsttable
    UNION ALL SELECT date, kpi, 'candidate' FROM secondtable
    UNION ALL SELECT date, kpi, 'critical' FROM reportkpi
    UNION ALL SELECT date, kpi, 'optional' FROM optionalkpifor1dot0),
counted AS (
    SELECT date, kpi,
           count_if(origin = 'baseline') AS baseline, count_if(origin = 'candidate') AS candidate,
           count_if(origin = 'critical') AS critical, count_if(origin = 'optional') AS optional
    FROM tagged GROUP BY date, kpi)
SELECT date AS kpi_date, sum(baseline) AS baseline_rows, sum(candidate) AS candidate_rows,
       sum(critical) AS critical_rows, sum(optional) AS optional_rows,
       sum(if(listed, candidate, 0)) AS listed_candidate_rows,
       sum(if(candidate = 0 OR date IS NULL, critical, 0)) AS critical_unmatched_rows
FROM counted LEFT JOIN (SELECT DISTINCT kpi, true AS listed FROM reportskpitable) USING (kpi)
GROUP BY date"""


def sql_over_views(
    spark: SparkSession, tables: str, statement: str = CONTROL_COUNTS
) -> DataFrame:
    """Run a SQL statement against the five views. Defaults to control counts per date."""
    return query_views(*read_period_end_tables(spark, tables), statement)


SQL_OVER_VIEWS_SQL = f"""
WITH {PERIOD_END_CTES},
counted(kpi_date, kind) AS (
    SELECT kpi_date, 'baseline' FROM baseline
    UNION ALL SELECT kpi_date, 'candidate' FROM candidate
    UNION ALL SELECT kpi_date, status FROM classified
    UNION ALL SELECT kpi_date, 'listed' FROM candidate SEMI JOIN reports USING (kpi)
    UNION ALL SELECT kpi_date, 'unmatched' FROM classified ANTI JOIN candidate USING (kpi, kpi_date)
              WHERE status = 'Critical')
SELECT kpi_date, count(*) FILTER (kind = 'baseline') AS baseline_rows,
       count(*) FILTER (kind = 'candidate') AS candidate_rows,
       count(*) FILTER (kind = 'Critical') AS critical_rows,
       count(*) FILTER (kind = 'Optional') AS optional_rows,
       count(*) FILTER (kind = 'listed') AS listed_candidate_rows,
       count(*) FILTER (kind = 'unmatched') AS critical_unmatched_rows
FROM counted GROUP BY kpi_date"""
