"""Migration progress by report and by segment."""

from pyspark.sql import DataFrame, SparkSession

from countercheck.operators import standing
from countercheck.plans.inputs import read_period_end_tables
from countercheck.plans.sql_terms import PERIOD_END_CTES
from countercheck.sources.tables import PERIOD_END_FACT_TABLES, read_tables


def report_readiness(spark: SparkSession, tables: str) -> DataFrame:
    """Return whether each report is ready to migrate, meaning none of its KPIs is lost or red."""
    baseline, candidate, report_kpis = read_period_end_tables(spark, tables)
    return standing.report_readiness(
        standing.compute_kpi_health(baseline, candidate), report_kpis
    )


REPORT_READINESS_SQL = f"""
WITH {PERIOD_END_CTES}
SELECT report_id, count(*) AS kpi_count, count(*) FILTER (lost) AS lost_kpis,
       count(*) - count(lost) AS unchecked_kpis, count(*) FILTER (red) AS red_kpis,
       lost_kpis + red_kpis = 0 AS ready
FROM (SELECT DISTINCT * FROM report_kpis WHERE kpi IS NOT NULL AND report_id IS NOT NULL)
LEFT JOIN standing USING (kpi)
GROUP BY report_id"""


def report_blockers(spark: SparkSession, tables: str) -> DataFrame:
    """Count the reports each lost or red KPI blocks, in total and as the only blocker."""
    baseline, candidate, report_kpis = read_period_end_tables(spark, tables)
    return standing.report_blockers(
        standing.compute_kpi_health(baseline, candidate), report_kpis
    )


REPORT_BLOCKERS_SQL = f"""
WITH {PERIOD_END_CTES},
blocks AS (
    SELECT kpi, lost, count(*) OVER (PARTITION BY report_id) AS blockers
    FROM (SELECT DISTINCT * FROM report_kpis WHERE report_id IS NOT NULL) JOIN standing USING (kpi)
    WHERE lost OR red)
SELECT kpi, if(lost, 'lost', 'red') AS problem, count(*) AS blocked_reports,
       count(*) FILTER (blockers = 1) AS freed_reports
FROM blocks GROUP BY ALL"""


def migration_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Count lost and red KPIs by domain, metric and market, with subtotals and a grand total."""
    return standing.migration_rollup(
        standing.compute_kpi_health(*read_period_end_tables(spark, tables))
    )


MIGRATION_ROLLUP_SQL = f"""
WITH {PERIOD_END_CTES},
placed AS (
    SELECT *, if(len(pieces) >= 5, pieces[1], '(other)') AS kpi_domain,
           if(len(pieces) >= 5, pieces[2], '(other)') AS metric,
           if(len(pieces) >= 5, pieces[3], '(other)') AS market
    FROM standing)
SELECT (3 - bit_count(grouping(kpi_domain, metric, market)))::INT AS depth,
       kpi_domain, metric, market, count(*) AS kpi_count, count(*) FILTER (lost) AS lost_kpis,
       count(*) FILTER (red) AS red_kpis, count(*) FILTER (red AND listed) AS critical_red_kpis
FROM placed GROUP BY ROLLUP (kpi_domain, metric, market)"""


def red_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Return the segments of 20 or more KPIs with at least 1.5 times the overall red share."""
    fact_tables = read_tables(spark, tables, *PERIOD_END_FACT_TABLES)
    return standing.red_segments(standing.compute_kpi_health(*fact_tables))


RED_SEGMENTS_SQL = f"""
WITH {PERIOD_END_CTES},
segments AS (
    SELECT pieces[1] AS kpi_domain, pieces[2] AS metric, pieces[3] AS market,
           pieces[4] AS channel, count(*) AS kpi_count, count(*) FILTER (red) AS red_kpis
    FROM standing WHERE NOT lost AND len(pieces) >= 5
    GROUP BY CUBE (kpi_domain, metric, market, channel))
SELECT *, (red_kpis / kpi_count) / (max(red_kpis) OVER () / max(kpi_count) OVER ()) AS lift
FROM segments
QUALIFY kpi_count >= 20 AND red_kpis > 0
    AND 2 * red_kpis * max(kpi_count) OVER () >= 3 * kpi_count * max(red_kpis) OVER ()"""
