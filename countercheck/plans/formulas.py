"""Reports that traverse the KPI lineage graph of formula dependencies."""

from pyspark.sql import DataFrame, SparkSession

from countercheck.operators import lineage
from countercheck.operators.standing import compute_kpi_health
from countercheck.plans.inputs import read_period_end_tables
from countercheck.plans.sql_terms import PERIOD_END_CTES
from countercheck.sources.tables import PERIOD_END_FACT_TABLES, read_table, read_tables

_RED_LINKS = """
reds AS (SELECT kpi, listed FROM standing WHERE red),
links AS (
    SELECT DISTINCT input_kpi AS source, kpi AS target FROM kpi_lineage
    WHERE kpi <> input_kpi
      AND kpi IN (SELECT kpi FROM reds) AND input_kpi IN (SELECT kpi FROM reds))"""


def inherited_criticality(spark: SparkSession, tables: str) -> DataFrame:
    """Find optional KPIs upstream of report KPIs and flag whether they exist in the candidate."""
    inputs = read_tables(spark, tables, "report_kpis", "kpi_lineage", "kpi_candidate")
    return lineage.find_inherited_criticality(*inputs)


INHERITED_CRITICALITY_SQL = """
WITH RECURSIVE reached(kpi, distance, needed_by) USING KEY (kpi) AS (
    SELECT DISTINCT kpi, 0, kpi FROM report_kpis WHERE kpi IS NOT NULL
    UNION ALL
    SELECT input_kpi, min(distance) + 1, min(needed_by) FROM reached JOIN kpi_lineage USING (kpi)
    WHERE input_kpi NOT IN (SELECT kpi FROM recurring.reached)
    GROUP BY input_kpi)
SELECT *, coalesce(kpi IN (SELECT kpi FROM kpi_candidate), false) AS in_candidate
FROM reached WHERE distance > 0"""


def red_root_causes(spark: SparkSession, tables: str) -> DataFrame:
    """Find red KPIs with no red inputs and count the downstream red KPIs each may explain."""
    kpi_health = compute_kpi_health(*read_period_end_tables(spark, tables))
    return lineage.find_red_root_causes(
        kpi_health, read_table(spark, tables, "kpi_lineage")
    )


RED_ROOT_CAUSES_SQL = f"""
WITH RECURSIVE {PERIOD_END_CTES}, {_RED_LINKS},
reached(root_kpi, kpi, distance) USING KEY (root_kpi, kpi) AS (
    SELECT kpi, kpi, 0 FROM reds WHERE kpi NOT IN (SELECT target FROM links)
    UNION ALL
    SELECT DISTINCT r.root_kpi, target, r.distance + 1
    FROM reached r JOIN links ON source = r.kpi
    ANTI JOIN recurring.reached seen ON seen.root_kpi = r.root_kpi AND seen.kpi = target)
SELECT root_kpi, count(*) - 1 AS explained_kpis,
       count(*) FILTER (listed AND distance > 0) AS explained_critical, max(distance) AS depth
FROM reached JOIN reds USING (kpi) GROUP BY root_kpi"""


def red_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Group red KPIs into incidents, one per connected component of their lineage subgraph."""
    kpi_health = compute_kpi_health(
        *read_tables(spark, tables, *PERIOD_END_FACT_TABLES)
    )
    return lineage.group_red_incidents(
        kpi_health, read_table(spark, tables, "kpi_lineage")
    )


RED_INCIDENTS_SQL = f"""
WITH RECURSIVE {PERIOD_END_CTES}, {_RED_LINKS},
ties AS (SELECT source, target FROM links UNION SELECT target, source FROM links),
reached(kpi, other) AS (
    SELECT kpi, kpi FROM reds
    UNION
    SELECT kpi, target FROM reached JOIN ties ON source = other)
SELECT kpi, min(other) AS incident, count(*) AS incident_size FROM reached GROUP BY kpi"""
