"""Reports that find lost KPIs again under other names."""

from pyspark.sql import DataFrame, SparkSession

from countercheck.operators import name_matching, renames
from countercheck.plans.sql_terms import MEASURE_COLUMNS, NUMERIC_FACT_COLUMNS
from countercheck.sources.tables import PERIOD_END_FACT_TABLES, read_table, read_tables

_UNMATCHED = """
lost_names(baseline_kpi) AS (SELECT kpi FROM kpi_baseline EXCEPT SELECT kpi FROM kpi_candidate),
new_names(candidate_kpi) AS (SELECT kpi FROM kpi_candidate EXCEPT SELECT kpi FROM kpi_baseline)"""

_RESOLVED = """
successors AS (
    SELECT old_kpi, new_kpi FROM kpi_renames WHERE old_kpi <> new_kpi
    QUALIFY row_number() OVER (PARTITION BY old_kpi ORDER BY renamed_at DESC, rename_id DESC) = 1),
walks(old_kpi, path) AS (
    SELECT old_kpi, [new_kpi] FROM successors
    UNION ALL
    SELECT w.old_kpi, list_append(path, new_kpi)
    FROM walks w JOIN successors s ON s.old_kpi = path[-1]
    WHERE NOT list_contains(path, new_kpi)),
resolved AS (
    SELECT old_kpi, path[-1] AS final_kpi, len(path)::INT AS hops
    FROM walks WHERE path[-1] NOT IN (SELECT old_kpi FROM successors))"""


def _load_unmatched_names(spark: SparkSession, tables: str) -> DataFrame:
    return name_matching.find_unmatched_names(
        *read_tables(spark, tables, *PERIOD_END_FACT_TABLES)
    )


def name_variant_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Lost and new names that differ only in case, spaces, hyphens or underscores."""
    return name_matching.match_name_variants(_load_unmatched_names(spark, tables))


NAME_VARIANT_MATCHES_SQL = f"""
WITH {_UNMATCHED},
plain AS (
    SELECT *, translate(coalesce(baseline_kpi, candidate_kpi), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -_',
                        'abcdefghijklmnopqrstuvwxyz') AS plain_name
    FROM (FROM lost_names UNION ALL BY NAME FROM new_names))
SELECT o.baseline_kpi, n.candidate_kpi, plain_name,
       count(*) OVER (PARTITION BY plain_name) > 1 AS ambiguous
FROM plain o JOIN plain n USING (plain_name)
WHERE plain_name <> '' AND o.baseline_kpi IS NOT NULL AND n.candidate_kpi IS NOT NULL"""


def mistyped_name_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Lost and new names that are one or two typing errors apart."""
    return name_matching.match_by_edit_distance(_load_unmatched_names(spark, tables))


def same_value_successors(spark: SparkSession, tables: str) -> DataFrame:
    """Lost KPIs whose dated values all reappear under a new name, however it is spelled."""
    return name_matching.same_value_successors(
        *read_tables(spark, tables, *PERIOD_END_FACT_TABLES)
    )


SAME_VALUE_SUCCESSORS_SQL = f"""
WITH {_UNMATCHED},
facts AS (
    SELECT kpi, kpi_date, fact1 AS fact, true AS lost
    FROM kpi_baseline JOIN lost_names ON kpi = baseline_kpi
    UNION ALL
    SELECT kpi, kpi_date, fact2, false FROM kpi_candidate JOIN new_names ON kpi = candidate_kpi),
named AS (
    SELECT kpi, lost, list((kpi_date, number) ORDER BY kpi_date, number) AS series
    FROM (SELECT DISTINCT kpi, lost, kpi_date, TRY_CAST(fact AS DOUBLE) AS number FROM facts)
    WHERE kpi_date IS NOT NULL AND isfinite(number) AND number <> 0 GROUP BY kpi, lost)
SELECT o.kpi AS baseline_kpi, min(n.kpi) FILTER (NOT n.lost) AS candidate_kpi,
       len(series) AS value_count, count(*) FILTER (n.lost) AS lost_names,
       count(*) FILTER (NOT n.lost) AS new_names
FROM named o JOIN named n USING (series) WHERE o.lost GROUP BY ALL HAVING new_names > 0"""


def rename_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Each renamed KPI's current name, or a flag if its renames run in a circle."""
    return renames.resolve_renames(read_table(spark, tables, "kpi_renames"))


RENAME_RESOLUTION_SQL = f"""
WITH RECURSIVE {_RESOLVED}
SELECT old_kpi, final_kpi, hops, hops IS NULL AS circular
FROM successors LEFT JOIN resolved USING (old_kpi)"""


def reconcile_renamed_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """KPIs that only look absent, compared with the facts under their current names."""
    return renames.reconcile_renamed(
        *read_tables(spark, tables, *PERIOD_END_FACT_TABLES, "kpi_renames")
    )


RECONCILE_RENAMED_KPIS_SQL = f"""
WITH RECURSIVE {_RESOLVED}, {_UNMATCHED}
SELECT kpi_date, kpi, final_kpi, fact1, fact2, deviation, difference FROM (
    SELECT DISTINCT o.*, final_kpi, fact2, {NUMERIC_FACT_COLUMNS}, {MEASURE_COLUMNS}
    FROM kpi_baseline o
    JOIN lost_names ON o.kpi = baseline_kpi
    JOIN resolved ON o.kpi = old_kpi
    JOIN kpi_candidate n ON n.kpi = final_kpi)"""


def lost_kpi_explanations(spark: SparkSession, tables: str) -> DataFrame:
    """One worklist of all lost KPIs: renamed, respelled, mistyped, or still unexplained."""
    inputs = read_tables(spark, tables, *PERIOD_END_FACT_TABLES, "kpi_renames")
    return name_matching.explain_lost_kpis(*inputs)
