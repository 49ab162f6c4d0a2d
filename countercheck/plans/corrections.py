"""Reports on the candidate system's restatement change log."""

from pyspark.sql import DataFrame, SparkSession

from countercheck.jobs.restate import apply_restatements
from countercheck.operators import restatements
from countercheck.plans.sql_terms import CORRECTION_CTES
from countercheck.scale.scratch import create_scratch_dir
from countercheck.sources.tables import DAILY_FACT_TABLES, read_table, read_tables


def restatement_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge all restatements into the daily candidate facts and return the current state."""
    candidate, change_log = read_tables(
        spark, tables, "daily_candidate", "restatements"
    )
    return apply_restatements(
        candidate, change_log, output or create_scratch_dir(spark)
    )


RESTATEMENT_MERGE_SQL = f"""
WITH {CORRECTION_CTES}
SELECT kpi, kpi_date, fact2, change_id FROM last_changes WHERE NOT deleted
UNION ALL
SELECT kpi, kpi_date, fact2, NULL FROM last_loads ANTI JOIN last_changes USING (kpi, kpi_date)"""


def restatement_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the SCD Type 2 history of restated values for each KPI and date."""
    return restatements.history(read_table(spark, tables, "restatements"))


RESTATEMENT_HISTORY_SQL = f"""
WITH {CORRECTION_CTES}
SELECT change_id, kpi, kpi_date, fact2,
       count(*) FILTER (change_kind = 'upsert') OVER in_order AS version_no,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY kpi, kpi_date ORDER BY changed_at, change_id)
QUALIFY change_kind = 'upsert'"""


def restatement_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Report which deviations the restatements fixed and which they introduced."""
    return restatements.compute_restatement_impact(
        *read_tables(spark, tables, *DAILY_FACT_TABLES, "restatements")
    )


RESTATEMENT_EFFECT_SQL = f"""
WITH {CORRECTION_CTES},
affected AS (
    SELECT DISTINCT kpi, kpi_date, fact1, l.fact2 AS fact_before, c.fact2 AS fact_after,
           nullif(TRY_CAST(fact1 AS DOUBLE), 0) AS a, TRY_CAST(fact_before AS DOUBLE) AS x,
           TRY_CAST(fact_after AS DOUBLE) AS y
    FROM daily_baseline JOIN last_changes c USING (kpi, kpi_date)
    LEFT JOIN last_loads l USING (kpi, kpi_date))
SELECT kpi, kpi_date, fact1, fact_before, fact_after,
       if(isfinite(a) AND isfinite(x), if(a - x > 1 AND (a - x) * 100 / a > 0.1, 'red', 'clear'),
          'undetermined') AS state_before,
       if(isfinite(a) AND isfinite(y), if(a - y > 1 AND (a - y) * 100 / a > 0.1, 'red', 'clear'),
          'undetermined') AS state_after
FROM affected"""
