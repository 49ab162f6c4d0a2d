"""Reports that track the candidate system across builds, up to the cutover."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countercheck.jobs.build_log import BuildLog
from countercheck.jobs.cutover import publish_history
from countercheck.operators.builds import collect_build_numbers, compare_builds
from countercheck.plans.corrections import RESTATEMENT_MERGE_SQL
from countercheck.plans.fitted import CUTOVER
from countercheck.plans.inputs import read_period_end_tables
from countercheck.plans.names import RENAME_RESOLUTION_SQL
from countercheck.plans.sql_terms import (
    MEASURE_COLUMNS,
    NUMERIC_FACT_COLUMNS,
    PERIOD_END_CTES,
    VALID_DAY_EXPR,
)
from countercheck.rules import DEFAULT_IGNORE_THRESHOLD
from countercheck.scale.scratch import (
    COMPACT_CODEC,
    materialize,
    release,
    create_scratch_dir,
)
from countercheck.sources.tables import DAILY_FACT_TABLES, read_table, read_tables

# CTEs that number the candidate exports as steps from 0 and compute the pairs for each step.
_STEPS = f"""
builds AS (
    SELECT build_no, row_number() OVER (ORDER BY build_no) AS step
    FROM (SELECT DISTINCT build_no FROM candidate_builds)),
steps AS (SELECT step FROM builds UNION ALL SELECT 0),
exports AS (
    SELECT kpi_date, kpi, fact2, step FROM candidate_builds JOIN builds USING (build_no)
    UNION ALL SELECT *, 0 FROM candidate),
step_pairs AS (
    SELECT *, {NUMERIC_FACT_COLUMNS}, {MEASURE_COLUMNS} FROM (
        SELECT DISTINCT step, if(status = 'Critical', o.kpi_date, n.kpi_date) AS kpi_date,
               kpi, fact1, fact2, status
        FROM classified o JOIN exports n USING (kpi)))"""


def build_comparison(
    spark: SparkSession, tables: str, ignore: float = DEFAULT_IGNORE_THRESHOLD
) -> DataFrame:
    """Return the KPIs that each candidate build fixed, broke or left red."""
    builds = read_table(spark, tables, "candidate_builds")
    return compare_builds(*read_period_end_tables(spark, tables), builds, ignore)


BUILD_COMPARISON_SQL = f"""
WITH {PERIOD_END_CTES}, {_STEPS},
states AS (
    SELECT step, kpi, status,
           CASE WHEN count(band) = 0 THEN 'lost' WHEN count(deviation) = 0 THEN 'undetermined'
                WHEN bool_or(red) THEN 'red' ELSE 'clear' END AS state
    FROM (SELECT DISTINCT step, kpi, status FROM classified, steps WHERE kpi IS NOT NULL)
    LEFT JOIN step_pairs USING (step, kpi, status) GROUP BY step, kpi, status)
SELECT build_no, s.kpi, s.status, p.state AS state_before, s.state AS state_after,
       CASE WHEN p.state = 'red' AND s.state = 'red' THEN 'stayed_red'
            WHEN s.state = 'clear' THEN 'fixed' WHEN p.state = 'clear' THEN 'broke'
            ELSE 'unresolved' END AS outcome
FROM builds JOIN states s USING (step) JOIN states p ON p.kpi = s.kpi AND p.step = s.step - 1
WHERE s.state = 'red' OR s.state <> p.state"""


def incremental_build_reconcile(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update a stored reconciliation with each build and return per-build metrics."""
    baseline, previous_export, report_kpis = read_period_end_tables(spark, tables)
    builds = read_table(spark, tables, "candidate_builds")
    build_log = BuildLog(baseline, report_kpis, output or create_scratch_dir(spark))
    build_log.start(previous_export)
    for build_no in collect_build_numbers(builds):
        export = builds.filter(F.col("build_no") == build_no).drop("build_no")
        # Two runs each read this export twice. Materialize it so each read avoids scanning all builds.
        export = materialize(export, compression=COMPACT_CODEC)
        build_log.advance(build_no, export, previous_export)
        release(previous_export)
        previous_export = export
    release(previous_export)
    return build_log.history()


INCREMENTAL_BUILD_RECONCILE_SQL = f"""
WITH {PERIOD_END_CTES}, {_STEPS},
exports_before AS (SELECT * REPLACE (step + 1 AS step) FROM exports),
pairs_before AS (SELECT * REPLACE (step + 1 AS step) FROM step_pairs),
changed AS (
    SELECT DISTINCT step, kpi,
           if(kpi IN (SELECT kpi FROM reports), 'Critical', 'Optional') AS status
    FROM ((FROM exports EXCEPT FROM exports_before) UNION (FROM exports_before EXCEPT FROM exports))
    WHERE kpi IS NOT NULL),
counted(step, status, kind) AS (
    SELECT step, status, 'changed' FROM changed
    UNION ALL SELECT step, status, 'added' FROM (FROM step_pairs EXCEPT FROM pairs_before)
    UNION ALL SELECT step, status, 'removed' FROM (FROM pairs_before EXCEPT FROM step_pairs)
    UNION ALL SELECT step, status, 'present' FROM step_pairs
    UNION ALL SELECT step, status, 'red' FROM step_pairs WHERE red
    UNION ALL SELECT step, status, 'absent' FROM classified, steps
              WHERE kpi NOT IN (SELECT kpi FROM exports WHERE exports.step = steps.step))
SELECT build_no, status, count(*) FILTER (kind = 'changed') AS changed_kpis,
       count(*) FILTER (kind = 'added') AS added_pairs,
       count(*) FILTER (kind = 'removed') AS removed_pairs,
       count(*) FILTER (kind = 'present') AS present_rows,
       count(*) FILTER (kind = 'red') AS red_list_pairs,
       count(*) FILTER (kind = 'absent') AS absent_rows
FROM (FROM builds, statuses) LEFT JOIN counted USING (step, status) GROUP BY build_no, status"""


def publish_cutover_history(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutover: datetime.date = CUTOVER,
) -> DataFrame:
    """Publish a daily history of baseline values before `cutover`, then corrected candidate values."""
    inputs = read_tables(
        spark, tables, *DAILY_FACT_TABLES, "restatements", "kpi_renames"
    )
    return publish_history(*inputs, cutover, output or create_scratch_dir(spark))


PUBLISH_CUTOVER_HISTORY_SQL = f"""
WITH merged AS ({RESTATEMENT_MERGE_SQL}), moves AS ({RENAME_RESOLUTION_SQL}),
facts AS (
    SELECT *, {VALID_DAY_EXPR} AS kpi_day, TRY_CAST(fact AS DOUBLE) AS number FROM (
        SELECT kpi, kpi_date, fact1 AS fact, 'baseline' AS source_system FROM daily_baseline
        UNION ALL SELECT kpi, kpi_date, fact2, 'candidate' FROM merged))
SELECT coalesce(final_kpi, kpi) AS kpi, kpi_day, min(number) + 0 AS kpi_value, source_system
FROM facts LEFT JOIN moves ON kpi = old_kpi
WHERE kpi IS NOT NULL AND isfinite(number)
  AND (kpi_day < DATE '{CUTOVER}') = (source_system = 'baseline')
GROUP BY ALL HAVING count(DISTINCT number) = 1"""
