"""Period-end diagnostic reports: input data quality issues and discrepancies the rules miss."""

from pyspark.sql import DataFrame, SparkSession

from countercheck.operators import attention, coverage, quality, same_date
from countercheck.plans.inputs import (
    build_period_end_reconciliation,
    read_period_end_tables,
)
from countercheck.plans.sql_terms import (
    MEASURE_COLUMNS,
    NUMERIC_FACT_COLUMNS,
    PERIOD_END_CTES,
    RESULT_COLUMNS,
    VALID_DAY_EXPR,
)
from countercheck.sources.tables import (
    DAILY_FACT_TABLES,
    PERIOD_END_FACT_TABLES,
    read_table,
    read_tables,
)

_FACTS = """
facts AS (
    SELECT *, TRY_CAST(fact AS DOUBLE) AS x FROM (
        SELECT 'kpi_baseline' AS table_name, kpi_date, kpi, fact1 AS fact FROM kpi_baseline
        UNION ALL SELECT 'kpi_candidate', kpi_date, kpi, fact2 FROM kpi_candidate
        UNION ALL SELECT 'daily_baseline', kpi_date, kpi, fact1 FROM daily_baseline
        UNION ALL SELECT 'daily_candidate', kpi_date, kpi, fact2 FROM daily_candidate))"""

_SAME_DATE = f"""
same_date AS (
    SELECT DISTINCT *, {NUMERIC_FACT_COLUMNS}, {MEASURE_COLUMNS}
    FROM kpi_baseline JOIN kpi_candidate USING (kpi, kpi_date)
    WHERE isfinite(a) AND isfinite(b) AND a <> 0)"""


def input_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the four fact tables for duplicates, null KPI names, and invalid dates and facts."""
    table_names = (*PERIOD_END_FACT_TABLES, *DAILY_FACT_TABLES)
    return quality.profile_exports(
        {name: read_table(spark, tables, name) for name in table_names}
    )


INPUT_PROFILE_SQL = f"""
WITH {_FACTS},
names AS (
    SELECT unnest(['kpi_baseline', 'kpi_candidate', 'daily_baseline', 'daily_candidate'])
        AS table_name)
SELECT table_name, count(texts) AS total_rows, count(DISTINCT texts) AS distinct_rows,
       count(DISTINCT kpi) AS kpi_count, count(texts) - count(kpi) AS null_kpis,
       count(texts) - count({VALID_DAY_EXPR}) AS bad_dates,
       count(texts) - count(fact) AS null_facts, count(fact) - count(x) AS unparsable_facts,
       count(*) FILTER (NOT isfinite(x)) AS nonfinite_facts,
       count(*) FILTER (x = 0) AS zero_facts,
       count(*) FILTER (isfinite(x) AND x < 0) AS negative_facts
FROM names LEFT JOIN (SELECT *, [kpi_date, kpi, fact] AS texts FROM facts) USING (table_name)
GROUP BY table_name"""


def conflicting_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Find KPIs with conflicting values for the same date within one system's export."""
    exports = {name: read_table(spark, tables, name) for name in PERIOD_END_FACT_TABLES}
    return quality.conflicting_facts(exports)


CONFLICTING_FACTS_SQL = f"""
WITH {_FACTS}
SELECT table_name, kpi, kpi_date, count(DISTINCT x) AS value_count, count(*) AS row_count,
       min(x) AS lowest, max(x) AS highest
FROM facts
WHERE table_name LIKE 'kpi%' AND kpi IS NOT NULL AND kpi_date IS NOT NULL AND isfinite(x)
GROUP BY ALL HAVING value_count > 1"""


def match_fanout_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find KPIs that fan out and inflate the summary because the join key excludes the date."""
    return coverage.audit_join_fanout(*read_period_end_tables(spark, tables))


MATCH_FANOUT_AUDIT_SQL = f"""
WITH {PERIOD_END_CTES}
SELECT kpi, status, baseline_rows, candidate_rows, pair_count
FROM (SELECT kpi, status, count(*) AS pair_count FROM pairs GROUP BY ALL)
JOIN (SELECT kpi, count(*) AS baseline_rows FROM classified GROUP BY ALL) USING (kpi)
JOIN (SELECT kpi, count(DISTINCT [kpi_date, fact2]) AS candidate_rows FROM candidate GROUP BY ALL)
    USING (kpi)
WHERE pair_count > baseline_rows"""


def kpi_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find baseline-only KPIs, candidate-only KPIs, and report KPIs missing from both exports."""
    return coverage.find_coverage_gaps(*read_period_end_tables(spark, tables))


KPI_COVERAGE_GAPS_SQL = """
SELECT kpi,
       CASE WHEN old_rows > 0 THEN 'lost' WHEN new_rows > 0 THEN 'new' ELSE 'listed_only' END
           AS gap,
       if(reports IS NULL, 'Optional', 'Critical') AS status,
       coalesce(old_rows, new_rows, 0) AS fact_rows, coalesce(reports, 0) AS report_count
FROM (SELECT kpi, count(DISTINCT [kpi_date, fact1]) AS old_rows FROM kpi_baseline GROUP BY kpi)
FULL JOIN (
    SELECT kpi, count(DISTINCT [kpi_date, fact2]) AS new_rows FROM kpi_candidate GROUP BY kpi
) USING (kpi)
FULL JOIN (
    SELECT kpi, count(DISTINCT report_id) AS reports FROM report_kpis GROUP BY kpi
) USING (kpi)
WHERE kpi IS NOT NULL AND (old_rows IS NULL OR new_rows IS NULL)"""


def undetermined_deviations(spark: SparkSession, tables: str) -> DataFrame:
    """Return matched pairs that have a null deviation and therefore no band, with the reason."""
    return attention.find_undetermined_pairs(
        build_period_end_reconciliation(spark, tables).pairs()
    )


UNDETERMINED_DEVIATIONS_SQL = f"""
WITH {PERIOD_END_CTES}
SELECT kpi_date, kpi, fact1, fact2, status,
       CASE WHEN fact1 IS NULL THEN 'baseline_null' WHEN a IS NULL THEN 'baseline_unparsable'
            WHEN fact2 IS NULL THEN 'candidate_null' WHEN b IS NULL THEN 'candidate_unparsable'
            WHEN a = 0 AND b = 0 THEN 'both_zero' WHEN a = 0 THEN 'baseline_zero' END AS reason
FROM pairs WHERE deviation IS NULL"""


def overlooked_deviations(spark: SparkSession, tables: str) -> DataFrame:
    """Find large discrepancies that the one-sided red thresholds do not flag."""
    return attention.find_unflagged_discrepancies(
        build_period_end_reconciliation(spark, tables).pairs()
    )


OVERLOOKED_DEVIATIONS_SQL = f"""
WITH {PERIOD_END_CTES}
SELECT {RESULT_COLUMNS}, if(difference < 0, 'overstated', 'negative_baseline') AS reason
FROM pairs
WHERE isfinite(a) AND isfinite(b) AND abs(deviation) > 0.1 AND abs(difference) > 1 AND NOT red"""


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Count pairs and KPIs per status and red band at ignore thresholds 0, 1, 10, 100 and 1000."""
    return attention.threshold_sweep(build_period_end_reconciliation(spark, tables))


THRESHOLD_SWEEP_SQL = f"""
WITH {PERIOD_END_CTES},
lists AS (SELECT status, unnest(['r1', 'r2', 'r3']) AS band FROM statuses),
trials AS (SELECT *, unnest([0, 1, 10, 100, 1000]) AS ignore_threshold FROM lists)
SELECT status, band, ignore_threshold,
       count(*) FILTER (difference > ignore_threshold) AS pair_count,
       count(DISTINCT kpi) FILTER (difference > ignore_threshold) AS kpi_count
FROM trials LEFT JOIN pairs USING (status, band)
GROUP BY status, band, ignore_threshold"""


def unit_scale_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Find KPIs whose candidate values use a different unit scale or the opposite sign."""
    return same_date.find_unit_scale_mismatches(
        *read_tables(spark, tables, *PERIOD_END_FACT_TABLES)
    )


UNIT_SCALE_MISMATCHES_SQL = f"""
WITH {_SAME_DATE}
SELECT kpi, factor, count(*) AS comparisons
FROM (SELECT *, unnest([100, 1000, 0.01, 0.001, -1]::DOUBLE[]) AS factor FROM same_date)
WHERE b <> 0
GROUP BY kpi, factor HAVING bool_and(b / a / factor BETWEEN 0.99 AND 1.01)"""


def shortfall_pareto(spark: SparkSession, tables: str) -> DataFrame:
    """Rank KPIs by shortfall within each metric family, with the cumulative percentage."""
    return same_date.shortfall_pareto(
        *read_tables(spark, tables, *PERIOD_END_FACT_TABLES)
    )


SHORTFALL_PARETO_SQL = f"""
WITH {_SAME_DATE},
shortfalls AS (
    SELECT kpi, if(len(pieces) >= 5, pieces[1] || '.' || pieces[2], '(other)') AS family,
           max(difference) AS shortfall
    FROM (SELECT *, string_split(kpi, '.') AS pieces FROM same_date WHERE red) GROUP BY ALL)
SELECT *, row_number() OVER ranking AS shortfall_rank,
       sum(shortfall) OVER ranking / sum(shortfall) OVER (PARTITION BY family) * 100
           AS cumulative_pct
FROM shortfalls WINDOW ranking AS (PARTITION BY family ORDER BY shortfall DESC, kpi)"""
