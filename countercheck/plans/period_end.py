"""Reports for each stage of the period-end reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from countercheck import rules
from countercheck.operators import attention, coverage, summary
from countercheck.operators.reconciliation import classify
from countercheck.plans.inputs import build_period_end_reconciliation
from countercheck.plans.sql_terms import PERIOD_END_CTES, RESULT_COLUMNS, SUMMARY_QUERY
from countercheck.sources.tables import read_tables


def reconciliation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return summary counts and deviation shares per status, without writing result folders."""
    return summary.summarize(
        build_period_end_reconciliation(spark, tables).weighted_ledger()
    )


RECONCILIATION_SUMMARY_SQL = f"WITH {PERIOD_END_CTES} {SUMMARY_QUERY}"


def classify_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Classify distinct baseline rows as Critical if a report uses the KPI, otherwise Optional."""
    return classify(*read_tables(spark, tables, "kpi_baseline", "report_kpis"))


CLASSIFY_BASELINE_SQL = f"WITH {PERIOD_END_CTES} SELECT * FROM classified"


def listed_kpis_in_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Return the report KPIs found in the baseline, one row per report entry and fact row."""
    return coverage.match_report_kpis_to_baseline(
        *read_tables(spark, tables, "kpi_baseline", "report_kpis")
    )


LISTED_KPIS_IN_BASELINE_SQL = (
    "SELECT kpi FROM report_kpis JOIN kpi_baseline USING (kpi)"
)


def critical_present(spark: SparkSession, tables: str) -> DataFrame:
    """Return deviation and difference for critical KPIs in both systems, with the baseline date."""
    return build_period_end_reconciliation(spark, tables).present(rules.CRITICAL)


CRITICAL_PRESENT_SQL = f"""
WITH {PERIOD_END_CTES} SELECT {RESULT_COLUMNS} FROM pairs WHERE status = 'Critical'"""


def optional_present(spark: SparkSession, tables: str) -> DataFrame:
    """Return deviation and difference for optional KPIs in both systems, with the candidate date."""
    return build_period_end_reconciliation(spark, tables).present(rules.OPTIONAL)


OPTIONAL_PRESENT_SQL = f"""
WITH {PERIOD_END_CTES} SELECT {RESULT_COLUMNS} FROM pairs WHERE status = 'Optional'"""


def critical_absent(spark: SparkSession, tables: str) -> DataFrame:
    """Return the critical baseline rows whose KPI is missing from the candidate."""
    return build_period_end_reconciliation(spark, tables).absent(rules.CRITICAL)


CRITICAL_ABSENT_SQL = (
    f"WITH {PERIOD_END_CTES} SELECT * FROM absent WHERE status = 'Critical'"
)


def optional_absent(spark: SparkSession, tables: str) -> DataFrame:
    """Return the optional baseline rows whose KPI is missing from the candidate."""
    return build_period_end_reconciliation(spark, tables).absent(rules.OPTIONAL)


OPTIONAL_ABSENT_SQL = (
    f"WITH {PERIOD_END_CTES} SELECT * FROM absent WHERE status = 'Optional'"
)


def detail_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return all present and absent records of both statuses as seven string columns."""
    return build_period_end_reconciliation(spark, tables).details()


DETAIL_REPORT_SQL = f"""
WITH {PERIOD_END_CTES}
SELECT * FROM absent
UNION ALL
SELECT kpi_date, kpi, fact1, fact2, deviation::VARCHAR, status, difference::VARCHAR FROM pairs"""


def red_lists(
    spark: SparkSession, tables: str, ignore: float = rules.DEFAULT_IGNORE_THRESHOLD
) -> DataFrame:
    """Return the pairs whose deviation exceeds 0.1 percent and whose difference exceeds `ignore`."""
    return attention.red_lists(
        build_period_end_reconciliation(spark, tables).pairs(), ignore
    )


RED_LISTS_SQL = (
    f"WITH {PERIOD_END_CTES} SELECT {RESULT_COLUMNS}, band FROM pairs WHERE red"
)


def red_list_preview(
    spark: SparkSession, tables: str, ignore: float = rules.DEFAULT_IGNORE_THRESHOLD
) -> DataFrame:
    """Return the top 100,000 records of each red list by deviation, ranked deterministically."""
    return attention.preview_red_lists(red_lists(spark, tables, ignore))


RED_LIST_PREVIEW_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY status, band
    ORDER BY deviation DESC, kpi_date NULLS FIRST, kpi, fact1, fact2)::INT AS list_rank
FROM ({RED_LISTS_SQL})
QUALIFY list_rank <= 100000"""


def sign_split(spark: SparkSession, tables: str) -> DataFrame:
    """Count the pairs with a positive, non-positive, zero or undetermined deviation per status."""
    return summary.sign_split(
        build_period_end_reconciliation(spark, tables).weighted_pairs()
    )


SIGN_SPLIT_SQL = f"""
WITH {PERIOD_END_CTES}
SELECT status, count(band) AS present_rows,
       count(*) FILTER (deviation <= 0) AS nonpositive_rows,
       count(*) FILTER (deviation = 0) AS zero_rows,
       count(*) FILTER (deviation > 0) AS positive_rows,
       count(band) - count(deviation) AS undetermined_rows,
       greatest(positive_rows, 1) AS positive_floor,
       if(present_rows = 0, 'NaN', nonpositive_rows / present_rows * 100) AS nonpositive_pct,
       if(present_rows = 0, 'NaN', positive_rows / present_rows * 100) AS positive_pct
FROM statuses LEFT JOIN pairs USING (status)
GROUP BY status"""


def band_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and percentage of pairs in each severity band per status."""
    return summary.band_shares(
        build_period_end_reconciliation(spark, tables).weighted_pairs()
    )


BAND_SHARES_SQL = f"""
WITH {PERIOD_END_CTES},
cells AS (
    SELECT status, unnest(['ok', 'y1', 'y2', 'y3', 'r1', 'r2', 'r3', 'none']) AS band
    FROM statuses)
SELECT status, band, count(kpi) AS pair_count,
       coalesce(pair_count / nullif(sum(pair_count) OVER (PARTITION BY status), 0) * 100, 'NaN')
           AS share_pct
FROM cells LEFT JOIN pairs USING (status, band)
GROUP BY status, band"""
