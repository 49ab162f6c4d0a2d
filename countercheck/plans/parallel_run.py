"""Reports on the daily exports from the parallel run of the baseline and candidate systems."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countercheck.jobs.scorecard import Scorecard
from countercheck.operators import daily, same_date, series
from countercheck.plans.inputs import load_daily_values
from countercheck.plans.sql_terms import (
    DAILY_CTES,
    MEASURE_COLUMNS,
    NUMERIC_FACT_COLUMNS,
    RESULT_COLUMNS,
)
from countercheck.scale.scratch import create_scratch_dir
from countercheck.sources.tables import DAILY_FACT_TABLES, read_tables

BACKFILL_FROM = datetime.datetime(2025, 3, 1, tzinfo=datetime.UTC)

_STATUS = "if(kpi IN (SELECT kpi FROM report_kpis), 'Critical', 'Optional') AS status"


def daily_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the daily exports with a full outer join on KPI and date."""
    return same_date.reconcile_by_date(
        *read_tables(spark, tables, *DAILY_FACT_TABLES, "report_kpis")
    )


DAILY_RECONCILE_SQL = f"""
SELECT {RESULT_COLUMNS},
       CASE WHEN in_old AND in_new THEN 'both' WHEN in_old THEN 'baseline_only'
            ELSE 'candidate_only' END AS presence
FROM (
    SELECT *, {_STATUS}, {NUMERIC_FACT_COLUMNS}, {MEASURE_COLUMNS}
    FROM (SELECT DISTINCT kpi_date, kpi, fact1, true AS in_old FROM daily_baseline)
    FULL JOIN (SELECT DISTINCT kpi_date, kpi, fact2, true AS in_new FROM daily_candidate)
        USING (kpi, kpi_date))"""


def daily_scorecard_backfill(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    backfill_from: datetime.datetime = BACKFILL_FROM,
) -> DataFrame:
    """Build the daily scorecard as of `backfill_from`, then apply later loads incrementally."""
    baseline, candidate, report_kpis = read_tables(
        spark, tables, *DAILY_FACT_TABLES, "report_kpis"
    )
    scorecard = Scorecard(spark, output or create_scratch_dir(spark))
    scorecard.rebuild(
        baseline, candidate.filter(F.col("loaded_at") < backfill_from), report_kpis
    )
    scorecard.update(baseline, candidate, report_kpis, since=backfill_from)
    return scorecard.read()


DAILY_SCORECARD_BACKFILL_SQL = f"""
WITH {DAILY_CTES}
SELECT kpi_day, status, count(difference) AS matched_kpis,
       count(*) - count(b) AS baseline_only_kpis, count(*) - count(a) AS candidate_only_kpis,
       count(*) FILTER (red) AS red_kpis
FROM (
    SELECT *, {_STATUS}, {MEASURE_COLUMNS} FROM old_values FULL JOIN new_values USING (kpi, kpi_day))
GROUP BY kpi_day, status"""


def asof_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """As-of join each daily baseline value to the latest candidate value on or before that day."""
    return daily.compare_as_of(load_daily_values(spark, tables))


ASOF_RECONCILE_SQL = f"""
WITH {DAILY_CTES}
SELECT o.kpi, o.kpi_day, a AS baseline_value, n.kpi_day AS candidate_day, b AS candidate_value,
       (o.kpi_day - n.kpi_day)::INT AS age_days, (a - b) * 100 / nullif(a, 0) AS deviation
FROM old_values o ASOF LEFT JOIN new_values n ON o.kpi = n.kpi AND o.kpi_day >= n.kpi_day"""


def monthly_totals_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Compare monthly totals per KPI to separate timing differences from persistent shortfalls."""
    return daily.compare_monthly_totals(load_daily_values(spark, tables))


MONTHLY_TOTALS_RECONCILE_SQL = f"""
WITH {DAILY_CTES},
totals AS (
    SELECT kpi, date_trunc('month', kpi_day)::DATE AS month_start, count(*) AS matched_days,
           count(*) FILTER (red) AS red_days, sum(a) AS a, sum(b) AS b
    FROM matched_days GROUP BY ALL)
SELECT kpi, month_start, matched_days, red_days, a AS baseline_total, b AS candidate_total,
       CASE WHEN red THEN 'shortfall' WHEN red_days > 0 THEN 'timing' ELSE 'clear' END AS finding
FROM (SELECT *, {MEASURE_COLUMNS} FROM totals)"""


def red_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find periods in which a KPI was red for three or more consecutive days."""
    return daily.find_red_streaks(load_daily_values(spark, tables))


RED_STREAKS_SQL = f"""
WITH {DAILY_CTES},
reds AS (SELECT * FROM matched_days WHERE red),
starts AS (
    SELECT r.kpi, r.kpi_day AS first_day
    FROM reds r ANTI JOIN reds p ON p.kpi = r.kpi AND p.kpi_day = r.kpi_day - 1)
SELECT r.kpi, first_day, max(kpi_day) AS last_day, count(*) AS day_count,
       max(deviation) AS worst_deviation,
       last_day = (SELECT max(kpi_day) FROM matched_days m WHERE m.kpi = r.kpi) AS ongoing
FROM reds r ASOF JOIN starts s ON r.kpi = s.kpi AND kpi_day >= first_day
GROUP BY r.kpi, first_day HAVING day_count >= 3"""


def band_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Count KPI transitions between severity bands from one matched day to the next."""
    return daily.band_transitions(load_daily_values(spark, tables))


BAND_TRANSITIONS_SQL = f"""
WITH {DAILY_CTES}
SELECT later.kpi_day, earlier.band AS from_band, later.band AS to_band, count(*) AS kpi_count
FROM matched_days later ASOF JOIN matched_days earlier
    ON later.kpi = earlier.kpi AND later.kpi_day > earlier.kpi_day
GROUP BY ALL"""


def candidate_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find missing date ranges to backfill for KPIs that otherwise exist in the candidate."""
    return daily.find_candidate_gaps(load_daily_values(spark, tables))


CANDIDATE_GAPS_SQL = f"""
WITH {DAILY_CTES},
old_days AS (
    SELECT DISTINCT kpi, kpi_day, dense_rank() OVER (PARTITION BY kpi ORDER BY kpi_day) AS place
    FROM old_rows),
missing AS (
    SELECT *, place - row_number() OVER (PARTITION BY kpi ORDER BY kpi_day) AS gap
    FROM old_days ANTI JOIN new_rows USING (kpi, kpi_day))
SELECT kpi, min(kpi_day) AS first_day, max(kpi_day) AS last_day, count(*) AS missing_days,
       max(latest) > last_day AS resumed
FROM missing JOIN (SELECT kpi, max(kpi_day) AS latest FROM new_rows GROUP BY kpi) USING (kpi)
GROUP BY kpi, gap"""


def date_shift_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Detect KPIs whose candidate values match the baseline but lead or lag by up to three days."""
    return series.detect_date_shifts(load_daily_values(spark, tables))


DATE_SHIFT_DETECTION_SQL = f"""
WITH {DAILY_CTES},
scores AS (
    SELECT o.kpi, shift_days, count(*) AS compared_days,
           count(*) FILTER ((a - b) * 100 / a BETWEEN -0.1 AND 0.1) AS agreeing_days
    FROM (SELECT *, unnest(range(-3, 4))::INT AS shift_days FROM old_values WHERE a <> 0) o
    JOIN new_values n ON n.kpi = o.kpi AND n.kpi_day = o.kpi_day + shift_days
    GROUP BY ALL)
SELECT * FROM scores
QUALIFY shift_days <> 0 AND agreeing_days >= 7 AND agreeing_days * 10 >= compared_days * 9
    AND row_number() OVER (
        PARTITION BY kpi ORDER BY agreeing_days DESC, abs(shift_days), shift_days DESC) = 1"""


def deviation_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Detect outliers in each KPI's daily deviations using the median absolute deviation (MAD)."""
    return series.detect_anomalies(load_daily_values(spark, tables))


DEVIATION_ANOMALIES_SQL = f"""
WITH {DAILY_CTES},
centred AS (
    SELECT kpi, kpi_day, deviation, median(deviation) OVER (PARTITION BY kpi) AS usual_deviation
    FROM matched_days WHERE isfinite(deviation)
    QUALIFY count(*) OVER (PARTITION BY kpi) >= 14)
SELECT *, median(abs(deviation - usual_deviation)) OVER (PARTITION BY kpi) AS spread
FROM centred QUALIFY abs(deviation - usual_deviation) > greatest(0.1, 5 * spread)"""


def deviation_change_points(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the day on which each KPI's mean deviation magnitude shifts to a new level."""
    return series.detect_change_points(load_daily_values(spark, tables))


DEVIATION_CHANGE_POINTS_SQL = f"""
WITH {DAILY_CTES},
sizes AS (SELECT kpi, kpi_day, abs(deviation) AS x FROM matched_days WHERE isfinite(deviation)),
splits AS (
    SELECT kpi, change_day,
           count(*) FILTER (kpi_day < change_day) AS days_before,
           count(*) FILTER (kpi_day >= change_day) AS days_after,
           avg(x) FILTER (kpi_day < change_day) AS mean_before,
           avg(x) FILTER (kpi_day >= change_day) AS mean_after
    FROM sizes JOIN (SELECT kpi, kpi_day AS change_day FROM sizes) USING (kpi)
    GROUP BY kpi, change_day HAVING days_before >= 5 AND days_after >= 5),
costs AS (
    SELECT splits.*, sum((x - if(kpi_day < change_day, mean_before, mean_after)) ** 2) AS squares
    FROM splits JOIN sizes USING (kpi) GROUP BY ALL),
tied AS (FROM costs QUALIFY squares <= min(squares) OVER (PARTITION BY kpi) * (1 + 1e-9))
SELECT * EXCLUDE (squares) FROM tied
QUALIFY change_day = min(change_day) OVER (PARTITION BY kpi)
    AND abs(mean_after - mean_before) > 0.1"""


def weekday_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Detect KPIs that are red mainly on specific days of the week, suggesting a scheduled job."""
    return series.detect_weekday_faults(load_daily_values(spark, tables))


WEEKDAY_FAULTS_SQL = f"""
WITH {DAILY_CTES},
weekdays AS (
    SELECT kpi, isodow(kpi_day) AS place, strftime(kpi_day, '%a') AS weekday, count(*) AS days,
           count(*) FILTER (red) AS reds, days >= 4 AND reds * 5 >= days * 4 AS faulty
    FROM matched_days GROUP BY kpi, place, weekday)
SELECT kpi, string_agg(weekday, ',' ORDER BY place) FILTER (faulty) AS weekdays,
       (sum(days) FILTER (faulty))::BIGINT AS matched_days,
       (sum(reds) FILTER (faulty))::BIGINT AS red_days,
       (sum(days) FILTER (NOT faulty))::BIGINT AS other_days,
       (sum(reds) FILTER (NOT faulty))::BIGINT AS other_red_days
FROM weekdays GROUP BY kpi
HAVING bool_or(faulty) AND other_days >= 4 AND other_red_days * 5 <= other_days"""


def late_bookings(spark: SparkSession, tables: str) -> DataFrame:
    """Detect red days whose shortfall is offset by a candidate surplus on the next day."""
    return series.detect_late_bookings(load_daily_values(spark, tables))


LATE_BOOKINGS_SQL = f"""
WITH {DAILY_CTES}
SELECT d.kpi, d.kpi_day, d.difference AS shortfall, -n.difference AS next_day_surplus
FROM matched_days d JOIN matched_days n ON n.kpi = d.kpi AND n.kpi_day = d.kpi_day + 1
WHERE d.red AND abs(shortfall - next_day_surplus) <= 0.01 * shortfall"""
