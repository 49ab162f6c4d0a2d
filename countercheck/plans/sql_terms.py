"""Shared CTEs and SQL fragments used to build the report queries."""

PERIOD_END_TABLE_CTES = """
baseline AS (SELECT kpi_date, kpi, fact1 FROM kpi_baseline),
candidate AS (SELECT kpi_date, kpi, fact2 FROM kpi_candidate),
reports AS (SELECT kpi FROM report_kpis)"""

# The same tables as read from their CSV exports, where empty strings become null.
PERIOD_END_EXPORT_CTES = """
baseline AS (SELECT nullif(COLUMNS(*), '') FROM kpi_baseline),
candidate AS (SELECT nullif(COLUMNS(*), '') FROM kpi_candidate),
reports AS (SELECT nullif(kpi, '') AS kpi FROM report_kpis)"""

NUMERIC_FACT_COLUMNS = "TRY_CAST(fact1 AS DOUBLE) AS a, TRY_CAST(fact2 AS DOUBLE) AS b"

# Columns derived from the baseline value `a` and the candidate value `b`.
MEASURE_COLUMNS = """
    (a - b) * 100 / nullif(a, 0) AS deviation,
    a - b AS difference,
    coalesce(deviation > 0.1 AND difference > 1, false) AS red,
    CASE WHEN deviation IS NULL THEN 'none' WHEN deviation <= 0 THEN 'ok'
         WHEN deviation <= 0.01 THEN 'y1' WHEN deviation <= 0.05 THEN 'y2'
         WHEN deviation <= 0.1 THEN 'y3' WHEN deviation <= 1 THEN 'r1'
         WHEN deviation <= 5 THEN 'r2' ELSE 'r3' END AS band"""

# CTEs that compare `baseline` with `candidate`, using `reports` to classify the KPIs.
COMPARISON_CTES = f"""
statuses AS (SELECT unnest(['Critical', 'Optional']) AS status),
classified AS (
    SELECT DISTINCT kpi_date, kpi, fact1,
           if(kpi IN (SELECT kpi FROM reports), 'Critical', 'Optional') AS status
    FROM baseline),
pair_texts AS (
    SELECT DISTINCT if(status = 'Critical', o.kpi_date, n.kpi_date) AS kpi_date,
           o.kpi, fact1, fact2, status
    FROM classified o JOIN candidate n ON o.kpi = n.kpi),
pairs AS (SELECT *, {NUMERIC_FACT_COLUMNS}, {MEASURE_COLUMNS} FROM pair_texts),
absent AS (
    SELECT kpi_date, kpi, fact1, 'Not Present in 2.0' AS fact2, 'not determined' AS deviation,
           status, 'not determined' AS difference
    FROM classified WHERE kpi NOT IN (SELECT kpi FROM candidate)),
standing AS (
    SELECT DISTINCT kpi, status = 'Critical' AS listed, string_split(kpi, '.') AS pieces,
           kpi NOT IN (SELECT kpi FROM pairs) AS lost,
           kpi IN (SELECT kpi FROM pairs WHERE red) AS red
    FROM classified WHERE kpi IS NOT NULL)"""

PERIOD_END_CTES = f"{PERIOD_END_TABLE_CTES}, {COMPARISON_CTES}"

_SHARE_CONDITIONS = {
    "nonpositive": "deviation <= 0",
    "positive": "deviation > 0",
    "y1": "deviation > 0 AND deviation <= 0.01",
    "y2": "deviation > 0.01 AND deviation <= 0.05",
    "y3": "deviation > 0.05 AND deviation <= 0.1",
    "r1": "deviation > 0.1 AND deviation <= 1",
    "r2": "deviation > 1 AND deviation <= 5",
    "r3": "deviation > 5",
}
_SHARE_COLUMNS = ", ".join(
    f"if(present_rows = 0, 'NaN', count(*) FILTER ({condition}) / present_rows * 100) AS {name}_pct"
    for name, condition in _SHARE_CONDITIONS.items()
)

# Summary counts and deviation shares per status.
SUMMARY_QUERY = f"""
SELECT s.status, (SELECT count(*) FROM classified c WHERE c.status = s.status) AS baseline_rows,
       count(band) AS present_rows,
       (SELECT count(*) FROM absent x WHERE x.status = s.status) AS absent_rows, {_SHARE_COLUMNS}
FROM statuses s LEFT JOIN pairs USING (status) GROUP BY s.status"""

RESULT_COLUMNS = "kpi_date, kpi, fact1, fact2, deviation, status, difference"

VALID_DAY_EXPR = """
    CASE WHEN regexp_full_match(kpi_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND kpi_date >= '0001'
         THEN TRY_CAST(kpi_date AS DATE) END"""

DAILY_CTES = f"""
old_rows AS (
    SELECT kpi, {VALID_DAY_EXPR} AS kpi_day, fact1, TRY_CAST(fact1 AS DOUBLE) AS a
    FROM daily_baseline WHERE kpi IS NOT NULL AND kpi_day IS NOT NULL),
new_rows AS (
    SELECT kpi, {VALID_DAY_EXPR} AS kpi_day, fact2, TRY_CAST(fact2 AS DOUBLE) AS b
    FROM daily_candidate WHERE kpi IS NOT NULL AND kpi_day IS NOT NULL),
old_values AS (
    SELECT kpi, kpi_day, min(a) AS a FROM old_rows WHERE isfinite(a)
    GROUP BY kpi, kpi_day HAVING count(DISTINCT a) = 1),
new_values AS (
    SELECT kpi, kpi_day, min(b) AS b FROM new_rows WHERE isfinite(b)
    GROUP BY kpi, kpi_day HAVING count(DISTINCT b) = 1),
matched_days AS (SELECT *, {MEASURE_COLUMNS} FROM old_values JOIN new_values USING (kpi, kpi_day))"""

CORRECTION_CTES = """
changes AS (
    SELECT DISTINCT * FROM restatements
    WHERE kpi IS NOT NULL AND kpi_date IS NOT NULL AND change_kind IN ('upsert', 'delete')),
last_changes AS (
    SELECT kpi, kpi_date, if(change_kind = 'upsert', fact2, NULL) AS fact2,
           change_kind = 'delete' AS deleted, change_id, changed_at
    FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY kpi, kpi_date ORDER BY changed_at DESC, change_id DESC) = 1),
last_loads AS (
    SELECT kpi, kpi_date, fact2 FROM daily_candidate
    WHERE kpi IS NOT NULL AND kpi_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY kpi, kpi_date
        ORDER BY loaded_at DESC NULLS LAST, fact2 DESC NULLS LAST) = 1)"""
