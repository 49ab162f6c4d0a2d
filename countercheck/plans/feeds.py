"""Reports on raw CSV exports from additional feeds."""

from pyspark.sql import DataFrame, SparkSession

from countercheck.jobs.feeds import reconcile_feeds, validate_feeds
from countercheck.plans.sql_terms import MEASURE_COLUMNS, NUMERIC_FACT_COLUMNS
from countercheck.scale.scratch import create_scratch_dir
from countercheck.sources.feeds import FeedFiles
from countercheck.sources.tables import read_table

_FILES = r"""
needs(export_kind, titles) AS (VALUES
    ('baseline', ['kpi', 'date', '1dotfact']),
    ('candidate', ['kpi', 'date', '2dotfact']),
    ('reports', ['kpi'])),
split AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, export_kind ORDER BY line_no) AS place,
           [replace(regexp_extract(field, '^,"((?:\\"|[^"])*)', 1), '\"', '"')
            || regexp_replace(field, '^,("(?:\\"|[^"])*"?)?', '')
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:\\"|[^"])*"?)?[^,]*')
           ] AS fields
    FROM export_lines JOIN needs USING (export_kind)
    WHERE trim(line_text, ' ') <> ''),
headers AS (
    SELECT feed_id, export_kind, [lower(field) FOR field IN fields] AS header,
           list_has_all(header, titles) AS usable
    FROM split WHERE place = 1),
lines AS (
    SELECT feed_id, export_kind, line_no, usable, len(fields) - len(header) AS surplus,
           nullif(fields[list_position(header, titles[2])], '') AS kpi_date,
           nullif(fields[list_position(header, titles[1])], '') AS kpi,
           nullif(fields[list_position(header, titles[3])], '') AS fact
    FROM split JOIN headers USING (feed_id, export_kind) WHERE place > 1)"""


def export_read(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each file with a valid header into string columns, using that file's own header."""
    return FeedFiles(read_table(spark, tables, "export_lines")).rows()


EXPORT_READ_SQL = f"""
WITH {_FILES} SELECT feed_id, export_kind, line_no, kpi_date, kpi, fact FROM lines WHERE usable"""


def export_validation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate each feed's three files and quarantine malformed lines in `output`."""
    lines = read_table(spark, tables, "export_lines")
    return validate_feeds(lines, output or create_scratch_dir(spark))


EXPORT_VALIDATION_SQL = f"""
WITH {_FILES},
expected AS (
    SELECT feed_id, unnest(['baseline', 'candidate', 'reports']) AS export_kind
    FROM (SELECT DISTINCT feed_id FROM export_lines)),
counts AS (
    SELECT feed_id, export_kind, count(line_no) AS data_lines,
           count(*) FILTER (surplus < 0) AS short_lines,
           count(*) FILTER (surplus > 0) AS long_lines,
           count(line_no) - count(kpi) AS nameless_lines
    FROM expected LEFT JOIN lines USING (feed_id, export_kind) GROUP BY ALL)
SELECT feed_id, export_kind,
       CASE WHEN header IS NULL THEN 'missing' WHEN NOT usable THEN 'bad_header'
            WHEN data_lines = 0 THEN 'empty' WHEN nameless_lines > 0 THEN 'nameless'
            WHEN short_lines > 0 OR long_lines > 0 THEN 'ragged' ELSE 'ok' END AS verdict,
       data_lines, short_lines, long_lines, nameless_lines
FROM counts LEFT JOIN headers USING (feed_id, export_kind)"""


def reconcile_all_feeds(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Reconcile each complete feed and summarize by status. List skipped feeds in `output`."""
    lines = read_table(spark, tables, "export_lines")
    return reconcile_feeds(lines, output or create_scratch_dir(spark))


RECONCILE_ALL_FEEDS_SQL = f"""
WITH {_FILES},
candidate AS (SELECT * FROM lines WHERE export_kind = 'candidate'),
reports AS (SELECT * FROM lines WHERE export_kind = 'reports'),
classified AS (
    SELECT DISTINCT feed_id, kpi_date, kpi, fact,
           if(kpi IN (SELECT kpi FROM reports r WHERE r.feed_id = l.feed_id),
              'Critical', 'Optional') AS status,
           kpi NOT IN (SELECT kpi FROM candidate n WHERE n.feed_id = l.feed_id) AS is_absent
    FROM lines l WHERE export_kind = 'baseline'),
pair_texts AS (
    SELECT DISTINCT feed_id, status, if(status = 'Critical', o.kpi_date, n.kpi_date), kpi,
           o.fact AS fact1, n.fact AS fact2
    FROM classified o JOIN candidate n USING (feed_id, kpi)),
pairs AS (SELECT *, {NUMERIC_FACT_COLUMNS}, {MEASURE_COLUMNS} FROM pair_texts),
records AS (
    SELECT feed_id, status, true AS is_old, is_absent FROM classified
    UNION ALL BY NAME SELECT feed_id, status, band FROM pairs),
complete AS (
    SELECT feed_id, unnest(['Critical', 'Optional']) AS status
    FROM headers WHERE usable GROUP BY feed_id HAVING count(*) = 3)
SELECT feed_id, status, count(is_old) AS baseline_rows, count(band) AS present_rows,
       count(*) FILTER (is_absent) AS absent_rows,
       if(present_rows = 0, 'NaN', count(*) FILTER (band LIKE 'y_') / present_rows * 100)
           AS yellow_pct,
       if(present_rows = 0, 'NaN', count(*) FILTER (band LIKE 'r_') / present_rows * 100)
           AS red_pct
FROM complete LEFT JOIN records USING (feed_id, status)
GROUP BY feed_id, status"""
