"""Reports that write the period-end results and read the output back.

If `output` is omitted, they write to a scratch directory that lasts until the application ends.
"""

import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from countercheck.jobs import publish
from countercheck.jobs.reconcile import RunConfig, write_results
from countercheck.operators.reconciliation import Reconciliation
from countercheck.plans.inputs import (
    build_period_end_reconciliation,
    read_period_end_tables,
)
from countercheck.plans.sql_terms import (
    COMPARISON_CTES,
    PERIOD_END_CTES,
    PERIOD_END_EXPORT_CTES,
    RESULT_COLUMNS,
)
from countercheck.rules import DEFAULT_IGNORE_THRESHOLD, EXPORT_HEADERS, RESULT_FOLDERS
from countercheck.scale.scratch import create_scratch_dir
from countercheck.sinks.result_folders import ResultFolders
from countercheck.sources.exports import as_export

_FOLDERS = """
folders(folder, status, section) AS (VALUES
    ('critical_absent', 'Critical', 'absent'),
    ('critical_present', 'Critical', 'present'),
    ('critical_dev_lessthan_1', 'Critical', 'r1'),
    ('critical_dev_between_1to5', 'Critical', 'r2'),
    ('critical_dev_greaterthan_5', 'Critical', 'r3'),
    ('optional_absent', 'Optional', 'absent'),
    ('optional_present', 'Optional', 'present'),
    ('optional_dev_lessthan_1', 'Optional', 'r1'),
    ('optional_dev_between_1to5', 'Optional', 'r2'),
    ('optional_dev_greaterthan5', 'Optional', 'r3'))"""


def _build_export_reconciliation(spark: SparkSession, tables: str) -> Reconciliation:
    """Build the reconciliation with empty strings as null, since CSV output conflates the two."""
    return Reconciliation(
        *map(as_export, read_period_end_tables(spark, tables), EXPORT_HEADERS)
    )


def reconcile_output_folders(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    ignore: float = DEFAULT_IGNORE_THRESHOLD,
) -> DataFrame:
    """Write the ten CSV result folders and read all their records back."""
    config = RunConfig(output or create_scratch_dir(spark), ignore)
    write_results(spark, partial(_build_export_reconciliation, spark, tables), config)
    return ResultFolders(spark, config.output).read()


RECONCILE_OUTPUT_FOLDERS_SQL = f"""
WITH {PERIOD_END_EXPORT_CTES}, {COMPARISON_CTES}, {_FOLDERS},
records AS (
    SELECT 'present' AS section, {RESULT_COLUMNS} FROM pairs
    UNION ALL SELECT band, {RESULT_COLUMNS} FROM pairs WHERE red
    UNION ALL SELECT 'absent', kpi_date, kpi, fact1, fact2, NULL, status, NULL FROM absent)
SELECT folder, {RESULT_COLUMNS} FROM records JOIN folders USING (status, section)"""


def reconcile_rerun_after_stop(
    spark: SparkSession, tables: str, output: str | None = None, ignore: float = 1000.0
) -> DataFrame:
    """Simulate recovery from an interrupted rerun and return the record count per folder.

    After a full run, rerun with the `ignore` threshold for half of the folders, then resume.
    """
    build_reconciliation = partial(_build_export_reconciliation, spark, tables)
    initial_config = RunConfig(
        output or create_scratch_dir(spark), run_id=uuid.uuid4().hex
    )
    rerun_config = replace(initial_config, ignore=ignore)
    write_results(spark, build_reconciliation, initial_config)
    write_results(
        spark, build_reconciliation, rerun_config, folders=list(RESULT_FOLDERS)[::2]
    )
    write_results(spark, build_reconciliation, rerun_config)
    return ResultFolders(spark, rerun_config.output).record_counts()


RECONCILE_RERUN_AFTER_STOP_SQL = f"""
WITH {PERIOD_END_EXPORT_CTES}, {COMPARISON_CTES}, {_FOLDERS},
records AS (
    SELECT status, 'present' AS section FROM pairs
    UNION ALL SELECT status, band FROM pairs WHERE deviation > 0.1 AND difference > 1000
    UNION ALL SELECT status, 'absent' FROM absent)
SELECT folder, count(records.status) AS record_count
FROM folders LEFT JOIN records USING (status, section)
GROUP BY folder"""


def publish_banded_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish all pairs as a typed table partitioned by status and band; return its manifest."""
    pairs = build_period_end_reconciliation(spark, tables).pairs()
    return publish.publish_banded_table(pairs, output or create_scratch_dir(spark))


PUBLISH_BANDED_TABLE_SQL = f"""
WITH {PERIOD_END_CTES}
SELECT status, band, count(*) AS pair_count, count(DISTINCT kpi) AS kpi_count,
       count(*) FILTER (red) AS red_list_pairs
FROM pairs GROUP BY status, band"""
