"""The migration's Parquet tables, stored as `<base_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "kpi_baseline": "kpi_date string, kpi string, fact1 string",
    "kpi_candidate": "kpi_date string, kpi string, fact2 string",
    "candidate_builds": "kpi_date string, kpi string, fact2 string, build_no bigint",
    "report_kpis": "kpi string, report_id bigint",
    "daily_baseline": "kpi_date string, kpi string, fact1 string",
    "daily_candidate": "kpi_date string, kpi string, fact2 string, loaded_at timestamp",
    "restatements": (
        "change_id bigint, kpi_date string, kpi string, fact2 string, change_kind string,"
        " changed_at timestamp"
    ),
    "export_lines": "feed_id bigint, export_kind string, line_no bigint, line_text string",
    "kpi_renames": "rename_id bigint, old_kpi string, new_kpi string, renamed_at timestamp",
    "kpi_lineage": "kpi string, input_kpi string",
    "review_verdicts": "review_id bigint, kpi string, verdict string, reviewed_at timestamp",
}

PERIOD_END_FACT_TABLES = ("kpi_baseline", "kpi_candidate")
DAILY_FACT_TABLES = ("daily_baseline", "daily_candidate")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir}/{name}.parquet")


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, base_dir, name) for name in names]
