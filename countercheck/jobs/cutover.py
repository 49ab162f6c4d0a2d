"""Publish the unified daily history that reports read after the legacy system is retired."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck.functions import days, facts
from countercheck.operators import restatements
from countercheck.operators.renames import resolve_renames
from countercheck.scale import skew
from countercheck.scale.scratch import materialize, temporary_tables

_KEY_COLUMNS = ["kpi", "kpi_day"]


@temporary_tables()
def publish_history(
    baseline: DataFrame,
    candidate: DataFrame,
    log: DataFrame,
    renames: DataFrame,
    cutover: datetime.date,
    output: str,
) -> DataFrame:
    """Overwrite and return the `output/history` table, with one value per KPI and day.

    Days before `cutover` come from the baseline. All other days come from the candidate, with every
    restatement in `log` applied. Neither source backfills gaps in the other. KPIs are mapped to
    their current names. If a KPI and day has conflicting values, including conflicts caused by
    merged names, none is published: each distinct value gets a row in `output/quarantine`.
    """
    day = days.parse_date("kpi_date")
    versions_df = restatements.loads_to_versions(candidate).union(
        restatements.changes_to_versions(log)
    )
    restated_df = restatements.latest_versions(versions_df.filter(day >= cutover))
    pre_cutover_df = baseline.filter(day < cutover).select(
        "kpi", "kpi_date", F.col("fact1").alias("fact")
    )
    values_df = materialize(
        pre_cutover_df.union(restated_df.select("kpi", "kpi_date", "fact2"))
        .withColumn("number", facts.parse_number("fact"))
        .select(
            "kpi",
            day.alias("kpi_day"),
            facts.finite_or_null("number").alias("kpi_value"),
        )
        .dropna()
        .distinct()
    )
    rename_lookup_df = resolve_renames(renames).selectExpr(
        "old_kpi AS kpi", "final_kpi"
    )
    renamed_df = skew.salted_lookup_join(
        values_df, rename_lookup_df, skew.measure(values_df, ["kpi"])
    ).selectExpr("coalesce(final_kpi, kpi) AS kpi", "kpi_day", "kpi_value")
    aggregated_df = materialize(
        renamed_df.groupBy(*_KEY_COLUMNS).agg(
            F.min("kpi_value").alias("kpi_value"),
            F.expr("min(kpi_value) = max(kpi_value) AS agreed"),
            F.count("*").alias("rows"),
        )
    )

    def overwrite_table(name: str, df: DataFrame) -> DataFrame:
        source_system = F.when(F.col("kpi_day") < cutover, "baseline").otherwise(
            "candidate"
        )
        output_df = df.select(
            *_KEY_COLUMNS, "kpi_value", source_system.alias("source_system")
        )
        output_df.write.mode("overwrite").parquet(f"{output}/{name}")
        return df.sparkSession.read.schema(output_df.schema).parquet(f"{output}/{name}")

    (key_distribution,) = skew.measure_key_distributions(
        (aggregated_df, _KEY_COLUMNS), weight="rows"
    )
    conflicts_df = aggregated_df.filter("NOT agreed").select(_KEY_COLUMNS)
    overwrite_table(
        "quarantine",
        skew.salted_lookup_join(
            renamed_df, conflicts_df, key_distribution, "left_semi"
        ).distinct(),
    )
    return overwrite_table("history", aggregated_df.filter("agreed"))
