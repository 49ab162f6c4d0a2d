"""Resolve and reconcile renamed KPIs using the candidate system's rename log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck.functions import facts
from countercheck.operators.frames import with_measures
from countercheck.scale import skew
from countercheck.scale.graphs import Edges, resolve_chains
from countercheck.scale.scratch import materialize


def resolve_renames(renames: DataFrame) -> DataFrame:
    """Return each renamed KPI's current name and `hops` count, flagging cycles as `circular`.

    If a KPI was renamed more than once, the latest rename wins. Ties go to the highest `rename_id`.
    """
    edges_df = (
        renames.filter("old_kpi <> new_kpi")
        .groupBy(F.col("old_kpi").alias("source"))
        .agg(F.expr("max_by(new_kpi, struct(renamed_at, rename_id)) AS target"))
    )
    return resolve_chains(Edges.store(edges_df)).selectExpr(
        "source AS old_kpi",
        "target AS final_kpi",
        "int(hops) AS hops",
        "hops IS NULL AS circular",
    )


def reconcile_renamed(
    baseline: DataFrame, candidate: DataFrame, renames: DataFrame
) -> DataFrame:
    """Compare baseline rows absent due to a rename with the candidate facts under the current name."""
    kpi_mapping_df = (
        resolve_renames(renames)
        .filter("NOT circular")
        .selectExpr("old_kpi AS kpi", "final_kpi")
        .join(candidate.select("kpi").distinct(), "kpi", "left_anti")
    )
    baseline_facts_df = baseline.select("kpi_date", "kpi", "fact1")
    old_df = materialize(
        skew.distinct_lookup_join(baseline_facts_df, kpi_mapping_df, ["kpi"], "inner")
    )
    new_df = candidate.selectExpr("kpi AS final_kpi", "fact2")
    pairs_df = skew.Grid.measure(old_df, new_df, ["final_kpi"]).join(
        old_df.withColumn("old", facts.parse_number("fact1")),
        new_df.distinct().withColumn("new", facts.parse_number("fact2")),
    )
    return with_measures(pairs_df).select(
        "kpi_date", "kpi", "final_kpi", "fact1", "fact2", "deviation", "difference"
    )
