"""Check which KPIs each table contains and how often, using counts instead of row-level joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck.functions import facts
from countercheck.operators.frames import union_fact_tables, union_by_name
from countercheck.scale import skew

_COPIES_PER_BLOCK = 4096
_SPLITS_PER_TASK = 16


def find_coverage_gaps(
    baseline: DataFrame, candidate: DataFrame, report_kpis: DataFrame
) -> DataFrame:
    """Return KPIs found only in the baseline (`lost`), candidate (`new`) or reports (`listed_only`)."""
    listed_kpis = report_kpis.filter("kpi IS NOT NULL").selectExpr(
        "kpi", "report_id", "true AS listed"
    )
    counts = (
        union_by_name(
            union_fact_tables(baseline, candidate).drop("old", "new"), listed_kpis
        )
        .distinct()
        .groupBy("kpi")
        .agg(
            F.expr("count_if(is_old) AS old_rows"),
            F.expr("count_if(NOT is_old) AS new_rows"),
            facts.criticality_status("bool_or(listed)").alias("status"),
            F.expr("count(report_id) AS report_count"),
        )
    )
    gap_expr = "CASE WHEN old_rows > 0 THEN 'lost' WHEN new_rows > 0 THEN 'new' ELSE 'listed_only' END"
    return counts.filter("old_rows = 0 OR new_rows = 0").selectExpr(
        "kpi",
        f"{gap_expr} AS gap",
        "status",
        "old_rows + new_rows AS fact_rows",
        "report_count",
    )


def audit_join_fanout(
    baseline: DataFrame, candidate: DataFrame, report_kpis: DataFrame
) -> DataFrame:
    """Return the KPIs with more pairs than baseline rows, as the join key excludes the date.

    A KPI's pair count is the number of distinct rows on the side that supplies the date, times the
    number of distinct facts on the other side.
    """
    distinct_rows = union_fact_tables(baseline, candidate).drop("old", "new").distinct()
    per_fact = distinct_rows.groupBy("kpi", "is_old", "fact1", "fact2").agg(
        F.expr("count(*) AS dates")
    )
    counts = (
        union_by_name(per_fact, report_kpis.selectExpr("kpi", "true AS listed"))
        .groupBy("kpi")
        .agg(
            F.expr("sum(dates) FILTER (WHERE is_old) AS baseline_rows"),
            F.expr("sum(dates) FILTER (WHERE NOT is_old) AS candidate_rows"),
            F.expr("count_if(is_old) AS old_facts"),
            F.expr("count_if(NOT is_old) AS new_facts"),
            F.expr("bool_or(listed) AS listed"),
        )
    )
    return counts.select(
        "kpi",
        facts.criticality_status("listed").alias("status"),
        "baseline_rows",
        "candidate_rows",
        F.expr(
            "if(listed, baseline_rows * new_facts, candidate_rows * old_facts) AS pair_count"
        ),
    ).filter("pair_count > baseline_rows")


def match_report_kpis_to_baseline(
    baseline: DataFrame, report_kpis: DataFrame
) -> DataFrame:
    """Return each report KPI once per matching report entry and baseline row, like an inner join.

    A KPI's output rows are identical, so only counts are shuffled and the rows are exploded last.
    A skewed KPI's count is split across tasks, which each generate their rows block by block.
    """
    occurrences = union_by_name(
        baseline.selectExpr("kpi", "1 AS old_row"),
        report_kpis.selectExpr("kpi", "1 AS entry"),
    )
    copy_counts = (
        occurrences.filter("kpi IS NOT NULL")
        .groupBy("kpi")
        .agg(F.expr("count(old_row) * count(entry) AS copies"))
        .filter("copies > 0")
    )
    num_blocks_expr = f"(copies - 1) DIV {_COPIES_PER_BLOCK} + 1"
    max_splits = _SPLITS_PER_TASK * skew.get_shuffle_partitions(baseline.sparkSession)
    splits = _split_copy_counts(copy_counts, f"least({num_blocks_expr}, {max_splits})")
    blocks = _split_copy_counts(
        skew.repartition_evenly(splits, "kpi", "part"), num_blocks_expr
    )
    return blocks.selectExpr("explode(array_repeat(kpi, int(copies))) AS kpi")


def _split_copy_counts(copy_counts: DataFrame, num_parts_expr: str) -> DataFrame:
    """Split each row into `num_parts_expr` rows whose `copies` sum to the original count."""
    with_num_parts = copy_counts.selectExpr(
        "kpi", "copies", f"{num_parts_expr} AS parts"
    )
    exploded = with_num_parts.withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    return exploded.selectExpr("kpi", "part", "(copies + part) DIV parts AS copies")
