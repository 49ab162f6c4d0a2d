"""Streaming comparison of baseline and candidate facts.

Each job keeps its state in keyed tables under its checkpoint directory. A micro-batch reads only
the state for its own keys and is salted on its own hot keys, so cost scales with batch size and
nothing depends on arrival order. Static tables are classified and persisted on the first start;
a new baseline requires a new checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countercheck import rules
from countercheck.functions import days, facts
from countercheck.operators.attention import PAIR_TEXT_COLUMNS
from countercheck.operators.frames import (
    KPI_DATE_KEY,
    distinct_kpis,
    with_measures,
    with_numeric_facts,
)
from countercheck.operators.reconciliation import (
    Reconciliation,
    classify,
    prepare_join_side,
)
from countercheck.operators.same_date import find_red_pairs
from countercheck.scale import skew
from countercheck.scale.scratch import COMPACT_CODEC, materialize
from countercheck.sinks.partitioned import PartitionedTable, SnapshotTable
from countercheck.streaming.io import StreamSink, FileStreamSource, RunningJob
from countercheck.streaming.state import BatchKeys, KeyedStateTable

_OLD_SCHEMA = "kpi_date string, kpi string, fact1 string"
_NEW_SCHEMA = "kpi_date string, kpi string, fact2 string"
_ALERT_SCHEMA = (
    f"{_OLD_SCHEMA}, fact2 string, deviation double, difference double, band string"
)
_COUNT_SCHEMA = "status string, band string, pair_count bigint"
_DAILY_SCHEMA = "kpi string, kpi_day date, fact string, is_old boolean"
_DISAGREEMENT_SCHEMA = "kpi string, kpi_day date, fact1 string, fact2 string, difference double, deviation double"
_DAILY_KEY = ["kpi", "kpi_day"]
_IS_CRITICAL = f"status = '{rules.CRITICAL}'"


def red_alerts(
    candidate: FileStreamSource,
    baseline: DataFrame,
    report_kpis: DataFrame,
    destination: StreamSink,
    ignore: float = rules.DEFAULT_IGNORE_THRESHOLD,
) -> RunningJob:
    """Append one alert for each same-date fact pair of a critical KPI that is in the red band."""
    spark = candidate.spark
    baseline_state = KeyedStateTable(
        spark, f"{destination.checkpoint}/baseline", _OLD_SCHEMA, KPI_DATE_KEY
    )
    baseline_state.fill_once(
        lambda: classify(baseline, report_kpis).filter(_IS_CRITICAL)
    )
    alerts_table = KeyedStateTable(
        spark, destination.table, _ALERT_SCHEMA, KPI_DATE_KEY
    )

    def write_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = BatchKeys(batch_df, KPI_DATE_KEY)
        red_pairs = find_red_pairs(baseline_state.read(batch_keys), batch_df, ignore)
        existing_alerts = alerts_table.read(batch_keys, before=batch_id)
        alerts_table.write(
            red_pairs.join(existing_alerts, list(PAIR_TEXT_COLUMNS), "left_anti"),
            batch_id,
        )

    stream_df = candidate.stream().select(*KPI_DATE_KEY, "fact2").dropna()
    return RunningJob(
        destination.for_each_batch(stream_df, write_new_alerts), alerts_table.read
    )


def band_counts(
    candidate: FileStreamSource,
    baseline: DataFrame,
    report_kpis: DataFrame,
    destination: StreamSink,
) -> RunningJob:
    """Publish the number of pairs per status and band after each batch of the period-end export.

    Each batch counts only the rows that form new pairs, so counts are additive across batches.
    """
    spark = candidate.spark
    checkpoint_dir = destination.checkpoint
    baseline_state = KeyedStateTable(
        spark, f"{checkpoint_dir}/baseline", f"{_OLD_SCHEMA}, status string", ["kpi"]
    )
    baseline_state.fill_once(
        lambda: classify(baseline.filter("kpi IS NOT NULL"), report_kpis)
    )
    seen_state = KeyedStateTable(
        spark, f"{checkpoint_dir}/seen", f"{_NEW_SCHEMA}, status string", ["kpi"]
    )
    counts_table = PartitionedTable(
        spark, f"{checkpoint_dir}/counts", f"{_COUNT_SCHEMA}, batch long", ["batch"]
    )
    counts_table.create_if_missing()
    output_table = SnapshotTable(
        spark, destination.table, StructType.fromDDL(_COUNT_SCHEMA)
    )

    def sum_pair_counts(df: DataFrame, count_col: str) -> DataFrame:
        totals = df.groupBy("status", "band").agg(F.sum(count_col).alias("pair_count"))
        return totals.filter("pair_count > 0")

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = BatchKeys(batch_df, ["kpi"])
        baseline_df = materialize(baseline_state.read(batch_keys))
        critical_kpis = distinct_kpis(baseline_df.filter(_IS_CRITICAL), "listed")
        key_stats = skew.measure(batch_df, ["kpi"], at_most=batch_keys.most_rows)
        incoming_df = prepare_join_side(
            key_stats.without_hot_copies(batch_df), critical_kpis, key_stats
        )
        seen_df = seen_state.read(batch_keys, before=batch_id)
        join_condition = [
            incoming_df[name].eqNullSafe(seen_df[name]) for name in batch_df.columns
        ]
        seen_state.write(
            incoming_df.join(seen_df, join_condition, "left_anti"), batch_id
        )
        unseen_df = seen_state.written_by(batch_id)
        pairs = Reconciliation(
            baseline_df, unseen_df, unseen_df.filter(_IS_CRITICAL)
        ).weighted_pairs()
        counts_table.replace_partitions(
            sum_pair_counts(pairs, "weight").withColumn("batch", F.lit(batch_id))
        )
        output_table.replace(sum_pair_counts(counts_table.read(), "pair_count"))

    stream_df = candidate.stream().select("kpi_date", "kpi", "fact2")
    return RunningJob(
        destination.for_each_batch(stream_df, update_counts, distinct=False),
        output_table.read,
    )


def daily_disagreements(
    baseline: FileStreamSource, candidate: FileStreamSource, destination: StreamSink
) -> RunningJob:
    """Append each pair of differing finite facts for a KPI and day, regardless of arrival order.

    A pair is emitted by the batch in which the later of its two rows first appears. A single
    shuffle both deduplicates the batch and separates new rows from previously seen ones.
    """
    spark = baseline.spark
    seen_state = KeyedStateTable(
        spark, f"{destination.checkpoint}/seen", _DAILY_SCHEMA, _DAILY_KEY
    )
    output_table = KeyedStateTable(
        spark, destination.table, _DISAGREEMENT_SCHEMA, _DAILY_KEY
    )

    def read_daily_facts(source: FileStreamSource, fact_col: str) -> DataFrame:
        parsed_df = source.stream().withColumn("value", facts.parse_number(fact_col))
        return parsed_df.filter(facts.is_finite("value")).select(
            "kpi",
            days.parse_date("kpi_date").alias("kpi_day"),
            F.col(fact_col).alias("fact"),
            F.lit(source is baseline).alias("is_old"),
        )

    def write_disagreements(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = seen_state.read(BatchKeys(batch_df, _DAILY_KEY), before=batch_id)
        facts_df = batch_df.selectExpr("*", "true AS fresh").union(
            seen_df.selectExpr("*", "false AS fresh")
        )
        facts_df = facts_df.groupBy(batch_df.columns).agg(F.min("fresh").alias("fresh"))
        facts_df = materialize(facts_df, compression=COMPACT_CODEC)
        seen_state.write(facts_df.filter("fresh"), batch_id)

        baseline_df = facts_df.filter("is_old").selectExpr(
            *_DAILY_KEY, "fact AS fact1", "fresh AS fresh1"
        )
        candidate_df = facts_df.filter("NOT is_old").selectExpr(
            *_DAILY_KEY, "fact AS fact2", "fresh AS fresh2"
        )
        grid = skew.Grid.measure(baseline_df, candidate_df, _DAILY_KEY)
        if not (grid.left_load.rows and grid.right_load.rows):
            return
        # For hot keys, avoid rejoining previously seen rows: the many pairs would only be filtered out.
        is_hot = grid.left_load.is_hot() | grid.right_load.is_hot()
        main_pairs = grid.join(
            baseline_df.filter(F.col("fresh1") | ~is_hot), candidate_df
        )
        hot_pairs = grid.join(
            baseline_df.filter(~F.col("fresh1") & is_hot),
            candidate_df.filter(F.col("fresh2") & is_hot),
        )
        new_pairs = main_pairs.filter("fresh1 OR fresh2").unionByName(hot_pairs)
        output_table.write(
            with_measures(with_numeric_facts(new_pairs).filter("old <> new")), batch_id
        )

    stream_df = (
        read_daily_facts(baseline, "fact1")
        .union(read_daily_facts(candidate, "fact2"))
        .dropna()
    )
    query = destination.for_each_batch(stream_df, write_disagreements, distinct=False)
    return RunningJob(query, output_table.read)
