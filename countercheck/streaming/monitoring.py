"""Streaming jobs that monitor the completeness and lateness of candidate deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countercheck.functions import days
from countercheck.operators.frames import distinct_kpis
from countercheck.scale import skew
from countercheck.sinks.upserts import UpsertTable
from countercheck.streaming.io import StreamSink, FileStreamSource, RunningJob
from countercheck.streaming.repeats import deduplicate_stream
from countercheck.streaming.state import BatchKeys, KeyedStateTable

_LOAD_TIME_FIELDS = "first_loaded_at timestamp, last_loaded_at timestamp"
_TRACKER_SCHEMA = (
    f"kpi string, delivered boolean, date_count bigint, {_LOAD_TIME_FIELDS}"
)
_LOAD_TIME_RANGE_EXPRS = (
    "min(first_loaded_at) AS first_loaded_at",
    "max(last_loaded_at) AS last_loaded_at",
)


def delivery_tracker(
    candidate: FileStreamSource,
    baseline: DataFrame,
    report_kpis: DataFrame,
    destination: StreamSink,
) -> RunningJob:
    """Track the delivery status, date count and load time range of each critical baseline KPI.

    State holds dates only for tracked KPIs, and each batch upserts only the KPIs it contains.
    """
    spark = candidate.spark
    checkpoint_dir = destination.checkpoint
    tracked_state = KeyedStateTable(
        spark, f"{checkpoint_dir}/tracked", "kpi string", ["kpi"]
    )
    seen_state = KeyedStateTable(
        spark,
        f"{checkpoint_dir}/seen",
        f"kpi string, kpi_date string, {_LOAD_TIME_FIELDS}",
        ["kpi"],
    )
    output_table = UpsertTable(
        spark,
        destination.table,
        _TRACKER_SCHEMA,
        _merge_tracker_versions,
        "part",
        F.lit("all"),
    )

    def seed_critical_kpis() -> DataFrame:
        listed_kpis = distinct_kpis(report_kpis, "listed")
        critical_kpis = distinct_kpis(baseline, "tracked").join(
            listed_kpis, "kpi", "left_semi"
        )
        undelivered_df = critical_kpis.selectExpr(
            "kpi", "false AS delivered", "0L AS date_count"
        )
        output_table.merge(undelivered_df.to(StructType.fromDDL(_TRACKER_SCHEMA)))
        return critical_kpis

    def update_tracker(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = BatchKeys(batch_df, ["kpi"])
        load_times = batch_df.groupBy("kpi", "kpi_date").agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        key_stats = skew.measure(batch_df, ["kpi"])
        seen_state.write(
            skew.salted_lookup_join(
                load_times, tracked_state.read(batch_keys), key_stats, "left_semi"
            ),
            batch_id,
        )
        agg_exprs = (
            "true AS delivered",
            "count(DISTINCT kpi_date) AS date_count",
            *_LOAD_TIME_RANGE_EXPRS,
        )
        output_table.append(
            seen_state.read(batch_keys).groupBy("kpi").agg(*map(F.expr, agg_exprs))
        )

    tracked_state.fill_once(seed_critical_kpis)
    stream_df = (
        candidate.stream()
        .filter("kpi IS NOT NULL")
        .select("kpi", "kpi_date", "loaded_at")
    )
    return RunningJob(
        destination.for_each_batch(stream_df, update_tracker), output_table.read
    )


def _merge_tracker_versions(versions: DataFrame) -> DataFrame:
    """Merge versions into one row per KPI. Metrics are monotonic, so min/max gives the latest value."""
    agg_exprs = (
        "max(delivered) AS delivered",
        "max(date_count) AS date_count",
        *_LOAD_TIME_RANGE_EXPRS,
    )
    return versions.groupBy("kpi").agg(*map(F.expr, agg_exprs))


def load_lateness(
    candidate: FileStreamSource, destination: StreamSink, grace_days: int = 1
) -> RunningJob:
    """Count distinct rows per UTC load hour, and those loaded over `grace_days` after their KPI date."""
    deduplicated_df = deduplicate_stream(
        candidate.stream().filter("loaded_at IS NOT NULL")
    )
    delays = deduplicated_df.select(
        F.window("loaded_at", "1 hour").start.alias("hour_start"),
        F.datediff(days.to_utc_date("loaded_at"), days.parse_date("kpi_date")).alias(
            "delay"
        ),
    )
    hourly_stats = delays.groupBy("hour_start").agg(
        F.expr("count(*) AS loaded_rows"),
        F.expr("count_if(delay IS NULL) AS undated_rows"),
        F.count_if(F.col("delay") > grace_days).alias("late_rows"),
        F.expr("max(delay) AS max_delay_days"),
    )
    return destination.publish(hourly_stats)
