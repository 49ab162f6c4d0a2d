"""Registry of streaming jobs and their input tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from countercheck.sources.tables import DAILY_FACT_TABLES, read_tables
from countercheck.streaming import comparison, corrections, monitoring
from countercheck.streaming.io import StreamSink, FileStreamSource, RunningJob


@dataclass(frozen=True)
class StreamJob:
    """A job with its streaming (`arriving`) and static (`standing`) input tables."""

    run: Callable[..., RunningJob]
    arriving: tuple[str, ...]
    standing: tuple[str, ...] = ()

    def start(
        self, spark: SparkSession, input_dir: str, static_dir: str, sink: StreamSink
    ) -> RunningJob:
        """Start streaming files from `input_dir/<table>`, with static tables from `static_dir`."""
        sources = (
            FileStreamSource(spark, table, f"{input_dir}/{table}")
            for table in self.arriving
        )
        return self.run(*sources, *read_tables(spark, static_dir, *self.standing), sink)


_DAILY_STATIC_TABLES = ("daily_baseline", "report_kpis")
_PERIOD_END_STATIC_TABLES = ("kpi_baseline", "report_kpis")

STREAM_JOBS = {
    "red_alerts": StreamJob(
        comparison.red_alerts, ("daily_candidate",), _DAILY_STATIC_TABLES
    ),
    "band_counts": StreamJob(
        comparison.band_counts, ("kpi_candidate",), _PERIOD_END_STATIC_TABLES
    ),
    "absent_tracker": StreamJob(
        monitoring.delivery_tracker, ("daily_candidate",), _DAILY_STATIC_TABLES
    ),
    "daily_match": StreamJob(comparison.daily_disagreements, DAILY_FACT_TABLES),
    "restatement_upsert": StreamJob(corrections.latest_corrections, ("restatements",)),
    "load_lateness": StreamJob(monitoring.load_lateness, ("daily_candidate",)),
}
