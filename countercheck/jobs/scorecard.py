"""Daily scorecard for the parallel run, updated incrementally as late-arriving rows are loaded."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countercheck.functions import days
from countercheck.operators import daily
from countercheck.scale import skew
from countercheck.scale.scratch import materialize, release
from countercheck.sinks.partitioned import PartitionedTable

_COUNT_COLUMNS = daily.SCORECARD_COUNTS
_SCHEMA = "kpi_day date, status string, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)


class Scorecard:
    """The `output/scorecard` table, partitioned by day.

    A day is always recomputed from all its rows rather than adjusted by a delta. A late-arriving row
    that conflicts with an earlier one can therefore retract a value, and runs are idempotent.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._table = PartitionedTable(
            spark, f"{output}/scorecard", _SCHEMA, ["kpi_day"]
        )

    def rebuild(
        self, baseline: DataFrame, candidate: DataFrame, report_kpis: DataFrame
    ) -> None:
        """Recompute all days and overwrite the table."""
        self._table.replace_all(_compute_scorecard(baseline, candidate, report_kpis))

    def update(
        self,
        baseline: DataFrame,
        candidate: DataFrame,
        report_kpis: DataFrame,
        since: datetime.datetime,
    ) -> None:
        """Overwrite the days with candidate rows whose `loaded_at` is null or at or after `since`."""
        new_rows_df = candidate.filter(
            F.isnull("loaded_at") | (F.col("loaded_at") >= since)
        )
        valid_df = new_rows_df.filter(
            F.isnotnull("kpi") & days.parse_date("kpi_date").isNotNull()
        )
        # The number of distinct dates is bounded, and a literal list is pushed down to both scans.
        affected_dates = [
            row.kpi_date for row in valid_df.select("kpi_date").distinct().collect()
        ]
        is_affected = F.col("kpi_date").isin(affected_dates)
        counts_df = materialize(
            _compute_scorecard(
                baseline.filter(is_affected), candidate.filter(is_affected), report_kpis
            )
        )
        self._table.replace_partitions(counts_df)
        written_dates = {
            day
            for (day,) in counts_df.select(F.col("kpi_day").cast("string")).collect()
        }
        for day_without_values in set(affected_dates) - written_dates:
            self._table.replace_partition(counts_df.limit(0), day_without_values)
        release(counts_df)

    def read(self) -> DataFrame:
        """Return the counts for each day and status that has at least one value."""
        return self._table.read().select("kpi_day", "status", *_COUNT_COLUMNS)


def _compute_scorecard(
    baseline: DataFrame, candidate: DataFrame, report_kpis: DataFrame
) -> DataFrame:
    """Compute the scorecard, repartitioned for writing.

    The output has few rows but many table partitions, so it is distributed by day, not by size.
    """
    counts_df = daily.build_scorecard(
        daily.daily_values(baseline, candidate), report_kpis
    )
    return skew.repartition_evenly(counts_df, "kpi_day")
