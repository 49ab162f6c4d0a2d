"""The new system's fact table, with one row per KPI and date. Corrections are upserted into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countercheck.functions import days
from countercheck.operators.restatements import VERSION_SCHEMA, latest_versions
from countercheck.sinks.upserts import UpsertTable


class FactTable(UpsertTable):
    """The latest version of each key, partitioned by week.

    Deleted keys are kept as tombstones so that an older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        week_start = F.trunc(days.parse_date("kpi_date"), "week").cast("string")
        partition_expr = F.coalesce(week_start, F.lit("undated"))
        super().__init__(
            spark, path, VERSION_SCHEMA, latest_versions, "week", partition_expr
        )

    def current(self) -> DataFrame:
        """Return the current facts with the `change_id` that set each (null for loaded facts)."""
        return (
            self.read()
            .filter("NOT deleted")
            .select("kpi", "kpi_date", "fact2", "change_id")
        )
