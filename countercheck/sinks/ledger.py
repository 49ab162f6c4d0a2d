"""The persisted ledger of a completed comparison, from which all its results are read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countercheck import files, rules
from countercheck.operators.attention import is_on_red_list
from countercheck.operators.reconciliation import with_absent_markers
from countercheck.sinks.partitioned import PartitionedTable

_SCHEMA = (
    "kpi_date string, kpi string, fact1 string, fact2 string, deviation double, difference double,"
    " band string, paired boolean, counted boolean, absent boolean, status string, section string"
)


class StoredLedger:
    """`Reconciliation.ledger` partitioned by status and section, so reads can prune partitions.

    A matched pair's section is its band if the band is red, and `present` otherwise. The other
    sections are `absent` and `unpaired`, which holds baseline rows kept only for counting.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, f"{path}/rows", _SCHEMA, ["status", "section"]
        )
        self._run_note = f"{path}/rows/_RUN"
        self._rows: DataFrame | None = None

    def run_id(self) -> str | None:
        """Return the ID of the run that wrote the ledger, or None if missing or incomplete."""
        return files.read_text_file(self._table.spark, self._run_note)

    def replace(self, ledger_df: DataFrame, run_id: str) -> None:
        section = (
            F.when(F.col("band").isin(*rules.RED_BANDS), F.col("band"))
            .when(F.col("paired"), rules.PRESENT)
            .when(F.col("absent"), rules.ABSENT)
            .otherwise("unpaired")
        )
        self._rows = None
        self._table.replace_all(ledger_df.withColumn("section", section))
        files.write_text_file(self._table.spark, self._run_note, run_id)

    def read(self, *sections: str) -> DataFrame:
        """Read the given sections, or all of them by default. Files are listed only once."""
        if self._rows is None:
            self._rows = self._table.read()
        return (
            self._rows.filter(F.col("section").isin(*sections))
            if sections
            else self._rows
        )

    def records(self, status: str, section: str, ignore_threshold: float) -> DataFrame:
        """Return a status's result records: all present ones, the absent ones, or one red list."""
        if section == rules.PRESENT:
            df = self.read(section, *rules.RED_BANDS)
        elif section == rules.ABSENT:
            df = with_absent_markers(self.read(section))
        else:
            df = self.read(section).filter(is_on_red_list(ignore_threshold))
        return df.filter(f"status = '{status}'").selectExpr(*rules.RESULT_COLUMNS)
