"""A persisted reconciliation, updated incrementally for each build of the candidate system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.functions import facts
from countercheck.operators.attention import PAIR_TEXT_COLUMNS, is_on_red_list
from countercheck.operators.builds import (
    find_changed_kpis,
    kpi_hash,
    find_changed_kpi_hashes,
)
from countercheck.operators.frames import (
    distinct_kpis,
    union_by_name,
    pad_missing_groups,
    with_measures,
    with_numeric_facts,
)
from countercheck.operators.reconciliation import Reconciliation, with_absent_markers
from countercheck.scale.scratch import COMPACT_CODEC, materialize, temporary_tables
from countercheck.scale.sieve import Sieve
from countercheck.sinks.partitioned import PartitionedTable

# Sentinel build number for the initial export, which precedes all builds.
INITIAL_BUILD_NO = -(2**63)

_RECORD_SCHEMA = (
    "kpi_date string, kpi string, fact1 string, fact2 string, status string"
)
_CHANGE_SCHEMA = f"{_RECORD_SCHEMA}, deviation double, difference double, change int, build_no bigint"
_ABSENT_SCHEMA = (
    f"{_RECORD_SCHEMA}, deviation string, difference string, build_no bigint"
)
_METRIC_COLUMNS = "changed_kpis added_pairs removed_pairs present_rows red_list_pairs absent_rows".split()
_HISTORY_SCHEMA = (
    f"status string, {' bigint, '.join(_METRIC_COLUMNS)} bigint, build_no bigint"
)


class BuildLog:
    """Maintains three tables under `output`, each partitioned by build number.

    `pair_changes` holds the pairs that a build adds (`change` 1) and removes (-1), `absent` its
    absent rows, and `history` its metrics. A run depends only on earlier builds' partitions and
    overwrites its own, so reruns and restarts are idempotent. Builds must be processed in
    ascending order.
    """

    def __init__(self, baseline: DataFrame, report_kpis: DataFrame, output: str):
        self._spark = baseline.sparkSession
        self._baseline = baseline
        self._reports = report_kpis
        self._changes = self._table(f"{output}/pair_changes", _CHANGE_SCHEMA)
        self._absent = self._table(f"{output}/absent", _ABSENT_SCHEMA)
        self._history = self._table(f"{output}/history", _HISTORY_SCHEMA)

    @temporary_tables()
    def start(self, export: DataFrame) -> None:
        """Fully reconcile the initial export. A single join produces both pairs and absent rows."""
        ledger_df = Reconciliation(self._baseline, export, self._reports).ledger()
        records_df = ledger_df.filter("paired OR absent").select(
            *PAIR_TEXT_COLUMNS, "status", "paired"
        )
        records_df = materialize(records_df, compression=COMPACT_CODEC)
        pairs_df = with_measures(
            with_numeric_facts(records_df.filter("paired"))
        ).select(*rules.RESULT_COLUMNS)
        absent_df = with_absent_markers(records_df.filter("NOT paired")).select(
            *rules.RESULT_COLUMNS
        )
        self._changes.replace_partition(
            pairs_df.withColumn("change", F.lit(1)), INITIAL_BUILD_NO
        )
        self._absent.replace_partition(absent_df, INITIAL_BUILD_NO)

    @temporary_tables()
    def advance(self, build_no: int, export: DataFrame, previous: DataFrame) -> None:
        """Ingest a build's export, recomputing pairs only for KPIs that changed since `previous`.

        `previous` is the last ingested export. Rows of nearly all unchanged KPIs are filtered out
        during the scan, and their absent rows are carried forward. A null KPI in either export, or
        an empty `export`, affects the absence check for every KPI, so in those cases all absent
        rows are recomputed.
        """
        previous_build_no = self._build_before(build_no)
        with Sieve(find_changed_kpi_hashes(previous, export)) as change_filter:
            maybe_changed = change_filter.passes(kpi_hash())
            has_kpi = F.isnotnull("kpi")
            baseline_df, reports_df = (
                materialize(
                    df.filter(has_kpi & maybe_changed), compression=COMPACT_CODEC
                )
                for df in (self._baseline, self._reports.select("kpi"))
            )
            before_df, after_df = (
                materialize(
                    df.filter(~has_kpi | maybe_changed), compression=COMPACT_CODEC
                )
                for df in (previous, export)
            )
            reconciliation = Reconciliation(baseline_df, after_df, reports_df)
            self._changes.replace_partition(
                reconciliation.changes_since(before_df), build_no
            )
            if _is_nonempty_without_null_kpis(
                export, sifted=union_by_name(after_df, before_df.filter(~has_kpi))
            ):
                unchanged_df = self.absent(previous_build_no).filter(
                    has_kpi & ~maybe_changed
                )
                absent_df = unchanged_df.unionByName(reconciliation.absent())
            else:
                absent_df = Reconciliation(
                    self._baseline, export, self._reports
                ).absent()
            self._absent.replace_partition(absent_df, build_no)
        metrics_df = self._figures(
            build_no,
            previous_build_no,
            find_changed_kpis(before_df, after_df),
            reports_df,
        )
        self._history.replace_partition(metrics_df, build_no)

    def present(self, build_no: int) -> DataFrame:
        """Return the pairs as of a build, matching the result of a full reconciliation."""
        return _net_changes(
            self._changes.read().filter(F.col("build_no") <= build_no)
        ).drop("change")

    def absent(self, build_no: int) -> DataFrame:
        """Return the absent rows for a build."""
        absent_df = self._absent.read().filter(F.col("build_no") == build_no)
        return absent_df.select(*rules.RESULT_COLUMNS)

    def history(self) -> DataFrame:
        """Return change counts and resulting totals per completed build and status."""
        return self._history.read().select("build_no", "status", *_METRIC_COLUMNS)

    def _table(self, path: str, schema: str) -> PartitionedTable:
        table = PartitionedTable(
            self._spark, path, schema, ("build_no",), COMPACT_CODEC
        )
        table.create_if_missing()
        return table

    def _build_before(self, build_no: int) -> int:
        earlier_builds = self.history().filter(F.col("build_no") < build_no).collect()
        return max((row.build_no for row in earlier_builds), default=INITIAL_BUILD_NO)

    def _figures(
        self,
        build_no: int,
        previous_build_no: int,
        changed_kpis: DataFrame,
        reports: DataFrame,
    ) -> DataFrame:
        """Compute a build's history rows, adding later changes to the previous build's totals."""
        is_current_build = F.col("build_no") == build_no
        change = F.col("change")
        delta_df = self._changes.read().filter(F.col("build_no") <= build_no)
        # The initial export has no history rows, so its pairs are counted with the first build's.
        if previous_build_no != INITIAL_BUILD_NO:
            delta_df = delta_df.filter(F.col("build_no") > previous_build_no)
        previous_totals_df = self.history().filter(
            F.col("build_no") == previous_build_no
        )
        listed_kpis_df = distinct_kpis(reports, "listed")
        counts_df = union_by_name(
            previous_totals_df.select("status", "present_rows", "red_list_pairs"),
            changed_kpis.join(listed_kpis_df, "kpi", "left").select(
                facts.criticality_status("listed").alias("status"),
                F.lit(1).alias("changed_kpis"),
            ),
            delta_df.select(
                "status",
                (is_current_build & (change > 0)).cast("int").alias("added_pairs"),
                (is_current_build & (change < 0)).cast("int").alias("removed_pairs"),
                change.alias("present_rows"),
                F.when(is_on_red_list(), change).alias("red_list_pairs"),
            ),
            self.absent(build_no).selectExpr("status", "1 AS absent_rows"),
        )
        by_status = pad_missing_groups(counts_df, status=rules.STATUSES).groupBy(
            "status"
        )
        return by_status.agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _METRIC_COLUMNS)
        )


def _is_nonempty_without_null_kpis(export: DataFrame, sifted: DataFrame) -> bool:
    """Return whether `export` is non-empty and neither it nor the previous export has a null KPI.

    `sifted` holds a subset of the rows of `export` plus all null-KPI rows from both exports.
    `export` itself is scanned only if `sifted` is empty, and then only up to its first row.
    """
    all_non_null = sifted.agg(F.bool_and(F.isnotnull("kpi"))).first()[0]
    return not export.isEmpty() if all_non_null is None else all_non_null


def _net_changes(changes: DataFrame) -> DataFrame:
    """Return pairs with a nonzero net change. A pair's text columns determine its measures."""
    net_df = changes.groupBy(*PAIR_TEXT_COLUMNS, "status").agg(
        F.min("deviation").alias("deviation"),
        F.min("difference").alias("difference"),
        F.sum("change").cast("int").alias("change"),
    )
    return net_df.filter("change <> 0").select(*rules.RESULT_COLUMNS, "change")
