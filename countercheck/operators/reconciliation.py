"""Period-end reconciliation of a legacy system (baseline) against its replacement (candidate).

Matching rules shared by all pair-based operators:

* The join key is the exact KPI name, and null never matches. Dates are not part of the join key.
* Rows are deduplicated on their string values: `100` and `100.0` are different rows.
* A pair is a distinct (kpi_date, kpi, fact1, fact2). Critical pairs use the baseline date and
  optional pairs use the candidate date.
* Absence follows SQL `NOT IN` semantics: if any candidate KPI is null, no row is reported absent.

Throughout the package, `fact1` and `fact2` are the baseline and candidate facts as strings, and
`old` and `new` are the same facts parsed as numbers.
"""

import logging
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.functions import facts
from countercheck.operators.frames import distinct_kpis, union_by_name, with_measures
from countercheck.operators.stand_ins import build_representative_pairs
from countercheck.scale import skew

_log = logging.getLogger(__name__)

# Maps each fact column to the status whose pairs take their date from that column's table.
_DATE_SOURCE_STATUS = {"fact1": rules.CRITICAL, "fact2": rules.OPTIONAL}


class _SaltedInputs(NamedTuple):
    """Both fact tables with heavily duplicated rows deduplicated, plus the KPI salting grid."""

    baseline: DataFrame
    candidate: DataFrame
    grid: skew.Grid


class Reconciliation:
    """Compares `baseline` (kpi_date, kpi, fact1) with `candidate` (kpi_date, kpi, fact2).

    `report_kpis` (kpi) lists the critical KPIs. `scope` names non-null columns present in all three
    tables, such as a feed id. Each scope value is reconciled independently, and the scope columns
    come first in every result.

    Requesting the first result triggers one counting pass over the required columns to detect hot
    keys. Each fact table is then shuffled and sorted once, by KPI and salt. Deduplication,
    classification and the join all reuse that ordering, and no table has to fit in memory.
    """

    def __init__(
        self,
        baseline: DataFrame,
        candidate: DataFrame,
        report_kpis: DataFrame,
        scope: Sequence[str] = (),
    ):
        self.scope = list(scope)
        self._name = [*scope, "kpi"]
        self._baseline = baseline.select(*scope, "kpi_date", "kpi", "fact1")
        self._candidate = candidate.select(*scope, "kpi_date", "kpi", "fact2")
        self._listed = distinct_kpis(report_kpis, "listed", scope)

    def classified(self, status: str | None = None) -> DataFrame:
        """Return the distinct baseline rows with their status, optionally filtered by `status`."""
        baseline, _, grid = self._for_names
        classified_df = _prepare_baseline(
            baseline, self._listed, skew.Grid.one_sided(grid.left_load)
        )
        return _filter_by_status(status, classified_df).select(
            *self._baseline.columns, "status"
        )

    def pairs(self, status: str | None = None) -> DataFrame:
        """Return the pairs with `band`, `old` and `new`, optionally filtered by `status`."""
        pairs_df = _build_pairs(self._for_pairs, self._listed, status)
        return pairs_df.selectExpr(
            *self.scope, *rules.RESULT_COLUMNS, "band", "old", "new"
        )

    def weighted_pairs(self, thresholds: Sequence[float] = ()) -> DataFrame:
        """Return pairs for counting only: kpi, status, deviation, difference, band and `weight`.

        Summing the weights gives exact per-KPI counts by band, by zero deviation and by difference
        above each of `thresholds`. Most rows are actual pairs with weight 1. A KPI with thousands
        of rows in both tables would explode the join, so its pairs are replaced by a few
        representative pairs per baseline value.
        """
        baseline, candidate, grid = self._for_pairs
        many_to_many_keys = grid.crowded_keys()
        is_many_to_many = many_to_many_keys.is_hot()
        regular_dfs = baseline.filter(~is_many_to_many), candidate.filter(
            ~is_many_to_many
        )
        pairs_df = _build_pairs(
            _SaltedInputs(*regular_dfs, grid.without(many_to_many_keys)), self._listed
        ).selectExpr(
            *self.scope,
            "kpi",
            "status",
            "deviation",
            "difference",
            "band",
            "1L AS weight",
        )
        if not many_to_many_keys.has_hot_keys:
            return pairs_df
        representative_df = build_representative_pairs(
            prepare_join_side(
                baseline.filter(is_many_to_many), self._listed, grid.left_load
            ),
            prepare_join_side(
                candidate.filter(is_many_to_many), self._listed, grid.right_load
            ),
            many_to_many_keys.keys,
            thresholds,
        )
        return pairs_df.unionByName(representative_df.select(pairs_df.columns))

    def present(self, status: str | None = None) -> DataFrame:
        """Return the pairs with only the scope and result columns."""
        return self.pairs(status).drop("band", "old", "new")

    def changes_since(self, previous_candidate: DataFrame) -> DataFrame:
        """Return `present` records added (`change` 1) or removed (-1) since `previous_candidate`.

        Each pair comes from one row on each side, so rows common to both candidates cancel out
        before the join and unchanged pairs are never generated.
        """
        combined_df = union_by_name(
            self._candidate.withColumn("change", F.lit(1)),
            previous_candidate.select(self._candidate.columns).withColumn(
                "change", F.lit(-1)
            ),
        )
        baseline, combined_df, grid = inputs = self._sides(combined_df)
        if not (grid.left_load.null_key_rows or grid.right_load.null_key_rows):
            # Without null KPIs the absence check has no special cases, so it can reuse these counts.
            self._for_names = inputs
        delta_df = (
            grid.right(combined_df.filter("kpi IS NOT NULL"), by=["fact2"])
            .repartition(*grid.cell)
            .join(grid.everywhere(self._listed), grid.cell, "left")
            .withColumn("kpi_date", F.expr("if(listed, NULL, kpi_date)"))
            .groupBy(*grid.cell, "fact2", "kpi_date")
            .agg(F.expr("int((min(change) + max(change)) / 2) AS change"))
            .filter("change <> 0")
        )
        old_df = _prepare_baseline(baseline, self._listed, grid).filter("makes_pairs")
        pairs_df = _join_sides(old_df, delta_df, grid.cell)
        return pairs_df.select(*self.scope, *rules.RESULT_COLUMNS, "change")

    def absent(self, status: str | None = None) -> DataFrame:
        """Return baseline rows whose KPI is missing from the candidate, as string-typed records."""
        absent_df = _filter_by_status(
            status, self._baseline_entries(self._for_names).filter("absent")
        )
        return with_absent_markers(absent_df).select(*self.scope, *rules.RESULT_COLUMNS)

    def details(self) -> DataFrame:
        """Return the present and absent records in one string-typed DataFrame."""
        string_columns = {
            name: F.when(F.col("absent"), marker).otherwise(F.col(name).cast("string"))
            for name, marker in rules.ABSENT_MARKERS.items()
        }
        records_df = (
            self.ledger().filter("paired OR absent").withColumns(string_columns)
        )
        return records_df.select(*self.scope, *rules.RESULT_COLUMNS)

    def ledger(self) -> DataFrame:
        """Return all pairs and distinct baseline rows, with the result columns, `band` and flags.

        `paired` marks the pairs. Each distinct baseline row is marked `counted` on exactly one
        output row, which also carries its `absent` flag. An unset flag is either false or null.
        """
        if self._for_pairs.grid.right_load.has_hot_keys:
            # The salted join replicates baseline rows here, so they must be counted separately.
            entries_df = union_by_name(
                self.pairs(), self._baseline_entries(self._for_pairs)
            )
        else:
            entries_df = self._entries_from_one_join()
        columns = (*rules.RESULT_COLUMNS, "band", "paired", "counted", "absent")
        return entries_df.withColumn("paired", F.isnotnull("band")).selectExpr(
            *self.scope, *columns
        )

    def weighted_ledger(self) -> DataFrame:
        """Return the `ledger` for counting only, with pairs weighted as in `weighted_pairs`."""
        if self._for_pairs.grid.crowded_keys().has_hot_keys:
            return union_by_name(
                self.weighted_pairs(), self._baseline_entries(self._for_pairs)
            )
        return self.ledger().withColumn("weight", F.lit(1))

    @cached_property
    def _for_pairs(self) -> _SaltedInputs:
        return self._sides(self._candidate)

    def _sides(self, new_df: DataFrame) -> _SaltedInputs:
        old_df, join_keys = self._baseline, self._name
        key_specs = (
            (old_df, join_keys),
            (new_df, join_keys),
            (old_df, [*join_keys, "fact1"]),
            (new_df, [*join_keys, "fact2"]),
        )
        *kpi_dists, old_fact_dist, new_fact_dist = skew.measure_key_distributions(
            *key_specs, many_to_many=True
        )
        deduped_dfs = old_fact_dist.without_hot_copies(
            old_df
        ), new_fact_dist.without_hot_copies(new_df)
        return _SaltedInputs(*deduped_dfs, skew.Grid(*kpi_dists))

    @cached_property
    def _for_names(self) -> _SaltedInputs:
        """Inputs for results without pairs, which only need the candidate's KPI names."""
        old_df = self._baseline
        new_df = self._candidate.select(self._name)
        join_keys = self._name
        *kpi_dists, old_fact_dist = skew.measure_key_distributions(
            (old_df, join_keys), (new_df, join_keys), (old_df, [*join_keys, "fact1"])
        )
        return _SaltedInputs(
            old_fact_dist.without_hot_copies(old_df), new_df, skew.Grid(*kpi_dists)
        )

    def _baseline_entries(self, inputs: _SaltedInputs) -> DataFrame:
        """Return distinct baseline rows with status and `absent`, using only candidate KPI names."""
        grid = skew.Grid.one_sided(inputs.grid.left_load)
        candidate_kpis = grid.everywhere(
            distinct_kpis(self._candidate, "delivered", self.scope)
        )
        joined_df = _prepare_baseline(inputs.baseline, self._listed, grid).join(
            candidate_kpis, grid.cell, "left"
        )
        return self._with_absence(joined_df, inputs).withColumn("counted", F.lit(True))

    def _entries_from_one_join(self) -> DataFrame:
        """Left join the baseline to the candidate, marking each row `counted` on its first match."""
        baseline, candidate, grid = self._for_pairs
        salted_keys = grid.cell
        match_window = Window.partitionBy(*salted_keys).orderBy("fact2", "kpi_date")
        old_df = _prepare_baseline(baseline, self._listed, grid)
        new_df = _prepare_candidate(candidate, self._listed, grid)
        numbered_df = new_df.withColumn("partner_no", F.row_number().over(match_window))
        joined_df = _join_sides(old_df, numbered_df, salted_keys, "left")
        flags = {
            "counted": F.expr("delivered IS NULL OR partner_no = 1"),
            "band": F.expr("if(delivered AND makes_pairs, band, NULL)"),
        }
        entries_df = joined_df.withColumns(flags).filter("counted OR makes_pairs")
        return self._with_absence(entries_df, self._for_pairs)

    def _with_absence(self, df: DataFrame, inputs: _SaltedInputs) -> DataFrame:
        """Add `absent` to `df`, whose `delivered` column flags the KPIs found in the candidate.

        Spark would execute `NOT IN` by broadcasting all candidate KPI names. Its special cases only
        depend on whether the candidate is empty or has a null KPI, so a regular join is enough.
        """
        if self.scope:
            row_counts = self._candidate.groupBy(*self.scope).agg(
                F.expr("count(*) AS new_rows"),
                F.expr("count_if(kpi IS NULL) AS nameless_rows"),
            )
            with_counts_df = skew.salted_lookup_join(
                df, row_counts, skew.measure(self._baseline, self.scope)
            )
        else:
            candidate_dist = inputs.grid.right_load
            if candidate_dist.null_key_rows:
                _log.warning(
                    "%d nameless candidate rows hide all absent KPIs",
                    candidate_dist.null_key_rows,
                )
            row_counts = {
                "new_rows": F.lit(candidate_dist.rows),
                "nameless_rows": F.lit(candidate_dist.null_key_rows),
            }
            with_counts_df = df.withColumns(row_counts)
        absent_condition = "nameless_rows = 0 AND kpi IS NOT NULL AND delivered IS NULL"
        return with_counts_df.withColumn(
            "absent", F.expr(f"if(new_rows > 0, {absent_condition}, true)")
        )


def classify(baseline: DataFrame, report_kpis: DataFrame) -> DataFrame:
    """Return distinct (kpi_date, kpi, fact1) rows with a status: Critical if a report uses the KPI."""
    old_df = baseline.select("kpi_date", "kpi", "fact1")
    kpi_dist, fact_dist = skew.measure_key_distributions(
        (old_df, ["kpi"]), (old_df, ["kpi", "fact1"])
    )
    critical_kpis = distinct_kpis(report_kpis, "listed")
    classified_df = _prepare_baseline(
        fact_dist.without_hot_copies(old_df),
        critical_kpis,
        skew.Grid.one_sided(kpi_dist),
    )
    return classified_df.select(*old_df.columns, "status")


def prepare_join_side(
    df: DataFrame, critical_kpis: DataFrame, key_dist: skew.KeyDistribution
) -> DataFrame:
    """Return a fact table's distinct rows with a non-null KPI, along with their status.

    `kpi_date` is set to null on rows whose pairs take their date from the other table.
    """
    date_source_status = _DATE_SOURCE_STATUS[
        "fact1" if "fact1" in df.columns else "fact2"
    ]
    return (
        skew.salted_lookup_join(df.filter("kpi IS NOT NULL"), critical_kpis, key_dist)
        .withColumn("status", facts.criticality_status("listed"))
        .withColumn(
            "kpi_date", F.expr(f"if(status = '{date_source_status}', kpi_date, NULL)")
        )
        .drop("listed")
        .distinct()
    )


def with_absent_markers(df: DataFrame) -> DataFrame:
    """Set `fact2`, `deviation` and `difference` to the placeholder strings for absent records."""
    return df.withColumns(
        {name: F.lit(marker) for name, marker in rules.ABSENT_MARKERS.items()}
    )


def _filter_by_status(status: str | None, df: DataFrame) -> DataFrame:
    if status not in (None, *rules.STATUSES):
        raise ValueError(f"unknown status {status!r}")
    return df.filter(f"status = '{status}'") if status else df


def _build_pairs(
    inputs: _SaltedInputs, critical_kpis: DataFrame, status: str | None = None
) -> DataFrame:
    """Build the pairs, deduplicating each side first so that the join produces no duplicates."""
    baseline, candidate, grid = inputs
    old_df = _prepare_baseline(baseline, critical_kpis, grid).filter("makes_pairs")
    new_df = _prepare_candidate(candidate, critical_kpis, grid)
    return _join_sides(
        _filter_by_status(status, old_df), _filter_by_status(status, new_df), grid.cell
    )


def _join_sides(
    old_df: DataFrame, new_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join two classified sides and add each pair's date and measures. Facts are parsed only once."""
    old_df = old_df.withColumn("old", facts.parse_number("fact1"))
    new_df = new_df.withColumnRenamed("kpi_date", "new_date").drop("status")
    new_df = new_df.withColumns(
        {"new": facts.parse_number("fact2"), "delivered": F.lit(True)}
    )
    pair_date = F.expr(
        f"if(delivered AND status = '{rules.OPTIONAL}', new_date, kpi_date)"
    )
    return with_measures(old_df.join(new_df, on, how).withColumn("kpi_date", pair_date))


def _prepare_baseline(
    baseline: DataFrame, critical_kpis: DataFrame, grid: skew.Grid
) -> DataFrame:
    return _deduplicate_with_status(
        grid.left(baseline, by=["fact1"]), "fact1", critical_kpis, grid
    )


def _prepare_candidate(
    candidate: DataFrame, critical_kpis: DataFrame, grid: skew.Grid
) -> DataFrame:
    salted_df = grid.right(candidate.filter("kpi IS NOT NULL"), by=["fact2"])
    classified_df = _deduplicate_with_status(salted_df, "fact2", critical_kpis, grid)
    return classified_df.filter("makes_pairs").drop("makes_pairs")


def _deduplicate_with_status(
    salted_df: DataFrame, fact_col: str, critical_kpis: DataFrame, grid: skew.Grid
) -> DataFrame:
    """Deduplicate the rows and add their status.

    When pairs take their date from the other table, only one row per KPI and fact is flagged
    `makes_pairs`. A single sort makes duplicates adjacent, and downstream joins reuse its ordering.
    """
    date_window = Window.partitionBy(*grid.cell, fact_col).orderBy("kpi_date")
    row_num = F.row_number().over(date_window)
    previous_date = F.lag("kpi_date").over(date_window)
    return (
        salted_df.repartition(*grid.cell)
        .withColumns({"place": row_num, "previous": previous_date})
        .filter("place = 1 OR previous IS DISTINCT FROM kpi_date")
        .join(grid.everywhere(critical_kpis), grid.cell, "left")
        .withColumn("status", facts.criticality_status("listed"))
        .selectExpr(
            *salted_df.columns,
            "status",
            f"place = 1 OR status = '{_DATE_SOURCE_STATUS[fact_col]}' AS makes_pairs",
        )
    )
