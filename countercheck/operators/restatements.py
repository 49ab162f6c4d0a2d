"""Process the candidate system's change log of corrections to previously loaded facts.

Loads and changes are both normalized to *versions* of a (kpi, kpi_date) key. The latest change
takes precedence over earlier changes and over any load. Because this is a max aggregation, it is
unaffected by out-of-order or duplicate versions, and hot keys are pre-aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countercheck.functions import facts
from countercheck.operators.frames import KPI_DATE_KEY
from countercheck.scale import skew
from countercheck.scale.ordered import add_running_columns
from countercheck.scale.scratch import materialize

VERSION_SCHEMA = (
    "kpi string, kpi_date string, changed_at timestamp, change_id bigint, loaded_at timestamp,"
    " fact2 string, deleted boolean"
)
# Versions are compared by these columns in order, with nulls sorting lowest.
_PRECEDENCE_COLUMNS = ("changed_at", "change_id", "loaded_at", "fact2", "deleted")

_HAS_KEY_CONDITION = "kpi IS NOT NULL AND kpi_date IS NOT NULL"
_IS_CHANGE_CONDITION = "change_kind IN ('upsert', 'delete')"


def loads_to_versions(candidate: DataFrame) -> DataFrame:
    """Convert loaded facts with a non-null key to the version schema."""
    return candidate.filter(_HAS_KEY_CONDITION).selectExpr(
        *KPI_DATE_KEY,
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "loaded_at",
        "fact2",
        "false AS deleted",
    )


def changes_to_versions(change_log: DataFrame) -> DataFrame:
    """Convert upserts and deletes with a non-null key to the version schema."""
    return change_log.filter(
        f"{_HAS_KEY_CONDITION} AND {_IS_CHANGE_CONDITION}"
    ).selectExpr(
        *KPI_DATE_KEY,
        "changed_at",
        "change_id",
        "timestamp(NULL) AS loaded_at",
        "if(change_kind = 'delete', NULL, fact2) AS fact2",
        "change_kind = 'delete' AS deleted",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each key, which may be a delete."""
    latest_df = versions.groupBy(*KPI_DATE_KEY).agg(
        F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("latest")
    )
    return latest_df.select(*KPI_DATE_KEY, "latest.*")


def get_rejected_loads(candidate: DataFrame) -> DataFrame:
    """Return the loaded rows that `loads_to_versions` filters out, with a `reason`."""
    return candidate.filter(f"NOT ({_HAS_KEY_CONDITION})").withColumn(
        "reason", F.lit("null_key")
    )


def get_rejected_changes(change_log: DataFrame) -> DataFrame:
    """Return the change log rows that `changes_to_versions` filters out, with a `reason`."""
    rejected_df = change_log.filter(
        f"({_HAS_KEY_CONDITION} AND {_IS_CHANGE_CONDITION}) IS NOT TRUE"
    )
    return rejected_df.withColumn(
        "reason", F.expr(f"if({_HAS_KEY_CONDITION}, 'unknown_kind', 'null_key')")
    )


def history(change_log: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history: each upsert, numbered per key and valid until its next change."""
    changes_df = changes_to_versions(change_log)
    sequenced_df = add_running_columns(
        changes_df.distinct().withColumn("upserts", F.expr("if(deleted, 0, 1)")),
        skew.measure(changes_df, KPI_DATE_KEY),
        order=["changed_at", "change_id"],
        sums=["upserts"],
        leads=["changed_at"],
    )
    return sequenced_df.filter("NOT deleted").selectExpr(
        "change_id",
        *KPI_DATE_KEY,
        "fact2",
        "running_upserts AS version_no",
        "changed_at AS valid_from",
        "next_changed_at AS valid_to",
    )


def compute_restatement_impact(
    baseline: DataFrame, candidate: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Compare each baseline row of a restated key with the fact before and after the restatement.

    Both fact tables are filtered to the restated keys before any further processing.
    """
    changes_df = materialize(
        latest_versions(changes_to_versions(change_log)).select(*KPI_DATE_KEY, "fact2")
    )
    loads_df = skew.distinct_lookup_join(
        loads_to_versions(candidate), changes_df, KPI_DATE_KEY, "left_semi"
    )
    superseded_df = latest_versions(loads_df)
    corrections_df = superseded_df.selectExpr(
        *KPI_DATE_KEY, "fact2 AS fact_before"
    ).join(changes_df.withColumnRenamed("fact2", "fact_after"), KPI_DATE_KEY, "right")
    old_df = baseline.select(*KPI_DATE_KEY, "fact1")
    affected_df = skew.distinct_lookup_join(
        old_df, corrections_df, KPI_DATE_KEY, "inner"
    )
    numeric_columns = {"old": "fact1", "before": "fact_before", "after": "fact_after"}
    return (
        affected_df.withColumns(
            {
                name: facts.parse_number(source_col)
                for name, source_col in numeric_columns.items()
            }
        )
        .withColumns(
            {
                "state_before": _classify_match_state("before"),
                "state_after": _classify_match_state("after"),
            }
        )
        .drop(*numeric_columns)
    )


def _classify_match_state(new_col: str) -> Column:
    is_comparable = (
        facts.is_finite("old") & facts.is_finite(new_col) & F.expr("old <> 0")
    )
    match_state = F.when(facts.is_red("old", new_col), "red").otherwise("clear")
    return F.when(is_comparable, match_state).otherwise("undetermined")
