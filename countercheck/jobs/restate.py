"""Apply the restatement log to the facts loaded by the candidate system."""

from pyspark.sql import DataFrame

from countercheck.operators import restatements
from countercheck.operators.frames import union_by_name
from countercheck.sinks.fact_table import FactTable


def apply_restatements(candidate: DataFrame, log: DataFrame, output: str) -> DataFrame:
    """Load `candidate` into `output/facts`, merge `log` into it, and return the current facts.

    Invalid rows are written to `output/quarantine` with their source and a rejection reason. The
    job is idempotent: rerunning after an interruption or with a longer log produces the same table
    as a single run over all the input.
    """
    rejected_df = union_by_name(
        restatements.get_rejected_loads(candidate).selectExpr("'load' AS source", "*"),
        restatements.get_rejected_changes(log).selectExpr("'change' AS source", "*"),
    )
    rejected_df.write.mode("overwrite").parquet(f"{output}/quarantine")

    table = FactTable(candidate.sparkSession, f"{output}/facts")
    table.merge(restatements.loads_to_versions(candidate))
    table.merge(restatements.changes_to_versions(log))
    return table.current()
