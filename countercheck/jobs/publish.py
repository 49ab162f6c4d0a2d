"""Publish all pairs as a single typed table for analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.operators.attention import is_on_red_list
from countercheck.sinks.partitioned import PartitionedTable


def publish_banded_table(
    pairs: DataFrame, output: str, ignore: float = rules.DEFAULT_IGNORE_THRESHOLD
) -> DataFrame:
    """Overwrite the `output/pairs` table, partitioned by status and band, and return its manifest.

    The manifest is computed from the written files. It counts pairs, distinct KPIs and red-list
    pairs per status and band.
    """
    output_df = pairs.select(*rules.RESULT_COLUMNS, "band")
    table = PartitionedTable(
        pairs.sparkSession, f"{output}/pairs", output_df.schema, ["status", "band"]
    )
    table.replace_all(output_df)
    return (
        table.read()
        .groupBy("status", "band")
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr("count(DISTINCT kpi) AS kpi_count"),
            F.count_if(is_on_red_list(ignore)).alias("red_list_pairs"),
        )
    )
