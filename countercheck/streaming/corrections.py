"""Streaming ingestion of late, duplicate and out-of-order corrections."""

from countercheck.operators.restatements import changes_to_versions
from countercheck.sinks.fact_table import FactTable
from countercheck.streaming.io import StreamSink, FileStreamSource, RunningJob


def latest_corrections(
    restatements: FileStreamSource, destination: StreamSink
) -> RunningJob:
    """Upsert each batch into a table holding the latest change for each KPI and date.

    The output table is the only state. Replaying a batch after a restart is idempotent.
    """
    output_table = FactTable(restatements.spark, destination.table)
    writer = changes_to_versions(restatements.stream()).writeStream.foreachBatch(
        lambda batch_df, _: output_table.append(batch_df)
    )
    columns = ["kpi", "kpi_date", "fact2", "deleted", "change_id", "changed_at"]
    query = destination.start(restatements.spark, writer)
    return RunningJob(query, lambda: output_table.read().select(columns))
