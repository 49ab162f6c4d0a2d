"""Sources and sinks for streaming jobs.

Every sink combines Spark checkpointing with an idempotent write, so a job that is stopped at
any point resumes without losing or duplicating rows.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from countercheck import files
from countercheck.scale.scratch import materialize, temporary_tables
from countercheck.sinks.partitioned import SnapshotTable
from countercheck.sources.tables import SCHEMAS

# Late rows must never be dropped, so there are no watermarks and state is unbounded. RocksDB keeps
# it on disk instead of on the heap, and changelog checkpointing keeps commits proportional to batch size.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory of Parquet files for one of the tables in `SCHEMAS`.

    `max_bytes_per_batch` splits a backlog into micro-batches; every file is eventually read.
    """

    spark: SparkSession
    table: str
    path: str
    max_bytes_per_batch: int = 64 * 2**30

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the directory, creating the directory if needed."""
        files.ensure_directory(self.spark, self.path)
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        return reader.option("maxBytesPerTrigger", self.max_bytes_per_batch).parquet(
            self.path
        )


@dataclass(frozen=True)
class RunningJob:
    """A handle to a started job. `read` returns the current contents of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamSink:
    """A job's output `table` and `checkpoint` directory, both on shared storage.

    With a trigger `interval` such as "5 minutes", the job keeps running. Without one, it processes
    the available data and stops, to be restarted by a scheduler.

    `state_partitions` sets the number of state stores for jobs that use Spark-managed state, by default
    one per shuffle partition. Spark fixes it on the first start, so size it for the eventual volume.
    """

    table: str
    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        distinct: bool = True,
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch's deduplicated rows and batch ID.

        Jobs that do their own deduplication can disable `distinct` to receive the raw rows.
        Temporary tables created during a batch are released when it finishes.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables():
                process_batch(
                    materialize(batch_df.distinct()) if distinct else batch_df, batch_id
                )

        return self.start(
            stream_df.sparkSession, stream_df.writeStream.foreachBatch(run_batch)
        )

    def publish(self, agg_df: DataFrame) -> RunningJob:
        """Replace the output table with a small streaming aggregate after each batch."""
        output_table = SnapshotTable(agg_df.sparkSession, self.table, agg_df.schema)
        writer = agg_df.writeStream.outputMode("complete")
        writer = writer.foreachBatch(lambda batch_df, _: output_table.replace(batch_df))
        return RunningJob(self.start(agg_df.sparkSession, writer), output_table.read)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query. State store defaults apply only to this job, unless set on the session."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            key: spark.conf.get(key, value) for key, value in _STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config when it starts, so a temporary override is enough.
        with _override_conf(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
