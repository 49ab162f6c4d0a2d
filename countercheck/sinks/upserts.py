"""A Parquet table with one row per key that supports upserts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countercheck import files
from countercheck.sinks.partitioned import PartitionedTable

# Pending versions are compacted into the table once they exceed this fraction of its size in bytes.
_MAX_PENDING_RATIO = 0.25


class UpsertTable:
    """A partitioned upsert table stored in `path/rows`. Concurrent writers are not supported.

    `deduplicate` reduces versions to one row per key, and must be insensitive to their order and to
    duplicates. `partition_expr` is a string expression derived from the key, stored in the column
    `partition_col`.

    `merge` rewrites the affected partitions (copy-on-write). Their new content is first written to
    `path/journal`, so a merge that is interrupted while swapping partitions is completed by the
    next one. `append` buffers small batches in `path/waiting`, which `read` includes
    (merge-on-read). Write amplification for a stream of small batches therefore stays low,
    regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        deduplicate: Callable[[DataFrame], DataFrame],
        partition_col: str,
        partition_expr: Column,
    ):
        self._spark = spark
        self._fold = deduplicate
        self._part_name = partition_col
        self._part = partition_expr
        partitioned_schema = f"{schema}, {partition_col} string"
        self._rows = PartitionedTable(
            spark, f"{path}/rows", partitioned_schema, [partition_col]
        )
        self._journal = PartitionedTable(
            spark, f"{path}/journal", partitioned_schema, []
        )
        self._waiting = PartitionedTable(spark, f"{path}/waiting", schema, [])
        self._journal_state = f"{path}/_JOURNAL_STATE"
        self._rows.create_if_missing()
        self._waiting.create_if_missing()

    def is_new(self) -> bool:
        """Return True if nothing has been merged yet."""
        return not self._rows.read().inputFiles()

    def read(self) -> DataFrame:
        """Return the current row per key, deduplicating only partitions with pending versions."""
        stored_df = self._rows.read()
        pending_df = self._waiting.read()
        is_affected = self._touched_by(pending_df)
        merged_df = self._fold(
            stored_df.filter(is_affected).drop(self._part_name).unionByName(pending_df)
        )
        return (
            stored_df.filter(~is_affected).drop(self._part_name).unionByName(merged_df)
        )

    def append(self, versions_df: DataFrame) -> None:
        """Buffer versions without rewriting partitions, and compact once enough are pending."""
        versions_df.write.mode("append").parquet(self._waiting.path)
        pending_bytes, stored_bytes = (
            files.size(self._spark, t.path) for t in (self._waiting, self._rows)
        )
        if pending_bytes > _MAX_PENDING_RATIO * stored_bytes or self._is_interrupted():
            self.merge(self._waiting.read())
            self._waiting.replace_all(versions_df.limit(0))

    def merge(self, versions_df: DataFrame) -> None:
        """Upsert versions into the table. This is idempotent and independent of their order."""
        self._apply_journal()
        if self.is_new():
            self._replace_parts(
                self._fold(versions_df).withColumn(self._part_name, self._part)
            )
            return
        affected_df = (
            self._rows.read()
            .filter(self._touched_by(versions_df))
            .drop(self._part_name)
        )
        merged_df = self._fold(affected_df.unionByName(versions_df))
        self._journal.replace_all(merged_df.withColumn(self._part_name, self._part))
        files.write_text_file(self._spark, self._journal_state, "pending")
        self._apply_journal()

    def _touched_by(self, versions_df: DataFrame) -> Column:
        """Return a predicate matching the partitions affected by `versions_df`.

        There are few enough partitions to collect, and a literal list enables partition pruning.
        """
        partition_values = [
            value for (value,) in versions_df.select(self._part).distinct().collect()
        ]
        return F.col(self._part_name).isin(partition_values)

    def _is_interrupted(self) -> bool:
        return files.read_text_file(self._spark, self._journal_state) == "pending"

    def _apply_journal(self) -> None:
        if self._is_interrupted():
            self._replace_parts(self._journal.read())
            files.write_text_file(self._spark, self._journal_state, "applied")

    def _replace_parts(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`.

        Rebalancing writes a small partition as one file and splits a large one across many tasks.
        """
        self._rows.replace_partitions(df.hint("rebalance", self._part_name))
