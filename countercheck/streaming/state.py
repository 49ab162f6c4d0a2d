"""State tables in which a micro-batch can look up its keys without a full scan or shuffle.

Rows are sorted by `slot`, a fixed-range hash bucket of the key; `shelf` identifies a range of slots.
A batch's `shelf` values are pushed down to the scan so Parquet can skip unrelated pages, and its
`slot` values are broadcast to filter out nearly all remaining unrelated rows. Both lists are
bounded in size, so the query plan is the same for any batch size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countercheck import files
from countercheck.scale.scratch import COMPACT_CODEC
from countercheck.sinks.partitioned import PartitionedTable

_SLOT_BITS, _SHELF_BITS = 20, 10
_STATIC_BATCH_ID = -1


class BatchKeys:
    """The hash buckets of a batch's `key_cols`, computed in one pass and reused for state lookups.

    `most_rows` is an upper bound on the number of rows per key in the batch.
    """

    def __init__(self, batch_df: DataFrame, key_cols: Sequence[str]):
        slot_counts = (
            _add_slot_columns(batch_df, key_cols).groupBy("shelf", "slot").count()
        )
        shelf_stats = (
            slot_counts.groupBy("shelf")
            .agg(
                F.collect_list("slot").alias("slots"), F.max("count").alias("most_rows")
            )
            .toArrow()
        )
        self.most_rows = max(shelf_stats["most_rows"].to_pylist(), default=0)
        self._shelves = shelf_stats["shelf"].to_pylist()
        self._slots = batch_df.sparkSession.createDataFrame(shelf_stats).selectExpr(
            "explode(slots) slot"
        )

    def select(self, state_df: DataFrame) -> DataFrame:
        """Return all rows of `state_df` for the batch's keys and for any keys whose slots collide."""
        pruned_df = state_df.filter(
            f"shelf IN ({', '.join(map(str, self._shelves or [-1]))})"
        )
        return pruned_df.join(F.broadcast(self._slots), "slot", "left_semi")


class KeyedStateTable:
    """A table of `schema` at `path`, partitioned by batch ID and clustered by a hash of `key_cols`.

    Writes are idempotent: a batch replayed after a restart overwrites its own partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key_cols: Sequence[str]
    ):
        self.keys = list(key_cols)
        self._table = PartitionedTable(
            spark,
            path,
            f"{schema}, slot int, shelf int, batch bigint",
            ["batch"],
            COMPACT_CODEC,
        )
        self._table.create_if_missing()
        self._columns = [field.split()[0] for field in schema.split(",")]

    def fill_once(self, build_df: Callable[[], DataFrame]) -> None:
        """Populate the table with static data. A marker file prevents recomputation on restart."""
        spark = self._table.spark
        marker_path = f"{self._table.path}/_FILLED"
        if not files.read_text_file(spark, marker_path):
            self.write(build_df(), _STATIC_BATCH_ID)
            files.write_text_file(spark, marker_path, "filled")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's partition. Rebalancing splits a skewed `shelf` across multiple tasks."""
        bucketed_df = _add_slot_columns(df.select(self._columns), self.keys).hint(
            "rebalance", "shelf"
        )
        output_df = bucketed_df.withColumn("batch", F.lit(batch_id))
        self._table.replace_partitions(output_df.sortWithinPartitions("batch", "slot"))

    def read(
        self, batch_keys: BatchKeys | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by `batch_keys` and to batch IDs less than `before`."""
        df = self._table.read()
        if before is not None:
            df = df.filter(F.col("batch") < before)
        return (batch_keys.select(df) if batch_keys else df).select(self._columns)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return (
            self._table.read().filter(F.col("batch") == batch_id).select(self._columns)
        )


def _add_slot_columns(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    slot = F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - _SLOT_BITS).cast("int")
    return df.withColumns(
        {"slot": slot, "shelf": F.shiftright(slot, _SLOT_BITS - _SHELF_BITS)}
    )
