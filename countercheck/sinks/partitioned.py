"""Partitioned Parquet tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countercheck import files


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at `path`, partitioned by the `partition_by` columns of its `schema`."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: Sequence[str]
    compression: str | None = None

    def create_if_missing(self) -> None:
        """Create the table directory so that the table reads as empty before the first write."""
        files.ensure_directory(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, dropping partitions that have no rows in it."""
        self._overwrite(df, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        New files are staged and committed at the end, so a failed task leaves the table unchanged.
        """
        self._overwrite(df, "dynamic")

    def replace_partition(self, df: DataFrame, *partition_values: object) -> None:
        """Overwrite one partition, even if `df` is empty. Its values must be numbers or dates."""
        partition_dirs = (
            f"{name}={value}"
            for name, value in zip(self.partition_by, partition_values, strict=True)
        )
        writer = df.drop(*self.partition_by).write.mode("overwrite")
        writer.parquet(
            "/".join([self.path, *partition_dirs]), compression=self.compression
        )

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.partitionBy(*self.partition_by).mode("overwrite")
        writer = writer.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self.path, compression=self.compression)


class SnapshotTable:
    """A table that is overwritten in full on each write, and is empty before the first one.

    It has a single partition, so the old snapshot stays readable until the new one is ready.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        partitioned_schema = StructType(list(schema)).add("snapshot", "string")
        self._table = PartitionedTable(spark, path, partitioned_schema, ["snapshot"])
        self._table.create_if_missing()

    def read(self) -> DataFrame:
        return self._table.read().drop("snapshot")

    def replace(self, df: DataFrame) -> None:
        """Replace the snapshot with `df`. An empty `df` leaves the table unchanged."""
        self._table.replace_partitions(df.withColumn("snapshot", F.lit("current")))
