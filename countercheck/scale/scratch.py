"""Intermediate tables materialized on shared storage, so that they survive executor loss."""

import gc
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from countercheck import files
from countercheck.session import get_shared_dir

# Parquet codec for large tables of KPI names and facts, which the default codec compresses poorly.
COMPACT_CODEC = "zstd"

_SCRATCH_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_MATERIALIZED_IN_SCOPE: ContextVar[list[DataFrame]] = ContextVar("made_in_block")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory on shared storage. It is deleted when the application ends."""
    scratch_dir = f"{get_shared_dir(spark)}/countercheck-{uuid.uuid4().hex}"
    files.create_temp_directory(spark, scratch_dir)
    return scratch_dir


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read it back. The table lasts until released or the application ends.

    This truncates lineage like a checkpoint. Unlike a checkpoint, it allows downstream column and
    partition pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    rows.write.partitionBy(*partition_by).parquet(
        f"{scratch_dir}/rows", compression=compression
    )
    materialized = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    _SCRATCH_DIRS[materialized] = scratch_dir
    _MATERIALIZED_IN_SCOPE.get([]).append(materialized)
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must not be read again. Ignores any others."""
    for table in tables:
        if scratch_dir := _SCRATCH_DIRS.pop(table, None):
            files.remove_temp_directory(table.sparkSession, scratch_dir)


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of finished stages' shuffle files, before a large stage writes more.

    Spark deletes them once their plans are garbage collected, but by default it only triggers a
    collection every 30 minutes.
    """
    # Listeners keep a reference to the latest query, so run a trivial one to replace it.
    spark.range(0).collect()
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, release every table that this thread materialized inside the block."""
    scoped_tables: list[DataFrame] = []
    token = _MATERIALIZED_IN_SCOPE.set(scoped_tables)
    try:
        yield
    finally:
        _MATERIALIZED_IN_SCOPE.reset(token)
        release(*scoped_tables)
