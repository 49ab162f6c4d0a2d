"""Stream deduplication that tolerates skew from heavily duplicated rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch, however late its duplicates arrive."""
    return deduplicate_within_batches(df).distinct()


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    Unlike batch `distinct`, streaming `distinct` does no partial aggregation before the shuffle, so
    it would send every copy of a frequent row to the same task.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(drop_duplicates, df.schema)
