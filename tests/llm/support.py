"""Synthetic documents and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key spans words size score result lot cell origin offset target label digest "
    "chosen copy start hash made before a.b"
).split()


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with three partitions. Omitted columns are null."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(seed: int, count: int, vocabulary: int = 5000) -> str:
    return " ".join(words(seed, count, vocabulary))


def read_column_by_id(dataset_dir: str, table_name: str, column: str) -> dict:
    """Read one column into a dict keyed by the table's first column, without using Spark."""
    arrow_table = pq.read_table(f"{dataset_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
