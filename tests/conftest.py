from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from countercheck.session import get_session
from tests.messy import generate_messy_tables
from tests.support import create_large_scale_session, require_dataset_dir, write_tables


class LazyTableDirs(dict):
    """Resolves sample dataset directories only when a test requests them."""

    def __missing__(self, name: str) -> str:
        return require_dataset_dir({"small": "sf0.001", "medium": "sf0.01"}[name])


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session that is tuned for many tiny jobs."""
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> SparkSession:
    """A session configured so that small inputs exercise large-table code paths."""
    return create_large_scale_session(spark)


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Dataset directories by name: two sample datasets, plus synthetic ones with data quality issues."""
    null_kpi_tables = generate_messy_tables(seed=2)
    for name in ("kpi_candidate", "daily_candidate"):
        null_kpi_tables[name].append(("2025-02-28", None, "1"))
    synthetic_datasets = {
        "messy": generate_messy_tables(),
        "nameless": null_kpi_tables,
        "empty": {},
    }
    return LazyTableDirs(
        (name, write_tables(tmp_path_factory.mktemp(name), tables))
        for name, tables in synthetic_datasets.items()
    )
