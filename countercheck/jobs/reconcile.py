"""End-to-end reconciliation of three CSV exports into result folders, and the daily absent check."""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.operators.attention import red_lists
from countercheck.operators.reconciliation import Reconciliation
from countercheck.operators.summary import summarize
from countercheck.scale.concurrent import run_concurrently
from countercheck.scale.scratch import create_scratch_dir
from countercheck.sinks.ledger import StoredLedger
from countercheck.sinks.result_folders import ResultFolders
from countercheck.sources.exports import read_export

ABSENT_CHECK_ROWS = 100


@dataclass(frozen=True)
class ExportPaths:
    """The paths of the three CSV exports. See `read_export` for `multiline`."""

    baseline: str
    candidate: str
    reports: str
    multiline: bool = False

    def read(self, spark: SparkSession) -> list[DataFrame]:
        """Validate all headers and return the baseline, candidate and report KPI DataFrames."""

        def read_one(kind: str) -> DataFrame:
            return read_export(spark, getattr(self, kind), kind, self.multiline)

        return run_concurrently(spark, read_one, ("baseline", "candidate", "reports"))

    def open(self, spark: SparkSession) -> Reconciliation:
        """Validate all headers and return a `Reconciliation` of the exports."""
        return Reconciliation(*self.read(spark))

    def fingerprint(self, spark: SparkSession) -> str:
        """Derive a `run_id` from the read mode and each file's path, size and modification time."""
        digest_expr = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        paths = self.baseline, self.candidate, self.reports
        listings = (spark.read.format("binaryFile").load(path) for path in paths)
        digests = (
            listing.selectExpr(digest_expr).first()[0] or "" for listing in listings
        )
        return "-".join(["multiline" if self.multiline else "lines", *digests])


@dataclass(frozen=True)
class RunConfig:
    """Output location and write options for a reconciliation's ten result folders.

    Red lists exclude shortfalls less than or equal to `ignore`. `single_file` writes each folder
    with a single task; it is intended for results that will be opened in a spreadsheet.

    `run_id` identifies a snapshot of the inputs and makes the run restartable. When it is set, the
    comparison is persisted in `output/_ledger`, so a restart or a rerun with different options
    reuses it, and a restart skips completed folders.
    """

    output: str
    ignore: float = rules.DEFAULT_IGNORE_THRESHOLD
    single_file: bool = False
    run_id: str | None = None


@dataclass(frozen=True)
class RunResult:
    """The result of a run: one row of metrics per status, and the records of the six red lists."""

    summary: DataFrame
    red_lists: DataFrame


def reconcile_exports(
    spark: SparkSession, exports: ExportPaths, config: RunConfig
) -> RunResult:
    """Reconcile three CSV exports and write the ten result folders."""
    return write_results(spark, lambda: exports.open(spark), config)


def write_results(
    spark: SparkSession,
    build_reconciliation: Callable[[], Reconciliation],
    config: RunConfig,
    folders: Iterable[str] = tuple(rules.RESULT_FOLDERS),
) -> RunResult:
    """Write result folders, calling `build_reconciliation` only if the run has no stored ledger.

    The systems are compared once. All folders, red lists and metrics are read from the ledger.
    """
    run_id = config.run_id or uuid.uuid4().hex
    ledger = StoredLedger(
        spark,
        f"{config.output}/_ledger" if config.run_id else create_scratch_dir(spark),
    )
    if ledger.run_id() != run_id:
        ledger.replace(build_reconciliation().ledger(), run_id)

    records_by_folder = {
        name: ledger.records(*rules.RESULT_FOLDERS[name], config.ignore)
        for name in folders
    }
    run_label = json.dumps(
        {
            "id": run_id,
            "ignore": float(config.ignore),
            "single_file": config.single_file,
        }
    )
    ResultFolders(spark, config.output).write(
        records_by_folder, run_label, config.single_file
    )
    summary_df = summarize(ledger.read().withColumn("weight", F.lit(1)))
    return RunResult(
        summary_df, red_lists(ledger.read(*rules.RED_BANDS), config.ignore)
    )


def sample_absent_critical_rows(
    reconciliation: Reconciliation, limit: int = ABSENT_CHECK_ROWS
) -> DataFrame:
    """Return the first absent critical rows, with the count of all critical rows in `critical_rows`."""
    columns = ["kpi_date", "kpi", "fact1"]
    # Critical rows never have a null KPI. The explicit filter lets the count share a shuffle with
    # the absent rows.
    critical_df = reconciliation.classified(rules.CRITICAL).filter("kpi IS NOT NULL")
    sample_df = (
        reconciliation.absent(rules.CRITICAL)
        .select(columns)
        .orderBy(columns)
        .limit(limit)
    )
    return sample_df.withColumn(
        "critical_rows", critical_df.selectExpr("count(*)").scalar()
    )
