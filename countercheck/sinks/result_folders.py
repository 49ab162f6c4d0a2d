"""The ten CSV folders that hold a reconciliation's results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countercheck import files, rules
from countercheck.functions import facts
from countercheck.operators.frames import pad_missing_groups
from countercheck.scale.concurrent import run_concurrently
from countercheck.sources import exports

_RUN_MARKER_FILE = "_RUN"
# Values may contain line breaks, so files are not splittable. This caps each at about 100 MB.
_RECORDS_PER_FILE = 1_000_000


class UnfinishedRunError(RuntimeError):
    """Raised when the result folders were not all written by the same completed run."""


class ResultFolders:
    """The result folders under `path`: headerless CSV, with nulls written as empty fields.

    Each write overwrites the folder and then adds a marker file with the run ID. The markers let a
    restarted run skip completed folders, and prevent readers from mixing the output of two runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def runs(self) -> dict[str, str | None]:
        """Map each folder to the ID of the run that wrote it, or None if missing or incomplete."""
        return {
            name: files.read_text_file(
                self._spark, f"{self.path}/{name}/{_RUN_MARKER_FILE}"
            )
            for name in rules.RESULT_FOLDERS
        }

    def write(
        self,
        dfs_by_folder: Mapping[str, DataFrame],
        run_id: str,
        single_file: bool = False,
    ) -> None:
        """Write the given folders concurrently, skipping those already completed by `run_id`."""

        def write_folder(name: str) -> None:
            df = dfs_by_folder[name]
            writer = (df.coalesce(1) if single_file else df).write.mode("overwrite")
            writer = writer.option(
                "maxRecordsPerFile", 0 if single_file else _RECORDS_PER_FILE
            )
            writer.options(**exports.WRITE_OPTIONS).csv(f"{self.path}/{name}")
            files.write_text_file(
                self._spark, f"{self.path}/{name}/{_RUN_MARKER_FILE}", run_id
            )

        run_id_by_folder = self.runs()
        pending_folders = [
            name for name in dfs_by_folder if run_id_by_folder[name] != run_id
        ]
        run_concurrently(self._spark, write_folder, pending_folders)

    def read(self) -> DataFrame:
        """Read all records with their `folder`. Absent ones have null deviation and difference."""
        run_ids = set(self.runs().values())
        if None in run_ids or len(run_ids) > 1:
            raise UnfinishedRunError(
                f"the last run into {self.path} did not finish; restart it"
            )
        schema = ", ".join(f"{name} string" for name in rules.RESULT_COLUMNS)
        reader = self._spark.read.schema(schema).options(**exports.MULTILINE_OPTIONS)
        records_df = reader.csv(
            [f"{self.path}/{name}" for name in rules.RESULT_FOLDERS]
        )
        folder_sql = "split_part(_metadata.file_path, '/', -2) AS folder"
        numeric_cols = {
            name: facts.parse_number(name) for name in ("deviation", "difference")
        }
        return records_df.selectExpr(folder_sql, "*").withColumns(numeric_cols)

    def record_counts(self) -> DataFrame:
        """Count the records in each folder, including empty folders."""
        records_df = pad_missing_groups(self.read(), folder=list(rules.RESULT_FOLDERS))
        return records_df.groupBy("folder").agg(F.count("status").alias("record_count"))
