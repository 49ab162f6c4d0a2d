"""Readers for the systems' CSV exports. All values are read as raw strings."""

import csv
import re
from collections import defaultdict
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countercheck import files, rules
from countercheck.scale.concurrent import run_concurrently

# Spark trims values by default when writing CSV.
WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
# Without a fixed record separator the reader would rewrite line breaks inside quoted values.
MULTILINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}

_HEADER_BYTES = 1 << 16
# Matches the first non-blank record and its line ending. Quoted names may contain line breaks.
_HEADER_PATTERN = re.compile(
    r'(?:[ \t]*[\r\n])*+((?:"(?:\\.|[^"\\])*+"|[^\r\n])*+)(\r\n|\r|\n)?'
)


class MissingColumnError(ValueError):
    """Raised when an export's header is missing a column required for reconciliation."""


class _CsvLayout(NamedTuple):
    """A CSV file's required column positions, total column count and line ending."""

    places: tuple[int, ...]
    width: int
    line_end: str


def read_export(
    spark: SparkSession, path: str, kind: str, multiline: bool = False
) -> DataFrame:
    """Read the `baseline`, `candidate` or `reports` export from a CSV file or directory.

    Each file is parsed using its own header. Columns are matched by name, regardless of case and
    position. The first of any duplicate names is used, and extra columns are ignored. A non-blank
    file that is missing a required column fails the whole export. Empty and missing fields are
    read as null.

    `multiline` allows line breaks inside quoted values, provided all records in a file use the same
    line ending as its header. Such files are not splittable, so large exports should be delivered
    as many files.
    """
    file_paths = [unquote(uri) for uri in spark.read.text(path).inputFiles()]
    layouts = run_concurrently(
        spark, lambda file_path: _detect_layout(spark, file_path, kind), file_paths
    )
    paths_by_layout = defaultdict(list)
    for file_path, layout in zip(file_paths, layouts):
        if layout:
            paths_by_layout[layout].append(
                re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", file_path)
            )
    required_headers = rules.EXPORT_HEADERS[kind]
    if not paths_by_layout:
        raise _missing_column_error(kind, path, list(required_headers.values()))

    def read_files_with_layout(layout: _CsvLayout) -> DataFrame:
        header_by_position = dict(zip(layout.places, required_headers.values()))
        schema = ", ".join(
            f"`{header_by_position.get(i, f'other {i}')}` string"
            for i in range(layout.width)
        )
        options = {"multiLine": True, "lineSep": layout.line_end} if multiline else {}
        source = path if len(paths_by_layout) == 1 else paths_by_layout[layout]
        df = spark.read.csv(source, schema, header=True, **options)
        return df.select(
            *(
                F.col(header_name).alias(column)
                for column, header_name in required_headers.items()
            )
        )

    return reduce(DataFrame.union, map(read_files_with_layout, paths_by_layout))


def _detect_layout(spark: SparkSession, file_path: str, kind: str) -> _CsvLayout | None:
    prefix = files.read_first_bytes(spark, file_path, _HEADER_BYTES).decode(
        "utf-8-sig", errors="replace"
    )
    header, line_end = _HEADER_PATTERN.match(prefix).groups("\n")
    if not header.strip():
        return None
    header_names = [
        name.lower() for name in next(csv.reader(header.splitlines(), escapechar="\\"))
    ]
    required_names = rules.EXPORT_HEADERS[kind].values()
    if missing_names := [
        name for name in required_names if name.lower() not in header_names
    ]:
        raise _missing_column_error(kind, file_path, missing_names)
    return _CsvLayout(
        tuple(header_names.index(name.lower()) for name in required_names),
        len(header_names),
        line_end,
    )


def _missing_column_error(
    kind: str, path: str, missing_names: list[str]
) -> MissingColumnError:
    return MissingColumnError(
        f"the {kind} export {path} has no column {', '.join(missing_names)}"
    )


def as_export(rows: DataFrame, kind: str) -> DataFrame:
    """Select the required columns and convert empty strings to null, as reading an export would."""
    columns = rules.EXPORT_HEADERS[kind]
    return rows.selectExpr(*(f"nullif({name}, '') AS {name}" for name in columns))
