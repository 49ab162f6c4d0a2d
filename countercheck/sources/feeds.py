"""Parsing of raw CSV exports from many feeds, stored as a single table of lines.

A file consists of the lines of one (feed_id, export_kind) in `line_no` order, and its header is its
first non-blank line. Headers are extracted with an aggregation and joined back to the lines, so no
file is ever sorted or collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.functions.csv_fields import field_at, split_fields
from countercheck.functions.names import ascii_lower
from countercheck.scale import skew
from countercheck.scale.scratch import materialize

FILE_KEY = ["feed_id", "export_kind"]
_COLUMNS = ("kpi_date", "kpi", "fact")


def _generic_column_name(column: str) -> str:
    return "fact" if column in ("fact1", "fact2") else column


def _header_name(column: str) -> Column:
    """Return the lowercase header name of `column` for the row's export kind, or null if unused."""
    cases = [
        F.when(F.col("export_kind") == kind, header_name.lower())
        for kind, headers in rules.EXPORT_HEADERS.items()
        for name, header_name in headers.items()
        if _generic_column_name(name) == column
    ]
    return F.coalesce(*cases)


class FeedFiles:
    """The files parsed from `export_lines` (feed_id, export_kind, line_no, line_text).

    `headers` has one row per file, with its field count (`width`), its number of `data_lines`, and
    a `usable` flag that is true if it has all columns required for its kind. `lines` has one row
    per data line, with `width`, `usable`, the line's own `field_count`, and its `kpi_date`, `kpi`
    and `fact` as strings.
    """

    def __init__(self, export_lines: DataFrame):
        is_readable = F.col("export_kind").isin(*rules.EXPORT_HEADERS) & (
            F.trim("line_text") != ""
        )
        files_df = materialize(_extract_headers(export_lines, is_readable))
        self.feed_ids = files_df.select("feed_id").distinct()
        self.headers = files_df.filter("header_no IS NOT NULL")
        distribution = skew.measure(export_lines, FILE_KEY)
        self.lines = (
            skew.salted_lookup_join(
                export_lines.filter(is_readable), self.headers, distribution, "inner"
            )
            .filter("line_no > header_no")
            .withColumn("fields", split_fields("line_text"))
            .select(
                *export_lines.columns,
                "usable",
                "width",
                F.size("fields").alias("field_count"),
                *(
                    field_at("fields", f"{column}_at").alias(column)
                    for column in _COLUMNS
                ),
            )
        )

    def rows(self) -> DataFrame:
        """Return one row of raw values per data line of the usable files, including duplicates."""
        return self.lines.filter("usable").select(*FILE_KEY, "line_no", *_COLUMNS)


def select_export_rows(df: DataFrame, kind: str) -> DataFrame:
    """Filter `FeedFiles.rows` to one export kind and apply that kind's column names."""
    columns = (
        F.col(_generic_column_name(name)).alias(name)
        for name in rules.EXPORT_HEADERS[kind]
    )
    return df.filter(F.col("export_kind") == kind).select("feed_id", *columns)


def _extract_headers(lines_df: DataFrame, is_readable: Column) -> DataFrame:
    """Return one row per file. `header_no` is null if none of its lines satisfies `is_readable`."""
    masked_df = lines_df.withColumn("line_no", F.when(is_readable, F.col("line_no")))
    headers_df = masked_df.groupBy(*FILE_KEY).agg(
        F.expr("min(line_no) AS header_no"),
        F.expr("min_by(line_text, line_no) AS header"),
        F.expr("count(line_no) - 1 AS data_lines"),
    )
    lowercased_df = headers_df.withColumn("header", ascii_lower("header"))
    parsed_df = lowercased_df.withColumn("titles", split_fields("header"))
    # A position is 0 if the column is missing, and null if this export kind does not require it.
    positions = {
        f"{column}_at": F.array_position("titles", _header_name(column))
        for column in _COLUMNS
    }
    return parsed_df.withColumns(positions).selectExpr(
        *FILE_KEY,
        "header_no",
        "data_lines",
        "size(titles) AS width",
        f"least({', '.join(positions)}) > 0 AS usable",
        *(f"int(nullif({name}, 0)) AS {name}" for name in positions),
    )
