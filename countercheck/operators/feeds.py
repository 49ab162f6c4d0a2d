"""Validation and reconciliation of multiple raw CSV feeds in one run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck import rules
from countercheck.operators.frames import union_by_name
from countercheck.operators.reconciliation import Reconciliation
from countercheck.operators.summary import summarize_by_comparison
from countercheck.scale.scratch import materialize
from countercheck.sources.feeds import FILE_KEY, FeedFiles, select_export_rows

_INVALID_LINE_CONDITIONS = {
    "short": "field_count < width",
    "long": "field_count > width",
    "nameless": "kpi IS NULL",
}


def _expected_files(files: FeedFiles) -> DataFrame:
    export_kinds = F.explode(F.lit(list(rules.EXPORT_HEADERS))).alias("export_kind")
    return files.feed_ids.select("feed_id", export_kinds)


def validate_files(files: FeedFiles, invalid_lines: DataFrame) -> DataFrame:
    """Return a verdict and line counts for each of the three files expected per feed.

    `invalid_lines` is the output of `find_invalid_lines`. The `nameless` verdict takes precedence
    over `ragged`, because a single null KPI name in a candidate masks all missing KPIs.
    """
    counts_df = (
        union_by_name(invalid_lines, files.headers, _expected_files(files))
        .groupBy(*FILE_KEY)
        .agg(
            F.expr("max(usable) AS usable"),
            F.expr("coalesce(max(data_lines), 0) AS data_lines"),
            *(
                F.expr(f"count_if(reason = '{reason}') AS {reason}_lines")
                for reason in _INVALID_LINE_CONDITIONS
            ),
        )
    )
    verdict = """CASE WHEN usable IS NULL THEN 'missing'
                      WHEN NOT usable THEN 'bad_header'
                      WHEN data_lines = 0 THEN 'empty'
                      WHEN nameless_lines > 0 THEN 'nameless'
                      WHEN short_lines + long_lines > 0 THEN 'ragged'
                      ELSE 'ok' END AS verdict"""
    return counts_df.selectExpr(
        *FILE_KEY,
        verdict,
        "data_lines",
        *(f"{reason}_lines" for reason in _INVALID_LINE_CONDITIONS),
    )


def find_invalid_lines(files: FeedFiles) -> DataFrame:
    """Return lines with too few fields, too many fields or no KPI name, one row per `reason`."""
    reasons_sql = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in _INVALID_LINE_CONDITIONS.items()
    )
    return files.lines.selectExpr(
        *FILE_KEY, "line_no", f"explode(array({reasons_sql})) AS reason", "line_text"
    ).filter("reason IS NOT NULL")


def find_unusable_files(files: FeedFiles) -> DataFrame:
    """Return the files that block a feed's reconciliation, with reason `missing` or `bad_header`."""
    return (
        _expected_files(files)
        .join(files.headers, FILE_KEY, "left")
        .filter("usable IS NOT TRUE")
        .selectExpr(*FILE_KEY, "if(usable IS NULL, 'missing', 'bad_header') AS reason")
    )


def reconcile_feeds(files: FeedFiles) -> DataFrame:
    """Reconcile every feed that has three usable files and summarize the results by status.

    `feed_id` is an additional join key, so the stage count does not grow with the number of feeds.
    """
    rows_df = materialize(files.rows().drop("line_no"), partition_by=["export_kind"])
    exports = (
        select_export_rows(rows_df, kind)
        for kind in ("baseline", "candidate", "reports")
    )
    usable_counts = files.headers.filter("usable").groupBy("feed_id").count()
    complete_feeds = usable_counts.filter(
        F.col("count") == len(rules.EXPORT_HEADERS)
    ).select("feed_id")
    return summarize_by_comparison(
        Reconciliation(*exports, scope=["feed_id"]).weighted_ledger(), complete_feeds
    )
