"""Validate and reconcile raw feeds, recording quarantined lines and skipped feeds."""

import logging

from pyspark.sql import DataFrame

from countercheck.operators import feeds
from countercheck.sources.feeds import FeedFiles

_log = logging.getLogger(__name__)


def validate_feeds(export_lines: DataFrame, output: str) -> DataFrame:
    """Return a validation result per file.

    Lines with too few fields, too many fields or no KPI name are written to `output/quarantine`.
    """
    files = FeedFiles(export_lines)
    return feeds.validate_files(
        files,
        _overwrite_and_reload(feeds.find_invalid_lines(files), f"{output}/quarantine"),
    )


def reconcile_feeds(export_lines: DataFrame, output: str) -> DataFrame:
    """Summarize each complete feed. Reasons for skipping the rest go to `output/skipped_feeds`."""
    files = FeedFiles(export_lines)
    skipped_path = f"{output}/skipped_feeds"
    if not _overwrite_and_reload(
        feeds.find_unusable_files(files), skipped_path
    ).isEmpty():
        _log.warning(
            "Some feeds lack a file or a needed column; they are listed in %s",
            skipped_path,
        )
    return feeds.reconcile_feeds(files)


def _overwrite_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
