"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400


def parse_date(text: str) -> Column:
    """Parse a string column strictly as yyyy-MM-dd, returning null for invalid dates."""
    return F.expr(f"if({text} RLIKE r'{_DAY_PATTERN}', try_cast({text} AS date), NULL)")


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"
    )
