"""KPI name parsing. Structured names have the form `domain.metric.market.channel.unit`."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = ("kpi_domain", "metric", "market", "channel")
OTHER = "(other)"


def is_structured_name(name: str) -> Column:
    """Return whether the name has at least five dot-separated segments."""
    return _leading_segments(name, len(DIMENSIONS)) != F.col(name)


def parse_dimensions(name: str) -> dict[str, Column]:
    """Return domain, metric, market and channel by column name; all `(other)` if unstructured."""
    return {
        dimension: _if_structured(
            name, F.substring_index(_leading_segments(name, position), ".", -1)
        )
        for position, dimension in enumerate(DIMENSIONS, 1)
    }


def kpi_family(name: str) -> Column:
    """Return `domain.metric`, or `(other)` if unstructured. Amounts in a family share a unit."""
    return _if_structured(name, _leading_segments(name, 2))


def ascii_lower(text: str, without: str = "") -> Column:
    """Lowercase ASCII letters and remove the characters in `without`."""
    return F.translate(text, string.ascii_uppercase + without, string.ascii_lowercase)


def normalize_name(name: str) -> Column:
    """Lowercase ASCII letters and remove spaces, hyphens and underscores."""
    return ascii_lower(name, without=" -_")


def _leading_segments(name: str, count: int) -> Column:
    return F.substring_index(name, ".", count)


def _if_structured(name: str, value: Column) -> Column:
    return F.when(is_structured_name(name), value).otherwise(OTHER)
