"""Column expressions for parsing facts as numbers and classifying their deviations.

Arguments are column names or SQL expressions defined in code, never values from the data. These
expressions never raise on dirty data, regardless of `spark.sql.ansi.enabled`: anything that cannot
be computed is null. Spark orders NaN above every number, so NaN falls in the most severe band
instead of going unnoticed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from countercheck import rules

# Prefilter for numeric-looking strings. A failed cast throws internally, which is expensive.
_NUMERIC_PATTERN = (
    r"\A[\x00-\x20]*+[+-]?+(?:[0-9.][0-9.eE+-]*+|NaN|Infinity)[\x00-\x20]*+\z"
)


def parse_number(text: str) -> Column:
    """Parse a decimal, NaN or Infinity as a double, ignoring outer whitespace; null if invalid."""
    return F.expr(
        f"if({text} RLIKE r'{_NUMERIC_PATTERN}', try_cast({text} AS double), NULL)"
    )


def is_finite(value: str) -> Column:
    """Return whether a double is neither infinite nor NaN."""
    return F.expr(f"abs({value}) < double('Infinity')")


def finite_or_null(value: str) -> Column:
    """Return the double if it is finite, otherwise null. Adding zero normalizes -0.0 to 0.0."""
    return F.when(is_finite(value), F.expr(f"{value} + 0D"))


def difference(old: str, new: str) -> Column:
    """Return the shortfall of the new value, `old - new`."""
    return F.expr(f"({old}) - ({new})")


def deviation_sql(old: str, new: str) -> str:
    """Return `deviation` as a SQL string for use in a larger expression."""
    return f"try_divide((({old}) - ({new})) * 100, {old})"


def deviation(old: str, new: str) -> Column:
    """Return the difference as a percentage of the old value, or null if the old value is zero."""
    return F.expr(deviation_sql(old, new))


def severity_band_sql(percent: str) -> str:
    """Return `severity_band` as a SQL string for use in a larger expression."""
    cases = [f"WHEN {percent} IS NULL THEN '{rules.NO_BAND}'"]
    cases += [
        f"WHEN {percent} <= {edge}D THEN '{name}'"
        for name, edge in rules.BAND_EDGES.items()
    ]
    return f"CASE {' '.join(cases)} ELSE '{rules.TOP_BAND}' END"


def severity_band(percent: str) -> Column:
    """Return the name of the severity band for a deviation."""
    return F.expr(severity_band_sql(percent))


def is_red(
    old: str, new: str, ignore: float = rules.DEFAULT_IGNORE_THRESHOLD
) -> Column:
    """Return whether the shortfall is in a red band and exceeds `ignore`. Never null."""
    exceeds_threshold = f"({old}) - ({new}) > double('{float(ignore)}')"
    return F.expr(
        f"({exceeds_threshold} AND {deviation_sql(old, new)} > {rules.RED_THRESHOLD}D) IS TRUE"
    )


def criticality_status(is_listed: str) -> Column:
    """Return Critical where `is_listed` is true, and Optional where it is false or null."""
    return F.expr(f"if({is_listed}, '{rules.CRITICAL}', '{rules.OPTIONAL}')")


def percentage(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or NaN if the denominator is zero."""
    return F.expr(
        f"coalesce(try_divide({numerator}, {denominator}) * 100, double('NaN'))"
    )
