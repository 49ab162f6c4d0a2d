"""Column expressions for splitting a CSV line into fields.

`from_csv` requires one schema for all rows and does not expose a line's field count. Here each file
has its own header and ragged lines must be counted, so lines are parsed into arrays instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a comma and the following field. A quoted field extends to its closing quote or the end of
# the line, and may contain backslash-escaped quotes. Possessive quantifiers prevent regex stack
# overflows on long fields.
_QUOTED_PATTERN = r'"((?:[^"\\]++|\\"?+)*+)"?+'
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1")
    unescaped = F.replace(unquoted, F.lit('\\"'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def split_fields(line: str) -> Column:
    """Split a line into an array of strings, removing enclosing quotes and escapes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    plain_fields = F.split(line, ",")
    return F.when(
        F.col(line).contains('"'), F.transform(quoted_fields, _unquote)
    ).otherwise(plain_fields)


def field_at(fields: str, position: str) -> Column:
    """Return the field at a 1-based position, or null if it is missing or empty."""
    return F.nullif(F.try_element_at(fields, position), F.lit(""))
