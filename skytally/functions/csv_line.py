"""Split individual CSV lines into fields.

``from_csv`` doesn't report a line's field count or whether its quoting is valid. The quarantine and repair steps
need both.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    when,
)

from skytally.functions.parsing import matches

# Possessive quantifiers prevent recursion in the regex engine, regardless of line length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_NEXT_FIELD = rf',"?((?<="){_QUOTED_CONTENT}|[^,]*)"?'
_VALID_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'


def split_fields(line: Column, num_fields: int | None = None) -> Column:
    """Split a line into an array of fields with enclosing quotes removed. Access them with ``field_at``.

    If ``num_fields`` is set, anything after that many fields may be left unsplit.
    """
    regex_fields = regexp_extract_all(concat(lit(","), line), lit(_NEXT_FIELD), 1)
    return when(line.contains('"'), regex_fields).otherwise(
        split(line, ",", -1 if num_fields is None else num_fields + 1)
    )


def field_at(fields: Column, index: int) -> Column:
    """Return the unescaped field at a zero-based index, or null if it is empty or missing."""
    return replace(nullif(get(fields, index), lit("")), lit('""'), lit('"'))


def has_valid_quoting(line: Column) -> Column:
    """Check that every double quote either encloses a whole field or is escaped by doubling inside a quoted field."""
    return ~line.contains('"') | matches(line, f"{_VALID_FIELD}(?:,{_VALID_FIELD})*+")
