"""Column expressions for normalizing ids and parsing CSV text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    trim,
    upper,
    when,
)

from tallygate.functions import ColumnOrName, to_column

# One field and its trailing comma. Possessive quantifiers avoid a JVM stack overflow on long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null and empty strings, but not for whitespace-only strings."""
    return isnull(text) | (to_column(text) == "")


def normalize_id(text: ColumnOrName) -> Column:
    """Trim and uppercase an id to remove inconsistencies from manual entry."""
    return upper(trim(text))


def split_csv(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of fields, preserving quotes.

    Spark's CSV parser reads both empty and missing fields as null. The quality gate treats them
    differently, so lines are split here: empty fields are '' and missing fields are omitted.
    """
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)
    return when(to_column(line).contains('"'), quoted_fields).otherwise(
        split(line, ",")
    )


def unquote_csv(field: ColumnOrName) -> Column:
    """Strip the enclosing quotes from a `split_csv` field and unescape doubled quotes."""
    field = to_column(field)
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
