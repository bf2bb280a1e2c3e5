"""Parse CSV lines whose field count isn't known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from plumbline.functions.text import empty_to_null

# Matches a quoted field (embedded quotes are escaped by doubling) or anything up to the next comma.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line on unquoted commas, preserving each field's quotes and whitespace."""
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(line.contains('"'), regex_fields).otherwise(split(line, ",", -1))


def field_value(field: Column) -> Column:
    """Unquote and unescape a field, returning null if the result is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return empty_to_null(when(field.like('"%"'), unquoted).otherwise(field))
