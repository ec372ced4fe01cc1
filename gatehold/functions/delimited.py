"""Strict parsing of CSV lines stored in a string column.

Spark's CSV parser silently repairs bad quoting, but malformed lines in the feeds must be detected.
A line is therefore well-formed only if its quotes are closed and enclose entire fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_csv,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Use standard CSV quoting and preserve whitespace. Spark's defaults trim and use backslash escapes.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",\n]*+)'
_CONTENT_THEN_COMMA = rf'"?+((?<="){_QUOTED_CONTENT}|[^",]*+)"?+,'


def text_lines(body: Column) -> Column:
    """Split text into lines on LF or CRLF line endings."""
    return split(replace(body, lit("\r\n"), lit("\n")), "\n")


def parse_csv_record(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of string fields with the given names.

    Return null if the line is malformed or has the wrong field count. Empty fields become null.
    """
    schema = ", ".join(f"`{name}` string" for name in field_names)
    is_valid = line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{len(field_names) - 1}}}+\z")
    return when(is_valid, from_csv(line, schema, CSV_DIALECT))


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array, for files with a header; null if malformed.

    Embedded quotes stay escaped. Apply ``field_value`` to unescape the fields you need.
    """
    is_valid = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CONTENT_THEN_COMMA), 1)
    return when(~line.contains('"'), split(line, ",")).when(is_valid, fields)


def field_value(field: Column) -> Column:
    """Unescape the quotes in a field from ``split_csv_fields``; null if the field is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))
