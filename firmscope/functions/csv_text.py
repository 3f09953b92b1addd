"""Parsing and formatting of CSV files stored in a string column, where the schema may vary by row.

Fields are comma-delimited and records end with LF or CRLF. A field that starts with a double quote may
contain commas, line breaks and escaped (doubled) quotes. Other quotes and backslashes are literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_BOM_AND_BLANK_LINES = r"(?:\A\ufeff)?+(?:\r?\n)*+"


def ends_inside_quotes(csv_text: Column) -> Column:
    """Return whether the file is truncated inside a quoted field."""
    return ~csv_text.rlike(rf"^{_BOM_AND_BLANK_LINES}{_RECORD}(?:\r?\n{_RECORD})*+\z")


def line_ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Return whether a line (without its LF) ends inside a quoted field, given whether it starts in one."""
    record = F.concat(F.lit('"'), line) if starts_inside else line
    return F.when(line.contains('"'), ~record.rlike(rf"^{_RECORD}\z")).otherwise(
        starts_inside
    )


def header_record(csv_text: Column) -> Column:
    """Return the file's first raw record, or an empty string if there is none."""
    return F.regexp_extract(csv_text, f"^{_BOM_AND_BLANK_LINES}({_RECORD})", 1)


def split_records(csv_text: Column) -> Column:
    """Split a file into raw records, header first, skipping the byte order mark and empty lines."""
    records = F.regexp_extract_all(
        csv_text, F.lit(rf"\G{_BOM_AND_BLANK_LINES}({_RECORD})"), 1
    )
    return F.array_remove(records, "")


def split_fields(record: Column) -> Column:
    """Split a record into field values, unquoted but otherwise unchanged."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def join_fields(values: Column) -> Column:
    """Serialize an array as a CSV record with minimal quoting. Nulls become empty fields."""
    return F.array_join(F.transform(values, _quote), ",", "")


def _unquote(field: Column) -> Column:
    quoted_length = F.length(F.regexp_extract(field, f"^{_QUOTED}", 0))
    unescaped = F.replace(
        F.substr(field, F.lit(2), quoted_length - 2), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(unescaped, F.substr(field, quoted_length + 1))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _quote(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[,"\r\n]'), quoted).otherwise(value)
