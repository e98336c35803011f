"""Comma-separated record parsing as column expressions.

A field is either enclosed in double quotes (commas inside are data, a
doubled quote stands for one quote) or runs up to the next comma. Fields are
split with one regular expression, so a whole file of lines parses in the
JVM without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field followed by its terminating comma (a comma is appended to the line).
FIELD_PATTERN = r'("(?:[^"]|"")*"|[^,]*),'


def split_fields(line: Column) -> Column:
    """Raw fields of a record, quotes still on."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def fields_cover_line(line: Column, fields: Column) -> Column:
    """True when the split consumed the whole line, i.e. the record is well formed."""
    consumed = F.aggregate(fields, F.lit(0), lambda acc, f: acc + F.length(f) + 1)
    return consumed == F.length(line) + 1


def unquote(field: Column) -> Column:
    """Drop enclosing quotes and undouble inner ones; an empty field becomes NULL."""
    quoted = field.rlike(r'^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(field == F.lit(""), F.lit(None).cast("string")).when(quoted, inner).otherwise(field)
