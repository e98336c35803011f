"""Scalar column expressions shared by the trip operators.

Every function returns a native Spark ``Column`` so the work stays inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A monthly trip file carries its month in its name: the first YYYY-MM run.
FILE_MONTH_PATTERN = r"[0-9]{4}-[0-9]{2}"

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def file_month(name: Column | str) -> Column:
    """First day of the month named by the first ``YYYY-MM`` in a file name.

    A name without such a run gives NULL (``regexp_substr`` yields NULL where
    ``regexp_extract`` would yield ``''``); an impossible month such as
    ``2019-13`` raises under ANSI mode, which flags a corrupt file name.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.to_date(F.regexp_substr(c, F.lit(FILE_MONTH_PATTERN)), "yyyy-MM")


def round_to_long(c: Column) -> Column:
    """Round half away from zero, then narrow to ``bigint`` (2.5 -> 3, -2.5 -> -3)."""
    return F.round(c).cast("bigint")


def trip_date(c: Column) -> Column:
    """Calendar date of a text (``YYYY-MM-DD HH:MM:SS``) or timestamp value."""
    return c.cast("date")


def glued_text(cols: Sequence[Column]) -> Column:
    """Concatenate values as text, NULL parts as empty; all NULL gives ``''``."""
    return F.concat_ws("", *cols)


def summed_or_zero(cols: Sequence[Column]) -> Column:
    """Add values, each NULL counted as 0, so the result is never NULL."""
    total = None
    for c in cols:
        term = F.coalesce(c.cast("double"), F.lit(0.0))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """128 bits, in two columns, that are equal for equal values of ``columns``, NULLs equal, and otherwise differ.

    Hashes pass over NULLs, so which columns are NULL is hashed as well: (NULL, 5) is not (5, NULL).
    """
    values = [F.col(f"`{c}`") for c in columns]
    values += [v.isNull() for v in values]
    return [F.xxhash64(*values).alias("_print1"), F.xxhash64(F.lit(1), *values).alias("_print2")]


def number_text(number: str) -> str:
    """SQL for the shortest text of a double: integral values lose the ``.0`` (1.0 -> '1')."""
    whole = f"{number} = floor({number}) AND abs({number}) < 1e15"
    return f"CASE WHEN {whole} THEN CAST(CAST({number} AS BIGINT) AS STRING) ELSE CAST({number} AS STRING) END"


def json_text(c: Column) -> Column:
    """The value as JSON text keeping its own type: ``2``, ``2.0`` or ``"CSH"``."""
    return F.to_json(c.cast("variant"))


def epoch_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts_ntz)


def epoch_second_floor(ts_ntz: Column) -> Column:
    """Whole epoch seconds, rounded down, of a zone-less timestamp."""
    micros = epoch_micros(ts_ntz)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end`` (0.9 s -> 1.1 s gives 1)."""
    return epoch_second_floor(end) - epoch_second_floor(start)


def ntz_from_epoch(seconds: Column) -> Column:
    """A zone-less UTC timestamp from exact decimal epoch seconds."""
    micros = (seconds.cast("decimal(24,6)") * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def url_object_key(prefix: Column, url: Column) -> Column:
    """Storage key of a downloaded file: the prefix plus the URL's last segment."""
    return F.concat(prefix, F.substring_index(url, "/", -1))
