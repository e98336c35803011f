"""The taxi zone dimension: ``x, y, zone, locationid, borough``.

The zone file is a comma CSV with one header line, read by position. It is
held line by line (``line_no, line``) so the parse is a pure column
expression; a real CSV file is read the same way through
:func:`read_zone_csv_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.functions.csvline import fields_cover_line, split_fields, unquote

ZONE_SCHEMA = "x double, y double, zone string, locationid bigint, borough string"
ZONE_COLUMNS = ("x", "y", "zone", "locationid", "borough")


class ZoneFileError(ValueError):
    """The zone file holds a record that is not five fields with numeric x, y and id."""


def read_zone_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a zone file stored as a table of lines."""
    return spark.read.parquet(path).select("line_no", "line")


def read_zone_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a plain CSV file (one small file; numbered in file order)."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("i", "line"))
    return lines.select((F.col("i") + 1).cast("bigint").alias("line_no"), "line")


def _number(text: Column) -> Column:
    """A plain decimal number; anything else, ``NaN`` and ``1d`` included, is NULL."""
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))


def zone_records(lines: DataFrame) -> DataFrame:
    """Parse every record line (all but line 1) and flag malformed ones.

    Output: the five typed zone columns, ``line_no`` and ``problem`` (NULL
    for a good record). Numeric fields use ``try_cast`` so a bad value is
    reported rather than raised mid-write.
    """
    f = split_fields(F.col("line"))
    raw = lines.where(F.col("line_no") > 1).select(
        "line_no",
        "line",
        f.alias("f"),
    )
    parts = [unquote(F.try_element_at(F.col("f"), F.lit(i + 1))) for i in range(5)]
    parsed = raw.select(
        "line_no",
        _number(parts[0]).alias("x"),
        _number(parts[1]).alias("y"),
        parts[2].alias("zone"),
        parts[3].try_cast("bigint").alias("locationid"),
        parts[4].alias("borough"),
        F.when(~fields_cover_line(F.col("line"), F.col("f")), F.lit("malformed quoting"))
        .when(F.size("f") != 5, F.concat(F.lit("expected 5 fields, got "), F.size("f").cast("string")))
        .when(parts[0].isNotNull() & _number(parts[0]).isNull(), F.lit("x is not numeric"))
        .when(parts[1].isNotNull() & _number(parts[1]).isNull(), F.lit("y is not numeric"))
        .when(parts[3].isNotNull() & parts[3].try_cast("bigint").isNull(), F.lit("locationid is not an integer"))
        .alias("problem"),
    )
    return parsed


def checked_zones(lines: DataFrame) -> tuple[DataFrame, int]:
    """The zone table and its row count; raises :class:`ZoneFileError` on a bad record.

    One small aggregation over the zone file (a dimension of a few hundred
    lines) validates every record and counts the rows before anything is
    written, so a bad file never replaces a good table, and the count proves
    the table small enough to broadcast.
    """
    records = zone_records(lines)
    summary = records.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("problem").isNotNull()).alias("bad"),
    ).first()
    if summary["bad"]:
        bad = records.where(F.col("problem").isNotNull()).select("line_no", "problem").limit(5).collect()
        detail = ", ".join(f"line {r['line_no']}: {r['problem']}" for r in bad)
        raise ZoneFileError(f"zone file rejected: {summary['bad']} bad records ({detail})")
    return records.select(*ZONE_COLUMNS), int(summary["rows"])


def parse_zones(lines: DataFrame, validate: bool = True) -> DataFrame:
    """The zone table from its lines; raises :class:`ZoneFileError` on a bad record."""
    if validate:
        return checked_zones(lines)[0]
    return zone_records(lines).select(*ZONE_COLUMNS)
