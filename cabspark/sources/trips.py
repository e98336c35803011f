"""Raw trip records in drifting layouts.

A *layout* is a DataFrame of raw trip rows that share one schema, with a
``file_name`` column naming the monthly file each row came from. Layouts are
the unit the unifying projections work on: one projection per layout, then a
union, so a plan grows with the number of distinct schemas, never with the
number of files.

Two ways to obtain layouts:

* :func:`read_trip_tables` - tables that each bundle many monthly files of one
  layout and carry ``file_name`` as a column;
* :func:`read_trip_files` - a collection of Parquet files whose footers
  disagree; files are grouped by footer schema on executors and each group is
  read with its own schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.sources.files import join_path, list_files, parquet_footers

# The yellow-fleet trip tables, one per layout era, oldest first.
TRIP_TABLES = ("yellow_trips_a", "yellow_trips_b", "yellow_trips_c", "yellow_trips_d")
# Layouts that identify places by zone id rather than by coordinates.
ZONE_ID_TABLES = ("yellow_trips_c", "yellow_trips_d")
# The trip tables of every fleet.
FLEET_TABLES = {
    "yellow": TRIP_TABLES,
    "green": ("green_trips",),
    "fhv": ("fhv_trips",),
    "fhvhv": ("fhvhv_trips",),
}

FILE_NAME = "file_name"


def trip_table_paths(data_dir: str, tables: Sequence[str] = TRIP_TABLES) -> list[str]:
    return [join_path(data_dir, f"{t}.parquet") for t in tables]


def read_trip_tables(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """One layout per table path; each table carries ``file_name`` as a column."""
    layouts = []
    for path in paths:
        df = spark.read.parquet(path)
        if FILE_NAME not in df.columns:
            df = df.withColumn(FILE_NAME, F.col("_metadata.file_name"))
        layouts.append(df)
    return layouts


def read_layouts(spark: SparkSession, data_dir: str, tables: Sequence[str] = TRIP_TABLES) -> list[DataFrame]:
    return read_trip_tables(spark, trip_table_paths(data_dir, tables))


def schema_groups(spark: SparkSession, paths: str | Sequence[str]) -> list[tuple[list[str], list[str]]]:
    """``(file paths, null-typed columns)`` per distinct footer schema.

    Only the per-schema summary reaches the driver: its size follows the
    number of layouts, and the path lists are the file index Spark would hold
    anyway to plan the scan.
    """
    listing = list_files(spark, paths)
    footers = parquet_footers(spark, listing)
    grouped = (
        footers.groupBy("schema_text")
        .agg(F.sort_array(F.collect_list("path")).alias("paths"), F.first("null_columns").alias("nulls"))
        .orderBy(F.element_at("paths", 1))
        .collect()
    )
    return [(list(r["paths"]), list(r["nulls"] or [])) for r in grouped]


def read_trip_files(spark: SparkSession, paths: str | Sequence[str]) -> list[DataFrame]:
    """Layouts of a Parquet file collection whose files disagree on schema.

    ``mergeSchema`` cannot be used: it rejects long/double and int/long clashes
    and an explicit wider schema fails at read time. Instead each schema group
    is read with its own footer schema and the unifying projection widens
    types afterwards. A column stored with the Parquet null type is dropped,
    so it counts as absent. ``file_name`` is the file's own column when it has
    one (a bundle of monthly files), else the file's name.
    """
    layouts = []
    for group_paths, nulls in schema_groups(spark, paths):
        df = spark.read.parquet(*group_paths)
        if FILE_NAME not in [c.lower() for c in df.columns]:
            df = df.withColumn(FILE_NAME, F.col("_metadata.file_name"))
        layouts.append(df.drop(*nulls))
    return layouts
