"""Where a job's inputs live inside a data folder, and the relations built from them.

A data folder holds one Parquet table per input: the four yellow-fleet trip
layouts, the zone file as lines, a statement log, a storage listing and the
fleet ranges. These helpers only compose lazy plans; nothing is read until a
job acts on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.operators.enrich import enrich_trips
from cabspark.operators.unify import TRIP_RULES, pickup_time, project_layout, unify_trips, unify_trips_wide, union_all
from cabspark.sources.files import join_path
from cabspark.sources.logs import read_event_table, read_query_log
from cabspark.sources.storage import read_bucket_listing, read_fleet_ranges
from cabspark.sources.trips import FILE_NAME, FLEET_TABLES, TRIP_TABLES, ZONE_ID_TABLES, read_layouts
from cabspark.sources.zones import checked_zones, parse_zones, read_zone_lines, zone_records

ZONE_FILE = "zone_file"
QUERY_LOG = "query_history"
EVENT_LOG = "engine_event_log"
BUCKET_OBJECTS = "bucket_objects"
FLEET_RANGES = "fleet_ranges"


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def layouts(spark: SparkSession, data_dir: str, tables: Sequence[str] = TRIP_TABLES) -> list[DataFrame]:
    return read_layouts(spark, data_dir, tables)


def fleet_layouts(spark: SparkSession, data_dir: str) -> dict[str, list[DataFrame]]:
    """Each fleet's layouts, by fleet name."""
    return {fleet: read_layouts(spark, data_dir, tables) for fleet, tables in FLEET_TABLES.items()}


def trips(spark: SparkSession, data_dir: str, tables: Sequence[str] = TRIP_TABLES, keep_file_name: bool = False) -> DataFrame:
    """The canonical trips relation, computed from the raw layouts on read."""
    return unify_trips(layouts(spark, data_dir, tables), keep_file_name)


def wide_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return unify_trips_wide(layouts(spark, data_dir))


def timed_trips(spark: SparkSession, data_dir: str, tables: Sequence[str] = TRIP_TABLES) -> DataFrame:
    """Canonical trips plus ``pickup_ts``, the pickup time with its time of day."""
    frames = [
        df.select(*[F.col(f"`{c}`") for c in df.columns], pickup_time(df).alias("_pickup_ts"))
        .transform(lambda d: project_layout(d, TRIP_RULES, keep=("_pickup_ts",)))
        .withColumnRenamed("_pickup_ts", "pickup_ts")
        for df in layouts(spark, data_dir, tables)
    ]
    return union_all(frames)


def zone_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zone_lines(spark, table_path(data_dir, ZONE_FILE))


def zones(spark: SparkSession, data_dir: str, validate: bool = True) -> DataFrame:
    """The zone table parsed from the zone file (validated unless told otherwise)."""
    return parse_zones(zone_lines(spark, data_dir), validate)


def zone_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """The validated zone table and its row count (one small pass over the zone file)."""
    return checked_zones(zone_lines(spark, data_dir))


def zone_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone records with their line numbers, for lookups that prefer the earliest line."""
    return zone_records(zone_lines(spark, data_dir)).select("line_no", "x", "y", "zone", "locationid", "borough")


def enriched(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trips enriched with zone coordinates, as the load job writes them, computed on read."""
    z, n = zone_table(spark, data_dir)
    return enrich_trips(trips(spark, data_dir), z, keep=keep, zone_rows=n)


def query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_query_log(spark, table_path(data_dir, QUERY_LOG))


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_event_table(spark, table_path(data_dir, EVENT_LOG))


def bucket_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bucket_listing(spark, table_path(data_dir, BUCKET_OBJECTS))


def fleet_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fleet_ranges(spark, table_path(data_dir, FLEET_RANGES))


__all__ = [
    "FILE_NAME",
    "TRIP_TABLES",
    "ZONE_ID_TABLES",
    "bucket_objects",
    "enriched",
    "event_lines",
    "fleet_layouts",
    "fleet_ranges",
    "layouts",
    "query_log",
    "table_path",
    "timed_trips",
    "trips",
    "wide_trips",
    "zone_lines",
    "zone_rows",
    "zone_table",
    "zones",
]
