"""Trips of several fleets (yellow, green, for-hire) as one table with a fleet column.

Fleets name the same facts differently (``lpep_`` pickup times for green
cabs, ``trip_miles`` for high-volume for-hire trips, no passenger count for
for-hire trips). One rule set lists every fleet's aliases, so adding a fleet
or a layout is a data change, not new code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabspark.operators.unify import TRIP_COLUMNS, TRIP_RULES, Rule, project_layout, resolve_fields, union_all
from cabspark.sources.trips import FILE_NAME

# Extra aliases other fleets use for the canonical trip columns.
FLEET_ALIASES = {
    "pickup_datetime": ("lpep_pickup_datetime",),
    "dropoff_datetime": ("lpep_dropoff_datetime",),
    "trip_distance": ("trip_miles",),
}

MERGED_RULES = tuple(Rule(r.name, r.kind, r.aliases + FLEET_ALIASES.get(r.name, ()), r.type) for r in TRIP_RULES)


# Pickup and drop-off with their time of day, and zones, under any fleet's names.
_TIMED = {
    "pickup": ("tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_datetime"),
    "dropoff": ("tpep_dropoff_datetime", "lpep_dropoff_datetime", "dropoff_datetime"),
    "pulocationid": ("pulocationid",),
    "dolocationid": ("dolocationid",),
}


def timed_zone_trips(layouts: Sequence[DataFrame]) -> DataFrame:
    """``pickup, dropoff, pulocationid, dolocationid`` of every trip of layouts that have zone ids."""
    frames = []
    for df in layouts:
        fields = resolve_fields(df)
        names = {key: next(fields[a].name for a in aliases if a in fields) for key, aliases in _TIMED.items()}
        types = {key: "bigint" if key.endswith("id") else "timestamp_ntz" for key in names}
        frames.append(df.select(*(F.col(f"`{name}`").cast(types[key]).alias(key) for key, name in names.items())))
    return union_all(frames)


def column_history(fleet_layouts: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """For every column of a fleet's files, the unbroken spans of files in which it keeps its type and is filled or empty.

    Files follow each other by name. ``non_null_rows`` counts the values of a span.
    """
    counted = []
    for fleet, layouts in fleet_layouts.items():
        for df in layouts:
            fields = {key: field for key, field in resolve_fields(df).items() if key != FILE_NAME}
            values = [F.count(F.col(f"`{field.name}`")).alias(key) for key, field in fields.items()]
            entry = lambda key, field: F.struct(
                F.lit(key).alias("column_name"), F.lit(field.dataType.simpleString()).alias("type"), F.col(f"`{key}`").alias("rows")
            )
            files = df.groupBy(FILE_NAME).agg(*values)
            entries = F.array(*(entry(key, field) for key, field in fields.items()))
            counted.append(files.select(F.lit(fleet).alias("fleet"), FILE_NAME, F.inline(entries)))
    # One row per file and column from here on, however many trips there are.
    columns = union_all(counted).withColumn("filled", F.col("rows") > 0)
    place = F.dense_rank().over(Window.partitionBy("fleet").orderBy(FILE_NAME))
    alike = ["fleet", "column_name", "type", "filled"]
    span = F.col("place") - F.row_number().over(Window.partitionBy(*alike).orderBy("place"))
    return (
        columns.withColumn("place", place)
        .withColumn("span", span)
        .groupBy(*alike, "span")
        .agg(
            F.min(FILE_NAME).alias("first_file"),
            F.max(FILE_NAME).alias("last_file"),
            F.count(F.lit(1)).alias("files"),
            F.sum("rows").alias("non_null_rows"),
        )
        .drop("span")
    )


def merge_fleets(fleet_layouts: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """``fleet`` plus the canonical trip columns over every fleet's layouts."""
    frames = [
        project_layout(df, MERGED_RULES).select(F.lit(fleet).alias("fleet"), *TRIP_COLUMNS)
        for fleet, layouts in fleet_layouts.items()
        for df in layouts
    ]
    return union_all(frames)


def passengers_by_fleet_month(merged: DataFrame) -> DataFrame:
    """Trips and passengers per fleet and file month, to compare fleets over time."""
    return merged.groupBy("fleet", "start_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").cast("bigint").alias("passengers")
    )
