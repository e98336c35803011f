"""Enrich trips with zone coordinates where a trip lacks its own.

Two equi-joins to one zone dimension, on the pickup and on the drop-off zone
id. The zone side is broadcast when a row count proves it small (both joins
then reuse one broadcast and the trips are never shuffled); otherwise the
joins shuffle, with trips lacking an id kept out of the shuffle so a third of
all rows carrying a NULL key cannot pile onto one task. Repeated zone ids
multiply rows, as an equi-join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabspark.operators.sizing import DEFAULT_BROADCAST_ROWS, has_at_most

ENRICHED_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "start_lon",
    "start_lat",
    "end_lon",
    "end_lat",
)
MATCHED_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
)


def _lookup(zones: DataFrame, broadcast: bool) -> DataFrame:
    lookup = zones.select(
        F.col("locationid").alias("zone_id"), F.col("x").alias("zone_x"), F.col("y").alias("zone_y")
    )
    return F.broadcast(lookup) if broadcast else lookup


def attach_zone(trips: DataFrame, lookup: DataFrame, key: str, side: str, how: str, broadcast: bool) -> DataFrame:
    """Join one zone side on ``key``; adds ``<side>_zone_x/y`` columns.

    Both sides join the same ``lookup`` relation, so Spark builds its
    broadcast once and reuses it for the second join.
    """
    renamed = [F.col("zone_x").alias(f"{side}_zone_x"), F.col("zone_y").alias(f"{side}_zone_y")]
    if how == "inner" or broadcast:
        joined = trips.join(lookup, F.col(key) == lookup["zone_id"], how)
        return joined.select(*[F.col(f"`{c}`") for c in trips.columns], *renamed)
    keyed = trips.where(F.col(key).isNotNull()).join(lookup, F.col(key) == lookup["zone_id"], "left")
    keyed = keyed.select(*[F.col(f"`{c}`") for c in trips.columns], *renamed)
    unkeyed = trips.where(F.col(key).isNull()).select(
        "*",
        F.lit(None).cast("double").alias(f"{side}_zone_x"),
        F.lit(None).cast("double").alias(f"{side}_zone_y"),
    )
    return keyed.unionByName(unkeyed)


def zones_joined(
    trips: DataFrame,
    zones: DataFrame,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    zone_rows: int | None = None,
) -> DataFrame:
    """Trips with ``pickup_zone_*`` and ``dropoff_zone_*`` columns attached.

    ``zone_rows``, when the caller already counted the zones, spares the size check.
    """
    if zone_rows is not None:
        broadcast = zone_rows <= max_broadcast_rows
    else:
        broadcast = has_at_most(zones, max_broadcast_rows)
    lookup = _lookup(zones, broadcast)
    joined = attach_zone(trips, lookup, "pulocationid", "pickup", how, broadcast)
    return attach_zone(joined, lookup, "dolocationid", "dropoff", how, broadcast)


def filled_coordinates(df: DataFrame) -> list:
    """The trip's own coordinate where present, else the zone's (x longitude, y latitude)."""
    return [
        F.coalesce(F.col("start_lon"), F.col("pickup_zone_x")).alias("start_lon"),
        F.coalesce(F.col("start_lat"), F.col("pickup_zone_y")).alias("start_lat"),
        F.coalesce(F.col("end_lon"), F.col("dropoff_zone_x")).alias("end_lon"),
        F.coalesce(F.col("end_lat"), F.col("dropoff_zone_y")).alias("end_lat"),
    ]


def enrich_trips(
    trips: DataFrame,
    zones: DataFrame,
    keep: tuple[str, ...] = (),
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    zone_rows: int | None = None,
) -> DataFrame:
    """LEFT form: every trip stays; unmatched or NULL ids contribute one empty match.

    ``keep`` passes extra trip columns (for example ``start_date``) through.
    """
    joined = zones_joined(trips, zones, "left", max_broadcast_rows, zone_rows)
    base = [F.col(c) for c in ENRICHED_COLUMNS[:4]]
    return joined.select(*base, *filled_coordinates(joined), *[F.col(k) for k in keep])


def enrich_trips_matched(
    trips: DataFrame,
    zones: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    zone_rows: int | None = None,
) -> DataFrame:
    """INNER form: a trip stays only when both its zone ids match; latitude before longitude."""
    joined = zones_joined(trips, zones, "inner", max_broadcast_rows, zone_rows)
    return joined.select(*[F.col(c) for c in ENRICHED_COLUMNS[:4]], *filled_coordinates(joined)).select(
        *MATCHED_COLUMNS
    )
