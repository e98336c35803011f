"""Nearest zones for trips that carry only coordinates.

Space is cut into cubes a little wider than the greatest distance allowed.
Every zone is listed in its own cube and the 26 around it, so a trip finds
all zones in reach with one lookup by cube, and picks the nearest within the
row. Trips are neither multiplied nor grouped. Cubes, unlike cells of
degrees, need no care at the date line, the poles or for degrees out of range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabspark.operators.unify import TRIP_COLUMNS

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance on a sphere between two points in degrees, by the haversine formula."""
    across = F.sin(F.radians(lat_b - lat_a) / 2)
    along = F.sin(F.radians(lon_b - lon_a) / 2)
    h = across * across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along * along
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def _cube(lon: Column, lat: Column, width: float) -> list[Column]:
    lon, lat = F.radians(lon), F.radians(lat)
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(c * EARTH_RADIUS_KM / width) for c in place]


def zones_by_cube(zones: DataFrame, width: float) -> DataFrame:
    """``cube`` and ``near``, the zones in it or in a cube beside it."""
    steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    located = zones.dropna(subset=["x", "y", "locationid"]).select("x", "y", "locationid", *(
        c.alias(n) for c, n in zip(_cube(F.col("x"), F.col("y"), width), ("cx", "cy", "cz"))
    ))
    for c in ("cx", "cy", "cz"):
        located = located.withColumn("step", F.explode(steps)).withColumn(c, F.col(c) + F.col("step"))
    return located.groupBy(F.struct("cx", "cy", "cz").alias("cube")).agg(
        F.collect_list(F.struct("x", "y", "locationid")).alias("near")
    )


def assign_zones(trips: DataFrame, zones: DataFrame, max_km: float = 5.0) -> DataFrame:
    """The trips with missing zone ids filled by the nearest zone within ``max_km``.

    Equally near zones: the smaller id. Ids already there stay, and a trip
    without coordinates, or far from every zone, keeps its NULL id.
    """
    width = max(max_km, 1e-3) * 1.001
    cubes = zones_by_cube(zones, width)
    for zone_id, lon, lat in (("pulocationid", "start_lon", "start_lat"), ("dolocationid", "end_lon", "end_lat")):
        point = F.col(lon), F.col(lat)
        place = F.struct(*(c.alias(n) for c, n in zip(_cube(*point, width), ("cx", "cy", "cz"))))
        trips = trips.withColumn("_place", F.when(F.col(zone_id).isNull() & point[0].isNotNull() & point[1].isNotNull(), place))
        measured = F.transform(
            "near", lambda z: F.struct(great_circle_km(*point, z["x"], z["y"]).alias("km"), z["locationid"].alias("id"))
        )
        nearest = F.array_min(F.filter(measured, lambda z: z["km"] <= max_km))["id"]
        joined = trips.join(cubes, F.col("_place") == F.col("cube"), "left")
        trips = joined.withColumn(zone_id, F.coalesce(F.col(zone_id), nearest)).drop("_place", "cube", "near")
    return trips.select(*TRIP_COLUMNS)
