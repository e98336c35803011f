"""Map data: trips of a pickup year, their points, heat-map grids and samples.

Heat maps count points per cell on the cluster (one partial aggregation per
task, one shuffle of per-cell counts), instead of sending points to a map
widget; a hot zone with a tenth of all pickups only makes one cell large.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = {"pickup": ("start_lon", "start_lat"), "dropoff": ("end_lon", "end_lat")}


def year_range(c: Column, year: int) -> Column:
    """``c`` within calendar ``year`` as a half-open range, which Parquet filters can use."""
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def trips_in_year(trips: DataFrame, year: int) -> DataFrame:
    """Rows whose pickup date lies in ``year`` (the pickup's year, never the file month's)."""
    return trips.where(year_range(F.col("pickup_datetime"), year))


def trip_points(trips: DataFrame, side: str = "pickup") -> DataFrame:
    """``longitude, latitude`` of the pickup or drop-off side; NULLs kept."""
    lon, lat = SIDES[side]
    return trips.select(F.col(lon).alias("longitude"), F.col(lat).alias("latitude"))


def year_trip_points(enriched: DataFrame, year: int, side: str = "pickup") -> DataFrame:
    return trip_points(trips_in_year(enriched, year), side)


def point_centroid(points: DataFrame) -> DataFrame:
    """Mean latitude and mean longitude, each over its own non-NULL values."""
    return points.agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def cell_of(c: Column, cell: float) -> Column:
    """Grid index of a coordinate: ``floor(value / cell)`` in double precision."""
    return F.floor(c.cast("double") / F.lit(float(cell))).cast("bigint")


def heatmap_grid(points: DataFrame, cell: float = 0.01, by: tuple[Column, ...] = ()) -> DataFrame:
    """Points per occupied cell (optionally per extra grouping keys); NULL coordinates left out."""
    located = points.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    keys = [*by, cell_of(F.col("longitude"), cell).alias("cell_x"), cell_of(F.col("latitude"), cell).alias("cell_y")]
    return located.groupBy(*keys).agg(F.count(F.lit(1)).alias("intensity"))


def pickup_heatmap_by(enriched_timed: DataFrame, year: int, part: str, cell: float = 0.01) -> DataFrame:
    """Pickup heat map of ``year`` split by ``hour`` (0-23), ``weekday`` (1 Monday - 7 Sunday) or ``month`` (1-12).

    ``enriched_timed`` holds enriched rows with ``pickup_ts``, the pickup time
    with its time of day.
    """
    ts = F.col("pickup_ts")
    # Zone-less bounds, so the filter means the same whatever the session time zone.
    start, end = (F.expr(f"TIMESTAMP_NTZ '{y:04d}-01-01 00:00:00'") for y in (year, year + 1))
    rows = enriched_timed.where((ts >= start) & (ts < end))
    if part == "hour":
        key = F.hour(ts).cast("int").alias("hour")
    elif part == "weekday":
        key = ((F.dayofweek(ts) + 5) % 7 + 1).cast("int").alias("weekday")
    elif part == "month":
        key = F.month(ts).cast("int").alias("month")
    else:
        raise ValueError("part must be 'hour', 'weekday' or 'month'")
    points = rows.select(key, F.col("start_lon").alias("longitude"), F.col("start_lat").alias("latitude"))
    return heatmap_grid(points, cell, by=(F.col(part),))


def heatmap_by_year(enriched: DataFrame, cell: float = 0.01) -> DataFrame:
    """Pickup heat maps of every pickup year at once."""
    points = enriched.where(F.col("pickup_datetime").isNotNull()).select(
        F.year("pickup_datetime").cast("int").alias("year"),
        F.col("start_lon").alias("longitude"),
        F.col("start_lat").alias("latitude"),
    )
    return heatmap_grid(points, cell, by=(F.col("year"),))


def sample_rows(df: DataFrame, n: int, seed: int | None = None) -> DataFrame:
    """``min(n, rows)`` rows drawn uniformly without replacement.

    Every row gets an independent uniform key and the ``n`` smallest keys
    win. A plain sort-and-limit would merge every task's top ``n`` in one
    task (tasks x ``n`` rows at scale), so the candidates are counted first
    and each row is kept only when its key is below ``p``, chosen so that
    more than ``n`` rows pass with overwhelming probability (ten standard
    deviations of margin); the ``n`` smallest keys among those are the ``n``
    smallest overall, and only about ``n`` rows ever reach the final task.
    """
    total = df.count()
    if total <= n:
        return df
    p = min(1.0, (n + 10.0 * math.sqrt(n) + 50.0) / total)
    key = F.rand(seed) if seed is not None else F.rand()
    keyed = df.withColumn("_sample_key", key)
    return keyed.where(F.col("_sample_key") < F.lit(p)).orderBy("_sample_key").limit(n).drop("_sample_key")


def sample_year(enriched: DataFrame, year: int, n: int = 10_000, seed: int | None = None) -> DataFrame:
    """A uniform sample of ``n`` enriched trips picked up in ``year`` (all when fewer)."""
    return sample_rows(trips_in_year(enriched, year), n, seed)


def sample_heatmap(
    enriched: DataFrame, year: int, side: str = "pickup", cell: float = 0.01, n: int = 10_000, seed: int | None = None
) -> DataFrame:
    """Heat map of a random sample of a year's trips, as an interactive map would draw it."""
    return heatmap_grid(trip_points(sample_year(enriched, year, n, seed), side), cell)


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows, unordered, for a quick look."""
    return df.limit(n)


Box = tuple[float, float, float, float]
CITY_BOX: Box = (-75.0, 40.0, -73.0, 42.0)


def repaired_points(trips: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Trips whose recording faults in coordinates are mended, with what was done to each point.

    A point in ``box`` (least longitude and latitude, then greatest) is ``kept``; one that would be in it with
    its coordinates exchanged is ``swapped``; any other is ``removed``. A point that lacks a
    coordinate is ``missing`` and stays as it is.
    """
    west, south, east, north = box
    inside = lambda x, y: x.between(west, east) & y.between(south, north)
    changes = {}
    for side, (lon, lat) in SIDES.items():
        x, y = F.col(lon), F.col(lat)
        verdict = F.when(x.isNull() | y.isNull(), "missing").when(inside(x, y), "kept")
        verdict = verdict.when(inside(y, x), "swapped").otherwise("removed")
        mended = lambda own, other, verdict=verdict: F.when(verdict == "swapped", other).when(verdict != "removed", own)
        changes |= {lon: mended(x, y), lat: mended(y, x), f"{side}_point": verdict}
    return trips.withColumns(changes)
