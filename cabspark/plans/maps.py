"""Map data over a data folder: points, centres, heat maps, samples and density.

Inputs are the enriched trips (own coordinates, else the zones'), computed on
read. ``DEFAULT_YEAR`` is the year the map jobs show unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabspark.operators import geo
from cabspark.operators.areas import hot_areas
from cabspark.operators.density import density_surface as _density_surface
from cabspark.operators.enrich import enrich_trips
from cabspark.plans import inputs

DEFAULT_YEAR = 2019


def year_trip_points(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, side: str = "pickup") -> DataFrame:
    return geo.year_trip_points(inputs.enriched(spark, data_dir), year, side)


def point_centroid(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, side: str = "pickup") -> DataFrame:
    return geo.point_centroid(geo.year_trip_points(inputs.enriched(spark, data_dir), year, side))


def heatmap_grid(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, side: str = "pickup", cell: float = 0.01
) -> DataFrame:
    return geo.heatmap_grid(geo.year_trip_points(inputs.enriched(spark, data_dir), year, side), cell)


def _enriched_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    z, n = inputs.zone_table(spark, data_dir)
    return enrich_trips(inputs.timed_trips(spark, data_dir), z, keep=("pickup_ts",), zone_rows=n)


def heatmap_by_hour(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, cell: float = 0.01) -> DataFrame:
    return geo.pickup_heatmap_by(_enriched_timed(spark, data_dir), year, "hour", cell)


def heatmap_by_weekday(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, cell: float = 0.01) -> DataFrame:
    return geo.pickup_heatmap_by(_enriched_timed(spark, data_dir), year, "weekday", cell)


def heatmap_by_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, cell: float = 0.01) -> DataFrame:
    """Pickup heat map of one year split by calendar month of pickup, for month-by-month comparison."""
    return geo.pickup_heatmap_by(_enriched_timed(spark, data_dir), year, "month", cell)


def heatmap_by_year(spark: SparkSession, data_dir: str, cell: float = 0.01) -> DataFrame:
    return geo.heatmap_by_year(inputs.enriched(spark, data_dir), cell)


def pickup_hot_areas(spark: SparkSession, data_dir: str, cell: float = 0.01) -> DataFrame:
    """Busy neighbouring cells joined into areas, with each area's pickups by year."""
    return hot_areas(heatmap_by_year(spark, data_dir, cell))


def sample_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, n: int = 10_000, seed: int | None = None) -> DataFrame:
    return geo.sample_year(inputs.enriched(spark, data_dir), year, n, seed)


def sample_heatmap(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    side: str = "pickup",
    cell: float = 0.01,
    n: int = 10_000,
    seed: int | None = None,
) -> DataFrame:
    return geo.sample_heatmap(inputs.enriched(spark, data_dir), year, side, cell, n, seed)


def preview_trips(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return geo.preview(inputs.enriched(spark, data_dir), n)


def density_surface(
    spark: SparkSession,
    data_dir: str,
    side: str = "pickup",
    bbox: tuple[float, float, float, float] | None = None,
) -> DataFrame:
    """Density of all enriched points of one side (every year), 200 x 200 cells, 100 levels."""
    return _density_surface(geo.trip_points(inputs.enriched(spark, data_dir), side), bbox=bbox)
