"""Trip reports over a data folder: passengers, fares, zones and data-quality counts.

Reports are computed from the raw layouts on read (the unifying projection
is cheap and prunes columns down to what each report uses), so they need no
prior load; each returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabspark.operators import quality, reports
from cabspark.operators.enrich import enrich_trips_matched as _enrich_matched
from cabspark.operators.fleets import column_history as _column_history
from cabspark.operators.fleets import merge_fleets as _merge_fleets
from cabspark.operators.fleets import passengers_by_fleet_month as _passengers_by_fleet_month
from cabspark.operators.fleets import timed_zone_trips
from cabspark.plans import inputs
from cabspark.sources.trips import FLEET_TABLES, ZONE_ID_TABLES


def passengers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.passengers_by_month(inputs.trips(spark, data_dir))


def passengers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.passengers_by_year(inputs.trips(spark, data_dir))


def passengers_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.passengers_by_pickup_month(inputs.trips(spark, data_dir))


def fare_totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fare_totals_by_month(inputs.wide_trips(spark, data_dir))


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_type_mix(inputs.wide_trips(spark, data_dir))


def zone_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_pair_counts(inputs.trips(spark, data_dir, ZONE_ID_TABLES))


def pickups_by_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pickups_by_zone_month(inputs.trips(spark, data_dir, ZONE_ID_TABLES))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_flows(inputs.trips(spark, data_dir, ZONE_ID_TABLES), inputs.zones(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    inputs.zones(spark, data_dir)  # validates the zone file before names are taken from it
    return reports.top_pickup_zones(inputs.trips(spark, data_dir, ZONE_ID_TABLES), inputs.zone_rows(spark, data_dir), k)


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmatched_zone_ids(inputs.trips(spark, data_dir, ZONE_ID_TABLES), inputs.zones(spark, data_dir))


def duplicate_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_zone_ids(inputs.zones(spark, data_dir))


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.misfiled_trips(inputs.trips(spark, data_dir))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_trip_rows(inputs.layouts(spark, data_dir))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.enrichment_coverage(inputs.enriched(spark, data_dir, keep=("start_date",)))


def enrich_trips_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    z, n = inputs.zone_table(spark, data_dir)
    return _enrich_matched(inputs.trips(spark, data_dir), z, zone_rows=n)


def merge_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_fleets(inputs.fleet_layouts(spark, data_dir))


def passengers_by_fleet_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _passengers_by_fleet_month(_merge_fleets(inputs.fleet_layouts(spark, data_dir)))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and slow travel times between zones by hour, over all fleets that record zones."""
    tables = [*ZONE_ID_TABLES, *(t for fleet, names in FLEET_TABLES.items() if fleet != "yellow" for t in names)]
    return reports.zone_travel_times(timed_zone_trips(inputs.layouts(spark, data_dir, tables)))


def column_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which file to which each fleet's columns hold values, and under which type."""
    return _column_history(inputs.fleet_layouts(spark, data_dir))
