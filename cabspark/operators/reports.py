"""Aggregate reports over unified trips and the zone dimension.

Where a report needs zone attributes, trips are aggregated to zone-id pairs
first and only the aggregate (at most zones x zones rows) meets the zone
table, so the join never sees trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabspark.operators.sizing import DEFAULT_BROADCAST_ROWS, has_at_most


def passengers_by_month(trips: DataFrame) -> DataFrame:
    """Summed passengers per file month (``start_date``), ascending; NULL when all are NULL."""
    return (
        trips.groupBy("start_date")
        .agg(F.sum("passenger_count").cast("bigint").alias("passengers"))
        .orderBy(F.col("start_date").asc_nulls_last())
    )


def passengers_by_year(trips: DataFrame) -> DataFrame:
    """Summed passengers per year of the file month, ascending."""
    return (
        trips.groupBy(F.year("start_date").cast("bigint").alias("year"))
        .agg(F.sum("passenger_count").cast("bigint").alias("passengers"))
        .orderBy(F.col("year").asc_nulls_last())
    )


def passengers_by_pickup_month(trips: DataFrame) -> DataFrame:
    """Trips and passengers per calendar month of pickup, whichever file holds the trip."""
    return trips.groupBy(F.trunc("pickup_datetime", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").cast("bigint").alias("passengers")
    )


def fare_totals_by_month(wide: DataFrame) -> DataFrame:
    """Per file month: trips and summed fare, tip, tolls and total amounts."""
    return wide.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare"),
        F.sum("tip_amount").alias("tip"),
        F.sum("tolls_amount").alias("tolls"),
        F.sum("total_amount").alias("total"),
    )


def payment_type_mix(wide: DataFrame) -> DataFrame:
    """Trips per year of file month and raw payment-type JSON text."""
    return wide.groupBy(F.year("start_date").cast("bigint").alias("year"), "payment_type").agg(
        F.count(F.lit(1)).alias("trips")
    )


def zone_pair_counts(trips: DataFrame) -> DataFrame:
    """Trips and passengers per (pickup id, drop-off id), both ids present."""
    return (
        trips.where(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
        .groupBy("pulocationid", "dolocationid")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").cast("bigint").alias("passengers"))
    )


def pickups_by_zone_month(trips: DataFrame) -> DataFrame:
    """Trips and passengers per file month and pickup zone id (NULL id its own group)."""
    return trips.groupBy("start_date", "pulocationid").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").cast("bigint").alias("passengers")
    )


def _lookup(zones: DataFrame, max_rows: int) -> DataFrame:
    return F.broadcast(zones) if has_at_most(zones, max_rows) else zones


def borough_flows(trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Trips between pickup and drop-off boroughs, both zone ids matched.

    Each trip pairs with every matching zone row on each side, so repeated
    zone ids multiply counts exactly as the enrichment join does.
    """
    pairs = trips.groupBy("pulocationid", "dolocationid").agg(F.count(F.lit(1)).alias("n"))
    z = zones.select("locationid", "borough")
    pu = _lookup(z.select(F.col("locationid").alias("pu_id"), F.col("borough").alias("pickup_borough")), max_broadcast_rows)
    do = _lookup(z.select(F.col("locationid").alias("do_id"), F.col("borough").alias("dropoff_borough")), max_broadcast_rows)
    return (
        pairs.join(pu, F.col("pulocationid") == F.col("pu_id"))
        .join(do, F.col("dolocationid") == F.col("do_id"))
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(F.sum("n").cast("bigint").alias("trips"))
    )


def zone_names(records: DataFrame) -> DataFrame:
    """One name per zone id: the zone of its earliest line."""
    return (
        records.where(F.col("locationid").isNotNull())
        .groupBy("locationid")
        .agg(F.min_by("zone", "line_no").alias("zone"))
    )


def top_pickup_zones(
    trips: DataFrame, records: DataFrame, k: int = 10, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """The ``k`` busiest pickup zones per pickup year, ties to the smaller id.

    Counting first bounds the ranking window to (years x zone ids) rows; the
    per-year partitions are tiny however many trips a hot zone holds.
    """
    counts = (
        trips.where(F.col("pulocationid").isNotNull() & F.col("pickup_datetime").isNotNull())
        .groupBy(F.year("pickup_datetime").alias("year"), "pulocationid")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.col("trips").desc(), F.col("pulocationid").asc()))
    top = counts.withColumn("zone_rank", rank).where(F.col("zone_rank") <= k)
    names = _lookup(zone_names(records).withColumnRenamed("locationid", "pulocationid"), max_broadcast_rows)
    return top.join(names, "pulocationid", "left").select(
        F.col("year").cast("int").alias("year"),
        F.col("zone_rank").cast("int").alias("zone_rank"),
        "pulocationid",
        "zone",
        F.col("trips").cast("bigint").alias("trips"),
    )


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Trips per side and zone id that no zone row carries; NULL ids form one row per side."""
    sides = F.explode(
        F.array(
            F.struct(F.lit("pickup").alias("side"), F.col("pulocationid").alias("locationid")),
            F.struct(F.lit("dropoff").alias("side"), F.col("dolocationid").alias("locationid")),
        )
    )
    counts = (
        trips.select(sides.alias("s"))
        .groupBy(F.col("s.side").alias("side"), F.col("s.locationid").alias("locationid"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    known = _lookup(zones.select("locationid").where(F.col("locationid").isNotNull()).distinct(), max_broadcast_rows)
    return counts.join(known, "locationid", "left_anti").select("side", "locationid", "trips")


def duplicate_zone_ids(zones: DataFrame) -> DataFrame:
    """Zone ids held by two or more zone rows, with their count of distinct points."""
    return (
        zones.where(F.col("locationid").isNotNull())
        .groupBy("locationid")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(F.col("x"), F.col("y"))).alias("n_points"),
        )
        .where(F.col("n_rows") >= 2)
    )


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """Trips between every two zones by hour of pickup, with the time that half and nine tenths of them don't exceed.

    ``trips`` has ``pulocationid, dolocationid, pickup, dropoff``, times with their time of day. Trips without
    a zone or a positive duration are left out. Times are whole seconds that some trip took.
    """
    seconds = F.timestamp_diff("SECOND", "pickup", "dropoff")
    rows = trips.where("pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND dropoff > pickup")
    rows = rows.select("pulocationid", "dolocationid", F.hour("pickup").alias("hour"), seconds.alias("seconds"))
    at_most = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY seconds)").cast("bigint")
    return rows.groupBy("pulocationid", "dolocationid", "hour").agg(
        F.count(F.lit(1)).alias("trips"), at_most(0.5).alias("typical_seconds"), at_most(0.9).alias("slow_seconds")
    )
