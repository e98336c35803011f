"""Properties: invariance to column case and order, roll-ups, conservation of rows and points."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabspark.operators import enrich, geo, reports
from cabspark.operators.unify import unify_trips, unify_trips_wide
from cabspark.plans import inputs, loading, maps, trip_reports
from tests.compare import same_rows

COLUMNS = [
    ("file_name", "string"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("PULocationID", "bigint"),
    ("fare_amount", "double"),
    ("payment_type", "bigint"),
]
ROWS = [
    ("yellow_tripdata_2023-01.parquet", dt.datetime(2023, 1, 3, 4, 5, 6), 2.5, 132, 10.0, 1),
    ("yellow_tripdata_2023-01.parquet", None, None, None, None, None),
    ("yellow_tripdata_2023-02.parquet", dt.datetime(2023, 1, 31, 23, 0), 1.0, 7, -3.5, 2),
]

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(order=st.permutations(range(len(COLUMNS))), upper=st.lists(st.booleans(), min_size=6, max_size=6))
def test_column_case_and_order_do_not_matter(spark, order, upper):
    base = spark.createDataFrame(ROWS, ", ".join(f"{n} {t}" for n, t in COLUMNS))
    renamed = [
        base[n].alias(n if n == "file_name" else (n.upper() if up else n.lower()))
        for (n, _), up in zip(COLUMNS, upper)
    ]
    shuffled = base.select(*[renamed[i] for i in order])
    assert same_rows(unify_trips([shuffled]).collect(), unify_trips([base]).collect()) is None
    assert same_rows(unify_trips_wide([shuffled]).collect(), unify_trips_wide([base]).collect()) is None


@SLOW
@given(ids=st.lists(st.one_of(st.none(), st.integers(1, 6)), min_size=1, max_size=12))
def test_unique_zone_ids_keep_every_trip_once(spark, ids):
    zones = spark.createDataFrame(
        [(-74.0 + i / 100, 40.6 + i / 100, f"Z{i}", i, "B") for i in range(1, 5)],
        "x double, y double, zone string, locationid bigint, borough string",
    )
    trips = spark.createDataFrame(
        [(dt.date(2020, 1, 1), i, j) for i, j in zip(ids, reversed(ids))],
        "start_date date, pulocationid bigint, dolocationid bigint",
    ).selectExpr(
        "start_date", "CAST(NULL AS DATE) AS pickup_datetime", "CAST(NULL AS DATE) AS dropoff_datetime",
        "CAST(NULL AS BIGINT) AS passenger_count", "CAST(NULL AS DOUBLE) AS trip_distance",
        "CAST(NULL AS DOUBLE) AS start_lon", "CAST(NULL AS DOUBLE) AS start_lat",
        "CAST(NULL AS DOUBLE) AS end_lon", "CAST(NULL AS DOUBLE) AS end_lat", "pulocationid", "dolocationid",
    )
    out = enrich.enrich_trips(trips, zones).collect()
    assert len(out) == len(ids)
    matched = sum(1 for i, j in zip(ids, reversed(ids)) if i is not None and j is not None and i <= 4 and j <= 4)
    assert enrich.enrich_trips_matched(trips, zones).count() == matched


def test_months_roll_up_to_years(spark, sf001):
    months = trip_reports.passengers_by_month(spark, sf001).collect()
    years = {r.year: r.passengers for r in trip_reports.passengers_by_year(spark, sf001).collect()}
    rolled = {}
    for r in months:
        if r.passengers is not None:
            rolled[r.start_date.year] = rolled.get(r.start_date.year, 0) + r.passengers
    assert rolled == {y: p for y, p in years.items() if p is not None}


def test_heatmap_intensities_sum_to_located_points(spark, sf001):
    points = geo.year_trip_points(inputs.enriched(spark, sf001), 2019)
    located = points.where("longitude IS NOT NULL AND latitude IS NOT NULL").count()
    grid = maps.heatmap_grid(spark, sf001).agg({"intensity": "sum"}).first()[0]
    assert grid == located
    by_weekday = maps.heatmap_by_weekday(spark, sf001).agg({"intensity": "sum"}).first()[0]
    assert by_weekday == located


def test_rerunning_a_load_changes_nothing(spark, sf0001):
    first = loading.load_trips_direct(spark, sf0001).collect()
    second = loading.load_trips_direct(spark, sf0001).collect()
    assert same_rows(first, second) is None


def test_zone_pairs_sum_to_trips_with_both_ids(spark, sf001):
    trips = inputs.trips(spark, sf001, ("yellow_trips_c", "yellow_trips_d"))
    both = trips.where("pulocationid IS NOT NULL AND dolocationid IS NOT NULL").count()
    assert reports.zone_pair_counts(trips).agg({"trips": "sum"}).first()[0] == both


def test_preview_is_a_sub_multiset_of_the_enriched_rows(spark, sf0001):
    from collections import Counter

    full = Counter(tuple(r) for r in inputs.enriched(spark, sf0001).collect())
    for n in (100, 10_000):
        got = Counter(tuple(r) for r in maps.preview_trips(spark, sf0001, n=n).collect())
        assert sum(got.values()) == min(n, sum(full.values()))
        assert all(c <= full[row] for row, c in got.items())


def test_fleets_merge_with_their_own_column_names(spark):
    from cabspark.operators.fleets import merge_fleets, passengers_by_fleet_month

    yellow = spark.createDataFrame(
        [("yellow_tripdata_2020-01.parquet", dt.datetime(2020, 1, 2, 3, 0), 2, 1.5)],
        "file_name string, tpep_pickup_datetime timestamp_ntz, passenger_count bigint, trip_distance double",
    )
    # Column names of other fleets, made up rows.
    green = spark.createDataFrame(
        [("green_tripdata_2020-01.parquet", dt.datetime(2020, 1, 5, 6, 0), 1.0, 3.0)],
        "file_name string, lpep_pickup_datetime timestamp_ntz, passenger_count double, trip_distance double",
    )
    hv = spark.createDataFrame(
        [("fhvhv_tripdata_2020-01.parquet", dt.datetime(2020, 1, 7, 8, 0), 4.2, 10, 20)],
        "file_name string, pickup_datetime timestamp_ntz, trip_miles double, PULocationID int, DOLocationID int",
    )
    merged = merge_fleets({"yellow": [yellow], "green": [green], "fhvhv": [hv]})
    rows = {r.fleet: r for r in merged.collect()}
    assert rows["green"].pickup_datetime == dt.date(2020, 1, 5) and rows["green"].trip_distance == 3.0
    assert rows["fhvhv"].trip_distance == 4.2 and rows["fhvhv"].pulocationid == 10
    assert rows["fhvhv"].passenger_count is None
    per_fleet = {r.fleet: (r.trips, r.passengers) for r in passengers_by_fleet_month(merged).collect()}
    assert per_fleet == {"yellow": (1, 2), "green": (1, 1), "fhvhv": (1, None)}


def test_yellow_fleet_totals_equal_the_monthly_report(spark, sf001):
    by_fleet = trip_reports.passengers_by_fleet_month(spark, sf001).collect()
    assert {r.fleet for r in by_fleet} == {"yellow", "green", "fhv", "fhvhv"}
    monthly = {r.start_date: r.passengers for r in trip_reports.passengers_by_month(spark, sf001).collect()}
    assert {r.start_date: r.passengers for r in by_fleet if r.fleet == "yellow"} == monthly
