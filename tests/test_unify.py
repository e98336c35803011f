"""Unification of drifting layouts, on small rows built here (including odd ones)."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabspark.functions.columns import file_month
from cabspark.operators.unify import infer_schema, scan_drifting, schema_template, unify_trips, unify_trips_wide
from cabspark.sources.trips import read_trip_files


def layout(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_file_month_takes_first_month_run(spark):
    df = spark.createDataFrame(
        [("yellow_tripdata_2009-01.parquet",), ("no_month.parquet",), ("x_2019-02_2020-03.parquet",)], "file_name string"
    )
    got = [r[0] for r in df.select(file_month("file_name")).collect()]
    assert got == [dt.date(2009, 1, 1), None, dt.date(2019, 2, 1)]


def test_pickup_kept_from_text_and_month_from_file(spark):
    a = layout(
        spark,
        [("yellow_tripdata_2009-01.parquet", "2009-01-04 02:52:00", "2009-01-04 03:02:00", 1, 2.5, -73.9, 40.7, None, None)],
        "file_name string, Trip_Pickup_DateTime string, Trip_Dropoff_DateTime string, Passenger_Count long, "
        "Trip_Distance double, Start_Lon double, Start_Lat double, End_Lon double, End_Lat double",
    )
    row = unify_trips([a]).first()
    assert row.start_date == dt.date(2009, 1, 1)
    assert row.pickup_datetime == dt.date(2009, 1, 4)
    assert (row.start_lon, row.start_lat, row.end_lon) == (-73.9, 40.7, None)
    assert row.pulocationid is None


def test_late_pickup_keeps_both_dates(spark):
    c = layout(
        spark,
        [("yellow_tripdata_2019-01.parquet", dt.datetime(2018, 12, 31, 23, 50), dt.datetime(2019, 1, 1, 0, 5), 2, 1.0, 5, 7)],
        "file_name string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count long, trip_distance double, PULocationID long, DOLocationID long",
    )
    row = unify_trips([c]).first()
    assert row.start_date == dt.date(2019, 1, 1) and row.pickup_datetime == dt.date(2018, 12, 31)
    assert (row.pulocationid, row.dolocationid) == (5, 7)


def test_canonical_takes_first_alias_wide_sums_them(spark):
    df = layout(
        spark,
        [("f_2010-01.parquet", 1.0, 2.0, None, None)],
        "file_name string, start_lon double, pickup_longitude double, start_lat double, pickup_latitude double",
    )
    assert unify_trips([df]).first().start_lon == 1.0
    wide = unify_trips_wide([df]).first()
    assert wide.start_lon == 3.0
    assert wide.start_lat == 0.0


def test_wide_glues_vendor_text_and_numbers(spark):
    both = layout(spark, [("f_2010-01.parquet", "V", 2)], "file_name string, vendor_id string, VendorID long")
    neither = layout(spark, [("f_2010-01.parquet", None)], "file_name string, other string")
    rows = unify_trips_wide([both, neither]).select("vendor_id").collect()
    assert sorted(r[0] for r in rows) == ["", "V2"]


def test_passenger_counts_round_half_away_from_zero(spark):
    d = layout(spark, [("f_2023-01.parquet", 2.5), ("f_2023-01.parquet", None), ("f_2023-01.parquet", 0.4)],
               "file_name string, passenger_count double")
    c = layout(spark, [("f_2020-01.parquet", 1)], "file_name string, passenger_count long")
    got = sorted((r[0] is None, r[0]) for r in unify_trips([d, c]).select("passenger_count").collect())
    assert [v for _, v in got] == [0, 1, 3, None]


def test_wide_codes_keep_their_json_type(spark):
    c = layout(spark, [("f_2020-01.parquet", 2, 1.0)], "file_name string, payment_type long, RatecodeID double")
    b = layout(spark, [("f_2012-01.parquet", "CSH ", None)], "file_name string, payment_type string, rate_code string")
    rows = {r.payment_type: r for r in unify_trips_wide([c, b]).collect()}
    assert set(rows) == {"2", '"CSH "'}
    assert rows["2"].ratecodeid == "1.0" and rows['"CSH "'].rate_code is None


def test_wide_text_times_and_flag_numbers(spark):
    a = layout(spark, [("f_2009-01.parquet", "2009-01-04 02:52:00", 1.0)],
               "file_name string, Trip_Pickup_DateTime string, store_and_forward double")
    c = layout(spark, [("f_2020-01.parquet", dt.datetime(2020, 1, 2, 3, 4, 5, 600000), "N")],
               "file_name string, tpep_pickup_datetime timestamp_ntz, store_and_fwd_flag string")
    rows = sorted(unify_trips_wide([a, c]).select("tpep_pickup_datetime", "store_and_fwd_flag").collect())
    assert [tuple(r) for r in rows] == [("2009-01-04 02:52:00", "1"), ("2020-01-02 03:04:05", "N")]


def test_scan_widens_clashing_types_and_ignores_case(spark):
    c = layout(spark, [("f_2020-01.parquet", 2, 3, 1.5)], "file_name string, passenger_count long, VendorID long, airport_fee double")
    d = layout(spark, [("f_2023-01.parquet", 2.0, 4, 2.5)], "file_name string, passenger_count double, VendorID int, Airport_fee double")
    b = layout(spark, [("f_2012-01.parquet", "CSH")], "file_name string, payment_type string")
    c2 = layout(spark, [("f_2020-02.parquet", 1.0)], "file_name string, payment_type double")
    scanned = scan_drifting([c, d, b, c2])
    types = dict(scanned.dtypes)
    assert types["passenger_count"] == "double" and types["vendorid"] == "bigint"
    assert types["airport_fee"] == "double" and types["payment_type"] == "string"
    assert sorted(r.payment_type for r in scanned.where("payment_type IS NOT NULL").collect()) == ["1", "CSH"]
    assert scanned.count() == 4


def test_infer_schema_counts_files_and_nullability(spark):
    c = layout(spark, [("f_2020-01.parquet", 1), ("f_2020-02.parquet", 2), ("f_2020-02.parquet", 2)],
               "file_name string, passenger_count long")
    d = layout(spark, [("f_2023-01.parquet", 2.0, None)], "file_name string, passenger_count double, Airport_fee double")
    rows = {r.column_name: r for r in infer_schema([c, d]).collect()}
    assert set(rows) == {"passenger_count", "airport_fee"}
    assert (rows["passenger_count"].type, rows["passenger_count"].nullable, rows["passenger_count"].n_files) == ("double", False, 3)
    assert (rows["airport_fee"].nullable, rows["airport_fee"].n_files) == (True, 1)
    template = schema_template(infer_schema([c, d])).first().template
    assert template.index("airport_fee") < template.index("passenger_count")


def test_file_collection_groups_by_footer_and_drops_null_typed_columns(spark, scratch):
    # Two monthly files whose schemas disagree; one column is stored with the null type.
    pq.write_table(pa.table({"passenger_count": pa.array([1], pa.int64()), "fare": pa.array([None], pa.null())}),
                   f"{scratch}/yellow_tripdata_2019-01.parquet")
    pq.write_table(pa.table({"passenger_count": pa.array([2.5]), "fare": pa.array([7.0])}),
                   f"{scratch}/yellow_tripdata_2023-01.parquet")
    layouts = read_trip_files(spark, scratch)
    assert len(layouts) == 2
    rows = sorted(tuple(r) for r in scan_drifting(layouts).select("file_name", "passenger_count", "fare").collect())
    assert rows == [("yellow_tripdata_2019-01.parquet", 1.0, None), ("yellow_tripdata_2023-01.parquet", 2.5, 7.0)]
    trips = sorted(tuple(r) for r in unify_trips(layouts).select("start_date", "passenger_count").collect())
    assert trips == [(dt.date(2019, 1, 1), 1), (dt.date(2023, 1, 1), 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_of_given_tables_matches_declared_columns(spark, folder):
    import os

    from cabspark.plans import loading
    from tests.conftest import data_root

    scanned = loading.scan_drifting_files(spark, os.path.join(data_root(), folder))
    types = dict(scanned.dtypes)
    assert types["passenger_count"] == "double" and types["rate_code"] == "string"
    assert types["store_and_forward"] == "double" and types["ratecodeid"] == "double"
    assert types["tpep_pickup_datetime"] == "timestamp_ntz" and types["vendorid"] == "bigint"
    assert len(scanned.columns) == 41


def test_results_do_not_depend_on_the_session_time_zone(spark):
    c = layout(
        spark,
        [("f_2021-03.parquet", dt.datetime(2021, 3, 14, 2, 35, 32))],
        "file_name string, tpep_pickup_datetime timestamp_ntz",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    # 02:35 on this day does not exist in New York local time (clocks jump to 03:00).
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = unify_trips_wide([c]).select("tpep_pickup_datetime").first()
        trip = unify_trips([c]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row[0] == "2021-03-14 02:35:32"
    assert trip.pickup_datetime == dt.date(2021, 3, 14)
