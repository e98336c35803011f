"""Reports over a handful of made-up rows, with results worked out by hand."""

import datetime as dt
import os

import pytest

from cabspark.plans import loading, maps, run_reports, storage_reports, trip_reports

NTZ = "timestamp_ntz"
LOAD_TAG = '{"project": "trip-load-v2", "type": "loading", "dag_timestamp": 60}'
COMPARE_TAG = '{"project": "trip-compare-v2", "type": "other", "dag_timestamp": 120.5}'
RUN = dt.datetime(1970, 1, 1, 0, 2, 0, 500000)


def at(day: int, hour: int = 0, month: int = 1, year: int = 2019) -> dt.datetime:
    return dt.datetime(year, month, day, hour)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One trip with coordinates, four with zone ids, three zones (one twice), a log and a listing."""
    root = str(tmp_path_factory.mktemp("hand"))
    jan, feb = "yellow_tripdata_2019-01.parquet", "yellow_tripdata_2019-02.parquet"

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))

    write(
        "yellow_trips_a",
        [("yellow_tripdata_2009-01.parquet", "2009-01-05 10:00:00", "2009-01-05 10:30:00", 1, 2.0, 1.0, 3.0, 5.0, "CASH")],
        "file_name string, Trip_Pickup_DateTime string, Trip_Dropoff_DateTime string, Passenger_Count bigint, "
        "Trip_Distance double, Start_Lon double, Start_Lat double, Fare_Amt double, Payment_Type string",
    )
    write("yellow_trips_b", [], "file_name string, pickup_datetime string, dropoff_datetime string, passenger_count bigint")
    ids = (
        f"file_name string, tpep_pickup_datetime {NTZ}, tpep_dropoff_datetime {NTZ}, passenger_count bigint, "
        "trip_distance double, PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, tip_amount double"
    )
    write(
        "yellow_trips_c",
        [
            (jan, at(1, 8), at(1, 9), 2, 1.0, 1, 2, 1, 10.0, 1.0),
            (jan, at(1, 8), at(1, 9), 2, 1.0, 1, 2, 1, 10.0, 1.0),  # repeats the row above
            (jan, at(31, 23, month=12, year=2018), at(1, 1), 1, 1.0, 2, 9, 2, 7.0, None),  # before its month
            (feb, at(3, 8, month=2), at(3, 9, month=2), 4, 1.0, 1, 1, 1, 5.0, 0.5),
        ],
        ids,
    )
    write("yellow_trips_d", [], ids)
    lines = ["X,Y,zone,LocationID,borough", "0.5,0.5,North,1,Upper", "2.5,2.5,South,2,Lower", "3.5,3.5,Spare,3,Lower", "4.5,4.5,Spare,3,Lower"]
    write("zone_file", list(enumerate(lines, 1)), "line_no bigint, line string")
    start, end = at(1, 1), at(1, 2)
    write(
        "query_history",
        [
            ("q1", "copy", LOAD_TAG, "SUCCESS", start, end, 1, "small", 10),
            ("q1", "copy", LOAD_TAG, "SUCCESS", start, end, 1, "small", 10),  # exported twice
            ("q2", "merge", COMPARE_TAG, "FAIL", start, end, 1, "big", 20),
            ("q3", "count", COMPARE_TAG, "SUCCESS", start, end, 1, "big", 40),
            ("q4", "other", "plain text", "FAIL", start, end, 1, None, None),
        ],
        f"query_id string, query_text string, query_tag string, execution_status string, start_time {NTZ}, "
        f"end_time {NTZ}, total_elapsed_time bigint, warehouse_name string, query_load_percent bigint",
    )
    write(
        "bucket_objects",
        [("trip-data/yellow/a", 5, start, "e", "STANDARD"), ("trip-data/green/a", 6, start, "e", "STANDARD")],
        f"key string, size_bytes bigint, last_modified {NTZ}, etag string, storage_class string",
    )
    return root


def month(m: int, year: int = 2019) -> dt.date:
    return dt.date(year, m, 1)


FILES = [f"yellow_tripdata_{m}.parquet" for m in ("2009-01", "2019-01", "2019-02")]
EXPECTED = {
    trip_reports.passengers_by_pickup_month: [(month(1, 2009), 1, 1), (month(12, 2018), 1, 1), (month(1), 2, 4), (month(2), 1, 4)],
    trip_reports.fare_totals_by_month: [
        (month(1, 2009), 1, 5.0, 0.0, 0.0, 0.0),
        (month(1), 3, 27.0, 2.0, 0.0, 0.0),
        (month(2), 1, 5.0, 0.5, 0.0, 0.0),
    ],
    trip_reports.payment_type_mix: [(2009, '"CASH"', 1), (2019, "1", 3), (2019, "2", 1)],
    trip_reports.pickups_by_zone_month: [(month(1), 1, 2, 4), (month(1), 2, 1, 1), (month(2), 1, 1, 4)],
    trip_reports.borough_flows: [("Upper", "Lower", 2), ("Upper", "Upper", 1)],
    trip_reports.unmatched_zone_ids: [("dropoff", 9, 1)],
    trip_reports.duplicate_zone_ids: [(3, 2, 2)],
    trip_reports.misfiled_trips: [(month(1, 2009), 1, 0, 0, 0), (month(1), 3, 1, 0, 0), (month(2), 1, 0, 0, 0)],
    trip_reports.duplicate_trip_rows: [(FILES[0], 1, 1, 0), (FILES[1], 3, 2, 1), (FILES[2], 1, 1, 0)],
    trip_reports.enrichment_coverage: [(month(1, 2009), 1, 1, 0), (month(1), 3, 3, 2), (month(2), 1, 1, 1)],
    loading.load_audit: [
        (FILES[0], month(1, 2009), 1, 1, True),
        (FILES[1], month(1), 3, 3, True),
        (FILES[2], month(2), 1, 1, True),
    ],
    maps.heatmap_by_hour: [(8, 50, 50, 3)],
    maps.heatmap_by_month: [(1, 50, 50, 2), (2, 50, 50, 1)],
    maps.point_centroid: [(0.5, 0.5)],
    run_reports.tagged_statements: [("q1", "copy", "loading", dt.datetime(1970, 1, 1, 0, 1))],
    run_reports.compute_usage: [("q2", "merge", "big", 20), ("q3", "count", "big", 40)],
    run_reports.failed_statements: [("q2", "merge", "other", RUN, "FAIL", at(1, 1))],
    run_reports.warehouse_load_by_run: [(RUN, "big", 2, 30.0, 40)],
    storage_reports.list_stored_objects: [("trip-data/yellow/a", 5, at(1, 1))],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report(spark, folder, report):
    assert sorted(map(tuple, report(spark, folder).collect()), key=repr) == sorted(EXPECTED[report], key=repr)
