"""Physical plans: zones broadcast, year filters pushed into scans, no Python in row paths."""

import datetime as dt
import io
from contextlib import redirect_stdout
from cabspark.plans import inputs, loading, maps, run_reports, trip_reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_enrichment_broadcasts_zones_and_never_shuffles_trips(spark, sf001):
    text = plan_text(maps.heatmap_grid(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in text


def test_unified_reports_read_only_needed_columns(spark, sf001):
    text = plan_text(trip_reports.passengers_by_year(spark, sf001))
    assert "ReadSchema: struct<file_name:string,Passenger_Count:bigint>" in text
    assert "ReadSchema: struct<file_name:string,passenger_count:double>" in text


def test_row_paths_stay_in_the_jvm(spark, sf001):
    for df in (
        inputs.trips(spark, sf001),
        inputs.wide_trips(spark, sf001),
        maps.heatmap_by_year(spark, sf001),
        run_reports.run_durations(spark, sf001),
    ):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_statement_fold_has_a_partial_step(spark, sf001):
    text = plan_text(run_reports.parse_query_log(spark, sf001))
    assert "partial_first" in text


def test_a_month_reload_scans_only_its_files(spark, sf001):
    text = plan_text(loading.trips_of_months(inputs.layouts(spark, sf001, ("yellow_trips_c",)), [dt.date(2020, 1, 1)]))
    assert "EqualTo(file_name,yellow_tripdata_2020-01.parquet)" in text or "In(file_name, [yellow_tripdata_2020-01.parquet])" in text


def test_schema_inference_scans_file_names_only(spark, sf001):
    text = plan_text(loading.infer_trip_schema(spark, sf001))
    assert text.count("ReadSchema: struct<file_name:string>") == text.count("ReadSchema") == 4


def test_loads_are_compared_without_holding_whole_rows(spark):
    make = lambda rows: spark.createDataFrame(rows, "vendor string, a long, b long")
    once, twice = make([("x", 1, None), ("y", 2, 3)]), make([("x", 1, None), ("x", 1, None), ("y", 2, 3)])
    keys = [line for line in plan_text(loading._multiset_difference(once, twice)).split("\n") if line.startswith(("Keys", "Arguments: hashpartitioning"))]
    assert keys and not any("vendor" in line for line in keys)
    assert loading.same_multiset(once, make([("y", 2, 3), ("x", 1, None)])) and not loading.same_multiset(once, twice)
    assert not loading.same_multiset(once, make([("x", None, 1), ("y", 2, 3)]))


def test_loads_are_compared_without_shuffling_a_row_for_each_trip(spark):
    make = lambda rows: spark.createDataFrame(rows, "a long, b double")
    rows = [(None, None), (None, None), (1, 0.5), (1, float("nan"))]
    assert "hashpartitioning" not in plan_text(loading._multiset_difference(make(rows), make(rows)))
    assert loading.same_multiset(make(rows), make(rows[::-1]))
    assert loading.same_multiset(make([]), make([])) and not loading.same_multiset(make([]), make(rows[:1]))
    # As many rows, and as many different ones, but other copies.
    assert not loading.same_multiset(make(rows), make([*rows[1:], rows[2]]))
