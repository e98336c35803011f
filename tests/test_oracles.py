"""Every job with a SQL statement of its result matches DuckDB over the same tables."""

import pytest

from cabspark.oracles import ORACLES
from cabspark.plans import loading, maps, run_reports, storage_reports, streams, trip_reports
from tests.compare import duckdb_over, same_rows

JOBS = {
    "load_trips_direct": loading.load_trips_direct,
    "load_trips_staged": loading.load_trips_staged,
    "reload_trip_months": loading.reload_trip_months,
    "load_zones": loading.load_zones,
    "load_and_enrich": loading.load_and_enrich,
    "validate_trips": loading.validate_trips,
    "wide_trip_view": loading.wide_trip_view,
    "trip_extract": loading.trip_extract,
    "load_audit": loading.load_audit,
    "stage_files": loading.stage_files,
    "passengers_by_month": trip_reports.passengers_by_month,
    "passengers_by_year": trip_reports.passengers_by_year,
    "passengers_by_pickup_month": trip_reports.passengers_by_pickup_month,
    "misfiled_trips": trip_reports.misfiled_trips,
    "zone_pair_counts": trip_reports.zone_pair_counts,
    "pickups_by_zone_month": trip_reports.pickups_by_zone_month,
    "duplicate_zone_ids": trip_reports.duplicate_zone_ids,
    "enrich_trips_matched": trip_reports.enrich_trips_matched,
    "enrichment_coverage": trip_reports.enrichment_coverage,
    "borough_flows": trip_reports.borough_flows,
    "top_pickup_zones": trip_reports.top_pickup_zones,
    "unmatched_zone_ids": trip_reports.unmatched_zone_ids,
    "duplicate_trip_rows": trip_reports.duplicate_trip_rows,
    "fare_totals_by_month": trip_reports.fare_totals_by_month,
    "payment_type_mix": trip_reports.payment_type_mix,
    "year_trip_points": maps.year_trip_points,
    "point_centroid": maps.point_centroid,
    "heatmap_grid": maps.heatmap_grid,
    "heatmap_by_year": maps.heatmap_by_year,
    "heatmap_by_hour": maps.heatmap_by_hour,
    "heatmap_by_weekday": maps.heatmap_by_weekday,
    "heatmap_by_month": maps.heatmap_by_month,
    "parse_query_log": run_reports.parse_query_log,
    "tagged_statements": run_reports.tagged_statements,
    "tagged_statement_epochs": run_reports.tagged_statement_epochs,
    "compute_usage": run_reports.compute_usage,
    "run_durations": run_reports.run_durations,
    "run_profile": run_reports.run_profile,
    "duration_pivot": run_reports.duration_pivot,
    "failed_statements": run_reports.failed_statements,
    "warehouse_load_by_run": run_reports.warehouse_load_by_run,
    "file_manifest": storage_reports.file_manifest,
    "missing_files": storage_reports.missing_files,
    "orphan_objects": storage_reports.orphan_objects,
    "transfer_plan": storage_reports.transfer_plan,
    "storage_coverage": storage_reports.storage_coverage,
    "list_stored_objects": storage_reports.list_stored_objects,
    "scan_drifting_files": loading.scan_drifting_files,
    "infer_schema": loading.infer_trip_schema,
    "schema_template": loading.trip_schema_template,
    "ingest_new_trip_files": streams.ingest_new_trip_files,
    "stream_passengers_by_month": streams.stream_passengers_by_month,
    "stream_heatmap_counts": streams.stream_heatmap_counts,
    "ingest_query_log": streams.ingest_query_log,
    "stream_run_durations": streams.stream_run_durations,
    "compare_load_methods": loading.compare_load_methods,
    "event_log_query_log": run_reports.event_log_query_log,
    "run_cluster_usage": run_reports.run_cluster_usage,
    "merge_fleets": trip_reports.merge_fleets,
    "passengers_by_fleet_month": trip_reports.passengers_by_fleet_month,
    "load_all_fleets": loading.load_all_fleets,
    "assign_trip_zones": loading.assign_trip_zones,
    "repair_trip_points": loading.repair_trip_points,
    "zone_travel_times": trip_reports.zone_travel_times,
    "pickup_hot_areas": maps.pickup_hot_areas,
    "method_busy_time": run_reports.method_busy_time,
    "column_history": trip_reports.column_history,
    "sample_year": maps.sample_year,
    "sample_heatmap": maps.sample_heatmap,
}


def test_every_statement_has_a_job():
    assert set(ORACLES) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, name, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    actual = JOBS[name](spark, data_dir)
    con = duckdb_over(data_dir)
    expected = con.execute(ORACLES[name])
    assert actual.columns == [d[0] for d in expected.description]
    problem = same_rows([tuple(r) for r in actual.collect()], expected.fetchall())
    assert problem is None, problem
