"""Incremental jobs across restarts, and the density surface against direct evaluation."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabspark.operators.density import SingularCovarianceError, density_surface
from cabspark.operators.reports import passengers_by_month
from cabspark.operators.runlog import parse_query_log, run_durations
from cabspark.operators.unify import unify_trips, unify_trips_wide
from cabspark.sources.logs import QUERY_LOG_SCHEMA
from cabspark.sources.trips import read_trip_files
from cabspark.streaming import query_log, trip_files
from tests.compare import same_rows


def write_month(folder, month, passengers, layout="c"):
    """One monthly trip file; ``layout`` c carries zone ids, a carries coordinates."""
    name = f"yellow_tripdata_{month}.parquet"
    n = len(passengers)
    if layout == "c":
        table = pa.table({
            "tpep_pickup_datetime": pa.array([dt.datetime.fromisoformat(f"{month}-02 10:00:00")] * n, pa.timestamp("us")),
            "passenger_count": pa.array(passengers, pa.int64()),
            "PULocationID": pa.array([1] * n, pa.int64()),
        })
    else:
        table = pa.table({
            "Trip_Pickup_DateTime": [f"{month}-03 11:00:00"] * n,
            "Passenger_Count": pa.array(passengers, pa.float64()),
            "Start_Lon": [-73.95] * n,
            "Start_Lat": [40.75] * n,
        })
    pq.write_table(table, os.path.join(folder, name))


def test_ingest_appends_each_file_once_across_restarts(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    os.makedirs(src)
    write_month(src, "2019-01", [1, 2, 2])
    write_month(src, "2009-05", [1.0, None], layout="a")
    trip_files.ingest_new_trip_files(spark, src, out, ckpt, max_files=1)
    first = trip_files.read_ingested(spark, out).count()
    trip_files.ingest_new_trip_files(spark, src, out, ckpt)
    assert trip_files.read_ingested(spark, out).count() == first == 5
    write_month(src, "2019-02", [3])
    trip_files.ingest_new_trip_files(spark, src, out, ckpt)
    expected = unify_trips_wide(read_trip_files(spark, src)).collect()
    assert same_rows(trip_files.read_ingested(spark, out).collect(), expected) is None


def test_running_month_sums_survive_restarts(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    os.makedirs(src)
    write_month(src, "2019-01", [1, 2])
    trip_files.stream_passengers_by_month(spark, src, out, ckpt)
    write_month(src, "2019-02", [4])
    write_month(src, "2009-01", [None], layout="a")
    trip_files.stream_passengers_by_month(spark, src, out, ckpt, max_files=1)
    trip_files.stream_passengers_by_month(spark, src, out, ckpt)
    got = trip_files.read_passengers_by_month(spark, out).collect()
    expected = passengers_by_month(unify_trips(read_trip_files(spark, src))).collect()
    assert same_rows(got, expected) is None
    assert {r.start_date: r.passengers for r in got}[dt.date(2009, 1, 1)] is None


def write_log(folder, name, rows):
    schema = spark_free_schema()
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))


def spark_free_schema():
    return pa.schema([
        ("query_id", pa.string()), ("query_text", pa.string()), ("query_tag", pa.string()),
        ("execution_status", pa.string()), ("start_time", pa.timestamp("us")), ("end_time", pa.timestamp("us")),
        ("total_elapsed_time", pa.int64()), ("warehouse_name", pa.string()), ("query_load_percent", pa.int64()),
    ])


def log_row(qid, tag, start, seconds, status="SUCCESS"):
    t0 = dt.datetime(2024, 3, 1) + dt.timedelta(seconds=start)
    return dict(query_id=qid, query_text=f"stmt {qid}", query_tag=tag, execution_status=status, start_time=t0,
                end_time=t0 + dt.timedelta(seconds=seconds), total_elapsed_time=seconds * 1000,
                warehouse_name="W", query_load_percent=50)


def test_log_streams_count_each_statement_once(spark, scratch):
    src = os.path.join(scratch, "log")
    os.makedirs(src)
    # Run tags made up for the test.
    ext = '{"project": "p", "type": "external_stage", "dag_timestamp": 1709280000.5}'
    other = '{"project": "p", "type": "other", "dag_timestamp": 1709280000.5}'
    write_log(src, "part-1.parquet", [log_row("1", ext, 0, 5), log_row("2", other, 1, 1), log_row("1", ext, 0, 5)])
    ckpt_a, ckpt_b = os.path.join(scratch, "ck_a"), os.path.join(scratch, "ck_b")
    table, runs = os.path.join(scratch, "parsed"), os.path.join(scratch, "runs")
    query_log.ingest_query_log(spark, src, table, ckpt_a)
    query_log.stream_run_durations(spark, src, "p", runs, ckpt_b)
    # A copy of statement 1 and a retried branch arrive later.
    write_log(src, "part-2.parquet", [log_row("1", ext, 0, 5), log_row("3", ext, 3600, 2), log_row("4", "plain", 0, 1)])
    query_log.ingest_query_log(spark, src, table, ckpt_a)
    query_log.stream_run_durations(spark, src, "p", runs, ckpt_b)
    batch_log = spark.read.parquet(src)
    assert same_rows(spark.read.parquet(table).collect(), parse_query_log(batch_log).collect()) is None
    got = spark.read.parquet(runs).select(*query_log.RUN_COLUMNS).collect()
    assert same_rows(got, run_durations(batch_log, "p").collect()) is None
    ext_row = [r for r in got if r.query_type == "external_stage"][0]
    assert (ext_row.n_queries, ext_row.real_duration_sec) == (2, 3602)


def brute_force_density(xs, ys, grid=200):
    pts = np.column_stack([xs, ys])
    n = len(pts)
    cov = np.cov(pts.T)
    h = cov * n ** (-1 / 3)
    sx, sy = np.sqrt(h[0, 0]), np.sqrt(h[1, 1])
    gx = np.linspace(xs.min() - 3 * sx, xs.max() + 3 * sx, grid)
    gy = np.linspace(ys.min() - 3 * sy, ys.max() + 3 * sy, grid)
    inv = np.linalg.inv(h)
    norm = 1 / (2 * np.pi * np.sqrt(np.linalg.det(h)) * n)
    X, Y = np.meshgrid(gx, gy, indexing="ij")
    dens = np.zeros_like(X)
    for px, py in pts:
        dx, dy = X - px, Y - py
        q = inv[0, 0] * dx * dx + 2 * inv[0, 1] * dx * dy + inv[1, 1] * dy * dy
        dens += np.exp(-0.5 * q)
    return dens * norm


def levels_of(dens, thresh=0.1, levels=100):
    flat = dens.ravel()
    order = np.argsort(flat, kind="stable")
    sorted_vals = flat[order]
    cum = np.cumsum(sorted_vals)
    # Ties share the mass of everything at or below their value.
    last_of_value = np.searchsorted(sorted_vals, sorted_vals, side="right") - 1
    share = np.empty_like(flat)
    share[order] = cum[last_of_value] / cum[-1]
    ks = thresh + (1 - thresh) * np.arange(levels) / (levels - 1)
    return (ks[None, :] <= share[:, None]).sum(axis=1).reshape(dens.shape)


@pytest.mark.parametrize("n", [60, 400])
def test_density_matches_direct_evaluation(spark, n):
    rng = np.random.default_rng(7)
    # Two clusters and a stray point at (0, 0), as map data has.
    xs = np.concatenate([rng.normal(-73.98, 0.03, n // 2), rng.normal(-73.8, 0.02, n - n // 2 - 1), [0.0]])
    ys = np.concatenate([rng.normal(40.75, 0.02, n // 2), rng.normal(40.65, 0.03, n - n // 2 - 1), [0.0]])
    rows = [(float(x), float(y)) for x, y in zip(xs, ys)] + [(None, 1.0)]
    points = spark.createDataFrame(rows, "longitude double, latitude double")
    got = density_surface(points).collect()
    assert len(got) == 200 * 200
    dens = np.zeros((200, 200))
    lev = np.zeros((200, 200), dtype=int)
    for r in got:
        dens[r.cell_x, r.cell_y] = r.density
        lev[r.cell_x, r.cell_y] = r.level
    expected = brute_force_density(xs, ys)
    assert np.max(np.abs(dens - expected)) <= 1e-3 * expected.max()
    assert np.max(np.abs(lev - levels_of(expected))) <= 1


def test_density_rejects_collinear_points(spark):
    points = spark.createDataFrame([(float(i), 2.0 * i) for i in range(10)], "longitude double, latitude double")
    with pytest.raises(SingularCovarianceError):
        density_surface(points)


def test_stream_schema_constant_matches_reader():
    assert QUERY_LOG_SCHEMA.startswith("query_id string")


def test_density_of_given_pickups_matches_direct_evaluation(spark, sf0001):
    from cabspark.plans import maps
    from cabspark.plans.inputs import enriched

    pts = enriched(spark, sf0001).select("start_lon", "start_lat").where("start_lon IS NOT NULL AND start_lat IS NOT NULL")
    xy = np.array([(r[0], r[1]) for r in pts.collect()])
    expected = brute_force_density(xy[:, 0], xy[:, 1])
    got = maps.density_surface(spark, sf0001).collect()
    dens = np.zeros((200, 200))
    lev = np.zeros((200, 200), dtype=int)
    for r in got:
        dens[r.cell_x, r.cell_y] = r.density
        lev[r.cell_x, r.cell_y] = r.level
    assert np.max(np.abs(dens - expected)) <= 1e-3 * expected.max()
    assert np.max(np.abs(lev - levels_of(expected))) <= 1


def test_a_rerun_batch_replaces_its_sums(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    os.makedirs(src)
    write_month(src, "2019-01", [1, 2])
    trip_files.stream_passengers_by_month(spark, src, out, ckpt)
    write_month(src, "2019-02", [4])
    trip_files.stream_passengers_by_month(spark, src, out, ckpt)
    # As if the last run had stopped after writing its sums, before Spark noted the batch as done.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(ckpt, "files", "commits", name))
    write_month(src, "2019-03", [8])
    trip_files.stream_passengers_by_month(spark, src, out, ckpt)
    got = trip_files.read_passengers_by_month(spark, out).collect()
    assert sorted(r.passengers for r in got) == [3, 4, 8]
