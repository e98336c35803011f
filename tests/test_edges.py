"""Edge cases of zones, enrichment, run-log reports and storage planning, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest

from cabspark.functions.runtag import run_tag
from cabspark.operators import acquire, enrich, reports, runlog
from cabspark.sources.logs import QUERY_LOG_SCHEMA
from cabspark.sources.zones import ZoneFileError, parse_zones

TRIP_SCHEMA = (
    "start_date date, pickup_datetime date, dropoff_datetime date, passenger_count bigint, trip_distance double, "
    "start_lon double, start_lat double, end_lon double, end_lat double, pulocationid bigint, dolocationid bigint"
)


def lines(spark, *texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_no bigint, line string")


def test_zone_lines_quotes_blanks_and_empties(spark):
    df = lines(
        spark,
        "X,Y,zone,LocationID,borough",
        '-73.9,40.7,"Ferry Square ""Old"" Quarter",7,Riverside',
        ',,"Beacon Crossing, North",15,Eastbrook',
        "-74.0,40.6, Beacon Village  ,6,",
    )
    rows = sorted(parse_zones(df).collect(), key=lambda r: r.locationid)
    assert tuple(rows[0]) == (-74.0, 40.6, " Beacon Village  ", 6, None)
    assert tuple(rows[1]) == (-73.9, 40.7, 'Ferry Square "Old" Quarter', 7, "Riverside")
    assert tuple(rows[2]) == (None, None, "Beacon Crossing, North", 15, "Eastbrook")


@pytest.mark.parametrize("bad", ["1,2,a,3,b,extra", "1,2,a,3", "x1,2,a,3,b", "1,2,a,3.5,b"])
def test_zone_file_rejects_malformed_records(spark, bad):
    with pytest.raises(ZoneFileError):
        parse_zones(lines(spark, "X,Y,zone,LocationID,borough", "1,2,ok,1,b", bad))


def trips(spark, rows):
    full = []
    for r in rows:
        base = dict(start_date=dt.date(2019, 1, 1), pickup_datetime=dt.date(2019, 1, 2), dropoff_datetime=None,
                    passenger_count=1, trip_distance=1.0, start_lon=None, start_lat=None, end_lon=None,
                    end_lat=None, pulocationid=None, dolocationid=None)
        base.update(r)
        full.append(tuple(base.values()))
    return spark.createDataFrame(full, TRIP_SCHEMA)


ZONES = "x double, y double, zone string, locationid bigint, borough string"


def test_enrich_fills_each_coordinate_separately_and_keeps_zero(spark):
    zones = spark.createDataFrame([(-73.9, 40.7, "A", 1, "B1")], ZONES)
    t = trips(spark, [
        dict(start_lon=-73.5, start_lat=None, pulocationid=1),
        dict(start_lon=0.0, start_lat=0.0, pulocationid=1),
        dict(pulocationid=None, dolocationid=99),
    ])
    got = {tuple(r) for r in enrich.enrich_trips(t, zones).select("start_lon", "start_lat").collect()}
    assert got == {(-73.5, 40.7), (0.0, 0.0), (None, None)}


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_enrich_multiplies_repeated_zone_ids_with_or_without_broadcast(spark, limit):
    zones = spark.createDataFrame(
        [(-73.9, 40.7, "A", 1, "B1"), (-73.8, 40.6, "A2", 1, "B1"), (-74.0, 40.5, "C", 2, "B2"), (-74.1, 40.4, "C2", 2, "B2")],
        ZONES,
    )
    t = trips(spark, [dict(pulocationid=1, dolocationid=2), dict(), dict(pulocationid=5, dolocationid=None)])
    left = enrich.enrich_trips(t, zones, max_broadcast_rows=limit)
    assert left.count() == 4 + 1 + 1
    inner = enrich.enrich_trips_matched(t, zones, max_broadcast_rows=limit)
    assert inner.count() == 4
    assert inner.columns[4:] == ["start_lat", "start_lon", "end_lat", "end_lon"]


def log(spark, rows):
    base = dict(query_id=None, query_text="q", query_tag=None, execution_status="SUCCESS",
                start_time=dt.datetime(2024, 1, 1), end_time=dt.datetime(2024, 1, 1), total_elapsed_time=0,
                warehouse_name="W", query_load_percent=10)
    return spark.createDataFrame([tuple({**base, **r}.values()) for r in rows], QUERY_LOG_SCHEMA)


def test_malformed_tags_parse_to_nulls(spark):
    # Tags below are made up for the test, including truncated and foreign ones.
    tags = [None, "", "plain-tag", "trip-compare-v2", '{"project": "trip-compare-v2", "type": "x"',
            '{"type": "other", "dag_timestamp": 5}', '{"project": 7, "dag_timestamp": "12"}']
    parsed = runlog.parse_query_log(log(spark, [dict(query_id=str(i), query_tag=t) for i, t in enumerate(tags)]))
    rows = {r.query_id: r for r in parsed.collect()}
    assert all(rows[str(i)].project is None for i in range(len(tags)))
    assert rows["5"].type == "other" and rows["5"].dag_timestamp == dt.datetime(1970, 1, 1, 0, 0, 5)
    assert rows["6"].dag_timestamp is None


def test_run_tag_round_trip_keeps_exact_stamp(spark):
    tag = run_tag("p", "external_stage", 1721316168.000003)
    assert '"dag_timestamp": 1721316168.000003' in tag
    parsed = runlog.with_tag(log(spark, [dict(query_id="1", query_tag=tag)])).first()
    assert parsed.dag_epoch == Decimal("1721316168.000003")
    assert parsed.dag_timestamp == dt.datetime(2024, 7, 18, 15, 22, 48, 3)


def test_durations_count_second_boundaries_and_copies_once(spark):
    tag = run_tag("p", "external_stage", 1704067200.25)
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0, 900000)
    rows = [
        dict(query_id="a", query_tag=tag, start_time=t0, end_time=t0 + dt.timedelta(milliseconds=200)),
        dict(query_id="a", query_tag=tag, start_time=t0, end_time=t0 + dt.timedelta(milliseconds=200)),
    ]
    out = runlog.run_durations(log(spark, rows), "p").first()
    assert (out.n_queries, out.real_duration_sec, out.query_type) == (1, 1, "external_stage")


def test_profile_sums_successes_and_orders_texts(spark):
    tag = run_tag("p", "external_stage", 100)
    base = dt.datetime(2024, 1, 1)
    rows = [
        dict(query_id="2", query_text="second", query_tag=tag, start_time=base + dt.timedelta(seconds=5),
             end_time=base + dt.timedelta(seconds=20), total_elapsed_time=15000),
        dict(query_id="1", query_text="first", query_tag=tag, start_time=base, end_time=base + dt.timedelta(seconds=10),
             total_elapsed_time=10000),
        dict(query_id="3", query_text="failed", query_tag=tag, execution_status="FAIL",
             start_time=base + dt.timedelta(seconds=20), end_time=base + dt.timedelta(seconds=60), total_elapsed_time=40000),
    ]
    out = runlog.run_profile(log(spark, rows), "p").first()
    assert (out.n_queries, out.real_duration, out.sum_time, out.statements) == (2, 20, 25000, "first;second")


def test_pivot_keeps_runs_missing_a_method(spark):
    t1, t2 = run_tag("p", "external_stage", 1), run_tag("p", "other", 1)
    base = dt.datetime(2024, 1, 1)
    rows = [dict(query_id="1", query_tag=t1, start_time=base, end_time=base + dt.timedelta(seconds=3)),
            dict(query_id="2", query_tag=t2, start_time=base, end_time=base + dt.timedelta(seconds=9)),
            dict(query_id="3", query_tag=run_tag("p", "other", 2))]
    out = runlog.duration_pivot(runlog.run_durations(log(spark, rows), "p")).collect()
    assert [tuple(r)[1:] for r in out] == [(3, None)]


def test_storage_plan_matches_keys_exactly(spark):
    ranges = spark.createDataFrame(
        [("yellow", dt.date(2024, 1, 1), dt.date(2024, 3, 1), "https://h/trip-data/", "trip-data/yellow/")],
        "fleet string, first_month date, last_month date, base_url string, key_prefix string",
    )
    manifest = acquire.file_manifest(ranges)
    assert manifest.count() == 3
    objects = spark.createDataFrame(
        [("trip-data/yellow/yellow_tripdata_2024-01.parquet", 10), ("trip-data/yellow/yellow_tripdata_2024-02.parquet", 0),
         ("trip-data/Yellow/yellow_tripdata_2024-03.parquet", 5), ("trip-data/yellow/", 0)],
        "key string, size_bytes bigint",
    )
    assert [r.key for r in acquire.missing_files(manifest, objects).collect()] == ["trip-data/yellow/yellow_tripdata_2024-03.parquet"]
    cov = acquire.storage_coverage(manifest, objects).first()
    assert (cov.expected, cov.stored, cov.empty, cov.missing) == (3, 1, 1, 1)
    assert sorted(r.key for r in acquire.orphan_objects(manifest, objects).collect()) == [
        "trip-data/Yellow/yellow_tripdata_2024-03.parquet", "trip-data/yellow/"]
    plan = {r.key[-10:]: r.action for r in acquire.transfer_plan(manifest, objects).collect()}
    assert sorted(plan.values()) == ["fetch", "skip", "skip"]
    assert {r.action for r in acquire.transfer_plan(manifest, objects, overwrite=True).collect()} == {"fetch"}


def test_fetch_records_every_outcome(spark, scratch):
    import os

    # A local file stands in for a downloadable URL; the other URL cannot be fetched.
    src = os.path.join(scratch, "src_2024-01.parquet")
    with open(src, "wb") as fh:
        fh.write(b"x" * 1000)
    plan = spark.createDataFrame(
        [("yellow", dt.date(2024, 1, 1), "file://" + src, "trip-data/yellow/a.parquet", "fetch"),
         ("yellow", dt.date(2024, 2, 1), "file:///nonexistent/b.parquet", "trip-data/yellow/b.parquet", "fetch"),
         ("yellow", dt.date(2024, 3, 1), "https://h/c.parquet", "trip-data/yellow/c.parquet", "skip")],
        "fleet string, month date, url string, key string, action string",
    )
    dest = os.path.join(scratch, "bucket")
    results = acquire.fetch_files(plan, dest, partitions=2).cache()
    summary = acquire.transfer_summary(results).first()
    assert (summary.skipped, summary.uploaded, summary.failed, summary.total) == (1, 1, 1, 3)
    assert os.path.getsize(os.path.join(dest, "trip-data/yellow/a.parquet")) == 1000


def test_top_zones_break_ties_by_id_and_name_from_earliest_line(spark):
    t = trips(spark, [dict(pulocationid=3), dict(pulocationid=2), dict(pulocationid=2), dict(pulocationid=3),
                      dict(pulocationid=1)])
    records = spark.createDataFrame([(1, 0.0, 0.0, "late", 2, "b"), (0, 0.0, 0.0, "early", 2, "b")],
                                    "line_no long, x double, y double, zone string, locationid long, borough string")
    out = [tuple(r) for r in reports.top_pickup_zones(t, records, k=2).orderBy("zone_rank").collect()]
    assert out == [(2019, 1, 2, "early", 2), (2019, 2, 3, None, 2)]


def test_reload_replaces_only_chosen_months(spark, scratch):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from cabspark.plans import loading
    from cabspark.plans.tables import Warehouse

    folder = os.path.join(scratch, "data")
    os.makedirs(folder)

    def write(rows):
        pq.write_table(pa.table({"file_name": [r[0] for r in rows], "passenger_count": [r[1] for r in rows]}),
                       os.path.join(folder, "yellow_trips_c.parquet"))

    write([("yellow_tripdata_2020-01.parquet", 1), ("yellow_tripdata_2020-02.parquet", 2), ("yellow_tripdata_2020-03.parquet", 3)])
    wh = Warehouse(spark, loading.warehouse(spark, folder).root)
    loading.write_trips(wh, loading.inputs.trips(spark, folder, tables=("yellow_trips_c",)))
    # The sources change: February loses its file, March gets a new count, January too (but is not chosen).
    write([("yellow_tripdata_2020-01.parquet", 9), ("yellow_tripdata_2020-03.parquet", 5)])
    reader = wh.read("trips")
    months = [dt.date(2020, 2, 1), dt.date(2020, 3, 1)]
    out = loading.reload_trip_months(spark, folder, months, tables=("yellow_trips_c",))
    rows = lambda df: sorted((r.start_date, r.passenger_count) for r in df.collect())
    assert rows(out) == [(dt.date(2020, 1, 1), 1), (dt.date(2020, 3, 1), 5)]
    # Who began to read before the reload still finds every old row.
    assert rows(reader) == [(dt.date(2020, m, 1), m) for m in (1, 2, 3)]
    # A later reload takes its months over; a full load takes over all.
    write([("yellow_tripdata_2020-01.parquet", 8), ("yellow_tripdata_2020-03.parquet", 6)])
    out = loading.reload_trip_months(spark, folder, months[1:], tables=("yellow_trips_c",))
    assert rows(out) == [(dt.date(2020, 1, 1), 1), (dt.date(2020, 3, 1), 6)]
    out = loading.write_trips(wh, loading.inputs.trips(spark, folder, tables=("yellow_trips_c",)))
    assert rows(out) == [(dt.date(2020, 1, 1), 8), (dt.date(2020, 3, 1), 6)]


def test_sample_is_exact_size_and_a_sub_multiset(spark):
    from collections import Counter

    from cabspark.operators.geo import sample_rows

    # Repeated rows must stay distinguishable copies: 300 rows, values repeat.
    df = spark.createDataFrame([(i % 50,) for i in range(300)], "v long").repartition(7)
    got = [r.v for r in sample_rows(df, 40, seed=3).collect()]
    assert len(got) == 40
    full = Counter(i % 50 for i in range(300))
    assert all(c <= full[v] for v, c in Counter(got).items())
    assert sorted(r.v for r in sample_rows(df, 1000).collect()) == sorted(i % 50 for i in range(300))


def test_sample_is_uniform(spark):
    from cabspark.operators.geo import sample_rows

    df = spark.createDataFrame([(i,) for i in range(200)], "v long").repartition(5)
    hits = [0] * 200
    for seed in range(60):
        for r in sample_rows(df, 50, seed=seed).collect():
            hits[r.v] += 1
    # Each row is drawn with probability 1/4: 15 expected hits in 60 draws.
    assert 4 <= min(hits) and max(hits) <= 28
    assert abs(sum(hits[:100]) - sum(hits[100:])) < 200


def test_plain_zone_csv_reads_like_the_line_table(spark, scratch):
    import os

    from cabspark.sources.zones import read_zone_csv_lines

    path = os.path.join(scratch, "zones.csv")
    # A small zone file made up for the test: quoted comma, doubled quotes, empty coordinates.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('X,Y,zone,LocationID,borough\n-73.9,40.7,"Pier ""Old"", East",1,B1\n,,Café Row,2,B2\n')
    rows = sorted(parse_zones(read_zone_csv_lines(spark, path)).collect(), key=lambda r: r.locationid)
    assert [tuple(r) for r in rows] == [(-73.9, 40.7, 'Pier "Old", East', 1, "B1"), (None, None, "Café Row", 2, "B2")]


def test_wide_view_reports_its_columns(spark, sf0001):
    from cabspark.plans import loading

    cols = loading.wide_view_columns(spark, sf0001).orderBy("position").collect()
    assert len(cols) == 27 and (cols[0].column_name, cols[0].type) == ("start_date", "date")
    assert (cols[-1].column_name, cols[-1].type) == ("ratecodeid", "string")
