"""Table versions, staging areas and load methods that run side by side."""

import glob
import json
import os
import threading

import pytest
from pyspark.sql import functions as F

from cabspark.plans import loading
from cabspark.plans.tables import Warehouse
from cabspark.session import side_by_side
from cabspark.sources import staging
from cabspark.sources.logs import query_log_from_event_log
from cabspark.sources.trips import TRIP_TABLES
from tests.compare import same_rows


@pytest.fixture()
def data(spark, scratch, sf0001):
    """A data folder of this test's own, so that its warehouse is too."""
    for name in (*TRIP_TABLES, "zone_file"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def test_results_stay_readable_after_other_loads(spark, data):
    first = loading.load_trips_direct(spark, data)
    before = first.collect()
    enriched = loading.load_and_enrich(spark, data)
    n = enriched.count()
    loading.load_and_enrich(spark, data)
    loading.reload_trip_months(spark, data)
    assert same_rows(first.collect(), before) is None and enriched.count() == n


def test_a_failed_refresh_changes_nothing(spark, data, monkeypatch):
    loading.load_and_enrich(spark, data)
    wh = loading.warehouse(spark, data)
    version, tables, folders = wh.current_version(), wh.tables(), sorted(os.listdir(wh.path("tables")))

    def fail(*args, **kwargs):
        raise OSError("made up for this test")

    monkeypatch.setattr(loading, "enrich_trips", fail)
    with pytest.raises(OSError):
        loading.load_and_enrich(spark, data)
    assert (wh.current_version(), wh.tables()) == (version, tables)
    assert sorted(os.listdir(wh.path("tables"))) == folders


def test_published_versions_are_defined_for_any_session(spark, data):
    got = loading.publish_table_versions(spark, data).collect()
    assert {(r.version, r.table_name, r.current) for r in got} == {
        (v, t, v == 2) for v in (1, 2) for t in ("zones", "trips", "enriched")
    }
    sizes = {(r.version, r.table_name): r.row_count for r in got}
    newest = spark.read.parquet(f"{data}/{TRIP_TABLES[-1]}.parquet").count()
    assert sizes[2, "trips"] - sizes[1, "trips"] == newest
    session = spark.newSession()
    for r in got:
        session.sql(r.ddl)
        view = session.table(f"{r.table_name}_v{r.version}")
        assert view.count() == r.row_count
    columns = loading.load_trips_direct(spark, data).dtypes
    assert session.table("trips_v2").dtypes == columns
    assert same_rows(session.table("trips_v2").collect(), loading.load_trips_direct(spark, data).collect()) is None


def test_definitions_cover_reloaded_and_empty_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, n long")
    wh.replace(rows, "t", ("k",))
    wh.reload(spark.createDataFrame([("b", 5)], "k string, n long"), "t", "k", ["b", "a"])
    wh.replace(rows.where("false"), "none", ("k",))
    for name, expected in (("t", [(None, 3), ("b", 5)]), ("none", [])):
        spark.sql(wh.definition(name))
        view = spark.table(f"{name}_v{wh.current_version()}")
        assert view.dtypes == [("k", "string"), ("n", "bigint")]
        assert sorted(map(tuple, view.collect()), key=str) == sorted(expected, key=str)
        assert sorted(map(tuple, wh.read(name).collect()), key=str) == sorted(expected, key=str)


def test_retired_versions_go_and_others_stay(spark, scratch):
    wh = Warehouse(spark, scratch)
    tables = [wh.replace(spark.range(n), "t") for n in (1, 2, 3)]
    wh.replace(spark.range(9), "other")
    assert wh.retire("t", keep=2) == []
    assert [t.count() for t in tables[1:]] == [2, 3] and wh.read("other").count() == 9
    assert len(os.listdir(wh.path("tables"))) == 3
    # A folder that another process wrote is named, not deleted.
    from cabspark.plans import tables as module

    kept = wh.path(wh.tables(2)["t"]["folder"])
    module._written.discard(kept)
    assert wh.retire("t", keep=1) == [kept] and os.path.isdir(kept)


def test_staged_files_have_the_reported_names(spark, data):
    for _ in range(2):
        got = {r.file_name: r.row_count for r in loading.stage_files(spark, data).collect()}
    wh = loading.warehouse(spark, data)
    (area,) = glob.glob(wh.path("files/*"))  # the second run leaves one area
    assert {n for n in os.listdir(area) if not n.endswith(".crc")} == set(got)
    assert {r.file_name for r in wh.read("staged_files").collect()} == set(got)
    expected = {}
    for table in TRIP_TABLES:
        for r in spark.read.parquet(f"{data}/{table}.parquet").groupBy("file_name").count().collect():
            expected[r["file_name"]] = r["count"]
    assert got == expected


def test_monthly_files_are_copied_byte_for_byte_and_altered_ones_refused(spark, scratch, data):
    source, area = (os.path.join(scratch, p) for p in ("months", "area"))
    rows = spark.read.parquet(f"{data}/yellow_trips_a.parquet").drop("file_name").limit(50).toPandas()
    os.makedirs(source)
    for month in ("2009-01", "2009-02"):
        rows.to_parquet(f"{source}/yellow_tripdata_{month}.parquet")

    def save(copies):
        copies.write.parquet(f"{scratch}/copies")
        return spark.read.parquet(f"{scratch}/copies")

    copies = staging.stage_trip_files(spark, [source], area, save)
    name = "yellow_tripdata_2009-01.parquet"
    with open(f"{source}/{name}", "rb") as a, open(f"{area}/{name}", "rb") as b:
        assert a.read() == b.read()
    (layout,) = staging.read_staged(spark, area, copies)
    assert {r.file_name for r in layout.select("file_name").distinct().collect()} == set(os.listdir(source))
    rows[:49].to_parquet(f"{area}/{name}")
    with pytest.raises(staging.StagingError, match="2009-01"):
        staging.read_staged(spark, area, copies)


def test_load_methods_overlap_and_leave_no_staged_files(spark, data, event_log_dir):
    got = {r.method: r for r in loading.compare_load_methods(spark, data, "side-by-side").collect()}
    assert all(r.matches_direct for r in got.values()) and len({(r.trip_rows, r.enriched_rows) for r in got.values()}) == 1
    assert glob.glob(loading.warehouse(spark, data).path("files/*")) == []
    log = query_log_from_event_log(spark, event_log_dir, application=spark.sparkContext.applicationId)
    mine = log.where("query_tag LIKE '%side-by-side%'").groupBy("query_tag").agg(F.min("start_time"), F.max("end_time"))
    spans = {json.loads(tag)["type"]: span for tag, *span in mine.collect()}
    a, b = spans["external_stage"], spans["internal_stage"]
    assert max(a[0], b[0]) < min(a[1], b[1])


def test_side_by_side_waits_for_all_and_raises(spark):
    done = threading.Event()

    def fail():
        raise ValueError("made up for this test")

    with pytest.raises(ValueError):
        side_by_side(spark, {"bad": fail, "good": lambda: (spark.range(10).count(), done.set())})
    assert done.is_set()
    assert side_by_side(spark, {"a": lambda: 1, "b": lambda: 2}) == {"a": 1, "b": 2}


def test_compared_loads_are_counted_without_scans(spark, data, event_log_dir):
    found = loading.compare_load_methods(spark, data, "counted").collect()
    wh = loading.warehouse(spark, data)
    for r in found:
        assert (r.trip_rows, r.enriched_rows) == tuple(wh.read(f"{r.method}_{t}").count() for t in ("trips", "enriched"))
    log = query_log_from_event_log(spark, event_log_dir, application=spark.sparkContext.applicationId)
    plans = [r.query_text for r in log.where("query_tag LIKE '%counted%'").collect()]
    assert plans and not any("ReadSchema: struct<>" in plan for plan in plans)  # as scans have that only count
