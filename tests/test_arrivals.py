"""Files that arrive late, change, or come as folders; repeated and cut-off downloads; incomplete loads."""

import datetime as dt
import io
import os
import time
import urllib.error
from urllib.request import pathname2url

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabspark.operators import acquire
from cabspark.plans import loading, storage_reports, streams, trip_reports
from cabspark.sources.logs import QUERY_LOG_SCHEMA
from cabspark.sources.zones import ZoneFileError, parse_zones
from cabspark.streaming import query_log, trip_files
from tests.compare import same_rows
from tests.test_streams_density import write_month


def age(path: str, days: int) -> None:
    then = time.time() - days * 86400
    os.utime(path, (then, then))


def test_old_and_changed_trip_files_count_once(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    os.makedirs(src)
    first, late = (os.path.join(src, f"yellow_tripdata_2019-0{m}.parquet") for m in (1, 2))
    write_month(src, "2019-01", [1])
    age(first, 40)
    write_month(src, "2019-03", [4])
    trip_files.stream_passengers_by_month(spark, src, out, ckpt)
    write_month(src, "2019-02", [2])  # arrives last with an old time stamp
    age(late, 30)
    write_month(src, "2019-01", [100])  # changes after it was counted
    trip_files.stream_passengers_by_month(spark, src, out, ckpt)
    assert sorted(r.passengers for r in trip_files.read_passengers_by_month(spark, out).collect()) == [1, 2, 4]


def test_old_log_files_are_ingested(spark, scratch):
    src, table, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    names = [f.split()[0] for f in QUERY_LOG_SCHEMA.split(", ")] if isinstance(QUERY_LOG_SCHEMA, str) else QUERY_LOG_SCHEMA.names
    row = {n: "x" for n in names} | {"start_time": dt.datetime(2024, 1, 1), "end_time": dt.datetime(2024, 1, 2)}
    row |= {n: 1 for n in ("total_elapsed_time", "query_load_percent")}
    os.makedirs(src)
    for i, days in ((1, 0), (2, 60)):
        path = os.path.join(src, f"{i}.parquet")
        pq.write_table(pa.Table.from_pylist([row | {"query_id": f"q{i}"}]), path)
        age(path, days)
        query_log.ingest_query_log(spark, src, table, ckpt)
    assert sorted(r.query_id for r in spark.read.parquet(table).collect()) == ["q1", "q2"]


def test_streams_read_tables_stored_as_folders(spark, scratch, sf0001):
    for name in ("yellow_trips_a", "yellow_trips_b", "yellow_trips_c", "yellow_trips_d", "query_history"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    got = streams.stream_passengers_by_month(spark, scratch).collect()
    assert same_rows(got, trip_reports.passengers_by_month(spark, sf0001).collect()) is None
    ids = spark.read.parquet(f"{sf0001}/query_history.parquet").select("query_id").distinct().count()
    assert streams.ingest_query_log(spark, scratch).count() == ids


def test_fetching_again_skips_and_cut_off_downloads_fail(spark, scratch, monkeypatch):
    source = os.path.join(scratch, "source.bin")
    with open(source, "wb") as f:
        f.write(b"x" * 100)
    row = ("yellow", dt.date(2020, 1, 1), "file://" + pathname2url(source), "trip-data/a.parquet", "fetch")
    plan = spark.createDataFrame([row], "fleet string, month date, url string, key string, action string")
    dest = os.path.join(scratch, "dest")
    status = lambda **more: [r.status for r in acquire.fetch_files(plan, dest, partitions=1, **more).collect()]
    assert [status(), status(), status(overwrite=True)] == [["uploaded"], ["skipped"], ["uploaded"]]

    class Cut:  # a made-up response that ends after 5 of its 100 bytes
        headers = {"Content-Length": "100"}
        parts = [b"", b"12345"]
        read = lambda self, n: self.parts.pop()
        __enter__ = lambda self: self
        __exit__ = lambda self, *a: None

    import pandas as pd

    monkeypatch.setattr("urllib.request.urlopen", lambda url, timeout: Cut())
    monkeypatch.setattr(acquire.TaskContext, "get", lambda: type("T", (), {"taskAttemptId": lambda self: 0})())
    fetch = acquire._fetcher(os.path.join(scratch, "other"), acquire.open_url, "run", False, 1, 0.0)
    (result,) = fetch(iter([pd.DataFrame([row], columns=plan.columns)]))
    assert result["status"].tolist() == ["failed"] and "5 of 100" in result["detail"][0]


class Breaking:
    """Serves made-up bytes, and breaks off after 40 of them as often as told."""

    data = bytes(range(100))

    def __init__(self, breaks: int, ranges: bool = True, error: Exception | None = None):
        self.breaks, self.ranges, self.error, self.starts = breaks, ranges, error, []

    def __call__(self, url: str, start: int):
        self.starts.append(start)
        if self.error:
            raise self.error
        begins = start if self.ranges else 0
        end = len(self.data) if len(self.starts) > self.breaks else begins + 40
        return io.BytesIO(self.data[begins:end]), begins, len(self.data)


def test_broken_downloads_are_taken_up_where_they_stopped(monkeypatch):
    pauses = []
    monkeypatch.setattr("time.sleep", pauses.append)
    source, out = Breaking(2), io.BytesIO()
    assert acquire.download(source, "u", out, 10, 0.5) == (3, None)
    assert out.getvalue() == source.data and source.starts == [0, 40, 80] and pauses == [0.5, 1.0]
    # Without ranges every attempt starts anew, and known bytes are passed over.
    source, out = Breaking(1, ranges=False), io.BytesIO()
    assert acquire.download(source, "u", out, 10, 0.5) == (2, None) and out.getvalue() == source.data
    tried, error = acquire.download(Breaking(9, ranges=False), "u", io.BytesIO(), 4, 100)
    assert tried == 4 and "40 of 100" in str(error) and max(pauses) == acquire.LONGEST_PAUSE


@pytest.mark.parametrize(
    ("error", "attempts"),
    [
        (FileNotFoundError("gone"), 1),
        (urllib.error.HTTPError("u", 404, "gone", None, None), 1),
        (urllib.error.HTTPError("u", 503, "busy", None, None), 3),
        (urllib.error.HTTPError("u", 429, "slow down", None, None), 3),
        (ConnectionResetError("broken"), 3),
    ],
)
def test_only_passing_errors_are_tried_again(error, attempts):
    assert acquire.download(Breaking(0, error=error), "u", io.BytesIO(), 3, 0) == (attempts, error)


def test_missing_and_empty_files_are_repaired(spark, scratch):
    months = [dt.date(2020, m, 1) for m in (1, 2, 3, 4)]
    keys = [f"trip-data/yellow/yellow_tripdata_2020-{m.month:02d}.parquet" for m in months]
    os.makedirs(f"{scratch}/web")
    for m in (1, 2, 3):
        write_month(f"{scratch}/web", f"2020-0{m}", [1] * m)
    fleet = ("yellow", months[0], months[-1], f"file://{scratch}/web/", "trip-data/yellow/")
    schema = "fleet string, first_month date, last_month date, base_url string, key_prefix string"
    spark.createDataFrame([fleet], schema).write.parquet(f"{scratch}/fleet_ranges.parquet")
    stored = spark.createDataFrame([(keys[0], 9), (keys[1], 0)], "key string, size_bytes long")
    extra = {"last_modified": F.current_timestamp(), "etag": F.lit("x"), "storage_class": F.lit("x")}
    stored.withColumns(extra).write.parquet(f"{scratch}/bucket_objects.parquet")
    got = storage_reports.repair_storage(spark, scratch, f"{scratch}/bucket").orderBy("month").collect()
    expected = [(months[1], keys[1], "uploaded", 1, 2), (months[2], keys[2], "uploaded", 1, 3), (months[3], keys[3], "failed", 1, None)]
    assert [tuple(r)[1:] for r in got] == expected
    assert sorted(os.listdir(f"{scratch}/bucket/trip-data/yellow")) == [k.rsplit("/", 1)[1] for k in keys[1:3]]


@pytest.mark.parametrize("x", ["1d", "NaN", "Infinity", "0x1"])
def test_zone_coordinates_must_be_numbers(spark, x):
    lines = spark.createDataFrame([(1, "X,Y,zone,LocationID,borough"), (2, f"{x},40.7,Name,1,Queens")], "line_no long, line string")
    with pytest.raises(ZoneFileError):
        parse_zones(lines)


def test_audit_finds_a_file_missing_from_the_table(spark, scratch, sf0001):
    for table in ("yellow_trips_a", "yellow_trips_b", "yellow_trips_c", "yellow_trips_d"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(os.path.join(scratch, f"{table}.parquet"))
    assert all(r.complete for r in loading.load_audit(spark, scratch).collect())
    lost = "yellow_tripdata_2019-05.parquet"
    wh = loading.warehouse(spark, scratch)
    rest = wh.read("trips", lineage=True).where(f"file_name != '{lost}'")
    loading.write_trips(wh, spark.createDataFrame(rest.toPandas(), rest.schema))
    assert [r.file_name for r in loading.load_audit(spark, scratch).collect() if not r.complete] == [lost]


def test_inferred_table_reads_files_in_place(spark, sf0001):
    got = {r.column_name: r for r in loading.inferred_trip_table(spark, sf0001, "all_trips").collect()}
    inferred = {r.column_name: r.type for r in loading.infer_trip_schema(spark, sf0001).collect()}
    assert {n: r.type for n, r in got.items()} == inferred
    table = spark.table("all_trips")
    assert table.count() == loading.scan_drifting_files(spark, sf0001).count()
    assert got["passenger_count"].non_null_rows == table.where("passenger_count is not null").count()
