"""Load jobs: zones, trips (direct or staged), enrichment, reloads and checks.

Each job function takes ``(spark, data_dir)`` (plus optional parameters),
publishes its tables in the warehouse derived from ``data_dir`` and
returns the resulting table as a DataFrame. What a job returned stays readable
after later loads.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.functions.columns import file_month, fingerprint
from cabspark.operators import quality
from cabspark.operators.enrich import ENRICHED_COLUMNS, enrich_trips
from cabspark.operators.fleets import merge_fleets
from cabspark.operators.geo import CITY_BOX, Box, repaired_points
from cabspark.operators.nearest import assign_zones
from cabspark.operators.unify import (
    TRIP_COLUMNS,
    WIDE_COLUMNS,
    filled_columns,
    infer_schema,
    scan_drifting,
    schema_template,
    table_definition,
    unify_trips,
    union_all,
    view_columns,
)
from cabspark.plans import inputs
from cabspark.plans.tables import Warehouse, new_run_epoch, tagged
from cabspark.session import side_by_side, warehouse_root
from cabspark.sources.files import list_files, parquet_footers
from cabspark.sources.staging import StagingError, read_staged, stage_trip_files
from cabspark.sources.trips import FLEET_TABLES, TRIP_TABLES, trip_table_paths

LOAD_PROJECT = "trip-load-v2"
COMPARE_PROJECT = "trip-compare-v2"


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, warehouse_root(spark, data_dir))


def write_trips(wh: Warehouse, trips: DataFrame, name: str = "trips", cluster_months: bool = False) -> DataFrame:
    """Replace the trips table, partitioned by file month."""
    entry = new_trips(wh, trips, name, cluster_months)
    wh.publish({name: entry})
    return wh.open(entry)


def new_trips(wh: Warehouse, trips: DataFrame, name: str = "trips", cluster_months: bool = False) -> dict:
    """Write a trips table, partitioned by file month, to be published later.

    Sources hold whole months one after the other, so each task writes few
    files as it is. For sources that mix months, ``cluster_months`` passes the
    rows through one rebalancing shuffle by month first.
    The source ``file_name`` is kept as a lineage column when present, so
    loads can be audited and reloaded per file; readers see the 11 trip columns.
    """
    cols = [*TRIP_COLUMNS, "file_name"] if "file_name" in trips.columns else list(TRIP_COLUMNS)
    rows = trips.select(*cols)
    if cluster_months:
        rows = rows.hint("rebalance", "start_date")
    return wh.write(rows, name, partition_by=("start_date",), lineage=("file_name",))


def refresh(wh: Warehouse, spark: SparkSession, data_dir: str, tables: Sequence[str] = TRIP_TABLES) -> DataFrame:
    """Write the zone, trip and enriched tables, and publish all three at once."""
    with wh.version() as new:
        zones, n_zones = inputs.zone_table(spark, data_dir)
        new["zones"] = wh.write(zones, "zones")
        new["trips"] = new_trips(wh, inputs.trips(spark, data_dir, tables, keep_file_name=True))
        trips = enrich_trips(wh.open(new["trips"]), wh.open(new["zones"]), zone_rows=n_zones)
        new["enriched"] = wh.write(trips, "enriched")
    return wh.open(new["enriched"])


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the zone table from the zone file; a malformed file leaves the old table."""
    wh = warehouse(spark, data_dir)
    with tagged(spark, LOAD_PROJECT, "loading", new_run_epoch()):
        return wh.replace(inputs.zones(spark, data_dir), "zones")


def load_trips_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the trips table with every layout unified, read straight from the sources."""
    wh = warehouse(spark, data_dir)
    with tagged(spark, LOAD_PROJECT, "loading", new_run_epoch()):
        return write_trips(wh, inputs.trips(spark, data_dir, keep_file_name=True))


def stage(wh: Warehouse, sources: Sequence[str]) -> tuple[str, dict]:
    """Copy the source files to a folder of this run's own; also returns the entry of the table that lists them."""
    folder, listed = wh.new_folder("staged"), {}

    def save(copies: DataFrame) -> DataFrame:
        listed.update(wh.write(copies, "staged_files"), more=[folder])
        return wh.open(listed)

    try:
        stage_trip_files(wh.spark, sources, wh.path(folder), save)
    except StagingError:
        wh.remove(listed)
        raise
    return folder, listed


def load_staged(wh: Warehouse, sources: Sequence[str], load: Callable[[list[DataFrame]], dict]) -> dict:
    """``load`` the layouts of staged copies of the source files. The copies go afterwards."""
    folder, listed = stage(wh, sources)
    try:
        return load(read_staged(wh.spark, wh.path(folder), wh.open(listed)))
    finally:
        wh.remove(listed)


def load_trips_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The direct load's trips table, loaded after copying the source files to staging."""
    wh = warehouse(spark, data_dir)
    with tagged(spark, LOAD_PROJECT, "loading", new_run_epoch()), wh.version() as new:
        load = lambda layouts: new_trips(wh, unify_trips(layouts, keep_file_name=True), "trips_staged")
        new["trips_staged"] = load_staged(wh, trip_table_paths(data_dir), load)
    return wh.open(new["trips_staged"])


def stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every trip source file unchanged into a fresh staging area; rows per staged file.

    The table ``staged_files`` lists the area's files, sizes and checksums. The area before it
    is deleted if this process made it.
    """
    wh = warehouse(spark, data_dir)
    folder, listed = stage(wh, trip_table_paths(data_dir))
    wh.publish({"staged_files": listed})
    wh.retire("staged_files", keep=1)
    return parquet_footers(spark, list_files(spark, wh.path(folder))).select("file_name", F.col("num_rows").alias("row_count"))


def load_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh: replace zones, trips, and trips enriched with zone coordinates.

    Readers see all three old tables or all three new ones; after a failure, the old ones.
    """
    wh = warehouse(spark, data_dir)
    with tagged(spark, LOAD_PROJECT, "loading", new_run_epoch()):
        return refresh(wh, spark, data_dir)


def publish_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all tables without the newest trip layout, then with it; one row per version and table.

    Each row has the table's size in that version and a statement that defines it as a view
    in any session. The versions go to a warehouse of this run's own.
    """
    wh = Warehouse(spark, warehouse(spark, data_dir).path(f"versions-{uuid.uuid4().hex}"))
    with tagged(spark, LOAD_PROJECT, "loading", new_run_epoch()):
        for tables in (TRIP_TABLES[:-1], TRIP_TABLES):
            refresh(wh, spark, data_dir, tables)
    return published_tables(wh)


def published_tables(wh: Warehouse) -> DataFrame:
    """Every table of every version: its rows, whether it is current, and its definition."""
    current, rows = wh.current_version(), []
    for version in wh.versions():
        for name in wh.tables(version):
            values = [F.lit(version).alias("version"), F.lit(name).alias("table_name")]
            values += [F.col("row_count"), F.lit(version == current).alias("current")]
            count = wh.read(name, version).agg(F.count(F.lit(1)).alias("row_count"))
            rows.append(count.select(*values, F.lit(wh.definition(name, version)).alias("ddl")))
    return union_all(rows)


def load_all_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh over every fleet: stage the files, merge the trips, fill coordinates from the zones."""
    wh = warehouse(spark, data_dir)
    columns = ("fleet", "start_date", *ENRICHED_COLUMNS)
    with tagged(spark, LOAD_PROJECT, "loading", new_run_epoch()), wh.version() as new:
        zones, n_zones = inputs.zone_table(spark, data_dir)
        stages = {fleet: partial(stage, wh, trip_table_paths(data_dir, tables)) for fleet, tables in FLEET_TABLES.items()}
        areas = side_by_side(spark, stages)
        try:
            staged = {f: read_staged(spark, wh.path(folder), wh.open(listed)) for f, (folder, listed) in areas.items()}
            trips = enrich_trips(merge_fleets(staged), zones, keep=("fleet", "start_date"), zone_rows=n_zones)
            new["all_trips"] = wh.write(trips, "all_trips", partition_by=("fleet", "start_date"))
        finally:
            for _, listed in areas.values():
                wh.remove(listed)
    return wh.open(new["all_trips"]).select(*columns)


def assign_trip_zones(spark: SparkSession, data_dir: str, max_km: float = 5.0) -> DataFrame:
    """Replace the table of trips whose missing zone ids are filled by the nearest zone."""
    wh = warehouse(spark, data_dir)
    with tagged(spark, LOAD_PROJECT, "loading", new_run_epoch()):
        trips = assign_zones(inputs.trips(spark, data_dir), inputs.zones(spark, data_dir), max_km)
        return write_trips(wh, trips, "trips_zoned")


def repair_trip_points(spark: SparkSession, data_dir: str, box: Box = CITY_BOX) -> DataFrame:
    """Replace the table of trips whose swapped coordinates are mended and whose stray ones are removed."""
    wh = warehouse(spark, data_dir)
    with tagged(spark, LOAD_PROJECT, "loading", new_run_epoch()):
        return wh.replace(repaired_points(inputs.trips(spark, data_dir), box), "trips_repaired", ("start_date",))


def _multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """A row if any row has more copies in ``a`` or in ``b``, else none.

    Each side becomes one row, its number of rows and the sums of their fingerprints, so rows are
    neither shuffled nor held. Other rows or copies change a sum as surely as they change a fingerprint.
    """
    sums = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("_print1", "_print2")]
    one, other = (df.select(*fingerprint(a.columns)).agg(F.count(F.lit(1)).alias("_rows"), *sums) for df in (a, b))
    return one.subtract(other)


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    return _multiset_difference(a, b).isEmpty()


def stored_rows(wh: Warehouse, entry: dict) -> int:
    """How many rows one write stored, by its files' footers."""
    footers = parquet_footers(wh.spark, list_files(wh.spark, wh.path(entry["folder"])))
    return footers.agg(F.coalesce(F.sum("num_rows"), F.lit(0))).first()[0]


def compare_load_methods(spark: SparkSession, data_dir: str, project: str = COMPARE_PROJECT) -> DataFrame:
    """Load the same files directly and through staging, side by side under one run tag, then compare.

    Each method writes its own trips and enriched tables; set-up statements
    are tagged ``other``. One row per method with its row counts and whether
    its trips equal the direct load's as a multiset.
    """
    wh = warehouse(spark, data_dir)
    epoch = new_run_epoch()
    with tagged(spark, project, "other", epoch):
        zones, n_zones = inputs.zone_table(spark, data_dir)
        zones = wh.replace(zones, "compared_zones")

    def load(method: str, trips: Callable[[], dict]) -> tuple[dict, dict]:
        with tagged(spark, project, method, epoch), wh.version() as new:
            new[f"{method}_trips"] = trips()
            loaded = wh.open(new[f"{method}_trips"])
            new[f"{method}_enriched"] = wh.write(enrich_trips(loaded, zones, zone_rows=n_zones), f"{method}_enriched")
        return new[f"{method}_trips"], new[f"{method}_enriched"]

    def direct() -> dict:
        return new_trips(wh, inputs.trips(spark, data_dir, keep_file_name=True), "external_stage_trips")

    def staged() -> dict:
        unified = lambda layouts: new_trips(wh, unify_trips(layouts, keep_file_name=True), "internal_stage_trips")
        return load_staged(wh, trip_table_paths(data_dir), unified)

    methods = {"external_stage": direct, "internal_stage": staged}
    loads = side_by_side(spark, {method: partial(load, method, trips) for method, trips in methods.items()})
    with tagged(spark, project, "other", epoch):
        baseline = loads["external_stage"][0]
        same = lambda trips: trips is baseline or same_multiset(wh.open(trips), wh.open(baseline))
        rows = [
            (method, stored_rows(wh, trips), stored_rows(wh, enriched), same(trips))
            for method, (trips, enriched) in loads.items()
        ]
    return spark.createDataFrame(rows, "method string, trip_rows bigint, enriched_rows bigint, matches_direct boolean")


def trips_of_months(layouts: Sequence[DataFrame], months: Sequence[dt.date]) -> DataFrame:
    """Unified trips of some file months. Their few file names are found first, so scans skip all other files' rows."""
    names = union_all([df.select("file_name") for df in layouts]).where(file_month("file_name").isin(list(months)))
    names = [r[0] for r in names.distinct().collect()]
    return unify_trips([df.where(F.col("file_name").isin(names)) for df in layouts], keep_file_name=True)


def reload_trip_months(
    spark: SparkSession,
    data_dir: str,
    months: Iterable[dt.date] | None = None,
    tables: Sequence[str] = TRIP_TABLES,
) -> DataFrame:
    """Rebuild only the chosen file months of the trips table from their source files.

    The trips table is first written by the direct load when absent. Rows of
    the chosen months are read from their own source files alone and take the
    place of the old ones all at once; a chosen month without input rows is
    left empty; other months are not touched. Default months: the first and
    the last file month of the data.
    """
    wh = warehouse(spark, data_dir)
    with tagged(spark, LOAD_PROJECT, "loading", new_run_epoch()):
        layouts = inputs.layouts(spark, data_dir, tables)
        if "trips" not in wh.tables():
            write_trips(wh, unify_trips(layouts, keep_file_name=True))
        if months is None:
            month = file_month("file_name")
            bounds = union_all([df.select("file_name") for df in layouts]).agg(F.min(month), F.max(month)).first()
            months = [m for m in bounds if m is not None]
        chosen = sorted(set(months))
        return wh.reload(trips_of_months(layouts, chosen), "trips", "start_date", chosen)


def validate_trips(spark: SparkSession, data_dir: str, cluster_months: bool = False) -> DataFrame:
    """Split unified trips into a clean table and a quarantine table; returns the quarantine.

    Both are parts of one table, ``trips_checked``, written in one pass and partitioned by
    ``outcome`` (``clean`` or ``quarantine``) and file month. A row in quarantine has its reason.
    ``cluster_months`` passes the rows through one rebalancing shuffle first, for sources that mix months.
    """
    wh = warehouse(spark, data_dir)
    checked = quality.with_reason(inputs.trips(spark, data_dir)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    if cluster_months:
        checked = checked.hint("rebalance", "outcome", "start_date")
    table = wh.replace(checked, "trips_checked", ("outcome", "start_date"))
    return table.where("outcome = 'quarantine'").select(*TRIP_COLUMNS, "reason")


def wide_trip_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip files in place as the 27-column wide view (registered as ``trips_wide``)."""
    wide = inputs.wide_trips(spark, data_dir)
    wide.createOrReplaceTempView("trips_wide")
    return wide.select(*WIDE_COLUMNS)


def wide_view_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide view's columns and types, in order (its DDL is ``wide.schema.toDDL()``)."""
    return view_columns(inputs.wide_trips(spark, data_dir))


def trip_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the 16-column extract of the wide view as a table."""
    cols = (
        "start_date", "vendor_id", "vendor_name", "tpep_pickup_datetime", "tpep_dropoff_datetime",
        "passenger_count", "trip_distance", "start_lon", "start_lat", "end_lon", "end_lat",
        "pulocationid", "dolocationid", "extra", "tip_amount", "airport_fee",
    )
    return warehouse(spark, data_dir).replace(inputs.wide_trips(spark, data_dir).select(*cols), "trip_extract")


def scan_drifting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_drifting(inputs.layouts(spark, data_dir))


def infer_trip_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_schema(inputs.layouts(spark, data_dir), trip_table_paths(data_dir))


def trip_schema_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_template(infer_trip_schema(spark, data_dir))


def trip_table_definition(spark: SparkSession, data_dir: str, name: str = "trip_files") -> DataFrame:
    """``name, ddl`` of the table that ``inferred_trip_table`` defines."""
    return spark.createDataFrame([(name, table_definition(inputs.layouts(spark, data_dir), name))], "name string, ddl string")


def inferred_trip_table(spark: SparkSession, data_dir: str, name: str = "trip_files") -> DataFrame:
    """Define one table over all trip files in place, under their inferred schema.

    The table is a view of the files present now, stored in the session's catalog; nothing is
    copied. ``SHOW CREATE TABLE`` and ``trip_table_definition`` give its definition, which works in
    any session. Returns each column's type and how many rows have a value.
    """
    spark.sql(trip_table_definition(spark, data_dir, name).first()["ddl"])
    return filled_columns(spark.table(name))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: did all its rows reach the trips table? Loads the table only if there is none."""
    wh = warehouse(spark, data_dir)
    layouts = inputs.layouts(spark, data_dir)
    if "trips" not in wh.tables():
        with tagged(spark, LOAD_PROJECT, "loading", new_run_epoch()):
            write_trips(wh, unify_trips(layouts, keep_file_name=True))
    return quality.load_audit(layouts, wh.read("trips", lineage=True))
