"""Acquisition jobs over a data folder's fleet ranges and storage listing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.operators import acquire
from cabspark.plans import inputs
from cabspark.plans.loading import warehouse
from cabspark.sources.files import parquet_footers


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquire.file_manifest(inputs.fleet_ranges(spark, data_dir))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _manifest(spark, data_dir)


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquire.missing_files(_manifest(spark, data_dir), inputs.bucket_objects(spark, data_dir))


def orphan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquire.orphan_objects(_manifest(spark, data_dir), inputs.bucket_objects(spark, data_dir))


def transfer_plan(spark: SparkSession, data_dir: str, overwrite: bool = False) -> DataFrame:
    return acquire.transfer_plan(_manifest(spark, data_dir), inputs.bucket_objects(spark, data_dir), overwrite)


def storage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquire.storage_coverage(_manifest(spark, data_dir), inputs.bucket_objects(spark, data_dir))


def list_stored_objects(spark: SparkSession, data_dir: str, prefix: str = "trip-data/yellow/") -> DataFrame:
    return acquire.list_stored_objects(inputs.bucket_objects(spark, data_dir), prefix)


def fetch_trip_files(
    spark: SparkSession, data_dir: str, overwrite: bool = False, dest: str | None = None, timeout: float = 20.0
) -> DataFrame:
    """Fetch every planned file into ``dest`` (default: one folder in the warehouse,
    so a later run skips what is there).

    The per-URL statuses are written once as a table, so retried tasks or
    later reads never fetch again; the table is returned.
    """
    wh = warehouse(spark, data_dir)
    plan = acquire.transfer_plan(_manifest(spark, data_dir), inputs.bucket_objects(spark, data_dir), overwrite)
    source = partial(acquire.open_url, timeout=timeout)
    results = acquire.fetch_files(plan, dest or wh.path("fetched"), source=source, overwrite=overwrite)
    return wh.replace(results, "transfer_results")


def repair_storage(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    source: acquire.Source = acquire.open_url,
    attempts: int = 10,
    pause: float = 0.5,
) -> DataFrame:
    """Fetch the monthly files that storage lacks or holds empty into ``dest`` (default: the warehouse's fetched files).

    Returns the table of outcomes: per file its status, the attempts made and the rows it holds.
    """
    wh = warehouse(spark, data_dir)
    folder = dest or wh.path("fetched")
    plan = acquire.repair_plan(_manifest(spark, data_dir), inputs.bucket_objects(spark, data_dir))
    fetched = acquire.fetch_files(plan, folder, source=source, overwrite=True, attempts=attempts, pause=pause)
    fetched = wh.replace(fetched, "repair_results").withColumn("path", F.concat(F.lit(f"{folder}/"), "key"))
    rows = parquet_footers(spark, fetched.where("status = 'uploaded'")).select("path", F.col("num_rows").alias("row_count"))
    outcomes = fetched.join(rows, "path", "left").select("fleet", "month", "key", "status", "attempts", "row_count")
    return wh.replace(outcomes, "storage_repairs")


def transfer_summary(spark: SparkSession, data_dir: str, overwrite: bool = False) -> DataFrame:
    """Outcome counts of the last fetch run over all fleets; fetches if there was none or to ``overwrite``."""
    wh = warehouse(spark, data_dir)
    if overwrite or "transfer_results" not in wh.tables():
        fetch_trip_files(spark, data_dir, overwrite)
    return acquire.transfer_summary(wh.read("transfer_results"))
