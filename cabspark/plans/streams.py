"""Incremental jobs over a data folder, run until every present file is processed.

Each run gets its own output and checkpoint folder under the warehouse, so a
run reports exactly what its stream ingested. Long-running deployments call
the functions in :mod:`cabspark.streaming` with fixed folders and
``continuous=True`` instead; stopping and restarting them resumes from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabspark.operators.runlog import PARSED_COLUMNS
from cabspark.plans import inputs
from cabspark.plans.loading import COMPARE_PROJECT, warehouse
from cabspark.sources.files import fresh_directory, join_path
from cabspark.sources.trips import TRIP_TABLES
from cabspark.streaming import query_log, trip_files



def _run_folder(spark: SparkSession, data_dir: str, label: str) -> str:
    return fresh_directory(warehouse(spark, data_dir).path("streams"), label)


def _trips(data_dir: str) -> str:
    """All trip tables; each may be one file or a folder of them."""
    return join_path(data_dir, "{" + ",".join(f"{t}.parquet" for t in TRIP_TABLES) + "}")


def _log(data_dir: str) -> str:
    """The log table. As a pattern, since the file source takes a plain path for a folder."""
    return join_path(data_dir, "{query_history}.parquet")


def ingest_new_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_folder(spark, data_dir, "ingest-trips")
    table = join_path(run, "trips_wide")
    trip_files.ingest_new_trip_files(spark, _trips(data_dir), table, join_path(run, "checkpoint"))
    return trip_files.read_ingested(spark, table)


def stream_passengers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_folder(spark, data_dir, "passengers")
    out = join_path(run, "passengers_by_month")
    trip_files.stream_passengers_by_month(spark, _trips(data_dir), out, join_path(run, "checkpoint"))
    return trip_files.read_passengers_by_month(spark, out)


def stream_heatmap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_folder(spark, data_dir, "heatmap")
    out = join_path(run, "heatmap_counts")
    zones, n_zones = inputs.zone_table(spark, data_dir)
    trip_files.stream_heatmap_counts(
        spark, _trips(data_dir), zones, out, join_path(run, "checkpoint"), zone_rows=n_zones
    )
    return trip_files.read_heatmap_counts(spark, out)


def ingest_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_folder(spark, data_dir, "ingest-log")
    table = join_path(run, "query_log")
    query_log.ingest_query_log(spark, _log(data_dir), table, join_path(run, "checkpoint"))
    return spark.read.parquet(table).select(*PARSED_COLUMNS)


def stream_run_durations(spark: SparkSession, data_dir: str, project: str = COMPARE_PROJECT) -> DataFrame:
    run = _run_folder(spark, data_dir, "run-durations")
    out = join_path(run, "run_durations")
    query_log.stream_run_durations(
        spark, _log(data_dir), project, out, join_path(run, "checkpoint")
    )
    return spark.read.parquet(out).select(*query_log.RUN_COLUMNS)
