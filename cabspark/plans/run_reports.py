"""Run-time reports over a data folder's statement log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.operators import runlog
from cabspark.plans import inputs
from cabspark.sources.logs import query_log_from_event_log, statement_usage, statements_of

LOAD_PROJECT = "trip-load-v2"
COMPARE_PROJECT = "trip-compare-v2"


def parse_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.parse_query_log(inputs.query_log(spark, data_dir))


def event_log_query_log(spark: SparkSession, data_dir: str, event_log_dir: str | None = None) -> DataFrame:
    """One parsed statement log from both records: the SQL service's history and the engine's own.

    Engine statements come from the data folder's event-log table, or from the
    event-log files under ``event_log_dir`` when given. Both share the columns
    of :func:`parse_query_log` plus ``source`` (``service`` or ``engine``), so
    every run report times loads run on the cluster exactly as it times the service's.
    """
    if event_log_dir:
        engine = query_log_from_event_log(spark, event_log_dir)
    else:
        engine = statements_of(inputs.event_lines(spark, data_dir))
    parsed = {"service": parse_query_log(spark, data_dir), "engine": runlog.with_tag(engine)}
    service, engine = (df.select(F.lit(s).alias("source"), *runlog.PARSED_COLUMNS) for s, df in parsed.items())
    return service.unionByName(engine)


def run_cluster_usage(spark: SparkSession, data_dir: str, project: str = COMPARE_PROJECT) -> DataFrame:
    """Cluster time and bytes per run and load method, from the engine's event log."""
    lines = inputs.event_lines(spark, data_dir)
    return runlog.run_cluster_usage(statements_of(lines), statement_usage(lines), project)


def method_busy_time(spark: SparkSession, data_dir: str, project: str = COMPARE_PROJECT) -> DataFrame:
    """When each load method's statements really ran, and how long methods ran side by side."""
    return runlog.method_busy_time(event_log_query_log(spark, data_dir), project)


def tagged_statements(spark: SparkSession, data_dir: str, project: str = LOAD_PROJECT) -> DataFrame:
    return runlog.tagged_statements(inputs.query_log(spark, data_dir), project)


def tagged_statement_epochs(spark: SparkSession, data_dir: str, project: str = COMPARE_PROJECT) -> DataFrame:
    return runlog.tagged_statement_epochs(inputs.query_log(spark, data_dir), project)


def compute_usage(spark: SparkSession, data_dir: str, project: str = COMPARE_PROJECT) -> DataFrame:
    return runlog.compute_usage(inputs.query_log(spark, data_dir), project)


def run_durations(spark: SparkSession, data_dir: str, project: str = COMPARE_PROJECT) -> DataFrame:
    return runlog.run_durations(inputs.query_log(spark, data_dir), project)


def run_profile(
    spark: SparkSession, data_dir: str, project: str = COMPARE_PROJECT, run_type: str = "external_stage"
) -> DataFrame:
    return runlog.run_profile(inputs.query_log(spark, data_dir), project, run_type)


def duration_pivot(spark: SparkSession, data_dir: str, project: str = COMPARE_PROJECT) -> DataFrame:
    return runlog.duration_pivot(runlog.run_durations(inputs.query_log(spark, data_dir), project))


def failed_statements(spark: SparkSession, data_dir: str, project: str = COMPARE_PROJECT) -> DataFrame:
    return runlog.failed_statements(inputs.query_log(spark, data_dir), project)


def warehouse_load_by_run(spark: SparkSession, data_dir: str, project: str = COMPARE_PROJECT) -> DataFrame:
    return runlog.warehouse_load_by_run(inputs.query_log(spark, data_dir), project)
