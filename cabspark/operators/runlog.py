"""Run-time reports over a tagged statement log.

Every report starts from :func:`parse_query_log`: the run tag parsed once,
and statements exported twice (identical rows with one ``query_id``) folded
into one. The fold is an aggregation with a map-side partial step, so even a
statement copied into a third of all rows collapses before the shuffle.
Project and status filters are applied before the fold; copies share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabspark.functions.columns import epoch_micros, seconds_between
from cabspark.functions.runtag import parse_run_tag
from cabspark.sources.logs import QUERY_LOG_COLUMNS

BUSY_COLUMNS = ("statements", "span_us", "busy_us", "peak", "shared_us")
PARSED_COLUMNS = (*QUERY_LOG_COLUMNS, "project", "type", "dag_timestamp")


def with_tag(log: DataFrame) -> DataFrame:
    """Log rows with ``project, type, dag_epoch, dag_timestamp`` from the tag."""
    return log.withColumn("_tag", parse_run_tag(F.col("query_tag"))).select(
        *QUERY_LOG_COLUMNS,
        F.col("_tag.project").alias("project"),
        F.col("_tag.type").alias("type"),
        F.col("_tag.dag_epoch").alias("dag_epoch"),
        F.col("_tag.dag_timestamp").alias("dag_timestamp"),
    )


def one_per_statement(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["query_id"])


def parse_query_log(log: DataFrame) -> DataFrame:
    """The typed log: one row per ``query_id`` with the tag's project, type and run time."""
    return one_per_statement(with_tag(log)).select(*PARSED_COLUMNS)


def project_statements(log: DataFrame, project: str, status: str | None = None) -> DataFrame:
    """Parsed statements of one project (exact match), optionally of one status."""
    rows = with_tag(log).where(F.col("project") == F.lit(project))
    if status is not None:
        rows = rows.where(F.col("execution_status") == F.lit(status))
    return one_per_statement(rows)


def newest_run_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("dag_timestamp").desc_nulls_first())


def tagged_statements(log: DataFrame, project: str) -> DataFrame:
    """A project's statements of any status, newest run first."""
    return newest_run_first(project_statements(log, project)).select("query_id", "query_text", "type", "dag_timestamp")


def tagged_statement_epochs(log: DataFrame, project: str) -> DataFrame:
    """As :func:`tagged_statements`, also showing the run stamp as written (six decimals)."""
    return newest_run_first(project_statements(log, project)).select(
        "query_id", "query_text", F.col("dag_epoch").alias("dag_epoch"), "type", "dag_timestamp"
    )


def compute_usage(log: DataFrame, project: str) -> DataFrame:
    """Compute pool and load of each statement of a project, newest run first."""
    return newest_run_first(project_statements(log, project)).select(
        "query_id", "query_text", "warehouse_name", "query_load_percent"
    )


def run_durations(log: DataFrame, project: str) -> DataFrame:
    """Per run and statement type: successful statements and their wall-clock span."""
    ok = project_statements(log, project, "SUCCESS")
    return (
        ok.groupBy("dag_timestamp", "type")
        .agg(
            F.count(F.lit(1)).alias("n_queries"),
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
        )
        .select(
            "n_queries",
            F.col("type").alias("query_type"),
            seconds_between(F.col("first_start"), F.col("last_end")).alias("real_duration_sec"),
            "dag_timestamp",
            "first_start",
            "last_end",
        )
        .orderBy(F.col("dag_timestamp").desc_nulls_first())
    )


def run_profile(log: DataFrame, project: str, run_type: str = "external_stage") -> DataFrame:
    """Per run of one type: count, texts joined by ';' in start order, summed and wall-clock time.

    The joined text is the report itself, so its size follows a run's
    statement count; the ordering key travels with each text.
    """
    ok = project_statements(log, project, "SUCCESS").where(F.col("type") == F.lit(run_type))
    ordered = F.array_sort(F.collect_list(F.struct("start_time", "query_id", "query_text")))
    return (
        ok.groupBy("dag_timestamp")
        .agg(
            F.count(F.lit(1)).alias("n_queries"),
            ordered.alias("texts"),
            F.sum("total_elapsed_time").cast("bigint").alias("sum_time"),
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
        )
        .select(
            "n_queries",
            F.coalesce(F.array_join(F.col("texts.query_text"), ";"), F.lit("")).alias("statements"),
            "sum_time",
            seconds_between(F.col("first_start"), F.col("last_end")).alias("real_duration"),
            "first_start",
            "last_end",
            "dag_timestamp",
        )
        .orderBy(F.col("real_duration").desc_nulls_first())
    )


LOAD_METHODS = ("external_stage", "internal_stage")


def duration_pivot(durations: DataFrame, methods: tuple[str, ...] = LOAD_METHODS) -> DataFrame:
    """One row per run with each load method's wall-clock seconds side by side."""
    return (
        durations.where(~F.col("query_type").eqNullSafe("other"))
        .groupBy("dag_timestamp")
        .pivot("query_type", list(methods))
        .agg(F.max("real_duration_sec"))
        .select("dag_timestamp", *[F.col(m).cast("bigint").alias(m) for m in methods])
    )


def failed_statements(log: DataFrame, project: str) -> DataFrame:
    """A project's statements whose status is anything but ``SUCCESS``."""
    return (
        with_tag(log)
        .where((F.col("project") == F.lit(project)) & (F.col("execution_status") != F.lit("SUCCESS")))
        .transform(one_per_statement)
        .select("query_id", "query_text", "type", "dag_timestamp", "execution_status", "start_time")
    )


def warehouse_load_by_run(log: DataFrame, project: str) -> DataFrame:
    """Per run and compute pool: statements, mean and peak load percent."""
    rows = project_statements(log, project).where(F.col("query_load_percent").isNotNull())
    return rows.groupBy("dag_timestamp", "warehouse_name").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.avg("query_load_percent").alias("avg_load_percent"),
        F.max("query_load_percent").alias("max_load_percent"),
    )


def run_cluster_usage(statements: DataFrame, usage: DataFrame, project: str) -> DataFrame:
    """Per run and statement type: statements of any status, their tasks, and what the tasks used.

    ``usage`` has one row per ``query_id`` that ran tasks; the other statements used nothing.
    """
    used = ("tasks", "run_ms", "input_bytes", "output_bytes", "shuffle_bytes")
    mine = with_tag(statements).where(F.col("project") == F.lit(project)).select("query_id", "dag_timestamp", "type")
    return (
        mine.join(usage, "query_id", "left")
        .groupBy("dag_timestamp", "type")
        .agg(F.count(F.lit(1)).alias("statements"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in used))
    )


def method_busy_time(log: DataFrame, project: str) -> DataFrame:
    """Per run and load method: when its statements really ran, and for how long another method ran beside it.

    ``log`` has a ``source`` beside the parsed log's columns. Each method's statements are swept in
    order of time, which gives its busy stretches; a second sweep over all stretches of a run sums up,
    at every point in time, how long one or several methods have been busy so far. The
    difference of these sums between a stretch's ends is the time it shares.
    """
    method = ["source", "dag_timestamp", "type"]
    rows = log.where((F.col("project") == project) & (F.col("execution_status") == "SUCCESS"))
    rows = rows.select(*method, epoch_micros(F.col("start_time")).alias("start"), epoch_micros(F.col("end_time")).alias("end"))
    spans = rows.groupBy(*method).agg(F.count(F.lit(1)).alias("statements"), (F.max("end") - F.min("start")).alias("span_us"))

    ends = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("by")))
    changes = rows.where("end > start").select(*method, F.inline(ends)).groupBy(*method, "at").agg(F.sum("by").alias("by"))
    in_time = Window.partitionBy(*method).orderBy("at")
    running = changes.withColumn("running", F.sum("by").over(in_time)).select(
        "*", F.lag("running", 1, 0).over(in_time).alias("before"), (F.lead("at").over(in_time) - F.col("at")).alias("lasts")
    )
    busy = running.groupBy(*method).agg(
        F.sum(F.when(F.col("running") > 0, F.col("lasts"))).alias("busy_us"), F.max("running").alias("peak")
    )

    # 1 where a method gets busy, -1 where it comes to rest.
    turn = (F.col("running") > 0).cast("int") - (F.col("before") > 0).cast("int")
    named = F.coalesce(F.col("type") != "other", F.lit(False))
    run = Window.partitionBy("source", "dag_timestamp").orderBy("at", "type", "turn")
    so_far = run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = running.select(*method, "at", turn.alias("turn"), named.alias("named")).where("turn != 0")
    turns = turns.withColumn("methods", F.sum(F.when(F.col("named"), F.col("turn")).otherwise(0)).over(so_far)).select(
        "*", F.lag("methods", 1, 0).over(run).alias("since"), (F.col("at") - F.lag("at").over(run)).alias("gap")
    )
    with_methods = lambda least: F.coalesce(F.sum(F.when(F.col("since") >= least, F.col("gap"))).over(so_far), F.lit(0))
    beside = F.when(F.col("named"), with_methods(2)).otherwise(with_methods(1))
    shared = turns.withColumn("beside", beside).groupBy(*method).agg((-F.sum(F.col("turn") * F.col("beside"))).alias("shared_us"))

    parts = [df.select(*method, *(F.col(c) if c in df.columns else F.lit(None).cast("bigint").alias(c) for c in BUSY_COLUMNS))
             for df in (spans, busy, shared)]
    merged = parts[0].unionAll(parts[1]).unionAll(parts[2]).groupBy(*method)
    return merged.agg(*(F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in BUSY_COLUMNS))
