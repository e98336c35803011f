"""Statement logs: a SQL service's query history, or Spark's own event log.

Both give the same columns: ``query_id, query_text, query_tag,
execution_status, start_time, end_time, total_elapsed_time, warehouse_name,
query_load_percent`` (times zone-less, elapsed time in milliseconds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.functions.columns import EPOCH_NTZ

QUERY_LOG_SCHEMA = (
    "query_id string, query_text string, query_tag string, execution_status string, "
    "start_time timestamp_ntz, end_time timestamp_ntz, total_elapsed_time bigint, "
    "warehouse_name string, query_load_percent bigint"
)
QUERY_LOG_COLUMNS = tuple(c.split()[0] for c in QUERY_LOG_SCHEMA.split(", "))


def read_query_log(spark: SparkSession, path: str) -> DataFrame:
    """A query history table in the columns above."""
    return spark.read.parquet(path).select(*QUERY_LOG_COLUMNS)


# Fields of the two SQL execution events a statement leaves in a Spark event log.
_EVENT_SCHEMA = (
    "Event string, executionId bigint, rootExecutionId bigint, description string, "
    "physicalPlanDescription string, time bigint, errorMessage string"
)
# Fields that tie tasks to the SQL execution they ran for, and what the tasks used.
_TASK_SCHEMA = (
    "Event string, executionId bigint, rootExecutionId bigint, `Job ID` bigint, `Stage IDs` array<bigint>, "
    "Properties struct<`spark.sql.execution.id`: string>, `Stage ID` bigint, "
    "`Task Metrics` struct<`Executor Run Time`: bigint, `Input Metrics`: struct<`Bytes Read`: bigint>, "
    "`Output Metrics`: struct<`Bytes Written`: bigint>, `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>>"
)
SQL_EVENT = "SparkListenerSQLExecution"
_LINE_SCHEMA = "app string, line string"


def _event_lines(marker: str | None):
    """Decompress event-log files (plain or zstd, Spark's default codec) into lines.

    Files are decompressed as streams, line by line; with ``marker`` only the
    lines containing it are kept, so the bulk of a log (task and stage events)
    never leaves the Python task.
    """

    def lines_of(batches):
        import io

        import pandas as pd

        for pdf in batches:
            apps, lines = [], []
            for path, content in zip(pdf["path"], pdf["content"]):
                name = path.rsplit("/", 1)[-1]
                raw = io.BytesIO(bytes(content))
                if name.endswith(".zstd") or name.endswith(".zst"):
                    import zstandard

                    raw = zstandard.ZstdDecompressor().stream_reader(raw)
                elif "." in name.split("_")[-1] and not name.endswith(".inprogress"):
                    raise ValueError(f"unsupported event-log codec: {name}")
                app = name.split("_", 2)[-1].split(".")[0] if name.startswith("events_") else name.split(".")[0]
                for line in io.TextIOWrapper(raw, encoding="utf-8"):
                    if marker is None or marker in line:
                        apps.append(app)
                        lines.append(line.rstrip("\n"))
            yield pd.DataFrame({"app": apps, "line": lines}, columns=["app", "line"])

    return lines_of


def read_event_lines(spark: SparkSession, path: str, marker: str | None = None) -> DataFrame:
    """``app, line`` of every application logged under ``path``.

    Handles single-file and rolling logs, plain or zstd-compressed; files are
    decompressed on executors, one task per file (a rolling log caps file
    size). ``marker`` keeps only lines containing it.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .where(~F.regexp_extract("path", r"([^/]+)$", 1).rlike(r"^(appstatus_|\.)"))
        .select("path", "content")
    )
    return files.mapInPandas(_event_lines(marker), _LINE_SCHEMA)


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """``app, line`` of event logs kept as a table of lines."""
    return spark.read.parquet(path).select(F.col("app_id").alias("app"), "line")


def _parsed(lines: DataFrame, schema: str) -> DataFrame:
    """Event fields of each line; a line cut off by a crash has none and matches no event."""
    return lines.select("app", F.from_json("line", schema).alias("e")).select("app", "e.*")


def statements_of(lines: DataFrame) -> DataFrame:
    """Statement log rebuilt from event-log lines (``app, line``).

    Each root SQL execution is one statement: its description (the run tag
    set with ``setJobDescription``) becomes ``query_tag``, its start and end
    events give the times. A statement with an error or without an end, as a
    crashed application leaves it, is a ``FAIL``. Nested executions (a table
    write logs several) belong to their root. Event logs know no compute pool
    or load, so those columns are NULL. One shuffle brings a statement's two
    events together.
    """
    events = _parsed(lines.where(F.col("line").contains(SQL_EVENT)), _EVENT_SCHEMA)
    is_start = F.col("Event").endswith("SparkListenerSQLExecutionStart")
    is_end = F.col("Event").endswith("SparkListenerSQLExecutionEnd")
    is_root = F.col("rootExecutionId").isNull() | (F.col("rootExecutionId") == F.col("executionId"))
    start = F.struct("time", "description", F.col("physicalPlanDescription").alias("text"))
    pairs = (
        events.where(is_end | (is_start & is_root))
        .groupBy("app", "executionId")
        .agg(
            F.any_value(F.when(is_start, start), F.lit(True)).alias("s"),
            F.any_value(F.when(is_end, F.struct("time", "errorMessage")), F.lit(True)).alias("e"),
        )
        .where(F.col("s").isNotNull())
    )
    epoch = F.expr(EPOCH_NTZ)
    succeeded = F.col("e").isNotNull() & (F.coalesce("e.errorMessage", F.lit("")) == "")
    return pairs.select(
        F.concat_ws(":", "app", "executionId").alias("query_id"),
        F.col("s.text").alias("query_text"),
        F.col("s.description").alias("query_tag"),
        F.when(succeeded, "SUCCESS").otherwise("FAIL").alias("execution_status"),
        F.timestamp_add("MILLISECOND", F.col("s.time"), epoch).alias("start_time"),
        F.timestamp_add("MILLISECOND", F.col("e.time"), epoch).alias("end_time"),
        (F.col("e.time") - F.col("s.time")).alias("total_elapsed_time"),
        F.lit(None).cast("string").alias("warehouse_name"),
        F.lit(None).cast("bigint").alias("query_load_percent"),
    )


def query_log_from_event_log(spark: SparkSession, path: str, application: str | None = None) -> DataFrame:
    """Statement log of the Spark event-log files under ``path``.

    The log must be written with ``spark.eventLog.enabled`` from session start.
    """
    lines = read_event_lines(spark, path, marker=SQL_EVENT)
    return statements_of(lines if application is None else lines.where(F.col("app") == F.lit(application)))


def statement_usage(lines: DataFrame) -> DataFrame:
    """``query_id, tasks, run_ms, input_bytes, output_bytes, shuffle_bytes`` of statements that ran tasks.

    Tasks are summed by stage before anything else, so the joins that lead
    from stage to job, execution and statement see one row per stage. A
    stage that several jobs list ran for the first of them. Failed tasks count.
    """

    def events(name: str) -> DataFrame:
        return _parsed(lines.where(F.col("line").contains(name)), _TASK_SCHEMA).where(F.col("Event").endswith(name))

    metrics = {
        "run_ms": "Executor Run Time",
        "input_bytes": "Input Metrics.Bytes Read",
        "output_bytes": "Output Metrics.Bytes Written",
        "shuffle_bytes": "Shuffle Write Metrics.Shuffle Bytes Written",
    }

    def metric(path: str) -> Column:
        value = F.col("Task Metrics")
        for member in path.split("."):
            value = value.getField(member)
        return F.coalesce(value, F.lit(0))

    stages = (
        events("SparkListenerTaskEnd")
        .groupBy("app", F.col("Stage ID").alias("stage"))
        .agg(F.count(F.lit(1)).alias("tasks"), *(F.sum(metric(m)).alias(name) for name, m in metrics.items()))
    )
    execution = F.col("Properties").getField("spark.sql.execution.id").try_cast("bigint")
    owners = (
        events("SparkListenerJobStart")
        .select("app", F.explode("Stage IDs").alias("stage"), F.struct(F.col("Job ID"), execution.alias("execution")).alias("job"))
        .groupBy("app", "stage")
        .agg(F.min("job").getField("execution").alias("execution"))
    )
    roots = events("SparkListenerSQLExecutionStart").select(
        "app", F.col("executionId").alias("execution"), F.coalesce("rootExecutionId", "executionId").alias("root")
    )
    return (
        stages.join(owners, ["app", "stage"])
        .join(roots, ["app", "execution"])
        .groupBy(F.concat_ws(":", "app", "root").alias("query_id"))
        .agg(*(F.sum(c).alias(c) for c in ("tasks", *metrics)))
    )
