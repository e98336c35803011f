"""Statement-log rows processed as they are exported, each statement once.

The log is read with Spark's file source under a fixed schema. Statements
exported twice are dropped by streaming de-duplication on ``query_id``, whose
seen-id state lives in the checkpoint, so copies arriving in different
micro-batches or after a restart still count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.functions.columns import seconds_between
from cabspark.operators.runlog import PARSED_COLUMNS, with_tag
from cabspark.sources.files import join_path
from cabspark.sources.logs import QUERY_LOG_SCHEMA
from cabspark.streaming.trip_files import ANY_AGE

RUN_COLUMNS = ("n_queries", "query_type", "real_duration_sec", "dag_timestamp", "first_start", "last_end")


def arriving_log_rows(
    spark: SparkSession, source: str, max_files: int | None = None, pattern: str = "*.parquet"
) -> DataFrame:
    """Streaming DataFrame of log rows from Parquet files arriving in folder ``source``."""
    reader = spark.readStream.schema(QUERY_LOG_SCHEMA).option("pathGlobFilter", pattern)
    reader = reader.option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def _finish(query, continuous: bool):
    if not continuous:
        query.awaitTermination()
    return query


def ingest_query_log(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    continuous: bool = False,
    pattern: str = "*.parquet",
):
    """Append each newly exported statement once, parsed, to the log table at ``table``.

    The Parquet file sink commits each micro-batch atomically through its own
    log, so a restart neither loses nor repeats output.
    """
    parsed = with_tag(arriving_log_rows(spark, source, max_files, pattern)).dropDuplicates(["query_id"]).select(*PARSED_COLUMNS)
    writer = (
        parsed.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", join_path(checkpoint, "ingest"))
        .outputMode("append")
    )
    writer = writer.trigger(processingTime="1 minute") if continuous else writer.trigger(availableNow=True)
    return _finish(writer.start(), continuous)


def stream_run_durations(
    spark: SparkSession,
    source: str,
    project: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    continuous: bool = False,
    pattern: str = "*.parquet",
):
    """Maintain per-run, per-type success counts and spans in ``out`` as log rows arrive.

    De-duplication and the per-run aggregates are both stateful streaming
    operators; the complete result (one row per run and type) is rewritten
    after each micro-batch, so a late retried branch updates its run's row.
    """
    rows = (
        with_tag(arriving_log_rows(spark, source, max_files, pattern))
        .where((F.col("project") == F.lit(project)) & (F.col("execution_status") == F.lit("SUCCESS")))
        .dropDuplicates(["query_id"])
    )
    runs = rows.groupBy("dag_timestamp", "type").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.select(
            "n_queries",
            F.col("type").alias("query_type"),
            seconds_between(F.col("first_start"), F.col("last_end")).alias("real_duration_sec"),
            "dag_timestamp",
            "first_start",
            "last_end",
        ).write.mode("overwrite").parquet(out)

    writer = (
        runs.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", join_path(checkpoint, "runs"))
    )
    writer = writer.trigger(processingTime="1 minute") if continuous else writer.trigger(availableNow=True)
    return _finish(writer.start(), continuous)
