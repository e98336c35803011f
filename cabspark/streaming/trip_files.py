"""Trip files processed once as they arrive, surviving stops and restarts.

The stream is Spark's file source over the arrival folder, read through the
``binaryFile`` format with only the ``path`` column selected (file contents
are never loaded by the stream itself). The source's checkpoint log records
which files each micro-batch took, so after a restart every file is in
exactly one batch. Each batch then reads its files with the drifting-layout
reader (one scan per footer schema) and writes its output under a folder
named by the batch id with overwrite, so a batch Spark re-runs after a
failure replaces its own output instead of adding to it.

Running aggregates (passengers per month, heat-map cells) are written the same way: each
batch leaves its own sums, and reading the table adds them up. The total equals the batch job
over the same files whatever the arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.operators.enrich import enrich_trips
from cabspark.operators.geo import heatmap_by_year
from cabspark.operators.reports import passengers_by_month
from cabspark.operators.unify import WIDE_COLUMNS, unify_trips, unify_trips_wide
from cabspark.sources.files import join_path
from cabspark.sources.trips import read_trip_files

# The file source forgets, and skips, files much older than the newest one it has seen. Files
# may arrive with any time stamp, so nothing is ever old enough.
ANY_AGE = "36500d"
BATCH_COLUMN = "batch_id"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def arriving_files(spark: SparkSession, source: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Streaming DataFrame of newly arrived file paths under ``source`` (a folder or glob)."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", pattern)
    reader = reader.option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(source).select("path")


def _run(stream: DataFrame, batch: Callable[[DataFrame, int], None], checkpoint: str, continuous: bool):
    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", join_path(checkpoint, "files"))
    if continuous:
        return writer.trigger(processingTime="1 minute").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _batch_paths(batch_df: DataFrame) -> list[str]:
    # The paths of one micro-batch: bounded by maxFilesPerTrigger.
    return [r["path"] for r in batch_df.collect()]


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(join_path(folder, f"{BATCH_COLUMN}={batch_id:09d}"))


def ingest_new_trip_files(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files: int | None = 64,
    continuous: bool = False,
):
    """Append each newly arrived trip file once to the wide trip table at ``table``.

    Returns the streaming query (already finished unless ``continuous``).
    """

    def batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = _batch_paths(batch_df)
        if paths:
            _write_batch(unify_trips_wide(read_trip_files(spark, paths)).select(*WIDE_COLUMNS), table, batch_id)

    return _run(arriving_files(spark, source, pattern, max_files), batch, checkpoint, continuous)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The wide trip table an ingest stream appended to."""
    return spark.read.parquet(table).select(*WIDE_COLUMNS)


def stream_passengers_by_month(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    max_files: int | None = 64,
    continuous: bool = False,
):
    """Keep passengers per file month current in ``table`` as trip files arrive."""

    def batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = _batch_paths(batch_df)
        if paths:
            _write_batch(passengers_by_month(unify_trips(read_trip_files(spark, paths))), table, batch_id)

    return _run(arriving_files(spark, source, pattern, max_files), batch, checkpoint, continuous)


def read_passengers_by_month(spark: SparkSession, table: str) -> DataFrame:
    """``start_date, passengers`` over all batches that a stream has written."""
    return _totals(spark, table, ("start_date",), "passengers")


def stream_heatmap_counts(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    table: str,
    checkpoint: str,
    cell: float = 0.01,
    pattern: str = "*.parquet",
    max_files: int | None = 64,
    continuous: bool = False,
    zone_rows: int | None = None,
):
    """Keep per-year pickup cell counts current in ``table`` as trip files arrive.

    Rows count for their own pickup year however late their file arrives.
    ``zones`` is the zone table the rows are enriched against; ``zone_rows``,
    its known row count, spares a size check in every micro-batch.
    """

    def batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = _batch_paths(batch_df)
        if paths:
            enriched = enrich_trips(unify_trips(read_trip_files(spark, paths)), zones, zone_rows=zone_rows)
            _write_batch(heatmap_by_year(enriched, cell), table, batch_id)

    return _run(arriving_files(spark, source, pattern, max_files), batch, checkpoint, continuous)


def read_heatmap_counts(spark: SparkSession, table: str) -> DataFrame:
    """``year, cell_x, cell_y, intensity`` over all batches that a stream has written."""
    return _totals(spark, table, ("year", "cell_x", "cell_y"), "intensity")


def _totals(spark: SparkSession, table: str, keys: Sequence[str], value: str) -> DataFrame:
    return spark.read.parquet(table).groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))
