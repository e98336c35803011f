"""Staging areas: private copies of the monthly trip files, each under its own name.

A source is either a monthly file (or a folder of them), copied byte for byte, or a table that
bundles many of them and names each row's file. A bundle is taken apart: one shuffle by
file name gives every file one writer, which streams its rows to one Parquet file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.session import side_by_side
from cabspark.sources.files import altered_files, copy_files, join_path, list_files, remove_folder
from cabspark.sources.trips import FILE_NAME, read_trip_files


class StagingError(OSError):
    """A staged file is missing, incomplete or altered."""


def split_bundle(bundle: DataFrame, folder: str) -> DataFrame:
    """Write the rows of each ``file_name`` to one Parquet file under ``folder``: ``path, file_name``."""
    bundle.repartition(F.col(FILE_NAME)).write.partitionBy(FILE_NAME).option("maxRecordsPerFile", 0).parquet(folder)
    names = F.regexp_extract("path", f"/{FILE_NAME}=([^/]+)/", 1)
    return list_files(bundle.sparkSession, folder).select("path", F.url_decode(names).alias(FILE_NAME))


def stage_trip_files(
    spark: SparkSession, sources: Sequence[str], area: str, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Copy every source file into the folder ``area``, new for this run; ``file_name, size_bytes, sha256`` of each copy.

    ``save`` writes the outcomes as a table, which makes each copy once, and returns it.
    """
    tables = {source: spark.read.parquet(source) for source in sources}
    parts = {source: f"{area}-parts-{n}" for n, (source, t) in enumerate(tables.items()) if FILE_NAME in t.columns}
    split = side_by_side(spark, {source: partial(split_bundle, tables[source], folder) for source, folder in parts.items()})
    listings = [files.withColumn("move", F.lit(True)) for files in split.values()]
    for source in (s for s in sources if s not in parts):
        whole = list_files(spark, source).select("path", F.regexp_extract("path", "([^/]+)$", 1).alias(FILE_NAME))
        listings.append(whole.withColumn("move", F.lit(False)))
    copies = save(copy_files(spark, reduce(DataFrame.unionAll, listings), area))
    for folder in parts.values():
        remove_folder(folder)
    failed = copies.where("status != 'copied'").limit(5).collect()
    if failed:
        raise StagingError(f"not staged: {[(r['file_name'], r['status']) for r in failed]}")
    return copies.select(FILE_NAME, "size_bytes", "sha256")


def read_staged(spark: SparkSession, area: str, copies: DataFrame) -> list[DataFrame]:
    """The layouts of all staged files, once their checksums have proved right."""
    altered = [r[FILE_NAME] for r in altered_files(copies, area).limit(5).collect()]
    if altered:
        raise StagingError(f"staged files have changed: {altered}")
    return read_trip_files(spark, area)
