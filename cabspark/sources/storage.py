"""Object-store listings and the fleet ranges the file fetcher works from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUCKET_COLUMNS = ("key", "size_bytes", "last_modified", "etag", "storage_class")
FLEET_COLUMNS = ("fleet", "first_month", "last_month", "base_url", "key_prefix")


def read_bucket_listing(spark: SparkSession, path: str) -> DataFrame:
    """``key, size_bytes, last_modified, etag, storage_class`` of stored objects."""
    return spark.read.parquet(path).select(*BUCKET_COLUMNS)


def read_fleet_ranges(spark: SparkSession, path: str) -> DataFrame:
    """``fleet, first_month, last_month, base_url, key_prefix`` per fleet."""
    return spark.read.parquet(path).select(*FLEET_COLUMNS)
