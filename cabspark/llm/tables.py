"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.session import work_root
from cabspark.sources.files import remove_folder


def new_folder(spark, name: str) -> str:
    """A path under the shared work folder that no other run uses."""
    return f"{work_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the statements run inside go as soon as each statement ends."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)


class Stored:
    """A table written once, for as long as the run needs it.

    The plan that follows starts from files, so a lost executor costs a re-read
    and not a re-run, and Spark knows the table's size when it plans a join.
    """

    def __init__(self, df: DataFrame, name: str):
        self.path = new_folder(df.sparkSession, name)
        with freed_shuffles(df.sparkSession):
            df.write.parquet(self.path)
        self.table = df.sparkSession.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        """Delete the files, once everything read from them is written."""
        remove_folder(self.path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back; the result may be read for good."""
    return Stored(df, name).table


NAMELESS = 1 << 62


def id_of(docs: DataFrame) -> Column:
    """``doc_id``, or a number from the text's hash, above all ids, for a document without one."""
    from_text = F.xxhash64(docs["text"]).bitwiseAND(F.lit(NAMELESS - 1)).bitwiseOR(F.lit(NAMELESS))
    return F.coalesce(docs["doc_id"].cast("long"), from_text)
