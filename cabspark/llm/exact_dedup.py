"""Exact duplicates by merging sorted runs of digests in a tree.

Every partition starts with a run of its texts' digests. Runs meet in rounds as in a
hypercube: in round ``r`` the FAN_IN partitions whose numbers differ in digit ``r``
alone exchange what they hold, each taking the digests with its own digit, and merge.
Every merge keeps one entry per digest: the best row so far and the rows it stands for.
After the last round a digest is in one run. However many copies a text has, a merge
sees at most FAN_IN entries of it.

Texts are equal if they are without white space. An entry is matched by SHA-256, length
and a second hash, so a row never joins a group on one digest alone. Of equal texts the
longest original stays, then the smallest id.

Rows: null texts are empty and equal to other empty ones. Null ids sort before others.
Rows that share an id each count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FAN_IN = 16
ROUNDS = 2
ENTRY = ["digest", "n_bytes", "second"]


def digests(docs: DataFrame) -> DataFrame:
    """Every row's id, digest of the text without white space, and rank for staying (smallest first)."""
    text = F.coalesce("text", F.lit(""))
    bare = docs.select("doc_id", F.length(text).alias("n"), F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("bare"))
    return bare.select(
        "doc_id",
        F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.octet_length("bare").alias("n_bytes"),
        F.xxhash64("bare").alias("second"),
        F.struct((-F.col("n")).alias("shorter"), "doc_id").alias("best"),
    )


def merge_runs(entries: DataFrame) -> DataFrame:
    """One entry per digest with the best row and the number of rows, by FAN_IN-way merges."""
    partition = F.pmod(F.spark_partition_id(), F.lit(FAN_IN**ROUNDS)).cast("long")
    runs = entries.select(partition.alias("run"), *ENTRY, "best", F.lit(1).cast("long").alias("n_rows"))
    runs = runs.groupBy("run", *ENTRY).agg(F.min("best").alias("best"), F.sum("n_rows").alias("n_rows"))
    for r in range(ROUNDS):
        place = FAN_IN**r
        digit = F.floor(F.col("run") / place) % FAN_IN
        own = F.pmod(F.floor(F.col("second") / place), F.lit(FAN_IN))
        runs = runs.withColumn("run", F.col("run") + (own - digit) * place)
        runs = runs.groupBy("run", *ENTRY).agg(F.min("best").alias("best"), F.sum("n_rows").alias("n_rows"))
    return runs.drop("run")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row: the row of its group that stays, the group's size, and whether it is the one."""
    rows = digests(docs)
    groups = merge_runs(rows).withColumnRenamed("best", "keep")
    return rows.join(groups, ENTRY).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("n_rows").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep.doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal without white space."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
