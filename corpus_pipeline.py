"""From raw documents to token files: filter, deduplicate, decontaminate, mix, tokenise.

Each stage takes all that the one before kept, as a table read from Parquet, so a run
survives lost executors and each stage can be looked at. All but the last return documents
with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabspark.llm import decontaminate, mixture, simhash, token_files, toxicity
from cabspark.llm.tables import new_folder, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents by target weights, once for each epoch they train in."""
    return mixture.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files, as an index of documents."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return token_files.token_index(docs, new_folder(spark, "tokens"), tokenizer)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
