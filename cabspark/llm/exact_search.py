"""The most similar vectors of every query, found exactly by scanning rough cells first.

A block of vectors is stored twice: exactly, and with each component cut down to one of
256 cells between the block's least and greatest value of it. The cells give an upper
and a lower bound of a vector's inner product with a query. Vectors are then read
exactly, the highest upper bound first, until no bound left reaches the query's k-th best
score; so the result is that of comparing all vectors.

Queries meet all other vectors in blocks: a pair of blocks is one row, and a task keeps
the best of each query over the blocks that it sees.

Rows: vectors that are null, or hold a null or non-finite component, take no part, and
neither do rows without an id, which no result could name. Vectors of different lengths
are not compared. A query is never matched with rows of its own id; queries that
share an id each have a result. Other rows count one by one, repeated or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabspark.llm.tables import saved
from cabspark.llm.vectors import matrix, scaled, usable

SCALE = 256
CELLS = 256
BLOCK_ROWS = 8192
QUERY_ROWS = 512
READ_AT_ONCE = 16

BLOCK = "block long, width long, ids binary, vectors binary, cells binary, low binary, step binary"
FOUND = "block long, place int, query_id long, vec_id long, score long"


def cells_of(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of every component, and the least value and size of the cells by position."""
    low = vectors.min(axis=0)
    step = (vectors.max(axis=0) - low) // CELLS + 1
    return ((vectors - low) // step).astype(np.uint8), low, step


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """``id, vector`` rows packed into blocks of at most ``rows`` vectors of one length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            widths = batch["vector"].value_lengths().to_numpy()
            for width in np.unique(widths):
                alike = batch.filter(pa.array(widths == width))
                for at in range(0, len(alike), rows):
                    some = alike.slice(at, rows)
                    exact = matrix(some["vector"])
                    cells, low, step = cells_of(exact)
                    arrays = (some["id"].to_numpy(), exact.astype(np.int32), cells, low, step)
                    row = [number, int(width), *(a.tobytes() for a in arrays)]
                    names = ["block", "width", "ids", "vectors", "cells", "low", "step"]
                    yield pa.RecordBatch.from_pylist([dict(zip(names, row))])
                    number += 1

    return vectors.repartition(max(1, -(-vectors.count() // rows))).mapInArrow(pack, BLOCK)


class Best:
    """The k best scores of each query of one block so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        """Take in some scores (a row for each of ``queries``)."""
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        found = np.concatenate([self.found[queries], found], axis=1)
        order = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.found[queries] = np.take_along_axis(found, order, axis=1)


def search(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, low, step, best: Best) -> None:
    """Take the best of one block of vectors into ``best``."""
    # Doubles hold these whole numbers exactly. A component is its cell's least value and 0 to step - 1 more.
    q = queries.astype(np.float64)
    least = q @ (low + cells * step).astype(np.float64).T
    upper = least + (np.maximum(q, 0) @ (step - 1))[:, None]
    own = best.ids[:, None] == ids[None, :]
    upper[own] = -np.inf
    enough = best.scores[:, -1].copy()
    if len(ids) > best.k and np.isinf(enough).any():  # no k results yet: k lower bounds are as good
        lower = least + (np.minimum(q, 0) @ (step - 1))[:, None]
        lower[own] = -np.inf
        enough = np.maximum(enough, np.partition(lower, -best.k, axis=1)[:, -best.k])
    query, at = np.nonzero((upper >= enough[:, None]) & ~own)
    bound = upper[query, at]
    order = np.lexsort((-bound, query))
    query, at, bound = query[order], at[order], bound[order]
    while len(query):
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        place = np.arange(len(query)) - np.repeat(starts, np.diff(starts, append=len(query)))
        now = place < READ_AT_ONCE
        of, row = np.unique(query[now], return_inverse=True)
        scores = np.full((len(of), READ_AT_ONCE), -np.inf)
        found = np.full(scores.shape, np.iinfo(np.int64).max)
        scores[row, place[now]] = np.einsum("ij,ij->i", queries[query[now]], vectors[at[now]])
        found[row, place[now]] = ids[at[now]]
        best.add(of, scores, found)
        left = ~now & (bound >= best.scores[query, -1])
        query, at, bound = query[left], at[left], bound[left]


def searcher(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, Best] = {}
        for pair in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            if pair["width"] != pair["q_width"]:
                continue
            as_rows = lambda name, kind: np.frombuffer(pair[name], kind).reshape(-1, pair["width"])
            whole = lambda name: np.frombuffer(pair[name], np.int64)
            own = best.setdefault(pair["q_block"], Best(whole("q_ids"), k))
            queries, vectors = as_rows("q_vectors", np.int32).astype(np.int64), as_rows("vectors", np.int32).astype(np.int64)
            search(queries, whole("ids"), vectors, as_rows("cells", np.uint8), whole("low"), whole("step"), own)
        for block, own in best.items():
            place, rank = np.nonzero(np.isfinite(own.scores))
            columns = {
                "block": np.full(len(place), block),
                "place": place.astype(np.int32),
                "query_id": own.ids[place],
                "vec_id": own.found[place, rank],
                "score": own.scores[place, rank].astype(np.int64),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def most_similar(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest inner products of every query row with the other rows."""
    vectors = embeddings.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    named = [F.col("vec_id").cast("long").alias("id"), scaled(F.col("embedding"), SCALE).alias("vector")]
    stored = saved(blocks(vectors.select(*named), BLOCK_ROWS), "vector-blocks")
    queries = saved(blocks(vectors.where(is_query).select(*named), QUERY_ROWS), "query-blocks")
    queries = queries.select(*(F.col(c).alias(f"q_{c}") for c in ("block", "width", "ids", "vectors")))
    found = stored.drop("block").crossJoin(queries).mapInArrow(searcher(k), FOUND)
    best_first = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most similar to every fiftieth one."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return most_similar(embeddings, F.col("vec_id") % 50 == 0)
