"""Find training documents that hold benchmark passages, verbatim, edited or paraphrased.

1. Seeds: every run of four words of a test item. Each training text is looked
   through for seeds once; around its hits it gives up a passage a little longer
   than the item. However common a seed is, every passage counts: the seeds left in an
   edited copy are just those that other copies of the item make common.
2. Bound: a passage scores no more than the item has words that stand in it. Passages
   that can't reach the limit, such as stock phrases alone, end here.
3. Smith-Waterman alignment of the passage with the item, word by word: +1 for a
   match, -1 for a changed, added or missing word. The score over the item's length
   says how much of the item is there; 1 is a verbatim copy.

An item of which at most a fifth of the words are changed keeps a run of four words
if it has 12 words or more, so the seeds find it. Items of fewer than four words
have one seed: all their words.

Rows: null or empty texts and items match nothing. Repeated items are each reported.
Repeated rows of a document give one row per item, with the best score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.llm.tables import id_of, saved

WORD = re.compile(r"\w+")
SEED_WORDS = 4
ITEMS_AT_ONCE = 20_000

PASSAGES = "doc_id long, item_id long, start int, words array<string>"
ALIGNED = "doc_id long, item_id long, score double, start int, end int"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def seeds_of(words: list[str]) -> list[tuple[str, ...]]:
    n = min(SEED_WORDS, len(words))
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)] if n else []


class SeedIndex:
    """Where each seed stands in the items of one block."""

    def __init__(self, items: list[tuple[int, list[str]]]):
        self.words = dict(items)
        self.places: dict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
        for item, words in items:
            for at, seed in enumerate(seeds_of(words)):
                self.places[seed].append((item, at))
        self.vocabulary = {w for seed in self.places for w in seed}
        self.sizes = sorted({len(s) for s in self.places}, reverse=True)

    def passages(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Item, and first and last (exclusive) word of a passage around its seeds."""
        known = np.fromiter(map(self.vocabulary.__contains__, words), bool, len(words))
        hits: dict[int, list[int]] = defaultdict(list)
        for n in self.sizes:
            if len(words) < n:
                continue
            runs = np.lib.stride_tricks.sliding_window_view(known, n).all(axis=1)
            for i in np.flatnonzero(runs).tolist():
                for item, at in self.places.get(tuple(words[i : i + n]), ()):
                    hits[item].append(i - at)
        for item, found in hits.items():
            length = len(self.words[item])
            slack = length // 4 + 2
            found.sort()
            first = last = found[0]
            for start in [*found, 1 << 60]:
                if start - last > slack:
                    yield item, max(0, first - slack), min(len(words), last + length + slack)
                    first = start
                last = start

    def can_reach(self, least: float, item: int, passage: list[str]) -> bool:
        """Whether enough of the item's words stand in the passage, in whatever order."""
        words = self.words[item]
        return sum(map(set(passage).__contains__, words)) / len(words) >= least


def align(passage: list[str], item: list[str]) -> tuple[int, int, int]:
    """Smith-Waterman over words: the best score, and first and last (exclusive) passage word of it."""

    def best(a: list[str], b: list[str]) -> tuple[int, int]:
        ids = {w: i for i, w in enumerate(b)}
        a_ids, steps = np.array([ids.get(w, -1) for w in a]), np.arange(len(a) + 1)
        row, top, end = np.zeros(len(a) + 1, np.int64), 0, 0
        for w in b:
            new = np.maximum(row - 1, 0)
            new[1:] = np.maximum(new[1:], row[:-1] + np.where(a_ids == ids[w], 1, -1))
            row = np.maximum.accumulate(new + steps) - steps
            if (high := int(row.max())) > top:
                top, end = high, int(row.argmax())
        return top, end

    score, end = best(passage, item)
    _, back = best(passage[:end][::-1], item[::-1])
    return score, end - back, end


def passages(docs: DataFrame, items: list[tuple[int, list[str]]], least: float) -> DataFrame:
    """Passages of all documents that share a seed with one of ``items`` and may score ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SeedIndex(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = words_of(text.as_py())
                for item, a, b in index.passages(words):
                    if index.can_reach(least, item, words[a:b]):
                        rows.append((doc_id.as_py(), item, a, words[a:b]))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "item_id", "start", "words"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look, PASSAGES)


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents and the items they hold: score of the best passage, and its first and last word.

    Items are worked through in blocks of ``ITEMS_AT_ONCE``, so what each task holds of
    the benchmark is bounded however large it grows.
    """
    spark = docs.sparkSession
    items = saved(
        benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null and item_id is not null"), "items"
    )
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    out = None
    for b in range(blocks):
        rows = [(r.item_id, words_of(r.text)) for r in items.where(block == b).toLocalIterator()]
        # A repeated id may stand for different texts: each gets a number of its own.
        texts = dict(enumerate(w for _, w in rows if w))
        names = dict(enumerate(i for i, w in rows if w))
        found = passages(docs, list(texts.items()), least)
        shared = spark.sparkContext.broadcast((texts, names))

        def score(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            texts, names = shared.value
            for rows in batches:
                done = []
                for r in rows.itertuples(index=False):
                    got, a, b = align(list(r.words), texts[r.item_id])
                    share = got / len(texts[r.item_id])
                    if share >= least:
                        done.append((r.doc_id, names[r.item_id], share, r.start + a, r.start + b))
                yield pd.DataFrame(done, columns=["doc_id", "item_id", "score", "start", "end"])

        # Common passages come in by the thousand from few tasks: deal them out before aligning.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spread = found.repartition(tasks, "doc_id", "start")
        scored = spread.mapInPandas(score, ALIGNED)
        out = scored if out is None else out.unionAll(scored)
    best = F.max(F.struct("score", (-F.col("start")).alias("early"), "end")).alias("best")
    return (
        out.groupBy("doc_id", "item_id")
        .agg(best)
        .select(
            "doc_id",
            "item_id",
            "best.score",
            (-F.col("best.early")).alias("start_word"),
            F.col("best.end").alias("end_word"),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the corpus that hold a benchmark item, one row for each such pair."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = contaminated(docs.select(id_of(docs).alias("doc_id"), "text"), benchmark)
    leaks = saved(leaks.select(F.col("doc_id").alias("leaked_id")).distinct(), "leaked-documents")
    return docs.join(leaks, id_of(docs) == leaks["leaked_id"], "left_anti")
