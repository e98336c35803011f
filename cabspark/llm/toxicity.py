"""Toxicity by multiple-instance learning.

Only whole documents carry labels, yet what makes one toxic is a sentence or two.
Each sentence gets its own probability from the words in it, and a document is
toxic if any sentence is (noisy-or): ``1 - prod(1 - p_sentence)``. Training
follows the gradient through that product, so document labels teach a sentence
model, which then also locates the offending sentences.

Rows: a null or empty text has no sentence and scores 0. Labels that are null are
not learned from; without any labelled text every score is 0. Repeated rows are
scored alike, each on its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
PREFIXES = range(3, 8)
CACHED_WORDS = 300_000

SCORED = "score double, sentences array<struct<start:int,end:int,score:double>>"


def features(word: str) -> list[str]:
    """The word and its beginnings, which inflected and compound forms share."""
    return [word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)]


class WordWeights(dict):
    """Weight of a word: the sum over its features, remembered for up to CACHED_WORDS words."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.heads = {f.removesuffix("$")[: PREFIXES[0]] for f in weights}

    def __missing__(self, word: str) -> float:
        known = word[: PREFIXES[0]] in self.heads
        total = sum(self.weights.get(f, 0.0) for f in features(word)) if known else 0.0
        if len(self) < CACHED_WORDS:
            self[word] = total
        return total


@dataclass
class SentenceModel:
    """A bias and a weight for each feature that matters; every other feature weighs 0."""

    bias: float = -math.inf
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None, words: WordWeights, locate: float = 0.5) -> tuple[float, list[dict]]:
        """Probability that the text is toxic, and its sentences with at least ``locate``."""
        clean, found = 0.0, []
        for m in SENTENCE.finditer(text or ""):
            z = self.bias + sum(map(words.__getitem__, set(WORD.findall(m[0].lower()))))
            clean -= max(z, 0.0) + math.log1p(math.exp(-abs(z)))
            if z > -20 and (p := 1 / (1 + math.exp(-z))) >= locate:
                found.append({"start": m.start(), "end": m.end(), "score": p})
        return -math.expm1(clean), found


def train(
    texts: list[str], labels: list[int], min_docs: int = 3, l1: float = 2e-4, steps: int = 120, rate: float = 0.4
) -> SentenceModel:
    """Fit sentence weights to document labels by proximal AdaGrad on the noisy-or likelihood."""
    if not texts:
        return SentenceModel()
    names: dict[str, int] = {}
    feats: list[np.ndarray] = []
    owner: list[int] = []
    held: list[np.ndarray] = []  # each document's different features
    for d, text in enumerate(texts):
        first = len(feats)
        for m in SENTENCE.finditer(text):
            words = set(WORD.findall(m[0].lower()))
            ids = [names.setdefault(f, len(names)) for w in words for f in features(w)]
            feats.append(np.asarray(ids, np.int32))
            owner.append(d)
        held.append(np.unique(np.concatenate([np.empty(0, np.int32), *feats[first:]])))
    known = np.bincount(np.concatenate(held), minlength=len(names)) >= min_docs
    held.clear()
    sentence_doc = np.asarray(owner, np.int32)
    feat = np.concatenate([*feats, np.empty(0, np.int32)])
    sent = np.repeat(np.arange(len(feats), dtype=np.int32), [len(f) for f in feats])
    del feats
    kept = [f for f, k in zip(names, known, strict=True) if k]
    names.clear()
    keep = known[feat]
    feat, sent = (np.cumsum(known) - 1).astype(np.int32)[feat[keep]], sent[keep]
    y = np.asarray(labels, bool)
    w, seen = np.zeros(int(known.sum())), np.full(int(known.sum()), 1e-8)
    bias, bias_seen = -6.0, 1e-8
    for _ in range(steps):
        z = bias + np.bincount(sent, w[feat], len(sentence_doc))
        p = 1 / (1 + np.exp(-z))
        total = np.bincount(sentence_doc, np.logaddexp(0, z), len(texts))
        pull = np.where(y, -1 / np.maximum(np.expm1(np.minimum(total, 50)), 1e-6), 1.0) / len(texts)
        grad = p * pull[sentence_doc]
        g, gb = np.bincount(feat, grad[sent], len(w)), grad.sum()
        seen += g * g
        bias_seen += gb * gb
        step = rate / np.sqrt(seen)
        w -= step * g
        w = np.sign(w) * np.maximum(np.abs(w) - step * l1, 0)
        bias -= rate / math.sqrt(bias_seen) * gb
    return SentenceModel(float(bias), {kept[i]: float(w[i]) for i in np.flatnonzero(w)})


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> SentenceModel:
    """Train on labelled documents; of more than about ``max_documents``, a uniform draw by hashed id.

    The bound is the sample that one model is fitted on; it is the only thing
    here that doesn't see every row.
    """
    labels = labels.select("doc_id", F.col("toxic").alias("label")).where("label is not null")
    n = labels.count()
    rate = min(1.0, max_documents / max(n, 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) < int(rate * 1_000_000))
    rows = (
        docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("text", "label")
    ).toPandas()
    return train(rows["text"].tolist(), rows["label"].tolist())


def scorer(spark: SparkSession, model: SentenceModel):
    """A column function: text → struct of the document's score and its offending sentences."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(SCORED)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        words = WordWeights(model.weights)
        for texts in batches:
            yield pd.DataFrame([model.score(t, words) for t in texts], columns=["score", "sentences"])

    return score


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether the id's CRC-32, as text, falls into one of ``folds`` parts."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; every fifth one by id hash is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit(docs, labels.where(~in_fold("doc_id", 5, 0)))
    scored = docs.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), scorer(spark, model)("text").alias("s"))
    return scored.select(
        "doc_id", "held_out", "s.score", (F.col("s.score") >= 0.5).cast("int").alias("predicted"), "s.sentences"
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays under one half, with all their columns."""
    score = scorer(docs.sparkSession, fit(docs, labels))
    return docs.where(score("text")["score"] < 0.5)
