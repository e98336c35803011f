"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Texts are lower-cased and everything but letters is a single space. Runs of one to three
characters are hashed to DIMENSIONS features; a feature's document frequency is counted
over every document that may be learned from. Weights are learned by FTRL-proximal with
an elastic-net penalty, which leaves most of them 0. A part of the sample is kept back to
fit the temperature that makes scores honest probabilities.

Rows: null texts and texts without a letter are ``und`` with score 0, as is everything if
there is nothing to learn from. Rows without a language are predicted, not learned from.
Repeated rows are each predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1 << 16
CHARS_AT_ONCE = 1_000_000
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each feature occurs in the text; None without a letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = letters()[points]
    if not is_letter.any():
        return None
    points = np.where(is_letter, points, 32)[np.r_[True, is_letter[1:] | is_letter[:-1]]].astype(np.uint32)
    points = np.r_[np.uint32(32), points, np.uint32(32)]
    counts = np.zeros(DIMENSIONS, np.int64)
    for at in range(0, len(points), CHARS_AT_ONCE):
        part = points[at : at + CHARS_AT_ONCE + 2]
        mixed = np.uint32(0)
        for n in range(3):
            mixed = (mixed[:-1] if n else mixed) * np.uint32(0x01000193) + part[n:] * np.uint32(0x9E3779B1) + np.uint32(n)
            new = mixed[: min(CHARS_AT_ONCE, len(points) - at - n)]
            counts += np.bincount((new ^ new >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(16), minlength=DIMENSIONS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # one row per feature
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        index = np.flatnonzero(counts)
        values = np.log1p(counts[index]) * self.idf[index]
        return index, values / max(np.sqrt((values**2).sum()), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or (counts := gram_counts(text)) is None:
            return UNKNOWN, 0.0
        index, values = self.features(counts)
        p = softmax((values @ self.weights[index] + self.bias) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    texts: list[str],
    languages: list[str],
    idf: np.ndarray,
    rate: float = 0.5,
    l1: float = 1e-3,
    l2: float = 1e-3,
    passes: int = 3,
) -> LanguageModel:
    """FTRL-proximal over the sample; every fifth text is kept back for the temperature."""
    names = sorted(set(languages))
    model = LanguageModel(names, idf, np.zeros((DIMENSIONS, len(names))), np.zeros(len(names)))
    rows = [(model.features(c), names.index(k)) for t, k in zip(texts, languages, strict=True) if (c := gram_counts(t)) is not None]
    if not rows:
        return LanguageModel([], idf, model.weights, model.bias)
    back = rows[::5] if len(rows) >= 50 else rows
    learn = [r for i, r in enumerate(rows) if i % 5] if len(rows) >= 50 else rows
    z, n = np.zeros((DIMENSIONS + 1, len(names))), np.zeros((DIMENSIONS + 1, len(names)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    for _ in range(passes):
        for (index, values), k in learn:
            index, values = np.r_[index, DIMENSIONS], np.r_[values, 1.0]  # the last one is the bias
            w = weights(z[index], n[index])
            error = softmax(values @ w)
            error[k] -= 1
            g = values[:, None] * error
            sigma = (np.sqrt(n[index] + g * g) - np.sqrt(n[index])) / rate
            z[index] += g - sigma * w
            n[index] += g * g
    both = weights(z, n)
    model.weights, model.bias = both[:-1], both[-1]
    logits = np.stack([values @ model.weights[index] + model.bias for (index, values), _ in back])
    truth = np.array([k for _, k in back])
    loss = lambda t: -np.log(np.maximum(softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).mean()
    model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    return model


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Smoothed idf of every feature over all of ``docs``; one count per feature reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(DIMENSIONS + 1, np.int64)  # the last one counts documents
        for batch in batches:
            for text in batch["text"]:
                if (c := gram_counts(text.as_py())) is not None:
                    found[:-1] += c > 0
                    found[-1] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(found[at])], names=["feature", "n"])

    rows = docs.select("text").mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(DIMENSIONS + 1)
    n[rows["feature"]] = rows["n"]
    return np.log((1 + n[-1]) / (1 + n[:-1])) + 1


def fit(docs: DataFrame, texts_per_language: int = 800) -> LanguageModel:
    """Learn from rows with a language. Weights are fitted on a uniform draw by hashed id of
    about ``texts_per_language`` rows of each; document frequencies cover every row.
    """
    docs = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().toLocalIterator()}
    chosen = F.lit(False)
    for lang, n in sizes.items():
        part = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000))
        chosen |= (F.col("lang") == lang) & (part < int(1_000_000 * min(1, texts_per_language / n)))
    rows = docs.where(chosen).orderBy(F.xxhash64("doc_id")).select("text", "lang").toPandas()
    return train(rows["text"].tolist(), rows["lang"].tolist(), inverse_frequencies(docs))


def predictor(spark: SparkSession, model: LanguageModel):
    """A column function: text → struct of language and score."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(map(shared.value.predict, texts), columns=["lang_pred", "score"])

    return predict


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; every fourth one by id hash is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    predict = predictor(spark, fit(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select("doc_id", "held_out", "p.*")
