"""Quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model reads words and pairs of words. Every pair of all trusted text is counted, so the
model grows with the text. Its tables are dealt out by the words' hashes, and no task holds
more than its share of them.

A text's log-probability is a sum over its words and pairs: ``gain``, what the model knows of
a pair beyond its second word, and ``bow``, what a word leaves for words not seen after it.
What the model doesn't know adds nothing. So texts are scored by one join: each block of
documents asks once for every different word and pair, with the places of the documents that
hold it.

Numbers by the million travel packed: one row holds all that a block has for one bucket of
hashes, as arrays of bytes. Text, counts and questions each take more disk than the documents,
so they are dealt out in parts, one after the other, and each part's shuffles are freed.

Words are lower-cased; a punctuation mark is a word, and so is each character of scripts
written without spaces. Texts start and end with a mark of their own.

A document stays if its perplexity is at most the given quantile of trusted documents in
its language, or of all trusted documents if its language has hardly any. Every fifth trusted
document by id hash sets these quantiles and isn't learned from, as the model flatters
text that it has seen.

Rows: null and empty texts have no perplexity and don't stay. A null language is one of
its own. Without trusted text there is no model: perplexity is null and everything with
text stays. Repeated rows are each judged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from cabspark.llm.tables import Stored, saved

FEWEST = 4
BYTES_AT_ONCE = 4_000_000
ROWS_AT_ONCE = 1_000_000
PARTS, PART_BYTES = 8, 16_000_000
LEAST_BITS, BUCKET_BYTES = 6, 64_000_000
# Scores travel as whole numbers of this size: finer than 32-bit floats, and their sums are exact in any order.
STEP = 2.0**-25
START, END = np.uint64(1 << 40), np.uint64(2 << 40)
ALONE = r"([^\pL\pM\pN\s]|[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of bounded size, each of fewer than 2 ** 16 rows."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    part = size // BYTES_AT_ONCE + np.arange(len(size)) // 60_000
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
    for a, b in zip(edges, edges[1:], strict=False):
        if a < b:
            yield batch.slice(a, b - a)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def words_in(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text with its end; the text and hash of every word and mark; and which of them follow another."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), ALONE, r" \1 ")
    split = pc.utf8_split_whitespace(spaced)
    of, words = pc.list_parent_indices(split), pc.list_flatten(split)
    there = pc.not_equal(words, "")
    of, words = of.filter(there).to_numpy().astype(np.int64), words.filter(there).dictionary_encode()
    hashes = np.array([xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
    n = np.bincount(of, minlength=len(texts))
    first = np.cumsum(n + 2) - n - 2
    seq = np.full(len(of) + 2 * len(texts), END)
    seq[first] = START
    seq[np.arange(len(of)) + 2 * of + 1] = hashes[words.indices.to_numpy()]
    follows = np.ones(len(seq), bool)
    follows[first] = False
    return n + 1, np.repeat(np.arange(len(texts), dtype="<u2"), n + 2), seq, np.flatnonzero(follows)


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Rows of packed values, without a second copy of the whole batch."""
    return zip(*((v.as_py() for v in c) for c in batch.columns), strict=True)


def changes(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The values between each two bounds as bytes."""
    offsets = (bounds * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def buckets(key: np.ndarray, bits: int) -> tuple[pa.Array, np.ndarray]:
    """The different buckets of sorted hashes, by their first bits, and the bounds of each."""
    bucket = (key >> np.uint64(64 - bits)).astype(np.int32)
    starts = changes(bucket)
    return pa.array(bucket[starts]), np.r_[starts, len(key)]


# Within a bucket, the 48 bits after the bucket's own tell hashes apart, and keep their order: it has a few million at most.
SHORT = np.dtype("V6")


def short(key: np.ndarray, bits: int) -> np.ndarray:
    key = key << np.uint64(bits) >> np.uint64(16)
    return np.ascontiguousarray(key.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).reshape(-1).view(SHORT)


def long(data: bytes) -> np.ndarray:
    key = np.zeros((len(data) // 6, 8), np.uint8)
    key[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return key.reshape(-1).view("<u8")


def counted(history: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different pairs in order, with their sums of ``n``."""
    order = np.lexsort((word, history))
    history, word = history[order], word[order]
    starts = np.flatnonzero(np.r_[True, (history[1:] != history[:-1]) | (word[1:] != word[:-1])])
    return history[starts], word[starts], np.add.reduceat(n[order], starts)


def count_pairs(docs: DataFrame, bits: int = LEAST_BITS) -> DataFrame:
    """Pairs of words in each block of texts, packed by the first word's bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                _, _, seq, at = words_in(block["text"])
                history, word, n = counted(seq[at - 1], seq[at], np.ones(len(at), np.int64))
                bucket, bounds = buckets(history, bits)
                columns = [bucket, *(packed(c, bounds) for c in (history, word, n.astype("<u4")))]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "history", "word", "n"])

    return docs.select("text").mapInArrow(count, "bucket int, history binary, word binary, n binary")


def add_pairs(pieces: DataFrame) -> DataFrame:
    """Every different pair, as ``history`` and ``word``, with its occurrences ``n``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> tuple[np.ndarray, ...]:
            return counted(*(np.concatenate(c) for c in zip(*held, strict=True)))

        def rows() -> pa.RecordBatch:
            history, word, n = summed()
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (history, word, n)], names=["history", "word", "n"])

        held, at, new, most = [], None, 0, ROWS_AT_ONCE
        for batch in batches:
            for bucket, history, word, n in rows_of(batch):
                if bucket != at and held:
                    yield rows()
                    held, new, most = [], 0, ROWS_AT_ONCE
                at = bucket
                held.append((np.frombuffer(history, "<u8"), np.frombuffer(word, "<u8"), np.frombuffer(n, "<u4").astype(np.int64)))
                new += len(held[-1][0])
                if new > most:  # blocks share many pairs after a common word
                    held = [summed()]
                    new, most = 0, max(ROWS_AT_ONCE, len(held[0][0]))
        if held:
            yield rows()

    return pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(add, "history long, word long, n long")


def count_runs(docs: DataFrame) -> DataFrame:
    """Every pair of words of the texts, by hash, with its occurrences ``n``."""
    return add_pairs(count_pairs(docs))


def discount(counts: DataFrame) -> Column:
    """The three discounts of modified Kneser-Ney, from how many runs occur once to four times."""
    seen = {int(r["n"]): r["runs"] for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("runs")).collect()}
    n = [float(seen.get(i, 0)) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    d = [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.05), i + 0.95) if n[i] else (i + 1) * 0.5 for i in range(3)]
    return F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])


def keys(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of pairs, or of single words where ``word`` is 0."""
    history, word = history.view(np.uint64), word.view(np.uint64)
    return np.where(word == 0, history, mixed(history, word))


@F.pandas_udf(LongType())
def key_of(history: pd.Series, word: pd.Series) -> pd.Series:
    return pd.Series(keys(history.to_numpy(), word.to_numpy()).view(np.int64))


def estimates(counts: DataFrame) -> tuple[DataFrame, float]:
    """``key``, ``gain`` and ``bow`` of every word and pair, and the log-probability of an unknown word.

    ``history`` and ``word`` are a pair's words, or a word and 0. Rows chosen by ``history`` are worked out without the others.
    """
    # A word counts as often as there are different words before it.
    words = saved(counts.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    words = words.withColumn("off", discount(words))
    total, off, different = words.agg(F.sum("n"), F.sum("off"), F.count("*")).first()
    unknown = off / total / (different + 1)
    p = words.select("word", ((F.col("n") - F.col("off")) / total + unknown).alias("p"))
    pairs = counts.withColumn("off", discount(counts))
    spare = pairs.groupBy("history").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("spare"))
    spare = saved(spare, "word-endings")
    none = F.lit(0.0)
    gain, bow = F.coalesce(F.log("p") - math.log(unknown), none), F.coalesce(F.log("spare"), none)
    single = p.withColumnRenamed("word", "history").join(spare, "history", "full")
    single = single.select("history", F.lit(0).cast("long").alias("word"), gain.alias("gain"), bow.alias("bow"))
    backed = F.col("spare") * F.col("p")
    gain = F.log(((F.col("n") - F.col("off")) / F.col("total") + backed) / backed)
    double = pairs.join(spare, "history").join(p, "word")
    double = double.select("history", "word", gain.alias("gain"), none.alias("bow"))
    return single.unionAll(double).withColumn("key", key_of("history", "word")), math.log(unknown)


QUESTION = "bucket int, block long, keys binary, times binary, data binary"


def pack_model(model: DataFrame, bits: int) -> DataFrame:
    """What each word and pair adds to a text's score, packed by bucket."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            key, score = (np.concatenate(c) for c in zip(*held, strict=True))
            order = np.argsort(key)
            key = key[order]
            bucket, bounds = buckets(key, bits)
            nulls = [pa.nulls(len(bucket), t) for t in (pa.int64(), pa.binary())]
            columns = [bucket, nulls[0], packed(short(key, bits), bounds), nulls[1], packed(score[order], bounds)]
            return pa.RecordBatch.from_arrays(columns, names=["bucket", "block", "keys", "times", "data"])

        held, n = [], 0
        for batch in batches:
            held.append((keys(batch["history"].to_numpy(), batch["word"].to_numpy()), np.rint(batch["score"].to_numpy() / STEP).astype("<i4")))
            n += len(batch)
            if n > ROWS_AT_ONCE:
                yield rows()
                held, n = [], 0
        if n:
            yield rows()

    return model.select("history", "word", (F.col("gain") + F.col("bow")).alias("score")).mapInArrow(pack, QUESTION)


def perplexities(docs: DataFrame, model: DataFrame, unknown: float, bits: int) -> DataFrame:
    """``doc_id``, ``lang`` and ``perplexity`` of every row, null if its text is empty; ``model`` is packed."""
    names = ["bucket", "block", "keys", "times", "data"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in blocks(batch):
                n, text, seq, at = words_in(block["text"])
                empty = ~pc.fill_null(pc.greater(pc.binary_length(block["text"]), 0), False).to_numpy(zero_copy_only=False)
                about = pa.RecordBatch.from_arrays([block["doc_id"], block["lang"], pa.array(n, pa.int64(), mask=empty)], names=["doc_id", "lang", "words"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, about.schema) as out:
                    out.write_batch(about)
                row = [pa.array([number % (1 << bits)], pa.int32()), pa.array([number]), *(pa.nulls(1, pa.binary()),) * 2, pa.array([sink.getvalue().to_pybytes()])]
                yield pa.RecordBatch.from_arrays(row, names=names)
                key, text = np.r_[seq, mixed(seq[at - 1], seq[at])], np.r_[text, text[at]]
                order = np.argsort(key)
                key, text = key[order], text[order]
                starts = changes(key)
                bucket, bounds = buckets(key[starts], bits)
                times = np.diff(np.r_[starts, len(key)]).astype("<u4")
                columns = [packed(short(key[starts], bits), bounds), packed(times, bounds), packed(text, np.r_[starts, len(key)][bounds])]
                yield pa.RecordBatch.from_arrays([bucket, pa.array(np.full(len(bucket), number)), *columns], names=names)
                number += 1

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, known = None, []
        for batch in batches:
            found = []
            for bucket, block, asked, times, data in rows_of(batch):
                if bucket != at:
                    at, known = bucket, []
                if block is None:
                    known.append((long(asked), np.frombuffer(data, "<i4")))
                    continue
                if asked is None:
                    found.append((block, None, data))
                    continue
                if len(known) != 1:
                    key, score = (np.concatenate(c) for c in zip(*known, strict=True)) if known else (np.zeros(1, np.uint64), np.zeros(1))
                    order = np.argsort(key)
                    known = [(key[order], score[order])]
                key, score = known[0]
                asked = long(asked)
                place = np.minimum(np.searchsorted(key, asked), len(key) - 1)
                adds = np.where(key[place] == asked, score[place], 0.0)
                total = np.bincount(np.frombuffer(data, "<u2"), np.repeat(adds, np.frombuffer(times, "<u4")))
                some = np.flatnonzero(total)
                found.append((block, some.astype("<u2").tobytes(), total[some].astype("<f8").tobytes()))
            if found:
                types = (pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=["block", "places", "data"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about, score = None, None
        for batch in batches:
            for _, places, data in rows_of(batch):
                if places is not None:
                    score[np.frombuffer(places, "<u2")] += np.frombuffer(data, "<f8")
                    continue
                if about is not None:
                    yield pa.RecordBatch.from_arrays([*about.columns, pa.array(score * STEP)], names=[*about.schema.names, "score"])
                about = pa.ipc.open_stream(data).read_next_batch()
                score = np.zeros(len(about))
        if about is not None:
            yield pa.RecordBatch.from_arrays([*about.columns, pa.array(score * STEP)], names=[*about.schema.names, "score"])

    # Nulls sort first: a bucket's part of the model before the questions, and what a block's documents are before the answers.
    asked = docs.select("doc_id", "text", "lang").mapInArrow(ask, QUESTION).unionAll(model)
    answers = asked.repartition("bucket").sortWithinPartitions("bucket", "block").mapInArrow(answer, "block long, places binary, data binary")
    rows = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, words long, score double"
    scored = answers.repartition("block").sortWithinPartitions("block", "places").mapInArrow(add, rows)
    return scored.select("doc_id", "lang", F.exp(-(F.col("score") / F.col("words") + unknown)).alias("perplexity"))


def limit(quantile: float) -> Column:
    """The ``quantile`` of a group's perplexities, estimated also from few of them; null for fewer than FEWEST.

    Few documents hardly show a high quantile. What they do tell is a bound that, were the logarithms normal, would lie
    below the quantile in one case of twenty only. The more documents there are, the more the observed quantile counts.
    """
    log, n = F.log("perplexity"), F.count("perplexity")
    observed = F.log(F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)))
    z, sure = NormalDist().inv_cdf(quantile), NormalDist().inv_cdf(0.95)
    low, middle, high = (F.log(F.percentile_approx("perplexity", F.lit(q), F.lit(10_000))) for q in (0.25, 0.5, 0.75))
    spread = (high - low) / (2 * NormalDist().inv_cdf(0.75))  # odd texts far off don't widen it
    a, b = 1 - sure**2 / (2 * (n - 1)), z**2 - sure**2 / n
    bound = middle + (z + F.sqrt(z**2 - a * b)) / a * spread
    weight = n / (n + 1 / (1 - quantile))  # as many documents as it takes for one to exceed the quantile count half
    return F.when(n >= FEWEST, F.exp(weight * observed + (1 - weight) * F.greatest(observed, bound)))


def quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` of every row; ``trusted`` has the ids to learn from."""
    docs = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    trusted = saved(trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(True)), "trusted")
    set_aside = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(5)) == 0
    # Trusted ids grow with the corpus, so they are never broadcast: the plan is the same at every size.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(LEAST_BITS, (size // BUCKET_BYTES).bit_length())
    parts = range(min(PARTS, 1 + size // PART_BYTES))
    part_of = lambda *columns: F.pmod(F.xxhash64(*columns, F.lit("part")), F.lit(len(parts)))

    texts = docs.where(~set_aside).where("text != ''")
    pieces = [Stored(count_pairs(texts.where(part_of("doc_id") == i).join(trusted.hint("merge"), "doc_id"), bits), "pairs") for i in parts]
    every = reduce(DataFrame.unionAll, [p.table for p in pieces])
    runs = [Stored(add_pairs(every.where(part_of("bucket") == i)), "runs") for i in parts]
    for used in pieces:
        used.remove()
    counts = reduce(DataFrame.unionAll, [r.table for r in runs])
    if counts.isEmpty():
        kept = F.coalesce(F.length("text") > 0, F.lit(False)).alias("kept")
        return docs.select("doc_id", "lang", *(F.lit(None).cast("double").alias(c) for c in ("perplexity", "threshold")), kept)
    model, unknown = estimates(counts)
    known = [Stored(pack_model(model.where(part_of("history") == i), bits), "model") for i in parts]
    for used in runs:
        used.remove()
    model = reduce(DataFrame.unionAll, [k.table for k in known])
    scored = [saved(perplexities(docs.where(part_of("doc_id") == i), model, unknown, bits), "perplexities") for i in parts]
    for used in known:
        used.remove()
    scored = reduce(DataFrame.unionAll, scored)
    good = scored.join(trusted, "doc_id").where(set_aside).where("perplexity is not null")
    limits = saved(good.groupBy(F.col("lang").alias("of")).agg(limit(quantile).alias("own")), "thresholds")
    everyone = good.agg(limit(quantile)).first()[0]
    threshold = F.coalesce("own", F.lit(everyone), F.lit(float("inf"))).alias("threshold")
    judged = scored.join(limits, scored["lang"].eqNullSafe(limits["of"]), "left").select("doc_id", "lang", "perplexity", threshold)
    return judged.withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the text labelled as good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality(spark.read.parquet(f"{data_dir}/documents.parquet"), labels.where("quality = 1"))
