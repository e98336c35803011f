"""Near-duplicate documents by SimHash, found by ball hashing that meets in the middle.

Fingerprints within ``radius`` bits of each other should meet without comparing all
pairs. Two that differ in 2r bits share a neighbour at r flips from either, so each
fingerprint emits every variant within r flips and equal variants meet. For an odd
radius of 2r + 1 the bits fall into blocks, and there is one set of variants for each
block, which leaves that block out: differing fingerprints differ in some block, so
without it at most 2r bits are left. Colliding fingerprints are compared in full.

Rows: texts without words (null ones too) have fingerprint zero and are linked like
any other. Rows with equal fingerprints are one group before anything is shuffled by
variant, so copies add no pairs. Rows that share a ``doc_id`` are one document. Null
ids get a fingerprint but neither name a group nor hold one together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cabspark.llm.components import components
from cabspark.llm.tables import id_of, saved

SEED = 42
WORDS_AT_ONCE = 100_000
EVERY_OTHER_BIT = 0x5555555555555555


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bits set in more than half of the shingles' hashes, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [tuple(words)]
    join, ones, n, part = b" ".join, np.zeros(64, np.int64), 0, []

    def add(part: list[int]) -> None:
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        np.add(ones, bits.sum(axis=0, dtype=np.int64), out=ones)

    for s in shingles:
        part.append(xxh64_intdigest(join(s), SEED))
        if len(part) == WORDS_AT_ONCE:
            add(part)
            n, part = n + len(part), []
    if part:
        add(part)
    n += len(part)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` of every row."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fps, pa.int64())], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(take, "doc_id long, fp long")


def variant_masks(radius: int) -> list[tuple[int, np.ndarray]]:
    """For each block left out: the bits kept, and every flip of up to half the radius among them."""
    if radius % 2 == 0:
        blocks = [0]
    else:
        edges = np.linspace(0, 64, max(2, radius) + 1).round().astype(int)
        blocks = [sum(1 << int(b) for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    out = []
    for left_out in blocks:
        bits = [1 << b for b in range(64) if not left_out >> b & 1]
        flips = [sum(c) for k in range(radius // 2 + 1) for c in combinations(bits, k)]
        out.append((~left_out & (2**64 - 1), np.array(flips, np.uint64)))
    return out


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between ids whose fingerprints differ in up to ``radius`` bits.

    ``prints`` has one row per fingerprint: ``fp`` and ``id``. The links hold every
    group together; pairs that others already connect may be missing.
    """
    masks = variant_masks(radius)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                some = batch.slice(at, 4096)
                fps = some["fp"].to_numpy().view(np.uint64)
                for kept, flips in masks:
                    variants = ((fps & np.uint64(kept))[:, None] ^ flips).ravel().view(np.int64)
                    fp, owner = (np.repeat(some[c].to_numpy(), len(flips)) for c in ("fp", "id"))
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (variants, fp, owner))], names=["variant", "fp", "id"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            rows = None if batch is None else np.stack([batch[c].to_numpy() for c in ("variant", "fp", "id")])
            if rest is not None:
                rows = rest if rows is None else np.concatenate([rest, rows], axis=1)
            if rows is None or not rows.shape[1]:
                continue
            starts = np.flatnonzero(np.r_[True, np.diff(rows[0]) != 0])
            if batch is not None:  # the last group may go on
                rest, rows, starts = rows[:, starts[-1] :], rows[:, : starts[-1]], starts[:-1]
            sizes = np.diff(np.r_[starts, rows.shape[1]])
            pairs = [
                pair
                for s, n in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True)
                for pair in join_group(rows[1, s : s + n].view(np.uint64), rows[2, s : s + n], radius)
            ]
            if pairs:
                a, b = np.concatenate(pairs, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    # Variants of different blocks may be equal by chance; comparing in full settles those too.
    variants = prints.mapInArrow(emit, "variant long, fp long, id long")
    # Half of the flips leave every other bit as it is, so a fingerprint's variants travel in runs, which
    # compress well however many partitions there are.
    dealt = variants.repartition(F.col("variant").bitwiseAND(EVERY_OTHER_BIT)).sortWithinPartitions("variant")
    return dealt.mapInArrow(meet, "a long, b long").where("a != b").distinct()


def join_group(fps: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Links that join all fingerprints of one variant that are within the radius, through any of the group.

    Each step takes the first fingerprint left and everything it reaches directly, and
    goes on from those: each is compared with what is left and linked once.
    """
    left = np.arange(len(fps))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(fps[left] ^ fps[at]) <= radius
            if near.any():
                found, left = left[near], left[~near]
                yield np.stack([np.full(len(found), ids[at]), ids[found]])
                queue.extend(found.tolist())


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest id that links lead to, for every row."""
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct")
    groups = components(links(distinct, radius))
    named = distinct.join(groups, "id", "left").select("fp", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "fp", "left").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, up to three bits apart."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest id of every group, with all its columns.

    Documents without an id come after all others; equal ones are one.
    """
    nameless = docs.where("doc_id IS NULL").dropDuplicates(["text"])
    docs = docs.where("doc_id IS NOT NULL").unionAll(nameless)
    dropped = near_duplicates(docs.select(id_of(docs).alias("doc_id"), "text"), shingle, radius).where("doc_id != component_id")
    dropped = saved(dropped.select(F.col("doc_id").alias("dropped_id")).distinct(), "near-duplicates")
    # Dropped ids grow with the corpus, so they are never broadcast: the plan is the same at every size.
    return docs.join(dropped.hint("merge"), id_of(docs) == dropped["dropped_id"], "left_anti")
