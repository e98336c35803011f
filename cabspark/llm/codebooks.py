"""Short codes for embedding vectors: each part of a vector becomes the nearest entry of a codebook.

The codebooks come from Lloyd's algorithm with active entries. A part keeps the entry it
is assigned to and its exact distance. If that entry stayed where it was in the last
update, no other unmoved entry can have come closer, so the part is compared with the
moved entries alone; a part whose entry moved is compared with all. Either way the
lowest of equally near entries wins, and the result is that of a full comparison.

Every round writes the parts' entries and distances with the vectors, and replaces the
table of the round before. Each batch adds up its parts by entry, so only these sums
are shuffled, and the codebooks alone reach the driver.

Rows: vectors that are null, or hold a null or non-finite component, have no code and no
row in the result. Neither have vectors whose length no PARTS equal parts make up, or which
differs from that of the smallest id. With fewer vectors than ENTRIES the codebooks are
shorter. Null ids sort last, rows that share an id each have a code, and null labels are
one label. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.llm.tables import Stored
from cabspark.llm.vectors import lists, matrix, scaled, usable

PARTS = 8
ENTRIES = 16
UPDATES = 6
SCALE = 4096

ASSIGNED = "vec_id long, label int, vector array<int>, entry array<int>, distance array<long>, sums array<long>"
CODES = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"


@dataclass
class Codebooks:
    """Entries by part, entry and position, and which of them the last update moved."""

    entries: np.ndarray
    moved: np.ndarray

    def updated(self, sums: np.ndarray, counts: np.ndarray) -> Codebooks:
        """Each entry at the mean of its parts, rounded down; unused ones stay."""
        used = counts > 0
        entries = np.where(used[..., None], sums // np.maximum(counts, 1)[..., None], self.entries)
        return Codebooks(entries, (entries != self.entries).any(axis=2))

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part to every entry."""
    return np.square(parts[:, None, :] - entries[None, :, :]).sum(axis=2)


def nearest(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> None:
    """Bring the entry and distance of every part up to date, in place, after some entries have moved.

    An entry below 0 stands for a part not assigned yet.
    """
    rescan = np.flatnonzero((entry < 0) | moved[entry])
    if len(rescan):
        d = distances(parts[rescan], entries)
        entry[rescan] = d.argmin(axis=1)
        distance[rescan] = d.min(axis=1)
    others = np.ones(len(parts), bool)
    others[rescan] = False
    rest, active = np.flatnonzero(others), np.flatnonzero(moved)
    if len(rest) and len(active):
        d = distances(parts[rest], entries[active])
        best, closest = active[d.argmin(axis=1)], d.min(axis=1)
        wins = (closest < distance[rest]) | ((closest == distance[rest]) & (best < entry[rest]))
        entry[rest[wins]], distance[rest[wins]] = best[wins], closest[wins]


def assigner(books: Codebooks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assigns every part of a batch; the batch's last row also carries its sums and counts by entry."""
    n_parts, n_entries, width = books.entries.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            parts = matrix(batch["vector"]).reshape(len(batch), n_parts, width)
            entry, distance = matrix(batch["entry"]), matrix(batch["distance"])
            totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
            for p in range(n_parts):
                nearest(parts[:, p], books.entries[p], books.moved[p], entry[:, p], distance[:, p])
                np.add.at(totals[p, :, :width], entry[:, p], parts[:, p])
                totals[p, :, width] = np.bincount(entry[:, p], minlength=n_entries)
            sums = pa.array([None] * (len(batch) - 1) + [totals.ravel()], pa.list_(pa.int64()))
            columns = [batch["vec_id"], batch["label"], batch["vector"], lists(entry.astype(np.int32)), lists(distance), sums]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector", "entry", "distance", "sums"])

    return assign


def first_codebooks(vectors: DataFrame) -> Codebooks | None:
    """The parts of the vectors with the smallest ids, or nothing if there is no vector."""
    order = [F.col("vec_id").asc_nulls_last(), "vector"]
    if (first := vectors.orderBy(*order).first()) is None:
        return None
    alike = vectors.where(F.size("vector") == len(first["vector"]))
    rows = np.array([r["vector"] for r in alike.orderBy(*order).limit(ENTRIES).collect()], np.int64)
    entries = rows.reshape(len(rows), PARTS, -1).transpose(1, 0, 2)
    return Codebooks(entries, np.ones(entries.shape[:2], bool))


def batch_sums(assigned: DataFrame, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """Componentwise sums and counts of the parts of every entry."""
    n_parts, n_entries, width = books.entries.shape
    by_place = assigned.where(F.col("sums").isNotNull()).select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s"))
    totals = np.zeros(n_parts * n_entries * (width + 1), np.int64)
    for r in by_place.collect():  # as many rows as the codebooks have numbers
        totals[r["pos"]] = r["s"]
    totals = totals.reshape(n_parts, n_entries, width + 1)
    return totals[..., :width], totals[..., width]


def compress(embeddings: DataFrame) -> tuple[DataFrame, Codebooks | None]:
    """Every usable vector's entries and distances by part, and the codebooks they refer to."""
    spark = embeddings.sparkSession
    vectors = embeddings.where(usable(F.col("embedding")) & (F.size("embedding") % PARTS == 0)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"), scaled(F.col("embedding"), SCALE).alias("vector")
    )
    if (books := first_codebooks(vectors)) is None:
        return spark.createDataFrame([], ASSIGNED), None
    none_yet = [F.array_repeat(F.lit(-1), PARTS).alias("entry"), F.array_repeat(F.lit(0).cast("long"), PARTS).alias("distance")]
    start = vectors.where(F.size("vector") == books.entries.shape[0] * books.entries.shape[2]).select("*", *none_yet)
    step = Stored(start.mapInArrow(assigner(books), ASSIGNED), "codes")
    for _ in range(UPDATES):
        books = books.updated(*batch_sums(step.table, books))
        after = Stored(step.table.drop("sums").mapInArrow(assigner(books), ASSIGNED), "codes")
        step.remove()
        step = after
    return step.table, books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and squared error of every vector, with the summed error of its label."""
    assigned, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    if books is None:
        return spark.createDataFrame([], CODES)
    digits = F.transform("entry", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0"))
    total = F.aggregate("distance", F.lit(0).cast("long"), lambda a, d: a + d)
    codes = assigned.select("vec_id", "label", F.array_join(digits, "").alias("code"), total.alias("error"))
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )
