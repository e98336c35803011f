"""Documents rearranged for training a model to fill in the middle.

A text is cut at two places between its units (a run of letters, or any other
character) into prefix, middle and suffix, and written with markers as
``<P>prefix<S>suffix<M>middle`` (form ``psm``) or ``<S>suffix<P>prefix<M>middle``
(form ``spm``). Some texts stay as they are (form ``plain``).

All texts of a batch are moved at once, as one array of bytes. Three pieces a text have
one displacement each; noting its changes in a difference array and adding them up
gives the displacement of every byte, and one scatter builds all outputs. Restoring
finds the pieces between the markers and gathers the bytes back in the same way.

Cuts and forms depend on ``seed`` and ``doc_id`` alone, so any run gives the same output.

Rows: null and empty texts, and texts that hold a marker themselves, stay plain. A null
id draws like an empty one, rows that share an id draw alike, and an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.llm.batches import slices, text_bytes

MARKERS = {"P": b"<P>", "S": b"<S>", "M": b"<M>"}
BYTES_AT_ONCE = 2_000_000
ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def as_texts(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def displacements(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Where every byte goes, if the pieces that begin at ``starts`` (ascending) are shifted by ``shifts``."""
    changes = np.zeros(size + 1, np.int64)
    np.add.at(changes, starts.ravel(), np.diff(shifts.ravel(), prepend=0))
    return np.arange(size) + np.cumsum(changes[:-1])


def marker_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all markers that lie within one text, and the number of that text."""
    inner = np.isin(data[1:-1], np.frombuffer("".join(MARKERS).encode(), np.uint8))
    places = np.flatnonzero((data[:-2] == ord("<")) & inner & (data[2:] == ord(">")))
    text = np.searchsorted(bounds, places, "right") - 1
    whole = places + 3 <= bounds[text + 1]
    return places[whole], text[whole]


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every unit, with the end of the data last, and the number of units before each text."""
    letter = (data | 32) - np.uint8(ord("a")) < 26
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    places = np.flatnonzero(starts)
    return np.append(places, len(data)), np.searchsorted(places, bounds)


def arrange(texts: pa.StringArray, draws: np.ndarray, plain_from: int, spm_below: int) -> dict:
    """Outputs of some texts; ``draws`` has four whole numbers for each."""
    data, bounds = text_bytes(texts)
    units, before = unit_starts(data, bounds)
    n = np.diff(before)
    cuts = units[before[:-1, None] + np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)]
    begin, end = bounds[:-1], bounds[1:]
    plain = (n == 0) | (draws[:, 2] % 100 >= plain_from)
    plain[marker_places(data, bounds)[1]] = True
    spm = ~plain & (draws[:, 3] % 100 < spm_below)

    prefix, middle, suffix = cuts[:, 0] - begin, cuts[:, 1] - cuts[:, 0], end - cuts[:, 1]
    out = np.concatenate([[0], np.cumsum(end - begin + np.where(plain, 0, 9))])
    first = out[:-1]
    # Where each piece goes; its marker stands right before it.
    to_prefix = first + np.where(spm, suffix + 6, 3)
    to_suffix = first + np.where(spm, 3, prefix + 6)
    to_middle = first + prefix + suffix + 9
    targets = np.stack([to_prefix, to_middle, to_suffix], axis=1)
    starts = np.stack([begin, cuts[:, 0], cuts[:, 1]], axis=1)
    shifts = np.where(plain[:, None], (first - begin)[:, None], targets - starts)

    output = np.empty(out[-1], np.uint8)
    output[displacements(starts, shifts, len(data))] = data
    for marker, at in (("P", to_prefix), ("M", to_middle), ("S", to_suffix)):
        output[at[~plain, None] + np.arange(-3, 0)] = np.frombuffer(MARKERS[marker], np.uint8)

    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return {
        "n": n,
        "form": pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm")), pa.string()),
        "prefix_chars": pa.array(chars[cuts[:, 0]] - chars[begin], mask=plain),
        "middle_chars": pa.array(chars[cuts[:, 1]] - chars[cuts[:, 0]], mask=plain),
        "output": as_texts(output, out),
    }


def restore(outputs: pa.StringArray, forms: np.ndarray) -> pa.StringArray:
    """The texts that some outputs were made from."""
    data, bounds = text_bytes(outputs)
    moved = forms != "plain"
    places, text = marker_places(data, bounds)
    first, second, third = places[moved[text]].reshape(-1, 3).T  # each moved text has its three markers only
    spm = forms[moved] == "spm"
    begin, end = bounds[:-1], bounds[1:]
    a, b = second - first - 3, third - second - 3  # lengths of the first two pieces
    prefix, suffix = np.where(spm, b, a), np.where(spm, a, b)

    back = np.concatenate([[0], np.cumsum(end - begin - np.where(moved, 9, 0))])
    starts = np.repeat(back[:-1, None], 3, axis=1)
    sources = np.repeat(begin[:, None], 3, axis=1)
    starts[moved, 1] += prefix
    starts[moved, 2] = back[1:][moved] - suffix
    sources[moved] = np.stack([np.where(spm, second, first), third, np.where(spm, first, second)], axis=1) + 3
    return as_texts(data[displacements(starts, sources - starts, back[-1])], back)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_from: int = 90, spm_below: int = 20) -> DataFrame:
    """Every document's output, form, number of units, and characters of its prefix and middle.

    Of 100 texts, those from ``plain_from`` on stay plain; of the others, ``spm_below``
    in 100 have their suffix first.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *draws)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (part for batch in batches for part in slices(batch, "text", BYTES_AT_ONCE)):
            drawn = np.stack([some[f"draw{i}"].to_numpy() for i in range(4)], axis=1)
            yield pa.RecordBatch.from_pydict({"doc_id": some["doc_id"]} | arrange(some["text"], drawn, plain_from, spm_below))

    return rows.mapInArrow(run, ARRANGED)


def with_restored(arranged: DataFrame) -> DataFrame:
    """Adds ``restored``, the text rebuilt from ``output`` and ``form`` alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (part for batch in batches for part in slices(batch, "output", BYTES_AT_ONCE)):
            texts = restore(some["output"], some["form"].to_numpy(zero_copy_only=False).astype(str))
            yield pa.RecordBatch.from_arrays([*some.columns, texts], [*some.schema.names, "restored"])

    return arranged.mapInArrow(run, f"{ARRANGED}, restored string")


def middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document arranged for filling in the middle, and of the text restored from it."""
    docs = with_restored(fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet")))
    digest = lambda c: F.sha2(c, 256).alias(f"{c}_sha256")
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output"), digest("restored"))
