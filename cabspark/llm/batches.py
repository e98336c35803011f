"""Columns of texts in Arrow batches, as bytes and in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and the bounds of each (one more than texts)."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    every = np.frombuffer(data or b"", np.uint8)
    return every[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch in pieces with at most ``limit`` bytes of text each, or one text if it is longer."""
    at, bounds = 0, text_bytes(batch[column])[1] if len(batch) else ()
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
