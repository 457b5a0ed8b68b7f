"""Small pieces of Arrow batches, so that a task holds little text at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_chunks(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of text, or one longer text, each."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(length, dtype="i8") // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, text: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return pc.fill_null(batch[text], "").to_pylist()
