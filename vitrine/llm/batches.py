"""Arrow batches cut to a size that Python can hold as objects."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 1 << 20


def by_text_size(batches: Iterable[pa.RecordBatch], limit: int = TEXT_BYTES,
                 column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``column``; a longer text comes alone.

    Words as Python objects take many times the room of the text itself, so work that
    splits texts needs small batches, however many rows Spark sends at once.
    """
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = [0, *(np.flatnonzero(np.diff(ends // limit)) + 1).tolist(), batch.num_rows]
            for first, last in zip(cuts, cuts[1:]):
                yield batch.slice(first, last - first)
