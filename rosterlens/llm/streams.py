"""Reading sorted rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[pa.RecordBatch]:
    """The groups of a sorted stream: rows alike in the first ``columns`` columns, which hold integers."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy() for i in range(columns)])
        if held and tuple(keys[:, 0]) != last:
            yield pa.concat_batches(held)
            held = []
        last = tuple(keys[:, -1])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if held and start:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.concat_batches(held)
