"""Groups of rows inside the Arrow batches of one sorted partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold every group of equal ``key`` whole; memory is bounded by a batch and the largest group."""
    held: list[pa.RecordBatch] = []  # rows of one key, which may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or held and held[0].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def group_borders(keys: np.ndarray) -> np.ndarray:
    """First positions of the groups of equal neighbours in ``keys``, and the length of ``keys``."""
    return np.r_[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]), len(keys)] if len(keys) else np.zeros(1, int)
