"""Words and rolling hashes of whole Arrow text columns, computed with numpy over the UTF-8 bytes.

A word is a maximal run of bytes other than ASCII white space (space and \\x09 to \\x0D), so words never
split a character.  Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from flightcast.llm.storage import tidied_column

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
# Texts are hashed in slices of about this many bytes, so that the numpy arrays stay small.
SLICE_BYTES = 1 << 18

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE_SPACE)] = False
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWERED_VALUES = _BYTE_VALUES.copy()
_LOWERED_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, grown on demand."""
    global _powers
    if len(_powers[0]) < n:
        size = SLICE_BYTES + 1 if n <= SLICE_BYTES + 1 else 2 * n
        inverse = pow(_BASE, -1, 1 << 64)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
                        for base in (_BASE, inverse))
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    v = values ^ (values >> np.uint64(30))
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of every range ``values[start:end]``, from one running sum."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` consecutive values; element i covers words i to i + width - 1."""
    starts = np.arange(max(0, len(words) - width + 1))
    return _range_hashes(words, starts, starts + width)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's offsets into them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    before[borders], after[borders - 1] = False, False
    return np.flatnonzero(inside[1:-1] & ~before), np.flatnonzero(inside[1:-1] & ~after) + 1


def batch_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices with about ``size`` bytes of text in ``column``, or one longer text, each."""
    for start, end in _slices(text_bytes(batch.column(column))[1], size):
        yield batch.slice(start, end - start)


def _slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    start, n = 0, len(offsets) - 1
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, min(end, n)
        start = min(end, n)


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    data, offsets = text_bytes(texts)
    counts = [np.zeros(0, np.int64)]
    for a, b in _slices(offsets):
        own = offsets[a:b + 1] - offsets[a]
        starts, _ = _word_ranges(data[offsets[a]:offsets[b]], own)
        counts.append(np.diff(np.searchsorted(starts, own)))
    return np.concatenate(counts)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and each text's offsets into them.

    With ``lower``, A-Z count as a-z.
    """
    data, offsets = text_bytes(texts)
    table = _LOWERED_VALUES if lower else _BYTE_VALUES
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for a, b in _slices(offsets):
        part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        starts, ends = _word_ranges(part, own)
        hashes.append(_range_hashes(table[part], starts, ends))
        counts.append(np.diff(np.searchsorted(starts, own)))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


@F.arrow_udf(LongType())
@tidied_column
def word_count(texts: pa.Array) -> pa.Array:
    """Column function: number of words of each text, 0 for null."""
    return pa.array(word_counts(texts), pa.int64())
