"""Removal of passages that an earlier document already holds, word by word.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  Windows travel to the partition of their
*minimizer*, the smallest hash among their ``ANCHOR_WORDS``-word pieces: equal windows meet there, and so do most
neighbours, so a run of windows costs one row and its repeated part comes back as one interval.  Windows that a
document of the same input batch repeats are settled before the shuffle, which keeps a passage shared by a large part
of all documents from gathering in one task.  A shorter common passage gives many different windows with one minimizer;
these travel by their own hash instead.  Intervals of one document merge into maximal ones.

Hashes have 64 bits: among n different windows about n**2 / 2**65 pairs collide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcast.llm.storage import from_row, partitions_for_text, with_row
from flightcast.llm.words import batch_slices, rolling_hashes, word_hashes

ANCHOR_WORDS = 8
CHARS_PER_PARTITION = 48_000_000
# Texts whose common windows are settled together before the shuffle; a task needs about 20 times this memory.
SETTLED_BYTES = 8_000_000
# Minimizers of more windows than this do not decide where their windows go.
COMMON_WINDOWS = 500_000
# One row per run of windows: their hashes, or none where [start, end) is already known to repeat.
RUNS_TYPE = "anchor bigint, doc bigint, content bigint, start bigint, end bigint, windows binary"
REPEATS_TYPE = "doc bigint, content bigint, start bigint, end bigint"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima of blocks of that width."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _batch_runs(batch: pa.RecordBatch, width: int, common: np.ndarray) -> pa.RecordBatch:
    """Runs of windows by anchor: their minimizer, or the window's own hash if the minimizer is in ``common``."""
    docs = batch.column("doc").to_numpy(zero_copy_only=False)
    batch = batch.take(pa.array(np.argsort(docs, kind="stable")))
    docs, contents = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "content"))
    words, offsets = word_hashes(batch.column("text"))
    windows = rolling_hashes(words, width)
    anchors = sliding_minimum(rolling_hashes(words, ANCHOR_WORDS), width - ANCHOR_WORDS + 1)
    row = np.repeat(np.arange(len(docs)), np.diff(offsets))[:len(windows)]
    at = np.flatnonzero(np.arange(len(windows)) + width <= offsets[row + 1])
    windows, anchors, row = windows[at], anchors[at], row[at]
    if len(common):
        anchors = np.where(np.isin(anchors, common), windows, anchors)

    # Rows are in order of doc, so the first row of a window has its smallest doc in this batch.
    _, first, group = np.unique(windows, return_index=True, return_inverse=True)
    repeats = docs[row[first]][group] < docs[row]
    new_run = np.ones(len(at), bool)
    new_run[1:] = ((np.diff(at) != 1) | (row[1:] != row[:-1]) | (repeats[1:] != repeats[:-1])
                   | (~repeats[1:] & (anchors[1:] != anchors[:-1])))
    starts = np.flatnonzero(new_run)
    ends = np.r_[starts[1:], len(at)] if len(starts) else starts
    settled = repeats[starts]
    begin = at[starts] - offsets[row[starts]]
    payload = [None if known else windows[a:b].tobytes() for known, a, b in zip(settled, starts, ends)]
    return pa.RecordBatch.from_arrays([
        pa.array(anchors[starts].view(np.int64)), pa.array(docs[row[starts]]), pa.array(contents[row[starts]]),
        pa.array(begin), pa.array(begin + (ends - starts) + width - 1), pa.array(payload, pa.binary()),
    ], names=["anchor", "doc", "content", "start", "end", "windows"])


def _common_anchors(rows: DataFrame, width: int) -> np.ndarray:
    """Minimizers that more than ``COMMON_WINDOWS`` windows would follow into one task."""
    none = np.zeros(0, np.uint64)

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch, "text", SETTLED_BYTES):
                runs = _batch_runs(part, width, none)
                runs = runs.filter(runs.column("windows").is_valid())
                n = pc.divide(pc.binary_length(runs.column("windows")), 8).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([runs.column("anchor"), n], names=["anchor", "n"])

    found = rows.mapInArrow(counts, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
    found = found.where(F.col("n") > COMMON_WINDOWS).select("anchor").collect()
    return np.array([r["anchor"] for r in found], np.int64).view(np.uint64)


def _partition_repeats(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Intervals whose windows also start in a document with a smaller id, for one partition of runs."""
    open_runs = []
    names = ["doc", "content", "start", "end"]
    for batch in batches:
        settled = batch.column("windows").is_null()
        yield batch.filter(settled).select(names)
        open_runs.append(batch.filter(pc.invert(settled)))
    runs = pa.Table.from_batches(open_runs).combine_chunks() if open_runs else None
    if not runs:
        return
    docs, contents, start = (runs[c].to_numpy() for c in names[:3])
    windows = np.frombuffer(b"".join(runs["windows"].to_pylist()), np.uint64)
    lengths = runs["end"].to_numpy() - start - (width - 1)
    run = np.repeat(np.arange(len(docs), dtype=np.int32), lengths)
    order = np.argsort(windows)
    ordered = windows[order]
    groups = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    owners = docs[run[order]]
    smallest = np.repeat(np.minimum.reduceat(owners, groups), np.diff(np.r_[groups, len(order)]))
    repeats = np.zeros(len(windows), bool)
    repeats[order] = owners > smallest
    firsts = np.r_[0, np.cumsum(lengths)]
    borders = np.zeros(len(windows) + 1, bool)
    borders[firsts] = True
    change = np.r_[True, repeats[1:] != repeats[:-1]] | borders[:-1]
    begins = np.flatnonzero(change)
    ends = np.r_[begins[1:], len(windows)]
    begins, ends = begins[repeats[begins]], ends[repeats[begins]]
    own = run[begins]
    begin = start[own] + begins - firsts[own]
    yield pa.RecordBatch.from_arrays(
        [pa.array(docs[own]), pa.array(contents[own]), pa.array(begin), pa.array(begin + (ends - begins) + width - 1)],
        names=names)


def merged(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching intervals joined into maximal ones, in order."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(intervals):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((start, end))
    return result


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """(doc, content, start, end): word ranges of each text that documents with smaller ids also hold.

    ``content`` is the hash of the text, so that different texts under one id stay apart.  Rows without an id or
    text take no part.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.xxhash64(text).alias("content"),
                       F.col(text).alias("text")).where("doc is not null and text is not null")

    common = _common_anchors(rows, width)

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch, "text", SETTLED_BYTES):
                yield _batch_runs(part, width, common)

    def repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _partition_repeats(batches, width)

    parts = partitions_for_text(docs, text, CHARS_PER_PARTITION)
    return (rows.mapInArrow(runs, RUNS_TYPE).repartition(parts, "anchor").mapInArrow(repeats, REPEATS_TYPE))


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 50,
                              into: str = "passages") -> DataFrame:
    """``docs`` with a struct of ``words``, ``removed`` (word counts) and ``kept`` (the text without repeats).

    Each word covered by a window of ``width`` words that also starts in a document with a smaller id is removed;
    the remaining words are joined by single spaces.  A null text counts as having no words; a row without an id
    keeps all its words.  A column named ``into`` is replaced; all others and all rows stay.
    """
    cuts = (repeated_passages(docs, doc_id, text, width).groupBy("doc", "content")
            .agg(F.collect_set(F.struct("start", "end")).alias("cuts")))
    rows = with_row(docs, F.col(doc_id).cast("bigint").alias("doc"), F.xxhash64(text).alias("content"))

    @F.arrow_udf("struct<words:bigint,removed:bigint,kept:string>")
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        result = []
        for value, own in zip(texts, cuts):
            words = (value.as_py() or "").encode().split()
            kept, at = [], 0
            for start, end in merged([(c["start"], c["end"]) for c in own.as_py() or ()]):
                kept += words[at:start]
                at = end
            kept += words[at:]
            result.append({"words": len(words), "removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
        return pa.array(result, pa.struct([("words", pa.int64()), ("removed", pa.int64()), ("kept", pa.string())]))

    joined = rows.join(cuts, ["doc", "content"], "left")
    return from_row(joined, docs, cut(F.col("row")[text], "cuts"), into)
