"""Columns of numbers in the shared folder, each partition an Arrow file that workers map into memory.

A mapped file costs no memory of its own: the system reads the pages that are touched and shares them between workers.
Stores that cannot be mapped are read file by file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from flightcast.config import scratch_dir


def write_arrays(folder: str, batches: Iterator[pa.RecordBatch]) -> tuple[str, int]:
    """Write ``batches`` to a new file in ``folder``, a path or URI; its location and number of rows."""
    store, path = _located(folder)
    store.create_dir(path)
    name = f"{path}/{uuid.uuid4().hex}.arrow"  # a task that runs twice writes two files, and one is listed
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    with store.open_output_stream(name) as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)
    return name, table.num_rows


def _located(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The store and the path within it that a path or URI names."""
    return pa.fs.FileSystem.from_uri(folder) if ":/" in folder else (pa.fs.LocalFileSystem(), folder)


@dataclass(frozen=True)
class ArrayFiles:
    """Files with the same columns in order of their first value."""

    folder: str
    files: tuple[tuple[str, int], ...]  # names and numbers of rows

    def open(self) -> Iterator[dict[str, np.ndarray]]:
        """The columns of one file after another."""
        store, _ = _located(self.folder)
        for name, rows in self.files:
            if rows:
                local = isinstance(store, pa.fs.LocalFileSystem)
                with pa.memory_map(name) if local else store.open_input_file(name) as source:
                    table = pa.ipc.open_file(source).read_all()
                    yield {c: table.column(c).chunk(0).to_numpy() for c in table.column_names}


def stored_arrays(df: DataFrame, job: str) -> ArrayFiles:
    """Write the partitions of ``df``, whose columns are numbers without nulls, to new files in their order."""
    folder = scratch_dir(df.sparkSession, job)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            lowest = first.column(0)[0].as_py()
            name, rows = write_arrays(folder, _chained(first, batches))
            yield pa.RecordBatch.from_pylist([{"lowest": lowest, "name": name, "rows": rows}])

    written = df.mapInArrow(write, "lowest bigint, name string, rows bigint").collect()
    return ArrayFiles(folder, tuple((row["name"], row["rows"]) for row in sorted(written)))


def _chained(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest
