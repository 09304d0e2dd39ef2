"""Near-duplicate documents by the Jaccard similarity of their word shingles, with HyperMinHash sketches.

A sketch has ``REGISTERS`` buckets; each keeps the smallest hash that falls into it as a count of leading zeros and
``MANTISSA`` further bits.  Documents that agree in a band of registers are compared: the sketches estimate the
similarity, corrected for accidental agreement, and pairs that may reach the threshold are confirmed on their full
shingle sets.

Documents with equal shingle sets count as one from the start.  In each band bucket every document is first compared
with the smallest one.  Only where a bucket still holds several components are documents outside the smallest one's
component compared with all others, until confirmed links join them.  Two blocks of documents meet in one cell, so a
task holds no more than two blocks however large the bucket is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcast.llm.components import connected
from flightcast.llm.groups import group_borders, whole_groups
from flightcast.llm.storage import stored, tidied, tidied_column
from flightcast.llm.words import batch_slices, mix, rolling_hashes, word_hashes

REGISTERS = 128
BAND = 4
MANTISSA = 10
HASHED_BYTES = 1_000_000
# Documents in a block of a large bucket, on average.
BLOCK_DOCS = 2000
# Tables of ids are broadcast up to this many rows, about 50 MB.
BROADCAST_IDS = 2_000_000

SKETCH_TYPE = "doc bigint, size bigint, high bigint, low bigint, sketch binary, bands array<bigint>"
_DONORS = np.stack([np.random.Generator(np.random.PCG64(i)).permutation(REGISTERS) for i in range(REGISTERS)])
# Chance that the registers of two unrelated buckets agree: equal leading zeros and equal mantissas.
ACCIDENTAL = 2.0 ** -MANTISSA / 3


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text: all ``width``-word windows, or all words if there are fewer."""
    words, offsets = word_hashes(texts, lower=True)
    windows = rolling_hashes(words, width)
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= width:
            yield np.unique(windows[start:end - width + 1])
        else:
            yield rolling_hashes(words[start:end], end - start) if end > start else words[:0]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers (one row of unsigned 16-bit numbers) of non-empty shingle sets.

    An empty register takes over a full one, chosen in an order that is the same for all documents.
    """
    hashes = np.concatenate(sets)
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    smallest = np.full(len(sets) * REGISTERS, np.iinfo(np.uint64).max)
    bits = REGISTERS.bit_length() - 1
    np.minimum.at(smallest, doc * REGISTERS + (hashes >> np.uint64(64 - bits)).astype(np.int64), hashes << np.uint64(bits))
    full = (smallest != np.iinfo(np.uint64).max).reshape(len(sets), REGISTERS)
    exponent = np.frexp(smallest.astype(np.float64))[1]
    zeros = np.clip(64 - exponent, 0, 62)
    mantissa = (smallest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA)
    registers = (zeros.astype(np.uint16) << MANTISSA | mantissa.astype(np.uint16)).reshape(full.shape)
    result, missing = registers.copy(), ~full
    for step in range(REGISTERS):
        rows = np.flatnonzero(missing.any(axis=1))
        if not len(rows):
            break
        donors = _DONORS[:, step]
        fill = missing[rows] & full[rows][:, donors]
        result[rows] = np.where(fill, registers[rows][:, donors], result[rows])
        missing[rows] &= ~fill
    return result


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of ``BAND`` registers; the band's number is part of the key."""
    packed = np.ascontiguousarray(registers).view(np.uint64)
    return mix(packed ^ mix(np.arange(1, packed.shape[1] + 1, dtype=np.uint64))).view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketches row by row, corrected for registers that agree by accident."""
    return ((a == b).mean(axis=-1) - ACCIDENTAL) / (1 - ACCIDENTAL)


def least_estimate(size_a: np.ndarray, size_b: np.ndarray, threshold: float) -> np.ndarray:
    """Estimate that a pair at the threshold exceeds in all but about one case in a million."""
    samples = np.minimum(REGISTERS, np.minimum(size_a, size_b))
    return threshold - 5 * np.sqrt(threshold * (1 - threshold) / np.maximum(samples, 1))


def _sketch_batches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in batch_slices(whole, "text", HASHED_BYTES):
            sets = list(shingle_sets(batch.column("text"), width))
            sizes = np.array([len(s) for s in sets], np.int64)
            some = np.flatnonzero(sizes)
            high, low = np.zeros((2, len(sets)), np.uint64)
            sketch: list[bytes | None] = [None] * len(sets)
            bands: list[np.ndarray | None] = [None] * len(sets)
            if len(some):
                own = [sets[i] for i in some]
                hashes, starts = mix(np.concatenate(own)), np.r_[0, np.cumsum(sizes[some])[:-1]]
                high[some] = np.add.reduceat(hashes, starts)
                low[some] = np.bitwise_xor.reduceat(mix(hashes), starts)
                registers = sketches(own)
                for i, row, keys in zip(some, registers, band_keys(registers)):
                    sketch[i], bands[i] = row.tobytes(), keys
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes), pa.array(high.view(np.int64)), pa.array(low.view(np.int64)),
                 pa.array(sketch, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc", "size", "high", "low", "sketch", "bands"])


def similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether two sets of distinct hashes have a Jaccard similarity of at least ``threshold``."""
    if min(len(a), len(b)) < threshold * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common >= threshold * (len(a) + len(b) - common)


def _outside_links(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Confirmed links that join documents outside a cell's main component with all that they reach in the cell.

    Sketches rule most pairs out; a pair is looked at only in the first band that it shares.
    """
    for table in whole_groups(batches, "cell"):
        keys, docs, sizes, band, block, own = (
            table[c].to_numpy() for c in ("cell", "doc", "size", "number", "block", "own"))
        parts, main, sets = table["component"].to_numpy().copy(), table["main"].to_numpy(), table["set"]
        registers = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        packed, borders, found = registers.view(np.uint64), group_borders(keys), []
        for start, end in zip(borders[:-1], borders[1:]):
            group = slice(start, end)
            for i in start + np.flatnonzero(~main[group]):
                closeness = estimate(registers[group], registers[i])
                near = closeness >= least_estimate(sizes[group], sizes[i], threshold)
                near &= (parts[group] != parts[i]) & ((packed[group] == packed[i]).argmax(axis=1) == band[i])
                near &= own[i] | (block[group] != block[i])
                shingles = np.frombuffer(sets[i].as_py(), np.uint64)
                for j in start + np.flatnonzero(near)[np.argsort(-closeness[near], kind="stable")]:
                    if parts[j] != parts[i] and similar(shingles, np.frombuffer(sets[j].as_py(), np.uint64), threshold):
                        parts[group][parts[group] == parts[j]] = parts[i]
                        found.append((docs[i], docs[j]))
        yield pa.RecordBatch.from_arrays([pa.array([int(pair[side]) for pair in found], pa.int64()) for side in (0, 1)],
                                         names=["a", "b"])


def _cells(placed: DataFrame) -> DataFrame:
    """The documents of buckets with several components, dealt to cells in which two blocks of a bucket meet.

    Blocks outside the main component meet all blocks, those of the main component only the blocks outside it.
    """
    homes = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.min_by("component", "doc").alias("home")).where("low <> high")
    main = F.col("component") == F.col("home")
    counts = placed.join(homes.select("band", "home"), "band").groupBy("band", "home").agg(
        F.count_if(main).alias("inside"), F.count_if(~main).alias("outside"))
    inside, outside = (F.ceil(F.col(c) / BLOCK_DOCS).cast("int") for c in ("inside", "outside"))
    small, place = F.col("inside") + F.col("outside") <= BLOCK_DOCS, F.xxhash64("doc")
    block = F.when(small, 0).when(main, outside + F.pmod(place, inside)).otherwise(F.pmod(place, outside)).cast("int")
    last = F.when(small, 0).when(main, outside - 1).otherwise(outside + inside - 1)
    rows = placed.join(counts, "band").select("doc", "component", "number", "band", main.alias("main"), block.alias("block"),
                                              F.explode(F.sequence(F.lit(0), last)).alias("other"))
    return rows.select("doc", "component", "number", "main", "block", (F.col("block") == F.col("other")).alias("own"),
                       F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))


def _sets_of(ids: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """(doc, set): the full shingle sets of the documents in ``ids``, stored."""
    ids = stored(ids.distinct(), "minhash-ids")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    @F.arrow_udf("binary")
    @tidied_column
    def shingles(column: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(column, width)], pa.binary())

    return stored(texts.join(ids, "doc", "left_semi").select("doc", shingles("text").alias("set")), "minhash-sets")


def _confirmed(pairs: DataFrame, texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Those of the stored ``pairs`` (a, b) whose full shingle sets reach the threshold."""
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc")), texts, width)

    @F.arrow_udf("boolean")
    def confirm(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([similar(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64), threshold)
                         for a, b in zip(left, right)], pa.bool_())

    joined = (pairs.join(sets.select(F.col("doc").alias("b"), F.col("set").alias("right")), "b")
              .join(sets.select(F.col("doc").alias("a"), F.col("set").alias("left")), "a"))
    return stored(joined.where(confirm("left", "right")).select("a", "b"), "minhash-links")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                    threshold: float = 0.75) -> DataFrame:
    """(doc, size, component) of every row with an id: its number of shingles and the smallest id it is linked to.

    Texts are linked if their sets of ``width``-word shingles, with A-Z lower-cased, have a Jaccard similarity of at
    least ``threshold``; links carry over.  Texts without words are linked with nothing, so they have a component
    of their own.  Rows with equal ids are one document with several texts.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text")).where("doc is not null")

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _sketch_batches(batches, width)

    def outside(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _outside_links(batches, threshold)

    all_docs = stored(texts.mapInArrow(tidied(sketch), SKETCH_TYPE), "minhash-sketches")
    same = ["size", "high", "low"]
    classes = all_docs.where("size > 0").groupBy(same).agg(F.min("doc").alias("first"))
    members = stored(all_docs.where("size > 0").select("doc", *same).join(classes, same).select("doc", "first"),
                     "minhash-classes")
    firsts = members.where("doc = first").select("doc").distinct()
    kept = stored(all_docs.where("size > 0").join(firsts, "doc", "left_semi"), "minhash-firsts")
    keys = kept.select("doc", F.posexplode("bands").alias("number", "band"))
    shared = keys.groupBy("band").agg(F.min("doc").alias("hub"), F.count("*").alias("n")).where("n > 1")
    keys = stored(keys.join(shared.select("band", "hub"), "band"), "minhash-buckets")

    sketch_of = kept.select("doc", "size", "sketch")

    @F.arrow_udf("boolean")
    def possible(left: pa.Array, right: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (left, right))
        sizes = size_a.to_numpy(), size_b.to_numpy()
        return pa.array(estimate(a, b) >= least_estimate(*sizes, threshold))

    hubs = sketch_of.select(F.col("doc").alias("b"), F.col("size").alias("size_b"), F.col("sketch").alias("right"))
    stars = keys.where("doc <> hub").select(F.col("doc").alias("a"), F.col("hub").alias("b")).distinct()
    stars = stars.join(hubs, "b").join(sketch_of.withColumnRenamed("doc", "a"), "a")
    stars = stored(stars.where(possible("sketch", "right", "size", "size_b")).select("a", "b"), "minhash-pairs")
    links = _confirmed(stars, texts, threshold, width)

    parts = connected(links).withColumnRenamed("node", "doc")
    placed = stored(keys.join(parts, "doc", "left").withColumn("component", F.coalesce("component", "doc")),
                    "minhash-placed")
    rows = stored(_cells(placed), "minhash-open")
    rows = rows.join(sketch_of, "doc").join(_sets_of(rows.select("doc"), texts, width), "doc")
    more = rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(tidied(outside), "a bigint, b bigint")
    more = stored(more.distinct(), "minhash-links")

    parts = connected(links.unionByName(more)).withColumnRenamed("node", "first")
    component = members.join(parts, "first", "left").select("doc", F.coalesce("component", "first").alias("component"))
    component = component.groupBy("doc").agg(F.min("component").alias("component"))
    sizes = all_docs.groupBy("doc").agg(F.max("size").alias("size"))
    return sizes.join(component, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
