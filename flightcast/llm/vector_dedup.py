"""Near-duplicate vectors by cosine similarity, with binary codes from iterative quantisation.

A rotation of the vectors' principal axes is learned so that the signs of the rotated components lose as little as
possible; several rotations from different starts give ``TABLES`` keys of ``KEY_BITS`` bits.  Vectors that agree in
any key and in length meet in that table's bucket and are compared by their exact cosine.  A linked pair is counted in the first
table where it meets.  Equal vectors count as one from the start, and large buckets are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcast.llm.components import connected
from flightcast.llm.groups import whole_groups
from flightcast.llm.storage import stored
from flightcast.llm.vectors import matrix, usable_vectors

TABLES = 36
KEY_BITS = 12
BLOCK_VECTORS = 1000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; the largest component is scaled first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre of the sample and a projection to at least ``bits`` balanced, mutually independent signs."""
    centre = sample.mean(axis=0)
    centred = sample - centre
    _, _, axes = np.linalg.svd(centred, full_matrices=False)
    projected, parts = centred @ axes.T, []
    random = np.random.Generator(np.random.PCG64(5))
    for _ in range(-(-bits // sample.shape[1])):
        rotation, _ = np.linalg.qr(random.standard_normal((sample.shape[1], sample.shape[1])))
        for _ in range(rounds):
            signs = np.where(projected @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(projected.T @ signs)
            rotation = left @ right
        parts.append(axes.T @ rotation)
    return centre, np.hstack(parts)[:, :bits]


def random_planes(length: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection for vectors of a length too rare to learn from, the same in every process."""
    return np.zeros(length), np.random.Generator(np.random.PCG64(length)).standard_normal((length, bits))


def same_length(vectors: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Positions of the vectors of each length."""
    lengths = np.asarray(pc.list_value_length(vectors))
    for length in np.unique(lengths):
        yield np.flatnonzero(lengths == length)


def table_keys(units: np.ndarray, centre: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """One row of ``TABLES`` keys for each vector."""
    signs = ((units - centre) @ projection >= 0).reshape(len(units), TABLES, KEY_BITS)
    return (signs @ (1 << np.arange(KEY_BITS))).astype(np.int32)


def _bucket_links(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """(id, links, root): linked vectors met in each block, and the smallest id reached inside it."""
    tables = (group.take(rows) for group in whole_groups(batches, "block") for rows in same_length(group["vector"]))
    for table in tables:
        groups, ids, copies, number, part, own = (
            table[c].to_numpy() for c in ("block", "id", "copies", "table", "part", "own"))
        units, keys = unit(matrix(table["vector"])), matrix(table["keys"], np.int32)
        pairs = [np.zeros((2, 0), np.int64)]
        for shift in range(1, len(ids)):
            i = np.flatnonzero(groups[shift:] == groups[:-shift])
            if not len(i):
                break
            j = i + shift
            allowed = own[i] | (part[i] != part[j])
            i, j = i[allowed], j[allowed]
            near = np.einsum("ij,ij->i", units[i], units[j]) >= threshold
            i, j = i[near], j[near]
            first = (keys[i] == keys[j]).argmax(axis=1) == number[i]
            pairs.append(np.stack([i[first], j[first]]))
        i, j = np.concatenate(pairs, axis=1)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        roots, before = ids.copy(), None
        while before is None or (roots != before).any():
            before = roots.copy()
            least = np.minimum(roots[i], roots[j])
            np.minimum.at(roots, i, least)
            np.minimum.at(roots, j, least)
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some].astype(np.int64)),
                                          pa.array(roots[some])], names=["id", "links", "root"])


def linked_vectors(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   threshold: float = 0.93, sample: int = 20_000) -> DataFrame:
    """(id, links, component) of every row with an id: vectors linked to it, and the smallest id it reaches.

    Vectors of equal, non-null ``label`` are linked if their cosine is at least ``threshold``.  Vectors that are null,
    zero or with null or non-finite components are linked with nothing, and vectors of different length are not
    linked with each other.  Only the rotations are
    learned from a sample, of at most ``sample`` vectors; all are indexed.  No pair below the threshold is linked, and
    a pair at a cosine of 0.93 is missed about once in a thousand, nearer ones far less often.
    """
    rows = usable_vectors(df, vec_id, vector).select("id", "vector", F.col("row")[label].alias("label"))
    rows = stored(rows.where(F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)), "vectors")
    same = rows.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    same = stored(same, "vector-classes")
    drawn = same.orderBy(F.xxhash64("first")).limit(sample).select("vector").toArrow()["vector"]
    everyone = df.select(F.col(vec_id).cast("bigint").alias("id")).where("id is not null").distinct()
    if not len(drawn):
        return everyone.select("id", F.lit(0).cast("bigint").alias("links"), F.col("id").alias("component"))
    samples = [matrix(drawn.take(pa.array(rows))) for rows in same_length(drawn)]
    # A length is learned from at least as many vectors as it has components, which bounds how many lengths there are.
    learned = {s.shape[1]: learn_rotations(unit(s), TABLES * KEY_BITS) for s in samples if len(s) >= s.shape[1]}

    @F.arrow_udf("array<int>")
    def keys_of(vectors: pa.Array) -> pa.Array:
        keys = np.zeros((len(vectors), TABLES), np.int32)
        for rows in same_length(vectors):
            units = unit(matrix(vectors.take(pa.array(rows))))
            keys[rows] = table_keys(units, *(learned.get(units.shape[1]) or random_planes(units.shape[1], TABLES * KEY_BITS)))
        return pa.array(list(keys), pa.list_(pa.int32()))

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _bucket_links(batches, threshold)

    coded = stored(same.select(F.col("first").alias("id"), "label", "copies", "vector", keys_of("vector").alias("keys")),
                   "vector-codes")
    placed = coded.select("id", "label", F.size("vector").alias("length"), F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "length", "table", "key"]
    blocks = F.ceil(F.col("n") / BLOCK_VECTORS).cast("int")
    shared = placed.groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1").select(*bucket, blocks.alias("blocks"))
    # Blocks i and j of a bucket meet in the cell (i, j); each vector goes to all cells of its block.
    placed = placed.join(shared, bucket).withColumn("part", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("id", "table", "part", (F.col("part") == F.col("other")).alias("own"), F.xxhash64(
        *bucket, F.least("part", "other"), F.greatest("part", "other")).alias("block"))
    placed = placed.join(coded.select("id", "copies", "vector", "keys"), "id")
    met = placed.repartition("block").sortWithinPartitions("block").mapInArrow(links, "id bigint, links bigint, root bigint")
    met = stored(met, "vector-links")

    parts = connected(met.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first")
    counts = met.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    classes = same.join(counts, "first", "left").join(parts, "first", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "first").alias("component"))
    found = rows.join(classes, ["label", "vector"]).groupBy("id").agg(
        F.max("links").alias("links"), F.min("component").alias("component"))
    return everyone.join(found, "id", "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))
