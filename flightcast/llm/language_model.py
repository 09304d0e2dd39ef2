"""Interpolated modified Kneser-Ney language model of word pairs, counted in Spark and scored from mapped files.

Tokens are words (A-Z lower-cased) and one end per text.  The model is a set of sorted arrays in the shared folder: the
hashes of all words with their counts, three numbers for each word, and all word pairs with their counts.  Workers map
them into memory, so a batch of texts reads only the pages with its own words and pairs.

A word's place in the sorted hashes is its number, and a pair is one integer made of two numbers.  Pairs are dealt to
shards by their first word; a frequent first word takes as many shards as its share of the text calls for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcast.llm.array_files import ArrayFiles, stored_arrays, write_arrays
from flightcast.llm.storage import partitions_for_text, scratch_dir, stored
from flightcast.llm.words import batch_slices, mix, word_hashes

# Characters of training text for each shard of the pairs, and bytes of text that a worker takes at a time.
SHARD_CHARS = 1 << 25
SLICE_BYTES = 1 << 22
# Stands for the end of a text among the hashes of words.
END = 0x5D6E_3C2A_9B1F_4087
_COUNTS = ("total", "once", "twice", "three", "four", "more", "before")
SCORES = "tokens bigint, known bigint, base double, score double"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in order, and each text's offsets into them."""
    hashes, offsets = word_hashes(texts, lower=True)
    return np.insert(hashes.view(np.int64), offsets[1:], END), offsets + np.arange(len(offsets))


@dataclass(frozen=True)
class _Words:
    """The training words: sorted hashes with counts, in files; a word's number is its place."""

    files: ArrayFiles
    distinct: int
    tokens: int

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each of the sorted ``hashes``; unknown words get the number after the start's."""
        numbers, counts = np.full(len(hashes), self.distinct + 1), np.zeros(len(hashes), np.int64)
        first = 0
        for file in self.files.open():
            own = file["word"]
            a, b = np.searchsorted(hashes, own[0]), np.searchsorted(hashes, own[-1], "right")
            at = np.searchsorted(own, hashes[a:b])
            hits = own[at] == hashes[a:b]
            numbers[a:b][hits], counts[a:b][hits] = first + at[hits], file["count"][at[hits]]
            first += len(own)
        return numbers, counts

    def pairs(self, texts: pa.Array, shards: int) -> tuple[np.ndarray, ...]:
        """Offsets of the texts' tokens, their numbers and counts, the tokens' pairs with a word before, and shards."""
        tokens, offsets = _tokens(texts)
        distinct, inverse = np.unique(tokens, return_inverse=True)
        numbers, counts = self.numbers(distinct)
        numbers, counts = numbers[inverse], counts[inverse]
        before, frequency = np.roll(numbers, 1), np.roll(counts, 1)
        before[offsets[:-1]], frequency[offsets[:-1]] = self.distinct, self.tokens
        width = 1 + np.minimum(4 * shards * frequency // max(self.tokens, 1), shards - 1)
        spread = mix(numbers.astype(np.uint64)) % width.astype(np.uint64)
        shard = mix(before.astype(np.uint64) * np.uint64(shards) + spread) % np.uint64(shards)
        return offsets, numbers, counts, (before << 32) | numbers, shard.astype(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        for part in batch_slices(batch, "text", SLICE_BYTES):
            yield part.column("text")


def _count_words(docs: DataFrame) -> _Words:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _texts(batches):
            words, counts = np.unique(_tokens(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "count"])

    counted = docs.mapInArrow(count, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))
    counted = stored(counted, "words")
    distinct, tokens = counted.agg(F.count("*"), F.sum("count")).first()
    return _Words(stored_arrays(counted.orderBy("word"), "word-arrays"), distinct, tokens or 0)


def _merged(blocks: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.concatenate([np.frombuffer(pairs, np.int64) for pairs, _ in blocks])
    counts = np.concatenate([np.frombuffer(counts, np.int32) for _, counts in blocks])
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
    return pairs[starts], np.add.reduceat(counts, starts, dtype=np.int64)


def _word_counts(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """What the pairs of one shard add to the counts of their words, as first and as second word."""
    first, second = pairs >> 32, pairs & 0xFFFFFFFF
    starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
    sums = [np.add.reduceat(v.astype(np.int64), starts)
            for v in (counts, counts == 1, counts == 2, counts == 3, counts == 4, counts > 4)]
    words, before = np.unique(second, return_counts=True)
    columns = [np.r_[first[starts], words], *[np.r_[s, np.zeros(len(words), np.int64)] for s in sums],
               np.r_[np.zeros(len(starts), np.int64), before]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["number", *_COUNTS])


def _count_pairs(docs: DataFrame, words: _Words, shards: int) -> tuple[ArrayFiles, DataFrame]:
    """The files of all shards, and for each word number how often and beside how many words it stands."""
    folder = scratch_dir(docs.sparkSession, "pair-arrays")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _texts(batches):
            *_, pairs, shard = words.pairs(texts, shards)
            pairs, at, counts = np.unique(pairs, return_index=True, return_counts=True)
            order = np.argsort(shard[at], kind="stable")
            shard, pairs, counts = shard[at][order], pairs[order], counts[order].astype(np.int32)
            starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
            ends = np.r_[starts[1:], len(shard)]
            yield pa.RecordBatch.from_arrays([
                pa.array(shard[starts]), pa.array([pairs[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], ["shard", "pairs", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for shard, blocks in groupby(rows, lambda row: row[0]):
            pairs, counts = _merged([block[1:] for block in blocks])
            name, _ = write_arrays(folder, [pa.RecordBatch.from_arrays(
                [pa.array(pairs), pa.array(counts.astype(np.int32))], ["pair", "count"])])
            added = _word_counts(pairs, counts)
            places = pa.RecordBatch.from_pylist([{"shard": shard, "name": name, "rows": len(pairs)}])
            for column in places.schema.names:
                added = added.append_column(column, pa.nulls(added.num_rows, places.schema.field(column).type))
            yield added
            empty = [pa.nulls(1, pa.int64()) for _ in ("number", *_COUNTS)]
            yield pa.RecordBatch.from_arrays([*empty, *places.columns], added.schema.names)

    numbers = ", ".join(f"{c} bigint" for c in ("number", *_COUNTS))
    blocks = docs.mapInArrow(count, "shard bigint, pairs binary, counts binary")
    merged = stored(blocks.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(
        merge, f"{numbers}, shard bigint, name string, rows bigint"), "pair-counts")
    files = {row["shard"]: (row["name"], row["rows"])
             for row in merged.where("shard is not null").select("shard", "name", "rows").collect()}
    counts = merged.where("number is not null").groupBy("number").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    return ArrayFiles(folder, tuple(files.get(shard, ("", 0)) for shard in range(shards))), counts


def _discounts(counts: list[int]) -> list[float]:
    """What is taken off counts of one, two, and three or more, from how many things were counted one to four times."""
    one, two, three, four = (float(c or 0) for c in counts)
    share = one / (one + 2 * two) if one else 0.0
    return [max(0.0, n - (n + 1) * share * following / own) if own else float(n)
            for n, own, following in ((1, one, two), (2, two, three), (3, three, four))]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model; small itself, its arrays lie in the shared folder."""

    words: _Words
    weights: ArrayFiles  # by word number: occurrences as first word, share left for other words, probability on its own
    pairs: ArrayFiles  # one file for each shard
    discounts: tuple[float, ...]
    unknown: float  # probability of a word that is not in the training texts

    def score(self, texts: pa.Array) -> pa.Array:
        """Tokens, known tokens, and the log10 probability by single words and by the model, of each text."""
        parts = [self._score(part) for part in _texts([pa.RecordBatch.from_arrays([texts], ["text"])])]
        columns = zip(*parts) if parts else [np.zeros(0)] * 4
        types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c) if parts else c, t) for c, t in zip(columns, types)],
                                          [part.split()[0] for part in SCORES.split(", ")])

    def _score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        shards = len(self.pairs.files)
        offsets, numbers, counts, pairs, shard = self.words.pairs(texts, shards)
        distinct, at, inverse = np.unique(pairs, return_index=True, return_inverse=True)
        found = self._pair_counts(distinct, shard[at])
        first, second = distinct >> 32, distinct & 0xFFFFFFFF
        total, left, _ = self._weights(first)
        _, _, alone = self._weights(second)
        taken = np.array([0.0, *self.discounts])[np.minimum(found, 3)]
        probability = (found - taken) / total + left * alone
        base = np.log10((counts + 1) / (self.words.tokens + self.words.distinct + 1))
        sums = [np.add.reduceat(v, offsets[:-1]) if len(v) else np.zeros(0) for v in
                ((counts > 0).astype(np.int64), base, np.log10(probability)[inverse])]
        return np.diff(offsets), *sums

    def _pair_counts(self, pairs: np.ndarray, shard: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(pairs), np.int64)
        order = np.argsort(shard, kind="stable")
        borders = np.searchsorted(shard[order], np.arange(len(self.pairs.files) + 1))
        filled = [i for i, (_, rows) in enumerate(self.pairs.files) if rows]
        for i, file in zip(filled, self.pairs.open()):
            own = order[borders[i]:borders[i + 1]]
            at = np.minimum(np.searchsorted(file["pair"], pairs[own]), len(file["pair"]) - 1)
            counts[own] = np.where(file["pair"][at] == pairs[own], file["count"][at], 0)
        return counts

    def _weights(self, numbers: np.ndarray) -> tuple[np.ndarray, ...]:
        total, left, alone = np.ones(len(numbers)), np.ones(len(numbers)), np.full(len(numbers), self.unknown)
        first = 0
        for file in self.weights.open():
            own = np.flatnonzero((numbers >= first) & (numbers < first + len(file["number"])))
            at = numbers[own] - first
            total[own], left[own], alone[own] = file["total"][at], file["left"][at], file["alone"][at]
            first += len(file["number"])
        return total, left, alone


def fit(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count the words and pairs of all ``docs``; null texts count as empty ones."""
    docs = docs.select(F.col(text).alias("text"))
    words = _count_words(docs)
    shards = partitions_for_text(docs, "text", SHARD_CHARS)
    pairs, counts = _count_pairs(docs, words, shards)
    counts = stored(counts, "word-counts")
    sums = counts.agg(*[F.sum(c) for c in ("once", "twice", "three", "four", "before")],
                      *[F.count_if(F.col("before") == n) for n in range(1, 5)],
                      F.count_if(F.col("before") > 2)).first()
    discounts, lower = _discounts(sums[:4]), _discounts(sums[5:9])
    distinct_pairs = sums[4] or 0
    spare = (lower[0] * sums[5] + lower[1] * sums[6] + lower[2] * sums[9]) / distinct_pairs if distinct_pairs else 1.0
    unknown = spare / (words.distinct + 1)
    taken = F.element_at(F.array(*map(F.lit, [0.0, *lower])), F.least("before", F.lit(3)).cast("int") + 1)
    left = F.col("once") * discounts[0] + F.col("twice") * discounts[1] + (
        F.col("three") + F.col("four") + F.col("more")) * discounts[2]
    weights = counts.orderBy("number").select(
        "number", F.greatest("total", F.lit(1)).cast("double").alias("total"),
        F.when(F.col("total") > 0, left / F.col("total")).otherwise(1.0).alias("left"),
        ((F.col("before") - taken) / max(distinct_pairs, 1) + unknown).alias("alone"))
    return LanguageModel(words, stored_arrays(weights, "word-weights"), pairs, tuple(discounts), unknown)


def log_probability(text: Column, model: LanguageModel) -> Column:
    """Struct (tokens, known, base, score) of a text: its tokens, those in the training texts, and log10 probabilities.

    ``base`` takes words one by one with add-one smoothing, ``score`` is the model's.  Null counts as an empty text.
    """
    @F.arrow_udf(f"struct<{SCORES.replace(' ', ':').replace(',:', ',')}>")
    def score(texts: pa.Array) -> pa.Array:
        return model.score(texts)

    return score(text)
