"""A cleaning and mixing pipeline from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with the columns of ``docs``; the last
one returns their token ids.  ``run`` stores the result of every stage in the shared folder and reads it back, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcast.llm import bpe, line_dedup, minhash_dedup, mixing, toxicity
from flightcast.llm.jobs import held_out, read, source_targets, tokenizer_definition
from flightcast.llm.storage import stored
from flightcast.llm.words import word_count

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that their nearest labelled examples mark as toxic; null and empty texts stay."""
    model = toxicity.fit(docs, read(spark, folder, "labels").where(~held_out()))
    scored = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.with_toxicity(scored, model).where(F.col("toxicity.score") < TOXIC_FROM).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that a document with a smaller id holds; every document stays, null texts stay null."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    lines = line_dedup.without_repeated_lines(rows)
    text = F.when(F.col("text").isNotNull(), F.col("lines.kept"))
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return lines.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and rows without an id."""
    found = minhash_dedup.near_duplicates(docs.select("doc_id", "text")).where("doc <> component").select("doc")
    found = stored(found, "near-duplicates")
    found = F.broadcast(found) if found.count() <= minhash_dedup.BROADCAST_IDS else found
    return docs.join(found, docs["doc_id"] == found["doc"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring every source near its target size: documents are left out or repeated as whole rows."""
    sizes = stored(docs.select("doc_id", "source", F.array("source").alias("sources"), word_count("text").alias("size")),
                   "document-sizes")
    plan = mixing.mixture_plan(sizes, {source: target for source, _, target in source_targets(sizes)})
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.array("source").alias("sources"))
    copies = mixing.with_copies(rows, plan).where("copies > 0")
    return copies.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit) of every document, with the digest of the text they decode to."""
    docs = bpe.with_tokens(docs.select("doc_id", "lang", "source", "text"), tokenizer_definition())
    return docs.select("doc_id", "lang", "source", (F.length("tokens.ids") / 4).cast("bigint").alias("n_tokens"),
                       F.col("tokens.ids").alias("token_ids"), F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
