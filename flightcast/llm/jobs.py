"""Jobs that apply the operators to whole tables of a folder: ``job(spark, folder)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcast.llm import (bpe, conversation_repair, language_model, line_dedup, minhash_dedup, mixing, passage_dedup,
                            personal_data, ranked_search, secrets, spans, topk_search, toxicity, vector_dedup)
from flightcast.llm.storage import stored
from flightcast.llm.vectors import usable_vectors
from flightcast.llm.words import word_count
from flightcast.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def tokenizer_definition(folder: str | None = None) -> str:
    """JSON text of the word-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _span_columns(found: Column, base: tuple[str, ...]) -> list[Column]:
    counts = [spans.count_of(found, kind).alias(f"n_{kind}") for kind in base]
    return [*counts, F.sha2(spans.joined(spans.of_kinds(found, base)), 256).alias("base_sha256"),
            spans.joined(found).alias("spans")]


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets of each plain format counted, their spans' digest, and the spans of all secrets."""
    docs = secrets.with_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", *_span_columns(F.col("secrets"), secrets.FORMATS), "secrets")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: e-mail addresses, IP addresses, cards and phone numbers counted, and the spans of all kinds."""
    docs = personal_data.with_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    docs = docs.select("doc_id", "personal_data")
    return docs.select("doc_id", *_span_columns(F.col("personal_data"), ("email", "ip", "card", "phone")))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, and digests of its token ids and of the text that they decode to."""
    docs = bpe.with_tokens(read(spark, folder, "documents").select("doc_id", "text"), tokenizer_definition())
    return docs.select("doc_id", (F.length("tokens.ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed because an earlier document holds their passage, digest of the rest."""
    docs = passage_dedup.without_repeated_passages(read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.col("passages.words").alias("n_words"), F.col("passages.removed").alias("n_removed"),
                       F.sha2("passages.kept", 256).alias("kept_sha256"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped because an earlier document holds them, digest of the rest."""
    docs = line_dedup.without_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
                       F.sha2("lines.kept", 256).alias("kept_sha256"))


def source_targets(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2),
                   max_copies: int = 2) -> list[tuple[str | None, int, float]]:
    """(source, size, target) of every source of stored ``docs``, by name, null last.

    The sources share ``share`` times all words by repeating ``weights``; no target is above ``max_copies`` times
    the source's size.
    """
    sizes = docs.groupBy("source").agg(F.sum("size")).orderBy(F.asc_nulls_last("source")).collect()
    sizes = {source: size for source, size in sizes}
    shares = mixing.capped_shares(sizes, {s: weights[i % len(weights)] for i, s in enumerate(sizes)},
                                  share * sum(sizes.values()), max_copies)
    return [(source, size, shares[source]) for source, size in sizes.items()]


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mixture takes of it."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "source", F.array("source").alias("sources"), word_count("text").alias("size"))
    docs = stored(docs, "document-sizes")
    targets = source_targets(docs)
    plan = mixing.mixture_plan(docs, {source: target for source, _, target in targets})
    table = spark.createDataFrame(targets, "name string, source_size bigint, target double")
    table = F.broadcast(table) if len(targets) <= mixing.BROADCAST_PATTERNS else table
    mixed = mixing.with_copies(docs, plan).join(table, F.col("source").eqNullSafe(F.col("name")), "left")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of shingles, smallest document that it is linked to, and whether it is that one."""
    found = minhash_dedup.near_duplicates(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
                        F.col("component").alias("component_id"), (F.col("doc") == F.col("component")).alias("kept"))


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: number of vectors linked to it, smallest vector that it reaches, and whether it is that one."""
    found = vector_dedup.linked_vectors(read(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"),
                        F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: toxicity from 0 to 1, the decision at 0.3, and the nearest labelled examples."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read(spark, folder, "labels").where(~held_out()))
    scored = toxicity.with_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"),
                         F.col("toxicity.evidence").alias("evidence"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches by integer inner product of every vector whose id is divisible by 100."""
    vectors = usable_vectors(read(spark, folder, "embeddings"), "vec_id", "embedding").select(
        F.col("id").alias("vec_id"), F.transform("vector", lambda x: F.floor(x * 1024)).alias("embedding"))
    return topk_search.best_matches(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Per conversation of (conv_id, turn, role, text) rows: faults, cheapest edits and the repaired text's digest."""
    turns = conversation_repair.collapsed_turns(rows, "conv_id", "turn", "role", "text")
    repairs = stored(conversation_repair.find_repairs(turns), "conversation-repairs")
    digests = conversation_repair.text_digests(conversation_repair.repaired_turns(turns, repairs))
    found = repairs.join(digests.withColumnRenamed("conversation", "conv"), F.col("conversation").eqNullSafe(F.col("conv")),
                         "left")
    digest = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return found.select(F.col("conversation").alias("conv_id"), *conversation_repair.COUNTS, "audit", digest)


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by its words."""
    found = ranked_search.ranked_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), "doc_id",
                                           "text", "item_id", "text", k=10)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: tokens, and log10 probabilities by word counts and by a model that six sevenths of them train."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.fit(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), language_model.log_probability(F.col("text"), model).alias("lm"))
    return scored.select("doc_id", "held_out", F.col("lm.tokens").alias("n_tokens"), F.col("lm.known").alias("n_known"),
                         F.lit(model.words.tokens).cast("bigint").alias("train_tokens"),
                         F.col("lm.base").alias("base_score"), F.col("lm.score").alias("score"))
