"""The operators applied to the tables of a data folder. Each function takes
(spark, data_dir) and returns one row per row of its table, digests in place of long texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlab.llm import bpe, chat, exact_dedup, jaccard, language, licenses, packing, quality, repeats, search, structure, toxicity, vectors
from returnlab.operators.joins import broadcast_if_small

#: Part of the documents kept out of training: those whose id has this remainder.
FOLDS = 5

#: Ends a document in a packed sequence.
END_ID = 1


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of training, from its id alone."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % FOLDS == 0


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(documents(spark, data_dir))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations and report what can be read back from the formatted text."""
    return chat.read_back_digests(chat.format_conversations(conversations))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    return bpe.round_trip_digests(documents(spark, data_dir), bpe.read_tokenizer(tokenizer_file()))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, white space aside, and which of them stays."""
    return exact_dedup.duplicate_groups(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences, with a checksum of their ids."""
    pieces = packing.pack(documents(spark, data_dir), bpe.read_tokenizer(tokenizer_file()), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from labelled documents outside the held-out part."""
    docs = documents(spark, data_dir)
    profiles = language.learn_profiles(docs.where(~held_out()))
    return language.identify(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out part."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic is not null").where(~held_out()).select("doc_id", "toxic")
    model = toxicity.learn(docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label."""
    return vectors.linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return jaccard.linked_documents(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in strings of 200 bytes that occur elsewhere too, and a digest of the rest."""
    rest = repeats.remaining_bytes(documents(spark, data_dir))
    return rest.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept, by base limits and rules learned from the labelled ones."""
    judged = quality.text_quality(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc_id", *quality.COUNTS[:5], "base_failed", "kept", "rule")


def repaired_chats(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation named in ``ids``."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return structure.repair(conversations, ids).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(turns, "\n"), 256).alias("repaired_sha256"))
