"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) with the documents that the stage before kept,
and returns documents again; the last returns pieces of training sequences. Between
stages the documents are written as Parquet and read again, so that a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnlab.llm import bpe, exact_dedup, jaccard, language, packing, queries, repeats
from returnlab.llm.arrow_text import bound_batches
from returnlab.session import new_job_dir


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    bound_batches(spark)
    return language.drop_unknown(docs, language.learn_profiles(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    bound_batches(spark)
    return exact_dedup.drop_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    bound_batches(spark)
    return jaccard.drop_similar(docs)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once out of the texts."""
    bound_batches(spark)
    return repeats.remove_repeats(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    bound_batches(spark)
    return packing.pack(docs, bpe.read_tokenizer(queries.tokenizer_file()), queries.END_ID)


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", distinct_texts),
    ("n-gram Jaccard join", dissimilar_texts),
    ("suffix-array deduplication", unrepeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs, folder = queries.documents(spark, data_dir), new_job_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
