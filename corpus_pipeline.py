"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Every stage is stored as Parquet and read again by the next, so a stage that
fails can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirsift.llm import byte_bpe, jobs, quality, simhash, source_mix, substring_dedup
from dirsift.operators.windows import stored_position
from dirsift.session import materialize
from dirsift.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of 35 words and more out of every text but the first that has them.

    Null and empty texts stay as they are.
    """
    return substring_dedup.strip_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the documents in an order that interleaves the sources by their target weights."""
    weights = source_mix.smoothed_weights(docs, size="octet_length(text)")
    return source_mix.in_mixed_order(source_mix.mix_sources(docs, weights, size="octet_length(text)"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to, in the order in which the documents are stored.

    ``place`` counts the documents in that order, from 1.
    """
    path = byte_bpe.tokenizer_file(jobs.BYTE_RANKS)
    placed = stored_position(docs, "place").select(F.struct("doc_id", "place").alias("at"), "text")
    in_order = placed.repartitionByRange("at.place").sortWithinPartitions("at.place")  # before encoding, which keeps the order
    return byte_bpe.decode_tokens(byte_bpe.encode_texts(in_order, path, id_col="at"), path).select(
        "at.doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"), F.col("decoded").cast("string").alias("decoded"), "at.place")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_by_weight),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
