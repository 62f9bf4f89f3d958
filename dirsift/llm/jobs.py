"""The corpus operators applied to whole tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirsift.llm import (byte_bpe, collocations, hamming_search, html_text, piece_bpe, quality, simhash, source_mix,
                         substring_dedup, suffix_dedup, token_alignment, toxicity, word_bpe)
from dirsift.sources.tables import read_table

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
ALIGNED_RANKS = "byte_bpe_50k.tiktoken"


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document once passages of 35 words that stand elsewhere are removed."""
    done = substring_dedup.remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def byte_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE tokens and decoded again."""
    path = byte_bpe.tokenizer_file(BYTE_RANKS)
    encoded = byte_bpe.encode_texts(read_table(spark, base_dir, "documents"), path)
    return byte_bpe.decode_tokens(encoded, path).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten embeddings with the nearest sign codes, for every embedding whose id is divisible by 50."""
    codes = read_table(spark, base_dir, "embeddings").select("vec_id", hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(codes, codes.where("vec_id % 50 = 0"), id_col="vec_id")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.group_near_duplicates(read_table(spark, base_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read_table(spark, base_dir, "pages")).select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the quarter of ids held out for testing."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document once 200-byte strings that stand elsewhere are removed."""
    done = suffix_dedup.remove_repeated_strings(read_table(spark, base_dir, "documents"), keep_first=False)
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document under the word-level vocabulary."""
    return word_bpe.count_tokens(read_table(spark, base_dir, "documents"), byte_bpe.tokenizer_file(WORD_VOCABULARY))


def source_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document stands once the sources are interleaved to their target weights."""
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    weights = source_mix.smoothed_weights(docs, size="size")
    return source_mix.mix_sources(docs, weights, size="size")


def quality_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.measure_quality(read_table(spark, base_dir, "documents"))


def piece_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again."""
    path = byte_bpe.tokenizer_file(PIECE_MODEL)
    encoded = piece_bpe.encode_pieces(read_table(spark, base_dir, "documents"), path)
    return piece_bpe.decode_pieces(encoded, path).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations.find_collocations(read_table(spark, base_dir, "documents"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual the links are in the corpus."""
    return token_alignment.align_tokenizers(read_table(spark, base_dir, "documents"), byte_bpe.tokenizer_file(ALIGNED_RANKS),
                                            byte_bpe.tokenizer_file(PIECE_MODEL))
