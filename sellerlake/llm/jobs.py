"""One runner per text operation: each reads its table under one folder and applies the operation to all of it.

Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names,
unless a caller passes another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm import (chat, mixing, neighbours, pieces, quality, repeats, search, simhash, suffix_tree, suffixes, token_counts,
                            whitening)

SOURCE_WEIGHTS = [3, 1, 2]
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, read once by the driver and sent along with the job."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repetition counts, perplexity and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality.quality_rules(docs).select(
        "doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "perplexity")))


def run_piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token number and digests of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.encoding_digests(read_table(spark, tables_dir, "documents"), tokenizer_file(PIECE_MODEL))


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether they pass 512 tokens."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER).decode())


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times all documents takes from each, by source weight."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, and those that thirteen-word passages of earlier documents take away."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.drop_repeated_passages(docs, window=13, digest=True).select(
        "doc_id", "repeats.n_words", "repeats.n_removed", "repeats.kept_sha256")


def run_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a model of six sevenths of them, chosen by a checksum of the id."""
    docs = read_table(spark, tables_dir, "documents")
    return suffix_tree.score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2)


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def run_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document, and those in strings of 400 bytes that occur elsewhere."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffixes.drop_repeated_strings(docs, length=400).select(
        "doc_id", *(f"left.{c}" for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")))


def run_chat_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as one text with legal turns, and what the repair cost."""
    return chat.format_chats(read_table(spark, tables_dir, "conversations"))


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item, to find where benchmark text has leaked."""
    index = search.build_index(read_table(spark, tables_dir, "documents"))
    return search.search(index, read_table(spark, tables_dir, "benchmark"), k=50)


def run_whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest components of every vector, uncorrelated and of unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=4)
