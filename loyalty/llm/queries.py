"""The corpus operators applied to whole tables.

Every function takes a session and the folder of the tables (``documents``,
``labels``, ``benchmark`` and ``embeddings`` as Parquet) and returns one row per document,
vector or piece, with digests in place of long texts.  Tokenizer files are looked
for in ``tokenizers``, by default the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalty.llm import (
    language_model,
    mixing,
    neighbours,
    packing,
    quality_votes,
    repeated_passages,
    resampling,
    sharding,
    simhash,
    token_counts,
    vector_codes,
)
from loyalty.llm.words import single_spaced
from loyalty.session import reliable_checkpoint


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words left of each document once passages that occur elsewhere too are removed."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs, window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(single_spaced(F.col("text")), 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of each document; about a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(_table(spark, tables, "documents"), held_out)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources takes of each document, by first place in training.

    Documents that are not taken have a null ``position`` and come last.
    """
    mix = mixing.assign_positions(_table(spark, tables, "documents"), max_repeats=3)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", F.get("parts", F.lit(0))["position"].alias("position")
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts over each document and whether weighted quality rules keep it."""
    found = quality_votes.judge_documents(_table(spark, tables, "documents")).drop("_row")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *(c for c in found.columns if c not in first))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = _table(spark, tables, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 4,096 tokens."""
    path = _tokenizer(tokenizers, "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, tables, "documents"), path, limit=4096, end_id=1)


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1,024 tokens."""
    path = _tokenizer(tokenizers, "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, tables, "documents"), path, limit=1024)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Similarity fingerprint of each document and the group of near duplicates it is in."""
    groups = simhash.near_duplicate_groups(_table(spark, tables, "documents"), shingle=3, radius=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and its rank if it is in the quarter drawn by it."""
    return resampling.rank_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), percent=25)


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Four-byte code of every vector, its error, and the error of all vectors with its label."""
    vectors = _table(spark, tables, "embeddings")
    codes, codebooks = vector_codes.compress_vectors(vectors, ["vec_id", "label"])
    codes = reliable_checkpoint(codes)
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return codes.alias("a").join(labels.alias("b"), F.expr("a.label <=> b.label")).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"),
    )


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of each document, for eight shards of nearly equal size."""
    columns = {"doc_id": F.col("doc_id"), "text_crc32": F.crc32(F.coalesce(F.col("text"), F.lit("")))}
    placed = sharding.assign_shards(_table(spark, tables, "documents"), columns, shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
