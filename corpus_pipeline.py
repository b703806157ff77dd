"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it wrote.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalty.llm import mixing, packing, quality_votes, repeated_passages, simhash
from loyalty.session import checkpoint_dir
from loyalty.sources.tables import with_row_position


def _same_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs``, and ``n_chars`` counted anew if there is one."""
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of a table that was read from files, and ``position``: the row's place in them."""
    rows = docs.select(
        "doc_id", "text", F.lit(0).alias("_table_ordinal"),
        F.col("_metadata.file_path").alias("_segment"), F.col("_metadata.row_index").alias("_index_in_segment"),
    )
    return with_row_position(rows, "position")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the weighted quality rules reject."""
    return quality_votes.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of every group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle=3, radius=3)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur more than once."""
    return _same_columns(repeated_passages.remove_repeated_passages(docs, window=35), docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until every source has its share, in training order."""
    return _same_columns(mixing.mix_sources(docs, max_repeats=3), docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 4,096 tokens, in the order of their files.

    The stage before wrote them in training order.  Each row holds the ``tokens`` of one
    piece and its place; ``document`` tells copies of a document apart.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_in_order(_numbered(docs), tokenizer, "position", limit=4096)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("source_mix", source_mix),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    Each stage's rows are written as Parquet to a new folder under the session's
    checkpoint folder and read again.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
