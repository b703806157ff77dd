"""Draw documents that resemble a target text, by importance resampling.

Words and runs of words fall into buckets by their checksum.  A bucket's gain is
the logarithm of how much more often the target uses it than the corpus does,
and a document's weight is the mean gain over its features.  Random noise that
depends on the document's id alone turns the best scores into a weighted draw
without replacement.

The sum of gains is exact.  The bucket counts of a document are cut into planes,
one bit of every bucket each, and so are the gains.  The sum of products is then
the number of bits that two planes share times a power of two, over all pairs of
planes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalty.llm.words import encoded, slices
from loyalty.operators.ordering import global_rank
from loyalty.session import reliable_checkpoint

BUCKETS = 10_000

#: Gains are whole numbers of this part of a natural logarithm.
UNIT = 1000

#: Documents whose planes are compared at once.
ROWS = 128

#: Bytes of a text whose words are held at once; longer texts are cut between words.
BLOCK = 8 << 20

#: Letters, digits and all characters beyond ASCII form words; A-Z count as a-z.
LETTERS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in blocks."""
    text, start = text.translate(LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def feature_hashes(text: bytes, longest: int = 2) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words in each block of a text, and checksums of the word runs that end in it."""
    before: list[bytes] = []
    for block in word_blocks(text):
        words = [*before, *block]
        spaced, found = [b" " + w for w in words], []
        for length in range(1, longest + 1):
            start = max(len(before) - length + 1, 0)
            runs = map(crc32, words[start:])
            for place in range(1, length):
                # The checksum of a run goes on from that of its first words.
                runs = map(crc32, spaced[start + place :], runs)
            found.extend(runs)
        yield len(block), np.array(found, dtype=np.int64)
        before = words[len(words) - longest + 1 :] if longest > 1 else []


def bit_planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Plane ``k`` holds bit ``k`` of every number; the last axis is packed into words of 64 bits."""
    planes = [np.packbits((numbers & (1 << k)) != 0, axis=-1) for k in range(bits)]
    return np.stack(planes).view(np.uint64)


def gain_sums(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """The exact sum of ``counts * gains`` along the last axis, whose length 64 divides."""
    width = int(np.abs(gains).max(initial=0)).bit_length() + 1
    factors = 1 << np.arange(width, dtype=np.int64)
    factors[-1] *= -1  # the sign bit
    signed, total = bit_planes(gains, width), np.zeros(len(counts), dtype=np.int64)
    for k, plane in enumerate(bit_planes(counts, int(counts.max(initial=0)).bit_length() or 1)):
        shared = np.bitwise_count(plane[:, None, :] & signed[None, :, :]).sum(axis=-1, dtype=np.int64)
        total += (shared @ factors) << k
    return total


def _padded(buckets: int) -> int:
    return -(-buckets // 64) * 64


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all ``text`` values in each bucket; each task passes on one number a bucket."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches):
            for text in encoded(batch):
                for _, found in feature_hashes(text):
                    total += np.bincount(found % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(task, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for row in rows.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of every bucket from its counts in the corpus and in the target."""
    size = len(corpus)
    own, other = float(corpus.sum() + size), float(target.sum() + size)
    ratios = ((t + 1.0) * own / ((s + 1.0) * other) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(UNIT * math.log(r)) for r in ratios], dtype=np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, columns: Sequence[str]) -> DataFrame:
    """``row`` (a struct of ``columns``), ``n_words``, ``n_features`` and ``weight`` of every document."""
    buckets = len(gains)
    padded = np.zeros(_padded(buckets), dtype=np.int64)
    padded[:buckets] = gains

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                counts = np.zeros((part.num_rows, padded.size), dtype=np.int32)
                n_words = np.zeros(part.num_rows, dtype=np.int64)
                for row, text in enumerate(encoded(part)):
                    for words, found in feature_hashes(text):
                        n_words[row] += words
                        counts[row] += np.bincount(found % buckets, minlength=padded.size).astype(np.int32)
                n_features = counts.sum(axis=1, dtype=np.int64)
                weight = gain_sums(counts, padded) // np.maximum(n_features, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(n_words), pa.array(n_features), pa.array(weight)],
                    names=["row", "n_words", "n_features", "weight"],
                )

    rows = docs.select(F.struct(*columns).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(task, f"row {kind}, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in gain units, the same for an id on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-UNIT * F.log(-F.log((number + 0.5) / 4294967296.0)))


def _learn_gains(docs: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    return bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))


def _rank(docs: DataFrame, gains: np.ndarray, percent: int, least_words: int, seed: int) -> DataFrame:
    scored = with_weights(docs, gains, ["doc_id"]).select(
        "row.doc_id", "n_words", "n_features", "weight",
        (F.col("weight") + noise(F.col("row.doc_id"), seed)).alias("score"),
        # Tells repeated rows apart, so that many of them still spread over tasks.
        F.monotonically_increasing_id().alias("copy"),
    )
    scored = reliable_checkpoint(scored)
    long_enough = F.col("n_words") >= least_words
    wanted = scored.where(long_enough).count() * percent // 100
    ordered = scored.withColumn("last", F.when(long_enough, -F.col("score")))
    # Documents that are too short have no place in the order and come after all others.
    placed = global_rank(
        ordered.withColumn("short", F.col("last").isNull()), ["short", "last", "doc_id", "copy"], "place"
    )
    return placed.withColumn("rank", F.when(F.col("place") < wanted, F.col("place") + 1))


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    buckets: int = BUCKETS,
    seed: int = 7,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Of the
    documents with at least ``least_words`` words, ``percent`` of a hundred are
    drawn, rounded down: those with the highest scores, ties to the smaller id.
    ``rank`` numbers them from 1 and is null for all others.  Null and empty texts
    have no features and weight 0.  Repeated rows are documents of their own;
    null ids share the noise of an empty id and come first among ties.
    """
    gains = _learn_gains(docs, target, buckets)
    return _rank(docs, gains, percent, least_words, seed).select("doc_id", "n_features", "weight", "score", "rank")


def draw_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    buckets: int = BUCKETS,
    seed: int = 7,
) -> DataFrame:
    """The rows of ``docs`` that :func:`rank_documents` draws, with all their columns.

    Texts are weighed again where they lie instead of being joined with the draw.
    Rows that share the id and score of the last one drawn all stay.
    """
    gains = _learn_gains(docs, target, buckets)
    last = _rank(docs, gains, percent, least_words, seed).where("rank is not null").orderBy(F.desc("rank")).first()
    if last is None:
        return docs.limit(0)
    doc_id, score = F.col("row.doc_id"), F.col("weight") + noise(F.col("row.doc_id"), seed)
    up_to_id = doc_id.isNull() if last["doc_id"] is None else doc_id.isNull() | (doc_id <= F.lit(last["doc_id"]))
    drawn = (score > last["score"]) | ((score == last["score"]) & up_to_id)
    return with_weights(docs, gains, docs.columns).where((F.col("n_words") >= least_words) & drawn).select("row.*")
