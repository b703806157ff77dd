"""Compress vectors to short codes: each part of a vector becomes its nearest codebook entry.

Vectors are read as whole numbers and all sums and distances are exact, so codes
do not depend on how the rows are spread over files or tasks.

Each task sorts the parts of its vectors along a Hilbert curve and cuts them
into flat blocks, which keep their bounding box and sum.  In every round a
block first looks up the entry nearest to its mean.  Entries whose distance from
the box exceeds that of the block's farthest member can be nearest to none of
them, so members are compared with the others only.  A block left with
one entry passes on its stored sum.  Vectors never move between tasks: a round
sends a sum for each codebook entry and task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyalty.session import reliable_checkpoint

#: Steps of a vector component per unit.
SCALE = 1024

#: Vectors sorted and stored together.
CHUNK = 4096

#: Neighbours on the curve that share a bounding box.
BLOCK = 64

#: Bits of each component that the curve follows.
CURVE_BITS = 4

#: Entries of one codebook; an index fits in a byte.
ENTRIES = 256


def usable(vector: Column) -> Column:
    """Not null or empty, and without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components in steps of ``1 / SCALE``, rounded down.

    They are kept within bounds for which the squared distance of two vectors fits
    64 bits: for up to 127 components, 131,072 on either side of zero.
    """
    limit = float(1 << (61 - vectors.shape[1].bit_length()) // 2)
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -limit, limit).astype(np.int64)


def hilbert_order(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Order of the rows of ``points`` along a Hilbert curve through their bounding box."""
    low, high = points.min(axis=0), points.max(axis=0)
    cells = ((points - low) / np.maximum(high - low, 1) * ((1 << bits) - 1)).astype(np.uint8)
    width = cells.shape[1]
    # Turn the curve's corners back, from the coarsest bit to the finest.
    for bit in range(bits - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for axis in range(width):
            high_half = (cells[:, axis] >> bit & 1).astype(bool)
            swap = np.where(high_half, 0, (cells[:, 0] ^ cells[:, axis]) & below).astype(np.uint8)
            cells[:, 0] ^= np.where(high_half, below, swap)
            cells[:, axis] ^= swap
    planes = np.concatenate([cells >> bit & 1 for bit in range(bits - 1, -1, -1)], axis=1)
    # The place on the curve is the running parity of these bits.
    keys = np.packbits(np.bitwise_xor.accumulate(planes, axis=1), axis=1)
    return np.lexsort(keys.T[::-1])


class Blocks:
    """One part of all vectors of a chunk, sorted along the curve."""

    def __init__(self, values: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.values, self.starts, self.low, self.high, self.sums = values, starts, low, high, sums
        self.sizes = np.diff(starts, append=len(values))

    @classmethod
    def sort(cls, values: np.ndarray) -> tuple[np.ndarray, Blocks]:
        order, starts = hilbert_order(values), np.arange(0, len(values), BLOCK)
        values = values[order]
        boxes = (f.reduceat(values, starts, axis=0) for f in (np.minimum, np.maximum, np.add))
        return order, cls(values, starts, *boxes)

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to a member of each block."""
        means = self.sums // self.sizes[:, None]
        middle = ((means[:, None, :] - entries) ** 2).sum(axis=-1).argmin(axis=1)
        reach = ((self.values - np.repeat(entries[middle], self.sizes, axis=0)) ** 2).sum(axis=1)
        gap = np.maximum(np.maximum(self.low[:, None, :] - entries, entries - self.high[:, None, :]), 0)
        return (gap * gap).sum(axis=-1) <= np.maximum.reduceat(reach, self.starts)[:, None]

    def nearest(self, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of every member, ties to the smaller, and its squared distance."""
        codes, errors = np.empty(len(self.values), dtype=np.int64), np.empty(len(self.values), dtype=np.int64)
        largest = max(np.abs(self.values).max(initial=0), np.abs(entries).max(initial=0))
        # Doubles are exact for whole numbers up to 2**53, and multiply faster.
        kind = np.float64 if entries.shape[1] * int(2 * largest) ** 2 < 1 << 53 else np.int64
        values, entries = self.values.astype(kind), entries.astype(kind)
        for start, size, short in zip(self.starts, self.sizes, listed):
            chosen, members = np.flatnonzero(short), values[start : start + size]
            some = entries[chosen]
            # The squared length of the member itself is the same for all entries.
            far = (some * some).sum(axis=1) - 2 * (members @ some.T)
            best = far.argmin(axis=1)
            codes[start : start + size] = chosen[best]
            errors[start : start + size] = far[np.arange(size), best] + (members * members).sum(axis=1)
        return codes, errors

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the members nearest to each entry."""
        listed = self.shortlists(entries)
        alone = listed.sum(axis=1) == 1
        counts, sums = np.zeros(len(entries), dtype=np.int64), np.zeros_like(entries)
        only = listed[alone].argmax(axis=1)
        np.add.at(counts, only, self.sizes[alone])
        np.add.at(sums, only, self.sums[alone])
        open_blocks = np.flatnonzero(~alone)
        if open_blocks.size:
            inside = np.repeat(~alone, self.sizes)
            rest = Blocks(
                self.values[inside], np.cumsum(self.sizes[open_blocks]) - self.sizes[open_blocks],
                self.low[open_blocks], self.high[open_blocks], self.sums[open_blocks],
            )
            codes, _ = rest.nearest(entries, listed[open_blocks])
            np.add.at(counts, codes, 1)
            np.add.at(sums, codes, rest.values)
        return counts, sums


#: What a chunk stores of the blocks of each part, and in which type of number.
STORED = {"order": "<i4", "values": "<i4", "low": "<i4", "high": "<i4", "sums": "<i8"}


def store_blocks(vectors: DataFrame, columns: Sequence[str], parts: int) -> DataFrame:
    """One row per chunk: its ``rows`` (structs of ``columns``) and the sorted blocks of every part."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                chunk = batch.slice(start, CHUNK)
                vector = chunk.column("vector")
                if len(pc.unique(pc.list_value_length(vector))) > 1:
                    raise ValueError("vectors differ in length")
                values = whole_numbers(vector.flatten().to_numpy(zero_copy_only=False).reshape(len(vector), -1))
                stored: dict[str, list[np.ndarray]] = {name: [] for name in STORED}
                for part in np.split(values, parts, axis=1):
                    order, blocks = Blocks.sort(part)
                    for name in STORED:
                        stored[name].append(order if name == "order" else getattr(blocks, name))
                rows = pa.ListArray.from_arrays(pa.array([0, chunk.num_rows], pa.int32()), chunk.column("row"))
                packed = [pa.array([np.stack(stored[name]).astype(kind).tobytes()]) for name, kind in STORED.items()]
                yield pa.RecordBatch.from_arrays([rows, *packed], names=["rows", *STORED])

    given = vectors.select(F.struct(*columns).alias("row"), F.col("embedding").alias("vector"))
    kind = given.schema["row"].dataType.simpleString()
    return given.mapInArrow(task, f"rows array<{kind}>, " + ", ".join(f"{name} binary" for name in STORED))


def _load(batch: pa.RecordBatch, row: int, n: int, parts: int) -> Iterator[tuple[np.ndarray, Blocks]]:
    stored = {name: np.frombuffer(batch.column(name)[row].as_py(), kind).astype(np.int64) for name, kind in STORED.items()}
    starts = np.arange(0, n, BLOCK)
    order = stored.pop("order").reshape(parts, n)
    shapes = {name: a.reshape(parts, n if name == "values" else len(starts), -1) for name, a in stored.items()}
    for part in range(parts):
        yield order[part], Blocks(starts=starts, **{name: a[part] for name, a in shapes.items()})


def next_codebooks(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace every entry by the mean of the parts nearest to it, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), dtype=np.int64), np.zeros_like(codebooks)
        for batch in batches:
            for row, held in enumerate(batch.column("n").to_pylist()):
                for part, (_, blocks) in enumerate(_load(batch, row, held, parts)):
                    count, total = blocks.totals(codebooks[part])
                    counts[part] += count
                    sums[part] += total
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts.ravel()[used]), pa.array(sums.reshape(-1, width)[used].tolist(), pa.list_(pa.int64()))],
            names=["entry", "n", "sums"],
        )

    found = chunks.select(F.size("rows").alias("n"), *STORED).mapInArrow(task, "entry long, n long, sums array<long>")
    total = found.groupBy("entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    updated = codebooks.reshape(-1, width).copy()
    for row in total.collect():
        updated[row["entry"]] = np.array(row["sums"], dtype=np.int64) // row["n"]
    return updated.reshape(codebooks.shape)


def codes_of(chunks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The stored columns of every vector with ``code``, one byte a part, and its squared ``error``."""
    parts = len(codebooks)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, held in enumerate(batch.column("n").to_pylist()):
                code, error = np.empty((held, parts), dtype=np.uint8), np.zeros(held, dtype=np.int64)
                for part, (order, blocks) in enumerate(_load(batch, row, held, parts)):
                    found, errors = blocks.nearest(codebooks[part], blocks.shortlists(codebooks[part]))
                    code[order, part] = found
                    error[order] += errors
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rows").slice(row, 1).flatten(), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
                    names=["row", "code", "error"],
                )

    kind = chunks.schema["rows"].dataType.elementType.simpleString()
    found = chunks.select(F.size("rows").alias("n"), "rows", *STORED).mapInArrow(task, f"row {kind}, code binary, error long")
    return found.select("row.*", "code", "error")


def compress_vectors(
    vectors: DataFrame, columns: Sequence[str] = ("vec_id",), parts: int = 4, entries: int = ENTRIES, rounds: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """``columns`` of every usable vector with its ``code`` and ``error``, and the codebooks.

    ``vectors`` has ``vec_id`` and ``embedding``, arrays of one length that
    ``parts`` divides.  Rows whose array is null or empty or holds a null or
    non-finite component are left out.  The codebook of each part (axes: part,
    entry, component) starts with that part of the ``entries`` smallest ids, or of
    all vectors if there are fewer; ties and null ids, which come last, go by the
    vector itself.  Repeated rows are vectors of their own.  Without usable vectors
    the codebooks are empty.
    """
    if not 0 < entries <= ENTRIES:
        raise ValueError(f"a codebook has 1 to {ENTRIES} entries, not {entries}")
    kept = vectors.where(usable(F.col("embedding")))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    width = len(first[0][0]) if first else parts
    if width % parts or any(len(v) != width for (v,) in first):
        raise ValueError(f"vectors need one length that {parts} divides")
    start = whole_numbers(np.array([v for (v,) in first], dtype=np.float64).reshape(-1, width))
    codebooks = np.stack(np.split(start, parts, axis=1))
    chunks = reliable_checkpoint(store_blocks(kept, columns, parts))
    if first:
        for _ in range(rounds):
            codebooks = next_codebooks(chunks, codebooks)
    return codes_of(chunks, codebooks), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
