"""Words of UTF-8 text inside Arrow batches.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return, which is what ``bytes.split()``
yields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: Regular expression class of the characters between words.
SPACE = r"[\x20\x09-\x0D]"

#: Text handled at once; a single longer text is handled alone.
SLICE_BYTES = 16 << 20


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def encoded(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """UTF-8 bytes of every text; null counts as empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of every word."""
    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def single_spaced(text: Column) -> Column:
    """The words of ``text`` joined by one space; null counts as empty."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", " "))


def row_key(*columns: str) -> Column:
    """64-bit key of a row: rows equal in ``columns`` share it."""
    return F.xxhash64(*columns)


def free_name(name: str, columns: list[str]) -> str:
    """``name``, after as many underscores as it takes to differ from all ``columns``."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def spares_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operator`` take documents with columns named like those that it adds for itself.

    Operators mark their own columns with an underscore.  Given ones that start with it
    bear other names while the operator runs.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        marked = [c for c in docs.columns if c.startswith("_")]
        spared = {c: free_name(f"given{i}", docs.columns) for i, c in enumerate(marked)}
        found = operator(docs.withColumnsRenamed(spared), *args, **options)
        return found.withColumnsRenamed({new: old for old, new in spared.items()})

    return run
