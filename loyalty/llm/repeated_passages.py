"""Removal of passages that occur more than once in a corpus.

A *window* is a run of ``window`` consecutive words of one document.  Every
word covered by a window that also starts at any other place, in the same or
another document, is removed.

Hashing every window of the corpus would shuffle as many rows as there are
words.  Instead shorter *anchors* are hashed, and only at positions whose
remainder modulo a period lies in a difference cover: for any two positions
some common shift below the period moves both into the cover.  Two equal
windows therefore always share an anchor at the same shift.  Anchors that occur
once are dropped; around the others the comparison extends to the whole
windows, whose hashes decide.  No pairs are formed: equal hashes are counted.

Each task settles repeats inside its own slice of text first, so a passage
that a third of all documents share reaches the shuffle once per slice.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalty.llm.words import encoded, hashes, row_key, slices, spares_columns

#: Difference cover: every remainder modulo PERIOD is a difference of two members.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)

#: Odd multipliers: of the rolling hash, and to tell copies of a run apart.
FIRST, SECOND = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

#: Words of the short runs whose smallest hash decides where a window is counted.
SHORT = 5

_RUNS = "_group long, _row long, _place int, _keys array<long>"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


@lru_cache(maxsize=4)
def _powers(multiplier: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    both = []
    for base in (multiplier, pow(multiplier, -1, 1 << 64)):
        row = np.full(size, base, dtype=np.uint64)
        row[0] = 1
        both.append(np.cumprod(row, dtype=np.uint64))
    return both[0], both[1]


def run_hashes(words: np.ndarray, length: int, multiplier: int = FIRST) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, given the words' hashes."""
    runs = words.size - length + 1
    if runs <= 0:
        return np.empty(0, dtype=np.uint64)
    power, inverse = _powers(multiplier, 1 << max(12, words.size.bit_length()))
    total = np.zeros(words.size + 1, dtype=np.uint64)
    np.cumsum(words * power[: words.size], out=total[1:])
    return (total[length:] - total[:-length]) * inverse[:runs]


def _copies(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each key among its equals, and whether it has any."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.ones(keys.size, dtype=bool)
    first[1:] = ordered[1:] != ordered[:-1]
    place = np.arange(keys.size)
    number, several = np.empty_like(place), np.empty(keys.size, dtype=bool)
    number[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    several[order] = ~(first & np.append(first[1:], True))
    return number, several


def _runs(choose, length: int, together: bool):
    """A task that emits the runs of ``length`` words at the positions ``choose`` picks.

    Repeats inside a slice of text are settled there: equal runs after the first
    are counted in groups of their own, so no group gathers more than one of each
    slice.  ``together``: neighbouring runs with the same smallest hash of a short
    run inside them travel as one row, as equal runs agree in that hash too.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, at, key, group = [], [], [], []
            spots = batch.column("_spots") if "_spots" in batch.schema.names else None
            for i, (row, text) in enumerate(zip(batch.column("_row").to_pylist(), encoded(batch))):
                words = hashes(text.split())
                chosen = choose(words.size, None if spots is None else spots[i].values.to_numpy())
                if not chosen.size:
                    continue
                rows.append(row)
                at.append(chosen)
                key.append(run_hashes(words, length)[chosen])
                if together:
                    short = np.lib.stride_tricks.sliding_window_view(run_hashes(words, SHORT), length - SHORT + 1)
                    group.append(short[chosen].min(axis=1))
            if not rows:
                continue
            row = np.repeat(np.array(rows, dtype=np.int64), [a.size for a in at])
            places, keys = np.concatenate(at), np.concatenate(key)
            number, several = _copies(keys)
            groups = (np.concatenate(group) if together else keys) + number.astype(np.uint64) * np.uint64(SECOND)
            starts, members = np.arange(row.size), pa.nulls(row.size, pa.list_(pa.int64()))
            if together:
                new = np.ones(row.size, dtype=bool)
                new[1:] = (groups[1:] != groups[:-1]) | (places[1:] != places[:-1] + 1)
                new[1:] |= (row[1:] != row[:-1]) | (several[1:] != several[:-1])
                starts = np.flatnonzero(new)
                ends = pa.array(np.append(starts, row.size), pa.int32())
                members = pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64)))
            place = (2 * places[starts] + several[starts]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups[starts].view(np.int64)), pa.array(row[starts]), pa.array(place), members],
                names=["_group", "_row", "_place", "_keys"],
            )

    return task


def _repeated(runs: DataFrame) -> DataFrame:
    """Positions per row whose run of words occurs more than once anywhere.

    A row is one run, counted by ``_group``, or several neighbouring ones with
    ``_keys`` to count them by.  ``_place`` is the first position, doubled, plus
    one if the slice has the run several times.
    """
    same = Window.partitionBy("_group", "_key")
    return (
        runs.repartition("_group")
        .select("_group", "_row", "_place", F.posexplode_outer("_keys").alias("_i", "_key"))
        .withColumn("_n", F.count(F.lit(1)).over(same))
        .where((F.col("_n") > 1) | (F.col("_place") % 2 != 0))
        .groupBy("_row")
        .agg(F.collect_list(F.shiftright("_place", 1) + F.coalesce("_i", F.lit(0))).alias("_spots"))
    )


@spares_columns
def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` without the words that lie in repeated windows.

    Needs a column ``text`` and keeps all columns, adding (or replacing)
    ``n_words`` and ``n_removed``.  What is left of a text keeps its own white
    space.  Repeats are judged on the input, so every copy of a passage goes.
    A null text has no words and stays null; equal rows are copies of each
    other, so long enough ones lose all their words.  ``window`` must be at
    least 22 words, one more than the period of the cover.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be longer than {PERIOD} words")
    anchor = window - PERIOD + 1
    covered = np.isin(np.arange(PERIOD), COVER)

    def anchors(n: int, _) -> np.ndarray:
        if n < window:
            return np.empty(0, dtype=np.int64)
        at = np.arange(n - anchor + 1)
        return at[covered[at % PERIOD]]

    def around(n: int, spots: np.ndarray) -> np.ndarray:
        near = np.zeros(n + 1, dtype=np.int64)
        np.add.at(near, np.maximum(spots - PERIOD + 1, 0), 1)
        np.add.at(near, spots + 1, -1)
        return np.flatnonzero(np.cumsum(near)[: n - window + 1])

    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    rows = docs.select(*names, row_key(*_identity(docs)).alias("_row"))
    found = _repeated(rows.select("_row", "text").mapInArrow(_runs(anchors, anchor, together=False), _RUNS))
    found = _repeated(rows.join(found, "_row").mapInArrow(_runs(around, window, together=True), _RUNS))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, n_words, n_removed = [], [], []
            for value, text, spots in zip(batch.column("text"), encoded(batch), batch.column("_spots")):
                if not spots.is_valid:
                    n_words.append(len(text.split()))
                    n_removed.append(0)
                    texts.append(value.as_py())
                    continue
                words = _WORD.findall(text)
                at = spots.values.to_numpy()
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                keep = np.cumsum(change[:-1]) == 0
                texts.append(b"".join(w for w, k in zip(words, keep) if k).decode())
                n_words.append(len(words))
                n_removed.append(len(words) - int(keep.sum()))
            columns = [
                pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names
            ]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=[*names, "n_words", "n_removed"],
            )

    schema = T.StructType([docs.schema[c] for c in names])
    schema = schema.add("n_words", "long").add("n_removed", "long")
    return rows.join(found, "_row", "left").mapInArrow(cut, schema)


def _identity(docs: DataFrame) -> list[str]:
    """Columns that tell rows apart: the id, if there is one, and the text."""
    return [c for c in ("doc_id", "text") if c in docs.columns]
