"""Near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint bit is set if it is set in more than half of the hashes of the
text's word shingles.  Two documents are linked if their fingerprints differ in
at most ``radius`` bits; groups are the connected components.

Distinct fingerprints are compared exactly, tile against tile, with exclusive-or
and bit counts.  Fingerprints within the radius agree in at least one of
``radius + 1`` bands of bits, and their population counts differ by the radius
at most.  So a fingerprint is dealt to one group per band value and range of
population counts, and inside a group tiles sorted by population count are
skipped as soon as those counts lie too far apart.  Groups larger than
``GROUP`` are cut into slices, and each pair of slices is compared in a task of
its own.  Groups report one link per fingerprint, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loyalty.llm.components import connected_components
from loyalty.llm.words import encoded, row_key, slices, spares_columns
from loyalty.session import reliable_checkpoint

BITS = 64

#: Rows and columns of one comparison.
TILE = 1024

#: Fingerprints of one group that are compared in one piece.
GROUP = 16384

#: Words of a text whose shingles are held at once.
BLOCK = 1 << 18


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of a text, A-Z read as a-z; 0 for a text without words."""
    words = text.lower().split()
    total, ones = max(len(words) - shingle + 1, min(len(words), 1)), np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, BLOCK):
        part = words[start : start + BLOCK + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        found = np.fromiter((xxh64_intdigest(b" ".join(r), 42) for r in runs), dtype="<u8")
        bits = np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` of ``docs`` and its ``fingerprint`` as a signed 64-bit number."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle) for t in encoded(batch)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {kind}, fingerprint long")


def linked(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints with a neighbour, and one member of each one's component."""
    values = values[np.argsort(np.bitwise_count(values), kind="stable")]
    counts = np.bitwise_count(values).astype(np.int64)
    near = np.zeros(values.size, dtype=bool)
    for i in range(0, values.size, TILE):
        for j in range(i, values.size, TILE):
            rows, columns = slice(i, i + TILE), slice(j, j + TILE)
            if counts[j] - counts[rows][-1] > radius:
                break
            close = np.bitwise_count(values[rows, None] ^ values[None, columns]) <= radius
            if i == j:
                np.fill_diagonal(close, False)
            near[rows] |= close.any(axis=1)
            near[columns] |= close.any(axis=0)
    rest, nodes, roots = values[near], [], []
    while rest.size:
        root, front, rest = rest[0], rest[:1], rest[1:]
        while front.size:
            nodes.append(front)
            roots.append(np.full(front.size, root))
            reached = np.zeros(rest.size, dtype=bool)
            for i in range(0, front.size, 64):
                reached |= (np.bitwise_count(front[i : i + 64, None] ^ rest[None, :]) <= radius).any(axis=0)
            front, rest = rest[reached], rest[~reached]
    if not nodes:
        return values[:0], values[:0]
    return np.concatenate(nodes), np.concatenate(roots)


def _compare(radius: int):
    """A task over fingerprints sorted by group: links between those within the radius."""

    def links(values: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        found, start = [], 0
        for end in ends:
            if end - start > 1:
                found.append(linked(np.unique(values[start:end]), radius))
            start = end
        a = np.concatenate([x for x, _ in found] or [values[:0]])
        b = np.concatenate([x for _, x in found] or [values[:0]])
        return pa.RecordBatch.from_arrays(
            [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"]
        )

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, values = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        for batch in batches:
            group = np.concatenate([group, batch.column("_group").to_numpy()])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy().view(np.uint64)])
            ends = np.flatnonzero(group[1:] != group[:-1]) + 1
            if ends.size:
                yield links(values, ends)
                group, values = group[ends[-1] :], values[ends[-1] :]
        yield links(values, np.array([values.size]))

    return task


def fingerprint_links(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Edges ``a, b`` that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    width = BITS // (radius + 1)
    value = F.col("fingerprint")
    bands = F.array(
        *(
            F.struct(
                F.lit(i).alias("band"),
                F.shiftrightunsigned(value, i * width).bitwiseAND((1 << width) - 1).alias("bits"),
            )
            for i in range(radius + 1)
        )
    )
    step, count = radius + 1, F.bit_count(value)
    low = F.floor(count / step).cast("int")
    # A range holds the counts of its own step and the next ``radius`` ones.
    ranges = F.when((count % step == radius) | (low == 0), F.array(low)).otherwise(F.array(low, low - 1))
    dealt = (
        fingerprints.select("fingerprint", F.explode(bands).alias("_b"), ranges.alias("_r"))
        .select("fingerprint", "_b.band", "_b.bits", F.explode("_r").alias("range"))
    )
    keys = ["band", "bits", "range"]
    sizes = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    parts = F.ceil(F.col("_n") / GROUP).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_parts")).cast("int")
    grouped = (
        dealt.join(sizes, keys)
        .withColumn("_parts", parts)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .where("_parts = 1 or _own <> _other")
        .select(
            F.xxhash64(*keys, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("_group"),
            "fingerprint",
        )
    )
    return (
        grouped.repartition("_group").sortWithinPartitions("_group").mapInArrow(_compare(radius), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included; it is null where a whole group has null ids.  Null and empty texts
    have fingerprint 0 and are linked like others.  Repeated rows are returned as
    often as they come.
    """
    prints = reliable_checkpoint(with_fingerprints(docs, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_least"))
    found = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    joined = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "_least", F.coalesce("component", "fingerprint").alias("_c")
    )
    least = joined.groupBy("_c").agg(F.min("_least").alias("component_id"))
    groups = joined.join(least, "_c").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


@spares_columns
def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row left of every group of near duplicates.

    Rows are told apart by id and text, so null or repeated ids do no harm; of
    rows that agree in both, one stays.
    """
    rows = docs.withColumn("_row", row_key("doc_id", "text"))
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle, radius)
    kept = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_row")).count()
    single, several = kept.where("count = 1").select("_row"), kept.where("count > 1").select("_row")
    copies = rows.join(several, "_row", "left_semi").dropDuplicates(["_row"])
    return rows.join(single, "_row", "left_semi").unionByName(copies).drop("_row")
