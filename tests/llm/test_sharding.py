"""Shards of nearly equal size.  All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loyalty.llm import sharding

SCHEMA = "doc_id long, text string, shard int, _row string"


def placed(docs, **options):
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    return sharding.assign_shards(docs, columns, **options).collect()


def check(found, rows, shards):
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(r[:2] for r in rows)
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert set(slots) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_shards_are_equal_though_a_third_of_all_rows_is_one_text(spark):
    texts = [f"text {i} " * (i % 40) for i in range(6000)]
    texts += ["copied text " * 10] * 3000 + ["é"] * 40 + [None] * 2000 + [""] * 30
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    found = placed(spark.createDataFrame(rows, SCHEMA).repartition(5), shards=8)
    sizes = check(found, rows, 8)
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 8 + 2 * 400
    homes = defaultdict(set)
    for r in found:
        homes[r["text"]].add(r["shard"])
    assert [t for t, s in homes.items() if len(s) > 1] == ["copied text " * 10]


def test_copies_stay_together_where_a_shard_has_room(spark):
    texts = [f"{i} " * 30 for i in range(3000)] + ["some copied text"] * 1500 + ["another text"] * 1200
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    found = placed(spark.createDataFrame(rows, SCHEMA), shards=4, ranges=256)
    sizes = check(found, rows, 4)
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert len({r["shard"] for r in found if r["text"] == "some copied text"}) == 1
    assert len({r["shard"] for r in found if r["text"] == "another text"}) == 1


def test_written_shards_hold_all_rows_and_columns(spark, scratch_dir):
    rows = [(i, f"t{i % 300}" * 9, i, "x") for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    name = sharding.write_shards(docs, f"{scratch_dir}/shards", shards=3)
    stored = spark.read.parquet(f"{scratch_dir}/shards")
    assert name == "_shard" and stored.columns == [*docs.columns, name]
    assert sorted(map(tuple, stored.drop(name).collect())) == rows
    sizes = [r["n"] for r in stored.groupBy(name).agg(F.sum(F.length("text") + 1).alias("n")).collect()]
    assert len(sizes) == 3 and max(sizes) < 1.05 * min(sizes)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_documents_than_shards(spark, count):
    docs = spark.createDataFrame([(i, "abc", None, None) for i in range(count)], SCHEMA)
    assert len(placed(docs)) == count


def test_splitters_are_found_by_binary_search(spark):
    splitters = [-5, 0, 7, 8, 100]
    rows = spark.createDataFrame([(v,) for v in range(-10, 120)], "v long")
    found = rows.select("v", sharding.range_of(F.col("v"), splitters).alias("r")).collect()
    assert all(r == sum(s <= v for s in splitters) for v, r in found)
    assert rows.select(sharding.range_of(F.col("v"), [])).distinct().collect() == [(0,)]
