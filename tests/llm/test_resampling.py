"""Importance resampling against a plain count of every feature.

All texts and ids here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from loyalty.llm import resampling

SCHEMA = "doc_id long, text string, weight string, row string"


def features(text: str | None) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(rows, target, percent=25):
    own = Counter(b for r in rows for b in features(r[1]))
    other = Counter(b for t in target for b in features(t))
    s, t = sum(own.values()), sum(other.values())
    found, order = {}, []
    for place, (doc_id, text, *_) in enumerate(rows):
        buckets = features(text)
        gains = [math.floor(1000 * math.log((other[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found[place] = [doc_id, len(buckets), weight, score, None]
        if len(buckets) >= 39:  # 20 words and the 19 pairs of them
            order.append((-score, doc_id is not None, doc_id or 0, place))
    for rank, (*_, place) in enumerate(sorted(order)[: percent * len(order) // 100], 1):
        found[place][4] = rank
    return found.values()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [" ".join(rng.choice("River stone GREEN walks, over_the été 42 hill".split()) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += [None, "", " ,. ", "x", "word " * 3000, texts[0], texts[0]]
    made = [(i, t, "w", "r") for i, t in enumerate(texts)]
    return [*made, made[3], made[3], (None, texts[5], None, None)]


def test_ranks_match_counting_every_feature(spark, rows):
    target = ["green hill 42", None, "the river walks over the green hill " * 5]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    found = Counter(tuple(r) for r in resampling.rank_documents(docs, texts).collect())
    assert found == Counter(map(tuple, expected(rows, target)))
    drawn = resampling.draw_documents(docs, texts)
    assert drawn.columns == docs.columns
    assert {r["doc_id"] for r in drawn.collect()} == {doc_id for doc_id, *_, rank in found if rank}


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "one two " * 20, "", "")], SCHEMA)
    assert resampling.rank_documents(nothing, some).count() == 0
    assert resampling.draw_documents(nothing, some).count() == 0
    assert resampling.rank_documents(some, nothing, percent=100).first()["rank"] == 1


def test_long_texts_are_cut_between_words(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(500)).encode()
    whole = sorted(np.concatenate([found for _, found in resampling.feature_hashes(text, 3)]).tolist())
    monkeypatch.setattr(resampling, "BLOCK", 10)
    blocks = list(resampling.feature_hashes(text, 3))
    assert len(blocks) > 100 and sum(n for n, _ in blocks) == 500
    assert sorted(np.concatenate([found for _, found in blocks]).tolist()) == whole


def test_planes_give_the_sum_of_products():
    rng = np.random.default_rng(0)
    counts, gains = rng.integers(0, 5000, (7, 128)), rng.integers(-9000, 9000, 128)
    assert (resampling.gain_sums(counts, gains) == counts @ gains).all()
