"""The corpus pipeline from documents to token sequences."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The rows that each stage wrote, by its name."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = str(tmp_path_factory.mktemp("pipeline"))
    tables = data_dir("sf0.001")
    docs, found = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        found[name] = docs = spark.read.parquet(f"{folder}/{name}")
    return found


def test_sequences_hold_the_mixed_texts_in_training_order(stages):
    mixed = corpus_pipeline._numbered(stages["source_mix"]).orderBy("position").collect()
    assert [r["position"] for r in mixed] == list(range(len(mixed)))
    rows = stages["sequence_packing"].collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append(r)
        documents[r["document"]].append(r)
    for held in sequences.values():
        end = 0
        for r in sorted(held, key=lambda r: r["offset"]):
            assert r["offset"] == end and len(r["tokens"]) == r["length"]
            end += r["length"]
        assert end <= 4096
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert sorted(documents) == list(range(len(mixed)))
    for r in mixed:
        ids = [t for p in sorted(documents[r["position"]], key=lambda p: p["piece"]) for t in p["tokens"]]
        assert ids == [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]
    # Documents of an earlier phase never stand behind those of a later one.
    last = -1
    for phase in range(16):
        held = {r["sequence_id"] for r in rows if r["document"] * 16 // len(mixed) == phase}
        assert not held or min(held) > last
        last = max(held, default=last)


def test_stages_keep_columns_and_only_the_mix_repeats(stages):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names[-1] == "sequence_packing"
    assert len({tuple(stages[name].columns) for name in names[:-1]}) == 1
    for name in names[:3]:
        assert stages[name].count() == stages[name].select("doc_id").distinct().count()
