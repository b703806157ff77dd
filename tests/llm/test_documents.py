"""Operators on documents against brute-force versions on small rows.

All texts, ids and sources here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loyalty.llm import (
    language_model,
    mixing,
    packing,
    quality_votes,
    repeated_passages,
    simhash,
    token_counts,
)
from loyalty.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, lang string, size string, _n string"


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Plain, copied, overlapping, repeated, null and empty texts; clashing column names."""
    rng = random.Random(5)
    shared = words(rng, 60)
    texts = [words(rng, rng.randrange(1, 200)) for _ in range(40)]
    texts += [texts[0], texts[3], texts[3]]
    texts += [f"{words(rng, 20)}\n {shared}\t{words(rng, 9)}" for _ in range(6)]
    texts += ["a b c " * 40, "", None, "  \n", "x", words(rng, 20_000), "Ünï code 　 ok"]
    out = [(i, t, ("s1", "s2", None)[i % 3], "en" if i % 4 else None, "x", "y") for i, t in enumerate(texts)]
    return [*out, out[7], out[7], (None, texts[9], "s1", "en", "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_repeated_passages_match_counting_every_window(docs, rows, nothing):
    texts = [(r[0], (r[1] or "").encode().split()) for r in rows]
    windows = Counter(tuple(w[i : i + 35]) for _, w in texts for i in range(len(w) - 34))
    expected = Counter()
    for doc, w in texts:
        gone = [False] * len(w)
        for i in range(len(w) - 34):
            if windows[tuple(w[i : i + 35])] > 1:
                gone[i : i + 35] = [True] * 35
        expected[doc, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g)] += 1
    found = repeated_passages.remove_repeated_passages(docs)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    assert expected == Counter(
        (r["doc_id"], r["n_words"], r["n_removed"], b" ".join((r["text"] or "").encode().split()))
        for r in found.collect()
    )
    assert any(k[2] for k in expected)
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_near_duplicates_match_comparing_all_pairs(spark, nothing):
    rng = random.Random(2)
    base = [words(rng, 300) for _ in range(12)]
    texts = base + [t.replace(t.split()[k], "changed", 1) for t in base for k in (5, 80)] + ["", None, "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = np.array([simhash.fingerprint((t or "").encode()) for t in texts], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in np.flatnonzero(near[i])) for i in range(len(texts))]
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == dict(enumerate(group)) and len(set(group)) < len(texts)
    assert simhash.keep_one_of_each_group(docs.union(docs)).count() == len(set(group))
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_components_of_long_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
    assert len(found) == 43


def test_mix_meets_targets_and_repeats_at_most_three_times(docs, nothing):
    found = mixing.assign_positions(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    assert all(r["taken"] <= 3 * r["size"] for r in found)
    sources = {r["source"]: (r["source_size"], r["target"]) for r in found}
    assert sum(t for _, t in sources.values()) == pytest.approx(sum(s for s, _ in sources.values()))
    mixed = mixing.mix_sources(docs)
    taken = Counter()
    for r in mixed.collect():
        taken[r["source"]] += len(r["text"].encode().split())
    for source, (_, target) in sources.items():
        assert taken[source] == pytest.approx(target, abs=1)
    assert mixed.columns == docs.columns
    assert mixing.mix_sources(nothing).count() == 0


def test_targets_stop_at_the_limit_and_share_the_excess(spark):
    # Weights 1, 2, 3 would give the smallest source 50 of 100 words.
    rows = [("a", 60, 1.0, 1.0), ("b", 36, 2.0, 2.0), ("c", 4, 3.0, 3.0)]
    sources = spark.createDataFrame(rows, "source string, source_size long, start_weight double, end_weight double")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    assert found == pytest.approx({"a": 88 / 3, "b": 176 / 3, "c": 12})


def test_counts_of_a_text_by_hand(spark):
    text = "a b c a b c\n\n x# \na b c a b c\n\ta<"
    row = spark.createDataFrame([(text,), (None,)], "text string")
    first, null = (r[0] for r in row.select(quality_votes.text_counts(F.col("text"))).collect())
    assert (first["n_words"], first["word_chars"], first["n_symbols"]) == (14, 16, 2)
    assert (first["n_dup_lines"], first["n_lines"], first["n_repeat_words"]) == (1, 4, 12)
    assert set(null) == {0}


def test_votes_separate_noise_from_prose(spark, nothing):
    rng = random.Random(1)
    prose = [" ".join("abcdefgh"[: rng.randrange(3, 8)] + rng.choice("xyz") for _ in range(120)) for _ in range(60)]
    noise = [" ".join(w + "$$%" for w in words(rng, 120).split()) for _ in range(12)]
    texts = [" ".join(f"{a}{chr(97 + i % 26)}{chr(97 + j % 26)}" for j, a in enumerate(t.split())) for i, t in enumerate(prose)]
    docs = spark.createDataFrame(list(enumerate([*texts, *noise, "short", None])), "doc_id long, text string")
    kept = {r["doc_id"] for r in quality_votes.judge_documents(docs).where("kept").collect()}
    assert kept == set(range(60))
    assert quality_votes.keep_good_documents(docs).count() == 60
    assert quality_votes.judge_documents(nothing).count() == 0


def test_packing_is_gapless_tight_and_keeps_every_id(docs, rows, nothing):
    path = tokenizer("word_bpe_49k.json")
    encode = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path, limit=256).collect()
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in found)
    end = {}
    for sequence, offset, length in places:
        assert offset == end.get(sequence, 0)
        end[sequence] = offset + length
    assert max(end.values()) <= 256
    assert len(end) <= 1.05 * sum(end.values()) / 256 + 1
    expected = Counter()
    for row in rows:
        ids = [*encode.encode(row[1] or "", add_special_tokens=False).ids, 1]
        for i in range(0, len(ids), 256):
            part = np.array(ids[i : i + 256], dtype="<u4").tobytes()
            expected[row[0], i // 256, i, len(part) // 4, zlib.crc32(part)] += 1
    assert expected == Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found)
    assert packing.pack_documents(nothing, path).count() == 0


def test_remembered_words_give_the_ids_of_whole_texts():
    encoder = packing.Encoder(tokenizer("word_bpe_49k.json"))
    # Made-up texts: letters that change form, marks, contractions, special tokens, odd white space.
    texts = [
        "One word, one Word. ONE (word) it's don't' x1 2nd.",
        "\u0130stanbul \u039f\u0394\u039f\u03a3, e\u0301. \u00e9, \u1e9e. a\u200d. \ud55c\uad6d\uc5b4. \u00bd",
        "x<|endoftext|>, <|startoftext|> \x01 a\x01 b\x01. \x1c ab\x1c. a\u00a0b.",
        "", " ", ".", "word",
    ]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for _ in range(2):
        found = [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder([t.encode() for t in texts])]
        assert found == [e.ids for e in whole]


def test_prefix_counts_match_encoding_every_prefix(docs, rows, nothing):
    path = tokenizer("byte_bpe_50k.json")
    counter, encode = token_counts.PrefixCounter(path), Tokenizer.from_file(path)
    rng = random.Random(4)
    parts = ["a", " ", "  ", "\n", "'", "'ll", "'re", "the", " word", "é", "<|endoftext|>", "<|end", "1", "!", "中", "　"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        expected = [len(encode.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == expected
        assert counter.count(text) == expected[-1]
    expected = Counter((r[0], len(encode.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
    found = token_counts.count_tokens(docs, path).collect()
    assert expected == Counter((r["doc_id"], r["n_tokens"]) for r in found)
    cut = token_counts.truncate_texts(docs, path, 50).collect()
    assert max(len(encode.encode(r["text"] or "").ids) for r in cut) == 50
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_stored_prefix_counts_answer_budgets(spark, docs, nothing, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    encode = Tokenizer.from_file(path)
    token_counts.prefix_counts(docs, path).write.parquet(f"{tmp_path}/counts")
    stored = spark.read.parquet(f"{tmp_path}/counts")
    assert stored.count() == docs.count()
    budget = F.when(F.length("text") % 2 == 0, 7).otherwise(30)
    found = stored.select("text", budget.alias("budget"), token_counts.characters_within(budget).alias("n")).collect()
    for text, most, n in found:
        text = text or ""
        sizes = [len(encode.encode(text[:k], add_special_tokens=False).ids) for k in range(min(len(text), 400) + 1)]
        assert sizes[n] <= most and all(size > most for size in sizes[n + 1 :])
    assert {r["n"] for r in stored.select(token_counts.characters_within(-1).alias("n")).collect()} == {None}
    assert token_counts.prefix_counts(nothing, path).count() == 0


def test_remembered_words_stay_bounded(monkeypatch):
    # Made-up texts full of long words that never come again.
    texts = [" ".join(f"{i}x{'ab' * 50}{k}." for k in range(5)) for i in range(300)]
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", 60_000)
    monkeypatch.setattr(token_counts, "REMEMBERED_TEXT", 5_000)
    encoder, counter = packing.Encoder(tokenizer("word_bpe_49k.json")), token_counts.PrefixCounter(tokenizer("byte_bpe_50k.json"))
    whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder([t.encode() for t in texts])] == whole
    assert [counter.count(t) for t in texts] == [len(e.ids) for e in counter.tokenizer.encode_batch(texts)]
    assert sum(map(len, encoder.words)) < 150_000 and sum(map(len, counter.words)) <= 5_000
    assert max(map(len, counter.parts)) <= token_counts.LONGEST_PART


def test_language_model_beats_word_counts_on_held_out_text(spark, docs, nothing):
    rng = random.Random(3)
    # Two made-up languages: the words before tell which one comes next.
    texts = [" ".join(f"{rng.randrange(80)}{side}" for _ in range(80)) for side in ("aa", "ee") for _ in range(150)]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = language_model.score_documents(made, F.col("doc_id") % 5 == 0).toPandas()
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in [*t.split(), ""])
    total = sum(counts.values()) + len(counts) + 1
    for doc, base in zip(found["doc_id"], found["base_score"]):
        assert base == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in [*texts[doc].split(), ""]))
    held_out = found[found["held_out"]]
    assert held_out["score"].sum() > held_out["base_score"].sum() + 0.1 * held_out["n_tokens"].sum()
    assert language_model.score_documents(docs, F.lit(None).cast("boolean")).where("score < 0").count() == docs.count()
    assert language_model.score_documents(nothing, F.lit(True)).count() == 0


def test_language_model_learns_from_many_words(spark):
    rng = random.Random(9)
    # Made-up texts: 300 words of one ending, each of which always comes before the same other one.
    texts = []
    for _ in range(400):
        firsts = [rng.randrange(150) for _ in range(40)]
        texts.append(" ".join(f"{k}first {k}then" for k in firsts).replace("first", "xyz").replace("then", "-xyz"))
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language_model.score_documents(made, F.col("doc_id") % 5 == 0).where("held_out").toPandas()
    assert found["score"].sum() > found["base_score"].sum() + 0.3 * found["n_tokens"].sum()


def test_columns_named_like_the_operators_own_are_kept(spark):
    names = ["_row", "_equal", "_size", "_part", "_copy", "_spots", "_group", "_Split", "given0"]
    rng = random.Random(4)
    rows = [(i, words(rng, 80), "s", *(f"{n}{i}" for n in names)) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    removed = repeated_passages.remove_repeated_passages(docs)
    for found in (removed.drop("n_words", "n_removed"), simhash.keep_one_of_each_group(docs), mixing.mix_sources(docs)):
        assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == rows
    good = quality_votes.keep_good_documents(docs)
    assert good.columns == docs.columns and set(map(tuple, good.collect())) <= set(rows)
