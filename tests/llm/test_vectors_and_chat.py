"""Nearest neighbours against brute force, and chat formatting as a round trip.

All vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np

from loyalty.llm import chat, neighbours

SCHEMA = "vec_id long, embedding array<float>"


def test_neighbours_match_brute_force_on_most_ranks(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[100:400] = points[100]  # one vector many times
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(None, [9.0] * 16), (9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=10).toPandas()
    exact, hits = points.astype(np.float64), 0
    for query, group in found.groupby("query_id"):
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:10]
        group = group.sort_values("rank")
        assert group["rank"].tolist() == list(range(1, 11))
        assert np.allclose(scores[group["vec_id"]], group["score"])
        assert (np.diff(group["score"]) <= 0).all()
        hits += len(set(order) & set(group["vec_id"]))
    assert found["query_id"].nunique() == 60 and hits >= 0.9 * 600


def test_few_vectors_return_all_others(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], SCHEMA)
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 1"), k=20).collect()
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"])] == [3, 2, 0]
    assert neighbours.nearest_neighbours(vectors.where("false"), vectors).count() == 0


def test_few_vectors_are_searched_by_the_given_share(spark):
    points = np.random.default_rng(2).normal(size=(200, 16))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], SCHEMA)
    found = neighbours.nearest_neighbours(vectors, vectors, k=5, share=0.02).toPandas()
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, :5]
    hits = sum(v in best[q] for q, v in zip(found["query_id"], found["vec_id"]))
    assert len(found) == 1000 and hits < 1000


def test_marked_turns_can_be_read_back():
    rng = random.Random(0)
    parts = ["\\", "###", " ", "</turn>", "</turn>\n", ": ", "<", "/turn>", "a", "\n", "#", "é", ":"]
    for _ in range(500):
        turns = [
            chat.Turn(rng.choice(["user", "assistant", "a:b", ""]), "".join(rng.choices(parts, k=rng.randrange(8))))
            for _ in range(rng.randrange(6))
        ]
        found = chat.render_conversation(turns, context=2)
        assert chat.read_turns(found.formatted) == turns and found.rewritten_at is None
        assert [chat.unescape(found.formatted[a:b]) for a, b in found.texts] == [t.text for t in turns]


def test_a_template_that_rewrites_history_is_noticed():
    def last_only(turns):
        return "".join(f"[{t.text if i == len(turns) - 1 else '...'}]" for i, t in enumerate(turns))

    turns = [chat.Turn("user", "one"), chat.Turn("assistant", "two"), chat.Turn("user", "three")]
    found = chat.render_conversation(turns, last_only)
    assert found.rewritten_at == 1 and found.formatted == last_only(turns)


def test_long_conversations_are_rendered_from_their_first_turn():
    def strict(turns):
        if turns[0].role != "system":
            raise ValueError("the first turn must be the system's")
        # The rules are left out while turn 20 is the last one.
        return "".join(f"[{t.text}]" for t in turns[len(turns) == 20 :])

    turns = [chat.Turn("system", "rules"), *(chat.Turn("user", f"t{i}") for i in range(29))]
    found = chat.render_conversation(turns, strict)
    assert found.formatted == strict(turns) and found.rewritten_at == 19


def test_conversations_keep_odd_rows(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", None), (None, 0, None, "x"), (1, 1, "assistant", "yes")]
    made = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(made).collect()}
    assert found[1]["n_turns"] == 3 and found[1]["loss_chars"] == 6 and found[None]["n_turns"] == 1
    assert chat.conversation_digests(made.where("false")).count() == 0
