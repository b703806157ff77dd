"""Vector codes against comparing every part with every codebook entry.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from loyalty.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, code string, row string"


def plain_codes(vectors, parts, entries, rounds):
    values = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(values, parts, axis=1):
        book = part[:entries].copy()
        for last in [*[False] * rounds, True]:
            far = ((part[:, None, :] - book) ** 2).sum(axis=-1)
            nearest = far.argmin(axis=1)
            if not last:
                for entry in np.unique(nearest):
                    mine = part[nearest == entry]
                    book[entry] = mine.sum(axis=0) // len(mine)
        codes.append(nearest)
        errors = errors + far.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), errors, np.stack(books)


@pytest.mark.parametrize("scale", [1.0, 50_000.0])
def test_codes_match_comparing_with_every_entry(spark, scale):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(900, 12)) * scale / 8).astype(np.float32)
    vectors[300:600] = vectors[7]  # one vector many times
    vectors[600:] = vectors[rng.integers(0, 5, 300)] + rng.normal(size=(300, 12)).astype(np.float32) * scale / 500
    rows = [(i, v.tolist(), "c", "r") for i, v in enumerate(vectors)]
    odd = [(-1, None, "", ""), (-2, [float("nan")] * 12, "", ""), (-3, [None] * 12, "", ""), (-4, [float("inf")] * 12, "", ""), (-5, [], "", "")]
    made = spark.createDataFrame([*odd, *rows], SCHEMA).repartition(5)
    found, books = vector_codes.compress_vectors(made, parts=3, entries=40, rounds=3)
    codes, errors, expected = plain_codes(vectors, 3, 40, 3)
    assert (books == expected).all()
    got = {r["vec_id"]: (list(r["code"]), r["error"]) for r in found.collect()}
    assert got == {i: (c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist()))}


def test_few_repeated_and_extreme_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0, 4.0]), (1, [1.0, 2.0, 3.0, 4.0]), (None, [3e38, -3e38, 0.0, 0.0])]
    made = spark.createDataFrame([(*r, "c", "r") for r in rows], SCHEMA)
    found, books = vector_codes.compress_vectors(made)
    assert books.shape == (4, 3, 1) and sorted(r["error"] for r in found.collect()) == [0, 0, 0]
    found, books = vector_codes.compress_vectors(made.where("false"))
    assert found.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="length"):
        vector_codes.compress_vectors(made, parts=3)


def test_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    path = grid[vector_codes.hilbert_order(grid, bits=3)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_far_entries_are_not_compared():
    rng = np.random.default_rng(4)
    centres = rng.integers(-500, 500, (40, 4))
    members = np.repeat(centres, 64, axis=0) + rng.integers(-3, 4, (40 * 64, 4))
    _, blocks = vector_codes.Blocks.sort(members)
    assert blocks.shortlists(centres).mean() < 0.2
