"""Formula-built stand-in embeddings and attention pooling as array expressions.

The stand-in table gives code ``c`` the vector with element ``d`` equal to
``((7c + 3d) mod 11 - 5) / 10``.  It lets the lookup and pooling logic be
checked without a trained model; the pooling expression itself is the one
the sequence model uses: weights are the dot products of each history entry
with the candidate (not normalised), padding code 0 is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAND_IN_WIDTH = 8


def stand_in_vector(code: Column, width: int = STAND_IN_WIDTH) -> Column:
    """The stand-in embedding of ``code`` as ``array<double>``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda d: ((code * 7 + d * 3) % 11 - 5).cast("double") / F.lit(10.0),
    )


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def attention_pool(history: Column, query: Column, width: int = STAND_IN_WIDTH) -> Column:
    """Sum over non-zero history codes of (e_j . q) * e_j, stand-in vectors."""
    entries = F.transform(
        F.filter(history, lambda c: c != 0),
        lambda c: F.struct(
            stand_in_vector(c, width).alias("e"),
            dot(stand_in_vector(c, width), query).alias("w"),
        ),
    )
    return F.aggregate(
        entries,
        F.array_repeat(F.lit(0.0), width),
        lambda acc, s: F.zip_with(acc, s["e"], lambda a, e: a + s["w"] * e),
    )
