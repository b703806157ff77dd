"""What each input of a tree model adds to a row's log-odds: exact Shapley values.

While an input is unknown, a split on it gives the mean of both branches, weighted by the
training rows that went each way.  A leaf then counts with the product of one factor for
each input on its path: 1 or 0 for a known input that fits the path or not, and the share
of rows that took the path's turns for an unknown one.

An input's Shapley value averages over all orders in which inputs become known.  That is
the same as letting every other input be known with chance t, and averaging over t from 0
to 1.  For a leaf this is the integral of a polynomial in t whose degree is below the
tree's depth, so a few points give it exactly, for any number of orders.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty.operators.trees import Ensemble, batch_kernel, final_scores

#: The inputs on a leaf's path, the range (above, up to) that each must lie in, the share
#: of training rows that took the path at its splits, and the leaf's log-odds.
Leaf = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float]


def leaves(ensemble: Ensemble, rounds: int) -> list[Leaf]:
    """Every leaf of the first ``rounds`` trees."""
    found = []
    for t in range(rounds):
        waiting = [(0, {})]
        while waiting:
            node, path = waiting.pop()
            left, right = int(ensemble.left[t, node]), int(ensemble.right[t, node])
            if left < 0:
                columns = [np.array(c, dtype=float) for c in zip(*path.values())] or [np.empty(0)] * 3
                # Spark's margin is half the log-odds.
                found.append((np.array(list(path), dtype=int), *columns, 2 * ensemble.weight[t] * ensemble.value[t, node]))
                continue
            feature, threshold = int(ensemble.feature[t, node]), ensemble.threshold[t, node]
            low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
            for child, bounds in ((left, (low, min(high, threshold))), (right, (max(low, threshold), high))):
                taken = ensemble.rows[t, child] / ensemble.rows[t, node]
                waiting.append((child, {**path, feature: (*bounds, share * taken)}))
    return found


def explained_scores(
    rows: DataFrame, ensemble: Ensemble, rounds: int, inputs: Sequence[str], keep: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """``keep..., prob, base, contributions`` of every row.

    ``base`` is the log-odds with no input known, ``contributions`` lists what each input
    adds to it, in the given ``order``.  They add up to the log-odds of ``prob``.  An
    input that no tree uses adds 0.
    """
    paths = leaves(ensemble, rounds)
    base = float(sum(value * share.prod() for *_, share, value in paths))
    points, weights = np.polynomial.legendre.leggauss(ensemble.depth // 2 + 1)
    steps = list(zip((points + 1) / 2, weights / 2))
    places = [list(inputs).index(c) for c in order]
    shared = rows.sparkSession.sparkContext.broadcast(paths)
    features_of, _ = batch_kernel(list(inputs))

    def task(batches):
        for batch in batches:
            x = features_of(batch).T
            added = np.zeros(x.shape)
            for used, low, high, share, value in shared.value:
                fits = (x[used] > low[:, None]) & (x[used] <= high[:, None])
                share = share[:, None]
                for t, weight in steps:
                    factors = t * fits + (1 - t) * share
                    added[used] += value * weight * (fits - share) * factors.prod(axis=0) / factors
            lists = pa.FixedSizeListArray.from_arrays(pa.array(added[places].T.ravel()), len(places))
            columns = [batch.column(c) for c in (*keep, "prob")]
            yield pa.RecordBatch.from_arrays(
                [*columns, lists.cast(pa.list_(pa.float64()))], names=[*keep, "prob", "contributions"]
            )

    scored = final_scores(rows, ensemble, rounds, list(inputs), list(dict.fromkeys([*keep, *inputs])))
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    found = scored.mapInArrow(task, f"{kinds}, prob double, contributions array<double>")
    return found.select(*keep, "prob", F.lit(base).alias("base"), "contributions")
