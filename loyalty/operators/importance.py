"""How much each input of a tree model matters: the AUC lost when its values are scrambled.

Rows are put in a random order, and each one gets the next row as a partner.  One
input at a time then takes the partner's value, so that every value is used once.
All inputs are scored in the same pass over the rows; only trees that split on the
changed input are walked again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty.operators.metrics import auc_from_counts
from loyalty.operators.ordering import global_rank
from loyalty.operators.trees import Ensemble, batch_kernel

#: Name of the scores with no input changed.
UNCHANGED = ""


def with_partners(rows: DataFrame, columns: Sequence[str], seed: int = 0, order: str = "row_id") -> DataFrame:
    """Add ``_partner``: the ``columns`` of the next row in a random order, the first after the last.

    ``order`` tells rows apart; equal seeds give equal partners.
    """
    keyed = rows.withColumn("_key", F.xxhash64(F.lit(seed), F.col(order)))
    placed = global_rank(keyed, ["_key", order], name="_place").drop("_key")
    n = placed.count()
    partners = placed.select(
        F.when(F.col("_place") == 0, n - 1).otherwise(F.col("_place") - 1).alias("_place"),
        F.struct(*columns).alias("_partner"),
    )
    return placed.join(partners, "_place").drop("_place")


def scrambled_margins(rows: DataFrame, ensemble: Ensemble, rounds: int, inputs: Sequence[str]) -> DataFrame:
    """``feature, label, margin`` of every row: unchanged, and with each input that a tree uses changed."""
    splits = ensemble.left[:rounds] >= 0
    using = {
        i: trees for i in range(len(inputs)) if (trees := np.flatnonzero((splits & (ensemble.feature[:rounds] == i)).any(axis=1))).size
    }
    features_of, tree_outputs = batch_kernel(list(inputs))
    shared = rows.sparkSession.sparkContext.broadcast(ensemble.arrays())

    def task(batches):
        whole = {k: v if k == "depth" else v[:rounds] for k, v in shared.value.items()}
        some = {i: {k: v if k == "depth" else v[trees] for k, v in whole.items()} for i, trees in using.items()}

        def batch_of(feature, labels, outputs):
            # Added tree by tree, so that equal rows get equal margins wherever they stand.
            margin = np.cumsum(outputs * whole["weight"], axis=1)[:, -1]
            return pa.RecordBatch.from_arrays(
                [pa.array([feature] * len(margin)), labels, pa.array(margin)], names=["feature", "label", "margin"]
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            own, labels = features_of(batch), batch.column("label")
            partner = features_of(pa.RecordBatch.from_struct_array(batch.column("_partner")))
            outputs = tree_outputs(whole, own)
            yield batch_of(UNCHANGED, labels, outputs)
            for i, trees in using.items():
                changed, again = own.copy(), outputs.copy()
                changed[:, i] = partner[:, i]
                again[:, trees] = tree_outputs(some[i], changed)
                yield batch_of(inputs[i], labels, again)

    kind = rows.schema["label"].dataType.simpleString()
    return rows.select("label", *inputs, "_partner").mapInArrow(task, f"feature string, label {kind}, margin double")


def permutation_importance(
    rows: DataFrame, ensemble: Ensemble, rounds: int, inputs: Sequence[str], seed: int = 0
) -> DataFrame:
    """``feature, valid_auc, scrambled_auc, importance, importance_rank`` of every input.

    ``rows`` carry ``row_id``, a 0/1 ``label`` and the ``inputs`` of the first
    ``rounds`` trees.  An input that no tree uses, or that has one value on all
    rows, has importance 0.  All figures are NULL if the rows hold only one label.
    """
    spark = rows.sparkSession
    margins = scrambled_margins(with_partners(rows, inputs, seed), ensemble, rounds, inputs)
    counts = margins.groupBy("feature", "margin").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One figure for each input.
    auc = {r["feature"]: r["auc"] for r in auc_from_counts(counts, "feature", "margin", partitions).collect()}
    valid = auc.get(UNCHANGED)
    if valid is None:
        found = [(name, None, None, None, None) for name in inputs]
    else:
        lost = {name: valid - auc.get(name, valid) for name in inputs}
        order = sorted(inputs, key=lambda name: (-lost[name], name))
        found = [(name, valid, auc.get(name, valid), lost[name], rank) for rank, name in enumerate(order, 1)]
    return spark.createDataFrame(
        found, "feature string, valid_auc double, scrambled_auc double, importance double, importance_rank int"
    )
