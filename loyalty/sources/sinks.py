"""Writers for job results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_predictions(scores: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``user_id, merchant_id, prob`` as CSV with a header, in ``row_id`` order.

    The rows are range-partitioned on ``row_id``, so the part files, read in
    path order, list the pairs in their input order.  ``single_file`` writes
    one file through one task, for small outputs only.
    """
    ordered = scores.orderBy("row_id")
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.select("user_id", "merchant_id", "prob").write.mode("overwrite").option(
        "header", True
    ).csv(path)
