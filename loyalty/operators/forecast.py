"""Forecasts per merchant from known outcomes and the scores of open pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["user_id", "merchant_id"]


def merchant_returns(known: DataFrame, scored: DataFrame) -> DataFrame:
    """How many new buyers of each merchant are expected to buy again.

    ``known`` pairs have a ``label`` and count as they are; ``scored`` pairs count with
    their ``prob``.  A pair in both is known, and copies of a pair count once.
    """
    labels = known.groupBy(*PAIR).agg(F.max("label").alias("label"), F.lit(True).alias("known"))
    scores = scored.groupBy(*PAIR).agg(F.max("prob").alias("prob"))
    is_open = F.col("known").isNull()
    counts = (
        labels.join(scores, PAIR, "full")
        .groupBy("merchant_id")
        .agg(
            F.count("known").alias("known_buyers"),
            F.count_if(F.col("label") == 1).alias("returned"),
            F.count_if(is_open).alias("open_buyers"),
            F.coalesce(F.sum(F.when(is_open, F.col("prob"))), F.lit(0.0)).alias("expected_returns"),
        )
    )
    rate = (F.col("returned") + F.col("expected_returns")) / (F.col("known_buyers") + F.col("open_buyers"))
    return counts.withColumn("forecast_rate", rate)
