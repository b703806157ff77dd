"""Named queries over a folder of input tables.

Every function takes a SparkSession and the folder holding ``user_log``,
``user_info``, ``train_pairs``, ``test_pairs`` and ``pair_samples`` (Parquet)
and returns a lazy DataFrame.  They are the units the command line, the
benchmarks and the tests run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalty.functions.ratios import safe_ratio
from loyalty import schemas
from loyalty.functions import embeddings
from loyalty.operators import cleaning, explanations, forecast, importance, indicators, metrics, profiles, splits
from loyalty.plans import  features, sequence
from loyalty.session import checkpoint_dir
from loyalty.sources import TableSet, read_table
from loyalty.streaming import FeatureStream


def _tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet.from_dir(spark, folder)


def _clean(tables: TableSet) -> DataFrame:
    return cleaning.clean_log(tables.raw("user_log"))


def _candidates(tables: TableSet) -> DataFrame:
    return cleaning.candidate_pairs(tables.candidates_raw(), tables.raw("user_info"))


# ----------------------------------------------------------------- cleaning

def clean_user_log(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned log with its 0-based log position ``log_seq``."""
    return cleaning.clean_log(_tables(spark, folder).log())


def parse_time_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct time_stamp text with hour, minute and time of day."""
    return cleaning.parse_time_stamps(_tables(spark, folder).raw("user_log"))


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Train then test pairs, numbered, with filled profile codes."""
    return _candidates(_tables(spark, folder))


def profile_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot age range and gender of every candidate row."""
    c = _candidates(_tables(spark, folder))
    return c.select("row_id", "user_id", "merchant_id", *indicators.profile_indicators())


# ------------------------------------------------------------- user grain

def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """u1-u10 and r1 per shopper."""
    return profiles.user_profile(profiles.events(_clean(_tables(spark, folder)).repartition("user_id")))


def user_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows per shopper."""
    log = _tables(spark, folder).raw("user_log")
    return log.groupBy("user_id").agg(F.count(F.lit(1)).alias("u1"))


def user_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct items, categories, merchants and brands per shopper."""
    log = _clean(_tables(spark, folder))
    counts = {"u2": "item_id", "u3": "cat_id", "u4": "merchant_id", "u5": "brand_id"}
    return profiles.distinct_ids(log, ["user_id"], counts)


def user_time_span(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest time of day per shopper and the hours between."""
    return profiles.time_span(_clean(_tables(spark, folder)), ["user_id"], "u6")


def user_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, add-to-carts, purchases and favourites per shopper."""
    log = _tables(spark, folder).raw("user_log")
    return log.groupBy("user_id").agg(*profiles._action_counts(["u7", "u8", "u9", "u10"]))


def user_elapsed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar span of each shopper's activity (time_stamp as month-day)."""
    return profiles.elapsed_days(_tables(spark, folder).raw("user_log"), ["user_id"])


# --------------------------------------------------------- merchant grain

def merchant_features(spark: SparkSession, folder: str) -> DataFrame:
    """m1-m10 and r2 per merchant."""
    t = _tables(spark, folder)
    return profiles.merchant_profile(profiles.events(_clean(t)), profiles.negative_samples(t.raw("pair_samples")))


def merchant_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows per merchant."""
    log = _tables(spark, folder).raw("user_log")
    return log.groupBy(F.col("seller_id").alias("merchant_id")).agg(F.count(F.lit(1)).alias("m1"))


def merchant_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users, items, categories and brands per merchant."""
    log = _clean(_tables(spark, folder))
    return log.groupBy("merchant_id").agg(
        F.count_distinct("user_id").alias("m2"),
        F.count_distinct("item_id").alias("m3"),
        F.count_distinct("cat_id").alias("m4"),
        F.count_distinct("brand_id").alias("m5"),
    )


def merchant_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, add-to-carts, purchases and favourites per merchant."""
    log = _tables(spark, folder).raw("user_log")
    return log.groupBy(F.col("seller_id").alias("merchant_id")).agg(
        *profiles._action_counts(["m6", "m7", "m8", "m9"])
    )


def merchant_negative_count(spark: SparkSession, folder: str) -> DataFrame:
    """Negative-sample pairs (label -1) per merchant."""
    return profiles.negative_samples(_tables(spark, folder).raw("pair_samples"))


# ------------------------------------------------------------- pair grain

def pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """um1-um9 and r3 per logged (user, merchant) pair."""
    return profiles.pair_profile(profiles.events(_clean(_tables(spark, folder)).repartition("user_id", "merchant_id")))


def pair_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows per (user, merchant) pair."""
    log = _tables(spark, folder).raw("user_log")
    return log.groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(
        F.count(F.lit(1)).alias("um1")
    )


def pair_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct items, categories and brands per pair."""
    log = _clean(_tables(spark, folder))
    counts = {"um2": "item_id", "um3": "cat_id", "um4": "brand_id"}
    return profiles.distinct_ids(log, ["user_id", "merchant_id"], counts)


def pair_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, add-to-carts, purchases and favourites per pair."""
    log = _tables(spark, folder).raw("user_log")
    return log.groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(
        *profiles._action_counts(["um5", "um6", "um7", "um8"])
    )


def pair_time_span(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest time of day per pair and the hours between."""
    return profiles.time_span(_clean(_tables(spark, folder)), ["user_id", "merchant_id"], "um9")


def pair_elapsed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar span of each pair's activity (time_stamp as month-day)."""
    log = _tables(spark, folder).raw("user_log")
    return profiles.elapsed_days(
        log.withColumnRenamed("seller_id", "merchant_id"), ["user_id", "merchant_id"]
    )


# ------------------------------------------------------ candidate matrix

def repeat_buyer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The full per-candidate feature matrix."""
    return features.feature_matrix(_tables(spark, folder))


def candidate_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate: the user's event count and purchase-to-click ratio."""
    t = _tables(spark, folder)
    users = t.raw("user_log").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("u1"),
        F.count_if(F.col("action_type") == 0).alias("_clicks"),
        F.count_if(F.col("action_type") == 2).alias("_purchases"),
    )
    return t.candidates_raw().join(users, "user_id", "left").select(
        "row_id",
        "user_id",
        "merchant_id",
        F.coalesce("u1", F.lit(0).cast("bigint")).alias("u1"),
        safe_ratio(F.col("_purchases"), F.col("_clicks")).alias("r1"),
    )


def purchase_click_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate: purchases per click of its user, merchant and pair."""
    m = features.feature_matrix(_tables(spark, folder), few=True)
    return m.select("row_id", "user_id", "merchant_id", "r1", "r2", "r3")


# ------------------------------------------------- dictionaries and histories

def id_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Dense codes of the five id columns, fitted on the log."""
    return sequence.dictionaries(_tables(spark, folder))


def encoded_user_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log with codes instead of ids and actions shifted to 1-4."""
    return sequence.encoded_user_log(_tables(spark, folder))


def encoded_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs with user and merchant codes."""
    return sequence.encoded_candidates(_tables(spark, folder))


def encoded_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """User profiles with user codes."""
    return sequence.encoded_profiles(_tables(spark, folder))


def user_behaviour_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first 500 actions as merchant-code and action arrays."""
    return sequence.behaviour_history(_tables(spark, folder))


def candidate_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates with merchant code, candidate action and user history."""
    return sequence.candidate_histories(_tables(spark, folder))


def sequence_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The attention model's input rows."""
    return sequence.model_inputs(_tables(spark, folder))


# ------------------------------------------------------ model descriptions

def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of each non-sequence model input over train rows."""
    return sequence.column_cardinality(_tables(spark, folder))


def embedding_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Embedding width of each sparse feature."""
    return sequence.embedding_widths(_tables(spark, folder))


def sequence_feature_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Kind, vocabulary, width, length and shared table of every model input."""
    return sequence.feature_spec(_tables(spark, folder))


# ------------------------------------------------------- splits and metrics

def _train_positions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return read_table(spark, t.paths["train_pairs"], schemas.TRAIN_PAIRS, position="row_id")


def holdout_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows split into a head (train) and a 20% tail (validation)."""
    return splits.tail_holdout(_train_positions(spark, folder), 0.2).select("row_id", "subset")


def tree_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded random fifth of the train rows held out for validation."""
    return splits.random_holdout(_train_positions(spark, folder), 0.2, seed=42).select(
        "row_id", "subset"
    )


def _train_counts(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_matrix(_tables(spark, folder), few=True).where(F.col("origin") == "train")


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy of a count-based stand-in score on the tail split."""
    m = _train_counts(spark, folder).withColumn(
        "p", (F.col("um7") + 1).cast("double") / (F.col("um1") + 2).cast("double")
    )
    split = splits.tail_holdout(m.select("row_id", "label", "p"), 0.2)
    return metrics.log_loss(split, "p", "label", "subset")


#: Stand-in scores whose ranking quality is measured by the AUC queries.
STAND_IN_SCORES = ["um1", "u1", "m1", "r3"]


def calendar_span_features(spark: SparkSession, folder: str) -> DataFrame:
    """The candidate matrix with the days a user was active, overall and at the merchant.

    ``u11`` and ``um10`` are 0 where the log has no readable day.
    """
    users = user_elapsed_days(spark, folder).select("user_id", F.col("span_days").alias("u11"))
    pairs = pair_elapsed_days(spark, folder).select("user_id", "merchant_id", F.col("span_days").alias("um10"))
    matrix = repeat_buyer_features(spark, folder)
    rows = matrix.join(users, "user_id", "left").join(pairs, ["user_id", "merchant_id"], "left")
    return rows.select(*matrix.columns, *(F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("u11", "um10")))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of count-based stand-in scores on train rows."""
    return metrics.roc_auc(_train_counts(spark, folder), STAND_IN_SCORES, "label")


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ROC AUC of the same stand-in scores, from sketches."""
    return metrics.approx_roc_auc(_train_counts(spark, folder), STAND_IN_SCORES, "label")


# ------------------------------------------------------ stand-in embeddings

def embedding_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in vectors of every non-padding merchant-history entry."""
    hist = sequence.behaviour_history(_tables(spark, folder))
    entries = hist.select("user_id", F.posexplode("hist_merchant_id").alias("pos", "code"))
    return entries.where(F.col("code") != 0).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "code",
        embeddings.stand_in_vector(F.col("code")).alias("vector"),
    )


def attention_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate's merchant history pooled against its merchant."""
    c = sequence.candidate_histories(_tables(spark, folder))
    q = embeddings.stand_in_vector(F.col("merchant_code"))
    return c.select("row_id", embeddings.attention_pool(F.col("hist_merchant_id"), q).alias("pooled"))


# -------------------------------------------------- approximate distincts

#: Sketches have 2 ** SKETCH_BITS registers (about 1 % error), and stay short while a group has few values.
SKETCH_BITS = 13


def _approx_distincts(log: DataFrame, keys: list[str], counts: dict[str, str]) -> DataFrame:
    sketches = {n: F.hll_sketch_agg(c, SKETCH_BITS) for n, c in counts.items()}
    return log.groupBy(*keys).agg(*(F.hll_sketch_estimate(s).alias(n) for n, s in sketches.items()))


def approx_user_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct items, categories, merchants, brands per shopper."""
    counts = {"u2": "item_id", "u3": "cat_id", "u4": "merchant_id", "u5": "brand_id"}
    return _approx_distincts(_clean(_tables(spark, folder)), ["user_id"], counts)


def approx_merchant_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct users, items, categories, brands per merchant."""
    counts = {"m2": "user_id", "m3": "item_id", "m4": "cat_id", "m5": "brand_id"}
    return _approx_distincts(_clean(_tables(spark, folder)), ["merchant_id"], counts)


def approx_pair_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct items, categories, brands per pair."""
    counts = {"um2": "item_id", "um3": "cat_id", "um4": "brand_id"}
    return _approx_distincts(_clean(_tables(spark, folder)), ["user_id", "merchant_id"], counts)


# ------------------------------------------------------------ boosted trees


# ------------------------------------------------------- attention model


# ------------------------------------------------------------- streaming

def _stream(spark: SparkSession, folder: str, outputs: tuple[str, ...]) -> FeatureStream:
    """Stream the folder's log through a fresh work folder and return the tables."""
    t = _tables(spark, folder)
    work = f"{checkpoint_dir(spark).rstrip('/')}/streams/{uuid.uuid4().hex}"
    cands = None
    if "matrix" in outputs:
        cands = cleaning.candidate_pairs(t.candidates_raw(), t.raw("user_info"))
    stream = FeatureStream(spark, work, outputs, t.raw("pair_samples"), cands)
    stream.run(f"{folder.rstrip('/')}/user_log.parquet*")
    return stream


def streaming_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper features kept current over the streaming log."""
    return _stream(spark, folder, ("user",)).table("user")


def streaming_merchant_features(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant features kept current over the streaming log."""
    return _stream(spark, folder, ("merchant",)).table("merchant")


def streaming_pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """Pair features kept current over the streaming log."""
    return _stream(spark, folder, ("pair",)).table("pair")


def streaming_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """First 500 actions per shopper kept current over the streaming log."""
    return _stream(spark, folder, ("history",)).table("history")


def streaming_repeat_buyer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The candidate feature matrix kept current over the streaming log."""
    return _stream(spark, folder, ("user", "merchant", "pair", "matrix")).table("matrix")
