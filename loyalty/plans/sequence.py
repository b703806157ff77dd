"""Inputs of the attention sequence model.

Features are computed on raw ids (so merchant features and negative samples
join on the same ids); the ids are then replaced by dictionary codes fitted
on the log, and every candidate gets its user's first 500 actions as two
aligned, zero-padded arrays (merchant codes and actions shifted to 1-4).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty import schemas
from loyalty.operators import cleaning, encoding, histories
from loyalty.plans import features
from loyalty.sources import TableSet

#: The candidate action of every scored pair: purchase (2) after the shift.
CANDIDATE_ACTION = 3
SPARSE_FEATURES = ["user_id", "merchant_id", "action_type"]
SEQUENCE_FEATURES = {"hist_merchant_id": "merchant_id", "hist_action_type": "action_type"}
#: Vocabulary of the shifted actions: padding 0 plus 1-4.
ACTION_VOCABULARY = 5


def dictionaries(tables: TableSet) -> DataFrame:
    """The fitted (and checkpointed) id dictionaries of ``tables``."""
    if "dicts" not in tables._cache:
        tables._cache["dicts"] = encoding.fit_dictionaries(tables.raw("user_log"))
    return tables._cache["dicts"]


def dictionary_sizes(tables: TableSet) -> dict[str, int]:
    if "dict_sizes" not in tables._cache:
        tables._cache["dict_sizes"] = encoding.dictionary_sizes(dictionaries(tables))
    return tables._cache["dict_sizes"]


def _encode(tables: TableSet, df: DataFrame, column: str, **kw) -> DataFrame:
    return encoding.encode(
        df, column, dictionaries(tables), sizes=dictionary_sizes(tables), **kw
    )


def encoded_user_log(tables: TableSet) -> DataFrame:
    """The log with every id replaced by its code and actions shifted to 1-4."""
    log = tables.log().select(
        "log_seq",
        "user_id",
        "item_id",
        "cat_id",
        F.col("seller_id").alias("merchant_id"),
        F.coalesce("brand_id", F.lit(0)).alias("brand_id"),
        histories.shift_actions(F.col("action_type")).alias("action_type"),
    )
    for column in ["merchant_id", "cat_id", "brand_id", "item_id", "user_id"]:
        log = _encode(tables, log, column)
    return log.select(
        "log_seq", "user_id", "item_id", "cat_id", "merchant_id", "brand_id", "action_type"
    )


def encoded_candidates(tables: TableSet) -> DataFrame:
    """Candidates with user and merchant codes; an id without a code fails."""
    cands = cleaning.candidate_pairs(tables.candidates_raw(), tables.raw("user_info"))
    cands = _encode(tables, cands, "user_id", what="candidate")
    cands = _encode(tables, cands, "merchant_id", what="candidate")
    return cands.select(
        "row_id", "origin", "label", "user_id", "merchant_id", "age_range", "gender"
    )


def encoded_profiles(tables: TableSet) -> DataFrame:
    """Profiles with user codes; a profile of an unlogged user fails."""
    prof = cleaning.unique_profiles(tables.raw("user_info"))
    return _encode(tables, prof, "user_id", what="profile").select(
        "user_id", "age_range", "gender"
    )


def behaviour_history(tables: TableSet, length: int = histories.HISTORY_LENGTH) -> DataFrame:
    """``user_id`` (raw) with its first ``length`` merchant codes and actions."""
    log = tables.log().select(
        "log_seq", "user_id", F.col("seller_id").alias("merchant_id"), "action_type"
    )
    log = _encode(tables, log, "merchant_id")
    return histories.first_actions(
        log,
        {
            "hist_merchant_id": F.col("merchant_id"),
            "hist_action_type": histories.shift_actions(F.col("action_type")),
        },
        length=length,
    )


def _attach_history(tables: TableSet, rows: DataFrame, length: int) -> DataFrame:
    """Join histories by raw user id; a user without log rows fails."""
    hist = behaviour_history(tables, length).withColumn("_has_history", F.lit(True))
    joined = rows.join(hist, "user_id", "left")
    missing = F.raise_error(
        F.concat(F.lit("candidate user_id has no log rows: "), F.col("user_id").cast("string"))
    )
    return joined.withColumn(
        "hist_merchant_id",
        F.when(F.col("_has_history").isNotNull(), F.col("hist_merchant_id")).otherwise(missing),
    ).drop("_has_history")


def candidate_histories(tables: TableSet, length: int = histories.HISTORY_LENGTH) -> DataFrame:
    """Each candidate with its merchant code, action 3 and its user's history."""
    cands = tables.candidates_raw().select("row_id", "user_id", "merchant_id", "origin", "label")
    cands = _encode(tables, cands, "merchant_id", output="merchant_code", what="candidate")
    out = _attach_history(tables, cands, length)
    return out.select(
        "row_id",
        "user_id",
        "merchant_id",
        "origin",
        "label",
        "merchant_code",
        F.lit(CANDIDATE_ACTION).alias("action_type"),
        "hist_merchant_id",
        "hist_action_type",
    )


def model_inputs(tables: TableSet, length: int = histories.HISTORY_LENGTH) -> DataFrame:
    """The attention model's rows: codes, action, 44 dense features, histories."""
    matrix = features.feature_matrix(tables)
    with_hist = _attach_history(tables, matrix, length)
    coded = _encode(tables, with_hist, "user_id", what="candidate")
    coded = _encode(tables, coded, "merchant_id", what="candidate")
    return coded.select(
        "row_id",
        "origin",
        "label",
        "user_id",
        "merchant_id",
        F.lit(CANDIDATE_ACTION).alias("action_type"),
        *schemas.DENSE_FEATURES,
        "hist_merchant_id",
        "hist_action_type",
    )


def last_purchases(tables: TableSet, pairs: DataFrame) -> DataFrame:
    """``pairs`` with the ``item_id, cat_id`` the user last bought from the merchant, or NULL."""
    bought = (
        tables.log()
        .where(F.col("action_type") == schemas.PURCHASE)
        .groupBy("user_id", F.col("seller_id").alias("merchant_id"))
        .agg(F.max_by(F.struct("item_id", "cat_id"), "log_seq").alias("_last"))
    )
    return pairs.join(bought, ["user_id", "merchant_id"], "left").select(*pairs.columns, "_last.*")


#: Catalogue ids of a history: the column of the candidate's own code, and that of the past ones.
CATALOGUE = {
    "item_id": ("item_code", "hist_item"),
    "cat_id": ("cat_code", "hist_cat"),
    "merchant_id": ("merchant_code", "hist_merchant"),
}


def item_history_inputs(
    tables: TableSet, length: int = histories.HISTORY_LENGTH, ids: tuple[str, ...] = ("item_id", "cat_id")
) -> DataFrame:
    """Candidates with gender, dense features, and own and past codes of the catalogue ``ids``.

    A candidate's own item and category are those of the user's last purchase from the
    merchant.  Codes are those of the dictionary plus 1; 0 is padding, or no purchase.
    """
    log = tables.log().select("log_seq", "user_id", "item_id", "cat_id", F.col("seller_id").alias("merchant_id"))
    for column in ids:
        log = _encode(tables, log, column)
    past = histories.first_actions(log, {CATALOGUE[c][1]: F.col(c) + 1 for c in ids}, length=length)
    rows = last_purchases(tables, features.feature_matrix(tables))
    codes = {}
    for column in ids:
        code = CATALOGUE[column][0]
        words = encoding.dictionary(dictionaries(tables), column)
        rows = rows.join(words.select(F.col("value").alias(column), F.col("code").alias(code)), column, "left")
        codes[code] = F.coalesce(F.col(code) + 1, F.lit(0))
    no_history = F.array_repeat(F.lit(0), length)
    gender = F.array_position(F.array(*schemas.GENDER_INDICATORS), 1) - 1
    return rows.join(past, "user_id", "left").select(
        "row_id",
        "origin",
        "label",
        "user_id",
        *(c.alias(n) for n, c in codes.items()),
        F.when(gender < 0, schemas.GENDER_UNKNOWN).otherwise(gender).alias("gender"),
        *(c for c in schemas.DENSE_FEATURES if c not in schemas.GENDER_INDICATORS),
        *(F.coalesce(h, no_history).alias(h) for h in (CATALOGUE[c][1] for c in ids)),
    )


def train_inputs(tables: TableSet) -> DataFrame:
    """Train rows of the model inputs."""
    return model_inputs(tables).where(F.col("origin") == "train")


def column_cardinality(tables: TableSet) -> DataFrame:
    """Distinct values of every non-sequence input column over train rows."""
    from loyalty.operators.spec import cardinality

    columns = SPARSE_FEATURES + schemas.DENSE_FEATURES
    return cardinality(train_inputs(tables), columns)


def embedding_widths(tables: TableSet) -> DataFrame:
    """Width of each sparse feature's embedding from its training cardinality."""
    return widths_of(train_inputs(tables))


def widths_of(train: DataFrame) -> DataFrame:
    """``feature, n_distinct, width`` of the sparse features over train rows."""
    from loyalty.operators.spec import cardinality, embedding_width

    card = cardinality(train, SPARSE_FEATURES)
    return card.select(
        F.col("column_name").alias("feature"),
        "n_distinct",
        embedding_width(F.col("n_distinct")).alias("width"),
    )


def feature_spec(tables: TableSet, length: int = histories.HISTORY_LENGTH) -> DataFrame:
    """One row per model input: kind, vocabulary, width, length and shared table.

    Vocabularies come from the dictionaries (merchants include the padding
    code 0), the action vocabulary is 5 (padding plus four actions) and a
    history shares its candidate feature's table and width.
    """
    sizes = dictionary_sizes(tables)
    widths = {r["feature"]: int(r["width"]) for r in embedding_widths(tables).collect()}
    vocab = {
        "user_id": sizes.get("user_id", 0),
        "merchant_id": sizes.get("merchant_id", 0),
        "action_type": ACTION_VOCABULARY,
    }
    rows = [(f, "sparse", vocab[f], widths.get(f, 4), None, None) for f in SPARSE_FEATURES]
    rows += [(f, "dense", None, 1, None, None) for f in schemas.DENSE_FEATURES]
    rows += [
        (f, "sequence", vocab[shared], widths.get(shared, 4), length, shared)
        for f, shared in SEQUENCE_FEATURES.items()
    ]
    return tables.spark.createDataFrame(
        rows,
        "feature string, kind string, vocabulary bigint, width int, length int, shares string",
    )
