"""Dense integer dictionaries for the id columns and their application.

Codes are 0..n-1 in ascending value order, per column, fitted on the log
only.  The merchant dictionary also holds the value 0, so real merchants
start at code 1 and code 0 stays free for padding in behaviour histories.
All five dictionaries are fitted in one distributed ranking job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty.operators.ordering import global_rank

#: Dictionary columns and the log columns they are fitted on.
DICTIONARY_SOURCES = {
    "user_id": "user_id",
    "item_id": "item_id",
    "cat_id": "cat_id",
    "brand_id": "brand_id",
    "merchant_id": "seller_id",
}

#: Dictionaries with a reserved value 0 (code 0 = padding).
RESERVED_ZERO = ("merchant_id",)


def fit_dictionaries(typed_log: DataFrame) -> DataFrame:
    """``column_name, value, code`` for the five id columns of the log.

    A NULL brand counts as brand 0.  A seller_id of 0 or below fails the job,
    since it would collide with the padding code.
    """
    parts = []
    for column, source in DICTIONARY_SOURCES.items():
        value = F.col(source).cast("bigint")
        if source == "brand_id":
            value = F.coalesce(value, F.lit(0).cast("bigint"))
        if column in RESERVED_ZERO:
            value = F.when(value > 0, value).otherwise(
                F.raise_error(F.concat(F.lit(f"{source} must be positive: "), value.cast("string")))
            )
        parts.append(typed_log.select(F.lit(column).alias("column_name"), value.alias("value")))
    values = reduce(DataFrame.unionByName, parts)
    spark = typed_log.sparkSession
    reserved = spark.createDataFrame(
        [(c, 0) for c in RESERVED_ZERO], "column_name string, value bigint"
    )
    distinct = values.unionByName(reserved).distinct()
    ranked = global_rank(distinct, ["value"], name="code", group_by=["column_name"])
    return ranked.select("column_name", "value", F.col("code").cast("int").alias("code"))


def dictionary(dictionaries: DataFrame, column: str) -> DataFrame:
    """The ``value, code`` pairs of one column."""
    return dictionaries.where(F.col("column_name") == column).select("value", "code")


#: Dictionaries with at most this many entries are broadcast to the tasks
#: (16 bytes per entry); larger ones are joined with a shuffle.
BROADCAST_MAX_ENTRIES = 2_000_000


def dictionary_sizes(dictionaries: DataFrame) -> dict[str, int]:
    """Number of codes per dictionary column (one small aggregation)."""
    rows = dictionaries.groupBy("column_name").count().collect()
    return {r["column_name"]: int(r["count"]) for r in rows}


def encode(
    df: DataFrame,
    column: str,
    dictionaries: DataFrame,
    dictionary_column: str | None = None,
    output: str | None = None,
    strict: bool = True,
    what: str = "id",
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Replace ``column`` by its code (or add ``output``).

    With ``strict`` an id without a code fails the job; otherwise it gets a
    NULL code.  The join is an equi-join on the value.  A dictionary whose
    counted size is at most :data:`BROADCAST_MAX_ENTRIES` is broadcast (the
    catalogue dictionaries: merchants, categories, brands, usually items);
    larger ones (users) are joined with a shuffle.
    """
    source = dictionary_column or column
    codes = dictionary(dictionaries, source).withColumnRenamed(
        "value", "_value"
    ).withColumnRenamed("code", "_code")
    if sizes is not None and sizes.get(source, BROADCAST_MAX_ENTRIES + 1) <= BROADCAST_MAX_ENTRIES:
        codes = F.broadcast(codes)
    joined = df.join(codes, F.col(column).cast("bigint") == F.col("_value"), "left")
    code = F.col("_code")
    if strict:
        code = F.when(F.col(column).isNull() | code.isNotNull(), code).otherwise(
            F.raise_error(
                F.concat(F.lit(f"{what} {column} has no code: "), F.col(column).cast("string"))
            )
        )
    target = output or column
    cols = [c if c != target else None for c in df.columns]
    out_cols = [code.alias(target) if c is None else F.col(c) for c in cols]
    if target not in df.columns:
        out_cols.append(code.alias(target))
    return joined.select(*out_cols)
