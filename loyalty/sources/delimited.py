"""CSV files that keep text unchanged, and their values as typed columns.

Text with commas, quotes, line breaks or outer white space is quoted, and a
quote inside it is doubled.  Since a record may then span lines, each file is read
by one task: a large table should come as many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Settings shared by reading and writing.
FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

#: A whole number, which may carry a zero fraction.
WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)([.]0*)?\s*\z"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the CSV files at ``path`` as text; empty fields are NULL.

    Every file must list the same columns in its header, in one order.
    """
    reader = spark.read.options(**FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return reader.csv(path)


def write_texts(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV files to the new folder ``path``; NULL becomes an empty field."""
    rows.write.options(**FORMAT).csv(path)


def parsed(text: Column, field: T.StructField, required: bool) -> Column:
    """``text`` as a value of ``field``'s type; the job fails if it cannot be read.

    Empty text is NULL, which fails the job too if the value is ``required``.
    Whole numbers may end in a zero fraction, such as ``7.0``.
    """

    def fail(problem: str) -> Column:
        return F.raise_error(F.concat(F.lit(f"{problem} in {field.name}: "), F.coalesce(text, F.lit("")))).cast(field.dataType)

    if isinstance(field.dataType, T.StringType):
        value = text
    elif isinstance(field.dataType, _INTEGRAL):
        value = F.regexp_extract(text, WHOLE_NUMBER, 1).try_cast(field.dataType)
    else:
        value = text.try_cast(field.dataType)
    missing = fail("no value") if required else F.lit(None).cast(field.dataType)
    return F.when(text.isNull() | (text == ""), missing).otherwise(F.coalesce(value, fail("unreadable number")))
