"""Read the input tables with declared types, bound by name, keeping row order.

Row order inside the input files is data: it orders behaviour histories and
numbers the candidate pairs.  Spark keeps no implicit order, so the position
of every row is made an explicit column here.  The position of a row is the
number of rows in the files whose paths sort before its file, plus its index
inside its own file (Parquet exposes that index as ``_metadata.row_index``).
Only a tiny per-file table of row counts is aggregated and broadcast, so no
global sort or single-partition window over the data is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loyalty import schemas
from loyalty.sources import delimited

#: Broadcasting the per-file offsets is safe while the table has at most this
#: many files; beyond it the offsets are joined with a shuffle.
MAX_BROADCAST_FILES = 200_000

#: Columns that a file may leave out; they are then NULL.
OPTIONAL_COLUMNS = ("prob",)

_SEGMENT = "_segment"
_INDEX = "_index_in_segment"
_ORDINAL = "_table_ordinal"


def _bind(df: DataFrame, schema: T.StructType, text_source: bool) -> list[Column]:
    """Select the declared columns by name with their declared types."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for fld in schema.fields:
        name = present.get(fld.name.lower())
        if name is None and fld.name not in OPTIONAL_COLUMNS:
            raise ValueError(f"column {fld.name} is missing; found {', '.join(df.columns)}")
        if name is None:
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
            continue
        col = F.col(f"`{name}`")
        if text_source:
            col = delimited.parsed(col, fld, fld.name in schemas.REQUIRED)
        cols.append(col.cast(fld.dataType).alias(fld.name))
    return cols


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    position: str | None = None,
) -> DataFrame:
    """Read one table with ``schema``, binding columns by name.

    ``fmt`` is ``parquet`` or ``csv`` (with a header).  CSV values are read as
    text and cast by name, keeping leading zeros of text columns such as
    ``time_stamp``.  When ``position`` is given, a 0-based bigint column of
    that name holds each row's place in file-path order, then row order.
    """
    raw = _open(spark, path, fmt)
    if position is None:
        return raw.select(*_bind(raw, schema, fmt == "csv"))
    tagged = raw.select(
        *_bind(raw, schema, fmt == "csv"), *_segment_columns(fmt)
    ).withColumn(_ORDINAL, F.lit(0))
    return with_row_position(tagged, position, n_files=len(raw.inputFiles()))


def read_in_order(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table like :func:`read_table`, with its rows sorted by their place in the files."""
    raw = _open(spark, path, fmt)
    placed = raw.select(*_bind(raw, schema, fmt == "csv"), *_segment_columns(fmt))
    return placed.orderBy(_SEGMENT, _INDEX).select(*schema.names)


def _open(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return delimited.read_texts(spark, path)
    raise ValueError(f"unsupported format {fmt!r}")


def _segment_columns(fmt: str) -> list[Column]:
    """Columns locating a row: its file (segment) and index inside it."""
    if fmt == "parquet":
        return [
            F.col("_metadata.file_path").alias(_SEGMENT),
            F.col("_metadata.row_index").alias(_INDEX),
        ]
    # CSV has no row index; a file split is read in order by one task, so the
    # split start plus the task-local row counter orders the rows of a file.
    return [
        F.concat_ws(
            "#",
            F.col("_metadata.file_path"),
            F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0"),
        ).alias(_SEGMENT),
        F.monotonically_increasing_id().alias(_INDEX),
    ]


def with_row_position(df: DataFrame, name: str, n_files: int | None = None) -> DataFrame:
    """Replace the internal segment columns of ``df`` by a dense 0-based position.

    ``df`` carries ``_table_ordinal`` (tables stacked in this order),
    ``_segment`` (sortable file or split key) and ``_index_in_segment``
    (increasing inside a segment).  Segments are numbered from a table with
    one row per segment, which is bounded by the number of input files.
    """
    seg = (
        df.groupBy(_ORDINAL, _SEGMENT)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(_INDEX).alias("_first"))
    )
    # One row per input file split: a single ordered window is cheap here.
    w = Window.orderBy(_ORDINAL, _SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = seg.select(
        _ORDINAL,
        _SEGMENT,
        "_first",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"),
    )
    if n_files is None or n_files <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    out = df.join(offsets, [_ORDINAL, _SEGMENT], "inner")
    keep = [c for c in df.columns if c not in (_ORDINAL, _SEGMENT, _INDEX)]
    return out.select(
        (F.col("_offset") + F.col(_INDEX) - F.col("_first")).cast("bigint").alias(name),
        *keep,
    )


def stack_with_position(
    spark: SparkSession,
    parts: list[tuple[str, T.StructType, str]],
    name: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Stack several tables (path, schema, origin) in order and number the rows.

    Every part is bound to the union of the declared columns (absent columns
    become NULL) and tagged with an ``origin`` column.
    """
    all_fields: dict[str, T.DataType] = {}
    for _, schema, _ in parts:
        for fld in schema.fields:
            all_fields.setdefault(fld.name, fld.dataType)
    frames = []
    n_files = 0
    for ordinal, (path, schema, origin) in enumerate(parts):
        raw = _open(spark, path, fmt)
        n_files += len(raw.inputFiles())
        by_name = dict(zip([f.name for f in schema.fields], _bind(raw, schema, fmt == "csv")))
        frames.append(
            raw.select(
                *[
                    by_name.get(n, F.lit(None).cast(t).alias(n))
                    for n, t in all_fields.items()
                ],
                F.lit(origin).alias("origin"),
                *_segment_columns(fmt),
                F.lit(ordinal).alias(_ORDINAL),
            )
        )
    stacked = frames[0]
    for extra in frames[1:]:
        stacked = stacked.unionByName(extra)
    return with_row_position(stacked, name, n_files=n_files)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than cores.

    A large table read from many files or row groups already has enough
    partitions and is returned unchanged; a table stored as a few large row
    groups would otherwise feed every later aggregation from one or two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


@dataclass
class TableSet:
    """The five input tables of a repeat-buyer job, located by path.

    ``paths`` maps ``user_log``, ``user_info``, ``train_pairs``,
    ``test_pairs`` and ``pair_samples`` to files or folders.  Every reader
    applies the declared schema of :mod:`loyalty.schemas`.
    """

    spark: SparkSession
    paths: dict[str, str]
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "TableSet":
        """Tables stored as ``<folder>/<name>.parquet`` (or ``.csv``)."""
        ext = "parquet" if fmt == "parquet" else "csv"
        folder = folder.rstrip("/")
        return cls(spark, {n: f"{folder}/{n}.{ext}" for n in schemas.TABLES}, fmt)

    def raw(self, name: str) -> DataFrame:
        """The table with declared types, without positions."""
        df = read_table(self.spark, self.paths[name], schemas.TABLES[name], self.fmt)
        return spread(df) if name == "user_log" else df

    def log(self) -> DataFrame:
        """``user_log`` with ``log_seq``, its 0-based position in log order."""
        if "log" not in self._cache:
            self._cache["log"] = spread(
                read_table(
                    self.spark, self.paths["user_log"], schemas.USER_LOG, self.fmt, position="log_seq"
                )
            )
        return self._cache["log"]

    def candidates_raw(self) -> DataFrame:
        """Train rows then test rows, numbered ``row_id`` from 0, with ``origin``."""
        if "cands" not in self._cache:
            self._cache["cands"] = stack_with_position(
                self.spark,
                [
                    (self.paths["train_pairs"], schemas.TRAIN_PAIRS, "train"),
                    (self.paths["test_pairs"], schemas.TEST_PAIRS, "test"),
                ],
                "row_id",
                self.fmt,
            ).drop("prob")
        return self._cache["cands"]
