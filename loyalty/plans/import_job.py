"""Load the five input tables from CSV into typed Parquet tables, and report what arrived.

The rows of each table are stored in the order of the CSV files: path order, then
line order.  The other jobs read that order back as the position of a log row or a
candidate pair.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalty import schemas
from loyalty.sources import TableSet, read_table
from loyalty.sources.tables import read_in_order


def import_tables(source: TableSet, target: str) -> TableSet:
    """Write every table of ``source`` to the new folder ``target`` with its declared types.

    The job fails if a column is absent, a number cannot be read, or an id or
    action is empty.
    """
    for name, path in source.paths.items():
        rows = read_in_order(source.spark, path, schemas.TABLES[name], source.fmt)
        rows.write.parquet(f"{target.rstrip('/')}/{name}.parquet")
    return TableSet.from_dir(source.spark, target)


def column_figures(tables: TableSet) -> DataFrame:
    """``table_name, column_name, row_count, missing, distinct_values`` of every column.

    Each column is scanned alone and reduced to its distinct values before the
    shuffle, so that a wide row is never copied once per column.
    """
    zero = F.lit(0).cast("bigint")

    def figures(table: str, column: str) -> DataFrame:
        rows = read_table(tables.spark, tables.paths[table], schemas.TABLES[table], tables.fmt)
        values = rows.groupBy(F.col(column).alias("value")).count()
        return values.agg(
            F.coalesce(F.sum("count"), zero).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), zero).alias("missing"),
            F.count("value").alias("distinct_values"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")

    every = [figures(table, f.name) for table, schema in schemas.TABLES.items() for f in schema.fields]
    return reduce(DataFrame.unionByName, every)


def main(argv: list[str] | None = None) -> None:
    """Command line: the folder of ``<table>.csv`` files or folders, and a new folder for the tables."""
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("import-csv-tables").getOrCreate()
    imported = import_tables(TableSet.from_dir(spark, args.input, "csv"), args.output)
    column_figures(imported).show(100, truncate=False)


if __name__ == "__main__":
    main()
