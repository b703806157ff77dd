"""Loading the tables from CSV.  All rows and odd texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

from loyalty import schemas
from loyalty.plans import import_job
from loyalty.sources import TableSet, read_table
from loyalty.sources.delimited import write_texts

HEADERS = {name: ",".join(schema.names) for name, schema in schemas.TABLES.items()}
ROWS = {
    "user_log": "1,2,3,4,5,0511,0\n",
    "user_info": "1,3,\n",
    "train_pairs": "1,4,1\n",
    "test_pairs": "1,4,\n",
    "pair_samples": "1,4,\n",
}


def write_csv(folder: str, **changed: str) -> str:
    for name, header in HEADERS.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as f:
            f.write(changed.get(name) or f"{header}\n{ROWS[name]}")
    return folder


def imported(spark, folder: str) -> TableSet:
    return import_job.import_tables(TableSet.from_dir(spark, folder, "csv"), os.path.join(folder, "typed"))


ODD_TEXTS = ["05,11", 'a "quoted" word', '"', '""', " 0511 ", "two\nlines", "two\r\nlines", "a\rb", "\n", "\\", '\\"', "0511\t", " ", "#", "é", "'"]


def test_odd_text_returns_unchanged_and_in_order(spark, scratch_dir):
    texts = [*ODD_TEXTS, None, "511", "0511"]
    log = spark.createDataFrame([(i, 2, 3, 4, None, t, 0) for i, t in enumerate(texts)], schemas.USER_LOG)
    path = os.path.join(scratch_dir, "log.csv")
    write_texts(log.coalesce(1), path)
    found = read_table(spark, path, schemas.USER_LOG, "csv", position="place").orderBy("place").collect()
    assert [(r["place"], r["user_id"], r["time_stamp"], r["brand_id"]) for r in found] == [
        (i, i, t, None) for i, t in enumerate(texts)
    ]


def test_tables_keep_types_order_and_figures(spark, scratch_dir):
    # Columns in another order, zero fractions, empty fields, repeated rows.
    log = "action_type,time_stamp,user_id,item_id,seller_id,cat_id,brand_id\n"
    log += '0,"05\n11",7.0,2,4,3,\n0,511,8,2,4,3,5.00\n0,"",8,2,4,3,5\n0,,8,2,4,3,5\n'
    tables = imported(spark, write_csv(scratch_dir, user_log=log))
    assert tables.raw("user_log").schema == schemas.USER_LOG
    rows = tables.log().orderBy("log_seq").collect()
    assert [(r["user_id"], r["time_stamp"], r["brand_id"]) for r in rows] == [
        (7, "05\n11", None), (8, "511", 5), (8, None, 5), (8, None, 5)
    ]
    figures = {tuple(r)[:2]: tuple(r)[2:] for r in import_job.column_figures(tables).collect()}
    assert len(figures) == 19
    assert figures["user_log", "time_stamp"] == (4, 2, 2) and figures["user_log", "user_id"] == (4, 0, 2)
    assert figures["user_info", "gender"] == (1, 1, 0)


def test_files_are_stored_in_path_and_line_order(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "pairs.csv")
    os.makedirs(folder)
    sizes = [5, 400, 1, 90]
    for part, size in enumerate(sizes):
        with open(os.path.join(folder, f"part-{part}.csv"), "w") as f:
            f.write("user_id,merchant_id,label\n" + "".join(f"{sum(sizes[:part]) + i},4,0\n" for i in range(size)))
    source = TableSet(spark, {"train_pairs": folder}, "csv")
    import_job.import_tables(source, os.path.join(scratch_dir, "typed"))
    stored = read_table(spark, os.path.join(scratch_dir, "typed", "train_pairs.parquet"), schemas.TRAIN_PAIRS, position="place")
    assert [r["user_id"] for r in stored.orderBy("place").collect()] == list(range(sum(sizes)))


@pytest.mark.parametrize(
    ("table", "text", "message"),
    [
        ("user_info", "user_id,gender\n1,0\n", "age_range is missing"),
        ("user_log", f"{HEADERS['user_log']}\n1,2,3,4,x,0511,0\n", "unreadable number in brand_id"),
        ("user_log", f"{HEADERS['user_log']}\n1,2,3,4,5.5,0511,0\n", "unreadable number in brand_id"),
        ("user_log", f"{HEADERS['user_log']}\n1,99999999999,3,4,5,0511,0\n", "unreadable number in item_id"),
        ("test_pairs", "user_id,merchant_id,prob\n1,2,none\n", "unreadable number in prob"),
        ("user_log", f"{HEADERS['user_log']}\n1,2,3,4,5,0511,\n", "no value in action_type"),
        ("train_pairs", "user_id,merchant_id,label\n,4,1\n", "no value in user_id"),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_what_cannot_be_read_fails(spark, scratch_dir, table, text, message, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match=message):
            imported(spark, write_csv(scratch_dir, **{table: text}))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
