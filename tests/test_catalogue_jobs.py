"""Catalogue, upload and row-loading jobs against plain-Python versions."""

import os

import pytest
from pyspark.sql import functions as F

from sheetlake.operators import rows as row_ops
from sheetlake.plans import tables
from tests import brute
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def d(folder):
    return os.path.join(data_root(), folder)


def as_key(r, cols):
    return tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rows_loading(spark, folder):
    cells, counts = brute.catalog_rows(d(folder))
    csv_exp = {k: v for k, v in cells.items() if brute.extension(k[0]) == ".csv"}
    book_exp = {k: v for k, v in cells.items() if brute.extension(k[0]) != ".csv"}
    got = {(r.filename, r.row_number, r.position): (r.column_name, r.value)
           for r in tables.csv_rows_load(spark, d(folder)).collect()}
    assert got == csv_exp
    got = {(r.filename, r.row_number, r.position): (r.column_name, r.value)
           for r in tables.workbook_rows_read(spark, d(folder)).collect()}
    assert got == book_exp
    cat = brute.catalog(d(folder))
    got = {r.filename: (r.table_name, r.n_rows) for r in tables.view_row_counts(spark, d(folder)).collect()}
    assert got == {fn: (c["table_name"], counts.get(fn)) for fn, c in cat.items()}


def test_views_registered_per_table_name(spark):
    data = d("odd")
    tables.csv_rows_load(spark, data).count()
    cat = brute.catalog(data)
    _, counts = brute.catalog_rows(data, kinds=(".csv",))
    by_table = {}
    for c in cat.values():
        by_table.setdefault(c["table_name"], []).append(c)
    registered = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    checked = 0
    for t, cs in by_table.items():
        if brute.extension(cs[0]["filename"]) != ".csv":
            continue
        if len(cs) > 1 or not cs[0]["columns"]:
            continue
        assert t in registered, t
        if checked < 25:
            quoted = "`" + t.replace("`", "``") + "`"
            view = spark.sql(f"select * from {quoted}")
            assert len(view.columns) == len(cs[0]["columns"])
            assert view.count() <= counts[cs[0]["filename"]]
            checked += 1
    assert checked > 0


def test_many_views_take_few_statements(spark, monkeypatch):
    rows = spark.range(120).select(
        F.explode(F.array(F.lit("column"), F.lit("cell"))).alias("kind"), F.concat(F.lit("many "), "id", F.lit(".csv")).alias("filename"), F.col("id").alias("submission_id"),
        F.lit(1).cast("long").alias("row_number"), F.lit(1).alias("position"), F.lit("a`;b").alias("column_name"), F.col("id").cast("string").alias("value"))
    files = rows.select("filename", F.concat(F.lit("many;`"), "submission_id").alias("table_name")).distinct()
    sent, sql = [], spark.sql
    monkeypatch.setattr(spark, "sql", lambda text: sent.append(text) or sql(text))
    assert row_ops.register_views(spark, files, rows).where("registered").count() == 120
    assert len(sent) <= 3
    assert [r.asDict() for r in sql("select * from `many;``77`").collect()] == [{"a`;b": "77"}]
