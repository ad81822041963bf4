"""File-name, size and kind expressions, evaluated by Spark."""

import pytest
from pyspark.sql import functions as F

from sheetlake.functions import names

NAME_CASES = [
    ("Sales Report-2024.XLSX", ".xlsx", True, "sales_report_2024"),
    ("a.tar.csv", ".csv", True, "a.tar"),
    (".csv", None, False, ".csv"),
    ("a.csv.", None, False, "a.csv."),
    ("x", None, False, "x"),
    ("dir/a b.csv", ".csv", True, "a_b"),
    ("../x.csv", ".csv", True, "x"),
    ("a..csv", ".csv", True, "a."),
    ("..csv", ".csv", True, "."),
    (" a.csv", ".csv", True, "_a"),
    ("a. csv", ". csv", False, "a"),
    ("É-b.csv", ".csv", True, "é_b"),
    ("a.b-c d.xls", ".xls", True, "a.b_c_d"),
    ("DATA.CSV", ".csv", True, "data"),
]


def test_name_functions(spark):
    df = spark.createDataFrame([(c[0],) for c in NAME_CASES], "filename string")
    sn = names.stored_name(F.col("filename"))
    got = {r.filename: (r.ext, r.ok, r.t) for r in df.select(
        "filename", names.extension(sn).alias("ext"), names.accepted(sn).alias("ok"),
        names.table_name(sn).alias("t")).collect()}
    for fn, ext, ok, t in NAME_CASES:
        assert got[fn] == (ext, ok, t), fn


SIZES = [(0, "0 Bytes"), (1, "1 Bytes"), (1023, "1023 Bytes"), (1024, "1 KB"), (1029, "1 KB"),
         (1536, "1.5 KB"), (1048575, "1024 KB"), (1048576, "1 MB"), (104857600, "100 MB"),
         (1100, "1.07 KB"), (1127, "1.1 KB"), (1024 ** 4, "1 TB"), (5 * 1024 ** 5, "5 PB")]


def test_human_sizes(spark):
    df = spark.createDataFrame([(n,) for n, _ in SIZES], "n long")
    got = dict(df.select("n", names.human_size(F.col("n")).alias("s")).collect())
    for n, label in SIZES:
        assert got[n] == label, n


def test_human_sizes_match_exact_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal
    values = list(range(0, 5000, 7)) + [1024 * k + d for k in range(1, 2000, 37) for d in (-1, 0, 5, 10)]

    def expected(n):
        if n == 0:
            return "0 Bytes"
        for i, u in enumerate(names.SIZE_UNITS):
            if n < 1024 ** (i + 1) or i == len(names.SIZE_UNITS) - 1:
                q = (Decimal(n) / Decimal(1024 ** i)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                text = format(q, "f").rstrip("0").rstrip(".")
                return f"{text} {u}"

    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = dict(df.select("n", names.human_size(F.col("n")).alias("s")).collect())
    for v in values:
        assert got[v] == expected(v), v


@pytest.mark.parametrize("mime,name,ok", [
    ("text/csv", "x.pdf", True), (None, "X.CSV", True), ("", "x.txt", False),
    ("application/CSV", "x.txt", False), ("application/vnd.ms-excel", "x", True),
])
def test_client_check(spark, mime, name, ok):
    df = spark.createDataFrame([(name, mime)], "filename string, mime_type string")
    assert df.select(names.client_ok(F.col("filename"), F.col("mime_type"))).first()[0] is ok


def test_display_kind(spark):
    df = spark.createDataFrame([("a.XLSX",), ("b.xls",), ("c.tar.csv",), ("csv",), ("d.csv.",)], "f string")
    assert [r[0] for r in df.select(names.display_kind(F.col("f"))).collect()] == [
        "xlsx", "xls", "csv", "csv", "other"]
