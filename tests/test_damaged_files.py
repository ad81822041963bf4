"""Headers of damaged and unusual files, made up for the test, with answers written by hand."""

import io
import os
import zipfile

from pyspark.sql import functions as F

from sheetlake.operators.headers import HEAD_BYTES, with_header
from sheetlake.sources import xlsx
from tests.test_xlsx import book, s


def headers(spark, files):
    table = spark.createDataFrame([(n, bytearray(b)) for n, b in files.items()], "name string, content binary")
    return {r.name: (r.readable, r.columns) for r in with_header(table, "name").select("name", "header.readable", "header.columns").collect()}


def test_csv_headers_that_do_not_end_in_the_first_bytes(spark):
    rows = b"1,2\n" * 30_000
    found = headers(spark, {
        "blank.csv": b"\r\n" * 10 + b"  \n" * 20_000 + b"\n" * HEAD_BYTES + b"a,b\n1,2\n",
        "quoted.csv": b'"a ""x"", y",b\n' + rows,
        "long.csv": b'"' + b"n" * HEAD_BYTES + b'",b\n' + rows,
        "open.csv": b'a,"b\n' + rows,
        "plain.csv": b"a,a,\n" + rows,
    })
    assert found == {
        "blank.csv": (True, ["a", "b"]),
        "quoted.csv": (True, ['a "x", y', "b"]),
        "long.csv": (True, ["n" * HEAD_BYTES, "b"]),
        "open.csv": (False, []),
        "plain.csv": (True, ["a", "a.1", "Unnamed: 2"]),
    }


def test_any_damaged_byte_leaves_the_other_files_readable(spark):
    good = book(f'<row r="1">{s("A1", "id")}{s("B1", "name")}</row>')
    packed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as old, zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            new.writestr(name, old.read(name))
    data = packed.getvalue()
    files = {f"{i}.xlsx": data[:i] + bytes([data[i] ^ 0xFF]) + data[i + 1 :] for i in range(0, len(data), 3)}
    found = headers(spark, files | {"good.xlsx": data})
    assert len(found) == len(files) + 1
    assert found["good.xlsx"] == (True, ["id", "name"])


def test_escaped_characters_outside_the_basic_plane():
    text = lambda t: xlsx.read_header(book(f'<row r="1">{s("A1", t)}</row>'))[1]
    assert text("a_x000A_b") == ["a\nb"]
    assert text("_xD83D__xDE00_") == ["😀"]
    assert text("_xD83D_") == ["_xD83D_"]


def test_large_headers_reach_the_catalogue(spark, tmp_path):
    from sheetlake.operators.landing import catalog_scan
    (tmp_path / "ok.csv").write_bytes(b"a,b\n1,2\n")
    (tmp_path / "bad.xlsx").write_bytes(b"PK\x03\x04" + os.urandom(200))
    rows = catalog_scan(spark, str(tmp_path)).orderBy(F.col("filename")).collect()
    assert [(r.filename, r.columns) for r in rows] == [("bad.xlsx", []), ("ok.csv", ["a", "b"])]
