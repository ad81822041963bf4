"""Scanning a real folder into a catalogue, and deleting through the saved store.

The folder's files are made up for the test.
"""

import datetime as dt
import os
import tempfile

from sheetlake.operators import landing

FILES = {
    "a.csv": b"id,name\n1,x\n",
    ".hidden.csv": b"h\n",
    "_under.csv": b"u1,u2\n",
    "empty.csv": b"",
    "DATA.CSV": b"X,Y,Z\n",
    "notes.txt": b"a,b\n",
    "broken.xlsx": b"PK\x03\x04 not really a zip",
    "a. csv": b"q\n",
}


def test_catalog_scan_lists_every_plain_file(spark):
    folder = tempfile.mkdtemp(prefix="scan-")
    for name, data in FILES.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    os.mkdir(os.path.join(folder, "sub.csv"))
    got = {r.filename: r for r in landing.catalog_scan(spark, folder).collect()}
    assert set(got) == {"a.csv", ".hidden.csv", "_under.csv", "empty.csv", "DATA.CSV", "broken.xlsx"}
    assert got["a.csv"].columns == ["id", "name"] and got["a.csv"].error is None
    assert got[".hidden.csv"].table_name == ".hidden"
    assert got["_under.csv"].columns == ["u1", "u2"]
    assert got["empty.csv"].columns == [] and got["empty.csv"].size == 0 and got["empty.csv"].error
    assert got["DATA.CSV"].columns == ["X", "Y", "Z"] and got["DATA.CSV"].kind == "csv"
    assert got["broken.xlsx"].columns == [] and got["broken.xlsx"].kind == "xlsx"
    assert got["a.csv"].n_columns == 2
    small = {r.filename for r in landing.catalog_scan(spark, folder, max_bytes=5).collect()}
    assert small == {".hidden.csv", "empty.csv"}
