"""Workbook bytes: header rules, data rows, and the writer's round trip."""

import io
import zipfile

from sheetlake.sources import xlsx


def book(rows_xml: str, shared: list[str] | None = None) -> bytes:
    """A minimal workbook whose first sheet holds ``rows_xml``."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{xlsx.NS_MAIN}" xmlns:r="{xlsx.NS_REL}"><sheets>'
                   '<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{xlsx.NS_PKG_REL}"><Relationship Id="rId1" '
                   'Type="x" Target="worksheets/sheet1.xml"/></Relationships>')
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{xlsx.NS_MAIN}">{items}</sst>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{xlsx.NS_MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>')
    return buf.getvalue()


def s(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


def n(ref, v):
    return f'<c r="{ref}"><v>{v}</v></c>'


def test_header_in_second_row_with_blank_number_and_repeat():
    data = book(f'<row r="2">{n("A2", "2021")}{s("C2", "x")}{s("D2", "x")}{n("E2", "2.5")}</row>'
                f'<row r="3">{n("A3", "1")}</row>')
    ok, cols, _ = xlsx.read_header(data)
    assert ok
    assert cols == ["2021", "Unnamed: 1", "x", "x.1", "2.5"]


def test_shared_strings_and_rows():
    data = book(f'<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                f'<row r="2">{n("A2", "7")}</row><row r="3"></row>'
                f'<row r="4">{n("B4", "1.25")}{n("D4", "9")}</row>', shared=["id", "name"])
    cols, rows = xlsx.read_table(data)
    assert cols == ["id", "name"]
    assert rows == [["7", None], [None, "1.25"]]


def test_empty_sheet_is_readable_without_columns():
    assert xlsx.read_header(book("")) == (True, [], None)


def test_unreadable_bytes():
    # made-up bytes: the start of an old binary workbook, and a cut zip
    assert xlsx.read_header(b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + b"\0" * 100)[0] is False
    full = book(f'<row r="1">{s("A1", "a")}</row>')
    assert xlsx.read_header(full[: len(full) // 2])[0] is False


def test_writer_round_trip():
    rows = [(1, "Ann", None, 2.5), (2**60, " spaced ", "a_x0041_b\r\n", -0.0), (3, "", "<&>", 1e-7)]
    buf = io.BytesIO()
    assert xlsx.write_workbook(buf, ["id", "name", "note", "x"], rows) == 3
    cols, got = xlsx.read_table(buf.getvalue())
    assert cols == ["id", "name", "note", "x"]
    assert got[0] == ["1", "Ann", None, "2.5"]
    assert got[1][:3] == [str(2**60), " spaced ", "a_x0041_b\r\n"]
    assert got[2][1:3] == ["", "<&>"]
    assert float(got[2][3]) == 1e-7


def test_column_letters():
    for i in (0, 25, 26, 701, 702, 16383):
        assert xlsx.column_index(xlsx.column_letters(i)) == i


def test_header_ignores_empty_text_cells():
    data = book(f'<row r="1">{s("A1", "")}</row><row r="2">{s("A2", "a")}{s("B2", "b")}{s("C2", "")}</row>'
                f'<row r="3">{n("A3", "1")}{s("B3", "")}</row>')
    assert xlsx.read_header(data) == (True, ["a", "b"], None)
    assert xlsx.read_table(data) == (["a", "b"], [["1", ""]])


def test_writer_splits_files_at_the_row_limit(monkeypatch, tmp_path):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from sheetlake.sources import workbook_source

    monkeypatch.setattr(xlsx, "SHEET_ROW_LIMIT", 4)
    schema = StructType([StructField("id", LongType()), StructField("s", StringType())])
    writer = workbook_source.WorkbookWriter(str(tmp_path / "out"), schema, "Sheet1")
    rows = [(i, f"v{i}") for i in range(7)]
    msg = writer.write(iter(rows))
    assert len(msg.files) == 3
    writer.commit([msg])
    got = []
    for name in workbook_source._list_workbooks(str(tmp_path / "out")):
        with open(name, "rb") as f:
            cols, data = xlsx.read_table(f.read())
        assert cols == ["id", "s"] and len(data) <= 3
        got += data
    assert sorted(got) == sorted([str(i), f"v{i}"] for i in range(7))
    empty = workbook_source.WorkbookWriter(str(tmp_path / "none"), schema, "Sheet1").write(iter([]))
    assert len(empty.files) == 1


def test_data_source_reads_named_sheet_and_headerless(spark, tmp_path):
    from sheetlake.sources.workbook_source import register

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{xlsx.NS_MAIN}" xmlns:r="{xlsx.NS_REL}"><sheets>'
                   '<sheet name="First" sheetId="1" r:id="rId1"/><sheet name="Second" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{xlsx.NS_PKG_REL}">'
                   '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Type="x" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{xlsx.NS_MAIN}"><sheetData>'
                   f'<row r="1">{s("A1", "a")}</row><row r="2">{n("A2", "1")}</row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{xlsx.NS_MAIN}"><sheetData>'
                   f'<row r="1">{s("A1", "k")}{s("B1", "v")}</row><row r="2">{n("A2", "7")}{s("B2", "x")}</row>'
                   '</sheetData></worksheet>')
    folder = tmp_path / "books"
    folder.mkdir()
    (folder / "b.xlsx").write_bytes(buf.getvalue())
    register(spark)
    second = spark.read.format("workbook").option("sheet", "Second").schema("k long, v string").load(str(folder))
    assert [tuple(r) for r in second.collect()] == [(7, "x")]
    raw = spark.read.format("workbook").option("header", "false").schema("c1 string").load(str(folder))
    assert [r.c1 for r in raw.collect()] == ["a", "1"]
    inferred = spark.read.format("workbook").load(str(folder))
    assert inferred.columns == ["a"]
