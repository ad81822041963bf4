"""Reading and writing workbook (.xlsx) bytes with the standard library.

A workbook is a zip of XML parts. Only what the catalogue needs is read: the
first sheet in workbook order, cell values (shared strings, inline strings,
numbers, booleans), and the cell positions. Styles, formulas and dates held as
serial numbers are out of scope: a number is shown as a number.

Old binary workbooks (``.xls`` made by old spreadsheet programs) are not zip
files and read as unreadable, as do truncated or corrupt zips.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
import zlib
from decimal import Decimal
from xml.etree import ElementTree as ET

from .csvtext import unique_names

NS_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
NS_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
NS_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"

_M = "{%s}" % NS_MAIN
_CELL_REF = re.compile(r"^([A-Za-z]+)(\d+)$")
_ESCAPED = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_PAIR = re.compile(r"_x([Dd][89ABab][0-9A-Fa-f]{2})__x([Dd][C-Fc-f][0-9A-Fa-f]{2})_")


class WorkbookError(Exception):
    """The bytes are not a readable workbook."""


def column_index(letters: str) -> int:
    """0-based column index of a cell reference's letters ('A' -> 0)."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    """Letters of a 0-based column index (0 -> 'A')."""
    s = ""
    index += 1
    while index:
        index, r = divmod(index - 1, 26)
        s = chr(65 + r) + s
    return s


def number_text(v: float) -> str:
    """Shortest decimal text of a number, never with an exponent; integers without '.0'."""
    if not math.isfinite(v):
        return repr(v)
    return format(Decimal(repr(v)), "f").removesuffix(".0")


def _unescape(s: str) -> str:
    """Turns ``_xHHHH_`` codes into their characters; halves of a surrogate pair are joined, lone ones stay as written."""
    if "_x" not in s:
        return s
    s = _PAIR.sub(lambda m: chr(0x10000 + ((int(m[1], 16) & 0x3FF) << 10 | int(m[2], 16) & 0x3FF)), s)
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), s)


def _text_of(elem) -> str:
    """Text of an inline string or shared string item (plain or rich runs)."""
    t = elem.find(_M + "t")
    if t is not None:
        return _unescape(t.text or "")
    return _unescape("".join(r.text or "" for r in elem.iter(_M + "t")))


def _first_sheet_path(z: zipfile.ZipFile, sheet_name: str | None = None) -> str:
    """Path of the first sheet in workbook order, or of the sheet named ``sheet_name``."""
    names = set(z.namelist())
    try:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = wb.findall(f"{_M}sheets/{_M}sheet")
        if sheet_name is not None:
            sheets = [s for s in sheets if s.get("name") == sheet_name]
            if not sheets:
                raise WorkbookError(f"no sheet named {sheet_name!r}")
        sheet = sheets[0] if sheets else None
        rid = sheet.get(f"{{{NS_REL}}}id") if sheet is not None else None
        if rid is not None and "xl/_rels/workbook.xml.rels" in names:
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            for rel in rels.iter(f"{{{NS_PKG_REL}}}Relationship"):
                if rel.get("Id") == rid:
                    target = rel.get("Target", "")
                    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                        posixpath.join("xl", target))
                    if path in names:
                        return path
    except KeyError:
        pass
    sheets = sorted(n for n in names if n.startswith("xl/worksheets/") and n.endswith(".xml"))
    if not sheets:
        raise WorkbookError("no worksheet")
    return sheets[0]


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, elem in ET.iterparse(io.BytesIO(z.read("xl/sharedStrings.xml"))):
        if elem.tag == _M + "si":
            out.append(_text_of(elem))
            elem.clear()
    return out


def _cell_value(c, shared: list[str]):
    """Text of a cell, or None when the cell holds no value."""
    t = c.get("t", "n")
    if t == "inlineStr":
        is_ = c.find(_M + "is")
        return None if is_ is None else _text_of(is_)
    v = c.find(_M + "v")
    if v is None or v.text is None:
        return None
    raw = v.text
    if t == "s":
        return shared[int(raw)]
    if t in ("str", "e", "d"):
        return _unescape(raw)
    if t == "b":
        return "True" if raw.strip() == "1" else "False"
    try:
        return number_text(float(raw))
    except ValueError:
        return raw


def iter_rows(data: bytes, sheet_name: str | None = None):
    """Rows of the first (or the named) sheet as ``(row_index, {col_index: text})``.

    Rows without any valued cell are skipped. Raises :class:`WorkbookError`
    on bytes that are not a readable workbook.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(bytes(data)))
        path = _first_sheet_path(z, sheet_name)
        shared = _shared_strings(z)
        sheet = z.read(path)
    except (zipfile.BadZipFile, KeyError, ET.ParseError, OSError, EOFError,
            ValueError, IndexError, NotImplementedError, RuntimeError, zlib.error) as e:
        raise WorkbookError(str(e)) from e
    return _rows_of_sheet(sheet, shared)


def _rows_of_sheet(sheet: bytes, shared: list[str]):
    last_row = 0
    try:
        for _, elem in ET.iterparse(io.BytesIO(sheet)):
            if elem.tag != _M + "row":
                continue
            r = elem.get("r")
            row_index = int(r) if r else last_row + 1
            last_row = row_index
            cells = {}
            next_col = 0
            for c in elem.iter(_M + "c"):
                ref = c.get("r")
                m = _CELL_REF.match(ref) if ref else None
                col = column_index(m.group(1)) if m else next_col
                next_col = col + 1
                val = _cell_value(c, shared)
                if val is not None:
                    cells[col] = val
            elem.clear()
            if cells:
                yield row_index, cells
    except (ET.ParseError, ValueError, IndexError) as e:
        raise WorkbookError(str(e)) from e


def _filled(cells: dict[int, str]) -> list[int]:
    return [i for i, v in cells.items() if v not in (None, "")]


def header_from_cells(cells: dict[int, str]) -> list[str]:
    """Header names from the header row's cells, column A to the last non-empty one."""
    filled = _filled(cells)
    if not filled:
        return []
    width = max(filled) + 1
    names = []
    blank = set()
    for i in range(width):
        v = cells.get(i)
        if v in (None, ""):
            blank.add(i)
            v = f"Unnamed: {i}"
        names.append(v)
    return unique_names(names, blank)


def read_header(data: bytes | None) -> tuple[bool, list[str], str | None]:
    """``(readable, columns, error)`` of a workbook's first sheet."""
    if data is None:
        return False, [], "no content"
    try:
        for _, cells in iter_rows(data):
            if _filled(cells):
                return True, header_from_cells(cells), None
        return True, [], None
    except WorkbookError as e:
        return False, [], f"not a readable workbook: {e}"


def read_table(data: bytes, sheet_name: str | None = None, header: bool = True,
               width: int | None = None):
    """Header and data rows of a workbook's first (or named) sheet.

    Returns ``(columns, rows)`` with rows as lists of text or None, one per
    sheet row below the header holding at least one cell, cut to the header
    width. With ``header=False`` every row holding a cell is data, ``width``
    columns wide, and no names are read. Raises :class:`WorkbookError` when
    unreadable.
    """
    it = iter_rows(data, sheet_name)
    if not header:
        return [], [[cells.get(i) for i in range(width or 0)] for _, cells in it]
    columns: list[str] = []
    rows: list[list[str | None]] = []
    for _, cells in it:
        if not columns:
            if _filled(cells):
                columns = header_from_cells(cells)
            continue
        rows.append([cells.get(i) for i in range(len(columns))])
    return columns, rows


# ---------------------------------------------------------------- writing

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>")
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{NS_PKG_REL}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{NS_PKG_REL}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>')

# Largest whole number a spreadsheet cell holds exactly (a 64-bit double).
EXACT_INT_LIMIT = 2 ** 53
# Rows of one sheet, header included, in the workbook format.
SHEET_ROW_LIMIT = 1048576


def _xml_legal(c: str) -> bool:
    """Whether a character may stand as itself in XML text (CR would be lost)."""
    if c in "\t\n":
        return True
    return " " <= c and c not in "\ufffe\uffff" and not ("\ud800" <= c <= "\udfff")


def _xml_text(s: str) -> str:
    s = s.replace("_x", "_x005F_x") if "_x" in s else s
    s = s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    return "".join(c if _xml_legal(c) else f"_x{ord(c):04X}_" for c in s)


def _cell_xml(ref: str, v) -> str:
    if v is None:
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, int) and abs(v) < EXACT_INT_LIMIT:
        return f'<c r="{ref}"><v>{v}</v></c>'
    if isinstance(v, float) and math.isfinite(v):
        return f'<c r="{ref}"><v>{repr(v)}</v></c>'
    return (f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">'
            f"{_xml_text(str(v))}</t></is></c>")


def write_workbook(out, columns: list[str], rows, sheet_name: str = "Sheet1") -> int:
    """Write one workbook with a header row and ``rows`` to a binary file object.

    Integers beyond what a cell holds exactly are written as text so that
    they read back unchanged. Returns the number of data rows written.
    """
    letters = [column_letters(i) for i in range(len(columns))]
    count = 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   f'<workbook xmlns="{NS_MAIN}" xmlns:r="{NS_REL}"><sheets>'
                   f'<sheet name="{_xml_text(sheet_name)}" sheetId="1" r:id="rId1"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        with z.open("xl/worksheets/sheet1.xml", "w") as f:
            f.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>')
            f.write(f'<worksheet xmlns="{NS_MAIN}"><sheetData>'.encode())
            head = "".join(_cell_xml(f"{letters[i]}1", str(c)) for i, c in enumerate(columns))
            f.write(f'<row r="1">{head}</row>'.encode())
            for r in rows:
                count += 1
                n = count + 1
                cells = "".join(_cell_xml(f"{letters[i]}{n}", v) for i, v in enumerate(r))
                f.write(f'<row r="{n}">{cells}</row>'.encode())
            f.write(b"</sheetData></worksheet>")
    return count
