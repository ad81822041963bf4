"""Byte-level reading of uploaded CSV files.

The catalogue names the columns of a CSV file from its header record, and the
typed views read the data records under those names. Both are defined on the
raw bytes of the file, so this module works on bytes and decodes one field at a
time: a bad byte in a data record never hides the header, and the header is
found without decoding the rest of the file.

Rules:

* a UTF-8 byte-order mark at the very start is dropped;
* records end at LF, CRLF or CR; fields split on ',' only;
* '"' opens a quoted field, '""' inside it is one quote, and a quoted field
  may hold commas and line breaks;
* before the header, lines that are empty or hold only spaces are skipped;
  after it, only empty lines are skipped;
* the header names keep spaces and case; an empty name at 0-based position
  ``i`` becomes ``Unnamed: i``; repeated names get ``.1``, ``.2``, ... (see
  :func:`unique_names`);
* the header is unreadable when the file is empty or blank, is UTF-16, holds
  a byte that is not UTF-8, or opens a quote that never closes.
"""

from __future__ import annotations

import csv
import io
from dataclasses import dataclass, field

BOM = b"\xef\xbb\xbf"
QUOTE = 0x22
COMMA = 0x2C
LF = 0x0A
CR = 0x0D
SPACE = 0x20


class UnclosedQuote(Exception):
    """A quoted field runs to the end of the bytes."""


def _skip_bom(data: bytes) -> int:
    return 3 if data.startswith(BOM) else 0


def _line_end(data: bytes, i: int) -> int:
    """Position after the line break at ``i`` (CRLF counts as one)."""
    if data[i] == CR and i + 1 < len(data) and data[i + 1] == LF:
        return i + 2
    return i + 1


def _skip_blank_lines(data: bytes, i: int) -> int:
    """Skip lines that are empty or hold only spaces, starting at ``i``."""
    n = len(data)
    while i < n:
        j = i
        while j < n and data[j] == SPACE:
            j += 1
        if j < n and data[j] in (LF, CR):
            i = _line_end(data, j)
            continue
        if j == n:
            return n
        return i
    return n


def read_record(data: bytes, i: int) -> tuple[list[bytes], int]:
    """Parse one record starting at ``i``.

    Returns the raw field bytes and the position after the record's line
    break. Raises :class:`UnclosedQuote` when a quote never closes.
    """
    n = len(data)
    fields: list[bytes] = []
    buf = bytearray()
    state = 0  # 0 start of field, 1 plain field, 2 inside quotes, 3 quote seen inside quotes
    while i < n:
        c = data[i]
        if state == 2:
            if c == QUOTE:
                state = 3
            else:
                buf.append(c)
            i += 1
            continue
        if state == 3:
            if c == QUOTE:
                buf.append(QUOTE)
                state = 2
                i += 1
                continue
            # the quote closed the quoted part; go on as a plain field
            state = 1
        if c == COMMA:
            fields.append(bytes(buf))
            buf = bytearray()
            state = 0
            i += 1
            continue
        if c in (LF, CR):
            fields.append(bytes(buf))
            return fields, _line_end(data, i)
        if state == 0 and c == QUOTE:
            state = 2
            i += 1
            continue
        state = 1
        buf.append(c)
        i += 1
    if state == 2:
        raise UnclosedQuote()
    fields.append(bytes(buf))
    return fields, n


def unique_names(names: list[str], blank: set[int] | frozenset = frozenset()) -> list[str]:
    """Make header names unique the way the catalogue shows them.

    ``blank`` holds the positions whose name was empty and became
    ``Unnamed: i``. Given names are settled first, then the blank ones, so a
    given name keeps its text. A name seen before becomes ``name.k`` for the
    first ``k`` (counting on from the last suffix given to that name) whose
    result is not already a name in the header: ``a,a,a.1`` gives
    ``a, a.2, a.1``.
    """
    out = list(names)
    present: dict[str, int] = {}
    for name in out:
        present[name] = present.get(name, 0) + 1
    next_suffix: dict[str, int] = {}
    order = [i for i in range(len(out)) if i not in blank] + sorted(blank)
    for i in order:
        name = names[i]
        if name not in next_suffix:
            next_suffix[name] = 1
            continue
        k = next_suffix[name]
        while present.get(f"{name}.{k}", 0) > 0:
            k += 1
        new = f"{name}.{k}"
        next_suffix[name] = k + 1
        next_suffix.setdefault(new, 1)
        present[name] -= 1
        present[new] = present.get(new, 0) + 1
        out[i] = new
    return out


def name_fields(raw: list[bytes]) -> list[str]:
    """Decode header fields strictly and fill blank names."""
    names = []
    blank = set()
    for pos, b in enumerate(raw):
        if b"\x00" in b:
            raise UnicodeDecodeError("utf-8", b, 0, 1, "NUL byte: UTF-16 text")
        s = b.decode("utf-8")
        if s == "":
            blank.add(pos)
            s = f"Unnamed: {pos}"
        names.append(s)
    return unique_names(names, blank)


@dataclass
class CsvHeader:
    readable: bool
    columns: list[str] = field(default_factory=list)
    end: int = 0  # byte offset after the header record
    complete: bool = True  # False when ``data`` was a prefix that ended inside the header
    error: str | None = None


def read_header(data: bytes | None, is_prefix: bool = False) -> CsvHeader:
    """Header names of a CSV file.

    With ``is_prefix`` the bytes are only the start of a longer file; when the
    header record is not finished inside them the result says
    ``complete=False`` and the caller reads more.
    """
    if data is None:
        return CsvHeader(False, error="no content")
    data = bytes(data)
    if data.startswith((b"\xff\xfe", b"\xfe\xff")):
        return CsvHeader(False, error="UTF-16 text")
    i = _skip_blank_lines(data, _skip_bom(data))
    if i >= len(data):
        if is_prefix:
            return CsvHeader(False, complete=False)
        return CsvHeader(False, error="empty file")
    try:
        raw, end = read_record(data, i)
    except UnclosedQuote:
        if is_prefix:
            return CsvHeader(False, complete=False)
        return CsvHeader(False, error="unclosed quote in header")
    if is_prefix and end >= len(data) and data[-1:] not in (b"\n", b"\r"):
        return CsvHeader(False, complete=False)
    try:
        names = name_fields(raw)
    except UnicodeDecodeError:
        return CsvHeader(False, error="header is not UTF-8 text")
    return CsvHeader(True, names, end)


@dataclass
class CsvRecord:
    row_number: int
    values: list[str | None] | None  # None when the record is not UTF-8
    width: int


def read_records(data: bytes | None):
    """Header and data records of a whole CSV file.

    Yields nothing when the header is unreadable. Data records are numbered
    from 1 in file order; empty lines are not records. A record whose bytes
    are not UTF-8 is yielded with ``values=None`` and keeps its number.
    """
    head = read_header(data)
    if not head.readable:
        return head, iter(())
    return head, _data_records(io.BytesIO(data), head.end)


def _data_records(data: io.BytesIO, start: int):
    """Data records after the header.

    Latin-1 gives one character per byte, so the standard reader splits the
    bytes as they are; each field is then decoded by itself. A quote that never
    closes makes the rest of the file one field.
    """
    data.seek(start)
    csv.field_size_limit(2**31 - 1)
    row = 0
    for raw in csv.reader(io.TextIOWrapper(data, encoding="latin-1", newline="")):
        if not raw:
            continue
        row += 1
        try:
            values = [(f if f.isascii() else f.encode("latin-1").decode("utf-8")) or None for f in raw]
        except UnicodeDecodeError:
            values = None
        yield CsvRecord(row, values, len(raw))
