"""Column expressions for file names, sizes and kinds.

Everything here is a plain Spark ``Column`` built from built-in functions, so
it runs inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions the upload service accepts (compared in lower case).
ACCEPTED_EXTENSIONS = (".csv", ".xlsx", ".xls")
CSV_EXTENSIONS = (".csv",)
WORKBOOK_EXTENSIONS = (".xlsx", ".xls")

# MIME types the browser's pre-upload check lets through, compared exactly.
CLIENT_MIME_TYPES = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "application/vnd.ms-excel",
    "text/csv",
    "application/csv",
)
# Name endings the browser's pre-upload check lets through (lower-cased name).
CLIENT_SUFFIXES = (".xlsx", ".xls", ".csv")

# Upload size limit in bytes (100 MB).
MAX_FILE_BYTES = 104857600

# Display kinds of the file list.
DISPLAY_KINDS = ("xlsx", "xls", "csv")

# Size units of the short human form, each 1024 times the one before.
SIZE_UNITS = ("Bytes", "KB", "MB", "GB", "TB", "PB")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stored_name(filename) -> Column:
    """The part of a submitted name after its last '/'."""
    return F.substring_index(_col(filename), "/", -1)


def extension(name) -> Column:
    """Lower-cased extension from the last '.', null when that '.' is the
    first or the last character or there is none ('.csv' and 'a.csv.' have none)."""
    raw = F.regexp_extract(_col(name), r"(?s)^.+(\.[^.]+)$", 1)
    return F.when(raw != "", F.lower(raw))


def base_name(name) -> Column:
    """The name without its extension (the whole name when it has none)."""
    c = _col(name)
    return F.regexp_replace(c, r"(?s)^(.+)\.[^.]+$", "$1")


def table_name(name) -> Column:
    """Table name of a stored file name: extension removed, lower case,
    each space and '-' turned into '_'; dots inside are kept."""
    return F.translate(F.lower(base_name(name)), " -", "__")


def accepted(name) -> Column:
    """Whether the server accepts a file by the extension of its stored name."""
    return F.coalesce(extension(name).isin(*ACCEPTED_EXTENSIONS), F.lit(False))


def is_csv(name) -> Column:
    return F.coalesce(extension(name).isin(*CSV_EXTENSIONS), F.lit(False))


def is_workbook(name) -> Column:
    return F.coalesce(extension(name).isin(*WORKBOOK_EXTENSIONS), F.lit(False))


def client_ok(filename, mime_type) -> Column:
    """The browser's looser check: a known MIME type or a known name ending."""
    low = F.lower(_col(filename))
    by_mime = F.coalesce(_col(mime_type).isin(*CLIENT_MIME_TYPES), F.lit(False))
    by_name = F.lit(False)
    for s in CLIENT_SUFFIXES:
        by_name = by_name | low.endswith(s)
    return by_mime | by_name


def display_kind(filename) -> Column:
    """xlsx, xls or csv by the text after the last '.', else 'other'."""
    tail = F.lower(F.substring_index(_col(filename), ".", -1))
    return F.when(tail.isin(*DISPLAY_KINDS), tail).otherwise(F.lit("other"))


def human_size(n) -> Column:
    """Short human form of a byte count ('1.5 KB'), by exact integer arithmetic.

    The value in hundredths is rounded half up: c = (200 n + k) div (2 k) for
    the unit k; trailing zeros of the two decimals and a bare '.' are dropped.
    """
    n = _col(n).cast("decimal(20,0)")
    unit_index = F.lit(0)
    for i in range(1, len(SIZE_UNITS)):
        unit_index = F.when(n >= F.lit(1024 ** i).cast("decimal(38,0)"), F.lit(i)).otherwise(unit_index)
    k = F.lit(None).cast("decimal(38,0)")
    for i in reversed(range(len(SIZE_UNITS))):
        k = F.when(unit_index == i, F.lit(1024 ** i).cast("decimal(38,0)")).otherwise(k)
    unit = F.element_at(F.array(*[F.lit(u) for u in SIZE_UNITS]), unit_index + 1)
    # ``div`` divides whole numbers; dividing decimals would round before the floor.
    div = lambda a, b: F.call_function("div", a, b)
    c = div(n * 200 + k, k * 2)
    whole = div(c, F.lit(100)).cast("string")
    frac = (c % 100).cast("int")
    number = (F.when(frac == 0, whole)
              .when(frac % 10 == 0, F.concat(whole, F.lit("."), (frac / 10).cast("int").cast("string")))
              .otherwise(F.concat(whole, F.lit("."), F.lpad(frac.cast("string"), 2, "0"))))
    return F.when(n == 0, F.lit("0 Bytes")).otherwise(F.concat(number, F.lit(" "), unit))


def bare_name(column) -> F.Column:
    """A column name without a leading one-letter prefix and '_' (``c_id`` as ``id``)."""
    return F.regexp_replace(column, r"^[A-Za-z]_", "")
