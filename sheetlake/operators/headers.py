"""Header names of uploaded files, computed where the bytes lie.

Each row's header is read by a small per-file helper inside an Arrow-batched
pandas UDF, so only the header result (a few names) leaves the task; joins
with the catalogue then shuffle names, never file contents.

Of every CSV the first 64 KiB are handed to Python. Only a file whose header
does not end there is handed over whole in a second step, as are all workbooks
(a zip is read from its end).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from ..functions import names
from ..sources import csvtext, xlsx

HEAD_BYTES = 65536

HEADER_TYPE = StructType([
    StructField("readable", BooleanType()),
    StructField("columns", ArrayType(StringType())),
    StructField("error", StringType()),
    StructField("complete", BooleanType()),
])


def file_header(kind: str | None, data: bytes | None, is_prefix: bool) -> tuple[bool | None, list[str] | None, str | None, bool]:
    """Readable, names, error and whether the bytes were enough. Nothing that a file holds raises an error."""
    if kind is None or data is None:
        return None, None, None, True
    try:
        if kind == "workbook":
            return *xlsx.read_header(data), True
        head = csvtext.read_header(data, is_prefix)
        return head.readable, [n.encode("utf-8", "replace").decode() for n in head.columns], head.error, head.complete
    except Exception as e:  # one damaged file must not end a job over many
        return False, [], f"{type(e).__name__}: {e}", True


@pandas_udf(HEADER_TYPE)
def _read_headers(kind: pd.Series, data: pd.Series, is_prefix: pd.Series) -> pd.DataFrame:
    rows = [file_header(*row) for row in zip(kind, data, is_prefix)]
    return pd.DataFrame(rows, columns=["readable", "columns", "error", "complete"])


# Declared non-deterministic so that the optimizer never copies the call into
# a filter it pushes below a shuffle: each file's header is read exactly once.
_read_headers = _read_headers.asNondeterministic()


def with_header(files: DataFrame, filename: str, content: str = "content", when: Column | None = None) -> DataFrame:
    """``files`` with a column ``header``: ``(readable, columns, error, complete)`` of each file.

    The reader is chosen by the lower-cased extension of ``filename``: CSV for
    '.csv', workbook for '.xlsx' and '.xls'; other names and null content give
    nulls. ``when`` limits the rows whose bytes are read at all.
    """
    data = F.col(content)
    kind = F.when(names.is_csv(F.col(filename)), "csv").when(names.is_workbook(F.col(filename)), "workbook")
    kind = kind if when is None else F.when(when, kind)
    is_prefix = (kind == "csv") & (F.length(data) > HEAD_BYTES)
    first = F.when(kind == "csv", F.substring(data, 1, HEAD_BYTES)).when(kind == "workbook", data)
    once = files.withColumn("header", _read_headers(kind, first, F.coalesce(is_prefix, F.lit(False))))
    rest = F.when(~F.col("header.complete"), data)
    twice = once.withColumn("_whole", _read_headers(kind, rest, F.lit(False)))
    return twice.withColumn("header", F.when(F.col("header.complete"), F.col("header")).otherwise(F.col("_whole"))).drop("_whole")


def header_index(uploaded: DataFrame) -> DataFrame:
    """``(submission_id, readable, columns, error)`` for every submitted CSV or
    workbook with content, by the extension of its stored name."""
    sn = names.stored_name(F.col("filename"))
    files = uploaded.where(F.col("content").isNotNull() & names.accepted(sn)).select("submission_id", sn.alias("stored_name"), "content")
    return with_header(files, "stored_name").select("submission_id", "header.readable", "header.columns", "header.error")
