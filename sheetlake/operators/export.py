"""Export a DataFrame in several formats so that reading it back gives the same rows.

CSV is written with a header, RFC 4180 quoting (a quote inside a field is
doubled), values untrimmed, null as an empty field and the empty string as
``""``; it is read back multi-line with the same options and the source
schema, which keeps commas, quotes, line breaks, spaces and empty strings.
JSON writes one object per row (nulls left out) and ORC and Parquet keep
types. The workbook format writes .xlsx files through this package's data
source. By default a write into an existing folder is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..sources.workbook_source import register as register_workbook

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}
FORMATS = ("csv", "json", "parquet", "orc", "workbook")


def export(df: DataFrame, path: str, fmt: str, overwrite: bool = False,
           partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` in ``fmt``.

    With ``partition_by``, each value of those columns gets a folder of its own,
    ``<column>_folder==<value>``. The columns stay in the files too: a folder's
    name cannot tell an empty text from null.

    Refuses a folder that already holds data unless ``overwrite``; the
    workbook format never replaces files.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    if fmt == "workbook":
        register_workbook(df.sparkSession)
        _write_workbook(df, path, overwrite)
        return
    folders = {f"{c}_folder": F.concat(F.lit("="), F.col(c).cast("string")) for c in partition_by or ()}
    w = df.withColumns(folders).write.mode("overwrite" if overwrite else "errorifexists")
    if folders:
        w = w.partitionBy(*folders)
    if fmt == "csv":
        w.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        w.option("ignoreNullFields", "true").json(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        w.orc(path)


def _write_workbook(df: DataFrame, path: str, overwrite: bool) -> None:
    if overwrite:
        raise ValueError("the workbook writer does not replace files; write to a new folder")
    df.write.format("workbook").mode("append").save(path)


def read_back(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read an export with the source schema, columns in the source order."""
    if fmt == "csv":
        # a quoted empty field reads as a marker, told apart from an empty (null) field, and is turned
        # back into the empty string; a new random marker can't be a text of the data
        marker = f"empty {uuid.uuid4()}"
        df = spark.read.schema(schema).options(**CSV_READ_OPTIONS, emptyValue=marker).csv(path)
        df = df.select(*[F.when(F.col(f"`{f.name}`") == marker, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
                         if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
                         for f in schema.fields])
    elif fmt == "json":
        df = spark.read.schema(schema).json(path)
    elif fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "orc":
        df = spark.read.schema(schema).orc(path)
    elif fmt == "workbook":
        register_workbook(spark)
        df = spark.read.format("workbook").schema(schema).load(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return df.select(*[f.name for f in schema.fields])
