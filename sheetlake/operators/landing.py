"""Landing stored files in a real folder, and scanning a folder into a catalogue.

Landing writes each file's bytes under its own name, in tasks, through
``pyarrow.fs`` (local, HDFS or object store). Names longer than a file system
allows (255 bytes) are shortened to a prefix, a digest and the extension;
a manifest maps every landed name back to the catalogue name.

Scanning lists one folder (not recursive) through the cluster's file system
on the driver, as metadata only: names starting with '.' or '_' and empty
files are included, which Spark's file sources would skip. The files with an
accepted extension are then opened inside tasks, where only the bytes a
header needs are read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import names
from ..sources import csvtext
from .headers import file_header

NAME_BYTES = 255
LAND_SCHEMA = "filename string, landed_as string, size long"
SCAN_SCHEMA = "name string, readable boolean, columns array<string>, error string"
SCAN_COLUMNS = ["filename", "table_name", "kind", "size", "modified", "columns", "n_columns", "error"]
# Bytes read from the start of a CSV file before reading on to the header's end.
HEAD_BYTES = 65536


def landed_name(filename: str) -> str:
    """The name a file is written under: itself, or shortened when too long."""
    if len(filename.encode("utf-8")) <= NAME_BYTES:
        return filename
    dot = filename.rfind(".")
    ext = filename[dot:] if 0 < dot < len(filename) - 1 else ""
    digest = hashlib.sha1(filename.encode("utf-8")).hexdigest()[:16]
    room = NAME_BYTES - len(ext.encode("utf-8")) - len(digest) - 1
    prefix = filename.encode("utf-8")[:room].decode("utf-8", "ignore")
    return f"{prefix}~{digest}{ext}"


def _fs(path: str):
    from pyarrow import fs
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path[len("file:"):] if path.startswith("file:") else path


def land(files: DataFrame, folder: str) -> DataFrame:
    """Write ``(filename, content)`` rows as files of ``folder``; one row per file written."""

    def write(batches):
        import pandas as pd
        filesystem, root = _fs(folder)
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            out = {"filename": [], "landed_as": [], "size": []}
            for fn, content in zip(pdf["filename"], pdf["content"]):
                name = landed_name(fn)
                data = bytes(content) if content is not None else b""
                with filesystem.open_output_stream(f"{root}/{name}") as f:
                    f.write(data)
                out["filename"].append(fn)
                out["landed_as"].append(name)
                out["size"].append(len(data))
            yield pd.DataFrame(out)

    return files.select("filename", "content").mapInPandas(write, LAND_SCHEMA)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Plain files directly in ``folder``: ``(name, size, modified)``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = [(st.getPath().getName(), int(st.getLen()), int(st.getModificationTime()))
               for st in fs.listStatus(p) if st.isFile()]
    df = spark.createDataFrame(entries, "name string, size long, mtime_ms long")
    return df.select("name", "size", F.timestamp_millis("mtime_ms").cast("timestamp_ntz").alias("modified"))


def _read_head(filesystem, path: str, csv: bool) -> bytes:
    """A CSV's first bytes, read on until its header record is complete; a workbook whole."""
    with filesystem.open_input_file(path) as f:
        if not csv:
            return f.read()
        data = f.read(HEAD_BYTES)
        while True:
            h = csvtext.read_header(data, is_prefix=True)
            if h.complete:
                return data
            more = f.read(len(data))
            if not more:
                return data
            data += more


def read_headers(listing: DataFrame, folder: str, name_col: str = "name") -> DataFrame:
    """``(name, readable, columns, error)`` of listed files with an accepted extension."""

    def read(batches):
        import pandas as pd
        filesystem, root = _fs(folder)
        for pdf in batches:
            out = {"name": [], "readable": [], "columns": [], "error": []}
            for name, fmt in zip(pdf["name"], pdf["format"]):
                data = _read_head(filesystem, f"{root}/{name}", fmt == "csv")
                ok, cols, err, _ = file_header(fmt, data, False)
                out["name"].append(name)
                out["readable"].append(ok)
                out["columns"].append(cols)
                out["error"].append(err)
            yield pd.DataFrame(out)

    key = F.col(name_col)
    fmt = F.when(names.is_csv(key), F.lit("csv")).otherwise(F.lit("workbook"))
    files = listing.where(names.accepted(key)).select(F.col("name"), fmt.alias("format"))
    cores = listing.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(1, cores)).mapInPandas(read, SCAN_SCHEMA)


def catalog_scan(spark: SparkSession, root: str, max_bytes: int | None = None) -> DataFrame:
    """The catalogue of a folder: one row per plain file with an accepted extension.

    Columns: filename, table_name, kind (csv, xlsx, xls), size, modified,
    columns ([] when unreadable), n_columns, error (null when readable).
    ``max_bytes`` leaves out larger files.
    """
    listing = list_folder(spark, root)
    if max_bytes is not None:
        listing = listing.where(F.col("size") <= max_bytes)
    heads = read_headers(listing, root)
    cols = F.coalesce(F.col("columns"), F.array().cast("array<string>"))
    return (listing.where(names.accepted(F.col("name")))
            .join(heads, "name", "left")
            .select(F.col("name").alias("filename"), names.table_name(F.col("name")).alias("table_name"),
                    F.substring(names.extension(F.col("name")), 2, 10).alias("kind"),
                    "size", "modified", cols.alias("columns"), F.size(cols).alias("n_columns"),
                    "error"))


def lookup_file(stats: DataFrame, filename: str) -> DataFrame:
    """The single-file metadata lookup: the row of one name (empty when absent)."""
    return stats.where(F.col("filename") == F.lit(filename))
