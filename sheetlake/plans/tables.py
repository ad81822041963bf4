"""Jobs that read the data rows of the uploaded tables in the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import names
from ..operators import folder_log
from ..operators import rows as rows_op
from ..session import fresh_folder, read_table


def stored_files(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    """``(filename, table_name, submission_id)`` of the catalogue's files (no headers)."""
    last = folder_log.last_events(read_table(spark, data_dir, "folder_events"))
    files = folder_log.present_files(last).where(names.accepted(F.col("filename")))
    if kind == "csv":
        files = files.where(names.is_csv(F.col("filename")))
    elif kind == "workbook":
        files = files.where(names.is_workbook(F.col("filename")))
    return files.select("filename", names.table_name(F.col("filename")).alias("table_name"), "submission_id")


def _rows_written(spark: SparkSession, data_dir: str, kind: str | None):
    """Parse the catalogue's files once, write all row kinds, read them back."""
    files = stored_files(spark, data_dir, kind)
    folder = fresh_folder(spark, f"rows-{kind or 'all'}")
    uploaded = read_table(spark, data_dir, "uploaded_files")
    rows_op.file_rows(files, uploaded).write.partitionBy("kind").parquet(f"{folder}/rows")
    return files, spark.read.parquet(f"{folder}/rows"), folder


def csv_rows_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of every catalogue CSV file as (file, row, position, name, value) cells.

    Registers one view per table name (refusing names held by two files) and
    writes the report of records that are not UTF-8 beside the cells.
    """
    files, written, folder = _rows_written(spark, data_dir, "csv")
    cells = rows_op.cells(written)
    rows_op.bad_records(written).write.parquet(f"{folder}/bad_records")
    rows_op.register_views(spark, files, written).write.parquet(f"{folder}/views")
    return cells


def workbook_rows_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of every catalogue workbook, first sheet, as cells under header names."""
    files = stored_files(spark, data_dir, "workbook")
    uploaded = read_table(spark, data_dir, "uploaded_files")
    return rows_op.cells(rows_op.file_rows(files, uploaded, kinds=("cell",)))


def view_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows per catalogue file; null when its header is unreadable or empty."""
    files = stored_files(spark, data_dir)
    uploaded = read_table(spark, data_dir, "uploaded_files")
    counts = rows_op.row_counts(rows_op.file_rows(files, uploaded, kinds=("count",)))
    return (files.select("filename", "table_name").join(counts, "filename", "left")
            .select("filename", "table_name", F.col("n_rows").cast("long").alias("n_rows")))
