"""Export jobs: write a sheet in a format, read it back with the sheet's schema.

Each job writes into a fresh folder under the session's checkpoint root and
returns the rows as read back from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.export import export, read_back
from ..session import fresh_folder, read_table


def _round_trip(spark: SparkSession, data_dir: str, table: str, fmt: str,
                partition_by: list[str] | None = None) -> DataFrame:
    df = read_table(spark, data_dir, table)
    path = fresh_folder(spark, f"export-{fmt}") + f"/{table}"
    export(df, path, fmt, partition_by=partition_by)
    return read_back(spark, path, fmt, df.schema)


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order sheet written as CSV with a header and read back."""
    return _round_trip(spark, data_dir, "sheet_orders", "csv")


def export_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order sheet written as JSON lines and read back."""
    return _round_trip(spark, data_dir, "sheet_orders", "json")


def export_orders_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order sheet written as ORC and read back."""
    return _round_trip(spark, data_dir, "sheet_orders", "orc")


def export_customers_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer sheet written as Parquet, one folder per region, read back whole."""
    return _round_trip(spark, data_dir, "sheet_customers", "parquet", partition_by=["region"])


def export_employees_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff sheet written as workbooks (one sheet, header row) and read back."""
    return _round_trip(spark, data_dir, "sheet_employees", "workbook")
