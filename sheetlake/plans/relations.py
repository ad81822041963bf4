"""Join discovery, custom tables, column requests and saved specs over the sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import compose, relate, spec
from ..session import checkpoint_root, materialize, read_table
from . import catalog as catalog_plans
from .sheets import SHEETS

# The custom-table request answered by one sheet.
SINGLE_TABLE_REQUEST = " customer_id,customer_name , region,, "
# The custom-table request whose names live in two sheets.
JOINED_TABLE_REQUEST = "order_id, quantity, unit_price, customer_name, region"
# Containment a name-matched column pair needs to count as a join key.
KEY_CONTAINMENT = 0.5

# Saved specs.
FILTER_PROJECT_SPEC = {
    "from": "sheet_orders",
    "where": [["quantity", ">=", 5], ["unit_price", "<", 100]],
    "select": ["order_id", "customer_id", "quantity", "unit_price"],
}
GROUP_AGGREGATE_SPEC = {
    "from": "sheet_orders",
    "group": ["customer_id"],
    "agg": [{"fn": "count", "col": "*", "as": "n_rows"},
            {"fn": "count_distinct", "col": "order_id", "as": "n_orders"},
            {"fn": "sum", "col": "quantity", "as": "total_quantity"},
            {"fn": "avg", "col": "unit_price", "as": "avg_unit_price"},
            {"fn": "max", "col": "unit_price", "as": "max_unit_price"}],
    "having": [["n_rows", ">=", 3]],
}
JOIN_GROUP_SPEC = {
    "from": "sheet_orders",
    "join": [{"table": "sheet_customers", "on": [["customer_id", "customer_id"]], "how": "inner"}],
    "group": ["region"],
    "agg": [{"fn": "count", "col": "*", "as": "n_rows"},
            {"fn": "count_distinct", "col": "customer_id", "as": "n_customers"},
            {"fn": "sum", "col": ["quantity", "*", "unit_price"], "as": "revenue"}],
}
TOPK_SPEC = {
    "from": "sheet_orders",
    "where": [["customer_id", "not_null"]],
    "group": ["customer_id"],
    "agg": [{"fn": "sum", "col": "quantity", "as": "total_quantity"}],
    "having": [["total_quantity", "not_null"]],
    "order": [["total_quantity", "desc"], ["customer_id", "asc"]],
    "limit": 10,
    "rank": "rank",
    "select": ["rank", "customer_id", "total_quantity"],
}


def sheet_tables(spark: SparkSession, data_dir: str, names=SHEETS) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def join_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose values lie in a unique column of another sheet."""
    checkpoint_root(spark)
    return relate.inclusion_candidates(relate.cells(sheet_tables(spark, data_dir)))


def _edges(spark, data_dir) -> DataFrame:
    return relate.key_edges(join_candidates(spark, data_dir), KEY_CONTAINMENT)


def _sheet_names(spark) -> DataFrame:
    return spark.createDataFrame([(n,) for n in SHEETS], "table_name string")


def join_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets grouped into clusters linked by detected join keys."""
    return relate.components(_sheet_names(spark), _edges(spark, data_dir))


def join_path_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest foreign-key-to-key joins from each sheet to each other sheet."""
    return relate.shortest_paths(_sheet_names(spark), _edges(spark, data_dir))


def custom_table_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """A custom table whose requested columns one sheet holds."""
    return compose.custom_table(sheet_tables(spark, data_dir), SINGLE_TABLE_REQUEST)


def detected_edges(tables: dict[str, DataFrame]) -> list[tuple[str, str, str, str]]:
    """Detected key edges between the given tables, brought to the driver, best first.

    Of several keys between two tables, the one that holds most of the values
    comes first. One row per edge: at most one per ordered pair of columns, so bounded by
    the schemas, not by the data.
    """
    cand = relate.inclusion_candidates(relate.cells(tables))
    keys = cand.where(F.col("name_match") & (F.col("containment") >= KEY_CONTAINMENT))
    best = keys.orderBy(F.desc("containment"), F.desc("overlap"), "left_table", "right_table", "left_column", "right_column")
    return [(r.left_table, r.right_table, r.left_column, r.right_column) for r in best.collect()]


def custom_table_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """A custom table whose columns live in two sheets, joined on the detected key."""
    checkpoint_root(spark)
    tables = sheet_tables(spark, data_dir, ("sheet_orders", "sheet_customers"))
    return compose.custom_table(tables, JOINED_TABLE_REQUEST, detected_edges(tables))


def column_request_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed column name of each request checked against the catalogue."""
    reqs = read_table(spark, data_dir, "table_requests")
    cols = materialize(catalog_plans.catalog_columns(spark, data_dir), "catalog-columns")  # reads headers once
    return compose.resolve_requests(reqs, cols)


def column_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: tokens, resolved tokens, tables, and whether it can be built."""
    reqs = read_table(spark, data_dir, "table_requests")
    cols = materialize(catalog_plans.catalog_columns(spark, data_dir), "catalog-columns")
    resolved = compose.resolve_requests(reqs, cols)
    return compose.summarize_requests(reqs, resolved)


def spec_filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved spec: larger orders under a price limit."""
    return spec.run_spec(sheet_tables(spark, data_dir, ("sheet_orders",)), FILTER_PROJECT_SPEC)


def spec_group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved spec: order statistics per customer with at least three rows."""
    return spec.run_spec(sheet_tables(spark, data_dir, ("sheet_orders",)), GROUP_AGGREGATE_SPEC)


def spec_join_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved spec: order value per customer region through the customer key."""
    tables = sheet_tables(spark, data_dir, ("sheet_orders", "sheet_customers"))
    return spec.run_spec(tables, JOIN_GROUP_SPEC)


def spec_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved spec: the ten customers with the most units ordered."""
    return spec.run_spec(sheet_tables(spark, data_dir, ("sheet_orders",)), TOPK_SPEC)
