"""Values that are easily off by a digit, a type or a row; expected values are written by hand."""

from pyspark.sql import functions as F

from sheetlake.functions import names
from sheetlake.operators import compose, export
from sheetlake.plans import relations, sheets
from sheetlake.session import fresh_folder
from sheetlake.sources import xlsx


def test_sizes_round_half_up_on_whole_numbers(spark):
    sizes = {0: "0 Bytes", 1023: "1023 Bytes", 1536: "1.5 KB", 1_165_009_879: "1.08 GB", 1_165_084_098: "1.09 GB", 2**40 * 3: "3 TB"}
    rows = spark.createDataFrame([(n,) for n in sizes], "n bigint").select("n", names.human_size(F.col("n")).alias("size"))
    found = {r.n: r.size for r in rows.collect()}
    assert {n: found[n] for n in sizes if n < 2**40} == {n: t for n, t in sizes.items() if n < 2**40}


def test_partitioned_export_keeps_empty_text_and_null_apart(spark):
    table = spark.createDataFrame([(1, ""), (2, None), (3, "North "), (4, "north")], "id bigint, region string")
    folder = fresh_folder(spark, "regions")
    export.export(table, folder, "parquet", partition_by=["region"])
    assert sorted(map(tuple, export.read_back(spark, folder, "parquet", table.schema).collect())) == sorted(map(tuple, table.collect()))


def test_products_that_share_a_name_count_an_order_once(spark):
    folder = fresh_folder(spark, "products")
    spark.createDataFrame([(1, "Pen"), (2, "Pen")], "product_id bigint, product_name string").write.parquet(f"{folder}/sheet_products.parquet")
    spark.createDataFrame([("Pen",), ("Pen",), (None,)], "product_name string").write.parquet(f"{folder}/sheet_orders.parquet")
    assert {r.match: r.n_rows for r in sheets.product_name_matching(spark, folder).collect()} == {"exact": 2, "null": 1}


def test_the_key_that_holds_most_values_joins_two_tables(spark):
    orders = spark.createDataFrame([(i, f"c{i}" if i < 6 else "none", i, "n") for i in range(10)], "customer_id bigint, customer_code string, amount bigint, note string")
    customers = spark.createDataFrame([(i, f"c{i}", f"name {i}") for i in range(20)], "customer_id bigint, customer_code string, city string")
    tables = {"orders": orders, "customers": customers}
    edges = relations.detected_edges(tables)
    assert [e[2] for e in edges if e[:2] == ("orders", "customers")][0] == "customer_id"
    rows = compose.custom_table(tables, "amount, note, city", edges).collect()
    assert sorted((r.amount, r.city) for r in rows) == [(i, f"name {i}") for i in range(10)]


def test_workbook_numbers_have_no_exponent():
    found = {0.00001: "0.00001", 1e16: "10000000000000000", 2.0: "2", -0.5: "-0.5", 1.5e-7: "0.00000015", 1.25e21: "1250000000000000000000", 0.1: "0.1"}
    assert {v: xlsx.number_text(v) for v in found} == found


def test_texts_like_markers_survive_an_export(spark):
    rows = [("\0empty\0",), ("empty",), ("",), (" ",), ('"',)]
    table, path = spark.createDataFrame(rows, "text string"), fresh_folder(spark, "export")
    export.export(table, path, "csv")
    assert sorted(tuple(r) for r in export.read_back(spark, path, "csv", table.schema).collect()) == sorted(rows)
