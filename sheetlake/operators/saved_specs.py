"""All saved visual queries of a table run at once over the files that they name.

A saved query names tables, equi-joins, filters, output columns, aggregates, an
order and a limit. Rows of all queries go through each step together, keyed by
query, so the number of Spark jobs depends only on the longest list of joins. A
query that cannot run gives one row with its reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from . import infer

OPS = {"=": lambda a, b: a == b, "<>": lambda a, b: a != b, "<": lambda a, b: a < b, "<=": lambda a, b: a <= b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b}
FUNCTIONS = ("count", "count_distinct", "sum", "avg", "min", "max")
NUMBERS = ("bigint", "double")


def _ref(table: Column, column: Column) -> Column:
    return F.concat(table, F.lit("."), column)


def _ordered(kind: Column, value: Column) -> Column:
    """A value in a form that compares as its type does: numbers by size, truth values in any case, others as text."""
    number = kind.isin(*NUMBERS)
    text = F.when(kind == "boolean", F.lower(value)).when(~number, value)
    return F.when(value.isNotNull(), F.struct(F.when(number, value.try_cast("double")).alias("size"), F.when(kind == "bigint", value.try_cast("decimal(38,0)")).alias("exact"), text.alias("text")))


def _with_problems(specs: DataFrame, columns: DataFrame, kinds: DataFrame) -> DataFrame:
    """``specs`` with ``files`` and ``kinds`` (maps by table and by column) and the first ``problem`` of each.

    ``columns`` is (table_name, filename, position, column_name). A query
    without output gives all columns of its tables.
    """
    tables = columns.groupBy("table_name").agg(F.count_distinct("filename").alias("n"), F.min("filename").alias("filename"))
    named = specs.select("spec_id", F.explode(F.array_distinct("tables")).alias("table_name")).join(tables, "table_name", "left")
    of_table = columns.join(kinds, ["filename", "position"], "left").groupBy("table_name", "column_name").agg(F.min_by(F.struct("position", F.when(F.col("n_values") > 0, F.col("inferred_type")).otherwise("empty").alias("kind")), "position").alias("c"))
    of_table = of_table.groupBy("table_name").agg(F.array_sort(F.collect_list(F.struct("c.position", "column_name", "c.kind"))).alias("header"))
    named = named.join(of_table, "table_name", "left").groupBy("spec_id").agg(
        F.map_from_entries(F.collect_list(F.struct("table_name", F.struct("n", "filename", "header")))).alias("found"))
    out = specs.join(named, "spec_id", "left")
    every = F.flatten(F.transform("tables", lambda t: F.transform(F.col("found")[t]["header"], lambda h: F.struct(t.alias("table_name"), h["column_name"].alias("column_name"), h["kind"].alias("kind")))))
    known = F.coalesce(F.array_distinct(F.filter(every, lambda c: c["column_name"].isNotNull())), F.expr("cast(array() as array<struct<table_name:string,column_name:string,kind:string>>)"))
    out = out.withColumn("known", known).withColumn("kinds", F.map_from_entries(F.transform("known", lambda c: F.struct(_ref(c["table_name"], c["column_name"]), c["kind"]))))
    nothing = (F.size("columns") == 0) & (F.size("aggregates") == 0)
    out = out.withColumn("columns", F.when(nothing, F.transform("known", lambda c: F.struct(c["table_name"].alias("table_name"), c["column_name"].alias("column_name")))).otherwise(F.col("columns")))

    kind = lambda c: F.col("kinds")[_ref(c["table_name"], c["column_name"])]
    used = F.concat(
        F.transform("joins", lambda j: _ref(j["left_table"], j["left_column"])), F.transform("joins", lambda j: _ref(j["right_table"], j["right_column"])),
        *(F.transform(c, lambda x: _ref(x["table_name"], x["column_name"])) for c in ("filters", "columns", "aggregates")))
    first = lambda text, items: F.concat(F.lit(text), F.get(items, F.lit(0)))
    late = F.filter("joins", lambda j, i: ~F.array_contains(F.slice("tables", F.lit(1), i + 1), j["left_table"]))
    numeric = F.filter("aggregates", lambda a: a["fn"].isin("sum", "avg") & ~kind(a).isin(*NUMBERS, "empty"))
    unread = F.filter("filters", lambda f: f["value"].isNull() | (kind(f).isin(*NUMBERS) & f["value"].try_cast("double").isNull()))
    places = F.size("columns") + F.size("aggregates")
    return out.withColumn("problem", F.coalesce(
        first("no readable table ", F.filter("tables", lambda t: F.col("found")[t]["n"].isNull())),
        first("several files for table ", F.filter("tables", lambda t: F.col("found")[t]["n"] > 1)),
        F.when(F.size(F.array_distinct("tables")) < F.size("tables"), "a table is joined twice"),
        first("joined before its table: ", F.transform(late, lambda j: j["left_table"])),
        first("no column ", F.filter(used, lambda u: ~F.coalesce(F.map_contains_key("kinds", u), F.lit(False)))),
        first("unknown comparison ", F.transform(F.filter("filters", lambda f: ~f["op"].isin(*OPS)), lambda f: f["op"])),
        first("unknown aggregate ", F.transform(F.filter("aggregates", lambda a: ~a["fn"].isin(*FUNCTIONS)), lambda a: a["fn"])),
        first("not numbers: ", F.transform(numeric, lambda a: _ref(a["table_name"], a["column_name"]))),
        first("no comparable value for ", F.transform(unread, lambda f: _ref(f["table_name"], f["column_name"]))),
        first("no output at place ", F.transform(F.filter("order_by", lambda o: ~o["position"].between(1, places)), lambda o: o["position"].cast("string"))),
    ))


def _joined(specs: DataFrame, rows: DataFrame) -> DataFrame:
    """(spec_id, values) for each row that a query's joins give; ``values`` is a map by table and column."""
    prefixed = lambda table, values: F.transform_keys(values, lambda k, _: _ref(table, k))
    file = lambda table: F.col("found")[table]["filename"]
    now = specs.select("spec_id", "joins", "found", "from_table", file(F.col("from_table")).alias("filename")).join(rows, "filename")
    now = now.select("spec_id", "joins", "found", prefixed(F.col("from_table"), F.col("cells")).alias("values"))
    done = []
    for step in range(specs.agg(F.max(F.size("joins"))).first()[0] or 0):
        done.append(now.where(F.size("joins") == step))
        j = F.get("joins", F.lit(step))
        left = now.where(F.size("joins") > step).select("*", j["right_table"].alias("table"), file(j["right_table"]).alias("filename"), j["right_column"].alias("column"), F.col("values")[_ref(j["left_table"], j["left_column"])].alias("value"))
        keys = specs.where(F.size("joins") > step).select(file(j["right_table"]).alias("filename"), j["right_column"].alias("column")).distinct()
        right = rows.join(keys, "filename").select("filename", "column", F.col("cells")[F.col("column")].alias("value"), "cells")
        now = left.join(right, ["filename", "column", "value"]).select("spec_id", "joins", "found", F.map_concat("values", prefixed(F.col("table"), F.col("cells"))).alias("values"))
    return reduce(DataFrame.unionByName, [*done, now]).select("spec_id", "values")


def _aggregated(rows: DataFrame) -> DataFrame:
    """(spec_id, outputs) for each group of ``rows`` (spec_id, group, outputs, inputs)."""
    each = rows.select("spec_id", "group", "outputs", F.posexplode("inputs").alias("place", "i")).select("*", "i.*")
    fn, order = F.col("fn"), F.col("order")
    total = F.coalesce(F.expr("try_sum(order.exact)").cast("string"), F.sum("order.size").cast("string"))
    results = {
        "count": F.count("value").cast("string"), "count_distinct": F.count_distinct(order).cast("string"), "sum": total,
        "avg": F.avg("order.size").cast("string"), "min": F.min_by("value", order), "max": F.max_by("value", order),
    }
    found = each.groupBy("spec_id", "group", "place", "fn", "kind").agg(F.min("outputs").alias("outputs"), F.struct(*(v.alias(k) for k, v in results.items())).alias("r"))
    value = F.coalesce(*(F.when(fn == k, F.col(f"r.{k}")) for k in results))
    kind = F.when(fn.isin("min", "max"), F.col("kind")).otherwise("double")
    output = F.struct("place", F.struct(value.alias("value"), _ordered(kind, value).alias("order")).alias("o"))
    return found.groupBy("spec_id", "group").agg(F.min("outputs").alias("outputs"), F.array_sort(F.collect_list(output)).alias("more")).select(
        "spec_id", F.concat("outputs", F.col("more.o")).alias("outputs"))


def run_all(specs: DataFrame, columns: DataFrame, cells: DataFrame) -> DataFrame:
    """(spec_id, row_number, columns, values, problem): the numbered result rows of each saved query.

    ``columns`` is (table_name, filename, position, column_name) of all files
    that the queries may name, ``cells`` their cells. Values are text. Columns
    compare by their inferred type. Nulls are never joined and pass no filter;
    they come first in ascending order. Rows that the order leaves equal are
    ordered by their values. A query without result rows gives none.
    """
    lists = [F.coalesce(F.col(c), F.array()).alias(c) for c in ("joins", "filters", "columns", "aggregates", "order_by")]
    specs = specs.select("spec_id", F.coalesce("from_table", F.lit("")).alias("from_table"), *lists, "row_limit")
    specs = specs.withColumn("tables", F.concat(F.array("from_table"), F.transform("joins", lambda j: F.coalesce(j["right_table"], F.lit("")))))
    checked = materialize(_with_problems(specs, columns, infer.infer_types(cells, ["filename", "position"])), "saved-queries")
    good = checked.where("problem is null")
    one = columns.groupBy("filename", "column_name").agg(F.min("position").alias("position"))
    rows = cells.drop("column_name").join(one, ["filename", "position"]).groupBy("filename", "row_number").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("cells"))

    whole = (F.size("columns") == 0) & (F.size("aggregates") > 0)
    found = _joined(good, materialize(rows, "file-rows")).join(good, "spec_id")
    get = lambda c: F.col("values")[_ref(c["table_name"], c["column_name"])]
    kind = lambda c: F.col("kinds")[_ref(c["table_name"], c["column_name"])]

    def passes(f: Column) -> Column:
        a, b = _ordered(kind(f), get(f)), _ordered(kind(f), f["value"])
        return F.coalesce(get(f).isNotNull() & F.coalesce(*(F.when(f["op"] == op, test(a, b)) for op, test in OPS.items())), F.lit(False))

    found = found.where(F.forall("filters", passes))
    # An aggregate without groups has a result even if no row is left: a row of nulls changes none.
    found = found.unionByName(good.where(whole).withColumn("values", F.expr("cast(map() as map<string,string>)")))
    outputs = F.transform("columns", lambda c: F.struct(get(c).alias("value"), _ordered(kind(c), get(c)).alias("order")))
    inputs = F.transform("aggregates", lambda a: F.struct(a["fn"].alias("fn"), kind(a).alias("kind"), get(a).alias("value"), _ordered(kind(a), get(a)).alias("order")))
    found = found.select("spec_id", outputs.alias("outputs"), inputs.alias("inputs")).withColumn("group", F.col("outputs.order"))
    results = found.where(F.size("inputs") == 0).select("spec_id", "outputs").unionByName(_aggregated(found.where(F.size("inputs") > 0)))

    results = results.join(good.select("spec_id", "columns", "aggregates", "order_by", "row_limit"), "spec_id")
    order = []
    for place in range(good.agg(F.max(F.size("order_by"))).first()[0] or 0):
        o = F.get("order_by", F.lit(place))
        key = F.get("outputs", o["position"] - 1)["order"]
        order += [F.when(~o["descending"], key).asc(), F.when(o["descending"], key).desc()]
    number = F.row_number().over(Window.partitionBy("spec_id").orderBy(*order, F.col("outputs.order"), F.col("outputs.value")))
    names = F.concat(F.transform("columns", lambda c: _ref(c["table_name"], c["column_name"])), F.transform("aggregates", lambda a: F.concat(a["fn"], F.lit("("), _ref(a["table_name"], a["column_name"]), F.lit(")"))))
    results = results.withColumn("row_number", number.cast("long")).where("row_limit is null or row_number <= row_limit")
    results = results.select("spec_id", "row_number", names.alias("columns"), F.col("outputs.value").alias("values"), F.lit(None).cast("string").alias("problem"))
    return results.unionByName(checked.where("problem is not null").select("spec_id", "problem"), allowMissingColumns=True)
