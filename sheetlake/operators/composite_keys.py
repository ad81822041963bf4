"""Keys of several columns that link tables where no single column can."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from . import records
from .dependencies import keys_and_dependencies, values_at


def _filled(value: F.Column) -> F.Column:
    return F.coalesce(F.trim(value) != "", F.lit(False))


def composite_keys(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``(filename, columns)``: the smallest keys of two and more columns without blanks, as names in order of their characters.

    ``rows`` are file records and ``names`` their headers, ``(filename, names)``. A file with a repeated row has no key.
    """
    data = records.data_rows(rows).select(F.col("filename").alias("table"), "columns", "values")
    cells = data.select("table", F.posexplode("values").alias("at", "value"))
    filled = cells.groupBy("table", "at").agg(F.count("*").alias("n"), F.count_if(~_filled(F.col("value"))).alias("blank")).where("blank = 0 and n > 1")
    tables = filled.groupBy("table").agg(F.array_sort(F.collect_list("at")).alias("columns"), F.max("n").alias("n"))
    # no set of columns tells all rows apart unless all columns together do
    different = data.drop("columns").join(tables, "table").select("table", "n", values_at(F.col("columns")).alias("value")).distinct().groupBy("table", "n").agg(F.count("*").alias("d"))
    tables = materialize(tables.join(different.where("d = n").select("table"), "table", "left_semi"), "keyed-files")
    found = keys_and_dependencies(data.select("table", "values"), tables).where((F.size("columns") > 1) & F.col("dependent").isNull())
    return found.withColumnRenamed("table", "filename").join(names, "filename").select("filename", F.array_sort(F.transform("columns", lambda i: F.get("names", i))).alias("columns"))


def _combinations(data: DataFrame, holders: DataFrame) -> DataFrame:
    """``(filename, set, value)``: the different values without blanks that files have in a set of columns, which lie at ``places``."""
    whole = F.forall("places", lambda i: _filled(F.get("values", i)))
    return data.join(holders, "filename").where(whole).select("filename", "set", values_at(F.col("places")).alias("value")).distinct()


def composite_references(rows: DataFrame, least_percent: int = 90) -> DataFrame:
    """``(left_file, right_file, columns, distinct_left, overlap, containment)``: files whose values occur in a composite key of another file.

    A file refers to a key if it has all its columns, by name, at least two different
    combinations without blanks in them, and ``least_percent`` of these in the key.
    Sets of columns are numbered, so that their names don't go along with each combination.
    """
    names = materialize(records.headers(rows).select("filename", F.col("columns").alias("names")), "headers")
    keys = materialize(composite_keys(rows, names), "composite-keys")
    sets = materialize(keys.select("columns").distinct().withColumn("set", F.monotonically_increasing_id()), "key-columns")
    keys = keys.join(sets, "columns").select("filename", "set")
    holders = names.withColumn("name", F.explode("names"))
    holders = holders.join(sets.withColumn("name", F.get("columns", F.lit(0))), "name").where(F.size(F.array_except("columns", "names")) == 0)
    holders = holders.select("filename", "set", F.transform("columns", lambda c: (F.array_position("names", c) - 1).cast("int")).alias("places"))
    data = records.data_rows(rows).select("filename", "values")

    left = _combinations(data, holders).withColumnRenamed("filename", "left_file")
    right = _combinations(data, holders.join(keys, ["filename", "set"], "left_semi")).join(keys, ["filename", "set"]).withColumnRenamed("filename", "right_file")
    # each combination of a left file also meets one row without a right file, and these count the file's combinations
    right = right.groupingSets([["set", "value", "right_file"], ["set", "value"]], "set", "value", "right_file").agg(F.count("*").alias("times"))
    times = F.when(F.col("right_file").isNull(), 1).otherwise(F.col("times"))
    counts = left.join(right, ["set", "value"], "left").groupBy("left_file", "set", "right_file").agg(F.sum(times).alias("overlap"))
    alone = F.when(F.col("right_file").isNull(), F.col("overlap"))
    shared = counts.withColumn("distinct_left", F.max(alone).over(Window.partitionBy("left_file", "set"))).where("distinct_left > 1 and left_file <> right_file")
    shared = shared.where(100 * F.col("overlap") >= least_percent * F.col("distinct_left")).join(sets, "set")
    return shared.select("left_file", "right_file", "columns", "distinct_left", "overlap", (F.col("overlap") / F.col("distinct_left")).alias("containment"))
