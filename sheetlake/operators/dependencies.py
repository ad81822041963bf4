"""Keys and dependencies between the columns of many tables at once.

Sets of columns are searched level by level, and only by how many different values
they have together: a set is a key if that is the number of rows, and a further
column depends on a set if adding it changes nothing. Sets that contain a key, or a
column that follows from the others, can't lead to anything new and are not
extended. Each level counts all tables' sets in one job, spread over their rows:
the more values the sets have in all, the more tasks share them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

SET = "array<int>"
#: About how many values of column sets one task makes; it holds the different ones in memory.
VALUES_PER_TASK = 500_000


def values_at(columns: Column) -> Column:
    """A 96-bit value for a row's ``values`` at these places; null differs from all texts and equals null."""
    texts = F.transform(columns, lambda i: F.coalesce(F.concat(F.lit("="), F.get("values", i)), F.lit("")))
    return F.struct(F.xxhash64(texts), F.hash(F.reverse(texts)))


def _holds(found: Column, columns: Column) -> Column:
    """Whether one of the ``found`` sets is part of ``columns``."""
    return F.exists(F.coalesce(found, F.array().cast(f"array<{SET}>")), lambda s: F.size(F.array_except(s, columns)) == 0)


def _set_values(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(table, wide, value)``: the value of each row in each of its table's ``sets``; ``wanted`` is ``(table, n, sets)``.

    The rows of a table stay together unless they make more values than one task should hold.
    """
    made = F.col("n") * F.size("sets")
    tasks = math.ceil((wanted.agg(F.sum(made)).first()[0] or 0) / VALUES_PER_TASK) or 1
    share = F.pmod(F.xxhash64("values"), F.ceil(made / VALUES_PER_TASK))
    dealt = rows.join(wanted, "table").select("table", "values", "sets", share.alias("share")).repartition(tasks, "table", "share")
    return dealt.select("table", "values", F.explode("sets").alias("wide")).select("table", "wide", values_at(F.col("wide")).alias("value"))


def keys_and_dependencies(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """``(table, columns, dependent)``: the smallest keys of each table, where ``dependent`` is null, and the smallest dependencies.

    ``rows`` is ``(table, values)``. ``tables`` is ``(table, columns, n)``: the places in ``values``
    to search, from 0, and the number of rows, 2 at least. Null equals null. A key
    determines all other columns, which is not listed again. An empty set determines a column with one
    value.
    """
    free = tables.select("table", F.array().cast(SET).alias("set"), F.lit(1).cast("long").alias("d"))
    keys = tables.select("table", F.lit(None).cast(f"array<{SET}>").alias("keys")).limit(0)
    found = None
    while not free.isEmpty():
        wider = free.join(tables, "table").join(keys, "table", "left").withColumn("more", F.explode(F.array_except("columns", "set")))
        wider = wider.withColumn("wide", F.array_sort(F.array_append("set", F.col("more")))).where(~_holds(F.col("keys"), F.col("wide")))
        wider = materialize(wider.select("table", "n", "set", "d", "more", "wide"), "column-sets")
        wanted = wider.groupBy("table", "n").agg(F.collect_set("wide").alias("sets"))
        counts = _set_values(rows, wanted).distinct().groupBy("table", "wide").agg(F.count("*").alias("wide_d"))
        counted = materialize(wider.join(counts, ["table", "wide"]), "column-set-sizes")

        unique = counted.where("wide_d = n").select("table", F.col("wide").alias("set"), F.lit(None).cast("int").alias("dependent")).distinct()
        follows = counted.where("wide_d = d").select("table", "set", F.col("more").alias("dependent"))
        if found is not None:
            smaller = found.where("dependent is not null").groupBy("table", "dependent").agg(F.collect_list("set").alias("known"))
            follows = follows.join(smaller, ["table", "dependent"], "left").where(~_holds(F.col("known"), F.col("set"))).drop("known")
        level = unique.unionByName(follows)
        found = materialize(level if found is None else found.unionByName(level), "dependencies")
        keys = found.where("dependent is null").groupBy("table").agg(F.collect_list("set").alias("keys"))
        per_set = counted.where("wide_d < n").groupBy("table", "wide", "wide_d").agg(F.count("*").alias("parts"), F.max("d").alias("d"))
        free = materialize(per_set.where((F.col("parts") == F.size("wide")) & (F.col("d") < F.col("wide_d"))).select("table", F.col("wide").alias("set"), F.col("wide_d").alias("d")), "free-sets")
    empty = tables.select("table", F.lit(None).cast(SET).alias("set"), F.lit(None).cast("int").alias("dependent")).limit(0)
    return (empty if found is None else found).withColumnRenamed("set", "columns")
