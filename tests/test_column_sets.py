"""Keys and dependencies of small made-up tables against a search through all column sets."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from sheetlake.operators import composite_keys, dependencies


def searched(rows):
    """The smallest keys and dependencies of a table of different rows."""
    places = range(len(rows[0]))
    size = lambda columns: len({tuple(r[i] for i in columns) for r in rows})
    keys, follows = [], []
    for k in range(len(places) + 1):
        for columns in combinations(places, k):
            if any(set(key) <= set(columns) for key in keys):
                continue
            if size(columns) == len(rows):
                keys.append(columns)
                continue
            for more in set(places) - set(columns):
                if size((*columns, more)) == size(columns) and not any(m == more and set(c) <= set(columns) for c, m in follows):
                    follows.append((columns, more))
    return {(k, None) for k in keys} | set(follows)


def test_equals_a_search_through_all_sets(spark):
    rnd = random.Random(6)
    tables = {}
    for i in range(14):
        width, values = rnd.randint(1, 5), ["a", "b", "c", None, ""][: rnd.randint(2, 5)]
        found = {tuple(rnd.choice(values) for _ in range(width)) for _ in range(rnd.randint(2, 14))}
        tables[f"random {i}"] = sorted(found, key=str)
    tables["chained"] = [(str(i), str(i // 2), str(i // 4), "same", str(i % 3)) for i in range(12)]
    tables["swapped"] = [("a", None), (None, "a")]
    tables = {t: rows for t, rows in tables.items() if len(rows) > 1}
    rows = spark.createDataFrame([(t, list(r)) for t, found in tables.items() for r in found], "table string, values array<string>")
    sizes = spark.createDataFrame([(t, list(range(len(r[0]))), len(r)) for t, r in tables.items()], "table string, columns array<int>, n long")
    found = dependencies.keys_and_dependencies(rows, sizes).collect()
    expected = {(t, *f) for t, r in tables.items() for f in searched(r)}
    assert {(r.table, tuple(r.columns), r.dependent) for r in found} == expected
    assert len(found) == len(expected)
    assert dependencies.keys_and_dependencies(rows, sizes.limit(0)).collect() == []


def test_a_large_table_is_shared_among_tasks(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "VALUES_PER_TASK", 40)
    rows = spark.createDataFrame([("t", [str(i), str(i % 7), "same"]) for i in range(400)], "table string, values array<string>")
    wanted = spark.createDataFrame([("t", 400, [[0], [0, 1]])], "table string, n long, sets array<array<int>>")
    per_task = [r["count"] for r in dependencies._set_values(rows, wanted).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 800
    assert max(per_task) < 300
    sizes = spark.createDataFrame([("t", [0, 1, 2], 400)], "table string, columns array<int>, n long")
    found = dependencies.keys_and_dependencies(rows, sizes).collect()
    assert {(tuple(r.columns), r.dependent) for r in found} == {((0,), None), ((), 2)}


RECORDS = "filename string, columns array<string>, row_number long, values array<string>, submission_id long"


def test_references_with_nulls_and_with_files_of_one_name(spark):
    names = ["a", "b"]
    pairs = [["x", "1"], ["x", "2"], ["y", "1"], ["y", "2"]]
    files = {"key": pairs, "refers": pairs[:3] * 2 + [[None, "1"], [" ", "2"]], "one": pairs[:1] * 3, "twice": [["x", "1"], ["x", "2"], ["y", "1"]], None: pairs}
    rows = [(f, names, i, values, 1) for f, found in files.items() for i, values in [(None, None), *enumerate(found, 1)]]
    rows.append(("twice", names, None, None, 2))
    found = composite_keys.composite_references(spark.createDataFrame(rows, RECORDS))
    # a file whose header comes twice counts twice as a key
    expected = [("key", "twice", 4, 6), ("refers", "key", 3, 3), ("refers", "twice", 3, 6), ("twice", "key", 3, 3)]
    assert sorted((r.left_file, r.right_file, r.distinct_left, r.overlap) for r in found.collect()) == expected
