"""Typed tables, layouts, near copies and versions of stored files, and suggested names, against plain Python."""

import datetime as dt
import io
import random
import re
from collections import Counter

import pytest

from sheetlake.operators import near_copies, suggest, versions


MADE_UP = {
    "Sales-2024.csv": b'day,n,price,ok,code,note\n2024-02-29,7,1.50,true,007,"a, b"\n,, ,,,\n2024-03-01,-12,3,FALSE,12, x \n',
    "notes.csv": "n\nzwölf\n3\n".encode(),
    "sales 2024.csv": b"n\n1\n",
    "heads only.csv": b"a,b\n",
    "broken.csv": b'"a,b\n1,2\n',
    "missing.csv": None,
    "latin.csv": b"a\nx\n\xe9\ny\n",
}


def test_near_copies_equal_all_pairs(spark):
    rnd = random.Random(4)
    files = {}
    for i in range(60):
        base = [f"{i % 9}-{j}" for j in range(rnd.choice([1, 4, 5, 9, 10, 40]))]
        files[f"file {i}"] = {"in every file"} | {row for row in base if rnd.random() > 0.08}
    files |= {f"copy {i}": files["file 3"] for i in range(5)} | {"empty": set()}
    rows = [(f, row) for f, found in files.items() for row in found] * 2 + [("empty", None), ("file 1", None)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "filename string, row string"))
    expected = {}
    for a in files:
        for b in files:
            shared, either = len(files[a] & files[b]), len(files[a] | files[b])
            if a < b and either and 5 * shared >= 4 * either:
                expected[a, b] = (shared, shared / either)
    assert len(expected) > 60
    assert {(r.file_a, r.file_b): (r.n_shared, r.similarity) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_version_changes_equal_multiset_differences(spark):
    rnd = random.Random(8)
    events, contents = [], {}
    for i in range(120):
        name = rnd.choice(["hot", "hot", "hot", "b", "c", f"single {i}"])
        submission = rnd.randint(0, 80)
        contents.setdefault((name, submission), Counter(rnd.choice(["x", "y", "z", None]) for _ in range(rnd.randint(0, 9))))
        events.append((i, name, submission, dt.datetime(2024, 1, rnd.randint(1, 6), rnd.randint(0, 2)), rnd.randint(0, 3)))
    rows = [(name, s, row) for (name, s), found in contents.items() for row in found.elements()]
    table = spark.createDataFrame(events, "event_id long, filename string, submission_id long, event_ts timestamp_ntz, seq long")
    found = versions.row_changes(table, spark.createDataFrame(rows, "filename string, submission_id long, row string"))
    expected, last = set(), {}
    for event, name, submission, ts, seq in sorted(events, key=lambda e: (e[3], e[4], e[0])):
        now = contents[name, submission]
        if name in last:
            before, previous = last[name]
            expected.add((event, name, previous, now.total(), (now - before).total(), (before - now).total()))
        last[name] = now, event
    assert {tuple(r) for r in found.collect()} == expected


VERSIONS = "event_id long, filename string, submission_id long, event_ts timestamp_ntz, seq long"
VERSION_ROWS = "filename string, submission_id long, row string"


def test_each_row_of_a_version_is_shuffled_once_to_its_version_and_once_to_equal_rows(spark):
    found = versions.row_changes(spark.createDataFrame([], VERSIONS), spark.createDataFrame([], VERSION_ROWS))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", found._jdf.queryExecution().executedPlan().toString())
    assert len(shuffles) <= 5 and sum("row#" in keys for keys in shuffles) == 1


def test_version_changes_with_missing_keys_and_repeated_versions(spark):
    day = dt.datetime(2024, 1, 1)
    events = [(1, "a", 1, day, 1), (2, "a", 2, day, 2), (2, "a", 2, day, 2), (3, "a", None, day, 3), (4, "a", 1, day, 4), (5, None, 1, day, 1), (6, None, 2, day, 2), (7, "a", 9, day, 7)]
    rows = [("a", 1, "x"), ("a", 1, None), ("a", 1, None), ("a", 2, "x"), ("a", 2, "x"), ("a", None, "x"), (None, 1, "x"), (None, 2, "y")]
    found = versions.row_changes(spark.createDataFrame(events, VERSIONS), spark.createDataFrame(rows, VERSION_ROWS))
    expected = [(2, "a", 1, 4, 1, 2), (2, "a", 2, 4, 1, 2), (3, "a", 2, 0, 0, 2), (4, "a", 3, 3, 3, 0), (7, "a", 4, 0, 0, 3)]
    assert sorted(tuple(r) for r in found.collect()) == expected


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_search_through_all_names(spark):
    rnd = random.Random(2)
    names = ["customer_id", "Customer_ID", "region", "Région", "a", "b", "", "ab", "quantity", "x" * 90] + ["".join(rnd.choices("abcd", k=rnd.randint(1, 7))) for _ in range(60)]
    tokens = ["custmer_id", "CUSTOMER_ID", "regoin", "région", "z", "zz", "zzz", "nothing like it", "qauntitty", "x" * 88 + "yy"]
    tokens += ["".join(rnd.choices("abcde", k=rnd.randint(1, 8))) for _ in range(60)]
    expected = set()
    for token in tokens:
        distance = {name: edits(token.lower(), name.lower()) for name in names}
        least = min(distance.values())
        expected |= {(token, name, least) for name, d in distance.items() if d == least <= 2}
    found = suggest.closest_names(spark.createDataFrame([(t,) for t in tokens], "token string"), spark.createDataFrame([(n,) for n in names], "name string"))
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_near_names_are_searched_once(spark):
    tokens, names = spark.createDataFrame([("custmer",)], "token string"), spark.createDataFrame([("customer",), ("cluster",)], "name string")
    found = suggest.closest_names(tokens, names)
    assert [tuple(r) for r in found.collect()] == [("custmer", "customer", 1)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate ") == 3  # lengths, and variants of each side
