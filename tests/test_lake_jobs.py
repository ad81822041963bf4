"""Catalogue-wide jobs over the uploaded tables, against plain-Python versions."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sheetlake.operators import column_links, relate
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def d(folder):
    return os.path.join(data_root(), folder)


def column_values(cells):
    vals = defaultdict(list)
    for (fn, _, _), (name, v) in cells.items():
        if v is not None:
            vals[(fn, name)].append(v)
    return vals


def strip(s):
    return re.sub(r"^[A-Za-z]_", "", s)


def partners(sets, linkable):
    """Per column: {column of another file that shares values: how many}."""
    index = defaultdict(set)
    for k, s in sets.items():
        for v in s:
            index[v].add(k)
    overlap = {k: Counter() for k in sets}
    for holders in index.values():
        for a in holders:
            for b in holders:
                if a[0] != b[0] and linkable(b):
                    overlap[a][b] += 1
    return overlap


def first_equal(sets):
    first = {}
    for k in sorted(sets, key=lambda k: (k[0].encode(), k[1].encode())):
        first.setdefault(frozenset(sets[k]), k)
    return {k: first[frozenset(s)] for k, s in sets.items()}


def best(a, found):
    """The partner with most values, then one of matching name, then the first by name."""
    return min(found, key=lambda b: (-found[b], strip(a[1]) != strip(b[1]), b[0].encode(), b[1].encode()), default=(None, None))


def test_links_do_not_depend_on_blocks_and_steps(spark, monkeypatch):
    values = {(f"f{i}", c): {str(v) for v in range(i % 5, 40, 1 + i % 3 + k)} for i in range(12) for k, c in enumerate(("id", "c_id", "n"))}
    rows = spark.createDataFrame([(t, c, v) for (t, c), vs in values.items() for v in vs], "table string, column string, value string")
    whole = sorted(map(str, relate.column_candidates(relate.long_cells(rows)).collect()))
    assert len(whole) == len(values)
    pairs = _compared(values)
    monkeypatch.setattr(column_links, "BLOCK_VALUES", 150)
    assert sorted(map(str, relate.column_candidates(relate.long_cells(rows)).collect())) == whole
    assert pairs(column_links.STEP) == pairs(50) == pairs(1)


def _compared(values):
    """The links within one block, for a given number of values per step."""
    import pandas as pd
    number = {v: i for i, v in enumerate(sorted(set().union(*values.values())))}
    held = [np.array(sorted(number[v] for v in s)) for s in values.values()]
    block = pd.DataFrame({"id": range(len(held)), "table_id": [i // 3 for i in range(len(held))], "name_id": 0, "size": [len(h) for h in held],
                          "n_asked": [len(h) for h in held], "linkable": True, "held": held, "asked": held})

    def run(step):
        with pytest.MonkeyPatch.context() as m:
            m.setattr(column_links, "STEP", step)
            return sorted(column_links._compare(block, block).itertuples(index=False, name=None))
    return run


def infer(values):
    if not values:
        return "string"
    if all(re.fullmatch(r"[+-]?[0-9]{1,18}", v) for v in values):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in values):
        return "double"

    def is_date(v):
        import datetime as dt
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    if all(is_date(v) for v in values):
        return "date"
    if all(v.lower() in ("true", "false") for v in values):
        return "boolean"
    return "string"
