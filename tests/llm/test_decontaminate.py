"""Benchmark overlap against a plain search for every window, with one and with several automata."""

import re

import pytest

from sheetlake.llm import decontaminate
from tests.llm.samples import ODD, documents, prose


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    have, hit, names = words(text), set(), set()
    for name, body in items:
        item = words(body)
        size = min(13, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(have) - size + 1):
            if tuple(have[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(str(name))
    return len(have), len(hit), sorted(names)


@pytest.mark.parametrize("part_bytes", [1_000_000, 300])
def test_overlap_equals_plain_search(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontaminate, "PART_BYTES", part_bytes)
    items = [(1, prose(1, 40)), (2, prose(2, 13)), (3, "three, little words"), (4, None), (5, " ,"), (6, prose(1, 40)), (10, "an " * 20)]
    first = prose(1, 40).split()
    texts = ODD + [
        (1, prose(9, 50) + " " + prose(1, 40).upper().replace("É", "é").replace("SS", "ß") + " end"),
        (2, " ".join(first[5:17])),
        (3, " ".join(first[5:18]) + " then " + " ".join(first[20:40])),
        (4, "some three; LITTLE words three"),
        (5, "an " * 50),
        (6, prose(2, 13) + " " + prose(2, 13)),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontaminate.find_overlap(documents(spark, texts), benchmark).withColumn("n_hit", decontaminate.n_hit(decontaminate.F.col("overlap"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.overlap.n_words, row.n_hit, row.overlap["items"]) == expected(row.text, items)


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert all(r.overlap["items"] == [] for r in decontaminate.find_overlap(documents(spark, ODD), none).collect())
    assert decontaminate.find_overlap(documents(spark, []), none).count() == 0
