"""Removed strings equal those found by counting every string, over one and over many blocks."""

from collections import Counter

import pytest

from sheetlake.llm import suffix_dedup
from tests.llm.samples import ODD, documents, prose

LENGTH = suffix_dedup.LENGTH


def expected(texts):
    data = [(t or "").encode() for _, t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for (key, _), d in zip(texts, data):
        gone = set()
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone |= set(range(i, i + LENGTH))
        kept = bytes(b for i, b in enumerate(d) if i not in gone)
        out.append((key, len(d), len(gone), sum(i - 1 not in gone for i in gone), kept))
    return sorted(out, key=str)


def test_the_cover_brings_any_two_places_together():
    cover = suffix_dedup.COVER
    assert {(a - b) % suffix_dedup.PERIOD for a in cover for b in cover} == set(range(suffix_dedup.PERIOD))


@pytest.mark.parametrize("block", [1 << 22, 4000])
def test_removed_bytes_equal_a_full_count(spark, monkeypatch, block):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block)
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", block)
    shared, twice = prose(50, 60), prose(51, 30)
    exact = shared.encode()[:LENGTH].decode("utf-8", "ignore").ljust(5)
    texts = ODD[:-1] + [(i, f"{prose(i, 40 + i)} {shared[i:]} {prose(i + 100, 30)}") for i in range(12)]
    texts += [(30, prose(3, 300)), (31, prose(3, 300)), (31, prose(3, 300)), (32, f"{twice}{twice}"), (33, "ab" * 400), (34, exact), (35, prose(3, 300)[700:])]
    rows = suffix_dedup.remove_repeats(documents(spark, texts)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows), key=str) == expected(texts)


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(documents(spark, [])).count() == 0
