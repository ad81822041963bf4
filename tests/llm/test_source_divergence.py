"""Source comparison against a plain count of every term for every pair of sources."""

import re
from collections import Counter, defaultdict

import numpy as np

from sheetlake.llm import source_divergence as sd
from tests.llm.samples import SCHEMA, prose


def expected(rows, top):
    docs = defaultdict(list)
    for lang, source, text in rows:
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang or ""].append((source or "", found))
    out = set()
    for lang, items in docs.items():
        seen = Counter(t for _, found in items for t in set(found))
        kept = sorted(t for t, n in seen.items() if n >= 3)
        counts = {s: Counter() for s, _ in items}
        for s, found in items:
            counts[s].update(t for t in found if seen[t] >= 3)
        total = sum(counts.values(), Counter())
        p = lambda c, t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept))
        f = lambda p, q: (p - q) ** 2 // q
        for s, c in counts.items():
            pairs = [(-sum(f(p(c, t), p(o, t)) for t in kept), other) for other, o in counts.items() if other != s]
            terms = [(-f(p(c, t), p(total, t)), t) for t in kept if c[t] and p(c, t) > p(total, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -v, rank) for rank, (v, item) in enumerate(found, 1)}
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, 0, "x", 1, 0.5, "y") for i, (lang, source, text) in enumerate(rows)], SCHEMA)


def test_equals_plain_counts_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(sd, "BLOCK_TERMS", 60)
    rows = [(["en", "de", None][i % 3], [None, "a", "b", "ß", "a"][i % 5], prose(i % 40, 3 + 11 * (i % 13)).replace("the", "THE É")) for i in range(160)]
    rows += [("en", "empty", None), ("en", "a", ""), ("fr", "x", "once"), ("fr", "y", None), ("en", "b", "it's 3 o'clock, IT is_so"), ("en", "a", "word " * 3000)]
    found = {tuple(r) for r in sd.source_divergence(table(spark, rows)).collect()}
    assert found == expected(rows, sd.TOP_TERMS)


def test_top_terms_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr(sd, "TOP_TERMS", 4)
    monkeypatch.setattr(sd, "SLICE", 100)
    rows = [("en", f"s{i % 3}", prose(i % 7, 200)) for i in range(30)]
    assert {tuple(r) for r in sd.source_divergence(table(spark, rows)).collect()} == expected(rows, 4)
    assert sd.source_divergence(table(spark, rows).limit(0)).collect() == []


def test_equal_subtrees_are_stored_and_met_once():
    trees = sd.CountTrees(np.array([[5, 1, 0, 0, 0, 0, 0, 0], [2, 1, 0, 0, 0, 0, 0, 0]]))
    assert [len(left) for _, left, _ in trees.levels] == [3, 3, 2]
    a, b, _, steps = trees.meet(0, np.array([1]))
    assert sorted(zip(a.tolist(), b.tolist())) == [(0, 0), (1, 1), (5, 2)]
    assert sd._totals(np.ones(3, np.int64), steps).tolist() == [8]


def test_shares_are_exact_for_large_counts():
    for count, whole in [(0, 1), (10**14, 10**15), (12345678901234, 98765432109876), (6, 7)]:
        assert sd.share(np.array([count]), np.array([whole]))[0] == 1 + 10**9 * (count + 1) // whole
