"""Phrases that hold together, against counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sheetlake.llm import collocations as co
from tests.llm.samples import SCHEMA


def expected(rows, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p, -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return out


def sentences(seed):
    rnd = random.Random(seed)
    words = ["New", "york", "CITY", "é", "hall", "of", "the", "a", "😀", "is\x00"]
    return "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t ", ". ", "\r\n", "! "]) for _ in range(rnd.randint(0, 120))) + rnd.choice(["New York City", "hall of fame"])


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", 0, "x", 1, 0.5, "y") for i, (lang, text) in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("in_trie", [2_000_000, 40, 0])
def test_equals_counts_of_all_phrases(spark, monkeypatch, in_trie):
    monkeypatch.setattr(co, "TRIE_PHRASES", in_trie)
    monkeypatch.setattr(co, "PART", 2000)
    rows = [(["en", None, "de"][i % 3], sentences(i)) for i in range(200)]
    rows += [("en", None), ("en", ""), ("fr", " \t. "), ("fr", "alone"), ("es", "so so " * 3000), ("en", "x" * 30_000)]
    found = {tuple(r) for r in co.collocations(table(spark, rows)).collect()}
    assert found == expected(rows, co.TOP_PHRASES)


def test_ranks_stop_at_the_limit_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr(co, "TOP_PHRASES", 3)
    rows = [("en", sentences(i)) for i in range(100)]
    assert {tuple(r) for r in co.collocations(table(spark, rows)).collect()} == expected(rows, 3)
    assert co.collocations(table(spark, rows).limit(0)).collect() == []


def test_trie_holds_exactly_its_phrases():
    rnd = np.random.default_rng(3)
    words = rnd.integers(0, 2**63, 5000, dtype=np.uint64)
    phrases = [words[:, None]] + [np.unique(np.concatenate([words[rnd.zipf(1.3, (30_000, size)) % 5000], words[rnd.integers(0, 5000, (2000, size))]]), axis=0) for size in (2, 3)]
    trie = co.Trie(phrases)
    numbers = {tuple(row): i for i, row in enumerate(row for part in phrases for row in part.tolist())}
    text = co.Words([b""], [0])
    text.hashes = np.concatenate([words[rnd.zipf(1.3, 3000) % 5000], rnd.integers(0, 2**63, 50, dtype=np.uint64)])
    text.pieces = np.sort(rnd.integers(0, 300, len(text.hashes)))
    met = {(size, i): n for size, first, ends in trie.walk(text) for i, n in zip(first.tolist(), ends.tolist())}
    for size in (1, 2, 3):
        for i in range(len(text.hashes) - size + 1):
            key = tuple(text.hashes[i : i + size].tolist()) if text.pieces[i] == text.pieces[i + size - 1] else None
            assert met.get((size, i)) == numbers.get(key)


def test_few_tasks_write_the_words_of_a_phrase_that_all_of_them_hold(spark, monkeypatch):
    written, namer = spark.sparkContext.accumulator(0), co._namer

    def counted(wanted):
        name = namer(wanted)

        def count(batches):
            for batch in name(batches):
                written.add(batch.num_rows)
                yield batch

        return count

    monkeypatch.setattr(co, "_namer", counted)
    rows = [("en", f"red green blue, {i}") for i in range(64)]
    found = co.collocations(table(spark, rows).repartition(64))
    assert {tuple(r) for r in found.collect()} == expected(rows, co.TOP_PHRASES)
    assert 6 <= written.value < 3 * 64  # six phrases, in each of 64 tasks
