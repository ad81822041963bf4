"""The quality score tells held-out good texts from bad ones and stands odd training tables."""

import tracemalloc

import pyarrow as pa

from sheetlake.llm import compression_quality
from tests.llm.samples import ODD, documents, prose


def noisy(seed):
    """Made-up junk: the same prose with signs after each word."""
    return " ".join(w + "###" for w in prose(seed, 120).split())


def test_held_out_texts(spark):
    texts = [(i, prose(i, 120) if i % 2 else noisy(i)) for i in range(400)]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(900, 1), (1, 0), (None, 1), (5000, 0)], "doc_id bigint, quality int")
    rows = compression_quality.score(docs, compression_quality.fit(docs, labels)).collect()
    assert len(rows) == len(texts + ODD)
    assert all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id is not None and 300 <= r.doc_id < 400]
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in held_out) >= 95


def test_missing_labels(spark):
    docs = documents(spark, ODD)
    for rows, low, high in ([], 0.49, 0.51), ([(903, 1)], 0.9, 1.0):
        model = compression_quality.fit(docs, spark.createDataFrame(rows, "doc_id bigint, quality int"))
        assert all(low <= r.score <= high for r in compression_quality.score(docs, model).collect())


def test_long_texts_are_measured_one_at_a_time():
    text = prose(1, 20_000)
    texts = pa.array([text] * 40)
    compressors = compression_quality._compressors(b"", b"")
    tracemalloc.start()
    found = compression_quality._features(texts, compressors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.shape == (40, compression_quality.N_FEATURES)
    assert peak < 10 * len(text)
