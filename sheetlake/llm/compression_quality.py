"""A text quality classifier made of two compression dictionaries.

A dictionary trained on good texts helps to compress good texts, one trained on
bad texts helps with bad ones. How much smaller a text gets with one than with
the other says which kind it resembles. The normalised difference, with the
text's plain compression ratios, becomes a score from 0 to 1 by a logistic
curve fitted on other labelled texts than those in the dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.session import ship_package

#: The most labelled texts of each label that are used; half fill the dictionaries, half fit the curve.
TEXTS_PER_LABEL = 4000
#: The most characters that one text gives to a dictionary, from a place that varies between texts.
PASSAGE = 8000
PIECE = 2000
DICTIONARY_BYTES = 112_640
LEVEL = 3
N_FEATURES = 4


@dataclass(frozen=True)
class Model:
    """Dictionaries for good and bad text, and the curve's weights, the constant last."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _dictionary(passages: list[str]) -> bytes:
    data = [p.encode() for p in passages if p]
    pieces = [d[i : i + PIECE] for d in data for i in range(0, len(d), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    plain = zstandard.ZstdCompressor(level=LEVEL)
    return [plain, *(zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d)) if d else plain for d in (good, bad))]


def _features(texts: pa.Array, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Per text: normalised difference, ratio without and with the bad dictionary, and length; logarithms but for the first."""
    sizes = np.empty((len(texts), 1 + len(compressors)))
    for row, text in zip(sizes, texts):  # one text at a time, since a batch can be large
        data = (text.as_py() or "").encode()
        row[:] = [len(data) + 20, *(len(c.compress(data)) for c in compressors)]
    length, plain, good, bad = sizes.T
    return np.column_stack([(good - bad) / np.maximum(good, bad), np.log(plain / length), np.log(bad / length), np.log(length)])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly damped logistic regression, by Newton's method."""
    mean, spread = x.mean(0), x.std(0) + 1e-9
    a = np.column_stack([(x - mean) / spread, np.ones(len(x))])
    w = np.zeros(a.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        slope = (a.T * (p * (1 - p))) @ a + 0.01 * np.eye(len(w))
        w += np.linalg.solve(slope, a.T @ (y - p) - 0.01 * w)
    inner = w[:-1] / spread
    return np.append(inner, w[-1] - inner @ mean)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", texts_per_label: int = TEXTS_PER_LABEL) -> Model:
    """A model from the texts of ``docs`` that ``labels`` marks 1 (good) or 0 (bad).

    At most ``texts_per_label`` texts of each label are used, chosen by a hash
    of the key. The key serves only to join and to choose. Of a key labelled
    twice the higher label counts; null keys and labels are left out. With one
    label alone, or none, every text gets the share of good labels (a half
    without any) as its score.
    """
    ship_package(docs.sparkSession)
    one_each = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("label"))
    order = F.xxhash64(F.col(key), F.lit("training"))
    chosen = [one_each.where(F.col("label") == v).orderBy(order, key).limit(texts_per_label) for v in (0, 1)]
    sample = chosen[0].unionByName(chosen[1]).withColumn("part", F.pmod(F.shiftright(order, 7), F.lit(2)))
    # Two labels with a bounded number of keys each, whatever the size of the tables.
    texts = docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(sample), key)
    place = F.pmod(F.xxhash64(key), F.greatest(F.length("text") - PASSAGE, F.lit(1))).cast("int") + 1
    passages = texts.where("part = 0").select("label", F.substring("text", place, F.lit(PASSAGE)).alias("text"), key).collect()
    by_label = [sorted(((r[2], r.text or "") for r in passages if r.label == v), key=lambda p: (str(p[0]), p[1])) for v in (0, 1)]
    bad, good = (_dictionary([p[1] for p in group]) for group in by_label)

    @F.arrow_udf("array<double>")
    def measured(column: pa.Array) -> pa.Array:
        return pa.array(_features(column, _compressors(good, bad)).tolist(), pa.list_(pa.float64()))

    rows = texts.where("part = 1").select(key, "label", measured("text").alias("x")).collect()
    rows.sort(key=lambda r: (str(r[0]), r.x))
    seen = [r.label for r in rows]
    if len(set(seen)) < 2:
        every = seen + [r.label for r in passages]
        share = min(max(sum(every) / len(every) if every else 0.5, 0.001), 0.999)
        return Model(good, bad, (*[0.0] * N_FEATURES, float(np.log(share / (1 - share)))))
    return Model(good, bad, tuple(_logistic(np.array([r.x for r in rows]), np.array(seen, float)).tolist()))


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 for each whole text, higher for better.

    Null texts are scored as empty ones. All rows and other columns stay; a
    column already named ``into`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        *weights, constant = model.weights
        compressors = _compressors(model.good, model.bad)
        for texts in batches:
            x = _features(texts, compressors) @ np.array(weights) + constant
            yield pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))
        pa.default_memory_pool().release_unused()

    return docs.withColumn(into, scored.asNondeterministic()(F.col(text)))
