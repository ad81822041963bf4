"""How far the sources of a corpus differ in their words.

Each source's counts are the leaves of a binary tree over the terms of its
language. Equal subtrees are stored once, whichever sources they come from. Two
trees are compared by going down both at the same time: a pair of subtrees that
comes up again is priced once. Most terms are rare, so large parts of most trees
are the same.

The vocabulary is dealt out in blocks, each with trees of its own, and the
prices of all blocks are added up. A block holds at most one count per term and
source.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.session import materialize, ship_package

#: Letters of any script: all bytes but ASCII digits, signs and white space.
TERM = re.compile(rb"[a-z\x80-\xff]+")
OTHER = re.compile(rb"[^a-z\x80-\xff]")
SLICE = 1 << 20
BLOCK_TERMS = 2048
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
WHOLE = 1_000_000_000

COUNTED = "lang string, source string, term binary, n long, docs long"
PRICED = "lang string, source string, part string, item string, value long"


def _slices(data: bytes) -> Iterator[bytes]:
    """A text in parts that end between terms, which bounds the memory for its terms."""
    at = 0
    while at < len(data):
        border = OTHER.search(data, at + SLICE)
        end = border.start() if border else len(data)
        yield data[at:end]
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term", "n", "docs"]
    for batch in batches:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            total, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            seen = set()
            for part in _slices(text.lower()):
                found = TERM.findall(part)
                total.update(found)
                seen.update(found)
            docs.update(seen)
        for (lang, source), (total, docs) in groups.items():
            terms = list(total)
            columns = [[lang] * len(terms), [source] * len(terms), terms, list(total.values()), [docs[t] for t in terms]]
            types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def share(count: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / whole), by long division so that no product passes 64 bits."""
    found, rest = np.zeros_like(count), count + 1
    for _ in range(3):
        rest = rest * 1000
        found, rest = found * 1000 + rest // whole, rest % whole
    return found + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class CountTrees:
    """One tree per row of ``counts``, with each distinct subtree stored once. Missing leaves hold -1."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, int(counts.shape[1] - 1).bit_length())
        leaves = np.full((len(counts), width), -1, np.int64)
        leaves[:, : counts.shape[1]] = counts
        self.counts, nodes = np.unique(leaves, return_inverse=True)
        nodes, size = nodes.reshape(leaves.shape), len(self.counts)
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            distinct, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.levels.append((size, distinct // size, distinct % size))
            nodes, size = above.reshape(len(nodes), -1), len(distinct)
        self.roots = nodes[:, 0]

    def meet(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Goes down one tree and each of the others together. Returns the distinct pairs of leaves as counts,
        which of the others each belongs to, and for every level where its pairs are found in the next."""
        a, b, which, steps = np.full(len(others), self.roots[one]), self.roots[others], np.arange(len(others)), []
        for size, left, right in reversed(self.levels):
            a, b, which = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]]), np.tile(which, 2)
            pairs, step = np.unique((which * size + a) * size + b, return_inverse=True)
            steps.append(step)
            which, a, b = pairs // size // size, pairs // size % size, pairs % size
        return self.counts[a], self.counts[b], which, steps


def _totals(prices: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Each tree pair's sum of prices."""
    for step in reversed(steps):
        prices = prices[step].reshape(2, -1).sum(axis=0)
    return prices


def _each_leaf(steps: list[np.ndarray]) -> np.ndarray:
    """For one tree pair, the leaf pair at every leaf from left to right."""
    at = np.zeros(1, np.int64)
    for step in steps:
        at = step.reshape(2, -1)[:, at].T.ravel()
    return at


def _price_block(key: tuple, groups: pa.Table, terms: pa.Table) -> pa.Table:
    sources = groups.column("source").to_pylist()
    whole = groups.column("whole").to_numpy()
    row = {s: i for i, s in enumerate(sources)}
    names = sorted(set(terms.column("term").to_pylist()))
    place = {t: i for i, t in enumerate(names)}
    counts = np.zeros((len(sources) + 1, len(names)), np.int64)
    at = [row[s] for s in terms.column("source").to_pylist()], [place[t] for t in terms.column("term").to_pylist()]
    counts[at] = terms.column("n").to_numpy()
    counts[-1] = counts.sum(axis=0)
    order = np.argsort(-counts[-1], kind="stable")
    counts = counts[:, order]
    trees = CountTrees(counts)
    out: list[tuple] = []
    for i, source in enumerate(sources):
        others = np.delete(np.arange(len(sources)), i)
        if len(others):
            a, b, which, steps = trees.meet(i, others)
            prices = np.where(a < 0, 0, divergence(share(a, whole[i]), share(b, whole[others[which]])))
            out += [(source, "pair", sources[j], v) for j, v in zip(others.tolist(), _totals(prices, steps).tolist())]
        a, b, _, steps = trees.meet(i, np.array([len(sources)]))
        p, q = share(a, whole[i]), share(b, groups.column("lang_whole")[0].as_py())
        value = np.where((a > 0) & (p > q), divergence(p, q), -1)[_each_leaf(steps)][: len(names)]
        best = np.lexsort((order, -value))[:TOP_TERMS]
        out += [(source, "term", names[order[t]], int(value[t])) for t in best if value[t] >= 0]
    columns = list(zip(*out)) if out else [[]] * 4
    lang = pa.array([key[0].as_py()] * len(out), pa.string())
    types = [pa.string(), pa.string(), pa.string(), pa.int64()]
    return pa.Table.from_arrays([lang, *(pa.array(c, t) for c, t in zip(columns, types))], ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from others of its language.

    A language's terms are those in at least ``LEAST_DOCUMENTS`` of its documents,
    with A-Z in lower case. A source's share of a term is 1 + floor(10^9 * (count +
    1) / (all counts + terms)), and p against q costs floor((p - q)^2 / q). Part
    ``pair`` sums that over all terms for each other source. Part ``term`` lists
    the terms, ``TOP_TERMS`` at most, that the source uses more than its language
    does. Ranks start at 1; equal values are ranked by item.

    Null languages, sources and texts count as empty strings. Sources without
    terms are compared too; a language without terms gives prices of 0. An empty
    table gives no rows.
    """
    ship_package(docs.sparkSession)
    filled = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counted = filled.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count_terms, COUNTED)
    counted = counted.withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
    summed = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    seen = summed.select("lang", "term", "source", "n", F.sum("docs").over(of_term).alias("seen"), F.row_number().over(of_term.orderBy("source")).alias("i"))
    terms = materialize(seen.where(F.col("seen") >= LEAST_DOCUMENTS).drop("seen"), "terms")

    sizes = terms.groupBy("lang").agg(F.count_if(F.col("i") == 1).alias("v"), F.sum("n").alias("lang_n"))
    counts = terms.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    none = F.lit(0).cast("long")
    groups = filled.select("lang", "source").distinct().join(counts, ["lang", "source"], "left").join(sizes, "lang", "left")
    # a language without terms has no prices to divide for, so any whole does
    whole = lambda n: F.greatest(F.coalesce(n, none) + F.coalesce("v", none), F.lit(1)).cast("long")
    groups = materialize(groups.select("lang", "source", whole("n").alias("whole"), whole("lang_n").alias("lang_whole")), "sources")

    blocks = (sizes.agg(F.max("v")).first()[0] or 0) // BLOCK_TERMS + 1
    in_blocks = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = terms.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"), "source", "term", "n")
    priced = in_blocks.groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block")).applyInArrow(_price_block, PRICED)
    priced = materialize(priced, "prices")

    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = priced.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(best_first))
    top = priced.where("part = 'term'").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= TOP_TERMS)
    return pairs.unionByName(top)
