"""Benchmark passages in training texts, found with a suffix automaton of the items.

The automaton of all items accepts every run of words that any item holds.
Reading a document word by word, it keeps the longest run that ends at the
current word and is in some item. Where that run is long enough, a window of an
item ends there: its words are hit, and the state tells whose window it is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlake.session import materialize, ship_package

WINDOW = 13
#: Text of items that one automaton takes. Larger item sets are gone through in parts of this size.
PART_BYTES = 1_000_000
#: A document is contaminated from this share of hit words, in percent.
LEAST_COVERAGE = 5
HITS = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"

#: Letters A-Z in lower case; every other ASCII sign that is no digit or letter becomes a space.
_SIGNS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and all signs beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_SIGNS).split()


class SuffixAutomaton:
    """All runs of words of the items, and the items whose windows end in each state."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ids: dict[bytes, int] = {}
        texts = [(name, [self.ids.setdefault(w, len(self.ids)) for w in words(text)]) for name, text in items]
        for _, text in texts:
            last = 0
            for word in text:
                last = self._add(last, word)
        self.ends: dict[int, dict[int, set[str]]] = {}
        self.shortest = min((min(window, len(text)) for _, text in texts if text), default=math.inf)
        for name, text in texts:
            size, state = min(window, len(text)), 0
            for i, word in enumerate(text):
                state = self.next[state][word]
                if i + 1 >= size:
                    end = state
                    while self.length[self.link[end]] >= size:
                        end = self.link[end]
                    self.ends.setdefault(end, {}).setdefault(size, set()).add(name)
        self.nearest = [0] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[s] = s if s in self.ends else self.nearest[self.link[s]]

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` whose longest run is just one word longer than that of ``state``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def search(self, text: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Hit ranges of word places, merged, and the items found."""
        ids = np.fromiter(map(self.ids.get, text, [-1] * len(text)), np.int64, len(text))
        borders = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]]).astype(np.int8)))
        ranges: list[list[int]] = []
        found: set[str] = set()
        for start, end in borders.reshape(-1, 2).tolist():  # runs of words that items have
            if end - start < self.shortest:
                continue
            state = length = 0
            for place, word in enumerate(ids[start:end].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state, length = self.next[state][word], length + 1
                if length < self.shortest:
                    continue
                at, most = self.nearest[state], 0
                while at:
                    for size, names in self.ends[at].items():
                        if size <= length:
                            found |= names
                            most = max(most, size)
                    at = self.nearest[self.link[at]]
                if most:
                    if ranges and place - most <= ranges[-1][1]:
                        ranges[-1] = [min(ranges[-1][0], place - most), place]
                    else:
                        ranges.append([place - most, place])
        return ranges, found


def _merged(ranges: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def find_overlap(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW, into: str = "overlap") -> DataFrame:
    """``docs`` with {n_words, spans, items} of the benchmark windows in each text.

    A window is ``window`` words in a row of an item; a shorter item is one
    window. ``spans`` are hit word places, end exclusive; ``items`` are the
    names of items with windows in the text, sorted as strings. Null and empty
    texts have no words; null and empty items have no windows. All rows and
    other columns stay; a column already named ``into`` is replaced.

    Items are read by the driver in parts of about ``PART_BYTES``, one pass over
    the documents each, so neither side's size is limited.
    """
    ship_package(docs.sparkSession)
    named = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("name"), F.col(item_text).alias("body")).where("body is not null")
    size = named.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    parts = max(1, math.ceil(size / PART_BYTES))
    if into in docs.columns:
        docs = docs.drop(into)
    for part in range(parts):
        some = [tuple(r) for r in named.where(F.pmod(F.xxhash64("name", "body"), F.lit(parts)) == part).collect()]
        found = _search(docs.sparkSession, some, window)
        docs = docs.withColumn(into, found(F.col(text), F.col(into) if part else F.lit(None).cast(HITS)))
        if parts > 1:
            docs = materialize(docs, "overlap")
    return docs


def _search(spark, items: list[tuple[str, str]], window: int):
    shared = spark.sparkContext.broadcast(items)
    built: list[SuffixAutomaton] = []

    @F.arrow_udf(HITS)
    def overlap(texts: pa.Array, before: pa.Array) -> pa.Array:
        if not built:
            built.append(SuffixAutomaton(shared.value, window))
        out = []
        for text, old in zip(texts, before):
            text = words(text.as_py())
            ranges, found = built[0].search(text)
            if old := old.as_py():
                ranges = [*ranges, *([s["start"], s["end"]] for s in old["spans"])]
                found = found | set(old["items"])
            out.append({"n_words": len(text), "spans": [{"start": s, "end": e} for s, e in _merged(ranges)], "items": sorted(found)})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return overlap.asNondeterministic()


def n_hit(overlap: Column) -> Column:
    """The number of hit words."""
    return F.aggregate(overlap["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(overlap: Column, least_coverage: int = LEAST_COVERAGE) -> Column:
    """Whether hit words make up at least ``least_coverage`` percent of a text."""
    return (n_hit(overlap) > 0) & (n_hit(overlap) * 100 >= overlap["n_words"] * least_coverage)
