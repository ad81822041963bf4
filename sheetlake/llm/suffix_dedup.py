"""Removing long strings that repeat anywhere in a corpus, by a difference cover.

A suffix array would put equal strings next to each other, but sorting every
suffix of a corpus moves many times its size. A difference cover does most of
the work with a few places. Of every ``PERIOD`` places in a row, twelve are
sampled, chosen so that for any two strings some shift brings both to a sampled
place. A repeated string therefore holds a sampled string that repeats too.

1. Sampled strings get names, and names are sorted to see which repeat. Texts
   are also cut into longer chunks at places that depend on the text alone, and
   the chunks are named and sorted in the same way.
2. Only places just before a repeated name are left. Their whole strings are
   named and sorted. Of equal chunks, one stands for all.
3. Each string with an equal neighbour in that order is removed.

Texts travel once, in blocks; both later steps read the same shuffled data.
Names go to buckets by their leading bits, one entry per block and name, so a
string that fills a third of the corpus costs one entry per block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.llm.hashing import Ranges
from sheetlake.session import ship_package

LENGTH = 200
PERIOD = 133
#: A perfect difference set: every number below PERIOD is a difference of two of these, modulo PERIOD.
COVER = (1, 8, 9, 11, 25, 37, 69, 88, 94, 99, 103, 121)
#: Chunks start where the hash of so many bytes is among one in CHUNK.
ANCHOR = 16
CHUNK = 128
BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 8 << 20

OFFER = "kind string, bucket int, block int, names binary"
MARKS = "kind string, bucket int, block int, marks binary"
ALONE, FIRST, LATER = 0, 1, 2


@dataclass
class Names:
    """Distinct names of one kind in a block, dealt to buckets.

    ``name`` is a string's hash, and ``spread``, that of its first half, picks the
    bucket. Names only meet in a bucket, and buckets grow in number and not in
    size, so a chance match stays as unlikely in a large corpus.
    """

    kind: str
    name: np.ndarray
    spread: np.ndarray
    width: str
    buckets: int

    def __post_init__(self):
        self.distinct, first, self.inverse, self.counts = np.unique(self.name, return_index=True, return_inverse=True, return_counts=True)
        self.is_first = np.zeros(len(self.name), bool)
        self.is_first[first] = True
        bucket = ((self.spread[first] >> np.uint64(32)) * np.uint64(self.buckets)) >> np.uint64(32)
        self.order = np.argsort(bucket, kind="stable")
        self.bucket = bucket[self.order]

    def offer(self, block: int) -> list[dict]:
        """One row per bucket with this block's names."""
        names = self.distinct[self.order].astype(self.width)
        used, starts = np.unique(self.bucket, return_index=True)
        ends = np.append(starts[1:], len(names))
        return [{"kind": self.kind, "bucket": int(b), "block": block, "names": names[s:e].tobytes()} for b, s, e in zip(used, starts, ends)]

    def read(self, marks: pa.Table) -> None:
        """Takes the buckets' answers: which names repeat, and which occurrence is the first of all."""
        rows = sorted((r for r in marks.to_pylist() if r["kind"] == self.kind), key=lambda r: r["bucket"])
        answer = np.zeros(len(self.distinct), np.uint8)
        answer[self.order] = np.frombuffer(b"".join(r["marks"] for r in rows), np.uint8)
        self.repeats = ((answer != ALONE) | (self.counts > 1))[self.inverse]
        self.leads = self.is_first & (answer != LATER)[self.inverse]


def _mark(group: pa.Table) -> pa.Table:
    """Sorts a bucket's names and marks those with an equal neighbour; the smallest block's is the first."""
    group = group.sort_by("block")
    kind = group["kind"][0].as_py()
    parts = [np.frombuffer(x, "<u4" if kind == "sample" else "<u8") for x in group["names"].to_pylist()]
    names = np.concatenate(parts)
    order = np.argsort(names, kind="stable")
    equal = names[order][1:] == names[order][:-1]
    marks = np.zeros(len(names), np.uint8)
    marks[order[:-1][equal]] = FIRST
    marks[order[1:][equal]] = LATER
    ends = np.cumsum([len(p) for p in parts])
    cut = [marks[e - len(p) : e].tobytes() for p, e in zip(parts, ends)]
    return pa.table({"kind": group["kind"], "bucket": group["bucket"], "block": group["block"], "marks": pa.array(cut, pa.binary())})


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which places lie in any of the ranges; starts and ends must both be sorted."""
    steps = np.zeros(size + 1, np.int8)
    if len(starts):
        apart = np.flatnonzero(starts[1:] > ends[:-1])
        steps[np.append(starts[0], starts[apart + 1])] = 1
        steps[np.append(ends[apart], ends[-1])] = -1
    return np.cumsum(steps[:size], dtype=np.int8).view(bool)


class Block:
    """Some texts as one byte array, with the places where strings of the full length start."""

    def __init__(self, group: pa.Table, buckets: int):
        group = group.sort_by([("key", "ascending"), ("text", "ascending")])
        self.keys, self.buckets = group["key"], buckets
        texts = [(t or "").encode() for t in group["text"].to_pylist()]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        size = len(self.data)
        place = np.arange(size, dtype=np.int32) - np.repeat(self.firsts, self.sizes).astype(np.int32)
        left = np.repeat(self.sizes, self.sizes).astype(np.int32) - place
        self.full = left >= LENGTH
        self.ranges = Ranges(self.data)

        short = LENGTH - PERIOD + 1
        cover = np.zeros(PERIOD, bool)
        cover[list(COVER)] = True
        self.sampled = np.flatnonzero(cover[place % PERIOD] & (left >= short))
        self.earliest = np.maximum(self.sampled - PERIOD + 1, self.sampled - place[self.sampled])
        names = self.ranges.of(self.sampled, self.sampled + short)
        self.samples = Names("sample", names, names, "<u4", buckets)

        anchors = self.ranges.marks(ANCHOR, CHUNK)
        anchors = anchors[self.full[anchors] & (place[anchors] > 0)]
        long = self.sizes >= LENGTH
        self.chunks = np.union1d(self.firsts[long], anchors)
        last = (self.firsts + self.sizes - LENGTH + 1)[long]
        self.chunk_ends = np.minimum(np.append(self.chunks[1:], size), last[np.searchsorted(self.firsts[long], self.chunks, "right") - 1]) if len(self.chunks) else self.chunks
        names = self.ranges.of(self.chunks, self.chunk_ends + LENGTH - 1)
        self.whole = Names("chunk", names, self.ranges.of(self.chunks, self.chunks + LENGTH // 2), "<u8", buckets)

    def read_samples(self, marks: pa.Table) -> None:
        """Finds the strings that must be compared in full, and those known to repeat with their chunk."""
        self.samples.read(marks)
        self.whole.read(marks)
        size, hit = len(self.data), self.samples.repeats
        near = _covered(size, self.earliest[hit], self.sampled[hit] + 1)
        twice = self.whole.repeats
        self.known = _covered(size, self.chunks[twice], self.chunk_ends[twice])
        stood_for = twice & ~self.whole.leads
        self.open = np.flatnonzero(near & self.full & ~_covered(size, self.chunks[stood_for], self.chunk_ends[stood_for]))
        names = self.ranges.of(self.open, self.open + LENGTH)
        self.strings = Names("string", names, self.ranges.of(self.open, self.open + LENGTH // 2), "<u8", self.buckets)

    def cut(self, marks: pa.Table) -> pa.Table:
        """Each text without its repeated strings."""
        self.strings.read(marks)
        starts = np.union1d(np.flatnonzero(self.known), self.open[self.strings.repeats])
        gone = _covered(len(self.data), starts, starts + LENGTH)
        rows = []
        for first, size in zip(self.firsts, self.sizes):
            out = gone[first : first + size]
            spans = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum())
            rows.append((size, int(out.sum()), spans, self.data[first : first + size][~out].tobytes()))
        n_bytes, n_removed, n_spans, kept = zip(*rows)
        return pa.table({"key": self.keys, "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) for each row of ``docs``.

    ``kept`` is the text's UTF-8 bytes without every byte covered by a string of
    ``LENGTH`` bytes that also starts anywhere else, in this text or another.
    Strings are judged on the given texts and never cross their borders, so
    repeated rows remove each other. Null texts are empty. Other columns are
    left out. A task's memory grows with its longest text.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = max(1, math.ceil(total / BLOCK_BYTES)), max(1, math.ceil(total / BUCKET_BYTES))
    own = F.pmod(F.xxhash64("key", "text"), F.lit(blocks)).cast("int")
    dealt = texts.select(own.alias("block"), "key", "text").repartition(blocks, "block")
    result = f"key {docs.schema[key].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"

    def offers(rows: list[dict]) -> pa.Table:
        return pa.Table.from_pylist(rows, pa.schema([("kind", pa.string()), ("bucket", pa.int32()), ("block", pa.int32()), ("names", pa.binary())]))

    def name_samples(group: pa.Table) -> pa.Table:
        block = Block(group, buckets)
        number = group["block"][0].as_py()
        return offers(block.samples.offer(number) + block.whole.offer(number))

    def name_strings(group: pa.Table, marks: pa.Table) -> pa.Table:
        block = Block(group, buckets)
        block.read_samples(marks)
        return offers(block.strings.offer(group["block"][0].as_py()))

    def cut(group: pa.Table, marks: pa.Table) -> pa.Table:
        block = Block(group, buckets)
        block.read_samples(marks)
        return block.cut(marks)

    by_block = dealt.groupBy("block")
    sampled = by_block.applyInArrow(name_samples, OFFER).groupBy("kind", "bucket").applyInArrow(_mark, MARKS)
    strings = by_block.cogroup(sampled.groupBy("block")).applyInArrow(name_strings, OFFER).groupBy("kind", "bucket").applyInArrow(_mark, MARKS)
    cleaned = by_block.cogroup(sampled.unionByName(strings).groupBy("block")).applyInArrow(cut, result)
    return cleaned.withColumnRenamed("key", key)
