"""Near-duplicate texts: MinHash signatures joined by Hamming distance.

A text is the set of its word shingles. Its signature holds, for each of many
hash functions, 16 bits of the set's smallest hash; two sets differ in a share
of places near one minus their similarity. The signature is cut into chunks.
If two signatures differ in fewer than twice as many places as there are chunks,
some chunk differs in one place at most, so both texts list an equal key among
that chunk's keys with one place left out. Pairs that share a key are then
compared by their full sets.

Links are only needed to tell groups apart. Of the texts with a common key, the
one that shares most keys with others is their hub, mostly the original of many
edited copies. Each text is compared with its nearest hub first. That joins
large groups by about one comparison per text.

The texts around a hub that are then in different groups are described by how
they differ from the text in their middle: the shingles that only they have, and
those that only the middle has. Two texts of which one is not linked with the
middle can only be linked with each other if they share many of these
differences; how many follows from the sizes. So they are joined on their
differences, rare ones first, and only as far down the list as enough common ones
could still follow. Heavily edited copies differ from the original in different
ways, so few of them meet, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetlake.llm.components import components
from sheetlake.llm.hashing import FOLDED_CODES, Ranges, mix
from sheetlake.session import materialize, ship_package

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 80
CHUNKS = 10
CHUNK = 6
PLACES = CHUNKS * CHUNK
#: So many texts are compared with one copy of their hub's text; larger groups are dealt to several tasks.
PARTNERS = 200
SEGMENT = 1 << 18
SLICE = 1 << 14

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_SALTS = np.random.default_rng(5).integers(1, 2**63, (2, PLACES, 1), dtype=np.uint64) | np.uint64(1)
_WORD = np.uint64(0xC2B2AE3D27D4EB4F)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word, in segments that end between words."""
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        while end < len(data) and not (gaps := np.flatnonzero(_SPACE[data[at:end]])).size:
            end = min(2 * end - at, len(data))
        if end < len(data):
            end = at + int(gaps[-1]) + 1
        part = data[at:end]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[part], [True]]).astype(np.int8)))
        first, last = edges[::2], edges[1::2]
        starts.append(first + at)
        hashes.append(Ranges(part, FOLDED_CODES).of(first, last))
        at = end
    return (np.concatenate(starts), np.concatenate(hashes)) if starts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _joined(words: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total = total * _WORD + words[i : len(words) - size + 1 + i]
    return mix(total + np.uint64(size))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text of fewer words is one shingle; one without words has none.
    """
    data = [(t or "").encode() for t in texts]
    starts, words = _word_hashes(np.frombuffer(b"\n".join(data), np.uint8))
    borders = np.searchsorted(starts, np.cumsum([0] + [len(d) + 1 for d in data]))
    return [np.unique(_joined(w, min(size, len(w)))) if len(w := words[a:b]) else w for a, b in zip(borders, borders[1:])]


def _signature(shingles: np.ndarray) -> bytes:
    low = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), SLICE):
        np.minimum(low, ((shingles[i : i + SLICE] ^ _SALTS[0]) * _SALTS[1]).min(axis=1), out=low)
    return low.astype("<u2").tobytes()


def _keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, the keys of its chunks with each place left out in turn."""
    place = np.arange(PLACES, dtype=np.uint64) << np.uint64(16)
    terms = mix(signatures.astype(np.uint64) + place + np.uint64(1)).reshape(-1, CHUNKS, CHUNK)
    left = terms.sum(axis=2, keepdims=True, dtype=np.uint64) - terms
    return mix(left.reshape(-1, PLACES) ^ mix(place + np.uint64(7))).astype(np.int64)


def _parts(texts: pa.Array) -> Iterator[list[str | None]]:
    """A batch's texts in groups of about SEGMENT characters, which bounds the memory for their words."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= SEGMENT:
            yield part
            part, size = [], 0
    yield part


def _described(size: int) -> Column:
    @F.arrow_udf("struct<n:bigint,same:binary,signature:binary>")
    def describe(texts: pa.Array) -> pa.Array:
        n, same, signatures = [], [], []
        for part in _parts(texts):
            for s in shingle_sets(part, size):
                n.append(len(s))
                same.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                signatures.append(_signature(s) if len(s) else None)
        columns = pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(signatures, pa.binary())
        return pa.StructArray.from_arrays(columns, ["n", "same", "signature"])

    return describe.asNondeterministic()


@F.arrow_udf(T.ArrayType(T.LongType()))
def _chunk_keys(signatures: pa.Array) -> pa.Array:
    found = _keys(np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(-1, PLACES))
    return pa.ListArray.from_arrays(np.arange(0, found.size + 1, PLACES, dtype=np.int32), pa.array(found.ravel()))


@F.arrow_udf(T.IntegerType())
def _distance(a: pa.Array, b: pa.Array) -> pa.Array:
    left, right = (np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(-1, PLACES) for x in (a, b))
    return pa.array((left != right).sum(axis=1).astype(np.int32))


def _similar(size: int, least: int) -> Column:
    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for left, right in zip(a, b):
            x, y = shingle_sets([left.as_py(), right.as_py()], size)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= least * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    return similar


def _shared_keys(sets: DataFrame) -> DataFrame:
    """(chunk, id, n) for each key that ``n`` texts, more than one, have in common.

    Spark expects a table to be as small after ``explode`` as before, and would
    broadcast these many keys, so the join's kind is named.
    """
    listed = sets.select("id", F.explode(_chunk_keys("signature")).alias("chunk"))
    sizes = listed.groupBy("chunk").agg(F.count("*").alias("n")).where("n > 1")
    return listed.join(sizes.hint("merge"), "chunk")


def _differences(size: int) -> Column:
    """How a text's shingles differ from those of its hub: the sizes of both sets, and what only one of them has."""

    @F.arrow_udf("struct<n:bigint,n_hub:bigint,added:array<bigint>,missing:array<bigint>>")
    def differences(texts: pa.Array, hubs: pa.Array) -> pa.Array:
        n, n_hub, added, missing = [], [], [], []
        for text, hub in zip(texts, hubs):
            x, y = shingle_sets([text.as_py(), hub.as_py()], size)
            n.append(len(x))
            n_hub.append(len(y))
            added.append(np.setdiff1d(x, y, assume_unique=True).view(np.int64))
            missing.append(np.setdiff1d(y, x, assume_unique=True).view(np.int64))
        lists = [pa.array(v, pa.list_(pa.int64())) for v in (added, missing)]
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(n_hub, pa.int64()), *lists], ["n", "n_hub", "added", "missing"])

    return differences.asNondeterministic()


def _middles(around: DataFrame, close: Column) -> DataFrame:
    """For each hub, that of the texts linked with it which differs least from what most of them have."""
    near = around.where(close).withColumn("all", F.concat("added", "missing"))
    often = near.select("hub", F.explode("all").alias("shingle")).groupBy("hub", "shingle").agg(F.count("*").alias("times"))
    usual = often.join(near.groupBy("hub").agg(F.count("*").alias("texts")), "hub").where("2 * times > texts")
    usual = usual.groupBy("hub").agg(F.collect_list("shingle").alias("usual"))  # no longer than two texts' differences
    usual_or_none = F.coalesce("usual", F.array().cast("array<bigint>"))
    off = F.size(F.array_except("all", usual_or_none)) + F.size(F.array_except(usual_or_none, "all"))
    middle = F.struct(F.col("id").alias("middle"), F.col("n").alias("n_middle"), F.col("added").alias("m_added"), F.col("missing").alias("m_missing"))
    return near.join(usual, "hub", "left").groupBy("hub").agg(F.min_by(middle, F.struct(off, "id")).alias("m")).select("hub", "m.*")


def _around_middles(around: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) of texts with their hub's middle, and pairs (a, b) of other texts that may be linked.

    With sizes n and m and d differences, two sets are similar enough if
    ``(100 + least) * d <= (100 - least) * (n + m)``. Two texts with differences
    d and e from the middle, c of them common, differ in d + e - 2c shingles.
    """
    up, down = 100 + least, 100 - least
    middles = materialize(_middles(around, F.expr(f"{up} * (size(added) + size(missing)) <= {down} * (n + n_hub)")), "middles")
    added = F.concat(F.array_except("added", "m_added"), F.array_except("m_missing", "missing"))
    missing = F.concat(F.array_except("m_added", "added"), F.array_except("missing", "m_missing"))
    # What the middle lacks comes first, since edits seldom add the same; both parts have one order for all texts.
    ordered = F.concat(F.sort_array(added), F.sort_array(missing))
    placed = around.join(middles, "hub").where("id <> middle").select("hub", "id", "middle", "n", "n_middle", ordered.alias("differences"))
    placed = placed.withColumn("d", F.size("differences").cast("long"))
    placed = materialize(placed.withColumn("linked", F.expr(f"{up} * d <= {down} * (n + n_middle)")), "differences-from-middles")

    def listed(texts: DataFrame, least_common: str, side: str) -> DataFrame:
        first = texts.withColumn("differences", F.expr(f"slice(differences, 1, cast(greatest(0, d + 1 - ({least_common})) as int))"))
        return first.select("hub", F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("d").alias(f"d_{side}"), F.posexplode("differences").alias(f"at_{side}", "shingle"))

    outside = listed(placed.where("not linked"), f"ceil(({up} * d - {down} * (n + n_middle)) / {2 * up})", "a")
    others = listed(placed, f"floor(({up} * d + {down} * (n_middle - n)) / {2 * up}) + 1", "b")
    enough = F.expr(f"{2 * up} * least(d_a - at_a, d_b - at_b) >= {up} * (d_a + d_b) - {down} * (n_a + n_b)")
    met = outside.alias("x").join(others.hint("merge").alias("y"), (F.col("x.hub") == F.col("y.hub")) & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("a") != F.col("b")) & enough)
    return placed.where("linked").select(F.col("id").alias("a"), F.col("middle").alias("b")), met.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _with_texts(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with both texts. The text of a ``b`` in many pairs is copied, so that no task gets all of them."""
    side = lambda n: bodies.select(F.col("id").alias(n), F.col("text").alias(f"text_{n}"))
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / PARTNERS).alias("parts"))
    copies = parts.select("b", F.explode(F.sequence(F.lit(1).cast("long"), "parts")).alias("part")).join(side("b"), "b")
    dealt = pairs.join(parts, "b").select("a", "b", (F.pmod(F.xxhash64("a"), "parts") + 1).alias("part"))
    return dealt.join(side("a"), "a").join(copies, ["b", "part"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, least_similarity: int = LEAST_SIMILARITY) -> DataFrame:
    """(key, text_key, n_shingles, component_id, component) for each row of ``docs``.

    Texts are linked if their shingle sets' intersection is at least
    ``least_similarity`` percent of their union; ``component_id`` is the
    smallest key that links lead to, the row's own included. Keys may be null or
    repeated, so only ``component``, a number, tells groups apart; it is null for
    texts without words. ``text_key`` is a hash of the text, which tells rows
    with a repeated key apart. Texts without words, null or empty, are linked
    with nothing. A null key counts as larger than any other. Other columns are
    left out.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    described = texts.withColumn("set", _described(shingle_words)(F.col("text")))
    rows = materialize(described.select("key", "text_key", "set.*"), "signatures")

    first = F.min(F.struct(F.col("key").isNull().alias("last"), "key", "text_key"))
    sets = rows.where("n > 0").groupBy("same").agg(first.alias("first"), F.first("signature").alias("signature"))
    sets = materialize(sets.select(F.monotonically_increasing_id().alias("id"), "same", "first.key", "first.text_key", "signature"), "sets")

    shared = materialize(_shared_keys(sets), "shared-keys")
    weights = shared.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = shared.join(weights, "id").groupBy("chunk").agg(F.max(F.struct("weight", "id")).alias("hub")).select("chunk", "hub.id")
    hubs = materialize(hubs.withColumnRenamed("id", "hub"), "hubs")

    needed = shared.select("id").distinct().join(sets.select("id", "key", "text_key"), "id")
    same_row = F.col("t.key").eqNullSafe(F.col("n.key")) & (F.col("t.text_key") == F.col("n.text_key"))
    bodies = texts.alias("t").join(needed.alias("n"), same_row).groupBy("id").agg(F.first("text").alias("text"))
    bodies = materialize(bodies, "texts")

    def linked(pairs: DataFrame) -> DataFrame:
        compared = _with_texts(materialize(pairs.select("a", "b"), "pairs"), bodies)
        return materialize(compared.where(_similar(shingle_words, least_similarity)("text_a", "text_b")).select("a", "b"), "near-pairs")

    def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        of = lambda n: groups.select(F.col("node").alias(n), F.col("component").alias(f"group_{n}"))
        group = lambda n: F.coalesce(f"group_{n}", n)
        return pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").where(group("a") != group("b")).select("a", "b")

    around = materialize(shared.join(hubs, "chunk").select("hub", "id").distinct(), "hub-pairs")
    signature = lambda n: sets.select(F.col("id").alias(n), F.col("signature").alias(f"signature_{n}"))
    measured = around.where("id <> hub").join(signature("id"), "id").join(signature("hub"), "hub")
    nearest = F.min_by("hub", F.struct(_distance("signature_id", "signature_hub"), "hub"))
    links = linked(measured.groupBy("id").agg(nearest.alias("b")).withColumnRenamed("id", "a"))

    groups = components(links)
    grouped = around.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = grouped.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    unsettled = materialize(around.join(split.select("hub"), "hub").select(F.col("id").alias("a"), F.col("hub").alias("b")), "unsettled")
    compared = _with_texts(unsettled, bodies).select(F.col("b").alias("hub"), F.col("a").alias("id"), _differences(shingle_words)("text_a", "text_b").alias("of"))
    compared = compared.select("hub", "id", "of.*")
    to_middles, candidates = _around_middles(materialize(compared, "differences"), least_similarity)
    links = links.unionByName(to_middles)
    links = links.unionByName(linked(apart(candidates, components(links))))
    groups = components(links).withColumnRenamed("node", "id")

    named = sets.join(groups, "id", "left").select("same", "key", F.coalesce("component", "id").alias("component"))
    lowest = named.groupBy("component").agg(F.min("key").alias("component_id"))
    of_set = named.join(lowest, "component").select("same", "component_id", "component")
    return rows.join(of_set, "same", "left").select(
        F.col("key").alias(key), "text_key", F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"), "component"
    )
