"""Phrases whose words stand together more often than chance has it.

A phrase is frequent only if all shorter phrases in it are. Finding the frequent
ones takes a few readings of the texts:

1. Phrases are counted by a 64-bit hash, first single words and pairs, then
   longer ones whose parts are frequent. A hash that several phrases share only
   counts too high, so no frequent phrase is missed.
2. The phrases behind the frequent hashes, the candidates, are written out. A small
   share of the texts holds most of them; in the other texts only those still missing
   are looked for, since each task that meets a phrase writes it once more.
3. A double-array trie of the candidates is broadcast. All places of a text move
   through it at the same time, one level after the other, and each phrase that
   a place arrives at is counted.

The trie has a fixed largest size. If there are more candidates, it takes the most
frequent ones, which make up most occurrences; the third reading then counts the
others by their hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.llm.hashing import Ranges, mix
from sheetlake.session import materialize, ship_package

MOST_WORDS = 3
LEAST_COUNT = 10
CONTAINED_PERCENT = 50
TOP_PHRASES = 2000
NO_LANG = "und"
TRIE_PHRASES = 2_000_000
#: One of so many texts is searched for the words of all frequent phrases, the others for those of the phrases left.
NAMED_FIRST = 8
#: Bytes of text whose words are held in memory at once.
PART = 1 << 21
#: Bits of the table that tells which hashes are frequent.
FILTER_BITS = 28

_BORDER = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAP = _BORDER | np.isin(np.arange(256), list(b" \t"))
_NEXT = np.uint64(0xC2B2AE3D27D4EB4F)
#: Ends sorted arrays of hashes, so that each look-up finds a place.
LAST = np.array([2**64 - 1], np.uint64)
#: A word's number is followed in the trie as two digits of this many bits.
DIGIT_BITS = 11
DIGITS = 1 << DIGIT_BITS
#: A state with more next digits than this gets a stretch of the arrays for itself.
WIDE = 64


class Words:
    """The words of some texts: their places in the joined texts, hashes that differ by language, and pieces."""

    def __init__(self, texts: list[bytes], salts: list[int]):
        self.data = b"\n".join(texts).lower()
        data = np.frombuffer(self.data, np.uint8)
        gap = _GAP[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]]).astype(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        hashes = [np.zeros(0, np.uint64)]
        for first in range(0, len(self.starts), PART >> 3):
            starts, ends = self.starts[first : first + (PART >> 3)], self.ends[first : first + (PART >> 3)]
            hashes.append(Ranges(data[starts[0] : ends[-1]]).of(starts - starts[0], ends - starts[0]))
        borders = np.flatnonzero(_BORDER[data])
        self.pieces = np.searchsorted(borders, self.starts)
        lengths = np.array([len(t) + 1 for t in texts])
        self.texts = np.searchsorted(np.cumsum(lengths), self.starts, side="right")
        self.hashes = mix(np.concatenate(hashes) ^ np.array(salts, np.int64).view(np.uint64)[self.texts])

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every phrase of ``size`` words within a piece."""
        first = np.flatnonzero(self.pieces[: len(self.pieces) - size + 1] == self.pieces[size - 1 :]) if len(self.pieces) >= size else np.zeros(0, np.int64)
        total = np.zeros(len(first), np.uint64)
        for i in range(size):
            total = total * _NEXT + self.hashes[first + i]
        return first, mix(total + np.uint64(size))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """The words of a few texts at a time, and the texts' languages."""
    for batch in batches:
        texts, salts, langs, size = [], [], [], 0
        for text, salt, lang in zip(*(batch.column(c) for c in ("text", "salt", "lang"))):
            texts.append(text.as_py())
            salts.append(salt.as_py())
            langs.append(lang.as_py())
            size += len(texts[-1])
            if size >= PART:
                yield Words(texts, salts), langs
                texts, salts, langs, size = [], [], [], 0
        if texts:
            yield Words(texts, salts), langs


def _hash_counter(sizes: tuple[int, ...], shorter: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts phrases of these sizes by their hashes. With ``shorter``, the frequent phrases of one word less, others are left out that hold a rare one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in _parts(batches):
            for size in sizes:
                first, hashes = words.phrases(size)
                if shorter:
                    frequent = np.zeros(len(words.hashes) + 1, bool)
                    start, found = words.phrases(size - 1)
                    frequent[start] = _in_filter(shorter.value, found)
                    hashes = hashes[frequent[first] & frequent[first + 1]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(hashes.view(np.int64), return_counts=True)], ["hash", "n"])

    return count


def _in_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _filter_table(hashes: DataFrame) -> np.ndarray:
    """One bit for each value of the hashes' first bits; never larger than 2^FILTER_BITS bits."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    words = hashes.groupBy(F.shiftrightunsigned(place, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(hash, %d) & 63 as int))" % (64 - FILTER_BITS))).alias("bits"))
    found = words.toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint8)


class Trie:
    """A double-array trie: the next state lies at ``base[state] + digit`` if ``check`` there names the state."""

    def __init__(self, phrases: list[np.ndarray]):
        """``phrases[k]`` has the word hashes of phrases of k + 1 words, one row each. They are numbered in that order."""
        self.words = np.unique(np.concatenate([*(p.ravel() for p in phrases), LAST]))
        keys = []
        for rows in phrases:
            number = np.searchsorted(self.words, rows)
            keys.append(np.stack([number >> DIGIT_BITS, number & (DIGITS - 1)], axis=2).reshape(len(rows), 2 * rows.shape[1]))
        node = [np.zeros(len(k), np.int64) for k in keys]
        parents, digits, size = [np.array([-1])], [np.array([0])], 1
        for depth in range(2 * len(phrases)):
            edges = {i: node[i] * DIGITS + k[:, depth] for i, k in enumerate(keys) if 2 * i + 2 > depth}
            distinct = np.unique(np.concatenate(list(edges.values())))
            for i, e in edges.items():
                node[i] = size + np.searchsorted(distinct, e)
            parents.append(distinct // DIGITS)
            digits.append(distinct % DIGITS)
            size += len(distinct)
        cell = self._lay_out(np.concatenate(parents), np.concatenate(digits))
        self.number = np.full(len(self.check), -1, np.int32)
        ends = cell[np.concatenate(node)]
        self.number[ends] = np.arange(len(ends))

    def _lay_out(self, parent: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """Chooses each node's base so that all its children find a free cell. Returns each node's cell."""
        n_children = np.bincount(parent[1:], minlength=len(parent))
        children = np.argsort(parent[1:], kind="stable") + 1
        first = np.cumsum(n_children) - n_children
        wide = np.flatnonzero(n_children > WIDE)
        cells = 2 * len(parent) + (len(wide) + 2) * DIGITS
        taken, base = np.zeros(cells, bool), np.zeros(len(parent), np.int64)
        base[wide] = 1 + np.arange(len(wide)) * DIGITS
        of_wide = np.flatnonzero(n_children[parent[1:]] > WIDE) + 1
        taken[0] = taken[base[parent[of_wide]] + digit[of_wide]] = True
        random = np.random.default_rng(11)
        for count in range(WIDE, 0, -1):
            left = np.flatnonzero(n_children == count)
            while len(left):
                tried = random.integers(1, cells - DIGITS, len(left))
                wanted = tried[:, None] + digit[children[first[left][:, None] + np.arange(count)]]
                turn = np.arange(len(left))[:, None]
                owner = np.empty(cells, np.int32)
                owner[wanted] = turn
                fits = (~taken[wanted] & (owner[wanted] == turn)).all(axis=1)
                base[left[fits]] = tried[fits]
                taken[wanted[fits]] = True
                left = left[~fits]
        cell = np.zeros(len(parent), np.int64)
        cell[1:] = base[parent[1:]] + digit[1:]
        self.base, self.check = np.zeros(cells, np.int32), np.full(cells, -1, np.int32)
        self.base[cell] = base
        self.check[cell[1:]] = cell[parent[1:]]
        return cell

    def walk(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Moves on from every word at once. For each size, the first words of the phrases that end there, and the phrases' numbers."""
        number = np.searchsorted(self.words, words.hashes)
        number[self.words[number] != words.hashes] = -1
        first, state = np.arange(len(number)), np.zeros(len(number), np.int64)
        for size in range(1, MOST_WORDS + 1):
            going = first + size <= len(number)
            first, state = first[going], state[going]
            last = first + size - 1
            going = (words.pieces[last] == words.pieces[first]) & (number[last] >= 0)
            first, state, word = first[going], state[going], number[last[going]]
            for shift in (DIGIT_BITS, 0):
                following = self.base[state] + ((word >> shift) & (DIGITS - 1))
                going = self.check[following] == state
                first, state, word = first[going], following[going], word[going]
            ends = self.number[state]
            yield size, first[ends >= 0], ends[ends >= 0]


NAMED = "hash long, lang string, words array<long>, word string"


def _namer(wanted: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tells each wanted phrase's language and the hashes of its words, once per task, and spells out single words."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = LAST
        for words, langs in _parts(batches):
            for size in range(1, MOST_WORDS + 1):
                first, hashes = words.phrases(size)
                hashes, at = np.unique(hashes, return_index=True)
                new = _in_filter(wanted.value, hashes) & (seen[np.searchsorted(seen, hashes)] != hashes)
                hashes, first = hashes[new], first[at[new]]
                seen = np.sort(np.concatenate([seen, hashes]), kind="stable")
                lang = pa.array([langs[i] for i in words.texts[first].tolist()], pa.string())
                of_words = words.hashes[first[:, None] + np.arange(size)].view(np.int64)
                of_words = pa.ListArray.from_arrays(np.arange(0, of_words.size + 1, size, dtype=np.int32), pa.array(of_words.ravel()))
                spelt = [words.data[words.starts[i] : words.ends[i]].decode("utf-8", "replace") for i in first.tolist()] if size == 1 else [None] * len(first)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), lang, of_words, pa.array(spelt, pa.string())], ["hash", "lang", "words", "word"])

    return name


def _counter(shared: Broadcast, beyond: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the trie's phrases, others by their hashes if they are in ``beyond``, and the words of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, hashes = shared.value
        counts, of_lang = np.zeros(len(hashes), np.int64), Counter()
        for words, langs in _parts(batches):
            for lang, n in zip(langs, np.bincount(words.texts, minlength=len(langs)).tolist()):
                of_lang[lang] += n
            for size, first, ends in trie.walk(words):
                counts += np.bincount(ends, minlength=len(counts))
                if beyond:
                    start, found = words.phrases(size)
                    rest = _in_filter(beyond.value, found) & ~np.isin(start, first)
                    yield _counts(*np.unique(found[rest].view(np.int64), return_counts=True))
        met = np.flatnonzero(counts)
        yield _counts(hashes[met], counts[met])
        yield _counts(pa.nulls(len(of_lang), pa.int64()), list(of_lang.values()), list(of_lang))

    return count


def _counts(hashes: np.ndarray | pa.Array, n: np.ndarray | list[int], langs: list[str] | None = None) -> pa.RecordBatch:
    langs = pa.nulls(len(n), pa.string()) if langs is None else pa.array(langs, pa.string())
    return pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(n, pa.int64()), langs], ["hash", "n", "lang"])


def _names(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """The ``frequent`` phrases with their languages and words."""

    def named(part: DataFrame, wanted: DataFrame) -> DataFrame:
        table = part.sparkSession.sparkContext.broadcast(_filter_table(wanted))
        return materialize(part.mapInArrow(_namer(table), NAMED).distinct().join(wanted, "hash"), "phrases")

    first = F.pmod(F.xxhash64("text"), F.lit(NAMED_FIRST)) == 0
    most = named(texts.where(first), frequent)
    left = materialize(frequent.join(most, "hash", "left_anti"), "phrases-left")
    return most.unionByName(named(texts.where(~first), left))


def _lowest_band(frequent: DataFrame) -> int:
    """The least band from which on all phrases together fit in the trie."""
    room, lowest = TRIE_PHRASES, 1 << 10
    for band, n in sorted(frequent.groupBy("band").count().collect(), reverse=True):
        room -= n
        if room < 0:
            break
        lowest = band
    return lowest


def _phrase_counts(texts: DataFrame) -> DataFrame:
    """(lang, phrase, n) of all phrases that occur at least LEAST_COUNT times; a null phrase counts a language's words."""
    share = texts.sparkSession.sparkContext.broadcast
    frequent, shorter = None, None
    for sizes in ((1, 2), *((size,) for size in range(3, MOST_WORDS + 1))):
        # each part of a text counts its own phrases first, so the rows to be shuffled hardly repeat
        hashed = texts.mapInArrow(_hash_counter(sizes, shorter), "hash long, n long").repartition("hash").groupBy("hash").agg(F.sum("n").alias("n"))
        hashed = materialize(hashed.where(F.col("n") >= LEAST_COUNT).select("hash", F.floor(8 * F.log2("n")).cast("int").alias("band")), "frequent-hashes")
        shorter = share(_filter_table(hashed))
        frequent = hashed if frequent is None else frequent.unionByName(hashed)

    names = _names(texts, frequent)
    lowest = _lowest_band(frequent)
    rest = frequent.where(F.col("band") < lowest)
    beyond = None if rest.isEmpty() else share(_filter_table(rest))
    in_trie = [names.where((F.col("band") >= lowest) & (F.size("words") == size)).select("hash", "words").toArrow() for size in range(1, MOST_WORDS + 1)]
    rows = [t.column("words").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, size) for size, t in enumerate(in_trie, 1)]
    trie = share((Trie(rows), np.concatenate([t.column("hash").to_numpy() for t in in_trie])))

    counted = materialize(texts.mapInArrow(_counter(trie, beyond), "hash long, n long, lang string"), "phrase-counts")
    totals = counted.where("hash is null").groupBy("lang").agg(F.sum("n").alias("n"))
    found = counted.where("hash is not null").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT).join(names, "hash")
    spelt = names.where("word is not null")
    for i in range(MOST_WORDS):
        at = f"at_{i}"
        found = found.withColumn(at, F.get("words", F.lit(i))).join(spelt.select(F.get("words", F.lit(0)).alias(at), F.col("word").alias(f"word_{i}")), at, "left")
    phrase = F.concat_ws(" ", *(f"word_{i}" for i in range(MOST_WORDS)))
    return found.select("lang", phrase.alias("phrase"), "n").unionByName(totals, allowMissingColumns=True)


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases of two and more words that best hold together.

    Texts are cut at punctuation marks and line ends, and the pieces at spaces and
    tabs into words, with A-Z in lower case. ``a`` is how often a phrase occurs,
    ``l`` and ``r`` how often the two parts do into which it falls most easily, and
    ``score`` is 1,000,000 a^2 / (l r), rounded down. ``n`` counts all words of the
    language. Phrases that are mostly part of a longer one are left out, and the
    best ``TOP_PHRASES`` of each language are returned.

    Null texts are empty; a null language is called ``NO_LANG``. A language without
    frequent phrases gives no rows, as does an empty table.
    """
    ship_package(docs.sparkSession)
    named = F.coalesce(F.col(lang), F.lit(NO_LANG))
    texts = docs.select(named.alias("lang"), F.xxhash64(named).alias("salt"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    counts = materialize(_phrase_counts(texts), "frequent-phrases")
    phrases = counts.where("phrase is not null").withColumn("words", F.split("phrase", " "))
    longer = phrases.where(F.size("words") > 1).select("lang", "phrase", "words", F.col("n").alias("a"))

    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    k = F.col("k")
    cut = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).withColumns({"left": part(F.lit(1), k), "right": part(k + 1, F.size("words") - k)})
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(1000000BD * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    cut = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))

    size = F.size("words")
    starts = F.expr("flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), i -> array_join(slice(words, i, s), ' '))))")
    inner = longer.where(size > 2).select("lang", F.explode(starts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    whole = cut.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < CONTAINED_PERCENT * F.col("a"), F.lit(True)))
    totals = counts.where("phrase is null").select("lang", "n")
    ranked = whole.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= TOP_PHRASES).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
