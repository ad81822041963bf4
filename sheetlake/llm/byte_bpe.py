"""Byte-level BPE by prefixes: encode texts into token ids, and decode them.

In byte-level BPE the encoding of a byte string ends in one particular token,
and without that token it is the encoding of a shorter prefix. So one token per
prefix, its last one, holds the encodings of all prefixes. The last token of a
longer prefix is the one token that ends there and may follow the encoding
before it. Appending bytes therefore never changes earlier entries, and after
an edit only entries near it change.

Texts are split by a pattern first, and each piece is encoded by itself. Equal
pieces of neighbouring texts are encoded once.
"""

from __future__ import annotations

import base64
import gc
import math
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.session import ship_package

#: Splits a text into pieces: words, numbers, contractions, other signs, white space.
SPLIT = r""" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Bounds what a task keeps of the texts it has seen.
CACHED_PIECES = 50_000
#: Characters of texts whose pieces are held in memory at once.
PART = 1 << 22
STEP = 64
ID = np.dtype("<u4")
SHORT = [2, 1]


def read_tokens(rank_file: bytes) -> Iterator[tuple[bytes, int]]:
    """Each token of a rank file with its rank."""
    for line in rank_file.splitlines():
        if line.strip():
            token, rank = line.split()
            yield base64.b64decode(token), int(rank)


class Vocabulary:
    """Tokens and their merge order, from the text of a rank file: one base64 token and its rank per line."""

    def __init__(self, rank_file: bytes):
        self.ranks = dict(read_tokens(rank_file))
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        #: The lengths of tokens with each ending of three bytes, longest first, and then those of shorter tokens.
        self.lengths: dict[bytes, list[int]] = {}
        for token in sorted(self.ranks, key=len, reverse=True):
            if len(token) > 2:
                self.lengths.setdefault(token[-3:], []).append(len(token))
        self.lengths = {ending: [*dict.fromkeys(sizes), *SHORT] for ending, sizes in self.lengths.items()}
        self.fits = lru_cache(CACHED_PIECES)(self._fits)
        self.halves = lru_cache(None)(self._halves)
        self.inner = lru_cache(CACHED_PIECES // 2)(self._inner)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for single bytes and tokens that merges never make."""
        parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
        while len(parts) > 2:
            joined = [self.ranks.get(self.tokens[a] + self.tokens[b], math.inf) for a, b in zip(parts, parts[1:])]
            first = joined.index(min(joined))
            if joined[first] >= token:
                return None
            parts[first : first + 2] = [joined[first]]
        return tuple(parts) if len(parts) == 2 else None

    def _inner(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one end of a token (0 left, 1 right) while it is merged, each with the rank that ends it."""
        chain, until = [], math.inf
        while True:
            chain.append((token, until))
            if not (halves := self.halves(token)):
                return chain[::-1]
            token, until = halves[side], token

    def whole(self, token: int) -> bool:
        """Whether merging a token's bytes gives the token."""
        return len(self.tokens[token]) == 1 or self.halves(token) is not None

    def _fits(self, before: int, after: int) -> bool:
        """Whether two tokens next to each other stay two: no merge crosses their border first."""
        if not self.whole(after):
            return False
        left, right = self.inner(before, 1), self.inner(after, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            across = self.ranks.get(self.tokens[a] + self.tokens[b], math.inf)
            if across < a_until and across <= b_until and across != math.inf:
                return False
            if a_until == b_until == math.inf:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1


class PrefixEncoding:
    """The encodings of all prefixes of a piece, kept as each prefix's last token.

    An entry is worked out when it is first asked for; most prefixes that end
    inside a token are never needed.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, data
        self._last: list[int | None] = [None] * len(data)
        self._known, self._fits, self._lengths = vocabulary.ranks.get, vocabulary.fits, vocabulary.lengths.get

    def last(self, end: int) -> int:
        """The last token of the prefix that ends there."""
        for step in range(STEP, end, STEP):  # keeps the look back from one entry short
            self._find(step)
        return self._find(end)

    def _find(self, end: int) -> int:
        found = self._last[end - 1]
        if found is not None:
            return found
        data, known, fits = self.data, self._known, self._fits
        for size in self._lengths(data[end - 3 : end], SHORT) if end > 2 else SHORT:
            if size <= end:
                token = known(data[end - size : end])
                if token is not None and (fits(self._find(end - size), token) if size < end else self.vocabulary.whole(token)):
                    self._last[end - 1] = token
                    return token
        raise ValueError(f"no token for byte {data[end - 1]}")

    def become(self, data: bytes) -> None:
        """Turns to another piece; entries of the prefix that both have stay."""
        same = 0
        for a, b in zip(self.data, data):
            if a != b:
                break
            same += 1
        self.data = data
        self._last[same:] = [None] * (len(data) - same)

    def append(self, more: bytes) -> None:
        """Adds bytes at the end; entries of earlier prefixes stay as they are."""
        self.data += more
        self._last += [None] * len(more)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replaces data[start:end]. Entries are worked out anew only until they agree with the old ones.

        An entry depends on the ones up to a longest token before it, so after
        that many equal entries in a row the old rest holds.
        """
        old = PrefixEncoding(self.vocabulary, self.data)
        old._last = self._last
        self.data = old.data[:start] + new + old.data[end:]
        self._last = old._last[:start] + [None] * (len(self.data) - start)
        shift, agreed = len(self.data) - len(old.data), 0
        for place in range(end + 1, len(old.data) + 1):
            agreed = agreed + 1 if self.last(place + shift) == old.last(place) else 0
            if agreed >= self.vocabulary.longest:
                self._last[place + shift :] = old._last[place:]
                break

    def tokens(self) -> list[int]:
        end, found = len(self.data), []
        if end > STEP:
            self.last(end)
        while end:
            found.append(self._find(end))
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class Encoder:
    """Encodes texts, each distinct piece of a part of them once.

    New pieces are worked out in alphabetical order, so that each only adds to the
    prefix it shares with the one before. Pieces that come up in one part after another are kept.
    """

    def __init__(self, vocabulary: Vocabulary, split: str = SPLIT):
        self.vocabulary, self.find = vocabulary, regex.compile(split).findall
        self.prefixes = PrefixEncoding(vocabulary)
        self.known: dict[str, bytes] = {}

    def _encode(self, piece: str) -> bytes:
        data = piece.encode()
        known = self.vocabulary.ranks.get(data)
        if known is None:
            self.prefixes.become(data)
        ids = [known] if known is not None else self.prefixes.tokens()
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        found = [self.find(t) for t in texts]
        pieces = set().union(*found)
        again = pieces & self.known.keys()
        codes = {p: self.known[p] for p in again}
        codes.update((p, self._encode(p)) for p in sorted(pieces - again))
        if len(codes) + len(self.known) > CACHED_PIECES:
            self.known = {p: codes[p] for p in islice(again, CACHED_PIECES // 2)}
        self.known.update((p, codes[p]) for p in islice(pieces - again, CACHED_PIECES - len(self.known)))
        return [b"".join(map(codes.__getitem__, f)) for f in found]


def _parts(values: pa.Array, empty: str | bytes = "") -> Iterator[list]:
    """A batch's texts or binaries in groups of about PART characters or bytes, which bounds the memory for their pieces and results."""
    part, size = [], 0
    for value in values:
        part.append(value.as_py() or empty)
        size += len(part[-1])
        if size >= PART:
            yield part
            part, size = [], 0
    if part:
        yield part


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's bytes; by default that of the folder in the environment variable TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def encode(docs: DataFrame, rank_file: bytes, text: str = "text", into: str = "tokens", split: str = SPLIT) -> DataFrame:
    """``docs`` with the token ids of each text, as little-endian unsigned 32-bit integers in one binary.

    Null and empty texts give an empty binary. All rows and other columns stay;
    a column already named ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # made anew for each task, so that workers keep nothing of it afterwards
        encoder = Encoder(Vocabulary(shared.value), split)
        for texts in batches:
            for part in _parts(texts):
                yield pa.array(encoder.encode(part), pa.binary())
        del encoder
        gc.collect()  # the vocabulary's caches refer back to it
        pa.default_memory_pool().release_unused()

    # Declared non-deterministic so that the optimizer never runs it twice.
    return docs.withColumn(into, ids.asNondeterministic()(F.col(text)))


def decode(docs: DataFrame, rank_file: bytes, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids in ``tokens`` stand for; null ids give an empty binary."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: token for token, rank in read_tokens(shared.value)}.__getitem__
        for packed in batches:
            for part in _parts(packed, b""):
                yield pa.array([b"".join(map(token, np.frombuffer(p, ID).tolist())) for p in part], pa.binary())
        pa.default_memory_pool().release_unused()

    return docs.withColumn(into, data.asNondeterministic()(F.col(tokens)))
