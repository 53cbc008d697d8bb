"""Byte-level BPE: texts to token ids and back.

A text is split by the vocabulary's pattern. In each piece an Aho-Corasick
automaton finds the longest tokens (bytes stand as Latin-1 characters, since the
automaton takes text). The encoder walks from the left with longest tokens and
steps back to shorter ones where two neighbours don't fit: two tokens fit when
merging their joined bytes by rank gives just these two. A row of
tokens whose neighbours all fit is the one that the merges produce, and each place
is tried once, so the time is linear in the piece's length.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from parkwise.llm.memory import give_back

#: The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries that a worker remembers: pieces with their ids, and pairs of tokens.
REMEMBERED = 200_000
#: Longer pieces are not remembered, so that few of them can't fill the memory.
LONGEST_REMEMBERED = 100
#: Texts encoded before their ids are passed on.
AT_ONCE = 500


def read_ranks(spark: SparkSession, path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file (base64 token, rank), in the order of their ids."""
    lines = [line.value.split() for line in spark.read.text(path).collect() if line.value.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} are not 0 to {len(ranks) - 1}")
    return tuple(ranks[i] for i in range(len(ranks)))


def merged(data: bytes, ranks: dict[bytes, int], stop: int = 1) -> list[int]:
    """Merge bytes by rank, pair by pair, until `stop` parts are left or none can be merged."""
    parts = [data[i : i + 1] for i in range(len(data))]
    while len(parts) > stop:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[x] for x in parts]


def last_parts(tokens: tuple[bytes, ...]) -> list[list[int]]:
    """The two tokens that each token is merged from in the end."""
    ranks = {token: i for i, token in enumerate(tokens)}
    parts = [merged(token, ranks, stop=2) for token in tokens]
    if any(i <= max(pair) for i, pair in enumerate(parts) if len(pair) == 2):
        raise ValueError("a token has a lower rank than its parts")
    return parts


class Remembered(dict):
    """Results of a function by its argument; forgets all when REMEMBERED are held."""

    def __init__(self, work: Callable):
        self.work = work

    def __missing__(self, key):
        if len(key) > LONGEST_REMEMBERED:
            return self.work(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = found = self.work(key)
        return found


class Encoder:
    """Ids of a text's tokens, equal to merging the bytes of each piece by rank."""

    def __init__(self, tokens: tuple[bytes, ...], parts: list[list[int]], pattern: str = PATTERN):
        self.ranks = {token: i for i, token in enumerate(tokens)}
        self.tokens, self.splits = tokens, parts
        self.split = regex.compile(pattern).findall
        self.fits, self.pieces = Remembered(self.fit), Remembered(self.piece)
        # A token that its own bytes don't merge to stands only for a whole piece.
        usable = {t: i for i, (t, split) in enumerate(zip(tokens, parts)) if len(split) <= 2}
        self.shorter = [next((usable[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in usable), None) for t in tokens]
        self.sizes, self.most = [len(t) for t in tokens], max(map(len, usable))
        self.automaton = ahocorasick.Automaton()
        for token, i in usable.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()

    def edge(self, token: int, side: int) -> list[int]:
        """What lies at one side of a token while it is merged, from a byte to itself."""
        parts = [token]
        while len(self.tokens[parts[-1]]) > 1:
            parts.append(self.splits[parts[-1]][side])
        return parts[::-1]

    def fit(self, pair: tuple[int, int]) -> bool:
        """Whether no merge crosses the border between two tokens.

        Follow the parts on both sides of the border in the order of their merges; a
        crossing one would have to come before the next merge on either side.
        """
        a, b, i, j, last = self.edge(pair[0], 1), self.edge(pair[1], 0), 0, 0, len(self.ranks)
        while True:
            next_a, next_b = a[i + 1] if i + 1 < len(a) else last, b[j + 1] if j + 1 < len(b) else last
            across = self.ranks.get(self.tokens[a[i]] + self.tokens[b[j]], last)
            if across < next_a and across <= next_b and across < last:
                return False
            if next_a == next_b == last:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if data in self.ranks:
            return (self.ranks[data],)
        text, find, most, fits, sizes = data.decode("latin-1"), self.automaton.iter_long, self.most, self.fits, self.sizes
        ids = [token for _, token in find(text)]
        # Longest tokens up to the first two that don't fit.
        good = next((i for i, pair in enumerate(pairwise(ids), 1) if not fits[pair]), None)
        if good is None:
            return tuple(ids)
        token = ids[good]
        del ids[good:]
        at, dead = sum(sizes[i] for i in ids), set()
        while True:
            last = ids[-1] if ids else None
            while token is not None and (at + sizes[token] in dead or last is not None and not fits[last, token]):
                token = self.shorter[token]
            if token is None:
                # No token goes on from here: take back the last one and try a shorter.
                dead.add(at)
                ids.pop()
                at -= sizes[last]
                token = self.shorter[last]
                continue
            ids.append(token)
            at += sizes[token]
            if at == len(text):
                return tuple(ids)
            # There is a longest token at every place, since every byte is one.
            token = next(find(text[at : at + most]))[1]

    def encode(self, text: str) -> Iterator[int]:
        return chain.from_iterable(map(self.pieces.__getitem__, self.split(text)))


def encode(docs: DataFrame, tokens: tuple[bytes, ...], text_col: str = "text", ids_col: str = "ids", pattern: str = PATTERN) -> DataFrame:
    """Add the token ids of each text as an array column.

    A null text counts as empty and has an empty array. Special tokens are not
    looked for: their names in a text are ordinary text. An earlier column of the
    name `ids_col` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokens, last_parts(tokens)))

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(*shared.value, pattern)
        for texts in batches:
            for start in range(0, len(texts), AT_ONCE):
                ids = [np.fromiter(encoder.encode(text.as_py()), np.int32) for text in texts[start : start + AT_ONCE]]
                yield pa.array(ids, pa.list_(pa.int32()))
        del encoder
        give_back()

    return docs.withColumn(ids_col, ids_of(F.coalesce(F.col(text_col), F.lit(""))))


def decode(docs: DataFrame, tokens: tuple[bytes, ...], ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that an array column of token ids stands for.

    A null array gives null, an empty one no bytes. An earlier column of the name
    `bytes_col` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pa.array(shared.value, pa.large_binary())
        for arrays in batches:
            for start in range(0, len(arrays), AT_ONCE):
                found = (ids.values for ids in arrays[start : start + AT_ONCE])
                yield pa.array([None if ids is None else joined(vocabulary, ids) for ids in found], pa.binary())

    return docs.withColumn(bytes_col, bytes_of(F.col(ids_col)))


def joined(vocabulary: pa.Array, ids: pa.Array) -> bytes:
    """The tokens' bytes, one after the other, as Arrow lays them out."""
    if not len(ids):
        return b""
    taken = vocabulary.take(ids)
    offsets = np.frombuffer(taken.buffers()[1], dtype=np.int64)[: len(taken) + 1]
    return taken.buffers()[2][int(offsets[0]) : int(offsets[-1])].to_pybytes()
