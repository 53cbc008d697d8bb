"""Find stretches of text that repeat themselves, such as a menu listed ten times.

A run is a stretch of words that repeats with some period at least four times in a
row. For each dyadic scale, texts are cut into blocks, and every block is laid over
the words that follow it at the distances of that scale. The sum of squared
differences between their word numbers is zero just where the block occurs again. All
these sums come from one convolution, computed exactly in whole numbers by a
number-theoretic transform. A run contains five blocks in a row that occur again at the
same distance; from there it is extended word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from parkwise.llm.memory import give_back

#: The transform's prime field: 15 * 2^27 + 1, with 31 as a generator.
PRIME, GENERATOR = 2013265921, 31
P = np.uint64(PRIME)
#: A run has this many periods and words at least.
PERIODS, WORDS = 4, 6
#: Blocks in a row that a run of that length contains at each scale.
IN_ROW = 5
#: Words of short texts that are searched at once, and words transformed at once.
AT_ONCE, SLAB = 1 << 15, 1 << 15

RESULT = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


@lru_cache(64)
def roots(size: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order `size`, up to half of it, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(max(1, size // 2), dtype=np.uint64)
    done = 1
    while done < len(powers):
        more = min(done, len(powers) - done)
        powers[done : done + more] = powers[:more] * np.uint64(pow(root, done, PRIME)) % P
        done += more
    return powers[:, None]


@lru_cache(64)
def mirrored(size: int) -> np.ndarray:
    """Where the transform's value at -k lies, for each place in the order of `forward`."""
    order = np.zeros(1, dtype=np.int64)  # bits read backwards
    while len(order) < size:
        order = np.concatenate([2 * order, 2 * order + 1])
    return order[-order % size]


def modulo(x: np.ndarray) -> np.ndarray:
    """Reduce in place; numpy divides by a constant much faster than it takes remainders."""
    x -= x // P * P
    return x


def forward(blocks: np.ndarray) -> np.ndarray:
    """Transform columns, each followed by as many zeros; places come bit-reversed."""
    half, columns = blocks.shape
    x = np.empty((2, half, columns), dtype=np.uint64)
    x[0] = blocks
    np.multiply(blocks, roots(2 * half, False), out=x[1])
    modulo(x[1])
    while half > 1:
        half //= 2
        x = x.reshape(-1, 2, half, columns)
        a, b = x[:, 0], x[:, 1]
        less = a + (P - b)
        less *= roots(2 * half, False)
        a += b
        b[:] = less
        modulo(x)
    return x.reshape(-1, columns)


def backward(x: np.ndarray) -> np.ndarray:
    """Undo `forward` in place, up to a factor of the size; the first half of each column."""
    size, columns = x.shape
    half = 1
    while 2 * half < size:
        x = x.reshape(-1, 2, half, columns)
        a, b = x[:, 0], x[:, 1]
        b *= roots(2 * half, True)
        modulo(b)
        less = a + (P - b)
        a += b
        b[:] = less
        modulo(x)
        half *= 2
    x = x.reshape(2, half, columns)
    return x[0] + modulo(x[1] * roots(size, True))


def occurrences(ids: np.ndarray, size: int, blocks: int) -> np.ndarray:
    """Which blocks occur again at which distance: row d is for distance 2 * size + d.

    `ids` has at least five blocks more than are asked for.
    """
    ids = ids[: size * (blocks + 5)]
    spectrum = forward(ids.reshape(-1, size).T)
    # Two neighbouring blocks as one: the second is shifted by half the transform's size.
    pairs = np.empty((2 * size, blocks + 1), dtype=np.uint64)
    np.add(spectrum[:size, 2:-2], spectrum[:size, 3:-1], out=pairs[:size])
    np.add(spectrum[size:, 2:-2], P - spectrum[size:, 3:-1], out=pairs[size:])
    modulo(pairs)
    # The sum of (a - b)^2 is that of a^2 and b^2, less twice that of a * b.
    double = np.uint64(2 * pow(2 * size, -1, PRIME) % PRIME)
    mirror = modulo(spectrum[mirrored(2 * size), :blocks] * double)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(modulo(ids * ids))])
    squares = modulo(sums[size:] - sums[:-size])
    own = squares[: blocks * size : size]
    found = np.empty((2 * size, blocks), dtype=bool)
    for i in (0, 1):
        both = own + squares[(2 + i) * size : (2 + i + blocks) * size].reshape(-1, size).T
        both += 2 * P - backward(modulo(mirror * pairs[:, i : i + blocks]))
        # Both sums were below twice the prime.
        found[i * size : (i + 1) * size] = (both == P) | (both == 2 * P) | (both == 3 * P)
    return found


def in_a_row(found: np.ndarray) -> list[tuple[int, int, int]]:
    """Rows and column ranges (row, first, end) with IN_ROW or more hits side by side."""
    width = found.shape[1] - IN_ROW + 1
    if width < 1:
        return []
    full = found[:, :width].copy()
    for i in range(1, IN_ROW):
        full &= found[:, i : i + width]
    rows = np.flatnonzero(full.any(axis=1))
    if not len(rows):
        return []
    edges = np.diff(np.pad(full[rows], ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, first), (_, last) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return list(zip(rows[row].tolist(), first.tolist(), (last + IN_ROW - 1).tolist()))


class Found:
    """Runs (start, end, period) of smaller scales, to pass over multiples of their periods."""

    def __init__(self):
        self.runs: list[tuple[int, int, int]] = []
        self.settle()

    def settle(self) -> None:
        self.runs.sort()
        self.starts = np.array([r[0] for r in self.runs], dtype=np.int64)
        self.reach = np.maximum.accumulate(np.array([r[1] for r in self.runs], dtype=np.int64))

    def cover(self, start: int, end: int) -> bool:
        at = np.searchsorted(self.starts, start, side="right") - 1
        return at >= 0 and self.reach[at] >= end


def runs_of(ids: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) in texts that lie end to end, the longest first.

    Each text is followed by a number that occurs nowhere else, so no run crosses its
    end.
    """
    found = Found()
    n = len(ids)
    ids = np.concatenate([ids, np.arange(6 * n + 16) + ids.max(initial=0) + 1]).astype(np.uint64)
    ends = np.cumsum(lengths + 1)
    scale = 1
    while len(long := np.flatnonzero(lengths >= max(WORDS, PERIODS * scale))):
        words, size = int(ends[long[-1]]), max(1, scale // 2)
        blocks = -(-words // size)
        if scale == 1:
            hits = (ids[:words] == ids[1 : words + 1])[None, :]
        else:
            step = max(1, SLAB // size)
            slabs = [occurrences(ids[i * size :], size, min(step, blocks - i)) for i in range(0, blocks, step)]
            hits = np.concatenate(slabs, axis=1)
        for row, first, end in in_a_row(hits):
            period = scale + row
            if found.cover(first * size, end * size + period):
                continue
            low = max(0, (first - 1) * size)
            same = ids[low : (end + 1) * size] == ids[low + period : (end + 1) * size + period]
            edges = np.flatnonzero(np.diff(np.pad(same, 1).astype(np.int8)))
            for a, b in zip((edges[::2] + low).tolist(), (edges[1::2] + low + period).tolist()):
                if b - a >= max(WORDS, PERIODS * period) and not found.cover(a, b):
                    found.runs.append((a, b, period))
        found.settle()
        scale *= 2
    return found.runs


def search(texts: list[list[bytes]]) -> list[tuple[int, list[dict], str]]:
    """Number of words, runs, and words without repeats for each text."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    number = defaultdict(count().__next__)
    ids, lengths = [], np.array([len(texts[i]) for i in order], dtype=np.int64)
    for i in order:
        ids += map(number.__getitem__, texts[i])
        ids.append(next(number.default_factory.__self__))
    starts = np.cumsum(lengths + 1) - lengths - 1
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end, period in runs_of(np.array(ids, dtype=np.int64), lengths):
        at = int(np.searchsorted(starts, start, side="right")) - 1
        runs[order[at]].append((start - int(starts[at]), end - start, period))
    results = []
    for words, own in zip(texts, runs):
        kept = words
        if own:
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for start, length, period in own:
                change[start + period] += 1
                change[start + length] -= 1
            kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        spans = [{"start": s, "length": n, "period": q} for s, n, q in sorted(own, key=lambda r: (r[0], r[2]))]
        results.append((len(words), spans, b" ".join(kept).decode()))
    return results


def find_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `n_words`, `runs` and `collapsed` to each document.

    Words are parted by white space (space, and U+0009 to U+000D). A run is a longest
    stretch of words in which those one period apart are equal, with its smallest
    period; it has at least four periods and six words. `runs` lists (start, length,
    period) in words, by start, then period. `collapsed` joins by single spaces the
    words that are left when each run keeps its first period only.

    A null text counts as empty and has no words. Earlier columns of these three names
    are replaced; all others stay. Repeated rows give as many rows, and an empty table
    an empty result. Memory grows with the longest text.
    """
    kind = to_arrow_type(_parse_datatype_string(RESULT))

    @F.arrow_udf(RESULT)
    def search_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows, waiting, held = [], [], 0
            for text in batch:
                waiting.append(text.as_py().split())
                held += len(waiting[-1])
                if held > AT_ONCE:
                    rows += search(waiting)
                    waiting, held = [], 0
            rows += search(waiting)
            yield pa.array([dict(zip(("n_words", "runs", "collapsed"), row)) for row in rows], kind)
        give_back()

    kept = [c for c in docs.columns if c not in ("n_words", "runs", "collapsed")]
    result = search_texts(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    columns = [F.col(f"`{c}`") for c in kept]
    return docs.select(*columns, result.alias("_found_runs")).select(*columns, "_found_runs.*")


def run_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row for each result of `find_runs`: its longest run, and digests of all of them.

    The longest run is the one with the most words; of equals the first, then that with
    the smallest period. Documents without a run have nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("_longest", longest).select(
        F.col(id_col).alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
