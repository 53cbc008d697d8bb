"""Near copies by SuperMinHash signatures, banding, verification and union-find.

Each shingle of a document ranks all places of the signature in a random order and
offers place number j in that order the value j plus a random fraction; the least
offer stays. A place's values agree between two documents with the probability of
their Jaccard similarity, and vary less than with independent hashes, since one
shingle never offers the same rank twice. Once every place holds less than j, the
offers of rank j and later can't win, and the rest is skipped.

Signatures are cut into bands. Documents with equal sets are one from there on.
Documents that agree in a band are tied to the first of them, so any two that agree
once are in one group, whichever document is first. In a group the full
shingle sets decide: blocks of documents are compared at once by multiplying their
tables of shingles, and only as many links leave a task as hold its documents
together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize
from parkwise.llm.components import components
from parkwise.llm.memory import give_back
from parkwise.llm.sizes import if_small

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
#: Columns of a table of shingles that are multiplied at once.
SLAB = 4096
#: Words whose digests a worker remembers.
REMEMBERED = 100_000


class WordDigests(dict):
    """64-bit digest of a word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        digest = xxhash.xxh64_intdigest(word)
        if len(word) < 100:
            self[word] = digest
        return digest


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of the splitmix64 generator)."""
    x = x + MIX[0]
    x = (x ^ (x >> np.uint64(30))) * MIX[1]
    x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, width: int, digests: WordDigests) -> np.ndarray:
    """Sorted distinct 64-bit digests of a text's shingles of `width` words."""
    words = text.lower().split()  # on bytes both know ASCII only
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(digests.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - width + 1)
    rolled = np.full(n, np.uint64(min(len(words), width)))
    for i in range(min(len(words), width)):
        rolled = scramble(rolled ^ each[i : i + n])
    return np.unique(rolled)


def signature(items: np.ndarray, places: int) -> np.ndarray:
    """SuperMinHash of a set of digests; `places` is a prime number.

    An item's order of the places is start + j * step, which meets every place
    once. Values hold the rank in the upper and the fraction in the lower 32 bits.
    """
    least = np.full(places, np.iinfo(np.uint64).max)
    seed = scramble(items)
    high = np.uint64(32)
    start, step = seed % np.uint64(places), (seed >> high) % np.uint64(places - 1) + np.uint64(1)
    at_once = max(1, 4096 // len(items))  # ranks, since small sets need many
    for first in range(0, places, at_once):
        rank = np.arange(first, min(places, first + at_once), dtype=np.uint64)[:, None]
        offer = (rank << high) | (scramble(seed ^ scramble(rank)) >> high)
        np.minimum.at(least, ((start + rank * step) % np.uint64(places)).astype(np.intp).ravel(), offer.ravel())
        if least.max() >> high <= rank[-1, 0]:
            break
    return least


def prime_from(n: int) -> int:
    while any(n % i == 0 for i in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def sign(width: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (doc_id, body) become (doc_id, n_shingles, set digests, band digests)."""
    places = prime_from(bands * rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = WordDigests()
        for batch in batches:
            sizes, sets, keys = [], [], []
            for body in batch.column("body"):
                items = shingles(body.as_py(), width, digests)
                sizes.append(len(items))
                sets.append(xxhash.xxh128_digest(items.tobytes()))
                if len(items):
                    key = np.arange(bands, dtype=np.uint64)
                    for row in signature(items, places)[: bands * rows].reshape(rows, bands):
                        key = scramble(key ^ row)
                    keys.append(key.view(np.int64))
                else:
                    keys.append(np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )
        give_back()

    return run


def shingle_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows with a `body` have the text's whole set, `items`, instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = WordDigests()
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                sets = [shingles(body.as_py(), width, digests).view(np.int64) for body in batch.column("body")]
                others = [name for name in batch.schema.names if name != "body"]
                yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(sets, pa.list_(pa.int64()))], names=[*others, "items"])
        give_back()

    return run


def links_in_block(percent: int) -> Callable[[pa.Table], pa.Table]:
    """From rows (doc_id, items) the links (u, v) that hold similar documents together."""

    def run(block: pa.Table) -> pa.Table:
        ids, sets = block.column("doc_id").to_numpy(), block.column("items").combine_chunks()
        n, sizes = len(ids), np.diff(sets.offsets.to_numpy())
        _, column, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(n), sizes)
        # Shingles of one document add nothing; the others are counted SLAB at a time.
        column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((n, n), dtype=np.float32)
        for start in range(0, int((times > 1).sum()), SLAB):
            a, b = np.searchsorted(column, (start, start + SLAB))
            table = np.zeros((n, SLAB), dtype=np.float32)
            table[row[a:b], column[a:b] - start] = 1
            both += table @ table.T
        linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
        links, open_ = [], np.ones(n, dtype=bool)
        for i in range(n):
            # Walk through everything that hangs together with this document.
            todo, open_[i] = [i] if open_[i] else [], False
            while todo:
                near = np.flatnonzero(linked[todo.pop()] & open_)
                open_[near] = False
                links += [(ids[i], ids[j]) for j in near]
                todo += near.tolist()
        return pa.table({"u": pa.array([x[0] for x in links], pa.int64()), "v": pa.array([x[1] for x in links], pa.int64())})

    return run


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 75,
    bands: int = 40,
    rows: int = 4,
    compared: int = 250,
    compared_shingles: int = 5_000_000,
) -> DataFrame:
    """One row for each document with the group of near copies it belongs to.

    Words are parted by white space (space, and U+0009 to U+000D); A to Z count as
    lower case. A document's set are its distinct shingles of `width` words, or the
    whole sequence if it has fewer. Documents are linked when their sets have at
    least `percent` per cent of their union in common, and groups are what links
    connect. Columns: doc_id, n_shingles, component_id (the group's smallest id),
    kept (true for that document).

    Groups of more than `compared` candidates, or `compared_shingles` shingles in all,
    are compared in parts of about that size. A pair at the limit of 75 per cent is
    missed with a chance of 1 in 4 million with the given bands. A text that is null or
    has no words is linked with nothing. Ids are whole numbers. Rows that repeat an id
    and its set give one row, and rows with the same id and other texts share their
    group. Rows with a null id are in no group and give component_id null. Other columns
    are not read, whatever their names. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    signed = materialize(
        texts.mapInArrow(sign(width, bands, rows), "doc_id long, n_shingles long, set_key binary, bands array<long>")
    )
    # Documents with equal sets are one from here on: the smallest id stands for all.
    linked = signed.filter("n_shingles > 0 and doc_id is not null")
    firsts = linked.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    equal = materialize(linked.select("doc_id", "set_key").join(firsts.filter("n > 1"), "set_key").select("doc_id", "first").distinct())
    alone = linked.join(equal.filter("doc_id != first").select("doc_id"), "doc_id", "left_anti")
    banded = alone.select("doc_id", F.posexplode("bands").alias("band", "key"))
    heads = banded.groupBy("band", "key").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    met = banded.join(heads, ["band", "key"]).filter("doc_id != head")
    groups = components(met.select(F.col("doc_id").alias("u"), F.col("head").alias("v"))).toDF("doc_id", "group")

    # Deal each group out in parts, and let every two parts meet in a task.
    held = signed.select("doc_id", "n_shingles").join(if_small(groups), "doc_id").groupBy("group")
    parts = held.agg(F.ceil(F.greatest(F.count(F.lit(1)) / compared, F.sum("n_shingles") / compared_shingles)).cast("int").alias("parts"))
    dealt = materialize(groups.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")))
    sets = (
        texts.join(if_small(dealt), "doc_id")
        .select("doc_id", "body", "group", "parts", "part")
        .mapInArrow(shingle_sets(width), "doc_id long, group long, parts int, part int, items array<long>")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    met_parts = sets.select("doc_id", "group", "part", "items", other.alias("other")).select(
        "doc_id", "items", "group", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")
    )
    # Stored, so that no task runs this and the union-find side by side.
    links = materialize(met_parts.groupBy("group", "a", "b").applyInArrow(links_in_block(percent), "u long, v long"))
    all_links = links.unionByName(equal.select(F.col("doc_id").alias("u"), F.col("first").alias("v")))
    found = components(all_links).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .distinct()
        .join(found, "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )
