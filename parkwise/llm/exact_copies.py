"""Exact copies by deterministic block naming.

White space is taken out of each text and the rest is cut into blocks of a fixed
number of bytes. One distributed sort puts equal blocks next to each other, and
each distinct block gets its place in that order as an integer name. Adjacent
names are then paired and the pairs named in the same way, until a document has
one name. Equal names mean equal texts: names are given by comparing content, so
two different texts never share one.

Rows are spread by the block's digest and then by document, so the copies of one
text lie in many tasks however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize

WHITE_SPACE = b" \t\n\v\f\r"
DOC = ["doc_id", "n_chars", "sha", "n_blocks"]


def cut_blocks(block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (doc_id, n_chars, body) become one row for each block of the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                rows, places, counts, shas, blocks = [], [], [], [], []
                for row, body in enumerate(batch.column("body")):
                    text = body.as_py().translate(None, WHITE_SPACE)
                    sha, n = hashlib.sha256(text).digest(), max(1, -(-len(text) // block_bytes))
                    for place in range(n):
                        rows.append(row)
                        places.append(place)
                        counts.append(n)
                        shas.append(sha)
                        blocks.append(text[place * block_bytes : (place + 1) * block_bytes])
                of = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(of),
                        batch.column("n_chars").take(of),
                        pa.array(shas, pa.binary()),
                        pa.array(counts, pa.int64()),
                        pa.array(places, pa.int64()),
                        pa.array(blocks, pa.binary()),
                    ],
                    names=[*DOC, "pos", "block"],
                )

    return cut


def number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct blocks of one sorted partition from 1.

    A last row without a document tells how many there were, and the first and
    the last of them, so that the numbers of all partitions can be joined up.
    """
    task, seen, first, last = TaskContext.get().partitionId(), 0, None, None
    names = [*DOC, "pos", "task", "number", "first", "last"]
    types = None
    for batch in batches:
        if not batch.num_rows:
            continue
        block, n = batch.column("block"), batch.num_rows
        new = np.ones(n, dtype=np.int64)
        new[1:] = pc.not_equal(block.slice(1), block.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        head = block[0].as_py()
        new[0] = seen == 0 or head != last
        first = head if seen == 0 else first
        number = seen + np.cumsum(new)
        seen, last = int(number[-1]), block[n - 1].as_py()
        kept = [batch.column(c) for c in [*DOC, "pos"]]
        types = [c.type for c in kept]
        none = pa.nulls(n, pa.binary())
        yield pa.RecordBatch.from_arrays([*kept, pa.array(np.full(n, task)), pa.array(number), none, none], names=names)
    if seen:
        ends = [pa.array([x], t) for x, t in ((task, pa.int64()), (seen, pa.int64()), (first, pa.binary()), (last, pa.binary()))]
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in types), *ends], names=names)


def name_blocks(blocks: DataFrame) -> DataFrame:
    """Give equal blocks one integer, their place among all distinct blocks."""
    doc_id = blocks.schema["doc_id"].dataType.simpleString()
    # Sorting by the digest first spreads blocks evenly, whatever they start with.
    keyed = blocks.withColumn("digest", F.xxhash64("block"))
    order = keyed.repartitionByRange("digest", "doc_id", "pos").sortWithinPartitions("digest", "block", "doc_id", "pos")
    numbered = materialize(
        order.drop("digest").mapInArrow(
            number_runs,
            f"doc_id {doc_id}, n_chars long, sha binary, n_blocks long, pos long, task long, number long, first binary, last binary",
        )
    )
    # One row for each partition of the sort.
    by_task = Window.orderBy("task")
    ends = numbered.filter("first is not null").withColumn(
        "joined", F.coalesce(F.lag("last").over(by_task) == F.col("first"), F.lit(False)).cast("long")
    )
    before = ends.select(
        "task",
        (
            F.sum(F.col("number") - F.col("joined")).over(by_task.rowsBetween(Window.unboundedPreceding, 0)) - F.col("number")
        ).alias("before"),
    )
    return (
        numbered.filter("first is null")
        .join(F.broadcast(before), "task")
        .select(*DOC, "pos", (F.col("before") + F.col("number")).alias("name"))
    )


def pair_names(named: DataFrame) -> DataFrame:
    """Put each document's adjacent names together as the next round's blocks."""

    def side(odd: int) -> F.Column:
        name = F.max(F.when(F.col("pos") % 2 == odd, F.col("name")))
        return F.unhex(F.lpad(F.hex(F.coalesce(name, F.lit(0))), 16, "0"))

    return named.groupBy(*DOC, F.floor(F.col("pos") / 2).alias("half")).agg(F.concat(side(0), side(1)).alias("block")).withColumnRenamed("half", "pos")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8192) -> DataFrame:
    """One row for each document with the document that stands for its text.

    Texts are equal when they are the same after all white space (space, and
    U+0009 to U+000D) is deleted. Of equal texts the one with the most code
    points stays, then the smallest id. Columns: doc_id, keep_id, group_size,
    kept, text_sha256 (of the text without white space).

    A null text counts as empty; all empty texts are equal. Rows that repeat both
    id and text give one row. A null id is an id like any other, and is the
    smallest. Other columns are not read, whatever their names. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.char_length(text).cast("long").alias("n_chars"), text.cast("binary").alias("body"))
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    named = name_blocks(
        rows.mapInArrow(cut_blocks(block_bytes), f"doc_id {doc_id}, n_chars long, sha binary, n_blocks long, pos long, block binary")
    )
    most = named.agg(F.max("n_blocks")).first()[0] or 1
    done, width = named.filter("n_blocks = 1"), 1
    while width < most:
        named, width = name_blocks(pair_names(named.filter(F.col("n_blocks") > width))), width * 2
        done = done.unionByName(named.filter((F.col("n_blocks") > width // 2) & (F.col("n_blocks") <= width)))
    # Documents with as many blocks were named in the same round, so their names compare.
    done = done.select(*DOC, "name").distinct()
    groups = (
        done.groupBy("n_blocks", "name")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("n_chars"), "doc_id")).alias("best"))
        .filter("group_size > 1")
        .select("n_blocks", "name", "group_size", F.col("best.doc_id").alias("best_id"))
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return done.join(groups, ["n_blocks", "name"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
