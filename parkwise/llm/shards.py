"""Spread documents over shards of near equal bytes by sampled splitters.

A document's key is a digest of its text followed by one of its id. A sample of
keys, drawn in proportion to size, gives the quantiles that cut all keys into many
ranges. Cuts fall between texts, so equal texts share a range. A range that turns out
overfull is cut again, now also between ids, but the parts of one text stay together
unless the text alone is too much for a shard. The ranges, largest first, then each
go to the shard that has least.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize

#: Sampled keys for each range to be cut.
SAMPLED = 20
#: What a shard may hold, in shares of equal size, before a text in it is divided.
FULL = 1.02


def range_of(cuts: list[bytes]) -> Callable[[Column], Column]:
    """The number of cuts at or below a key: the range that holds it."""
    edges = np.array(cuts, dtype="S16")

    @F.pandas_udf("int")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(np.searchsorted(edges, np.array(keys.tolist(), dtype="S16"), side="right").astype(np.int32))

    return place


def sampled_cuts(rows: DataFrame, parts: Column, step: float, whole_texts: bool) -> list[bytes]:
    """Quantiles of the keys by size, about one for each `step` bytes.

    A key's chance is its size times SAMPLED over `step`; larger ones are always
    drawn and weigh what they hold, so the sample's size is bounded by that of the
    result. Its own digest decides for each key, so reruns draw the same.
    """
    unit = step / SAMPLED
    chance = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.filter(parts & (chance * unit < F.col("size"))).select("key", F.greatest(F.col("size").cast("double"), F.lit(unit)).alias("weight"))
    sample = drawn.toPandas().sort_values("key")
    at = (sample["weight"].cumsum() // step).to_numpy()
    keys = sample["key"].to_numpy()[1:][at[1:] > at[:-1]]
    return sorted({bytes(k[:8]) + bytes(8) if whole_texts else bytes(k) for k in keys})


def around_texts(cuts: list[bytes]) -> set[bytes]:
    """The cuts, and one before and after the text of each, so that no other text shares its ranges."""
    texts = {int.from_bytes(cut[:8]) for cut in cuts}
    edges = {t.to_bytes(8) + bytes(8) for text in texts for t in (text, text + 1) if t < 1 << 64}
    return edges | set(cuts)


def share_out(held: dict[int, int], text_of: dict[int, bytes], shards: int) -> dict[int, int]:
    """The shard of each range, given the ranges' bytes and the text of those that hold parts of one.

    Parts of a text stay together until their shard is overfull; then the largest text
    there is divided.
    """
    together = defaultdict(list)
    for part in sorted(held):
        together[text_of.get(part, part)].append(part)
    groups = list(together.values())
    most = FULL * sum(held.values()) / shards
    while True:
        filled, placed = [0] * shards, [[] for _ in range(shards)]
        for group in sorted(groups, key=lambda g: (-sum(held[part] for part in g), g)):
            shard = filled.index(min(filled))
            filled[shard] += sum(held[part] for part in group)
            placed[shard].append(group)
        divisible = [g for shard in range(shards) if filled[shard] > most for g in placed[shard] if len(g) > 1]
        if not divisible:
            return {part: shard for shard in range(shards) for group in placed[shard] for part in group}
        largest = max(divisible, key=lambda g: (sum(held[part] for part in g), g))
        groups.remove(largest)
        groups += [[part] for part in largest]


def assign_shards(
    docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", ranges_each: int = 64, rows_each: int = 1_000_000
) -> DataFrame:
    """One row for each document with its shard and its place there.

    Columns: doc_id, size (UTF-8 bytes of the text and one more), text_crc32, law
    (`bytes`: the shards' sizes are near equal), shard (from 0), slot (from 0
    without gaps in each shard), grown_shard (null: more shards move everything).
    Each range holds about one part in `ranges_each` of a shard, or `rows_each`
    documents of usual size if that is less. Equal texts share a shard, except for a
    text whose documents would overfill one.

    A null text has no bytes. Rows that repeat, and null ids, are placed like all
    others. Other columns are not read, whatever their names. An empty table gives
    an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.unhex(F.concat(*(F.lpad(F.hex(F.xxhash64(x)), 16, "0") for x in (text, F.col(id_col)))))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key")
    )
    rows = materialize(rows)
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    step = max(1.0, total / max(shards * ranges_each, n / rows_each))
    cuts = sampled_cuts(rows, F.lit(True), step, whole_texts=True)
    full = rows.groupBy(range_of(cuts)("key").alias("range")).agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > 2 * step).select("range")
    overfull = [r["range"] for r in full.collect()]  # at most half as many as ranges
    divided = set()
    if overfull:
        inside = F.array_contains(F.lit(overfull), range_of(cuts)("key"))
        finer = sampled_cuts(rows, inside, step, whole_texts=False)
        divided = {cut[:8] for cut in finer}
        cuts = sorted({*cuts, *around_texts(finer)})
    placed = rows.withColumn("range", range_of(cuts)("key"))
    held = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).orderBy("range").collect()  # one row for each range
    text_of = {i: cut[:8] for i, cut in enumerate(cuts, 1) if cut[:8] in divided}
    shard_of = share_out({r["range"]: r["bytes"] for r in held}, text_of, shards)
    before, places = [0] * shards, []
    for r in held:
        shard = shard_of[r["range"]]
        places.append((r["range"], shard, before[shard]))
        before[shard] += r["n"]
    places = docs.sparkSession.createDataFrame(places, "range int, shard int, before long")
    in_range = Window.partitionBy("range").orderBy("key", "doc_id")
    return placed.join(F.broadcast(places), "range").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("before") + F.row_number().over(in_range) - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def write_shards(docs: DataFrame, placed: DataFrame, folder: str, id_col: str = "doc_id") -> None:
    """Write each document below `folder`/shard=N/, in the order of its slots."""
    places = placed.select(F.col("doc_id").alias("_placed_id"), "shard", "slot")
    rows = docs.drop("shard", "slot").join(places, F.col(id_col).eqNullSafe(F.col("_placed_id"))).drop("_placed_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
