"""Find personal data by its form, and learn from its surroundings to find more.

Addresses, numbers and cards of a known form are the seeds. The words around them are
lexical patterns, such as "call me at _". In the graph of patterns and the values that
fill them, a pattern is as good as the share of its places that hold known values, and
a value as good as its best pattern. Both are scored in turns, so values that good
patterns discover lead to further patterns. In the end, whatever looks like an
identifier and stands in a good pattern is reported too, though its form is unknown.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize
from parkwise.llm.memory import give_back
from parkwise.llm.near_copies import WordDigests, scramble
from parkwise.llm.sizes import if_small
from parkwise.session import scratch_dir

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A search that fails at the first digit of a row would fail at the others as well.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words that may name a person or an account, and what is not part of such a name.
TELLING, AROUND = re.compile(r"[0-9@]"), ".,;:!?()[]{}<>\"'`*_|/\\"
#: Characters of a value that a pattern may discover.
SHORTEST = 5
#: Bits of the table that tells which patterns are worth counting.
BITS = 1 << 26
LEFT, BOTH = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)

SLOTS = "array<struct<start: int, end: int, kind: int, value: long, patterns: array<long>>>"
SPANS = "array<struct<start: int, kind: int, end: int>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of name@host.domain, from the left; each part of the text is read once."""
    low, at = 0, text.find("@")
    while at >= 0:
        name = text[low:at]
        start = len(name.rstrip(LOCAL)) + low
        host = DOMAIN.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        low = host.end() if host else at + 1
        at = text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def fits_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) < 3 or len(value) == 3 and int(value) <= 255


def by_form(text: str) -> list[tuple[int, int, int]]:
    """All (start, kind, end) with a known form, in order; kinds as numbered in KINDS."""
    if not TELLING.search(text):
        return []
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(map(fits_byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def patterns_around(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Digests of the patterns of places that take the words `first` to `last`.

    A place has three: the word before it, the two before it, and the words on either
    side. The last is only for places of one word, and else repeats the first.
    """
    framed = np.concatenate([np.zeros(2, np.uint64), words, np.ones(1, np.uint64)])
    left = scramble(framed[first + 1] ^ LEFT)
    sides = scramble(scramble(framed[first + 1] ^ BOTH) ^ framed[last + 3 - (last == len(words))])
    return np.stack([left, scramble(left ^ framed[first]), np.where(first == last, sides, left)], axis=1)


def places(text: str, found: list[tuple[int, int, int]], digests: WordDigests) -> list[dict]:
    """Where known values stand, and other words that may be such values, with patterns."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    solid = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(np.diff(np.pad(solid, 1).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    words = np.fromiter(map(digests.__getitem__, text.encode().lower().split()), np.uint64, len(starts))
    telling = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64))
    spans = [(start, end, kind) for start, kind, end in found]
    taken = np.zeros(len(starts) + 1, dtype=bool)
    for start, _, end in found:
        taken[np.searchsorted(starts, start, "right") - 1 : np.searchsorted(starts, end)] = True
    for i in np.unique(np.searchsorted(starts, telling, "right") - 1).tolist():
        word = text[starts[i] : ends[i]]
        value = word.strip(AROUND)
        if not taken[i] and len(value) >= SHORTEST and TELLING.search(value):
            start = int(starts[i]) + word.index(value)
            spans.append((start, start + len(value), -1))
    if not spans:
        return []
    at = np.array([s[:2] for s in spans])
    first, last = np.searchsorted(starts, at[:, 0], "right") - 1, np.searchsorted(starts, at[:, 1] - 1, "right") - 1
    around = patterns_around(words, first, last).view(np.int64).tolist()
    values = [np.uint64(digests[text[start:end].lower().encode()]).astype(np.int64) for start, end, _ in spans]
    return [{"start": s, "end": e, "kind": k, "value": v, "patterns": [*dict.fromkeys(p)]} for (s, e, k), v, p in zip(spans, values, around)]


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (row, doc_id, text) become (row, doc_id, base, places)."""
    digests = WordDigests()
    kinds = [pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")])), pa.list_(pa.struct([*((n, pa.int32()) for n in ("start", "end", "kind")), ("value", pa.int64()), ("patterns", pa.list_(pa.int64()))]))]
    for batch in batches:
        base = [by_form(text.as_py()) for text in batch.column("text")]
        near = [places(text.as_py(), found, digests) if TELLING.search(text.as_py()) else [] for text, found in zip(batch.column("text"), base)]
        spans = [[dict(zip(("start", "kind", "end"), s)) for s in found] for found in base]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(spans, kinds[0]), pa.array(near, kinds[1])], names=["row", "doc_id", "base", "places"])
    give_back()


def count_patterns(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often patterns stand in the texts, whatever fills them.

    `wanted` is a table of bits; patterns whose bit is not set are passed over.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = WordDigests()
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch.column("text"):
                words = text.as_py().lower().split()
                each = np.arange(len(words))
                around = patterns_around(np.fromiter(map(digests.__getitem__, words), np.uint64, len(words)), each, each).ravel()
                bit = around % np.uint64(BITS)
                found.append(around[(wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1])
            pattern, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pattern.view(np.int64)), pa.array(n)], names=["pattern", "total"])
        give_back()

    return run


def bit_table(patterns: DataFrame) -> np.ndarray:
    """BITS bits, set for the given patterns; its size does not depend on their number."""
    bit = F.col("pattern").bitwiseAND(F.lit(BITS - 1))
    bits = F.bit_or(F.pow(F.lit(2), bit % 8).cast("int"))
    rows = patterns.groupBy(F.floor(bit / 8).alias("byte")).agg(bits.alias("bits")).toArrow()
    table = np.zeros(BITS // 8, dtype=np.uint8)
    table[rows.column("byte").to_numpy()] = rows.column("bits").to_numpy()
    return table


def learn_patterns(stored: DataFrame, texts: DataFrame, rounds: int, precision: float, support: int) -> DataFrame | None:
    """Good patterns: pattern, kind, score. None if there are none.

    `stored` has the places that `search` found, `texts` the column text.
    """
    place = stored.select(F.explode("places").alias("p")).select("p.value", "p.kind", F.explode("p.patterns").alias("pattern"))
    edges = place.groupBy("pattern", "value").agg(F.max("kind").alias("kind"), F.count(F.lit(1)).alias("n"))
    edges = materialize(edges)
    frequent = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("values")).filter(F.col("values") >= support).select("pattern")
    frequent = materialize(frequent)
    if frequent.isEmpty():
        return None
    totals = texts.mapInArrow(count_patterns(bit_table(frequent)), "pattern long, total long").groupBy("pattern").agg(F.sum("total").alias("total"))
    totals = materialize(frequent.join(totals, "pattern"))
    edges = materialize(edges.join(if_small(frequent), "pattern"))
    seeds = edges.filter("kind >= 0").groupBy("value").agg(F.max("kind").alias("kind")).withColumn("trust", F.lit(1.0))
    known, good = materialize(seeds), None
    for _ in range(rounds):
        scored = edges.drop("kind").join(if_small(known), "value").groupBy("pattern", "kind").agg(F.sum(F.col("trust") * F.col("n")).alias("hits"), F.sum("trust").alias("values"))
        score = F.least(F.lit(1.0), F.col("hits") / F.col("total"))
        good = materialize(scored.join(totals, "pattern").withColumn("score", score).filter((F.col("score") >= precision) & (F.col("values") >= support)).select("pattern", "kind", "score"))
        if good.isEmpty():
            return None
        best = F.max(F.struct("score", -F.col("kind")))
        discovered = edges.filter("kind < 0").select("pattern", "value").join(if_small(good), "pattern").groupBy("value").agg(best.alias("best"))
        known = materialize(seeds.unionByName(discovered.select("value", (-F.col("best.col2")).alias("kind"), F.col("best.score").alias("trust"))))
    return good


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3, precision: float = 0.5, support: int = 5) -> DataFrame:
    """Personal data in each text: doc_id, `base` by its form, `found` by its surroundings.

    Both are arrays of (start, kind, end) in code points, the end exclusive, in order;
    kinds are numbers of KINDS. Spans of one kind do not overlap. `found` holds words
    with a digit or an @ that are no part of `base`; each has the kind that its pattern
    mostly surrounds.

    A pattern counts if at least a share of `precision` of all its places, and `support`
    different values, are known or were discovered before. There are `rounds` rounds.

    A null text counts as empty and has no spans. Repeated rows and null ids give as
    many rows. Other columns are not read, whatever their names. An empty table gives
    an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"))
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    out = scratch_dir(docs.sparkSession, "personal_data")
    rows.mapInArrow(search, f"row long, doc_id {doc_id}, base {SPANS}, places {SLOTS}").write.parquet(out)
    stored = docs.sparkSession.read.parquet(out)
    good = learn_patterns(stored, docs.select(text.cast("binary").alias("text")), rounds, precision, support)
    nothing = F.array().cast(SPANS)
    if good is None:
        return stored.select("doc_id", "base", nothing.alias("found"))
    place = stored.select("row", F.explode("places").alias("p")).filter("p.kind < 0").select("row", "p.start", "p.end", F.explode("p.patterns").alias("pattern"))
    best = F.max(F.struct("score", -F.col("kind"))).alias("best")
    spans = place.join(if_small(good), "pattern").groupBy("row", "start", "end").agg(best)
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", (-F.col("best.col2")).alias("kind"), "end"))).alias("found"))
    return stored.join(spans, "row", "left").select("doc_id", "base", F.coalesce("found", nothing).alias("found"))


def span_report(found: DataFrame) -> DataFrame:
    """Counts and digests of `find_personal_data`'s result, spans written kind:start:end."""
    names = F.array(*map(F.lit, KINDS))

    def written(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def number_of(kind: int) -> F.Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [number_of(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.sort_array(F.concat("base", "found"))).alias("spans")
    )
