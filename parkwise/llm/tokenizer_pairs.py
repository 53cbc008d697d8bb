"""Align the tokens of two tokenizers, and count which of them end together.

Both tokenizers cut the same bytes. Places where both have a border part a text into
groups of tokens that stand for each other, and at the end of each group one token of
either kind is linked to one of the other. The links of the whole corpus tell how the
vocabularies correspond.

Many documents have the same text. They are brought together by shuffling whole texts,
each distinct text is encoded and aligned once, and its links count as often as it
occurs. What was measured then goes back to the documents by a digest of the text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize
from parkwise.llm.byte_bpe import PATTERN
from parkwise.llm.memory import give_back
from parkwise.session import scratch_dir

#: Characters encoded at once; longer texts go alone.
AT_ONCE = 1 << 18
#: What is known of a text by itself, and what takes the whole corpus.
MEASURES, COUNTS = ["n_a", "n_b", "n_groups", "n_links"], ["n_best", "count_sum"]


def letters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes.

    Printable ones stand for themselves, all others for U+0100 onwards.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_tokens(vocabulary: dict) -> list[bytes]:
    """The tokens of a byte-level BPE file by id, without special ones.

    Ids must follow the order of the merges, as ranks do.
    """
    known, byte = vocabulary["model"]["vocab"], letters()
    special = {token["id"] for token in vocabulary["added_tokens"]}
    tokens = [bytes(map(byte.__getitem__, token)) for token, i in sorted(known.items(), key=lambda x: x[1]) if i not in special]
    merges = [known["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in vocabulary["model"]["merges"]]
    if merges != list(range(len(byte), len(tokens))):
        raise ValueError("the ids of the vocabulary do not follow its merges")
    return tokens


class Aligner:
    """Encodes texts with a byte-level BPE (A) and a sentence-piece model (B)."""

    def __init__(self, tokens: list[bytes], pieces: bytes):
        self.a_bytes = tokens
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [self.piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.sizes = [np.array([len(t) for t in tokens], dtype=np.int64) for tokens in (self.a_bytes, self.b_bytes)]
        # Ids as they are written: in a group of A or at its end, then the same for B.
        self.written = [f"{i}{mark}" for n, marks in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for i in range(n) for mark in marks]

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """For each text: token counts, groups, links, digest of the groups, pairs, their times."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a, data = self.a.encode_ordinary(" " + text), b" " + text.encode()
            if not text or b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
                yield 0, 0, 0, 0, "", (), ()
                continue
            a, b = np.array(a), np.array(b)
            a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
            # Every token has bytes, so a border belongs to one token on either side.
            a_at = np.flatnonzero(np.isin(a_ends, b_ends, assume_unique=True))
            b_at = np.searchsorted(b_ends, a_ends[a_at])
            pairs, times = np.unique(a[a_at] * len(self.b_bytes) + b[b_at], return_counts=True)
            digest = hashlib.sha256(self.groups(a, b, a_at, b_at).encode()).hexdigest()
            yield len(a), len(b), len(a_at), len(a_at), digest, pairs, times

    def groups(self, a: np.ndarray, b: np.ndarray, a_at: np.ndarray, b_at: np.ndarray) -> str:
        """Ids as a1,a2|b1;a3|b2,b3 for groups that end at `a_at` and `b_at`."""
        line = np.empty(len(a) + len(b), dtype=np.int64)
        before_a = np.repeat(np.append(0, b_at[:-1] + 1), np.diff(a_at, prepend=-1))
        before_b = np.repeat(a_at + 1, np.diff(b_at, prepend=-1))
        a, b = 2 * a, 2 * (b + len(self.a_bytes))
        a[a_at] += 1
        b[b_at] += 1
        line[np.arange(len(a)) + before_a] = a
        line[np.arange(len(b)) + before_b] = b
        return "".join(map(self.written.__getitem__, line.tolist()))[:-1]


def read_tokenizers(folder: str, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> tuple[list[bytes], bytes]:
    """The two vocabularies, read where the job is started and sent to the tasks from there."""
    with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
        return byte_tokens(json.load(a)), b.read()


def align_texts(texts: DataFrame, vocabularies: tuple[list[bytes], bytes]) -> DataFrame:
    """Encode and align each row (text_key, copies, text) once.

    Instead of the text come its measures, a digest of its groups, and its distinct
    links: `pairs` holds A ids times B's number of ids plus B ids, `times` how often
    each occurs in the text.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabularies)
    kinds = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = ["text_key", "copies", *MEASURES, "groups_sha256", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            part = np.cumsum([0, *pa.compute.utf8_length(batch.column("text")).to_pylist()]) // AT_ONCE
            cuts = [*np.flatnonzero(np.diff(part[:-1], prepend=-1)).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                rows = batch.slice(start, end - start)
                found = zip(*aligner.align(rows.column("text").to_pylist()))
                columns = [pa.array(list(values), kind) for values, kind in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays([rows.column("text_key"), rows.column("copies"), *columns], names=names)
        del aligner
        give_back()

    measures = ", ".join(f"{m} long" for m in MEASURES)
    return texts.mapInArrow(run, f"text_key binary, copies long, {measures}, groups_sha256 string, pairs array<long>, times array<int>")


def links_of(aligned: DataFrame) -> DataFrame:
    """One row for each distinct link of each distinct text."""
    link = F.explode(F.arrays_zip("pairs", "times"))
    return aligned.select("text_key", "copies", link.alias("link")).select("text_key", "copies", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))


def count_links(aligned: DataFrame, b_ids: int) -> DataFrame:
    """How often each pair of ids is linked in the corpus: a_id, b_id, n, best, pair.

    `best` says that no other A id is linked more often to the same B id.
    """
    counts = materialize(links_of(aligned).groupBy("pair").agg(F.sum(F.col("times") * F.col("copies")).alias("n")))
    b_id = F.pmod("pair", F.lit(b_ids))
    most = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("most"))  # one row for each B id at most
    return counts.withColumn("b_id", b_id).join(F.broadcast(most), "b_id").select(
        F.floor(F.col("pair") / b_ids).cast("int").alias("a_id"), F.col("b_id").cast("int").alias("b_id"), "n", (F.col("n") == F.col("most")).alias("best"), "pair"
    )


def threshold(counts: DataFrame, most: int) -> int:
    """The least power of two that at most `most` rows reach with their `n`."""
    power = F.length(F.bin("n")) - 1
    held, least = 0, 62
    for row in counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():  # 63 rows at most
        held += row["count"]
        if held > most:
            break
        least = row["power"]
    return 1 << least


def align_tokenizers(
    docs: DataFrame, vocabularies: tuple[list[bytes], bytes], id_col: str = "doc_id", text_col: str = "text", shared_pairs: int = 500_000, shared_texts: int = 1000
) -> DataFrame:
    """Measure for each document how the tokens of two tokenizers correspond.

    A is a byte-level BPE that gets a space before the text, B a sentence-piece model
    that adds one itself. Special tokens are ordinary text. Columns: doc_id, n_a and n_b
    (tokens), n_groups (stretches between places where tokens of both end), n_links
    (pairs of an A and a B token that end together), n_best (links of which no other
    A id is linked more often to the same B id in all documents), count_sum (what the links'
    pairs of ids count in all documents, summed up), groups_sha256 (digest of the ids as
    `a1,a2|b1;a3|b2,b3`).

    Texts that are null or empty, or that a tokenizer does not keep byte by byte, have
    no tokens: zeros, and an empty digest. Repeated rows count and are returned as
    often as they stand there. Other columns are not read, whatever their names. An
    empty table gives an empty result.

    The counts of the `shared_pairs` most frequent pairs, and the results of the
    `shared_texts` most frequent texts, are sent to all tasks; the rest is joined by
    shuffles. So neither a frequent pair nor a text with many copies meets in one task.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    key = F.unhex(F.sha2(text, 256))
    rows = materialize(docs.select(F.col(id_col).alias("doc_id"), key.alias("text_key")))
    distinct = docs.select(text.alias("text")).filter("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    out = scratch_dir(spark, "aligned")
    align_texts(distinct.select(F.unhex(F.sha2("text", 256)).alias("text_key"), "copies", "text"), vocabularies).write.option("compression", "zstd").parquet(out)
    aligned = spark.read.parquet(out)

    b_ids = sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1]).get_piece_size()
    counts = materialize(count_links(aligned, b_ids).select("pair", "n", "best"))
    least = threshold(counts, shared_pairs)
    links, often, seldom = links_of(aligned), F.broadcast(counts.filter(F.col("n") >= least)), counts.filter(F.col("n") < least)
    counted = links.join(often, "pair")
    if not seldom.isEmpty():
        counted = counted.unionByName(links.join(often, "pair", "left_anti").join(seldom, "pair"))
    sums = counted.groupBy("text_key").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    measured = materialize(aligned.drop("pairs", "times").join(sums, "text_key", "left"))

    # Fewer than `shared_texts` texts can have more than this share of all rows each.
    copied = F.col("copies") * shared_texts > rows.count()
    hot = F.broadcast(measured.filter(copied))
    found = rows.join(hot, "text_key").unionByName(rows.join(hot, "text_key", "left_anti").join(measured.filter(~copied), "text_key", "left"), allowMissingColumns=True)
    return found.select("doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES + COUNTS], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
