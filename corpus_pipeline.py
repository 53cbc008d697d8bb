"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage is a function of (spark, docs, folder); `folder` holds the lake's text
tables. All but the last return the columns of the documents they were given.
`run` writes each stage's result to the shared folder as Parquet and reads it again
for the next, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize
from parkwise.llm.byte_bpe import encode, read_ranks
from parkwise.llm.exact_copies import exact_copies
from parkwise.llm.jobs import VOCABULARY, read
from parkwise.llm.near_copies import near_copies
from parkwise.llm.quality import keep_good, train_quality
from parkwise.llm.sizes import if_small
from parkwise.llm.source_mix import mix_sources
from parkwise.session import scratch_dir


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in the column doc_id of `dropped`."""
    ids = materialize(dropped.select(F.col("doc_id").alias("_dropped_id")))
    return docs.join(if_small(ids), F.col("doc_id").eqNullSafe(F.col("_dropped_id")), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of bad quality."""
    return keep_good(docs, train_quality(docs, read(spark, folder, "labels")))


def one_of_equals(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the most characters."""
    return without(docs, exact_copies(docs).filter("not kept"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    return without(docs, near_copies(docs).filter("not kept"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words.

    Rows that share an id are all taken as often as the most taken of them.
    """
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies != 1")
    # The document is kept apart as one value, so none of its columns can clash.
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    taken = row.join(if_small(materialize(copies)), F.col("doc.doc_id").eqNullSafe(F.col("doc_id")), "left")
    times = F.coalesce("copies", F.lit(1))
    return taken.filter(times > 0).select("doc", F.explode(F.sequence(F.lit(1), times))).select("doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document: doc_id, source, ids."""
    tokens = read_ranks(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encode(docs.select("doc_id", "source", "text"), tokens).drop("text")


STAGES = [
    ("good quality", good_quality),
    ("one of equals", one_of_equals),
    ("one of near copies", one_of_near_copies),
    ("mixed sources", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` in `folder`."""
    docs, out = read(spark, folder, "documents"), scratch_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage={i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
