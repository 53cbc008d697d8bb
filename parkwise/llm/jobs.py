"""Jobs over a folder with the text tables; each returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwise.llm.byte_bpe import decode, encode, read_ranks
from parkwise.llm.class_lm import score_with_classes
from parkwise.llm.exact_copies import exact_copies
from parkwise.llm.licences import find_notices
from parkwise.llm.near_copies import near_copies
from parkwise.llm.neighbours import nearest_neighbours
from parkwise.llm.personal_data import find_personal_data, span_report
from parkwise.llm.quality import judge_quality, train_quality
from parkwise.llm.shards import assign_shards
from parkwise.llm.source_mix import mix_sources
from parkwise.llm.tokenizer_pairs import align_tokenizers, read_tokenizers
from parkwise.llm.url_rules import Rule, judge_urls

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(read(spark, folder, "pages"), URL_RULES)


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    return nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes into a mix with weighted sources."""
    return mix_sources(read(spark, folder, "documents"))


def run_class_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a class-based model of six sevenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return score_with_classes(read(spark, folder, "documents"), held_out)


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text."""
    return exact_copies(read(spark, folder, "documents"))


def run_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all texts and decode them again; returns digests of both.

    The vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    tokens = read_ranks(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = encode(read(spark, folder, "documents").select("doc_id", "text"), tokens).drop("text")
    return decode(encoded, tokens).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents over eight shards of near equal bytes."""
    return assign_shards(read(spark, folder, "documents"), shards=8)


def run_licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, with typing errors or without."""
    found = find_notices(read(spark, folder, "documents").select("doc_id", "text"))
    every = F.concat("exact", "fuzzy")

    def labels(spans: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(F.transform("exact", lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform("exact", lambda s: s["first_word"])).alias("last_word"),
        labels(F.col("exact")).alias("base_labels"),
        labels(every).alias("labels"),
        # Every error takes a tenth off; the best notice counts.
        F.coalesce(F.array_max(F.transform(every, lambda s: 1 - s["errors"] / 10)), F.lit(0.0)).alias("score"),
        F.col("fuzzy").alias("notices"),
    )


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents."""
    docs = read(spark, folder, "documents")
    return judge_quality(docs, train_quality(docs, read(spark, folder, "labels")))


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document."""
    return near_copies(read(spark, folder, "documents"))


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    return align_tokenizers(read(spark, folder, "documents"), read_tokenizers(os.environ["TOKENIZER_DIR"]))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document names addresses, numbers and cards of people."""
    return span_report(find_personal_data(read(spark, folder, "documents")))
