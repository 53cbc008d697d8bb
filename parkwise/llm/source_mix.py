"""Mix the sources of a corpus to target weights by entropy balancing.

Among all document rates that give each source its target number of words, entropy
balancing takes those that are nearest to one (in relative entropy). They have the
form exp(tilt * size) with one tilt for each source, up to the highest rate allowed.
The tilts solve a convex dual problem; Newton steps find them, each a grouped sum
over the counts of documents by source and size. Rates are then rounded to whole
copies so that what is rounded off one document carries over to the next.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize
from parkwise.llm.sizes import if_small

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add to (source, source_size) each source's number and its target.

    Sources in code point order, null last, take the weights in turn and share the
    sum of all sizes by them. No target exceeds `most` times the source's size; what
    is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number"), F.lit(len(weights))) + 1).cast("int"))
    limit = F.lit(float(most)) * F.col("source_size")
    # Raise one level for all until the shares are filled; the sources that reach
    # their limit first come first.
    by_limit = Window.orderBy(limit / F.col("weight"), "number")
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = sources.withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", weight.cast("double"))
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - (F.sum(limit).over(by_limit) - limit)) / F.sum("weight").over(rest)
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .withColumn("target", F.least(limit, F.col("level") * F.col("weight")))
        .drop("level", "weight")
    )


def rate(most: float) -> Column:
    return F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(math.log(most))))


def solve_tilts(sources: DataFrame, sizes: DataFrame, most: float, close: float = 1e-9, rounds: int = 200) -> DataFrame:
    """Add each source's tilt, such that its documents' rates give its target.

    The words taken grow with the tilt, so every step also narrows the range that
    holds the answer, and a Newton step that leaves this range is replaced by its
    middle.
    """
    share = F.try_divide("target", "source_size")
    top = F.lit(math.log(most)) / F.col("least")
    state = sources.withColumn("low", F.least(F.lit(0.0), F.log(share) / F.col("least"))).withColumn("high", F.when(share <= 1, 0.0).otherwise(top))
    state = materialize(
        state.withColumn("tilt", F.when(share >= most * (1 - 1e-12), F.col("high")).when(F.col("source_size") > 0, F.try_divide(F.log(share) * F.col("source_size"), F.col("squares"))))
        .withColumn("tilt", F.coalesce(F.greatest("low", F.least("high", "tilt")), F.lit(0.0)))
        .withColumn("taken", F.lit(None).cast("double"))
    )
    for _ in range(rounds):
        words = F.col("n") * F.col("size") * rate(most)
        inner = F.col("tilt") * F.col("size") < math.log(most)
        sums = (
            sizes.join(if_small(state.select("number", "tilt")), "number")
            .groupBy("number")
            .agg(F.sum(words).alias("words"), F.sum(F.when(inner, words * F.col("size")).otherwise(0.0)).alias("slope"))
        )
        over = F.col("words") - F.col("target")
        step = F.col("tilt") - F.try_divide(over, F.col("slope"))
        low, high = F.when(over < 0, F.col("tilt")).otherwise(F.col("low")), F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        done = F.abs(over) <= close * F.greatest(F.col("target"), F.lit(1.0))
        columns = state.columns
        state = materialize(
            state.drop("taken")
            .join(sums, "number", "left")
            .withColumns({"low": low, "high": high, "done": F.coalesce(done, F.lit(True)), "step": step})
            .withColumn("inside", F.coalesce((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.lit(False)))
            .withColumn("next", F.when(F.col("inside"), F.col("step")).otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("done", F.col("done") | (F.col("next") == F.col("tilt")))
            .withColumns({"taken": F.col("words"), "tilt": F.when(F.col("done"), F.col("tilt")).otherwise(F.col("next"))})
            .select(*columns, "done")
        )
        if not state.filter("not done").count():
            return state
        state = state.drop("done")
    raise ArithmeticError(f"the tilts did not settle in {rounds} rounds")


def round_to_copies(most: float) -> Column:
    """Whole copies for an array of (size, rate, ...), largest documents first.

    The words that rounding takes away from one document, or gives to it, are
    settled with the next.
    """

    def settle(state: Column, doc: Column) -> Column:
        want = state["carry"] + doc["rate"] * doc["size"]
        copies = F.when(doc["size"] == 0, F.lit(1)).otherwise(F.greatest(F.lit(0), F.least(F.lit(int(most)), F.round(F.try_divide(want, doc["size"])).cast("int"))))
        return F.struct(
            (want - copies * doc["size"]).cast("double").alias("carry"),
            F.concat(state["copies"], F.array(copies.cast("int"))).alias("copies"),
        )

    start = F.struct(F.lit(0.0).cast("double").alias("carry"), F.array().cast("array<int>").alias("copies"))
    return F.aggregate("docs", start, settle, lambda state: state["copies"])


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = (1, 2, 3),
    most: int = 3,
    settled_together: int = 256,
) -> DataFrame:
    """How many copies of each document the mix takes.

    A document's size is its number of words; see `source_targets` for the targets.
    Columns: doc_id, size, source_size, target (both of the document's source),
    copies (0 to `most`), taken (copies times size). About `settled_together`
    documents of a source are rounded together, chosen by their ids, so reruns give
    the same copies. A source comes within a few small documents of its target,
    unless it has only long ones.

    A null or empty text has size 0 and one copy. A null source is a source of its
    own. Rows that repeat give as many rows. Other columns are not read, whatever
    their names. An empty table gives an empty result.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    sized = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.alias("size")))
    by_size = materialize(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    sources = by_size.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"),
        F.sum("n").alias("source_docs"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"),
        F.sum(F.col("n") * F.col("size").cast("double") * F.col("size")).alias("squares"),
    )
    sources = materialize(source_targets(sources, weights, most))

    def with_source(rows: DataFrame, columns: DataFrame) -> DataFrame:
        columns = columns.withColumnRenamed("source", "of")
        return rows.join(if_small(columns), F.col("source").eqNullSafe(F.col("of"))).drop("of", "source")

    tilts = solve_tilts(sources, with_source(by_size.filter("size > 0"), sources.select("source", "number")), most)
    part = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("source_docs") / settled_together))
    rated = with_source(sized, tilts.select("source", "number", "source_docs", "source_size", "target", "tilt"))
    one = F.struct((-F.col("size")).alias("order"), "doc_id", "size", rate(most).alias("rate"))
    return (
        rated.groupBy("number", part.alias("part"), "source_size", "target")
        .agg(F.sort_array(F.collect_list(one)).alias("docs"))
        .select("source_size", "target", F.explode(F.arrays_zip("docs", round_to_copies(most).alias("copies"))).alias("row"))
        .select(
            F.col("row.docs.doc_id").alias("doc_id"),
            F.col("row.docs.size").alias("size"),
            "source_size",
            F.col("target").cast("double").alias("target"),
            F.col("row.copies").alias("copies"),
            (F.col("row.copies") * F.col("row.docs.size")).alias("taken"),
        )
    )
