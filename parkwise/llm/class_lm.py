"""A class-based bigram language model with classes found by exchange.

Words are units of their own, down to a count below which they go by their ending. The
exchange algorithm moves units to the class that makes the bigrams of the training
texts most likely: the most frequent ones in turns, until none wants to move, and then
all others at once, each by its own neighbours. A word's
probability is that of its class after the class before, times that of its unit in
the class, times that of the word among those of its unit.

Counts of words and of unit bigrams come from all training texts. Frequent words
are scored where the texts are read; the others are joined with the word counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwise.functions.materialize import materialize
from parkwise.llm.memory import give_back

#: Bytes of a word's end that stand for it when it isn't frequent.
ENDING = 2
#: Distinct words that a task counts before it passes them on.
COUNTED = 400_000
#: Longer words are never sent to all tasks.
LONGEST = 64


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def partial() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for body in batch.column("body"):
            counts.update(body.as_py().lower().split())
            if len(counts) > COUNTED:
                yield partial()
                counts.clear()
    yield partial()


class Units(dict):
    """The unit of each word: its own number, its ending's, or that of all others."""

    def __init__(self, words: list[bytes], endings: list[bytes]):
        super().__init__({word: i for i, word in enumerate(words)})
        self.endings = {ending: len(words) + i for i, ending in enumerate(endings)}
        self.other = len(words) + len(endings)
        self.end = self.other + 1  # of a text, and so also its start
        self.count = self.end + 1

    def __missing__(self, word: bytes) -> int:
        return self.endings.get(word[-ENDING:], self.other)


def count_bigrams(units: Units) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often unit follows unit, as cells of one square table for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(units.count**2, dtype=np.int64)
        for batch in batches:
            for body in batch.column("body"):
                row = [units.end, *map(units.__getitem__, body.as_py().lower().split()), units.end]
                path = np.array(row, dtype=np.int64)
                np.add.at(cells, path[:-1] * units.count + path[1:], 1)
        found = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(cells[found])], names=["cell", "n"])

    return run


def entropy_terms(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, classes: int, sweeps: int) -> np.ndarray:
    """Assign units to classes; the last unit (the end) keeps a class of its own.

    The likelihood depends on the classes through the sum of n log n over class
    bigrams, less that over class counts on both sides.
    """
    units = len(bigrams)
    totals = bigrams.sum(axis=1) + bigrams.sum(axis=0)
    of = np.empty(units, dtype=np.int64)
    of[np.argsort(-totals[:-1], kind="stable")] = np.arange(units - 1) % (classes - 1)
    of[-1] = classes - 1
    member = np.zeros((units, classes), dtype=np.float64)
    member[np.arange(units), of] = 1
    after, before = bigrams @ member, bigrams.T @ member  # of a unit: the classes on either side
    table = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for unit in np.argsort(-totals[:-1], kind="stable"):
            old, own = of[unit], bigrams[unit, unit]
            right, left = after[unit].copy(), before[unit].copy()
            right[old] -= own
            left[old] -= own
            # Take the unit out of its class, then see what each class would gain.
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain = (entropy_terms(table + right) - entropy_terms(table)).sum(axis=1) + (entropy_terms(table.T + left) - entropy_terms(table.T)).sum(axis=1)
            corner = np.diagonal(table)
            gain += entropy_terms(corner + right + left + own) - entropy_terms(corner + right) - entropy_terms(corner + left) + entropy_terms(corner)
            gain -= entropy_terms(rows + right.sum() + own) - entropy_terms(rows) + entropy_terms(columns + left.sum() + own) - entropy_terms(columns)
            gain[-1] = -np.inf
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else int(old)
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved += 1
                of[unit] = new
                after[:, old] -= bigrams[:, unit]
                after[:, new] += bigrams[:, unit]
                before[:, old] -= bigrams[unit]
                before[:, new] += bigrams[unit]
        if not moved:
            break
    return of


@dataclass
class Model:
    """What tasks need to score texts; logarithms are to base 10."""

    units: Units
    class_of: np.ndarray
    step: np.ndarray  # class before, class: probability of the class
    unit: np.ndarray  # of the unit in its class, over what its words are divided by
    known: dict[bytes, int]
    known_unit: np.ndarray
    known_count: np.ndarray


def score_texts(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Score what can be scored here, and list the words whose counts are needed.

    Each document gives one row with its sums, whose `word` is its own key behind a
    space (no word has one), and one row for each word not known here.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, units = model.known.get, model.units
        logs = np.append(np.log10(model.known_count + 1.0), 0.0)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                rows, words, times, tokens, found, path_scores, log_counts = [], [], [], [], [], [], []
                for row, (body, key) in enumerate(zip(batch.column("body"), batch.column("text_key").to_pylist())):
                    text = body.as_py().lower().split()
                    at = np.fromiter((known(w, -1) for w in text), np.int64, len(text))
                    missing = [text[i] for i in np.flatnonzero(at < 0)]
                    unit = np.append(model.known_unit[at], units.end) if len(text) else np.array([units.end])
                    unit[:-1][at < 0] = [units[w] for w in missing]
                    path = model.class_of[np.append(units.end, unit)]
                    rows.append(row)
                    words.append(b" %d" % key)
                    times.append(0)
                    tokens.append(len(unit))
                    found.append(len(text) - len(missing))
                    path_scores.append(float(model.step[path[:-1], path[1:]].sum() + model.unit[unit].sum()))
                    log_counts.append(float(logs[at].sum()))
                    for word, n in Counter(missing).items():
                        rows.append(row)
                        words.append(word)
                        times.append(n)
                pad = [None] * len(rows)
                first = np.flatnonzero(np.array(times) == 0)

                def spread(values: list, kind: pa.DataType) -> pa.Array:
                    column = pad.copy()
                    for i, value in zip(first, values):
                        column[i] = value
                    return pa.array(column, kind)

                of = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(of) for c in ("doc_id", "text_key", "held_out")]
                    + [pa.array(words, pa.binary()), pa.array(times, pa.int64())]
                    + [spread(tokens, pa.int64()), spread(found, pa.int64()), spread(path_scores, pa.float64()), spread(log_counts, pa.float64())],
                    names=["doc_id", "text_key", "held_out", "word", "times", "n_tokens", "found", "path_score", "log_count"],
                )

    return run


def count_contexts(units: Units, class_of: np.ndarray, first: int, classes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each word from number `first` on: which classes stand before and after it, and how often."""
    words = len(units)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((words - first) * 2 * classes, dtype=np.int32)
        for batch in batches:
            for body in batch.column("body"):
                path = np.array([units.end, *map(units.__getitem__, body.as_py().lower().split()), units.end])
                at, near = np.flatnonzero((path >= first) & (path < words)), class_of[path]
                row = (path[at] - first) * 2 * classes
                np.add.at(cells, row + near[at - 1], 1)
                np.add.at(cells, row + classes + near[at + 1], 1)
        cells = cells.reshape(-1, 2 * classes)
        found = np.flatnonzero(cells.any(axis=1))
        for start in range(0, len(found), 10_000):
            part = found[start : start + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(part + first), pa.array([row.tobytes() for row in cells[part]], pa.binary())], names=["word", "near"])
        del cells
        give_back()

    return run


def best_classes(table: np.ndarray, class_of: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """The class that each word of a group joins, while all others keep theirs.

    `table` counts how often class follows class. A word that leaves takes its own part
    with it, and moves where the likelihood gains more than it loses.
    """
    classes = len(table)

    def gain(near: np.ndarray, sign: int, counts: np.ndarray) -> np.ndarray:
        """Of a word's neighbours on one side, for each class; `counts` has the classes as columns."""
        cells = entropy_terms(np.maximum(counts[None] + sign * near[:, :, None], 0)) - entropy_terms(counts)[None]
        total = counts.sum(axis=0)
        return sign * (cells.sum(axis=1) - entropy_terms(np.maximum(total + sign * near.sum(axis=1)[:, None], 0)) + entropy_terms(total))

    def run(group: pa.Table) -> pa.Table:
        word, at = np.unique(group.column("word").to_numpy(), return_inverse=True)
        near = np.zeros((len(word), 2 * classes))
        np.add.at(near, at, np.frombuffer(b"".join(group.column("near").to_pylist()), np.int32).reshape(-1, 2 * classes))
        before, after, own = near[:, :classes], near[:, classes:], class_of[word]
        joined = gain(before, 1, table) + gain(after, 1, table.T)
        each = np.arange(len(word))
        kept = (gain(before, -1, table) + gain(after, -1, table.T))[each, own]
        joined[each, own], joined[:, -1] = kept, -np.inf  # the end stays alone
        best = np.where(joined.max(axis=1) > kept + 1e-6, joined.argmax(axis=1), own)
        return pa.table({"word": pa.array(word, pa.int64()), "class": pa.array(best, pa.int64())})

    return run


def class_table(training: DataFrame, units: Units, class_of: np.ndarray, classes: int) -> np.ndarray:
    """How often class follows class in the training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(classes**2, dtype=np.int64)
        for batch in batches:
            for body in batch.column("body"):
                path = class_of[[units.end, *map(units.__getitem__, body.as_py().lower().split()), units.end]]
                cells += np.bincount(path[:-1] * classes + path[1:], minlength=classes**2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(classes**2)), pa.array(cells)], names=["cell", "n"])
        give_back()

    cells = training.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(classes**2)
    table[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return table.reshape(classes, classes)


def frequency_step(n: Column) -> Column:
    """Steps of about four per cent, of which there are a thousand at most."""
    return F.floor(F.log2(n) * 16)


def frequent_from(counts: DataFrame, most: int) -> int:
    """The lowest step from which on there are at most `most` words."""
    held, least = 0, 1 << 20
    for row in counts.groupBy(frequency_step(F.col("n")).alias("step")).count().orderBy(F.desc("step")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["step"]
    return least


def train(counts: DataFrame, training: DataFrame, own_units: int, endings: int, classes: int, sweeps: int, shared_words: int) -> Model:
    """Fit the model to word counts and training texts.

    The most frequent words and the endings of all others are exchanged on the driver,
    one after the other, by their square table of bigrams. Then every shared word leaves
    its ending and moves to the class that fits its own neighbours, in one sweep on
    Spark. All that comes to the driver is bounded by the parameters.
    """
    short = counts.filter(F.length("word") <= LONGEST)
    shared = (F.length("word") <= LONGEST) & (frequency_step(F.col("n")) >= frequent_from(short, shared_words))
    top = counts.filter(shared).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, n = top.column("word").to_pylist(), top.column("n").to_numpy()
    tail = F.expr(f"substring(word, greatest(length(word) - {ENDING - 1}, 1), {ENDING})")
    others = counts.filter(~shared).groupBy(tail.alias("ending")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).toArrow()  # 65,793 rows at most
    left = {ending: np.array(held) for ending, *held in zip(*(others.column(c).to_pylist() for c in ("ending", "n", "kinds")))}
    held = Counter({ending: int(x[0]) for ending, x in left.items()})
    for word, times in zip(words[own_units:], n[own_units:].tolist()):
        held[word[-ENDING:]] += times
    chosen = sorted(held, key=lambda ending: (-held[ending], ending))[:endings]
    core, units = Units(words[:own_units], chosen), Units(words, chosen)

    cells = training.mapInArrow(count_bigrams(core), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    bigrams = np.zeros(core.count**2)
    bigrams[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    bigrams = bigrams.reshape(core.count, core.count)
    core_class = exchange(bigrams, classes, sweeps)
    member = np.eye(classes)[core_class]
    class_of = np.concatenate([core_class[[core[w] for w in words]], core_class[len(core) :]]).astype(np.int64)
    if len(words) > len(core):
        near = training.mapInArrow(count_contexts(units, class_of, len(core), classes), "word long, near binary")
        moves = near.groupBy(F.floor(F.col("word") / 64).alias("part")).applyInArrow(best_classes(member.T @ bigrams @ member, class_of), "word long, class long").toArrow()
        class_of[moves.column("word").to_numpy()] = moves.column("class").to_numpy()

    table = class_table(training, units, class_of, classes)
    steps = table + 0.5
    pooled = np.array([left.get(ending, (0, 0)) for ending in chosen]).reshape(-1, 2)
    rest = np.sum([x for x in left.values()], axis=0) - pooled.sum(axis=0) if left else np.zeros(2)
    # Every unit has half a count more, so that a class gives some to each of its own.
    unit_n = np.concatenate([n, pooled[:, 0], [rest[0], table[:, -1].sum()]]) + 0.5
    in_class = unit_n / np.bincount(class_of, unit_n, classes)[class_of]
    # A word of an ending has its count and one; one more is kept for all unknown words.
    among = np.concatenate([n + 1.0, pooled.sum(axis=1) + 1.0, [rest.sum() + 1.0, 1.0]])
    return Model(
        units=units,
        class_of=class_of,
        step=np.log10(steps / steps.sum(axis=1, keepdims=True)),
        unit=np.log10(in_class / among),
        known=dict(units),
        known_unit=np.append(np.arange(len(words)), units.end),
        known_count=np.append(n, 0),
    )


def score_with_classes(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    own_units: int = 700,
    endings: int = 300,
    classes: int = 48,
    sweeps: int = 10,
    shared_words: int = 150_000,
) -> DataFrame:
    """Score every text with a model of those for which `held_out` is not true.

    Tokens are the words between white space (space, and U+0009 to U+000D) with A to
    Z in lower case, and one end. Columns: doc_id, held_out, n_tokens, n_known
    (tokens that occur in training), train_tokens, base_score (log10 probability by
    single words with one added to each count, and to one unknown word), score
    (log10 probability by the classes).

    `shared_words` is how many words have a class of their own choice and are known to all
    tasks, `own_units` how many of these are exchanged in turns, and `endings` how many
    endings stand for the rest; none leaves words out. A null text counts as
    empty and has its end only. Rows that repeat id and text give one row. Other
    columns are not read, whatever their names. An empty table gives an empty
    result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text.cast("binary").alias("body")
    )
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    training = texts.filter("not held_out").select("body")
    counts = materialize(training.mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    ends = training.count()
    words, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = words + ends, kinds + (ends > 0)
    model = train(counts, training, own_units, endings, classes, sweeps, shared_words)

    # Logarithms of (count + 1) serve both scores; here they are joined for rarer words.
    parts = texts.mapInArrow(
        score_texts(model),
        f"doc_id {doc_id}, text_key long, held_out boolean, word binary, times long, n_tokens long, found long, path_score double, log_count double",
    )
    copies = F.count("n_tokens")
    end_log = float(np.log10(ends + 1.0))
    log_counts = F.max("log_count") + F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)) / copies
    return (
        parts.join(counts, "word", "left")
        .groupBy("doc_id", "text_key", "held_out")
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            (F.max("found") + F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)) / copies).cast("long").alias("n_known"),
            log_counts.alias("log_counts"),
            F.max("path_score").alias("path_score"),
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + int(ends > 0)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("log_counts") + end_log - F.col("n_tokens") * float(np.log10(total + distinct + 1.0))).alias("base_score"),
            (F.col("log_counts") + F.col("path_score")).alias("score"),
        )
    )
