"""A quality classifier for documents, trained by co-training on two views.

One view is a text's content (its words and how they are written), the other what
is known about the page (source, language, length, layout). Each view has its own
logistic classifier. They start from labelled documents and then teach each other:
in every round each view judges all documents, and hands some of the judgements that it
is most certain of to the other one as labels. Both are calibrated on labelled documents kept
aside, and their calibrated scores are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwise.llm.memory import give_back
from parkwise.llm.near_copies import scramble
from parkwise.session import scratch_dir

#: Columns of the content view, and those of the page view for sources and languages.
WORDS, PLACES = 512, 32
SHAPES = bytes(97 if 97 <= c <= 122 or c > 127 else 65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c for c in range(256))


@lru_cache(100_000)
def word_columns(word: bytes) -> tuple[int, int]:
    """A word counts by itself and by its shape, such as Aa, 0 or a$$$ for long runs."""
    shape = word[-8:].translate(SHAPES)
    return zlib.crc32(word.lower()) % (WORDS // 2), WORDS // 2 + zlib.crc32(bytes(c for c, d in zip(shape, b" " + shape) if c != d or c not in b"aA0")) % (WORDS // 2)


def content_view(body: bytes) -> np.ndarray:
    columns = np.fromiter((c for w in body.split() for c in word_columns(w)), np.int64)
    return np.sqrt(np.bincount(columns, minlength=WORDS) / max(1, len(columns) // 2))


def page_view(body: bytes, source: str | None, lang: str | None) -> np.ndarray:
    """Where a page is from, and its layout in a few numbers."""
    out = np.zeros(PLACES + 10)
    out[zlib.crc32(repr(source).encode()) % (PLACES - 8)] = 1
    out[PLACES - 8 + zlib.crc32(repr(lang).encode()) % 8] = 1
    letters, words, lines = np.bincount(np.frombuffer(body.translate(SHAPES), np.uint8), minlength=256), body.split(), body.split(b"\n")
    size, n = max(1, len(body)), max(1, len(words))
    again = 1 - len(set(words)) / n
    marks = letters[33:48].sum() + letters[58:65].sum() + letters[91:97].sum() + letters[123:127].sum()
    out[PLACES:] = (
        np.log1p(len(body)) / 10,
        np.log1p(len(lines)) / 5,
        np.log1p(size / len(lines)) / 5,
        again,
        again > 0.7,
        np.sqrt(marks / size),
        np.sqrt(letters[65] / size),
        np.sqrt(letters[48] / size),
        min(1.0, size / n / 20),
        1 - len(set(lines)) / len(lines),
    )
    return out


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method; the last coefficient is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    held = np.full(len(w), ridge * weight.sum())
    held[-1] = 1e-9
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(held), x.T @ (weight * (p - y)) + held * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


@dataclass
class QualityModel:
    views: list[np.ndarray]
    scales: list[np.ndarray]  # slope and constant that calibrate each view
    joint: np.ndarray  # how much each calibrated view counts, and a constant

    def score(self, views: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of good quality by content, by page and by both."""
        each = [logit(logit(x, w)[:, None], s) for x, w, s in zip(views, self.views, self.scales)]
        return tuple(1 / (1 + np.exp(-z)) for z in (*each, logit(np.stack(each, axis=1), self.joint)))


#: A bounded set of judgements: both views of some documents, and 0 or 1 for each.
Judged = tuple[list[np.ndarray], np.ndarray]


def co_train(views: list[np.ndarray], labels: np.ndarray, ask: Callable[[list[np.ndarray], float], list[Judged]], rounds: int) -> QualityModel:
    """Fit both views to labelled documents (in random order) and to each other's judgements.

    In each round `ask` gets the classifiers and the share of good documents, and returns
    what each view is most certain of. The other view then learns that.
    """
    aside, taught = np.arange(len(labels))[::5], np.flatnonzero(np.arange(len(labels)) % 5)
    if len(set(labels[taught])) < 2 or len(set(labels[aside])) < 2:
        raise ValueError("the labelled documents must include good and bad ones, several of each")
    given: list[list[Judged]] = [[], []]

    def learn(i: int) -> np.ndarray:
        x = np.vstack([views[i][taught], *(seen[i] for seen, _ in given[i])])
        y = np.concatenate([labels[taught], *(judged for _, judged in given[i])])
        return fit(x, y, np.where(np.arange(len(y)) < len(taught), 1.0, 0.5))

    fitted = [learn(0), learn(1)]
    for _ in range(rounds):
        for i, judged in enumerate(ask(fitted, labels[taught].mean())):
            given[1 - i].append(judged)
        fitted = [learn(0), learn(1)]
    y, even = labels[aside], np.ones(len(aside))
    scores = [logit(x[aside], w)[:, None] for x, w in zip(views, fitted)]
    scales = [fit(z, y, even) for z in scores]
    calibrated = np.hstack([logit(z, s)[:, None] for z, s in zip(scores, scales)])
    return QualityModel(fitted, scales, fit(calibrated, y, even))


def views_of(batch: pa.RecordBatch, text: str, source: str, lang: str) -> list[np.ndarray]:
    bodies = [(x or "").encode() for x in batch.column(text).to_pylist()]
    about = zip(bodies, batch.column(source).to_pylist(), batch.column(lang).to_pylist())
    return [np.array([content_view(b) for b in bodies]).reshape(-1, WORDS), np.array([page_view(*x) for x in about]).reshape(-1, PLACES + 10)]


VIEWS = ("content", "page")
WIDTHS = (WORDS, PLACES + 10)


def store_views(docs: DataFrame) -> DataFrame:
    """Both views of every document, stored as half-precision numbers: row, doc_id, content, page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                both = [pa.array([row.tobytes() for row in x.astype(np.float16)], pa.binary()) for x in views_of(batch, "text", "source", "lang")]
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *both], names=["row", "doc_id", *VIEWS])
        word_columns.cache_clear()
        give_back()

    out = scratch_dir(docs.sparkSession, "views")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "source", "lang")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(run, f"row long, doc_id {doc_id}, content binary, page binary").write.option("compression", "zstd").parquet(out)
    return docs.sparkSession.read.parquet(out)


def stored_views(batch: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(batch.column(view).to_pylist()), np.float16).reshape(-1, width).astype(np.float64) for view, width in zip(VIEWS, WIDTHS)]


def most_certain(stored: DataFrame, known: DataFrame, fitted: list[np.ndarray], good: float, share: float, taught: int, seed: int) -> list[Judged]:
    """For each view, documents of which it is most certain, drawn from all without a label.

    Each view ranks all documents. The `share` at both ends, in the proportion of good
    and bad ones, counts as certain. Of these about `taught` are drawn, by the number of
    their row, so copies of one document can't fill the places.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (x, w) in enumerate(zip(stored_views(batch), fitted)):
                z, n = np.unique(np.round(10 * logit(x, w)).astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([i] * len(z), pa.int64()), pa.array(z), pa.array(n)], names=["view", "z", "n"])

    bins = stored.select(*VIEWS).mapInArrow(count, "view long, z long, n long").groupBy("view", "z").agg(F.sum("n").alias("n")).toPandas()  # 1202 rows at most
    ends = []  # for each view and end: the last value that is certain, and the chance to be drawn
    for i in (0, 1):
        of = bins[bins.view == i].sort_values("z")
        for y, part in ((0, of[of.z < 0]), (1, of[of.z > 0][::-1])):
            wanted = (good if y else 1 - good) * share * of.n.sum()
            part = part[part.n.cumsum() - part.n < wanted]
            ends.append((i, y, part.z.iloc[-1], taught * (good if y else 1 - good) / part.n.sum()) if len(part) else (i, y, 10**6 * (2 * y - 1), 0.0))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both, number = stored_views(batch), batch.column("row").to_numpy().astype(np.uint64)
            for i, y, end, chance in ends:
                z = np.round(10 * logit(both[i], fitted[i]))
                lot = scramble(number ^ scramble(np.array([4 * seed + 2 * i + y], np.uint64))) / 2.0**64
                at = pa.array(np.flatnonzero(((z >= end) if y else (z <= end)) & (lot < chance)))
                label = [pa.array([value] * len(at), pa.int64()) for value in (i, y)]
                yield pa.RecordBatch.from_arrays([batch.column(c).take(at) for c in ("doc_id", *VIEWS)] + label, names=["doc_id", *VIEWS, "view", "label"])

    doc_id = stored.schema["doc_id"].dataType.simpleString()
    drawn = stored.mapInArrow(draw, f"doc_id {doc_id}, content binary, page binary, view long, label long").join(known, "doc_id", "left_anti").toArrow()
    parts = [drawn.filter(pa.compute.equal(drawn.column("view"), i)) for i in (0, 1)]
    return [(stored_views(part), part.column("label").to_numpy().astype(np.float64)) for part in parts]


def undecided() -> QualityModel:
    """Gives every document a chance of one half, by all views."""
    return QualityModel([np.zeros(n + 1) for n in WIDTHS], [np.zeros(2)] * 2, np.zeros(3))


def train_quality(docs: DataFrame, labels: DataFrame, labelled: int = 6000, taught: int = 1500, rounds: int = 3, share: float = 0.15) -> QualityModel:
    """Fit the classifier to at most `labelled` labelled documents, and to its own views.

    `docs` has doc_id, text, source and lang, `labels` doc_id and quality (1 is
    good, 0 bad, null none). The labelled documents are drawn by a digest of their ids.
    In each round both views judge all documents, and about `taught` of those
    without a label that a view is most certain of teach the other. Only views, not
    texts, come to the driver, and no more than these numbers.

    Without any labelled document nothing can be learned: then all have a chance of one
    half. Labels of one kind only are an error.
    """
    known = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    stored, draw = store_views(docs), F.xxhash64("doc_id", F.lit("draw"))
    drawn = stored.select("doc_id").distinct().join(known, "doc_id").orderBy(draw, "doc_id").limit(labelled)
    sample = stored.join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]).toArrow()
    if not sample.num_rows:
        return undecided()
    order = np.argsort([zlib.crc32(str(x).encode()) for x in sample.column("doc_id").to_pylist()], kind="stable")
    seeds = iter(range(rounds))
    return co_train(
        [x[order] for x in stored_views(sample)],
        sample.column("quality").to_numpy()[order],
        lambda fitted, good: most_certain(stored, known.select("doc_id"), fitted, good, share, taught, next(seeds)),
        rounds,
    )


def judge_batches(model: QualityModel, least: float, filtered: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                content, page, score = model.score(views_of(batch, "text", "source", "lang"))
                if filtered:
                    yield batch.filter(pa.array(score >= least))
                else:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id"), *map(pa.array, (content, page, score, score >= least))],
                        names=["doc_id", "content_score", "page_score", "score", "kept"],
                    )
        word_columns.cache_clear()
        give_back()

    return run


def judge_quality(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """Score every document: doc_id, content_score, page_score, score, kept.

    Scores are chances of good quality; documents with a `score` of at least `least`
    are kept. Null texts count as empty; a null source or language is a value like
    others. Rows that repeat give as many rows. Other columns are not read.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "source", "lang").mapInArrow(
        judge_batches(model, least, filtered=False), f"doc_id {doc_id}, content_score double, page_score double, score double, kept boolean"
    )


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents that `judge_quality` keeps, with all their columns."""
    return docs.mapInArrow(judge_batches(model, least, filtered=True), docs.schema)
