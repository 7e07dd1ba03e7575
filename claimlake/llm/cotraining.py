"""A quality classifier whose two views of a document, its content and its metadata, teach each other.

Each view has a classifier of its own.  In every round both score all unlabelled documents, and each
also learns from documents of every source that the other one is sure about.  At the end both are
calibrated and combined on labelled documents that neither has seen, and score the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.shared import settle_columns
from claimlake.llm.words import word_hashes

BUCKETS = 1 << 16
METADATA = ("source", "lang", "n_chars")
VIEWS = ("content", "metadata")


@dataclass
class Features:
    """Which binary features each of some rows has, as parallel arrays of row and feature."""

    row: np.ndarray
    feature: np.ndarray
    rows: int

    def take(self, chosen: np.ndarray) -> Features:
        new = np.full(self.rows, -1)
        new[chosen] = np.arange(len(chosen))
        row = new[self.row]
        return Features(row[row >= 0], self.feature[row >= 0], len(chosen))

    def with_rows(self, others: Features) -> Features:
        return Features(
            np.concatenate([self.row, self.rows + others.row]), np.concatenate([self.feature, others.feature]), self.rows + others.rows
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature], self.rows) + weights[-1]

    def lists(self) -> pa.Array:
        """The features of each row as a list."""
        order = np.argsort(self.row, kind="stable")
        ends = np.concatenate(([0], np.cumsum(np.bincount(self.row, minlength=self.rows)))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(self.feature[order].astype(np.int32)))

    @staticmethod
    def of_lists(lists: pa.Array) -> Features:
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        return Features(np.repeat(np.arange(len(lists)), counts), pc.list_flatten(lists).to_numpy().astype(np.int64), len(lists))


def _binned(name: str, values: np.ndarray) -> np.ndarray:
    """A feature for each row that says in which of a few ranges its value lies."""
    steps = np.searchsorted([0, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9], values)
    return np.array([hash_of(f"{name}:{i}") for i in range(11)])[steps]


def hash_of(name: str) -> int:
    return int(word_hashes(pa.array([name.replace(":", "x").replace("_", "x")]))[0][0] % BUCKETS)


def content_features(texts: pa.Array) -> Features:
    """The words of each text, and how much of it is capitals, symbols and repeated words."""
    hashes, starts = word_hashes(texts)
    n = len(starts) - 1
    length = np.diff(starts)
    row = np.repeat(np.arange(n), length)
    pairs = np.unique(row * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
    texts = pc.fill_null(texts, "")
    chars = np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)
    share = lambda others: pc.utf8_length(pc.replace_substring_regex(texts, others, "")).to_numpy(zero_copy_only=False) / chars
    distinct = np.bincount(pairs // BUCKETS, minlength=n) / np.maximum(length, 1)
    style = [
        _binned("capitals", share(r"[^\p{Lu}]+")),
        _binned("symbols", share(r"[\pL\pN\s.,;:'\"()-]+")),
        _binned("distinct", distinct),
        _binned("words", length / 1000),
    ]
    return Features(
        np.concatenate([pairs // BUCKETS] + [np.arange(n)] * len(style)), np.concatenate([pairs % BUCKETS, *style]), n
    )


def metadata_features(batch: pa.RecordBatch) -> Features:
    """Source, language and magnitude of the length of each row, alone and in pairs."""
    columns = {}
    for name in METADATA:
        values = batch.column(batch.schema.get_field_index(name)).to_pandas()
        if name == "n_chars":
            values = np.floor(2 * np.log2(values.fillna(0).clip(lower=1).astype("float64"))).astype(int)
        columns[name] = values.astype("string").fillna("none")
    columns["both"] = columns["source"] + "/" + columns["lang"]
    n = batch.num_rows
    hashed = [(pd.util.hash_array((name + "=" + v).to_numpy(dtype=object)) % BUCKETS).astype(np.int64) for name, v in columns.items()]
    return Features(np.tile(np.arange(n), len(hashed)), np.concatenate(hashed), n)


def fit(x: Features, y: np.ndarray, penalty: float = 1e-3, steps: int = 100, rate: float = 0.05) -> np.ndarray:
    """Logistic regression on binary features by Adam; the last weight is the intercept.

    Features that hardly any rows have tell nothing and get no weight.
    """
    known = np.bincount(x.feature, minlength=BUCKETS) >= max(3, x.rows // 400)
    used = known[x.feature]
    x = Features(x.row[used], x.feature[used], x.rows)
    weights, mean, square = (np.zeros(BUCKETS + 1) for _ in range(3))
    weights[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(x.scores(weights), -30, 30))) - y
        slope = np.append(np.bincount(x.feature, error[x.row], BUCKETS), error.sum()) / x.rows
        slope[:-1] += penalty * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
    return weights


def calibrated(scores: np.ndarray, y: np.ndarray, steps: int = 3000) -> np.ndarray:
    """Weights that turn the columns of ``scores`` into one log-odds score (the last: intercept)."""
    spread = np.maximum(scores.std(axis=0), 1e-9)
    x = np.column_stack([scores / spread, np.ones(len(scores))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= 0.5 * (x.T @ (p - y) / max(len(y), 1) + 1e-4 * weights)
    return np.append(weights[:-1] / spread, weights[-1])


def viewed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, a ``key`` and the features of both views of every document, from its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                lists = [content_features(batch.column(3)).lists(), metadata_features(batch).lists()]
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in (0, 1, 2)), *lists], ["doc_id", "source", "key", *VIEWS])

    key = F.xxhash64("doc_id", *METADATA).alias("key")
    columns = [F.col("doc_id").cast("long"), F.col("source").cast("string"), key, F.col("text").cast("string"), "lang", "n_chars"]
    return docs.select(*columns).mapInArrow(run, "doc_id long, source string, key long, content array<int>, metadata array<int>")


def sure_ones(pool: DataFrame, weights: list[np.ndarray], count: int, sure: float, labelled: DataFrame | None = None) -> DataFrame:
    """About ``count`` documents of ``pool`` for each view to learn from, about which the other one is sure.

    All documents are scored, and those with a ``key`` in ``labelled`` are left out.  Those with a probability of at least ``sure`` for either class are taken from
    all sources in turn, so that a rare source is heard like a frequent one.  Returns ``learner`` (the
    number of the view), ``y`` and the features.
    """
    shared = pool.sparkSession.sparkContext.broadcast(weights)
    limit = np.log(sure / (1 - sure))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for teacher, learner in ((0, 1), (1, 0)):
                score = Features.of_lists(batch.column(2 + teacher)).scores(shared.value[teacher])
                told = np.flatnonzero(np.abs(score) >= limit)
                columns = [batch.column(0).take(pa.array(told)), batch.column(1).take(pa.array(told))]
                y = pa.array((score[told] > 0).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(told), learner, np.int32)), y], ["source", "key", "learner", "y"])

    told = pool.select("source", "key", *VIEWS).mapInArrow(run, "source string, key long, learner int, y int")
    if labelled is not None:
        told = told.join(labelled, "key", "left_anti")
    # Both ranks are limited in every task before rows move, so no source is gathered whole.
    turn = F.row_number().over(Window.partitionBy("learner", "source").orderBy("key"))
    place = F.row_number().over(Window.partitionBy("learner").orderBy("turn", "key"))
    chosen = told.withColumn("turn", turn).where(F.col("turn") <= count).withColumn("place", place).where(F.col("place") <= count)
    chosen = chosen.select("key", "learner", "y").distinct()
    return pool.select("key", *VIEWS).join(F.broadcast(chosen), "key").dropDuplicates(["key", "learner"])


def _gathered(rows: DataFrame, *others: str) -> tuple[list[Features], list[np.ndarray]]:
    """The features of a bounded number of rows in both views, and the values of other columns."""
    table = rows.select(*VIEWS, *others).toArrow()
    lists = [pa.concat_arrays(table[v].chunks) if table.num_rows else pa.array([], pa.list_(pa.int32())) for v in VIEWS]
    return [Features.of_lists(x) for x in lists], [table[c].to_numpy() for c in others]


def train(
    rows: DataFrame, labelled: DataFrame, sample: int = 12_000, told: int = 6_000, rounds: int = 3, sure: float = 0.95
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Weights of the two views' classifiers and of their combination; None if no document is labelled.

    ``rows`` come from :func:`viewed`; ``labelled`` has the ``key`` of each labelled one and ``y``: 1 (good) or
    0 (bad).  Only features of documents to learn from are moved between machines.  About ``sample``
    labelled documents are used, a fifth of them for calibration only.  In each round each view gets
    up to ``told`` more from the other one (see :func:`sure_ones`).  These bounds keep what the
    driver holds independent of the corpus.
    """
    share = min(1.0, sample / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    chosen = rows.join(F.broadcast(chosen.distinct()), "key")
    views, (y, _) = _gathered(chosen.orderBy("key"), "y", "key")
    if not len(y):
        return None
    held = np.arange(len(y)) % 5 == 0
    own = [view.take(np.flatnonzero(~held)) for view in views]
    weights = [fit(x, y[~held]) for x in own]
    for _ in range(rounds):
        lessons, (learner, answer) = _gathered(sure_ones(rows, weights, told, sure, labelled), "learner", "y")
        weights = [
            fit(x.with_rows(lesson.take(np.flatnonzero(learner == i))), np.concatenate([y[~held], answer[learner == i]]))
            for i, (x, lesson) in enumerate(zip(own, lessons))
        ]
    both = np.column_stack([view.take(np.flatnonzero(held)).scores(w) for view, w in zip(views, weights)])
    return weights[0], weights[1], calibrated(both, y[held])


def score(rows: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray], threshold: float = 0.5) -> DataFrame:
    """``doc_id``, the ``content_score`` and ``metadata_score`` (log-odds), ``good_probability`` and ``kept``.

    ``kept`` tells whether the probability that the document is good reaches ``threshold``.  One row per row
    of ``rows``, which come from :func:`viewed`.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, metadata, combined = shared.value
        for batch in batches:
            a, b = (Features.of_lists(batch.column(i)).scores(w) for i, w in ((1, content), (2, metadata)))
            p = 1 / (1 + np.exp(-np.clip(combined[0] * a + combined[1] * b + combined[2], -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(a), pa.array(b), pa.array(p), pa.array(p >= threshold)],
                ["doc_id", "content_score", "metadata_score", "good_probability", "kept"],
            )

    return rows.select("doc_id", *VIEWS).mapInArrow(
        run, "doc_id long, content_score double, metadata_score double, good_probability double, kept boolean"
    )


def classify(docs: DataFrame, labels: DataFrame, sample: int = 12_000, told: int = 6_000, threshold: float = 0.5) -> DataFrame:
    """Train on ``labels`` and on what the views tell each other, and score every document.

    A document is good if its ``quality`` is 1 and its ``toxic`` is not.  Rows without ``quality`` are unlabelled,
    and one of several labels that says bad prevails.  Null texts and metadata count as missing.  Without any labelled document all
    scores and ``kept`` are null.  Without documents the result is empty.  See :func:`train` for the two bounds.
    """
    good = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1), 1).otherwise(0)
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(good).alias("y"))
    rows = settle_columns(viewed(docs))
    labelled = settle_columns(rows.select("doc_id", "key").join(known, "doc_id").select("key", "y"))
    model = train(rows, labelled, sample, told)
    if model is None:
        unknown = {"content_score": "double", "metadata_score": "double", "good_probability": "double", "kept": "boolean"}
        return rows.select("doc_id", *[F.lit(None).cast(t).alias(c) for c, t in unknown.items()])
    return score(rows, model, threshold)
