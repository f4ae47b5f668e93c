"""Document quality by co-training two views.

One classifier sees only a document's text, the other only what is recorded about
it: source, language and length.  Both start from the labelled documents.  In each round
each labels all unlabelled documents that it is sure about, and the other learns from
them too; Spark sums what a regression needs of them.  At the end both are calibrated on labelled documents kept aside, so a view that
tells nothing has no say, and every document gets the combined score.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from coverwise.llm.arrays import mix, owners, text_slices, words_of
from coverwise.llm.repeats import batches_of, in_rows
from coverwise.llm.steps import saved

LOG = logging.getLogger(__name__)
META_BUCKETS = 64


def text_features(column: pa.Array) -> np.ndarray:
    """How often each byte occurs, and how much the words repeat; one row for each text."""
    rows = []
    for text in text_slices(column):
        n = len(text.bounds) - 1
        size = np.maximum(np.diff(text.bounds), 1)[:, None]
        bytes_seen = np.bincount(owners(text.bounds) * 256 + text.data, minlength=n * 256).reshape(n, 256)
        words = words_of(text)
        row = owners(words.bounds)
        count = np.maximum(np.diff(words.bounds), 1)
        follows = np.concatenate([[False], (np.diff(words.hashes) == 0) & (np.diff(row) == 0)])[:len(row)]
        order = np.lexsort((words.hashes, row))
        again = np.concatenate([[False], (np.diff(words.hashes[order]) == 0) & (np.diff(row) == 0)])[:len(row)]
        shape = np.stack([
            np.bincount(row, follows, n) / count, np.bincount(row, again, n) / count,
            np.log1p(np.diff(words.bounds)), np.diff(text.bounds) / count / 10], axis=1)
        rows.append(np.concatenate([np.log1p(1000 * bytes_seen / size), shape], axis=1))
    return np.concatenate(rows) if rows else np.zeros((0, 260))


def metadata_features(batch: pa.RecordBatch) -> np.ndarray:
    """Source and language as hashed indicators, and the recorded length (null: 0)."""
    n = batch.num_rows
    found = np.zeros((n, 2 * META_BUCKETS + 1))
    for i, name in enumerate(("source_bucket", "lang_bucket")):
        found[np.arange(n), i * META_BUCKETS + batch.column(name).to_numpy()] = 1
    found[:, -1] = np.log1p(np.maximum(batch.column("n_chars").fill_null(0).to_numpy(), 0))
    return found


def _with_buckets(docs: DataFrame, *carry: Column) -> DataFrame:
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(META_BUCKETS)).alias(f"{c}_bucket")
    return docs.select(F.col("doc_id").cast("long"), "text", bucket("source"), bucket("lang"), F.col("n_chars").cast("double"), *carry)


@dataclass
class Logistic:
    """Logistic regression: a weight for each feature, and the intercept last."""

    weights: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)

    def chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def slope_and_curve(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope (first row) and curvature (the others) of the likelihood at ``weights``, summed over the rows of ``x``."""
    p = Logistic(weights).chance(x)
    x = np.column_stack([x, np.ones(len(x))])
    return np.vstack([(y - p) @ x, (x * (p * (1 - p) + 1e-6)[:, None]).T @ x])


def fitted(sums: Callable[[list[np.ndarray]], list[np.ndarray]], sizes: list[int], penalty: float = 1.0, steps: int = 12) -> tuple[Logistic, ...]:
    """Regressions on standardised features, one for each of ``sizes``; ``sums`` gives ``slope_and_curve`` over all rows for each one's weights."""
    weights = [np.zeros(size + 1) for size in sizes]
    standard = [np.zeros(size + 1) for size in sizes]
    turn: list[np.ndarray] = []
    for step in range(steps):
        moves = []
        for i, found in enumerate(sums(weights)):
            slope, curve = found[0], found[1:]
            if step == 0:  # all rows weigh the same here, so the curvature tells means and variances
                mean = curve[-1, :-1] / curve[-1, -1]
                scale = np.sqrt(np.maximum(curve.diagonal()[:-1] / curve[-1, -1] - mean ** 2, 0)) + 0.05
                turn.append(np.diag(np.append(1 / scale, 1.0)))
                turn[i][-1, :-1] = -mean / scale
            ridge = np.append(np.full(sizes[i], penalty), 1e-6)
            move = np.linalg.solve(turn[i].T @ curve @ turn[i] + np.diag(ridge), turn[i].T @ slope - ridge * standard[i])
            standard[i] = standard[i] + move
            weights[i] = turn[i] @ standard[i]
            moves.append(np.abs(move).max())
        if max(moves) < 1e-3:
            break
    return tuple(Logistic(w) for w in weights)


@dataclass
class QualityModel:
    text: Logistic
    metadata: Logistic
    combined: Logistic

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return self.combined.chance(np.column_stack([self.text.margin(text), self.metadata.margin(metadata)]))


def taught(views: tuple[np.ndarray, np.ndarray], history: list[tuple[Logistic, ...]], sure: float) -> list[np.ndarray]:
    """What each view has been taught about unlabelled rows: the label that the other was first sure of, or -1."""
    label = [np.full(len(view), -1) for view in views]
    for models in history:
        for i, other in ((0, 1), (1, 0)):
            chance = models[i].chance(views[i])
            new = (label[other] < 0) & ((chance >= sure) | (chance <= 1 - sure))
            label[other] = np.where(new, chance > 0.5, label[other])
    return label


def co_train(views: tuple[np.ndarray, np.ndarray], label: np.ndarray, rounds: int,
             others: Callable[[list[tuple[Logistic, ...]], list[np.ndarray]], list[np.ndarray]]) -> QualityModel:
    """Fit both views to labelled rows and, by the sums that ``others`` gives, to what they teach each other about unlabelled ones."""
    aside, learned = np.zeros(len(label), bool), np.ones(len(label), bool)
    for kind in (0, 1):  # a fourth of each; a single one serves for both purposes
        mine = np.flatnonzero(label == kind)
        aside[mine[::4]] = True
        learned[mine[::4]] = len(mine) == 1
    learned_on = [view[learned] for view in views]
    own = lambda weights: [slope_and_curve(x, label[learned], w) for x, w in zip(learned_on, weights, strict=True)]
    sizes = [view.shape[1] for view in views]
    history = [fitted(own, sizes)]
    for _ in range(rounds):
        history.append(fitted(lambda weights: [a + b for a, b in zip(own(weights), others(history, weights), strict=True)], sizes))
    margins = np.column_stack([m.margin(v[aside]) for m, v in zip(history[-1], views, strict=True)])
    return QualityModel(*history[-1], *fitted(lambda weights: [slope_and_curve(margins, label[aside], weights[0])], [2]))


def _views(features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    both = features.flatten().to_numpy().reshape(len(features), -1).astype(np.float64)
    split = both.shape[1] - 2 * META_BUCKETS - 1
    return both[:, :split], both[:, split:]


def _taught_sums(batches: Iterator[pa.RecordBatch], history: list[tuple[Logistic, ...]], weights: list[np.ndarray], sure: float) -> Iterator[pa.RecordBatch]:
    total = [np.zeros((len(w) + 1, len(w))) for w in weights]
    for whole in batches:
        for first in range(0, whole.num_rows, 2048):
            views = _views(whole.slice(first, 2048).column("features"))
            for i, label in enumerate(taught(views, history, sure)):
                total[i] += slope_and_curve(views[i][label >= 0], label[label >= 0], weights[i])
    yield pa.RecordBatch.from_pydict({"sums": pa.array([np.concatenate([t.ravel() for t in total])], pa.list_(pa.float64()))})


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total = total + batch.column("sums").flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
    if np.ndim(total):
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total], pa.list_(pa.float64()))})


def summed(parts: DataFrame, n: int, fan: int = 64) -> np.ndarray:
    """The sum of the arrays in ``parts``, one from each of ``n`` tasks; beyond ``fan`` of them tasks add them up first, so the driver gets few."""
    while n > fan:
        n = -(-n // fan)
        parts = parts.repartition(n).mapInArrow(_added, "sums array<double>")
    found = parts.toArrow().column("sums").combine_chunks()
    return found.flatten().to_numpy().reshape(len(found), -1).sum(axis=0)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            both = np.column_stack([text_features(batch.column("text")), metadata_features(batch)])
            offsets = pa.array(np.arange(len(both) + 1, dtype=np.int32) * both.shape[1])
            yield from batches_of({"doc_id": batch.column("doc_id"), "quality": batch.column("quality"),
                                   "features": pa.ListArray.from_arrays(offsets, pa.array(both.ravel().astype(np.float32)))})


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = 12_000, rounds: int = 3, sure: float = 0.99) -> QualityModel | None:
    """Co-train on at most ``labelled`` rows of ``labels`` (``doc_id, quality``) and all documents without a label.

    A document labelled both ways counts as bad.  Without labels of both kinds there is no model (None), which is logged as a warning.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long")).agg(
        F.min("quality").cast("int").alias("quality"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    features = lambda rows: rows.mapInArrow(_features, "doc_id long, quality int, features array<float>")
    rows = features(_with_buckets(docs).join(F.broadcast(picked), "doc_id")).toArrow()
    order = np.argsort(mix(rows.column("doc_id").to_numpy().view(np.uint64)), kind="stable")
    label = rows.column("quality").to_numpy()[order]
    if not {0, 1} <= {*label.tolist()}:
        LOG.warning("no quality model: the labelled documents are not of both kinds, so every document will be kept")
        return None
    unlabelled = features(_with_buckets(docs).withColumn("quality", F.lit(-1))).join(known, "doc_id", "left_anti")  # features are shorter than texts
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    unlabelled = saved(unlabelled.select("features"), "unlabelled").coalesce(tasks)

    def others(history: list[tuple[Logistic, ...]], weights: list[np.ndarray]) -> list[np.ndarray]:
        sums = unlabelled.mapInArrow(partial(_taught_sums, history=history, weights=weights, sure=sure), "sums array<double>")
        sizes = [(len(w) + 1) * len(w) for w in weights]
        return [part.reshape(-1, len(w)) for part, w in zip(np.split(summed(sums, tasks), sizes[:1]), weights, strict=True)]

    return co_train(_views(rows.column("features").combine_chunks().take(pa.array(order))), label, rounds=rounds, others=others)


def _score(batches: Iterator[pa.RecordBatch], model: Broadcast, told: str = "doc_id") -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, whole.num_rows, 512):
            batch = whole.slice(first, 512)
            found = model.value.score(text_features(batch.column("text")), metadata_features(batch)) if model.value else np.ones(batch.num_rows)
            yield from batches_of({told: batch.column(told), "score": found})


def scored(docs: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """``doc_id, score, kept`` for each row of ``docs`` (columns ``doc_id, text, source, lang, n_chars``).

    The score is the chance that the document is good; from ``least`` on it is kept.  Without a model all are kept.  Null and empty texts
    and null metadata are scored as such.  Every row, also a repeated one or one without a doc_id, gives one result.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _with_buckets(docs).mapInArrow(partial(_score, model=shared), "doc_id long, score double").withColumn("kept", F.col("score") >= least)


def accepted(docs: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``scored`` keeps.  Each is judged by itself, whatever its doc_id."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    result = StructType().add("row", docs.schema, False).add("score", DoubleType())
    return _with_buckets(docs, row).mapInArrow(partial(_score, model=shared, told="row"), result).where(F.col("score") >= least).select("row.*")


def documents_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return scored(docs, fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet")))
