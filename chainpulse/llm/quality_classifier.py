"""Score text quality with naive Bayes features in a linear support vector machine.

A text is the set of its character trigrams, together with marks for its length
and for how much of it repeats. Each feature is scaled by the log ratio of its
frequency in good and in poor texts; a linear model with hinge loss is then
fitted to the scaled features by dual coordinate descent. Margins become
probabilities by a logistic curve fitted to texts that the model has not seen.

The classifier is fitted to a bounded sample of labelled texts, ``SAMPLE`` rows;
every text is scored.

Odd rows: a null text counts as empty, and an empty text has the marks of one;
labels that are null are ignored; without labels of both kinds every score is
the share of good labels, or one half; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainpulse.llm.common import documents, small_batches, with_row
from chainpulse.sources.tables import read_table

BITS = 18
MARKS = 256  # the last features, for length and repetition
SAMPLE = 6_000
EPOCHS = 12
PENALTY = 0.1
THRESHOLD = 0.3


def features(text: str | None) -> np.ndarray:
    """The places of a text's features, each once."""
    raw = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    grams = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    seen = np.unique((grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)) % ((1 << BITS) - MARKS)
    words = (text or "").split()
    length = min(len(words).bit_length(), 20)
    spread = int(10 * len(set(zip(words, words[1:]))) / max(1, len(words) - 1))
    marks = (1 << BITS) - 1 - np.array([length, 32 + spread, 64 + 11 * length // 3 + spread])
    return np.concatenate([seen.astype(np.int64), marks])


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, text: str | None) -> float:
        at = features(text)
        margin = self.weights[at].sum() / np.sqrt(len(at)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def log_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much more often each feature occurs in good texts, as a log ratio."""
    share = []
    for label in (True, False):
        held = [r for r, g in zip(rows, good) if g == label]
        count = 1.0 + np.bincount(np.concatenate(held), minlength=1 << BITS)
        share.append(count / count.sum())
    return np.log(share[0] / share[1])


def descend(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Minimise the hinge loss one dual variable at a time, in random order."""
    weights, bias = np.zeros(1 << BITS), 0.0
    sign = np.where(good, 1.0, -1.0)
    # Both labels weigh the same in total, however rare one is.
    bound = penalty * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    norm = np.array([v @ v + 1 for v in values])
    dual = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slope / norm[i], 0.0), bound[i])
            if step := (new - dual[i]) * sign[i]:
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights, bias


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the labels, by Newton steps."""
    curve = np.array([1.0, 0.0])
    design = np.column_stack([margins, np.ones(len(margins))])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slope = design.T @ (p - target) + 1e-3 * curve
        curve = curve - np.linalg.solve((design.T * (p * (1 - p) + 1e-6)) @ design + 1e-3 * np.eye(2), slope)
    return float(curve[0]), float(curve[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    if good.all() or not good.any():
        share = min(max(good.mean() if len(good) else 0.5, 0.01), 0.99)
        return Model(np.zeros(1 << BITS), 0.0, 0.0, float(np.log(share / (1 - share))))

    def train(part: np.ndarray) -> tuple[np.ndarray, float]:
        own = [r for r, p in zip(rows, part) if p]
        ratio = log_ratios(own, good[part])
        weights, bias = descend(own, [ratio[r] / np.sqrt(len(r)) for r in own], good[part], PENALTY)
        return weights * ratio, bias

    margins = np.zeros(len(rows))
    folds = np.arange(len(rows)) % 3
    for fold in range(3):
        if len(set(good[folds != fold])) == 2:
            weights, bias = train(folds != fold)
            for i in np.flatnonzero(folds == fold):
                margins[i] = weights[rows[i]].sum() / np.sqrt(len(rows[i])) + bias
    return Model(*train(folds >= 0), *calibrate(margins, good))


def fit_to_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit to up to ``sample`` labelled texts, taken in the order of their ids' hashes."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t).astype(np.int32).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.binary())],
                                             ["doc_id", "quality", "features"])

    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``sample`` rows
            .select("doc_id", F.col("quality").cast("int"), "text")
            .mapInArrow(extract, "doc_id long, quality int, features binary"))
    found = sorted((r.doc_id, r.quality, bytes(r.features)) for r in rows.toLocalIterator())
    order = np.random.default_rng(1).permutation(len(found))
    return fit([np.frombuffer(found[i][2], np.int32) for i in order], np.array([found[i][1] == 1 for i in order], bool))


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Every input column under ``row``, with its ``score`` from 0 (poor) to 1 (good)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            scores = [shared.value.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())], ["row", "score"])

    held = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return held.mapInArrow(score, with_row(held, "score double"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and prediction for every document."""
    docs = documents(spark, root).select("doc_id", "text")
    model = fit_to_sample(docs, read_table(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    return score_texts(docs, model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
