"""A quality classifier learned from preferences between documents (Bradley-Terry).

The chance that one document is preferred to another is the logistic function of the
difference of their scores. The scores are linear in features of the text, so learning
them is logistic regression on feature differences of (good, bad) pairs. A quantile of the
scores then parts good from bad, and the score is shifted so that it reads as a chance.

All labelled documents are learned from. Their counts stay in Spark: tasks add up what a step
of the regression needs, and the driver solves for the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vitrine.llm.batches import by_text_size
from vitrine.llm.text_statistics import COUNTS, FEATURES, count_text, count_texts, features
from vitrine.operators.ordinal import with_positions
from vitrine.session import run_dir

RIDGE = 1e-3
STEPS = 25
KNOTS = (0.5, 0.9, 0.97)
# Standardised features end here, and their quantiles are read off bins of this width.
FURTHEST, BIN = 8, 1 / 64
CUT_SCORE = 0.3


@dataclass(frozen=True)
class Ranking:
    """Standardises the features, bends each at its knots, and weighs them."""

    mean: np.ndarray
    scale: np.ndarray
    knots: np.ndarray  # features x knots
    weights: np.ndarray
    cut: float  # the raw score at which CUT_SCORE is reached

    def inputs(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -FURTHEST, FURTHEST)
        bent = np.maximum(z[:, :, None] - self.knots, 0).reshape(len(z), -1)
        return np.concatenate([z, bent], axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; at least ``CUT_SCORE`` for documents above the cut."""
        raw = np.clip(self.inputs(x) @ self.weights - self.cut, -30, 30)
        return 1 / (1 + np.exp(-raw) * (1 - CUT_SCORE) / CUT_SCORE)


def _features(batch: pa.RecordBatch, prefix: str = "") -> np.ndarray:
    return features(np.stack([batch.column(prefix + c).to_numpy() for c in COUNTS], axis=1))


def _total(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all batches of ``rows``; each task sends one array."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array([total])], ["total"])

    return np.sum([r.total for r in rows.mapInArrow(add, "total array<double>").collect()], axis=0)


def _standardise(rows: DataFrame, count: int) -> Ranking:
    """A ranking without weights: the features' means, deviations and knots over ``rows``."""
    size = len(FEATURES)
    mean = _total(rows, lambda b: _features(b).sum(axis=0)) / count
    scale = np.sqrt(_total(rows, lambda b: ((_features(b) - mean) ** 2).sum(axis=0)) / count) + 1e-6
    plain = Ranking(mean, scale, np.zeros((size, 0)), np.zeros(size), 0.0)
    bins = int(2 * FURTHEST / BIN) + 1

    def histogram(batch: pa.RecordBatch) -> np.ndarray:
        place = np.rint((plain.inputs(_features(batch)) + FURTHEST) / BIN).astype(np.int64)
        return np.bincount((place + np.arange(size) * bins).ravel(), minlength=size * bins).astype(float)

    below = np.cumsum(_total(rows, histogram).reshape(size, bins), axis=1)
    knots = np.stack([(below < share * count).sum(axis=1) for share in KNOTS], axis=1) * BIN - FURTHEST
    return Ranking(mean, scale, knots, np.zeros(size * (1 + len(KNOTS))), 0.0)


def _preferences(rows: DataFrame, good: int, bad: int) -> DataFrame:
    """Pairs of a good and a bad document, as the counts ``better_*`` and ``worse_*``.

    Every document is in one pair at least: those of the larger kind in one each, those of
    the smaller kind in as many as it takes.
    """
    sides = []
    for name, quality in (("better", 1), ("worse", 0)):
        # The order is that of a hash, so partners don't share a time or source.
        side = with_positions(rows.where(F.col("quality") == quality).withColumn("_hash", F.xxhash64("doc_id")),
                              ["_hash", *COUNTS])
        sides.append(side.select(F.pmod("position", F.lit(min(good, bad))).alias("partner"),
                                 *[F.col(c).alias(f"{name}_{c}") for c in COUNTS]))
    return sides[0].join(sides[1], "partner").drop("partner")


def _middle(scores: DataFrame, place: int) -> float:
    """The middle between the scores at ``place - 1`` and ``place`` in ascending order."""
    near = with_positions(scores, ["raw"]).where(F.col("position").isin(place - 1, place))
    return near.agg(F.avg("raw")).first()[0]


def learn(counts: DataFrame, labels: DataFrame) -> Ranking:
    """Fit a ranking to all documents of ``counts (doc_id, *COUNTS)`` that ``labels (doc_id, quality)`` name.

    The cut leaves as many labelled documents below it as are bad. Without both kinds of
    labels all texts score alike, above the cut.
    """
    spark, folder = counts.sparkSession, run_dir(counts.sparkSession, "preferences")
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts.join(known, "doc_id").write.parquet(f"{folder}/labelled")
    rows = spark.read.parquet(f"{folder}/labelled")
    count, good = rows.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0))).first()
    size = len(FEATURES)
    if not 0 < good < count:
        return Ranking(np.zeros(size), np.ones(size), np.zeros((size, len(KNOTS))), np.zeros(size * (1 + len(KNOTS))), 0.0)
    ranking = _standardise(rows, count)
    _preferences(rows, good, count - good).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    weights, number = ranking.weights, pairs.count()

    def slope_and_bend(batch: pa.RecordBatch) -> np.ndarray:
        difference = ranking.inputs(_features(batch, "better_")) - ranking.inputs(_features(batch, "worse_"))
        doubt = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        bend = (difference * (doubt * (1 - doubt))[:, None]).T @ difference
        return np.concatenate([difference.T @ doubt, bend.ravel()])

    for _ in range(STEPS):  # Newton's method; the ridge keeps separable preferences finite
        total = _total(pairs, slope_and_bend) / number
        slope, bend = total[:len(weights)], total[len(weights):].reshape(len(weights), -1)
        step = np.linalg.solve(bend + RIDGE * np.eye(len(weights)), slope - RIDGE * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(ranking.inputs(_features(batch)) @ weights)], ["raw"])

    cut = _middle(rows.mapInArrow(raw, "raw double"), count - good)
    return replace(ranking, weights=weights, cut=cut)


def held_out() -> Column:
    """Whether a row's ``doc_id`` is kept from learning: one in five, by CRC-32."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Learns from ``labels (doc_id, quality)`` that are not held out. Only the text is an
    input of the score. A null text counts as empty; a null ``doc_id`` is scored and not
    held out; repeated rows score alike; other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "text_counts")
    count_texts(docs).write.parquet(folder)
    counts = spark.read.parquet(folder)
    ranking = learn(counts, labels.where(~held_out()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(ranking.scores(_features(batch)))], ["doc_id", "score"])

    return counts.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= CUT_SCORE).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the rows whose text is predicted to be bad.

    Rows are judged one by one where they lie; a null text counts as empty.
    """
    ranking = learn(count_texts(docs), labels.where(~held_out()))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            counts = np.array([count_text(t) for t in batch.column("text").to_pylist()], np.int64)
            good = ranking.scores(features(counts)) >= CUT_SCORE
            yield pa.record_batch([batch.column("row").filter(pa.array(good))], ["row"])

    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    kept = StructType([StructField("row", rows.schema["row"].dataType)])
    return rows.mapInArrow(keep, kept).select("row.*")
