"""Whitening of embeddings through the covariance of their distinct vectors.

Entries are put on a grid of whole numbers first, so equal vectors are surely equal and
sums are exact. Copies are then one vector with a weight: the covariance is a product of
centred, weighted matrices, one for each task, and each distinct vector is whitened once
before its rows get it back. The driver only sees sums, and matrices as wide as a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import run_dir

STEPS = 64  # grid steps in a unit
ORIGIN = 1_000_000  # the grid's number for zero
COMPONENTS = 32
# Entries from here on can't be summed exactly; such rows go, like those that aren't finite.
TOO_LARGE = float(1 << 31)
# Components with a smaller share of the variance are rounding errors of a flat direction.
FLAT = 1e-12
_SCHEMA = "x array<long>, deviation long, whitened array<double>, copies long"


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: the rows with a usable vector, its entries as whole numbers."""
    usable = F.forall("embedding", lambda v: F.coalesce(F.abs(v.cast("double")) < TOO_LARGE, F.lit(False)))

    def number(v):
        # Spark may compute this before the filter, so a huge entry must not raise.
        return F.try_add(F.floor(v.cast("double") * STEPS), F.lit(ORIGIN).cast("long"))

    return (vectors.select("vec_id", "embedding").where("size(embedding) > 0").where(usable)
            .select("vec_id", F.transform("embedding", number).alias("x")))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


@dataclass(frozen=True)
class Spread:
    """Count, sums and covariance of weighted vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


def spread(vectors: DataFrame, column: str, width: int) -> Spread:
    """The spread of ``column``, each row taken ``copies`` times.

    Values are centred before they are multiplied: the products of raw values would be
    about the same large number for all, and their differences would be lost in rounding.
    """
    weighted = [F.sum(F.col(column)[i] * F.col("copies")) for i in range(width)]
    n, *sums = vectors.agg(F.sum("copies"), *weighted).first()
    sums = np.array(sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                centred = (n * _matrix(batch, column) - sums) / n
                total += (centred * batch.column("copies").to_numpy()[:, None]).T @ centred
        yield pa.record_batch([pa.array(range(width), pa.int32()), pa.array(list(total))], ["row", "products"])

    parts = vectors.select(column, "copies").mapInArrow(multiply, "row int, products array<double>")
    summed = parts.groupBy("row").agg(*[F.sum(F.col("products")[i]) for i in range(width)]).orderBy("row").collect()
    return Spread(n, sums, np.array([r[1:] for r in summed]) / n)


def directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors, as columns; flat directions are left out."""
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    kept = values > FLAT * np.trace(covariance)
    return values[kept], vectors[:, kept]


def _exact_deviation(row: np.ndarray, n: int, sums: np.ndarray) -> int | None:
    total = sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums))
    return total if total < 1 << 63 else None


def whitener(fit: Spread, values: np.ndarray, axes: np.ndarray) -> Callable:
    """A function that adds ``deviation`` and ``whitened`` to batches of distinct vectors."""
    def whiten_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch, "x")
            offsets = fit.n * x - fit.sums
            deviation = (offsets ** 2).sum(axis=1).tolist()
            for i in np.flatnonzero((offsets.astype(float) ** 2).sum(axis=1) > 2.0 ** 62):
                deviation[i] = _exact_deviation(x[i], fit.n, fit.sums)
            whitened = offsets / fit.n @ axes / np.sqrt(values)
            yield pa.record_batch([batch.column("x"), pa.array(deviation, pa.int64()), pa.array(list(whitened)),
                                   batch.column("copies")], ["x", "deviation", "whitened", "copies"])
    return whiten_vectors


def whiten(vectors: DataFrame, components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row per vector and component.

    ``vectors`` needs ``vec_id`` and ``embedding`` (array of numbers); other columns are
    ignored. Rows whose vector is null or empty, or has a null, non-finite or huge entry,
    are left out; so are vectors of another length than most (of the longest of the most
    common lengths). Repeated rows and ids each keep their rows. All remaining vectors are
    fitted, copies by their number, or each distinct vector once without ``count_copies``;
    ``n`` is their count.

    ``component`` counts from 1 by falling variance, and ``explained`` is its share of it.
    ``deviation`` is the sum of ``(n * x - sum of x) ** 2`` over the dimensions; it is null
    where it doesn't fit a long. ``identity_error`` is the largest entry of the covariance
    of the whitened vectors minus the identity. Directions without variance have no
    component, so equal vectors alone, or an empty table, give no rows.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "whitening")
    rows = on_grid(vectors)
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths.width if lengths else 1
    rows = rows.where(F.size("x") == width)
    copies = F.count("*") if count_copies else F.lit(1).cast("long")
    rows.groupBy("x").agg(copies.alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    values, axes = np.zeros(0), None
    if lengths:
        fit = spread(distinct, "x", width)
        values, axes = directions(fit.covariance, components)
    if not len(values):
        return rows.where("false").select(
            "vec_id", *[F.lit(0).cast(kind).alias(name) for name, kind in (
                ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
                ("explained", "double"), ("identity_error", "double"))])
    distinct.mapInArrow(whitener(fit, values, axes), _SCHEMA).write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    error = np.abs(spread(whitened, "whitened", len(values)).covariance - np.eye(len(values))).max()
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(fit.covariance)])
    return (rows.join(whitened, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error")))
