"""Whitening of embeddings: coordinates along the main axes of variation, scaled to unit variance.

Vectors are rounded down to a grid, and equal ones are grouped, so that each distinct vector is
measured and whitened once, however often it occurs, and its result is joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import map_batches, stored

# A vector that holds at least one of this many rows is joined by broadcast, so there are never more than that.
COMMON_VECTORS = 1000


def _vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a batch (rows x dimensions) and their weights."""
    return batch.column("x").flatten().to_numpy().reshape(len(batch), -1), batch.column("weight").to_numpy()


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weight, and per dimension the weighted sum."""
    for batch in batches:
        if len(batch):
            x, weight = _vectors(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(x.shape[1])), pa.array(np.full(x.shape[1], weight.sum())), pa.array(weight @ x)], ["i", "n", "total"])


def _products(mean: np.ndarray):
    """Weighted sums of the products of centred dimensions, one row per pair of them."""
    upper = np.triu_indices(len(mean))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            x, weight = _vectors(batch)
            centred = x - mean
            total += (centred * weight[:, None]).T @ centred
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], ["i", "j", "total"])
    return run


def _whiten(n: int, sums: list[int], axes: np.ndarray):
    """Exact squared distance from the mean, times n squared, and the whitened coordinates of each vector."""
    exact = np.array([s % 2**64 for s in sums], dtype=np.uint64).view(np.int64)
    mean = np.array([s / n for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, _ = _vectors(batch)
            centred = x - mean
            # Integers that overflow in between still end up right when the result fits.
            deviation = ((x * np.int64(n) - exact) ** 2).sum(axis=1)
            too_large = (centred * centred).sum(axis=1) * float(n) ** 2 >= 2.0**63 * (1 - 1e-9)
            coordinates = pa.array((centred @ axes).ravel())
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("copies"), batch.column("weight"), pa.array(deviation, mask=too_large),
                 pa.ListArray.from_arrays(ends, coordinates)],
                ["x", "copies", "weight", "deviation", "whitened"])
    return run


RESULT = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4,
           steps: int = 256, by_count: bool = False) -> DataFrame:
    """Coordinates of every vector along the ``components`` axes with the greatest variance, each scaled to variance 1.

    Entries are rounded down to a grid of ``steps`` per unit.  Mean and covariance count each distinct
    grid vector once, or as often as it occurs with ``by_count``.

    Returns one row per vector and component: ``id``, ``component`` (from 1, greatest variance first),
    ``n`` (vectors counted), ``deviation`` (squared distance from the mean in grid steps, times n
    squared; null beyond a long), ``whitened``, ``explained`` (the axis's share of all variance) and
    ``identity_error`` (how far the covariance of the results is from the identity, at most).

    Vectors that are null, empty, or hold null or non-finite entries have no row; those with a null or
    repeated id count each.  Axes without variance are left out, so equal vectors or an empty table give
    no rows.  Vectors of different lengths are an error.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    grid = F.transform(vector_col, lambda c: F.floor(c.cast("double") * steps).cast("long"))
    rows = stored(vectors.filter(finite & (F.size(vector_col) > 0)).select(F.col(id_col).cast("long").alias("id"), grid.alias("x")),
                  "grid-vectors")
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("copies"), weight.alias("weight")), "distinct-vectors")

    sizes = distinct.agg(F.min(F.size("x")), F.max(F.size("x")), F.sum("copies")).first()
    if sizes[0] != sizes[1]:
        raise ValueError(f"the vectors have between {sizes[0]} and {sizes[1]} entries")
    if sizes[0] is None:
        return spark.createDataFrame([], RESULT)
    totals = map_batches(distinct, _sums, "i long, n long, total long").groupBy("i").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("i").collect()
    n, sums = totals[0]["n"], [int(r["total"]) for r in totals]
    covariance = np.zeros((len(sums), len(sums)))
    products = map_batches(distinct, _products(np.array([s / n for s in sums])), "i long, j long, total double")
    for i, j, total in products.groupBy("i", "j").agg(F.sum("total")).collect():
        covariance[i, j] = covariance[j, i] = total / n

    variances, axes = np.linalg.eigh(covariance)
    best = np.argsort(-variances)[:components]
    best = best[variances[best] > variances.max() * len(sums) * np.finfo(float).eps]
    if not len(best):
        return spark.createDataFrame([], RESULT)
    results = stored(map_batches(distinct, _whiten(n, sums, axes[:, best] / np.sqrt(variances[best])),
                                 "x array<long>, copies long, weight long, deviation long, whitened array<double>"), "whitened-vectors")

    def mean_of(value: F.Column) -> F.Column:
        return F.sum(value * F.col("weight")) / n

    w = [F.col("whitened")[i] for i in range(len(best))]
    errors = [F.abs(mean_of(a * b) - mean_of(a) * mean_of(b) - float(i == j)) for i, a in enumerate(w) for j, b in enumerate(w) if i <= j]
    error = max(results.agg(*errors).first())

    results = results.drop("weight")
    is_common = F.col("copies") * COMMON_VECTORS >= sizes[2]
    common = F.broadcast(results.filter(is_common))
    joined = rows.join(common, "x").union(
        rows.join(common.select("x"), "x", "left_anti").join(results.filter(~is_common), "x"))
    shares = F.array(*(F.lit(float(v)) for v in variances[best] / np.trace(covariance)))
    return joined.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"))
