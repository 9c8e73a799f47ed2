"""Whitening of embeddings by shifted CholeskyQR.

Centred rows X are orthogonalised without a covariance matrix's loss of digits:
each pass sums the Gram matrix over all rows, takes the Cholesky factor R of it
(with a small shift, so that it always exists) and divides the rows by R. After
a few passes the rows are orthonormal, and X is those rows times the product of all
factors. The singular vectors of that small product are the principal components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import staged, table

# An entry c becomes the whole number floor(STEPS * c) + ORIGIN.
STEPS = 64
ORIGIN = 1_000_000
COMPONENTS = 16
PASSES = 3
# Directions with less than this share of the largest spread count as constant.
LEAST_SPREAD = 1e-11


@dataclass
class Whitening:
    """Means as sums over ``n`` distinct vectors, and unit components by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one column each
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def scores(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.sums) @ (self.components / np.sqrt(self.variances))


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Append ``x`` (whole numbers) to the rows whose vector is complete and finite.

    Vectors of another length than most can't be compared and are left out like
    null ones; of two lengths equally frequent the larger counts.
    """
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.where(F.col(column).isNotNull() & ~bad & (F.size(column) > 0))
    lengths = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + ORIGIN)
    return rows.where(F.size(column) == (lengths["length"] if lengths else 0)).withColumn("x", whole)


def _matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; the difference is taken in whole numbers."""
    return (n * x - sums) / n


def _summed(fit: DataFrame, kind: str, part) -> np.ndarray:
    """Sum over all rows of the arrays that ``part`` makes of each batch, added up in each task first."""

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                value = part(_matrix(batch)).ravel()
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["cell", "value"])

    cells = fit.select("x").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(cells.collect())])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors ``x`` of a table; None if they don't differ at all.

    Components without spread are left out, so there may be fewer than asked for.
    """
    fit = staged(vectors.select("x").distinct(), "vectors")
    n = fit.count()
    if n < 2:
        return None
    sums = _summed(fit, "bigint", lambda x: x.sum(axis=0))
    size = len(sums)
    factors: list[np.ndarray] = []

    def rows(x: np.ndarray) -> np.ndarray:
        q = centred(x, n, sums)
        for factor in factors:
            q = np.linalg.solve(factor.T, q.T).T
        return q

    def gram(x: np.ndarray) -> np.ndarray:
        q = rows(x)
        return q.T @ q

    product = np.eye(size)
    for _ in range(PASSES):
        matrix = _summed(fit, "double", gram).reshape(size, size)
        shift = 11 * size * (size + 1) * np.finfo(float).eps * np.trace(matrix)
        if not shift:
            return None
        factors.append(np.linalg.cholesky(matrix + shift * np.eye(size)).T)
        product = factors[-1] @ product
    # what the last shifts left of the rows' own scale
    left = np.linalg.eigh(_summed(fit, "double", gram).reshape(size, size))
    product = (left[1] * np.sqrt(np.maximum(left[0], 0))).T @ product
    _, spread, directions = np.linalg.svd(product)
    variances = spread ** 2 / n
    kept = min(components, int((spread > LEAST_SPREAD * spread[0]).sum()))
    found = Whitening(n, sums, directions[:kept].T, variances[:kept], variances[:kept] / variances.sum())

    def products(x: np.ndarray) -> np.ndarray:
        scores = found.scores(x)
        return np.vstack([scores.T @ scores, scores.sum(axis=0)])

    check = _summed(fit, "double", products).reshape(kept + 1, kept) / n
    found.identity_error = float(np.abs(check[:-1] - np.outer(check[-1], check[-1]) - np.eye(kept)).max())
    return found


def whiten(vectors: DataFrame, found: Whitening, key: str = "vec_id") -> DataFrame:
    """(key, component, deviation, whitened, explained) of each row of ``vectors`` (key, x), one row a component.

    ``deviation`` is the sum of (n * x - sum)^2 over the vector, exact, or null
    where that needs more than 63 bits.
    """
    kept = len(found.variances)

    def run(batches):
        for batch in batches:
            x = _matrix(batch) if batch.num_rows else np.zeros((0, len(found.sums)), np.int64)
            off = found.n * x - found.sums
            fits = (off.astype(float) ** 2).sum(axis=1) < 9.2e18
            deviation = pa.array((off * off).sum(axis=1), mask=~fits)
            every = np.repeat(np.arange(len(x)), kept)
            number = np.tile(np.arange(kept), len(x))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(every)), pa.array(number + 1, pa.int32()), deviation.take(pa.array(every)),
                 pa.array(found.scores(x).ravel()), pa.array(found.explained[number])], [key, "component", "deviation", "whitened", "explained"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, "x").mapInArrow(run, f"{key} {kind}, component int, deviation bigint, whitened double, explained double")


def whiten_embeddings(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) of every usable vector.

    Components are fitted on each distinct vector once, so copies don't pull them.
    Copies, also whole repeated rows, get equal results. Null vectors and vectors with null or non-finite
    entries give no rows; neither does a table whose vectors don't differ. Other
    columns are ignored.
    """
    rows = usable(vectors.select(key, column), column)
    found = fit_whitening(rows, components)
    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    return whiten(rows, found, key).select(key, "component", F.lit(found.n).cast("long").alias("n"), "deviation", "whitened", "explained",
                                           F.lit(found.identity_error).alias("identity_error"))


def whitening_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whitened leading components of every embedding."""
    return whiten_embeddings(table(spark, sf_dir, "embeddings"))
