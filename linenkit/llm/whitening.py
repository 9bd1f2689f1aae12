"""Whitening of embeddings along their principal components, found by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.llm.tables import read, small_batches, stored

COMPONENTS = 8
#: Entries are held as whole numbers, so sums over any number of rows are exact and don't depend on how the rows are dealt out.
UNITS, SHIFT = 1024, 100_000
#: Larger entries, either way, count as not finite: they would overflow the sums.
LARGEST = 2.0 ** 31


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """`id` and `x`, the entries c of each vector as floor(UNITS * c) + SHIFT.

    Null and empty vectors and those with a null or non-finite entry are left out, and so are vectors
    whose length isn't the most frequent one (the larger among equals).
    """
    c = F.col(vector_column).cast("array<double>")
    fits = F.forall(c, lambda v: v.isNotNull() & (F.abs(v) < LARGEST))  # false for NaN, which is above all numbers
    rows = vectors.where(F.coalesce((F.size(c) > 0) & fits, F.lit(False))).select(
        F.col(id_column).alias("id"), F.transform(c, lambda v: F.floor(UNITS * v) + SHIFT).alias("x"))
    rows = stored(rows, "vectors")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (length["length"] if length else 0))


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "DOUBLE") -> np.ndarray:
    """The sum of `of`(x), a vector of `size` numbers, over matrices x that hold all rows. Tasks hand on one vector each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(matrix(batch.column("x"))) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["part"])

    parts = rows.select("x").mapInArrow(run, f"part ARRAY<{kind}>")
    return np.array([v or 0 for v in parts.agg(*[F.sum(F.col("part")[i]) for i in range(size)]).first()])


@dataclass
class Whitening:
    """n vectors with sums S; the columns of `directions` are unit components with standard deviations `deviations`."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Components without deviation give 0."""
        scale = np.divide(1, self.deviations, out=np.zeros_like(self.deviations), where=self.deviations > 0)
        return self.centred(x) @ self.directions * scale


def orthogonal(vector: np.ndarray, to: list[np.ndarray]) -> np.ndarray:
    """What is left of a vector beside the given unit vectors. The second pass removes what rounding left in the first."""
    for _ in range(2 if to else 0):
        vector = vector - np.array(to).T @ (np.array(to) @ vector)
    return vector


def fit(rows: DataFrame, components: int = COMPONENTS, steps: int | None = None) -> Whitening:
    """Mean, components and standard deviations of the vectors in column `x`, whole numbers, as many in each.

    With centred rows X, each step takes the products u = Xv and X'u in one pass over the rows. All v are
    orthogonalised against each other, and so are all u. A u has an entry for each row and is never stored: it is X times a
    short vector z, and its products with earlier ones follow from their X'u. The numbers that link u and v form a small
    bidiagonal matrix, whose singular vectors and values give components and deviations.

    By default there are as many steps as dimensions, so equal deviations are found as well. Fewer `steps`
    do for the first components of long vectors.
    """
    first = rows.first()
    if first is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    size = len(first["x"])
    *sums, n = summed(rows, lambda x: np.append(x.sum(axis=0), len(x)), size + 1, "BIGINT").tolist()
    model = Whitening(n, np.array(sums), np.zeros((size, 0)), np.zeros(0), 0.0)
    variance = summed(rows, lambda x: np.array([np.square(model.centred(x)).sum()]), 1)[0] / n
    steps, random = min(steps or size, size), np.random.default_rng(0)
    vs, zs, ws = [], [], []  # of each step: v, and z and X'u for its u
    bidiagonal, beta = np.zeros((steps, steps)), 0.0
    v = random.standard_normal(size)
    for step in range(steps):
        if beta <= 1e-13 * np.sqrt(n * variance):  # nothing new in that direction: begin anew beside all before
            beta, v = 0.0, orthogonal(random.standard_normal(size), vs)
        v = v / np.linalg.norm(v)
        vs.append(v)
        z = v - sum((w @ v) * old for w, old in zip(ws, zs))

        def products(x: np.ndarray) -> np.ndarray:
            x = model.centred(x)
            u = x @ z
            return np.append(u @ x, u @ u)

        *w, squared = summed(rows, products, size + 1)
        alpha = np.sqrt(squared)
        if step:
            bidiagonal[step - 1, step] = beta
        bidiagonal[step, step] = alpha
        if alpha <= 1e-13 * np.sqrt(n * variance):
            beta = 0.0
            zs.append(np.zeros(size))
            ws.append(np.zeros(size))
            continue
        zs.append(z / alpha)
        ws.append(np.array(w) / alpha)
        v = orthogonal(ws[-1], vs)
        beta = np.linalg.norm(v)
    values, right = np.linalg.svd(bidiagonal)[1:]
    keep = min(components, steps)
    directions = np.array(vs).T @ right[:keep].T
    return Whitening(n, model.sums, directions / np.linalg.norm(directions, axis=0), values[:keep] / np.sqrt(n), variance)


def deviation(model: Whitening, x: np.ndarray) -> list[int]:
    """The sum of (n * x - S)^2 over the entries of each row, exactly."""
    far = model.n * x - model.sums
    if len(far) and float(np.abs(far).max()) ** 2 * far.shape[1] < 2 ** 62:
        return np.square(far).sum(axis=1).tolist()
    return [sum(v * v for v in row) for row in far.tolist()]


def whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """One row for each row of `rows` (`id`, `x`) and component, numbered from 1: id, component, n, deviation, whitened, explained, identity_error.

    explained is the component's share of all variance. deviation is the row's squared distance from the mean in
    units of 1 / n, null beyond the range of BIGINT. identity_error tells how far the covariance of all whitened rows is from
    the identity.
    """
    keep = model.directions.shape[1]
    if not keep:
        error = 0.0
    else:
        def products(x: np.ndarray) -> np.ndarray:
            y = model.whiten(x)
            return np.concatenate([(y.T @ y).ravel(), y.sum(axis=0)])

        sums = summed(rows, products, keep * keep + keep) / model.n
        mean = sums[keep * keep:]
        error = float(np.abs(sums[:keep * keep].reshape(keep, keep) - np.outer(mean, mean) - np.eye(keep)).max())
    share = np.square(model.deviations) / (model.variance or 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x")) if batch.num_rows else np.zeros((0, keep), np.int64)
            if not len(x):
                continue
            number = pa.array(np.repeat(np.arange(len(x)), keep))
            exact = pa.array([d if d < 2 ** 63 else None for d in deviation(model, x)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(number), pa.array(np.tile(np.arange(1, keep + 1, dtype=np.int32), len(x))), exact.take(number),
                 pa.array(model.whiten(x).ravel()), pa.array(np.tile(share, len(x)))], ["id", "component", "deviation", "whitened", "explained"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.select("id", "x").mapInArrow(run, f"id {kind}, component INT, deviation BIGINT, whitened DOUBLE, explained DOUBLE")
    return found.select("id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def whiten(vectors: DataFrame, components: int = COMPONENTS, steps: int | None = None, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Vectors projected on their first principal components, each scaled to a deviation of 1; see `whole_vectors`, `fit` and `whitened`."""
    small_batches(vectors.sparkSession)
    rows = whole_vectors(vectors, id_column, vector_column)
    return whitened(rows, fit(rows, components, steps)).withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """All embeddings along their first eight components."""
    return whiten(read(spark, location, "embeddings"))
