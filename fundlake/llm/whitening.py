"""Whitening of vectors: leading principal components by slicing the covariance's spectrum.

Spark gathers the distinct vectors' means and centred covariance as partial sums per task.
Of that small matrix, counts of eigenvalues above a shift (the inertia of its LDLᵀ
factors) isolate each leading eigenvalue, Rayleigh quotient iteration refines it, and two
more counts certify that it is the one with that number. All vectors are then projected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.common import prepare_workers, staged, table


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by LDLᵀ with complete pivoting."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(a.diagonal())
        i = int(diagonal.argmax())
        p, q = np.unravel_index(np.abs(np.tril(a, -1)).argmax(), a.shape)
        if diagonal[i] >= 0.64 * abs(a[p, q]):
            if not diagonal[i]:
                break  # what is left is zero: these eigenvalues equal the shift
            above += a[i, i] > 0
            pivot = [i]
        else:
            above += 1  # such a block of two has one positive and one negative eigenvalue
            pivot = [p, q]
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
    return int(above)


def _refined(matrix: np.ndarray, shift: float, found: list[np.ndarray], tolerance: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept orthogonal to the vectors already found."""
    basis = np.array(found).reshape(-1, len(matrix))
    x = np.random.default_rng(len(found)).standard_normal(len(matrix))
    close = False
    for step in range(30):
        x -= basis.T @ (basis @ x)
        x /= np.linalg.norm(x)
        value = x @ matrix @ x
        if close:
            break
        # One step more takes a close vector to full precision.
        close = np.linalg.norm(matrix @ x - value * x) <= tolerance
        if step > 2:
            shift = value
        # The least nudge keeps the system solvable where the shift is an eigenvalue.
        x = np.linalg.solve(matrix - (shift + tolerance / 8) * np.eye(len(matrix)), x)
    return value, x


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues, falling, and their unit eigenvectors as rows.

    Fewer where the matrix has a lower rank. Equal eigenvalues get orthogonal vectors.
    """
    size = np.trace(matrix)
    tolerance = 4e-16 * size * len(matrix)
    counts = {2 * size: 0}

    def count(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_above(matrix, shift)
        return counts[shift]

    values, vectors = [], []
    for number in range(1, min(most, count(16 * tolerance)) + 1 if size > 0 else 1):
        while True:
            low = max(s for s, above in counts.items() if above >= number)
            high = min(s for s, above in counts.items() if above < number)
            middle = (low + high) / 2
            narrow = high - low <= 4 * tolerance
            if narrow or counts[low] - counts[high] == 1:
                value, vector = _refined(matrix, middle, vectors, tolerance)
                if count(value - 2 * tolerance) >= number > count(value + 2 * tolerance):
                    break
                if narrow:
                    raise ArithmeticError(f"eigenvalue {number} could not be certified")
            count(middle)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(-1, len(matrix))


class Whitening(NamedTuple):
    rows: int  # distinct vectors behind the fit
    sums: list[int]  # their exact sum in each dimension
    values: np.ndarray  # eigenvalues of their covariance, falling
    vectors: np.ndarray  # unit eigenvectors, one a row
    trace: float
    identity_error: float  # largest entry of the whitened covariance minus the identity

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of each row of ``x``."""
        return _centred(x, self.rows, self.sums) @ self.vectors.T / np.sqrt(self.values)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(x: np.ndarray, rows: int, sums: list[int]) -> np.ndarray:
    whole = np.array([s // rows for s in sums])
    return (x - whole) - np.array([s % rows / rows for s in sums])


def _sum(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """Sum ``part`` of all rows: each task adds up its own, Spark adds up the tasks' by cell."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch.column(0)))
        if np.ndim(total):
            yield pa.record_batch({"cell": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})

    parts = vectors.mapInArrow(add, f"cell long, value {kind}")
    total = F.sum(F.col("value").cast("decimal(38,0)" if kind == "long" else "double"))
    return [row.total for row in parts.groupBy("cell").agg(total.alias("total")).orderBy("cell").collect()]


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on each distinct ``vector`` (whole numbers, all of one length) once; None without rows."""
    prepare_workers(vectors.sparkSession)
    distinct = staged(vectors.select("vector").distinct(), "distinct-vectors")
    rows = distinct.count()
    if not rows:
        return None
    sums = [int(s) for s in _sum(distinct, lambda x: x.sum(0), "long")]

    def products(x: np.ndarray) -> np.ndarray:
        y = _centred(x, rows, sums)
        return y.T @ y

    covariance = np.array(_sum(distinct, products)).reshape(len(sums), -1) / rows
    covariance = (covariance + covariance.T) / 2
    model = Whitening(rows, sums, *leading_eigenpairs(covariance, components), np.trace(covariance), 0.0)
    if not len(model.values):
        return model

    def moments(x: np.ndarray) -> np.ndarray:
        z = np.column_stack([np.ones(len(x)), model.project(x)])
        return z.T @ z

    seen = np.array(_sum(distinct, moments)).reshape(len(model.values) + 1, -1) / rows
    seen = seen[1:, 1:] - np.outer(seen[0, 1:], seen[0, 1:])
    return model._replace(identity_error=float(np.abs(seen - np.eye(len(seen))).max()))


def _deviations(x: np.ndarray, model: Whitening) -> list[int]:
    """Sum over dimensions of (rows * x - sums)², exact at any size."""
    largest = model.rows * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
    kind = np.int64 if largest < 2**62 else object
    off = x.astype(kind) * model.rows - np.array(model.sums, kind)
    if kind is object or int(np.abs(off).max(initial=0)) ** 2 * x.shape[1] >= 2**63:
        off = off.astype(object)
    return (off**2).sum(1).tolist()


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened leading components of every row of ``vectors``, fitted on its distinct vectors.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers of one length. Rows
    with a null or empty vector, or a null in it, are left out. The result has one row for
    each row and component: ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation``
    (squared distance of n times the vector from the sums), ``whitened``, ``explained`` (share
    of the variance) and ``identity_error``. Components without variance don't appear, so
    equal vectors alone give no rows. Repeated ids and other columns don't matter.
    """
    usable = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).filter("size(vector) > 0 and forall(vector, x -> x is not null)")
    model = fit_whitening(usable, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"))
            z = model.project(x)
            row = pa.array(np.repeat(np.arange(len(x)), z.shape[1]))
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id").take(row),
                    "component": pa.array(np.tile(np.arange(1, z.shape[1] + 1, dtype=np.int32), len(x))),
                    "deviation": pa.array(_deviations(x, model), pa.decimal128(38)).take(row),
                    "whitened": pa.array(z.ravel()),
                }
            )

    names = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, deviation decimal(38,0), whitened double"
    if model is None or not len(model.values):
        return usable.sparkSession.createDataFrame([], f"{schema}, n long, explained double, identity_error double").select(*names)
    explained = F.element_at(F.array(*(F.lit(float(v / model.trace)) for v in model.values)), F.col("component"))
    constants = {"n": F.lit(model.rows).cast("long"), "explained": explained, "identity_error": F.lit(model.identity_error)}
    return usable.mapInArrow(project, schema).withColumns(constants).select(*names)


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen whitened components of every embedding, in steps of 1/64."""
    finite = "embedding is not null and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    # Entries past 1e12 steps count as 1e12, so that whole numbers can hold them.
    steps = "transform(embedding, c -> cast(floor(greatest(least(64D * c, 1e12D), -1e12D)) as long) + 1000000)"
    vectors = table(spark, root, "embeddings").filter(finite).selectExpr("vec_id", f"{steps} as vector")
    return whiten(vectors).withColumn("deviation", F.expr("try_cast(deviation as long)"))
