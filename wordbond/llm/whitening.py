"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Sums and products are formed where the vectors are; the driver only sees one number per dimension and one per
pair of dimensions.  There *spectrum slicing* finds the components one after another:

* The signs in an LDL' factorisation of the covariance less ``shift`` tell how many eigenvalues are larger than
  ``shift``.  Halving an interval by these counts isolates the k-th largest eigenvalue.
* Rayleigh quotient iteration from there converges to its vector in a few steps.
* Counts just above and below the result certify that it is number k.

The covariance is brought to tridiagonal form first, which keeps the eigenvalues and makes a count a single
pass over the diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NEGLIGIBLE = 1e-10  # variance that rounding alone could cause, as a share of the largest


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size > 0:
            mirror /= size
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(1).copy()


def count_larger(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are larger than ``shift``."""
    tiny = np.finfo(float).tiny ** 0.5
    larger, pivot = 0, 1.0
    for entry, square in zip((diagonal - shift).tolist(), [0.0, *(side * side).tolist()]):
        pivot = entry - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        larger += pivot > 0
    return larger


def leading_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues in falling order and their unit vectors as columns, without negligible ones.

    Equal eigenvalues get vectors at right angles.
    """
    size = len(covariance)
    diagonal, side = tridiagonal(covariance)
    reach = float(np.abs(covariance).sum(axis=1).max(initial=0))
    blur = 4 * size * np.finfo(float).eps * reach  # how far rounding can move an eigenvalue
    random = np.random.default_rng(size)
    values: list[float] = []
    vectors = np.zeros((size, 0))

    def count(shift: float) -> int:
        return count_larger(diagonal, side, shift)

    def step(shift: float, vector: np.ndarray) -> np.ndarray:
        """One step of inverse iteration, at right angles to the vectors found before."""
        for nudge in (0, blur / 16, blur / 4):
            try:
                vector = np.linalg.solve(covariance - (shift + nudge) * np.eye(size), vector)
                break
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                continue
        vector = vector / np.linalg.norm(vector)
        for _ in range(2):
            vector = vector - vectors @ (vectors.T @ vector)
            vector /= np.linalg.norm(vector)
        return vector

    for k in range(min(wanted, size) if reach > 0 else 0):
        low, high = -blur, reach + blur
        isolated = found = False
        while not found:
            middle = (low + high) / 2
            if count(middle) > k:
                low = middle
            else:
                high = middle
            isolated = isolated or (count(low) == k + 1 and count(high) == k)
            narrow = high - low <= blur
            if not (isolated or narrow):
                continue
            vector = step((low + high) / 2, random.standard_normal(size))
            for _ in range(8):
                value = float(vector @ covariance @ vector)
                if not low - blur <= value <= high + blur:
                    break  # it went to a neighbour: halve the interval further
                if np.linalg.norm(covariance @ vector - value * vector) <= blur:
                    found = count(value - 2 * blur) > k >= count(value + 2 * blur)
                    if found:
                        break
                vector = step(value, vector)
            if narrow and not found:
                raise ArithmeticError(f"component {k + 1} did not converge")
        if value <= max(NEGLIGIBLE * (values[0] if values else value), blur):
            break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _whole_entries(vectors: DataFrame, steps: int) -> DataFrame:
    """(id, entries): finite vectors of the usual length, entries as whole numbers of 1/steps."""
    finite = F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    lengths = usable.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size("vector") == (usual["length"] if usual else 0))
    return usable.select("id", F.transform("vector", lambda c: F.floor(c * float(steps))).alias("entries"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The last column of a batch, lists of equal length, as a matrix."""
    lists = batch.column(batch.num_columns - 1)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _column_sums(entries: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of every dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = np.concatenate([[batch.num_rows], _matrix(batch).sum(axis=0)])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["i", "total"])

    partial = entries.select("entries").mapInArrow(run, "i long, total long")
    rows = partial.groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("i").collect()
    totals = [int(row["total"]) for row in rows]
    return (totals[0], totals[1:]) if totals else (0, [])


class _Centred:
    """Distances from the mean, from exact whole numbers: ``count`` times an entry less the dimension's sum."""

    def __init__(self, count: int, sums: list[int]) -> None:
        self.count, self.sums = count, np.array(sums, np.int64)

    def whole(self, batch: pa.RecordBatch) -> np.ndarray:
        return _matrix(batch) * self.count - self.sums

    def scaled(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.whole(batch) / self.count


def _covariance(entries: DataFrame, centred: _Centred, projection: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors times ``projection``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((projection.shape[1],) * 2)
        for batch in batches:
            values = centred.scaled(batch) @ projection
            total += values.T @ values
        cells = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "total"])

    partial = entries.select("entries").mapInArrow(run, "cell long, total double")
    cells = partial.groupBy("cell").agg(F.sum("total").alias("total")).toArrow().sort_by("cell")
    return cells["total"].to_numpy().reshape((projection.shape[1],) * 2) / centred.count


def whiten(
    vectors: DataFrame, components: int = 32, steps: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row for every usable vector and component: (id, component, n, deviation, whitened, explained, identity_error).

    Entries are rounded down to multiples of 1/``steps``, in which all results are stated; this makes sums exact and
    the same on any number of tasks.  ``n`` is the number of vectors, ``deviation`` the sum of (n * entry - sum of the
    dimension)^2, null where that exceeds a long; ``whitened`` the coordinate along the component over its standard
    deviation, ``explained`` the component's share of all variance, and ``identity_error`` how far the covariance
    of the results is from the identity.

    Vectors that are null or empty or hold null or non-finite entries are left out, as are those of another length than most.
    Repeated rows and null ids count like others.  There are no rows for components without
    variance, so none at all for an empty table or equal vectors.  Entries must be below 2**40.
    """
    vector = F.col(vector_col).cast("array<double>").alias("vector")
    entries = _whole_entries(vectors.select(F.col(id_col).alias("id"), vector), steps)
    count, sums = _column_sums(entries)
    values, axes = np.zeros(0), np.zeros((len(sums), 0))
    variance, error = 1.0, 0.0
    centred = _Centred(count, sums)
    if count:
        covariance = _covariance(entries, centred, np.eye(len(sums)))
        variance = float(np.trace(covariance))
        values, axes = leading_components(covariance, components)
    projection = axes / np.sqrt(values)
    if len(values):
        error = float(np.abs(_covariance(entries, centred, projection) - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not len(values):
                continue
            whole = centred.whole(batch)
            too_large = (whole.astype(float) ** 2).sum(axis=1) >= 2.0**63
            whitened = whole / count @ projection
            offsets = np.arange(len(whole) + 1, dtype=np.int32) * len(values)
            columns = [
                batch.column(0),
                pa.array((whole * whole).sum(axis=1), mask=too_large),
                pa.ListArray.from_arrays(offsets, whitened.ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "whitened"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    rows = entries.mapInArrow(run, f"id {id_type}, deviation long, whitened array<double>")
    rows = rows.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*(F.lit(float(value / variance)) for value in values)).cast("array<double>")
    return rows.select(
        F.col("id").alias(id_col),
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitening_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding along the 32 strongest components."""
    return whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
