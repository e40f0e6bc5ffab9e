"""Whitening of embeddings, with covariances from sums of squares alone.

For two dimensions a and b, var(a + b) = var(a) + var(b) + 2 cov(a, b). So the tasks
add up squares only: of every centred dimension and of every sum of two, as whole
numbers and thus exactly, however the rows are split. The differences give all
covariances, and the eigenvectors of their matrix are the components.

Entries become whole numbers first: floor(1024 * c) + 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rowsmith.llm.storage import stored

SCALE, SHIFT = 1024, 100_000
#: Entries beyond this count as not finite, since their whole numbers would not fit 64 bits.
LARGEST = 2.0**50
#: Rows whose squares are held at a time.
STRIP = 4096


def usable(embedding: Column) -> Column:
    """Whether a vector is there, has entries, and all of them are numbers of a usable size."""
    fine = F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    return F.coalesce(fine & (F.size(embedding) > 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column, all of one length, as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _whole(column: pa.Array, centre: np.ndarray) -> np.ndarray:
    """Whole numbers less ``centre``; as Python's integers if their squares could outgrow 64 bits."""
    x = np.floor(matrix(column) * SCALE).astype(np.int64) + SHIFT - centre
    return x if not x.size or np.abs(x).max() < 2**24 else x.astype(object)


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the whole-number ``sums`` of their dimensions, and components from the strongest on."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    trace: float


def _sums(vectors: DataFrame) -> list[int]:
    """Sum of each dimension."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + _whole(batch.column(0), 0).sum(axis=0).astype(object)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total), pa.decimal128(38))], ["i", "s"])

    rows = vectors.mapInArrow(added, "i long, s decimal(38,0)").groupBy("i").agg(F.sum("s").alias("s"))
    return [int(r.s) for r in rows.orderBy("i").collect()]


def _squares(vectors: DataFrame, centre: np.ndarray) -> dict[tuple[int, int], int]:
    """For each pair of dimensions (i, k), i <= k, the sum of squares of both together; for (i, i), of i alone."""
    first, second = np.triu_indices(len(centre))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(first), object)
        for batch in batches:
            for at in range(0, batch.num_rows, STRIP):
                d = _whole(batch.column(0).slice(at, STRIP), centre)
                rows = [((d[:, i:] + d[:, i : i + 1] * (np.arange(i, d.shape[1]) > i)) ** 2).sum(axis=0) for i in range(d.shape[1])]
                total += np.concatenate(rows).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), pa.array(list(total), pa.decimal128(38))], ["i", "k", "s"])

    rows = vectors.mapInArrow(added, "i long, k long, s decimal(38,0)").groupBy("i", "k").agg(F.sum("s").alias("s"))
    return {(r.i, r.k): int(r.s) for r in rows.collect()}


def fit_whitening(vectors: DataFrame) -> Whitening:
    """Fit on all rows of ``vectors`` (one column of usable vectors of one length).

    What reaches the driver process grows with the square of the number of
    dimensions, never with the rows. Without rows there are no components.
    """
    n, sums = vectors.count(), _sums(vectors)
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    # with d = x - floor(S / n) and r = S - n * floor(S / n), n * x - S is n * d - r, and the squares of that
    # add up to n * n * (sum of d * d) - n * r * r
    rest = [s % n for s in sums]
    squares = _squares(vectors, np.array([s // n for s in sums], np.int64))
    variance = {
        (i, k): n * s - (rest[i] + (rest[k] if i != k else 0)) ** 2 for (i, k), s in squares.items()
    }  # times n * n
    cov = np.zeros((len(sums), len(sums)))
    for i, k in variance:
        twice = 2 * variance[i, i] if i == k else variance[i, k] - variance[i, i] - variance[k, k]
        cov[i, k] = cov[k, i] = twice / (2 * n * n)
    values, components = np.linalg.eigh(cov)
    values, components = values[::-1], components[:, ::-1]
    real = values > max(values[0], 0) * len(sums) * np.finfo(float).eps
    return Whitening(n, sums, components[:, real], values[real], float(np.trace(cov)))


def whiten(vectors: DataFrame, fit: Whitening, components: int = 8) -> DataFrame:
    """``vectors`` (embedding, all usable, and other columns) with two more columns.

    ``whitened`` holds the coordinates on up to ``components`` components, each of
    variance 1 over the fitted rows. ``deviation`` is the sum over the dimensions of
    (n * x - S) ** 2, exact, or null if it has more than 38 digits.
    """
    n, count = fit.n, min(components, len(fit.values))
    centre = np.array([s // n for s in fit.sums], np.int64) if n else np.zeros(0, np.int64)
    rest = np.array([s % n for s in fit.sums], object) if n else np.zeros(0, object)
    project = fit.vectors[:, :count] / np.sqrt(fit.values[:count])
    schema = vectors.select("*", F.array().cast("array<double>").alias("whitened"), F.lit(None).cast("decimal(38,0)").alias("deviation")).schema

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = _whole(batch.column("embedding"), centre)
            small = d.dtype != object and n * d.shape[1] < 2**38
            own, cross = (d * d).sum(axis=1).astype(object), (d @ rest.astype(np.int64) if small else d.astype(object) @ rest).astype(object)
            deviation = [s if s < 10**38 else None for s in n * n * own - 2 * n * cross + (rest * rest).sum()]
            at = (d.astype(np.float64) - (rest / n).astype(np.float64)) @ project
            offsets = np.arange(0, at.size + 1, count, np.int32) if count else np.zeros(len(d) + 1, np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(at.ravel())), pa.array(deviation, pa.decimal128(38))],
                [*batch.schema.names, "whitened", "deviation"],
            )

    return vectors.mapInArrow(projected, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariances of the coordinates in ``whitened`` and the identity matrix."""
    if not components:
        return 0.0
    pairs = [(i, k) for i in range(components) for k in range(i, components)]
    errors = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[k]) - F.lit(float(i == k))) for i, k in pairs]
    return whitened.select(reduce(F.greatest, errors).alias("e")).first().e or 0.0


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of ``vectors`` (vec_id, embedding; other columns are ignored).

    Vectors that are null or empty, or hold an entry that is null, not finite or
    beyond ``LARGEST``, are left out, and so are those of another length than most
    (of equally frequent lengths, the longest counts). The fit is on all others.

    Returns a row per vector and component, from 1 on: vec_id, component, n (the
    number of vectors), deviation, whitened, explained (the component's share of the
    total variance) and identity_error. Directions without variance are no
    components, so one vector, or copies of one, give no rows.
    """
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(usable(F.col("embedding")))
    lengths = kept.groupBy(F.size("embedding").alias("size")).count()
    most = lengths.agg(F.max(F.struct("count", "size")).alias("m")).first().m
    kept = kept.where(F.size("embedding") == (most["size"] if most else 0))
    fit = fit_whitening(kept.select("embedding"))
    count = min(components, len(fit.values))
    rows = stored(whiten(kept, fit, components).drop("embedding"), "whitened")
    error = identity_error(rows, count)
    explained = F.array(*[F.lit(float(v / fit.trace)) for v in fit.values[:count]]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
