"""Whitening of vectors from exact variances of single dimensions and of sums of two."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.storage import stored
from cinder.sources.tables import load_table

SCALE, SHIFT = 64, 1_000_000  # an entry c becomes the whole number floor(64 c) + 1,000,000
COMPONENTS = 16
# Entries beyond this size don't fit the whole numbers above; their vectors are left out like non-finite ones.
LARGEST = float(1 << 40)
# Numbers squared at once by a task.
CHUNK = 1 << 20
# A component must explain more than this share of the variance; below it lies only rounding.
LEAST_SHARE = 1e-12

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


@dataclass
class Whitening:
    """What the fit list says: its size, each dimension's sum, and the components with their variances."""

    n: int
    sums: list[int]
    components: np.ndarray  # one column each
    variances: np.ndarray
    total: float


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: the entries as whole numbers, for vectors whose entries are all finite."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)) & (F.size("embedding") > 0)
    numbers = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    return vectors.filter(usable).select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("x"))


def matrices(batches: Iterator[pa.RecordBatch], column: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with the list column ``column`` as a matrix of whole numbers."""
    step = max(1, CHUNK // width)
    for batch in batches:
        for first in range(0, len(batch), step):
            part = batch.slice(first, step)
            yield part, part.column(column).flatten().to_numpy().reshape(len(part), width)


def exact_sum(squares: np.ndarray, largest: int) -> list[int]:
    """Column sums of whole numbers up to ``largest`` without overflow."""
    if largest * len(squares) < 1 << 62:
        return squares.sum(axis=0).tolist()
    low, high = squares & 0xFFFFFFFF, squares >> 32
    return [int(h) * (1 << 32) + int(a) for a, h in zip(low.sum(axis=0), high.sum(axis=0), strict=True)]


def squares_of_sums(centre: list[int]):
    """A function from rows ``x`` to ``i, j, total``: squares of each centred dimension (i = j) and of each sum of two."""
    width = len(centre)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [[0] * (width - i) for i in range(width)]
        for _, numbers in matrices(batches, 0, width):
            centred = numbers - np.asarray(centre)
            largest = 4 * int(np.abs(centred).max()) ** 2
            if largest >= 1 << 62:
                centred = centred.astype(object)
            for i in range(width):
                added = centred[:, i:] + centred[:, i:i + 1]
                added[:, 0] = centred[:, i]
                found = exact_sum(added * added, largest)
                totals[i] = [a + b for a, b in zip(totals[i], found, strict=True)]
        for i, own in enumerate(totals):
            if any(own):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i] * len(own), pa.int32()), pa.array(range(i, width), pa.int32()), pa.array(map(str, own))],
                    ["i", "j", "total"])

    return squares


def covariance(n: int, rests: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """Covariances from the variances of all dimensions and of all sums of two.

    For two dimensions, 2 cov(a, b) = var(a + b) - var(a) - var(b). The squares
    are taken around whole numbers, which miss each mean by ``rest / n``. That
    is put right in whole numbers too, so each entry is rounded once.
    """
    width = len(rests)
    single = [n * squares.get((i, i), 0) - rests[i] ** 2 for i in range(width)]
    out = np.empty((width, width))
    for i in range(width):
        out[i, i] = single[i] / n**2
        for j in range(i + 1, width):
            both = n * squares.get((i, j), 0) - (rests[i] + rests[j]) ** 2
            out[i, j] = out[j, i] = (both - single[i] - single[j]) / (2 * n**2)
    return out


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the column ``x`` of ``distinct``, one row for each different vector; None without rows.

    Tasks send one number for each pair of dimensions, so what reaches the
    driver depends on the dimensions only.
    """
    totals = distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("i").collect()
    if not totals:
        return None
    if len({row.n for row in totals}) > 1:
        raise ValueError("the vectors have different lengths")
    n, sums = totals[0].n, [int(row.sum) for row in totals]
    centre = [total // n for total in sums]
    found = distinct.select("x").mapInArrow(squares_of_sums(centre), "i int, j int, total string").groupBy("i", "j").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    matrix = covariance(n, [total % n for total in sums], {(row.i, row.j): int(row.total) for row in found})
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > LEAST_SHARE * max(np.trace(matrix), 0)]
    return Whitening(n, sums, vectors[:, order], values[order], float(np.trace(matrix)))


def projected(numbers: np.ndarray, model: Whitening) -> np.ndarray:
    """The whitened components of rows of whole numbers."""
    centre = np.array([total // model.n for total in model.sums])
    rest = np.array([total % model.n / model.n for total in model.sums])
    return ((numbers - centre) - rest) @ model.components / np.sqrt(model.variances)


def deviations(numbers: np.ndarray, model: Whitening) -> list[int | None]:
    """The exact sum of (n x - S) squared over each row; None where a long cannot hold it."""
    centre = np.array([total // model.n for total in model.sums])
    rest = np.array([total % model.n for total in model.sums])
    centred = numbers - centre
    if (int(np.abs(centred).max()) + 1) ** 2 * model.n**2 * numbers.shape[1] < 1 << 63:
        return ((centred * model.n - rest) ** 2).sum(axis=1).tolist()
    found = ((centred.astype(object) * model.n - rest.astype(object)) ** 2).sum(axis=1)
    return [int(value) if value < 1 << 63 else None for value in found]


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of all whitened fit rows and the identity."""
    width, size = len(model.sums), len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for _, numbers in matrices(batches, 0, width):
            rows = projected(numbers, model)
            total += np.vstack([rows.T @ rows, rows.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["cell", "total"])

    cells = distinct.select("x").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.array([row.total for row in cells.orderBy("cell").collect()]).reshape(size + 1, size) / model.n
    return float(np.abs(total[:size] - np.outer(total[size], total[size]) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector of ``vec_id, embedding`` and each of its leading principal components.

    ``whitened`` is the vector's centred projection on the component at unit
    variance, ``explained`` the component's share of all variance, ``n`` the
    number of different vectors fitted, ``deviation`` the exact squared
    distance from their mean in units of 1 / n, and ``identity_error`` how far
    the whitened fit rows are from uncorrelated unit variance.

    Entries are taken as whole numbers, 64 to the unit. Each different vector
    counts once in the fit, whatever its copies. Vectors that are null, empty
    or hold null, non-finite or huge entries (from 2 to the power of 40) are
    left out. Components without variance are left out too, so a table with
    fewer than two different vectors gives no rows. Vectors of different
    lengths are an error. A deviation that no long can hold is null.
    """
    rows = whole_numbers(vectors)
    distinct = stored(rows.select("x").distinct(), "fit-list")
    model = fit(distinct, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], f"{WHITENED}, identity_error double")
    size = len(model.variances)
    explained = model.variances / model.total

    def components_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, numbers in matrices(batches, 1, len(model.sums)):
            repeat = np.repeat(np.arange(len(part)), size)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(repeat)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(part))),
                pa.array(np.full(len(repeat), model.n)), pa.array(deviations(numbers, model), pa.int64()).take(pa.array(repeat)),
                pa.array(projected(numbers, model).reshape(-1)), pa.array(np.tile(explained, len(part)))],
                [field.split()[0] for field in WHITENED.split(", ")])

    return rows.mapInArrow(components_of, WHITENED).withColumn("identity_error", F.lit(identity_error(distinct, model)))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All stored vectors on their leading whitened components."""
    return whiten(load_table(spark, folder, "embeddings"))
