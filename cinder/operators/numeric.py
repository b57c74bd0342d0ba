"""Integer jobs over text: primality flags, sorting, and sparse matrix products."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cinder.functions.numbers import int32_token
from cinder.functions.tokens import whitespace_tokens
from cinder.operators.relational import with_running_offset

# Witnesses that make the Miller-Rabin test exact for every n < 4,759,123,141,
# which covers the whole 32-bit range.
MILLER_RABIN_BASES = (2, 7, 61)


def is_prime_array(values: np.ndarray) -> np.ndarray:
    """Exact primality for integers below 2**32, vectorised over a NumPy array.

    All products stay below 2**62 because every operand is below 2**31 after
    reduction modulo n, so int64 arithmetic is exact.
    """
    n = np.asarray(values, dtype=np.int64)
    prime = n >= 2
    prime &= ~((n % 2 == 0) & (n > 2))
    odd = prime & (n > 3)
    if not odd.any():
        return prime
    m = np.where(odd, n, 5)
    d = m - 1
    s = np.zeros_like(m)
    while True:
        even = (d % 2 == 0)
        if not even.any():
            break
        d = np.where(even, d // 2, d)
        s = s + even
    for a in MILLER_RABIN_BASES:
        base = np.full_like(m, a) % m
        skip = base == 0
        x = np.ones_like(m)
        e = d.copy()
        b = base.copy()
        while (e > 0).any():
            bit = (e & 1) == 1
            x = np.where(bit, (x * b) % m, x)
            b = (b * b) % m
            e >>= 1
        passed = (x == 1) | (x == m - 1) | skip
        for _ in range(int(s.max())):
            x = (x * x) % m
            passed |= (x == m - 1)
        prime &= ~odd | passed
    return prime


@F.pandas_udf(BooleanType())
def is_prime(n: pd.Series) -> pd.Series:
    """Column function: exact primality of 32-bit integers (Arrow-batched)."""
    return pd.Series(is_prime_array(n.to_numpy(dtype=np.int64)))


def integer_tokens(lines: DataFrame, col: str = "value", name: str = "n") -> DataFrame:
    """One row per whitespace-separated token that is a 32-bit integer."""
    tokens = lines.select(F.explode(whitespace_tokens(col)).alias("_t"))
    return tokens.select(int32_token("_t").alias(name)).filter(F.col(name).isNotNull())


def flag_primes(lines: DataFrame, col: str = "value") -> DataFrame:
    """``n, is_composite, is_prime`` for each distinct integer in the text.

    Below 2 is neither prime nor composite. The test runs once per distinct
    value, after a partially aggregated ``distinct``.
    """
    values = integer_tokens(lines, col).distinct()
    flagged = values.withColumn("_p", is_prime(F.col("n")))
    return flagged.select(
        "n",
        F.when((F.col("n") >= 4) & ~F.col("_p"), 1).otherwise(0).cast("int").alias("is_composite"),
        F.when(F.col("_p"), 1).otherwise(0).cast("int").alias("is_prime"))


# Rows of one value are expanded in slices of at most this many positions, so
# a value that fills a large share of the input is spread over many tasks.
EXPAND_SLICE = 1 << 20


def sort_numbers(lines: DataFrame, col: str = "value", slice_rows: int = EXPAND_SLICE) -> DataFrame:
    """``pos, n``: every integer occurrence in ascending order, duplicates kept.

    Values are first counted (a partial aggregate), positions are assigned to
    the distinct values, and each value is expanded back to its copies in
    bounded slices, so a hot value never lands in one task.
    """
    counts = integer_tokens(lines, col).groupBy("n").agg(F.count(F.lit(1)).alias("_c"))
    starts = with_running_offset(counts, [F.col("n").asc()], weight="_c", name="_start")
    slices = starts.select(
        "n", "_start", "_c",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_c") - 1) / slice_rows).cast("long")))
        .alias("_slice"))
    slices = slices.repartition("n", "_slice")
    lo = F.col("_start") + F.col("_slice") * slice_rows
    hi = F.least(F.col("_start") + F.col("_c") - 1, lo + slice_rows - 1)
    rows = slices.select(F.explode(F.sequence(lo, hi)).alias("pos"), "n")
    return rows.orderBy("pos")


def latest_cells(cells: DataFrame, tag: str) -> DataFrame:
    """``i, k, v`` of the matrix whose cells carry exactly ``tag``.

    A coordinate listed more than once keeps the cell with the largest
    ``cell_id``; if that cell has a null value the coordinate is absent.
    """
    picked = (cells.filter(F.col("tag") == tag)
              .groupBy("row_idx", "col_idx")
              .agg(F.max(F.struct("cell_id", "value")).alias("_last")))
    return (picked.select(F.col("row_idx").alias("i"), F.col("col_idx").alias("k"),
                          F.col("_last.value").alias("v"))
            .filter(F.col("v").isNotNull()))


def matrix_multiply(m: DataFrame, n: DataFrame) -> DataFrame:
    """Product of two sparse matrices in coordinate form ``(i, k, v)`` and ``(k, j, v)``.

    One output cell per ``(i, j)`` with at least one matching inner index;
    products are summed after a partial aggregate on ``(i, j)``.
    """
    left = m.select("i", "k", F.col("v").alias("_a"))
    right = n.select(F.col("i").alias("k"), F.col("k").alias("j"), F.col("v").alias("_b"))
    return (left.join(right, "k").groupBy("i", "j")
            .agg(F.sum(F.col("_a") * F.col("_b")).cast("long").alias("v")))
