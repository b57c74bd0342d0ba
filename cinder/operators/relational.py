"""Relational building blocks: counts, top-k, row fetches, ordering positions, lists per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinder.session import materialize

def binary_order(cols: Sequence[str]) -> list[Column]:
    """Ascending, nulls first: Spark compares strings by their UTF-8 bytes,
    which is code point order, so upper case sorts before lower case."""
    return [F.col(c).asc_nulls_first() for c in cols]


def count_where(df: DataFrame, predicate: Column, name: str = "n") -> DataFrame:
    """One row: the number of rows that satisfy ``predicate`` (0 if none)."""
    return df.filter(predicate).agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: Sequence[str], counted: str | None = None,
             name: str = "n") -> DataFrame:
    """Rows per key, or non-null ``counted`` values per key; the keys are always returned.

    Grouping aggregates partially before the shuffle, so a key holding a large
    share of the rows sends one partial count per task, not its rows.
    """
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return df.groupBy(*keys).agg(measure.alias(name))


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Keys that occur in more than one row, with their row counts."""
    return count_by(df, keys, name=name).filter(F.col(name) > 1)


def key_combinations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``keys`` (a GROUP BY without aggregates)."""
    return df.select(*keys).distinct()


def column_max(df: DataFrame, value: Column, name: str) -> DataFrame:
    """One row: the maximum of ``value`` (null when no value)."""
    return df.agg(F.max(value).alias(name))


def column_avg(df: DataFrame, value: Column, name: str) -> DataFrame:
    """One row: the mean of the non-null ``value`` (null when none)."""
    return df.agg(F.avg(value).alias(name))


def rows_at_max(df: DataFrame, value: Column) -> DataFrame:
    """Rows whose ``value`` equals the maximum of ``value``; all ties are kept.

    The maximum is a one-row aggregate, so broadcasting it is bounded by
    construction; rows with a null ``value`` never match.
    """
    top = df.agg(F.max(value).alias("_top"))
    return (df.join(F.broadcast(top), value == F.col("_top"), "inner").drop("_top"))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in a total ``order``.

    Planned as a distributed top-k: each task keeps its own best ``k`` rows
    and only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def nth_row(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The ``n``-th row (1-based) in a total ``order``; empty past the end."""
    return df.orderBy(*order).limit(n).offset(n - 1)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column position; repeats are kept."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.union(other)
    return out


def secondary_sort(df: DataFrame, keys: Sequence[str], value: str, name: str = "values") -> DataFrame:
    """One row per key with every value of its rows in ascending order, repeats kept.

    Repeated values are first collapsed to ``(value, count)`` with a partial
    aggregate, so the shuffle moves one entry per distinct value, then the
    sorted list is expanded back to full multiplicity.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    grouped = counted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_vn"))
    expanded = F.flatten(F.transform("_vn", lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    return grouped.select(*keys, expanded.alias(name))


def with_running_offset(df: DataFrame, order: Sequence[Column], weight: str | None = None,
                        name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in a global ``order``.

    With ``weight``, the position is 1 plus the total weight of all earlier rows
    (the first position a row with that many copies occupies).

    The rows are range-partitioned by the sort, so every task holds a contiguous
    slice. The sorted rows are checkpointed once, each task's total is computed,
    and a tiny table of per-partition starting offsets (one row per partition)
    is broadcast back. No single task ever sees all rows.
    """
    w = (F.col(weight) if weight else F.lit(1)).cast("long")
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"), w.alias("_w"))
    tagged = materialize(tagged)
    totals = tagged.groupBy("_pid").agg(F.sum("_w").alias("_total"))
    before_partition = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(before_partition), F.lit(0))
                            .alias("_base"))
    if weight is None:
        # monotonically_increasing_id keeps the record number within the task in its low 33 bits.
        before_row = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
        tagged = tagged.withColumn("_before", before_row)
    else:
        in_partition = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
        tagged = tagged.withColumn("_before", F.coalesce(F.sum("_w").over(in_partition), F.lit(0)))
    out = tagged.join(F.broadcast(offsets), "_pid")
    keep = [c for c in df.columns]
    return out.select(*keep, (F.col("_base") + F.col("_before") + 1).alias(name))
