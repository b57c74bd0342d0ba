"""Saved tables that keep one current version of each part, for example of each month.

A write adds the new rows of whole parts under a number of its own and, last
of all, the list of parts that it replaces. Readers take every part from the
latest write that lists it. So a write that fails half-way changes nothing, a
part can become empty, and no file that somebody may be reading is replaced.
Files of replaced parts stay until whoever owns the table clears them away.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.sources.tables import read_written


def current_parts(spark: SparkSession, root: str, part: str) -> DataFrame:
    """``part, write``: the latest write of each part of the tables under ``root``."""
    listed = read_written(spark, f"{root}/parts", f"{part} string, write long")
    return listed.groupBy(part).agg(F.max("write").alias("write"))


def read_parts(spark: SparkSession, root: str, name: str, schema: str, part: str) -> DataFrame:
    """The current rows of table ``name`` under ``root``, with the columns ``schema`` and ``part``.

    The join is on folder names only, so files of replaced parts are skipped.
    """
    rows = read_written(spark, f"{root}/{name}", f"{schema}, write long, {part} string")
    return rows.join(current_parts(spark, root, part), ["write", part], "left_semi").select(
        *[c for c in rows.columns if c != "write"])


def replace_parts(tables: dict[str, DataFrame], parts: DataFrame, root: str, part: str, write: int | None = None) -> None:
    """Make the rows of ``tables`` the whole content of the given ``parts``; all others stay as they are.

    ``write`` must be higher than that of earlier writes; by default it is the time in
    milliseconds. Writing again under the same number replaces what the first try left.
    """
    write = time.time_ns() // 1_000_000 if write is None else write
    for name, rows in tables.items():
        # Rebalancing gives a small part few files and a large one many tasks.
        rows.hint("rebalance", F.col(part)).write.mode("overwrite").partitionBy(part).parquet(f"{root}/{name}/write={write}")
    parts.select(F.col(part).cast("string")).distinct().coalesce(1).write.mode("overwrite").parquet(f"{root}/parts/write={write}")
