"""Reproducible shuffling of rows into shards by a keyed permutation of row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.bytetext import mix
from cinder.operators.relational import with_running_offset
from cinder.sources.tables import load_table

SHARDS = 24
SEED = 17
ROUNDS = 6


def permute(numbers: np.ndarray, size: int, seed: int = SEED, rounds: int = ROUNDS) -> np.ndarray:
    """Where each of the numbers 0 to ``size`` - 1 goes in a permutation of them.

    A balanced Feistel network permutes the smallest even-bit power of two that
    holds ``size``, less than four times as many numbers. Results beyond
    ``size`` are permuted again until they fall inside, so no two collide.
    """
    half = np.uint64(max(1, ((max(size, 2) - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    out = np.asarray(numbers).astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & mask
        for key in keys:
            left, right = right, left ^ (mix(right * np.uint64(0xC2B2AE3D27D4EB4F) ^ key) & mask)
        out[outside] = (left << half) | right
        outside = out >= np.uint64(size)
    return out.astype(np.int64)


def shard_rows(df: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` and ``slot``: a reproducible shuffle of all rows dealt over ``shards``.

    Row numbers follow ``order``, which should tell different rows apart, so
    the result doesn't depend on how the input is partitioned. Equal rows are
    interchangeable. With the permuted number p, the shard is p modulo
    ``shards`` and the slot is p divided by it: shard sizes differ by one row
    at most, slots have no gaps, and both can be computed for any row number.
    An empty table stays empty.
    """
    # The last key only keeps many equal rows from meeting in one task.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    numbered = with_running_offset(tied, [*[F.col(c).asc() for c in order], F.col("_tie").asc()], name="_number")
    size = numbered.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy() - 1, size, seed))

    placed = numbered.withColumn("_place", place("_number"))
    return placed.select(*df.columns, (F.col("_place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("_place") / shards).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; a null text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))
    rows = load_table(spark, folder, "documents").select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
