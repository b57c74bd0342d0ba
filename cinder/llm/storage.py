"""Intermediate tables in the shared folder, and the columns that operators add to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.session import fresh_folder


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, which from now on reaches Python in batches of about 4 MB.

    Otherwise thousands of long texts at once can fill an executor's memory.
    This is a setting of the session, changes no result, and gives way to a
    value that the session already has.
    """
    if docs.sparkSession.conf.get(BATCH_BYTES, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES, "4m")
    return docs


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, survives the loss of executors,
    and takes less room than one because Parquet compresses columns, here with Zstandard.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``_row``, written once.

    Numbers made anew in each scan would change with the way Spark splits the
    files, which depends on the executors it has at that moment.
    """
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def remainder_of_id(column: str, modulus: int):
    """crc32 of an id's text modulo ``modulus``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % modulus
