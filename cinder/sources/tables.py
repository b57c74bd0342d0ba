"""Parquet tables, one file or folder per table under a common folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``.

    Parquet keeps column pruning and filter pushdown available to every plan
    built on top of the returned DataFrame.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files under ``path``; an empty table if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Name DataFrames as temporary views so SQL text can query them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` under their keyword names and run ``sql`` over them.

    Column names with spaces or hyphens are written in backticks in the SQL text;
    Spark resolves names case-insensitively by default.
    """
    register_views(spark, **tables)
    return spark.sql(sql)


def preview(df: DataFrame, n: int = 20, title: str | None = None, schema: bool = False) -> None:
    """Console sink: optionally the schema, then the first ``n`` rows."""
    if title:
        print(f"== {title}")
    if schema:
        df.printSchema()
    df.show(n, truncate=False)


def cached(df: DataFrame) -> DataFrame:
    """Keep a table that several later actions reuse (memory, spilling to disk)."""
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)
