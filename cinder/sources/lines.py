"""Text lines: reading folders of lines, positional parsing and line sinks."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(value string)`` per line of a file or of every file in a folder."""
    return spark.read.text(path)


def drop_header(lines: DataFrame, header: str, col: str = "value") -> DataFrame:
    """Remove every line equal to ``header``."""
    return lines.filter(F.col(col) != F.lit(header))


def split_fields(col: str | Column, sep: str) -> Column:
    """Split a line at every occurrence of the literal ``sep``, keeping empty fields."""
    return F.split(col if isinstance(col, Column) else F.col(col), re.escape(sep), -1)


def parse_delimited(lines: DataFrame, fields: dict[str, int], sep: str = ",",
                    col: str = "value") -> DataFrame:
    """Pick fields by 0-based position from delimited lines, ignoring quotes.

    ``fields`` maps output names to positions. A line with too few fields gives
    null for the missing ones; an empty field gives an empty string.
    """
    parts = split_fields(col, sep)
    return lines.select(*[F.get(parts, i).alias(name) for name, i in fields.items()])


def render_delimited(df: DataFrame, sep: str = ",", null_as: str = "") -> DataFrame:
    """One line per row: every column as text, joined by ``sep`` without quoting."""
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_as))
                                        for c in df.columns]).alias("value"))


def write_lines(df: DataFrame, path: str, style: str = "tab", mode: str = "errorifexists") -> None:
    """Write a two-or-more column result as text lines.

    ``style``: ``"tab"`` joins the columns with a tab, ``"comma"`` with a comma,
    ``"pair"`` writes ``(first,second)``. Nulls are written as the text ``null``.
    """
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    if style == "tab":
        line = F.concat_ws("\t", *cols)
    elif style == "comma":
        line = F.concat_ws(",", *cols)
    elif style == "pair":
        line = F.concat(F.lit("("), F.concat_ws(",", *cols), F.lit(")"))
    else:
        raise ValueError(f"unknown line style {style!r}")
    df.select(line.alias("value")).write.mode(mode).text(path)
