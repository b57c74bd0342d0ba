"""CSV exports: strict all-text reads, inferred-type reads and headerless writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


# Null marker for reads: an unquoted empty field reads as null, while a quoted
# empty field stays an empty string (text exports never contain NUL).
NULL_MARK = "\u0000"


RECORDS_PER_FILE = 1_000_000


def text_schema(columns: list[str]) -> StructType:
    """A schema of nullable string columns, in the given order."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv_strict(spark: SparkSession, path: str, schema: StructType | None = None,
                    header: bool = True) -> DataFrame:
    """Read a CSV export, every column as text, dropping malformed rows.

    A row is malformed when its field count differs from the header's. Pass
    ``schema`` (all strings, in header order) to skip the pass that reads the
    header line; with ``header`` the first line of each file is still skipped.
    """
    # With column pruning on, a row is only checked against the columns a query
    # selects, so a count and a projection of one file would drop different rows.
    reader = (spark.read.option("columnPruning", "false").option("header", str(header).lower()).option("mode", "DROPMALFORMED")
              .option("multiLine", "true").option("escape", '"').option("nullValue", NULL_MARK))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a CSV export by its header with column types inferred from the data."""
    return (spark.read.option("header", "true").option("inferSchema", "true")
            .option("sep", sep).option("multiLine", "true").option("escape", '"').csv(path))


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder, by default without header and failing if it exists.

    Nulls are written as nothing and empty strings as ``""`` so that a read back
    tells them apart; leading and trailing spaces are kept.
    """
    # Read back, a file with line breaks inside quotes is one task, so none may grow without bound.
    (df.write.mode(mode).option("maxRecordsPerFile", RECORDS_PER_FILE).option("header", str(header).lower()).option("escape", '"')
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
