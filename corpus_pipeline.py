"""From raw documents to packed training sequences, one written table after the other.

Each stage takes the session, the documents that the stage before kept, and
the folder of the stored tables. All but the last return the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm import decontamination, lines, ngram_join, packing, quality
from cinder.llm.storage import numbered, stored
from cinder.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network accepts."""
    scored = quality.score_quality(docs, quality.trained_on(spark, docs, folder))
    return scored.filter(F.col("score") >= quality.THRESHOLD).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; one that had nothing else goes."""
    left = lines.drop_repeated_lines(docs).filter("n_dropped = 0 OR trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group joined by five-word runs with a similarity of 0.8, and all that have no words."""
    rows = numbered(docs)
    groups = ngram_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), length=5, percent=80)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontamination.without_passages(docs, load_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and their places in the training sequences."""
    return packing.pack(docs, packing.default_vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
