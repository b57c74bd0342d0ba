"""Removal of lines that repeat nearly word for word, in one document or across many."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from cinder.llm.bytetext import Texts, mix, pieces, span_hashes
from cinder.llm.groups import BINS, maybe_similar
from cinder.llm.ngram_join import similar_within
from cinder.llm.storage import in_small_batches, numbered, stored
from cinder.sources.tables import load_table

CHARACTERS, PERCENT = 8, 80
BANDS, ROWS = 8, 3
MULTIPLIERS = np.random.default_rng(5).integers(0, 1 << 31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def character_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of CHARACTERS characters, and where each text's runs start (one more entry than texts)."""
    first = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    starts, ends = first[:-CHARACTERS], first[CHARACTERS:]
    sizes = np.diff(np.searchsorted(first, texts.offsets))
    inside = ends <= np.repeat(texts.offsets[1:], sizes)[:len(ends)]
    starts, ends = starts[inside], ends[inside]
    return span_hashes(texts.data, starts, ends), np.searchsorted(starts, texts.offsets)


def character_sets(texts: Texts) -> list[np.ndarray]:
    """The distinct runs of each text; a text shorter than a run has none."""
    hashes, borders = character_runs(texts)
    return [np.unique(hashes[a:b]) for a, b in zip(borders, borders[1:], strict=False)]


def verified_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each non-empty set an index that all sets share which links of enough Jaccard similarity join.

    One set at a time is compared with all later ones. Sets that are already
    joined are not compared again, so many near copies take few steps.
    """
    root = np.arange(len(sets))
    if len(sets) < 2:
        return root
    sizes = np.array([len(own) for own in sets])
    borders = np.cumsum(sizes) - sizes
    members, place = np.unique(np.concatenate(sets), return_inverse=True)
    for row in range(len(sets) - 1):
        later = np.arange(row + 1, len(sets))
        if (root[later] == root[row]).all():
            continue
        marked = np.zeros(len(members), np.int64)
        marked[place[borders[row]:borders[row + 1]]] = 1
        shared = np.add.reduceat(marked[place[borders[row + 1]:]], borders[later] - borders[row + 1])
        near = later[100 * shared >= percent * (sizes[row] + sizes[later] - shared)]
        if len(near):
            root[np.isin(root, root[near])] = root[row]
    return root


def sketches(hashes: np.ndarray, borders: np.ndarray) -> list[bytes]:
    """The sketch of each row's hashes, as ``groups.sketch`` makes it for one row."""
    rows, none = len(borders) - 1, np.iinfo(np.uint64).max
    lowest = np.full(rows * BINS, none, np.uint64)
    places = np.repeat(np.arange(rows) * BINS, np.diff(borders)) + (hashes % np.uint64(BINS)).astype(np.int64)
    np.minimum.at(lowest, places, hashes // np.uint64(BINS))
    marks = np.where(lowest == none, 0, 1 + lowest % np.uint64(255)).astype(np.uint8)
    return [row.tobytes() for row in marks.reshape(rows, BINS)]


@F.arrow_udf(StructType([StructField("bands", ArrayType(LongType())), StructField("sketch", BinaryType())]))
def marks(column: pa.Array) -> pa.Array:
    """One hash for each band of a line's MinHash signature, and its sketch; a line shorter than a run has no bands."""
    found, counts, drawn = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], []
    for texts in pieces(column):
        hashes, borders = character_runs(texts)
        drawn += sketches(hashes, borders)
        full = np.flatnonzero(np.diff(borders))
        counts.append(BANDS * (np.diff(borders) > 0))
        if not len(full):
            continue
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        groups = np.empty((len(full), BANDS), np.uint64)
        for band in range(BANDS):
            group = np.full(len(full), band, np.uint64)
            for factor in MULTIPLIERS[band * ROWS:(band + 1) * ROWS]:
                group = mix((group << np.uint64(1)) ^ mix(np.minimum.reduceat(short * factor, borders[full]) + group))
            groups[:, band] = group
        found.append(groups.reshape(-1).view(np.int64))
    bands = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(found)))
    return pa.StructArray.from_arrays([bands, pa.array(drawn, pa.binary())], ["bands", "sketch"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that repeat an earlier one, plus ``n_lines`` and ``n_dropped``.

    Two lines are linked if the Jaccard similarity of their runs of CHARACTERS
    characters is at least PERCENT / 100. Of all lines joined by links the
    first stays, in the order of ``doc_id`` and then of the table; ids that
    are null come last. Lines shorter than a run are linked only with equal
    ones, and blank ones of that length stay. A null text stays null, without
    lines. Columns of ``docs`` named like the new ones are replaced.

    Equal lines are merged before anything is compared. MinHash bands find
    candidates: a pair at 0.8 is missed once in 300 times. Sketches and then
    exact similarities decide. Lines go through the search as hashes, and only
    those that may be similar to others are fetched again as text.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = numbered(in_small_batches(docs).select(*columns))
    lines = rows.select("_row", "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("_line", "text")).filter(
        (F.length("text") >= CHARACTERS) | F.col("text").rlike(r"\S"))
    # Two hashes, because lines of a large table are too many for one.
    same = [F.xxhash64("text").alias("_same"), F.hash("text").alias("_check")]
    # Nulls sort first in structs, so a flag puts null ids last.
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row", "_line")
    merged = stored(lines.select(*same, place.alias("place"), marks("text").alias("marks")).groupBy("_same", "_check").agg(
        F.min("place").alias("place"), F.count(F.lit(1)).alias("copies"), F.any_value("marks").alias("marks"))
                    .select("*", F.monotonically_increasing_id().alias("id")), "lines")
    signed = merged.select(F.explode("marks.bands").alias("group"), "id")
    common = signed.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("group")
    clusters = maybe_similar(signed.join(common, "group").join(merged.select("id", "marks.sketch"), "id"))
    members = clusters.withColumnRenamed("root", "group").join(merged.select("id", "place._row", "place._line"), "id")
    components = similar_within(members.join(lines.select("_row", "_line", "text"), ["_row", "_line"]), character_sets, PERCENT, verified_groups)
    joined = merged.drop("marks").join(components, "id", "left").withColumn("root", F.coalesce("root", "id"))
    first = joined.groupBy("root").agg(F.min("place").alias("first"), F.sum("copies").alias("copies")).filter("copies > 1")
    known = joined.select("_same", "_check", "root").join(first, "root").select("_same", "_check", "first")
    dropped = (lines.select("_row", "_line", *same).join(known, ["_same", "_check"])
               .filter((F.col("first._row") != F.col("_row")) | (F.col("first._line") != F.col("_line")))
               .groupBy("_row").agg(F.array_sort(F.collect_set("_line")).alias("_dropped")))
    left = rows.join(dropped, "_row", "left").withColumn("_lines", F.split("text", "\n", -1))
    # What lies between the dropped lines, so that a text with very many of them is passed once.
    starts = F.concat(F.array(F.lit(1)), F.transform("_dropped", lambda line: line + 2))
    ends = F.concat("_dropped", F.array(F.size("_lines")))
    kept = F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice("_lines", start, end - start + 1)))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return left.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in columns],
        F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents, each with the lines that repeat no earlier one."""
    return drop_repeated_lines(load_table(spark, folder, "documents").select("doc_id", "text"))
