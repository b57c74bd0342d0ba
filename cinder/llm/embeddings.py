"""Near-duplicate vectors through cross-polytope hashes of randomly rotated vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from cinder.llm.bytetext import mix
from cinder.llm.groups import by_group, connected, group_pairs, in_blocks, smallest_linked, whole_groups
from cinder.llm.storage import stored
from cinder.sources.tables import load_table

COSINE = 0.93
TABLES = 12  # independent hash tables
PROBES = ((0, 0), (0, 1), (1, 0))  # for the two rotations of a table: the largest coordinate (0) or the next (1)


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A random rotation: three times random signs and a fast Hadamard transform, filled up to a power of two."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), width))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    for row in signs:
        out = out * row
        half = 1
        while half < width:
            parts = out.reshape(len(out), -1, 2, half)
            out = np.stack([parts[:, :, 0] + parts[:, :, 1], parts[:, :, 0] - parts[:, :, 1]], axis=2).reshape(len(out), width)
            half *= 2
    return out


def buckets(vectors: np.ndarray, labels: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Bucket numbers by vector, table and probe; the first probe is the vector's own bucket."""
    out = np.zeros((len(vectors), tables, len(PROBES)), np.uint64)
    rows = np.arange(len(vectors))
    for table in range(tables):
        corners = []
        for turn in range(2):
            turned = rotate(vectors, 2 * table + turn)
            order = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            corners.append([2 * order[:, k] + (turned[rows, order[:, k]] > 0) for k in range(2)])
        for probe, (first, second) in enumerate(PROBES):
            code = (corners[0][first].astype(np.uint64) << np.uint64(32)) | corners[1][second].astype(np.uint64)
            out[:, table, probe] = mix(mix(code + np.uint64(table << 24)) + labels.astype(np.int64).astype(np.uint64))
    return out


def first_meeting(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The bucket in which each pair of vectors is counted, whichever of the two comes first.

    In the first table where one finds the other's own bucket, it is that
    bucket, or the lower number if each finds the other's.
    """
    best = np.zeros(len(left), np.uint64)
    for table in range(left.shape[1] - 1, -1, -1):
        own = left[:, table, 0], right[:, table, 0]
        met = [(a[:, None] == other[:, table]).any(axis=1) for a, other in zip(own, (right, left), strict=True)]
        best = np.where(met[0] & met[1], np.minimum(*own), np.where(met[0], own[0], np.where(met[1], own[1], best)))
    return best


def matrix(values: list[bytes]) -> np.ndarray:
    """Vectors stored as bytes, filled with zeros to the longest of them."""
    width = max(map(len, values), default=0)
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in values), np.float64).reshape(len(values), -1)


@F.arrow_udf(StructType([StructField("vector", BinaryType()), StructField("codes", ArrayType(LongType()))]))
def placed(labels: pa.Array, embeddings: pa.Array) -> pa.Array:
    """Each vector at unit length, stored as bytes, and its bucket numbers by table and probe."""
    labels, rows = labels.to_numpy(), [np.array(v, float) for v in embeddings.to_pylist()]
    sizes = np.array([len(v) for v in rows], np.int64)
    units, codes = np.empty(len(rows), object), np.empty((len(rows), TABLES, len(PROBES)), np.uint64)
    for size in np.unique(sizes):
        every = np.flatnonzero(sizes == size)
        for own in np.array_split(every, 1 + len(every) // 1024):
            vectors = np.stack([rows[i] for i in own])
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            codes[own] = buckets(vectors, labels[own] * 65537 + size)
            units[own] = [v.tobytes() for v in vectors]
    borders = pa.array(np.arange(len(rows) + 1) * TABLES * len(PROBES), pa.int32())
    return pa.StructArray.from_arrays([
        pa.array(units, pa.binary()), pa.ListArray.from_arrays(borders, pa.array(codes.reshape(-1).view(np.int64)))], ["vector", "codes"])


def count_links(cosine: float):
    """A function from grouped rows to the number of vectors linked with each, and the first one reachable."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            keys, bucket, ids, copies, block, home = (table.column(i).to_numpy() for i in range(6))
            vectors = matrix(table.column(6).to_pylist())
            codes = table.column(7).combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1, len(PROBES))
            bucket = bucket.view(np.uint64)
            links = np.zeros(len(ids), np.int64)
            found = [np.zeros((2, 0), np.int64)]
            for left, right in group_pairs(keys):
                # Two rows of one block also meet wherever it is paired with another one.
                once = (bucket[left] == bucket[right]) & ((block[left] != block[right]) | home[left])
                left, right = left[once], right[once]
                near = np.einsum("ij,ij->i", vectors[left], vectors[right]) >= cosine
                left, right = left[near], right[near]
                here = first_meeting(codes[left], codes[right]) == bucket[left]
                left, right = left[here], right[here]
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
                found.append(np.stack([left, right]))
            root = smallest_linked(len(ids), *np.concatenate(found, axis=1))
            kept = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[kept]), pa.array(links[kept]), pa.array(ids[root[kept]])], ["a", "links", "b"])

    return count


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row ``vec_id, embedding, label``.

    Two vectors are linked if their labels are equal and their cosine is at
    least ``cosine``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable, and the row with that id is
    ``kept``. A vector that is null, zero, empty or has null or non-finite
    components, and one without a label, is linked with nothing.

    Equal vectors are merged first and count by their number. The others are
    compared where they share a bucket of one of TABLES hash tables. Only ids
    are dealt to buckets; the vectors follow to those where two can meet.
    Buckets of any size are dealt out in blocks, each link is counted in one
    bucket only, and no table of pairs is ever made. A pair at cosine 0.93
    shares a bucket of one table with probability 0.6 at 64 dimensions, so 1
    in 60,000 is missed there, and 1 or 2 in 1,000 at 256 to 768 dimensions.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    same = [F.when(usable, hashed("label", "embedding")).alias(name) for name, hashed in (("_same", F.xxhash64), ("_check", F.hash))]
    rows = vectors.select("vec_id", "label", "embedding", *same)
    merged = stored(rows.filter("_same IS NOT NULL").groupBy("_same", "_check").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"), F.any_value("label").cast("long").alias("label"),
        F.any_value("embedding").alias("embedding")).withColumn("id", F.monotonically_increasing_id())
                    .withColumn("_placed", placed("label", "embedding")).select("_same", "_check", "copies", "least", "id", "_placed.*"), "vectors")
    places = merged.select("id", F.posexplode("codes").alias("_probe", "bucket"))
    # Vectors meet in a bucket only if it is the own one of at least one of them.
    owned = places.filter(F.col("_probe") % len(PROBES) == 0).select("bucket").distinct()
    met = places.join(owned, "bucket", "left_semi").select("id", "bucket", F.col("bucket").alias("group"))
    dealt = by_group(in_blocks(met, "group", "id", limit=1024).join(merged.select("id", "copies", "vector", "codes"), "id"), "group")
    counted = stored(dealt.select("group", "bucket", "id", "copies", "block", "home", "vector", "codes").mapInArrow(
        count_links(cosine), "a long, links long, b long"), "links")
    links = counted.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    found = stored(merged.drop("vector", "codes").join(links, "id", "left").join(connected(counted), "id", "left")
                   .withColumn("root", F.coalesce("root", "id")), "components")
    least = found.groupBy("root").agg(F.min("least").alias("component_id"))
    known = found.join(least, "root").select(
        "_same", "_check", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(known, ["_same", "_check"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all stored vectors."""
    return near_vectors(load_table(spark, folder, "embeddings"))
