"""Linked rows: distributed union-find, and work on all pairs within groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.llm.storage import stored

# Pairs compared at once.
PAIRS = 1 << 16
# Bins of a sketch, and the share of equal bins from which two sets may be similar. True links have 0.8 or
# more; with 64 bins the chance that one of them falls below is under one in a billion.
BINS, MAYBE = 64, 0.5
# A larger group is dealt out to tasks as pairs of blocks of about this many rows.
BLOCK = 4096


def smallest_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` entries the smallest one reachable through the links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def spanning_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of links to one from every row to the first of its component."""
    for batch in batches:
        ids, ends = np.unique(np.concatenate([c.to_numpy(zero_copy_only=False) for c in batch.columns]), return_inverse=True)
        left, right = np.split(ends, 2)
        root = smallest_linked(len(ids), left, right)
        moved = root != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])


def connected(links: DataFrame) -> DataFrame:
    """``id, root``: the components of a graph given as links ``a, b`` between long ids.

    Every id on a link gets the same ``root``, some id of its component; ids
    without links to others are absent. Each round moves every id to the
    lowest of its neighbours and itself, goes on with the links between
    different ones, and joins those that lie in one batch. Every
    second round takes the ids in a new random order, which leaves a fraction
    of them, so the rounds grow with the logarithm of the longest chain.
    Minima are taken before rows are exchanged, and each round is written to
    the shared folder.
    """
    joined = lambda pairs: stored(pairs.filter("a <> b").mapInArrow(spanning_links, "a long, b long").distinct(), "links")
    # The links often come out of Python. A second Python step in the same task would need a worker of its own.
    edges = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b").distinct(), "links")
    labels, turn = None, 0
    while labels is None or not edges.isEmpty():
        turn += 1
        order = lambda c: F.struct((F.lit(0) if turn % 2 else F.xxhash64(F.col(c), F.lit(turn))).alias("o"), F.col(c).alias("id"))
        ends = edges.select("a", order("b").alias("to")).unionByName(edges.select(F.col("b").alias("a"), order("a").alias("to")))
        lowest = ends.groupBy("a").agg(F.min("to").alias("to"))
        moves = stored(lowest.select(F.col("a").alias("id"), F.least(order("a"), F.col("to"))["id"].alias("to")), "moves")
        if labels is None:
            labels = moves.withColumnRenamed("to", "root")
        else:
            step = moves.select(F.col("id").alias("root"), "to")
            labels = stored(labels.join(step, "root", "left").select("id", F.coalesce("to", "root").alias("root")), "labels")
        left, right = (moves.select(F.col("id").alias(c), F.col("to").alias("_" + c)) for c in "ab")
        edges = joined(edges.join(left, "a").join(right, "b").select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    return labels


def in_blocks(df: DataFrame, group: str, row: str, limit: int = BLOCK) -> DataFrame:
    """Replace the column ``group`` so that every two rows of a group still share a value, with few rows to a value.

    A group of up to ``limit`` rows keeps one value. The rows of a larger one
    are dealt into blocks by the hash of ``row``, and each pair of blocks gets
    a value of its own, so a row is repeated once for each block. The columns
    ``block`` and ``home`` tell a row's block and whether its value pairs that
    block with itself. Groups of a single row are left out, as they hold no pairs.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    blocks = F.ceil(F.col("_rows") / limit).cast("int")
    own = F.pmod(F.xxhash64(row), F.col("_blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    dealt = df.join(sizes.withColumn("_blocks", blocks), group).withColumn("_own", own).select("*", others)
    pair = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.withColumns({group: pair, "block": F.col("_own"), "home": F.col("_own") == F.col("_other")}).drop(
        "_rows", "_blocks", "_own", "_other")


def by_group(df: DataFrame, group: str) -> DataFrame:
    """Bring the rows of each group together, one group after the other in its task."""
    return df.repartition(group).sortWithinPartitions(group)


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = BLOCK) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows, if there are as many, that never part a group; the first column names it."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column(0).to_numpy()
            last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
            if last:
                yield table.slice(0, last)
            held = table.slice(last).to_batches()
            count = len(table) - last
    if count:
        yield pa.Table.from_batches(held).combine_chunks()


def group_pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with equal keys, for sorted keys, a bounded number at a time."""
    partners = np.searchsorted(keys, keys, "right") - np.arange(len(keys)) - 1
    total = np.cumsum(partners)
    row = 0
    while row < len(keys):
        before = total[row] - partners[row]
        stop = max(row + 1, int(np.searchsorted(total, before + PAIRS, "right")))
        own = partners[row:stop]
        left = np.repeat(np.arange(row, stop), own)
        inner = np.arange(len(left)) - np.repeat(total[row:stop] - own - before, own)
        if len(left):
            yield left, left + 1 + inner
        row = stop


def sketch(hashes: np.ndarray) -> bytes:
    """One byte for each of BINS parts of the hash space: from the lowest hash in it, 0 if there is none."""
    out = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(out, (hashes % np.uint64(BINS)).astype(np.int64), hashes // np.uint64(BINS))
    empty = out == np.iinfo(np.uint64).max
    return np.where(empty, 0, 1 + out % np.uint64(255)).astype(np.uint8).tobytes()


def may_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether sketches agree in enough of the bins that either of them fills."""
    filled = (left | right) > 0
    return ((left == right) & filled).sum(axis=-1) >= MAYBE * filled.sum(axis=-1)


def sketch_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the rows ``group, id, sketch`` of each group that may match, directly or through others.

    Rows already joined are not compared again. A group of thousands of near
    copies therefore takes a few comparisons of one row with all others.
    """
    for table in whole_groups(batches):
        keys, ids = table.column(0).to_numpy(), table.column(1).to_numpy()
        sketches = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint8).reshape(-1, BINS)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        found = [np.zeros((2, 0), np.int64)]
        small = np.flatnonzero(np.repeat(sizes <= 32, sizes))
        for left, right in group_pairs(keys[small]):
            left, right = small[left], small[right]
            near = may_match(sketches[left], sketches[right])
            found.append(np.stack([left[near], right[near]]))
        for start, size in zip(starts[sizes > 32], sizes[sizes > 32], strict=True):
            root = np.arange(size)
            for row in range(size - 1):
                others = row + 1 + np.flatnonzero(root[row + 1:] != root[row])
                near = others[may_match(sketches[start + row], sketches[start + others])]
                if len(near):
                    root[np.isin(root, root[near])] = root[row]
                    found.append(start + np.stack([np.full(len(near), row), near]))
        left, right = np.concatenate(found, axis=1)
        root = smallest_linked(len(ids), left, right)
        moved = root != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])


def maybe_similar(rows: DataFrame) -> DataFrame:
    """``id, root``: clusters of the rows ``group, id, sketch`` so that similar rows sharing a group share a cluster."""
    dealt = by_group(in_blocks(rows.select("group", "id", "sketch"), "group", "id"), "group")
    return connected(dealt.select("group", "id", "sketch").mapInArrow(sketch_links, "a long, b long"))
