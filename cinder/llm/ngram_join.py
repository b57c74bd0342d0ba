"""Documents with similar word n-grams, compared in prefix trees of their n-gram sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm.bytetext import Texts, pieces, shingle_set, words
from cinder.llm.groups import by_group, connected, in_blocks, maybe_similar, sketch, whole_groups
from cinder.llm.storage import in_small_batches, stored
from cinder.sources.tables import load_table

WORDS, PERCENT = 4, 85
SEGMENT = 64  # longest run of n-grams in one node, so that bounds are tested often


class PrefixTree:
    """Sets as paths of a tree, in one order of their members: the most common first, so that they share most.

    A node holds a run of members, the span of sets below it, and the sizes
    of the smallest of them and of the longest way to a leaf.
    """

    def __init__(self, sets: list[np.ndarray]):
        members, rank, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.empty(len(members), np.int64)
        place[np.argsort(-counts, kind="stable")] = np.arange(len(members))
        paths = [np.sort(own) for own in np.split(place[rank], np.cumsum([len(s) for s in sets])[:-1])]
        self.order = np.array(sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes()))
        self.paths = [paths[i] for i in self.order]
        self.sizes = np.array([len(path) for path in self.paths])
        self.width = len(members)
        self.build()

    def build(self) -> None:
        nodes: list[list[int]] = []  # path it is on, from, to, parent, first set, end of sets
        open_nodes: list[int] = []
        previous = np.zeros(0, np.int64)
        for row, path in enumerate(self.paths):
            short = min(len(previous), len(path))
            differs = np.flatnonzero(previous[:short] != path[:short])
            shared = int(differs[0]) if len(differs) else short
            while open_nodes and nodes[open_nodes[-1]][2] > shared:
                node = open_nodes.pop()
                nodes[node][5] = row
                if nodes[node][1] < shared:  # split where the paths part
                    own, start, stop, parent, first, _ = nodes[node]
                    upper = len(nodes)
                    nodes.append([own, start, shared, parent, first, -1])
                    nodes[node][1], nodes[node][3] = shared, upper
                    open_nodes.append(upper)
            for start in range(shared, len(path), SEGMENT):
                nodes.append([row, start, min(start + SEGMENT, len(path)), open_nodes[-1] if open_nodes else -1, row, -1])
                open_nodes.append(len(nodes) - 1)
            previous = path
        for node in open_nodes:
            nodes[node][5] = len(self.paths)
        self.path, self.start, self.stop, self.parent, self.first, self.end = np.array(nodes).T
        self.smallest = np.array([self.sizes[a:b].min() for a, b in zip(self.first, self.end, strict=True)])
        self.longest = np.array([self.sizes[a:b].max() for a, b in zip(self.first, self.end, strict=True)])
        at = np.cumsum(np.append(0, self.stop - self.start))
        self.at, self.run = at[:-1], self.stop - self.start
        self.members = np.concatenate([self.paths[p][a:b] for p, a, b in zip(self.path, self.start, self.stop, strict=True)])
        by_parent = np.argsort(self.parent, kind="stable")
        self.children = by_parent
        self.borders = np.searchsorted(self.parent[by_parent], np.arange(-1, len(nodes) + 1))

    def below(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The children of the given nodes, and for each the position of its parent among them (-1: the root)."""
        low, high = self.borders[nodes + 1], self.borders[nodes + 2]
        owner = np.repeat(np.arange(len(nodes)), high - low)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        return self.children[low[owner] + inner], owner

    def similar(self, row: int, wanted: np.ndarray, percent: int) -> np.ndarray:
        """The wanted sets whose Jaccard similarity with set ``row`` is at least ``percent`` / 100.

        The overlap found on the way to a node holds for all sets below it. A
        subtree is left once even a full match of what remains of both
        sides could not reach the overlap its smallest set needs.
        """
        own = self.paths[row]
        marked = np.zeros(self.width, bool)
        marked[own] = True
        need = lambda sizes: -(-percent * (len(own) + sizes) // (100 + percent))
        left = np.append(0, np.cumsum(wanted))
        nodes, _ = self.below(np.array([-1]))
        overlap = np.zeros(len(nodes), np.int64)
        found = []
        while len(nodes):
            live = left[self.end[nodes]] > left[self.first[nodes]]
            nodes, overlap = nodes[live], overlap[live]
            if not len(nodes):
                break
            run = self.run[nodes]
            ends = np.cumsum(run)
            index = np.repeat(self.at[nodes] - (ends - run), run) + np.arange(ends[-1])
            overlap = overlap + np.add.reduceat(marked[self.members[index]].astype(np.int64), ends - run)
            last = self.members[self.at[nodes] + run - 1]
            remains = np.minimum(len(own) - np.searchsorted(own, last, "right"), self.longest[nodes] - self.stop[nodes])
            live = overlap + remains >= need(self.smallest[nodes])
            nodes, overlap = nodes[live], overlap[live]
            # Sets that end at a node come first among those below it.
            for node, shared in zip(nodes, overlap, strict=True):
                at = self.first[node]
                while at < self.end[node] and self.sizes[at] == self.stop[node]:
                    if wanted[at] and shared >= need(self.sizes[at]):
                        found.append(at)
                    at += 1
            nodes, parent = self.below(nodes)
            overlap = overlap[parent]
        return np.array(found, np.int64)


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set an index that all sets share which links of enough similarity join.

    Sets that are already joined are not compared again.
    """
    root = np.arange(len(sets))
    if len(sets) < 2:
        return root
    tree = PrefixTree(sets)
    for row in range(len(sets) - 1):
        wanted = root != root[row]
        wanted[:row] = False
        if wanted.any():
            near = tree.similar(row, wanted, percent)
            if len(near):
                root[np.isin(root, root[near])] = root[row]
    out = np.empty(len(sets), np.int64)
    out[tree.order] = tree.order[root]
    return out


def links_within(to_sets, percent: int, compare=similar_groups):
    """A function from grouped rows ``group, id, text`` to links between similar texts of a group, found by ``compare``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1024):
            keys, ids = table.column(0).to_numpy(), table.column(1).to_numpy()
            sets = [own for texts in pieces(table.column(2).combine_chunks()) for own in to_sets(texts)]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            root = np.concatenate([start + compare(sets[start:stop], percent)
                                   for start, stop in zip(starts, np.append(starts[1:], len(keys)), strict=True)])
            moved = root != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    return link


def similar_within(rows: DataFrame, to_sets, percent: int, compare=similar_groups) -> DataFrame:
    """``id, root``: components of truly similar texts within the clusters of ``group, id, text``."""
    dealt = by_group(in_blocks(rows, "group", "id"), "group").select("group", "id", "text")
    return connected(dealt.mapInArrow(links_within(to_sets, percent, compare), "a long, b long"))


def word_sets(length: int):
    """A function from a piece of texts to the set of word runs of each."""

    def sets(texts: Texts) -> list[np.ndarray]:
        found = words(texts)
        return [shingle_set(found.hashes[a:b], length) for a, b in zip(found.offsets, found.offsets[1:], strict=False)]

    return sets


def missing(size, percent: int):
    """How many members of a set may be absent from a similar one."""
    return size - -(-percent * size // 100)


def spare(size):
    """How many members beyond those that may be missing are taken into a set's signature."""
    return 1 + size // 10


def set_id(members: np.ndarray) -> int:
    """A 64-bit number for a set; null for the empty one."""
    return int(np.bitwise_xor.reduce(members * np.uint64(0x9E3779B97F4A7C15)) ^ members.sum(dtype=np.uint64)) - (1 << 63)


def describe(length: int):
    """A column function from texts to the number of the set of word runs and its size."""
    to_sets = word_sets(length)

    @F.arrow_udf("id long, n_shingles long")
    def found(column: pa.Array) -> pa.Array:
        sets = [own for texts in pieces(column) for own in to_sets(texts)]
        return pa.StructArray.from_arrays([
            pa.array([set_id(own) if len(own) else None for own in sets], pa.int64()),
            pa.array([len(own) for own in sets], pa.int64())], ["id", "n_shingles"])

    return found


def signatures(length: int, percent: int):
    """A function from texts to rows ``id, size, token, sketch``: the lowest hashes of each set."""
    to_sets = word_sets(length)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(0)):
                sets = [own for own in to_sets(texts) if len(own)]
                sizes = np.array([len(own) for own in sets], np.int64)
                taken = np.minimum(sizes, missing(sizes, percent) + spare(sizes))
                tokens = np.concatenate([own[:k] for own, k in zip(sets, taken, strict=True)] or [np.zeros(0, np.uint64)])
                ids = np.array([set_id(own) for own in sets], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, taken)), pa.array(tokens.view(np.int64))], ["id", "token"])

    return sign


def sketches(length: int):
    """A column function from texts to the sketch of their word runs."""
    to_sets = word_sets(length)

    @F.arrow_udf("binary")
    def found(column: pa.Array) -> pa.Array:
        return pa.array([sketch(own) for texts in pieces(column) for own in to_sets(texts)], pa.binary())

    return found


def similar_documents(docs: DataFrame, length: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row ``doc_id, text``.

    A document's set has its distinct runs of ``length`` words, or its whole
    word sequence if that is shorter. Two documents are linked if the sets'
    Jaccard similarity is at least ``percent`` / 100, and a component is
    named by its smallest ``doc_id``. Words end at ASCII white space, A to Z
    are lower-cased. Null, empty and blank texts have no set and are linked
    with nothing. Equal sets are handled as one.

    1. Each set signs with its lowest hashes, a quarter of them. Two similar
       sets share more than a few of these.
    2. Hashes that only one set signs with can link nothing and go. Of the
       rest a set keeps all but the commonest that it can spare, so similar
       sets still share one while common passages bring few together.
    3. Sets that share a kept hash are joined into clusters if sketches say
       that they may be similar.
    4. Each cluster's sets are compared exactly in prefix trees, in pairs of
       blocks if there are many.
    """
    texts = in_small_batches(docs).select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_text"))
    known = stored(texts.withColumn("_set", describe(length)("text")).select("doc_id", "_text", "_set.*"), "sets")
    signed = docs.select("text").mapInArrow(signatures(length, percent), "id long, token long")
    common = signed.groupBy("token").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    repeated = signed.join(common, "token").distinct()
    sizes = known.filter("id IS NOT NULL").groupBy("id").agg(F.max("n_shingles").alias("_size"))
    # The overlap of two signatures is at least what the smaller partner can spare.
    partner = -F.floor(-F.col("_size") * percent / 100)
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("_n"), "token"))
    keys = stored(repeated.withColumn("_rank", rank).join(sizes, "id")
                  .filter(F.col("_rank") >= 1 + F.floor(partner / 10)).select("id", "token"), "keys")
    shared = keys.groupBy("token").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("token")
    keys = keys.join(shared, "token")
    # One text stands for each set. Its hash finds it again without another pass through Python.
    wanted = known.join(keys.select("id").distinct(), "id").groupBy("id").agg(F.min("_text").alias("_text"))
    chosen = stored(texts.join(wanted, "_text").groupBy("id").agg(F.max("text").alias("text")), "texts")
    drawn = chosen.select("id", sketches(length)("text").alias("sketch"))
    clusters = maybe_similar(keys.join(drawn, "id").withColumnRenamed("token", "group"))
    members = clusters.withColumnRenamed("root", "group").join(chosen, "id")
    components = similar_within(members, word_sets(length), percent)
    joined = known.join(components, "id", "left").withColumn("_root", F.coalesce("root", "id"))
    least = joined.filter("_root IS NOT NULL").groupBy("_root").agg(F.min("doc_id").alias("_least"))
    return joined.join(least, "_root", "left").select(
        "doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all stored documents by their four-word runs."""
    return similar_documents(load_table(spark, folder, "documents"))
