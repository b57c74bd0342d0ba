"""Property graphs as two DataFrames, and the join-based graph queries.

A graph is ``vertices(id, ...)`` plus ``edges(src, dst, ...)``. Parallel edges
and self-loops are kept. Queries that only need how many edges join a pair
first collapse the edges to ``(src, dst, n)``: one shuffle with a partial
count, after which a hub vertex contributes one row per distinct neighbour
instead of one per edge.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.operators.relational import top_k, with_running_offset
from cinder.session import materialize


@dataclass(frozen=True)
class Graph:
    """A directed multigraph: ``vertices`` keyed by ``id`` and ``edges`` with ``src``, ``dst``."""

    vertices: DataFrame
    edges: DataFrame

    def persist(self) -> "Graph":
        from pyspark import StorageLevel

        return Graph(self.vertices.persist(StorageLevel.MEMORY_AND_DISK),
                     self.edges.persist(StorageLevel.MEMORY_AND_DISK))

    def unpersist(self) -> None:
        self.vertices.unpersist()
        self.edges.unpersist()

    def internal(self) -> DataFrame:
        """Edges whose both ends are vertices; the graph algorithms use only these."""
        return internal_edges(self.edges, self.vertices)

    def in_degrees(self) -> DataFrame:
        return in_degrees(self.edges)

    def out_degrees(self) -> DataFrame:
        return out_degrees(self.edges)

    def degrees(self) -> DataFrame:
        return degrees(self.edges)

    def triplets(self, attrs: Sequence[str]) -> DataFrame:
        return triplets(self.vertices, self.edges, attrs)

    def reciprocal_pairs(self) -> DataFrame:
        return reciprocal_pairs(self.internal())

    def three_cycles(self) -> DataFrame:
        return three_cycles(self.internal())

    def triangle_count(self) -> DataFrame:
        return triangle_counts(self.vertices, self.internal())

    def page_rank(self, reset: float = 0.15, tol: float = 0.01, max_iter: int | None = None) -> DataFrame:
        from cinder.operators.iterative import pagerank

        return pagerank(self.vertices, self.internal(), reset, tol, max_iter)

    def label_propagation(self, rounds: int = 5) -> DataFrame:
        from cinder.operators.iterative import label_propagation

        return label_propagation(self.vertices, self.internal(), rounds)

    def shortest_paths(self, landmarks: list) -> DataFrame:
        """Fewest hops from every vertex to each landmark (``id, landmark, hops``)."""
        from cinder.operators.iterative import hops_to_landmarks

        return hops_to_landmarks(self.internal(), self.vertices, landmarks)

    def bfs(self, start, goals: DataFrame, max_hops: int = 10) -> DataFrame:
        """All shortest vertex paths from ``start`` to any vertex id in ``goals``."""
        from cinder.operators.iterative import shortest_paths

        return shortest_paths(self.internal(), start, goals, max_hops)

    def reachable(self, starts: list) -> DataFrame:
        from cinder.operators.iterative import reachable_from

        return reachable_from(self.internal(), self.vertices, starts)


def current_rows(rows: DataFrame, key: str, newest: Column, attrs: Sequence[str]) -> DataFrame:
    """One row per ``key`` with the attributes of its newest row (largest ``newest``).

    Rows that tie on ``newest`` are decided by the attribute values, so the
    choice never depends on partitioning. One partial-aggregating shuffle.
    """
    picked = rows.groupBy(key).agg(F.max(F.struct(newest.alias("_newest"), *attrs)).alias("_row"))
    return picked.select(F.col(key).alias("id"), *[F.col(f"_row.{a}").alias(a) for a in attrs])


def edges_from_rows(rows: DataFrame, src: str, dst: str, keep: Sequence[str] = ()) -> DataFrame:
    """Edges ``src, dst, *keep`` taken row for row; repeats and self-loops stay."""
    return rows.select(F.col(src).alias("src"), F.col(dst).alias("dst"), *keep)


def internal_edges(edges: DataFrame, vertex_ids: DataFrame) -> DataFrame:
    """Edges whose both ends are vertex ids (two semi-joins).

    The id side is one row per vertex; adaptive execution broadcasts it when
    its measured size is under the broadcast threshold and otherwise splits
    skewed partitions of a hot endpoint.
    """
    ids = vertex_ids.select(F.col("id").alias("_vid"))
    kept = edges.join(ids, edges["src"] == ids["_vid"], "left_semi")
    return kept.join(ids, kept["dst"] == ids["_vid"], "left_semi")


def in_degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree``: edges arriving at each destination that occurs."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``id, out_degree``: edges leaving each source that occurs."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """``id, degree``: edges touching each end; a self-loop counts twice."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def degree_kinds(edges: DataFrame) -> DataFrame:
    """``kind, id, degree`` for kinds ``in``, ``out`` and ``all`` from one scan of the edges."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.lit("in").alias("kind"), F.col("dst").alias("id")),
        F.struct(F.lit("out").alias("kind"), F.col("src").alias("id")))).alias("_e"))
    directed = ends.groupBy("_e.kind", "_e.id").agg(F.count(F.lit(1)).alias("degree"))
    total = directed.groupBy("id").agg(F.sum("degree").alias("degree")).select(
        F.lit("all").alias("kind"), "id", "degree")
    return directed.select("kind", "id", "degree").unionByName(total)


def top_degrees(kinds: DataFrame, k: int = 5) -> DataFrame:
    """``kind, rank, id, degree``: the ``k`` largest degrees of each kind, ties by id.

    The degree table (one row per id and kind) is checkpointed once, so the
    edges are scanned once; each kind is then a separate distributed top-k,
    so no task holds a whole kind.
    """
    kinds = materialize(kinds)
    parts = []
    for kind in ("in", "out", "all"):
        best = top_k(kinds.filter(F.col("kind") == kind), k, [F.col("degree").desc(), F.col("id").asc()])
        parts.append(best)
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    from pyspark.sql import Window

    # At most 3 * k rows reach this window.
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.col("degree").desc(), F.col("id").asc()))
    return out.select("kind", rank.cast("int").alias("rank"), "id", "degree")


def collapse_edges(edges: DataFrame) -> DataFrame:
    """``src, dst, n``: parallel edges merged into one row carrying their count.

    Edges that already have a count ``n`` keep it, so merging again changes nothing.
    """
    count = F.sum("n") if "n" in edges.columns else F.count(F.lit(1))
    return edges.groupBy("src", "dst").agg(count.alias("n"))


def top_pairs(edges: DataFrame, k: int = 10, name: str = "n") -> DataFrame:
    """The ``k`` most frequent directed pairs, ties by ``src`` then ``dst``."""
    pairs = collapse_edges(edges).withColumnRenamed("n", name)
    return top_k(pairs, k, [F.col(name).desc(), F.col("src").asc(), F.col("dst").asc()])


def degree_ratio(edges: DataFrame, k: int = 10) -> DataFrame:
    """``id, in_degree, out_degree, ratio``: the ``k`` largest in/out ratios, ties by id.

    Vertices without outgoing or without incoming edges take no part (inner join).
    """
    both = in_degrees(edges).join(out_degrees(edges), "id")
    ratio = both.withColumn("ratio", F.col("in_degree").cast("double") / F.col("out_degree").cast("double"))
    return top_k(ratio, k, [F.col("ratio").desc(), F.col("id").asc()])


def transition_weights(edges: DataFrame) -> DataFrame:
    """Each edge with ``weight`` = 1 / out-degree of its source.

    Out-degrees are a partial aggregate with one row per source, joined back;
    a hot source is therefore never gathered into one window partition.
    """
    outs = edges.groupBy(F.col("src").alias("_s")).agg(F.count(F.lit(1)).alias("_out"))
    joined = edges.join(outs, edges["src"] == outs["_s"])
    return joined.withColumn("weight", F.lit(1.0) / F.col("_out").cast("double")).drop("_s", "_out")


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """``a, b, matches``: ordered pairs with edges both ways; matches = n(a->b) * n(b->a).

    A self-loop pairs with itself, giving n(a->a) squared. The collapsed
    edges are checkpointed once, since both sides of the join read them.
    """
    return _reciprocal_counts(materialize(collapse_edges(edges)))


def _reciprocal_counts(collapsed: DataFrame) -> DataFrame:
    """``a, b, matches`` from collapsed edges ``src, dst, n``."""
    fwd = collapsed.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("_n1"))
    back = collapsed.select(F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n").alias("_n2"))
    return fwd.join(back, ["a", "b"]).select("a", "b", (F.col("_n1") * F.col("_n2")).alias("matches"))


def _ranked(pairs: DataFrame) -> DataFrame:
    """``id, deg``: distinct-neighbour degree in an undirected simple pair list ``(u, v)``."""
    ends = pairs.select(F.explode(F.array("u", "v")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("deg"))


def _undirected_pairs(collapsed: DataFrame) -> DataFrame:
    """Distinct unordered non-loop pairs ``(u, v)`` with ``u < v``."""
    return (collapsed.filter(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct())


def three_cycles(edges: DataFrame) -> DataFrame:
    """``a, b, c, matches``: closed walks a->b->c->a, counted per ordered triple.

    matches = n(a->b) * n(b->c) * n(c->a); vertices may coincide through
    self-loops; each rotation is its own row.

    Cycles through three distinct vertices are listed once, from their
    lowest-ranked vertex (rank = distinct-neighbour degree, then id), pairing
    only neighbours ranked above it. That bounds the candidate paths by
    O(m^1.5) even around hub vertices. Cycles with repeated vertices need a
    self-loop and are built from reciprocal pairs.
    """
    c = materialize(collapse_edges(edges))
    ranks = _ranked(_undirected_pairs(c))
    r = ranks.select(F.col("id").alias("_rid"), F.struct("deg", "id").alias("_rank"))
    plain = c.filter(F.col("src") != F.col("dst"))
    ranked = (plain.join(r.withColumnRenamed("_rank", "_rs"), plain["src"] == F.col("_rid")).drop("_rid")
              .join(r.withColumnRenamed("_rank", "_rd"), F.col("dst") == F.col("_rid")).drop("_rid"))
    # a -> b with b ranked above a; c -> a with c ranked above a.
    out_up = ranked.filter(F.col("_rd") > F.col("_rs")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("_ab"))
    in_up = ranked.filter(F.col("_rs") > F.col("_rd")).select(
        F.col("dst").alias("a"), F.col("src").alias("c"), F.col("n").alias("_ca"))
    wedges = out_up.join(in_up, "a").filter(F.col("b") != F.col("c"))
    close = plain.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("n").alias("_bc"))
    cycles = wedges.join(close, ["b", "c"]).select(
        "a", "b", "c", (F.col("_ab") * F.col("_bc") * F.col("_ca")).alias("matches"))
    rotations = cycles.select(F.explode(F.array(
        F.struct(F.col("a").alias("a"), F.col("b").alias("b"), F.col("c").alias("c")),
        F.struct(F.col("b").alias("a"), F.col("c").alias("b"), F.col("a").alias("c")),
        F.struct(F.col("c").alias("a"), F.col("a").alias("b"), F.col("b").alias("c")))).alias("_t"),
        "matches").select("_t.a", "_t.b", "_t.c", "matches")

    loops = c.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("x"), F.col("n").alias("_l"))
    pair = _reciprocal_counts(plain).select(F.col("a").alias("x"), F.col("b").alias("y"), "matches")
    with_loop = pair.join(loops, "x").select("x", "y", (F.col("matches") * F.col("_l")).alias("m"))
    degenerate = with_loop.select(F.explode(F.array(
        F.struct(F.col("x").alias("a"), F.col("x").alias("b"), F.col("y").alias("c")),
        F.struct(F.col("x").alias("a"), F.col("y").alias("b"), F.col("x").alias("c")),
        F.struct(F.col("y").alias("a"), F.col("x").alias("b"), F.col("x").alias("c")))).alias("_t"),
        F.col("m").alias("matches")).select("_t.a", "_t.b", "_t.c", "matches")
    single = loops.select(F.col("x").alias("a"), F.col("x").alias("b"), F.col("x").alias("c"),
                          (F.col("_l") * F.col("_l") * F.col("_l")).alias("matches"))
    return rotations.unionByName(degenerate).unionByName(single)


def triangle_counts(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, triangles``: triangles through each vertex of the undirected simple graph.

    Direction, repeats and self-loops are ignored. Vertices are numbered by
    rank (distinct degree, then id) and each keeps the list of its neighbours
    ranked above it, at most about sqrt(2m). An edge x-y meets the list of y
    with the rest of x's list: what both hold closes a triangle, found exactly
    once. So lists of numbers are shuffled, not a row for each pair of neighbours.
    Every vertex is returned, 0 when it is in no triangle.
    """
    pairs = materialize(_undirected_pairs(collapse_edges(edges)))
    places = materialize(with_running_offset(_ranked(pairs), [F.col("deg"), F.col("id")], name="_place")
                         .select("id", F.col("_place").cast("int").alias("_place")))
    first = places.select(F.col("id").alias("u"), F.col("_place").alias("_pu"))
    second = places.select(F.col("id").alias("v"), F.col("_place").alias("_pv"))
    oriented = pairs.join(first, "u").join(second, "v").select(F.least("_pu", "_pv").alias("x"), F.greatest("_pu", "_pv").alias("y"))
    above = materialize(oriented.groupBy("x").agg(F.sort_array(F.collect_list("y")).alias("_above")))
    legs = above.select("x", "_above", F.posexplode("_above").alias("_i", "y")).filter(F.col("_i") + 1 < F.size("_above"))
    legs = legs.select("x", "y", F.slice("_above", F.col("_i") + 2, F.size("_above")).alias("_rest"))
    closed = (legs.join(above.select(F.col("x").alias("y"), F.col("_above").alias("_next")), "y")
              .select("x", "y", F.array_intersect("_rest", "_next").alias("_z")).filter(F.size("_z") > 0))
    found = F.size("_z").cast("long").alias("n")
    corners = F.concat(F.array(F.struct(F.col("x").alias("_place"), found), F.struct(F.col("y").alias("_place"), found)),
                       F.transform("_z", lambda z: F.struct(z.alias("_place"), F.lit(1).cast("long").alias("n"))))
    per_vertex = (closed.select(F.explode(corners).alias("_c")).groupBy("_c._place").agg(F.sum("_c.n").alias("triangles"))
                  .join(places, "_place").select("id", "triangles"))
    return (vertex_ids.select("id").join(per_vertex, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))


def triplets(vertices: DataFrame, edges: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Each edge with the chosen attributes of both end vertices (``src_*``, ``dst_*``).

    Edges whose ends are not vertices drop out (inner joins).
    """
    v = vertices.select("id", *attrs)
    src = v.select(F.col("id").alias("_sid"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = v.select(F.col("id").alias("_did"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    out = edges.join(src, edges["src"] == src["_sid"]).join(dst, F.col("dst") == dst["_did"])
    return out.drop("_sid", "_did")
