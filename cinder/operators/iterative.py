"""Iterative graph algorithms as driver loops of DataFrame rounds.

Each round is a join against the (collapsed) edges plus an aggregate. The
state of every round is written with a reliable checkpoint to the session's
checkpoint folder, so plans stay flat across rounds and a lost executor only
costs the current round. Only scalars reach the driver between rounds; they
are read from the checkpoint just written, so the round is never recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.operators.graph import collapse_edges
from cinder.session import materialize


# Levels of a search that are kept apart before they are written as one table.
MERGED = 8

# Rows of a vertex table that is still sent whole to every task.
SMALL_TABLE = 250_000


def materialize_observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return it with aggregate ``metrics`` read from the checkpoint.

    The metrics are a one-row aggregate over the written checkpoint, a cheap
    scan that never recomputes ``df``.
    """
    saved = materialize(df)
    row = saved.agg(*[m.alias(name) for name, m in metrics.items()]).first()
    return saved, row.asDict() if row else {}


def spread(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with its rows dealt evenly, whatever their keys.

    Joins then exchange both sides, and adaptive execution can split the
    partition of a vertex with very many neighbours.
    """
    return materialize(df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def beside_edges(vertices: DataFrame, rows: int) -> DataFrame:
    """``vertices``, sent whole to every task when it has few ``rows``, so that a join with it does not shuffle the edges."""
    return F.broadcast(vertices) if rows <= SMALL_TABLE else vertices


def adjacency(edges: DataFrame, reverse: bool = False) -> DataFrame:
    """Distinct directed neighbour pairs ``src, dst`` (reversed when asked)."""
    pairs = edges.select("src", "dst")
    if reverse:
        pairs = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return spread(pairs.distinct())


def bfs_hops(adj: DataFrame, seeds: DataFrame, max_hops: int | None = None) -> DataFrame:
    """``origin, id, hops``: fewest hops from each seed to every vertex it reaches.

    ``seeds`` has columns ``origin`` and ``id`` (the seed vertex itself); the
    seed is reached with 0 hops. Each round extends the current frontier by
    one hop and removes pairs already visited (anti-join), so every vertex is
    expanded at most once per origin.
    """
    # Each level is a checkpoint of its own. Once there are MERGED of them they
    # become one, so a long search neither rewrites all pairs in each round nor
    # reads ever more tables.
    frontier, seen = materialize_observed(seeds.select("origin", "id", F.lit(0).cast("int").alias("hops")).distinct(), n=F.count(F.lit(1)))
    levels = [frontier]
    level = 0
    while max_hops is None or level < max_hops:
        level += 1
        visited = _union(levels)
        step = (beside_edges(frontier, seen["n"]).join(adj, frontier["id"] == adj["src"])
                .select("origin", F.col("dst").alias("id")).distinct()
                .join(visited, ["origin", "id"], "left_anti"))
        frontier, seen = materialize_observed(step.withColumn("hops", F.lit(level).cast("int")), n=F.count(F.lit(1)))
        if not seen["n"]:
            break
        levels.append(frontier)
        if len(levels) == MERGED:
            levels = [materialize(_union(levels))]
    return _union(levels)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def hops_to_landmarks(edges: DataFrame, vertex_ids: DataFrame, landmarks: list[str]) -> DataFrame:
    """``id, landmark, hops``: fewest hops from every vertex to each landmark along edge direction.

    Searches backwards from the landmarks over reversed edges. Landmarks that
    are not vertices give no rows; unreachable pairs give none either.
    """
    spark = edges.sparkSession
    wanted = spark.createDataFrame([(x,) for x in landmarks], "id string")
    seeds = wanted.join(vertex_ids.select("id"), "id", "left_semi").select(F.col("id").alias("origin"), "id")
    found = bfs_hops(adjacency(edges, reverse=True), seeds)
    return found.select("id", F.col("origin").alias("landmark"), "hops")


def reachable_from(edges: DataFrame, vertex_ids: DataFrame, starts: list[str]) -> DataFrame:
    """``start, id, hops``: every vertex reachable from each start, with fewest hops."""
    spark = edges.sparkSession
    wanted = spark.createDataFrame([(x,) for x in starts], "id string")
    seeds = wanted.join(vertex_ids.select("id"), "id", "left_semi").select(F.col("id").alias("origin"), "id")
    found = bfs_hops(adjacency(edges), seeds)
    return found.select(F.col("origin").alias("start"), "id", "hops")


def cheapest_costs(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """``id, cost``: the least total cost of any path from one of ``starts`` (column ``id``) to each vertex it reaches.

    ``edges`` are ``src, dst, cost`` with costs of zero or more; a start costs 0.
    Each round follows the edges of those vertices only that became cheaper in
    the round before, so a longer path can still replace a dearer short one.
    Rounds end when nothing becomes cheaper.
    """
    legs = spread(edges.groupBy("src", "dst").agg(F.min("cost").alias("_leg")))
    known = materialize(starts.select("id", F.lit(0.0).alias("cost"), F.lit(True).alias("_new")).distinct())
    changed = True
    while changed:
        offers = (known.filter("_new").join(legs, F.col("id") == F.col("src"))
                  .groupBy(F.col("dst").alias("id")).agg(F.min(F.col("cost") + F.col("_leg")).alias("_offer")))
        cheaper = F.col("_offer").isNotNull() & (F.col("cost").isNull() | (F.col("_offer") < F.col("cost")))
        known, seen = materialize_observed(
            known.drop("_new").join(offers, "id", "full").select("id", F.least("cost", "_offer").alias("cost"), cheaper.alias("_new")),
            n=F.count_if("_new"))
        changed = seen["n"]
    return known.select("id", "cost")


def shortest_paths(edges: DataFrame, start: str, goals: DataFrame, max_hops: int = 10) -> DataFrame:
    """``from_id, to_id, hops, path``: every shortest directed vertex path from ``start``
    to any goal vertex, one row per distinct vertex sequence.

    ``goals`` holds the goal vertex ids in column ``id``. A breadth-first sweep
    finds the first level h (at most ``max_hops``) that holds a goal; a
    backward sweep keeps only vertices that lie on some shortest path to a
    goal at level h; paths are then grown only through those vertices, so no
    dead-end prefix is ever materialised. A start that is a goal gives one
    row with 0 hops; no goal within reach gives no rows.
    """
    spark = edges.sparkSession
    adj = adjacency(edges)
    empty = "from_id string, to_id string, hops int, path array<string>"
    marks = materialize(goals.select("id").distinct().withColumn("_goal", F.lit(True)))

    def marked(ids: DataFrame) -> tuple[DataFrame, dict]:
        level = ids.join(marks, "id", "left").select("id", F.coalesce("_goal", F.lit(False)).alias("_goal"))
        return materialize_observed(level, n=F.count(F.lit(1)), goals=F.sum(F.col("_goal").cast("int")))

    first, counts = marked(spark.createDataFrame([(start,)], "id string"))
    levels, sizes = [first], [counts["n"]]
    depth = 0
    while not counts["goals"]:
        if depth >= max_hops:
            return spark.createDataFrame([], empty)
        depth += 1
        seen = _union([lv.select("id") for lv in levels])
        nxt = (beside_edges(levels[-1], sizes[-1]).join(adj, levels[-1]["id"] == adj["src"]).select(F.col("dst").alias("id"))
               .distinct().join(seen, "id", "left_anti"))
        nxt, counts = marked(nxt)
        if not counts["n"]:
            return spark.createDataFrame([], empty)
        levels.append(nxt)
        sizes.append(counts["n"])
    found = levels[-1].filter("_goal").select("id")
    levels = [lv.select("id") for lv in levels]
    # Backward sweep: useful[k] = vertices of level k with an edge into useful[k + 1].
    useful = [None] * (depth + 1)
    useful[depth] = materialize(found)
    for k in range(depth - 1, -1, -1):
        into = adj.join(beside_edges(useful[k + 1], sizes[k + 1]), adj["dst"] == useful[k + 1]["id"], "left_semi").select(
            F.col("src").alias("id"))
        useful[k] = materialize(levels[k].join(into, "id", "left_semi"))
    paths = useful[0].select(F.array("id").alias("path"), F.col("id").alias("last"))
    for k in range(depth):
        steps = adj.join(beside_edges(useful[k + 1], sizes[k + 1]), adj["dst"] == useful[k + 1]["id"], "left_semi")
        paths = (paths.join(steps, paths["last"] == steps["src"])
                 .select(F.concat("path", F.array("dst")).alias("path"), F.col("dst").alias("last")))
        paths = materialize(paths)
    return paths.select(F.lit(start).alias("from_id"), F.col("last").alias("to_id"),
                        F.lit(depth).cast("int").alias("hops"), "path")


def pagerank(vertex_ids: DataFrame, edges: DataFrame, reset: float = 0.15, tol: float = 0.01,
             max_iter: int | None = None) -> DataFrame:
    """``id, rank``: PageRank by delta propagation until no change exceeds ``tol``.

    Every vertex starts with rank = delta = ``reset``. Each round, vertices
    whose delta exceeds ``tol`` send delta / out-degree along each edge
    (parallel edges count separately); a vertex's new delta is
    (1 - ``reset``) times what it received, 0 if nothing, and is added to its
    rank. Finally ranks are scaled to sum to the number of vertices.
    ``max_iter`` caps the rounds when given (``tol=0`` then runs fixed rounds).
    """
    c = materialize(collapse_edges(edges))
    outs = c.groupBy(F.col("src").alias("_s")).agg(F.sum("n").alias("_out"))
    shares = spread(c.join(outs, c["src"] == outs["_s"]).select(
        "src", "dst", (F.col("n").cast("double") / F.col("_out").cast("double")).alias("share")))
    sending = F.sum((F.col("delta") > tol).cast("int"))
    state, seen = materialize_observed(
        vertex_ids.select("id", F.lit(reset).alias("rank"), F.lit(reset).alias("delta")),
        senders=sending)
    damping = 1.0 - reset
    rounds = 0
    while (max_iter is None or rounds < max_iter) and seen["senders"]:
        rounds += 1
        senders = state.filter(F.col("delta") > tol)
        received = (beside_edges(senders, seen["senders"]).join(shares, senders["id"] == shares["src"])
                    .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("delta") * F.col("share")).alias("_in")))
        new_delta = F.coalesce(F.col("_in") * F.lit(damping), F.lit(0.0))
        state, seen = materialize_observed(state.join(received, "id", "left").select(
            "id", (F.col("rank") + new_delta).alias("rank"), new_delta.alias("delta")), senders=sending)
    totals = state.agg(F.count(F.lit(1)).alias("v"), F.sum("rank").alias("s")).first()
    if not totals or not totals["v"]:
        return state.select("id", "rank")
    scale = float(totals["v"]) / float(totals["s"])
    return state.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))


def label_propagation(vertex_ids: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """``id, label``: communities by synchronous label propagation.

    Labels start as the vertex ids. Each round every edge u->v gives v a vote
    for u's label and u a vote for v's label (parallel edges vote separately,
    a self-loop votes twice for its own label). A vertex takes the label with
    the most votes, ties to the smallest label; a vertex without edges keeps
    its label. Votes are summed with partial aggregates per (vertex, label).
    """
    c = spread(collapse_edges(edges))
    labels, seen = materialize_observed(vertex_ids.select("id", F.col("id").alias("label")), n=F.count(F.lit(1)))
    for _ in range(rounds):
        src_label = beside_edges(labels.select(F.col("id").alias("_v"), F.col("label").alias("_l")), seen["n"])
        to_dst = c.join(src_label, c["src"] == src_label["_v"]).select(
            F.col("dst").alias("vertex"), F.col("_l").alias("cand"), "n")
        to_src = c.join(src_label, c["dst"] == src_label["_v"]).select(
            F.col("src").alias("vertex"), F.col("_l").alias("cand"), "n")
        tally = to_dst.unionByName(to_src).groupBy("vertex", "cand").agg(F.sum("n").alias("votes"))
        best = tally.groupBy("vertex").agg(F.min(F.struct((-F.col("votes")).alias("v"), F.col("cand"))).alias("_b"))
        labels = materialize(labels.join(best, labels["id"] == best["vertex"], "left").select(
            "id", F.coalesce(F.col("_b.cand"), F.col("label")).alias("label")))
    return labels
