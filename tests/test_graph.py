"""Graph queries on small graphs, against hand results and brute-force Python versions."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from cinder.operators import graph as G
from cinder.operators import iterative as I

SMALL_EDGES = [("1", "2"), ("1", "2"), ("2", "1"), ("2", "3"), ("3", "1"), ("3", "3"), ("3", "4"), ("4", "5")]
SMALL_VERTICES = ["1", "2", "3", "4", "5", "6"]


def frames(spark, vertices, edges):
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    return v, e


def random_multigraph(seed: int, n: int = 9, m: int = 40):
    rng = random.Random(seed)
    names = [f"v{i}" for i in range(n)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(m)]
    edges += [(names[0], names[0])] * 2
    return names, edges


def test_small_degrees(spark):
    _, e = frames(spark, SMALL_VERTICES, SMALL_EDGES)
    assert {r.id: r.in_degree for r in G.in_degrees(e).collect()} == {"1": 2, "2": 2, "3": 2, "4": 1, "5": 1}
    assert {r.id: r.out_degree for r in G.out_degrees(e).collect()} == {"1": 2, "2": 2, "3": 3, "4": 1}
    degrees = {r.id: r.degree for r in G.degrees(e).collect()}
    assert sum(degrees.values()) == 2 * len(SMALL_EDGES) and degrees["3"] == 5


def test_small_motifs(spark):
    _, e = frames(spark, SMALL_VERTICES, SMALL_EDGES)
    assert sum(r.matches for r in G.reciprocal_pairs(e).collect()) == 5
    assert sum(r.matches for r in G.three_cycles(e).collect()) == 7


def test_small_triangles_and_hops(spark):
    v, e = frames(spark, SMALL_VERTICES, SMALL_EDGES)
    assert {r.id: r.triangles for r in G.triangle_counts(v, e).collect()} == \
        {"1": 1, "2": 1, "3": 1, "4": 0, "5": 0, "6": 0}
    hops = {r.id: r.hops for r in I.hops_to_landmarks(e, v, ["4", "missing"]).collect()}
    assert hops == {"1": 3, "2": 2, "3": 1, "4": 0}
    reach = {r.id: r.hops for r in I.reachable_from(e, v, ["1"]).collect()}
    assert reach == {"1": 0, "2": 1, "3": 2, "4": 3, "5": 4}


def brute_cycles(edges):
    count = Counter(edges)
    nodes = {x for pair in edges for x in pair}
    out = {}
    for a, b, c in itertools.product(nodes, repeat=3):
        m = count[(a, b)] * count[(b, c)] * count[(c, a)]
        if m:
            out[(a, b, c)] = m
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_three_cycles_match_brute_force(spark, seed):
    _, edges = random_multigraph(seed)
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {(r.a, r.b, r.c): r.matches for r in G.three_cycles(e).collect()}
    assert got == brute_cycles(edges)


@pytest.mark.parametrize("seed", [3, 4])
def test_triangles_match_brute_force(spark, seed):
    names, edges = random_multigraph(seed, n=10, m=45)
    v = spark.createDataFrame([(x,) for x in names + ["lonely"]], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    want = {x: 0 for x in names + ["lonely"]}
    for a, b, c in itertools.combinations(sorted(adj), 3):
        if b in adj[a] and c in adj[a] and c in adj[b]:
            for x in (a, b, c):
                want[x] += 1
    assert {r.id: r.triangles for r in G.triangle_counts(v, e).collect()} == want


def brute_paths(edges, start, goals, max_hops):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    if start in goals:
        return {(start,)}
    frontier = {(start,)}
    for _ in range(max_hops):
        frontier = {p + (b,) for p in frontier for b in adj[p[-1]] if b not in p}
        hits = {p for p in frontier if p[-1] in goals}
        if hits:
            return hits
    return set()


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_shortest_paths_match_brute_force(spark, seed):
    names, edges = random_multigraph(seed, n=12, m=30)
    goals = {names[-1], names[-2]}
    e = spark.createDataFrame(edges, "src string, dst string")
    g = spark.createDataFrame([(x,) for x in goals], "id string")
    got = {tuple(r.path) for r in I.shortest_paths(e, names[1], g, 10).collect()}
    assert got == brute_paths(edges, names[1], goals, 10)


def test_start_that_is_a_goal(spark):
    e = spark.createDataFrame([("a", "b")], "src string, dst string")
    g = spark.createDataFrame([("a",)], "id string")
    rows = I.shortest_paths(e, "a", g).collect()
    assert [(r.from_id, r.to_id, r.hops, r.path) for r in rows] == [("a", "a", 0, ["a"])]


def brute_pagerank(vertices, edges, reset, tol):
    out = Counter(a for a, _ in edges)
    rank = {v: reset for v in vertices}
    delta = dict(rank)
    while any(d > tol for d in delta.values()):
        got = defaultdict(float)
        for a, b in edges:
            if delta[a] > tol:
                got[b] += delta[a] / out[a]
        delta = {v: (1 - reset) * got[v] if v in got else 0.0 for v in vertices}
        rank = {v: rank[v] + delta[v] for v in vertices}
    total = sum(rank.values())
    return {v: r * len(vertices) / total for v, r in rank.items()}


def test_pagerank_matches_simulation(spark):
    names, edges = random_multigraph(8, n=8, m=25)
    vertices = names + ["isolated"]
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.rank for r in I.pagerank(v, e).collect()}
    want = brute_pagerank(vertices, edges, 0.15, 0.01)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert abs(sum(got.values()) - len(vertices)) < 1e-9


def brute_labels(vertices, edges, rounds):
    label = {v: v for v in vertices}
    for _ in range(rounds):
        votes = defaultdict(Counter)
        for a, b in edges:
            votes[b][label[a]] += 1
            votes[a][label[b]] += 1
        label = {v: (min(votes[v].items(), key=lambda kv: (-kv[1], kv[0]))[0] if votes[v] else label[v])
                 for v in vertices}
    return label


def test_label_propagation_matches_simulation(spark):
    names, edges = random_multigraph(9, n=10, m=20)
    vertices = names + ["isolated"]
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.label for r in I.label_propagation(v, e, 5).collect()}
    assert got == brute_labels(vertices, edges, 5)


def test_bfs_levels_match_queue_search(spark):
    names, edges = random_multigraph(10, n=15, m=30)
    e = spark.createDataFrame(edges, "src string, dst string")
    seeds = spark.createDataFrame([(names[0], names[0]), (names[3], names[3])], "origin string, id string")
    adj = I.adjacency(e)
    got = {(r.origin, r.id): r.hops for r in I.bfs_hops(adj, seeds).collect()}
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    want = {}
    for s in (names[0], names[3]):
        dist = {s: 0}
        queue = deque([s])
        while queue:
            x = queue.popleft()
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    queue.append(y)
        want.update({(s, k): d for k, d in dist.items()})
    assert got == want


def test_long_chains_keep_all_levels(spark):
    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(20)], "src string, dst string")
    found = I.bfs_hops(I.adjacency(edges), spark.createDataFrame([("0", "0")], "origin string, id string"))
    assert {(r.id, r.hops) for r in found.collect()} == {(str(i), i) for i in range(21)}


def test_transition_weights_sum_to_one(spark):
    _, e = frames(spark, SMALL_VERTICES, SMALL_EDGES)
    sums = Counter()
    for r in G.transition_weights(e).collect():
        sums[r.src] += r.weight
    assert all(abs(s - 1.0) < 1e-12 for s in sums.values())


def test_graph_methods_match_operators(spark):
    v, e = frames(spark, SMALL_VERTICES, SMALL_EDGES + [("1", "outside")])
    g = G.Graph(v, e)
    assert g.internal().count() == len(SMALL_EDGES)
    assert {r.id: r.triangles for r in g.triangle_count().collect()}["1"] == 1
    assert {r.id: r.hops for r in g.shortest_paths(["4"]).collect()} == {"1": 3, "2": 2, "3": 1, "4": 0}
    goals = spark.createDataFrame([("5",)], "id string")
    assert [r.path for r in g.bfs("1", goals).collect()] == [["1", "2", "3", "4", "5"]]
    assert abs(sum(r.rank for r in g.page_rank().collect()) - len(SMALL_VERTICES)) < 1e-9
    assert {r.id: r.out_degree for r in g.out_degrees().collect()}["1"] == 3


def test_station_analysis_stores_no_copy_of_all_trips(spark, tmp_path, monkeypatch):
    from cinder import session
    from cinder.plans import stations

    # Made-up stations and trips: a triangle, and one station apart from it.
    names = ["A", "B", "C", "D"]
    places = [(str(i), name, "1.0", "2.0", "20", "North", "1/1/2020") for i, name in enumerate(names)]
    routes = [("A", "B"), ("B", "C"), ("C", "A"), ("A", "B")]
    rides = [(str(i), "60", "", a, "1", "", b, "2", "7", "", "", "") for i, (a, b) in enumerate(routes)]
    spark.createDataFrame(places, stations.STATION_COLUMNS).write.option("header", "true").csv(str(tmp_path / "stations"))
    spark.createDataFrame(rides, stations.TRIP_COLUMNS).write.option("header", "true").csv(str(tmp_path / "trips"))
    stored, store = [], session.materialize
    monkeypatch.setattr(session, "materialize", lambda df: stored.append(df.columns) or store(df))
    result = stations.analyse_station_graph(spark, str(tmp_path / "stations"), str(tmp_path / "trips"), str(tmp_path / "out"))
    assert {r.id: r.triangles for r in result.collect()} == {"A": 1, "B": 1, "C": 1, "D": 0}
    assert stored and not any("trip_id" in columns for columns in stored)


def test_few_vertices_meet_the_edges_without_a_shuffle(spark):
    from cinder.operators.iterative import SMALL_TABLE, beside_edges

    edges, vertices = spark.range(10).withColumnRenamed("id", "src"), spark.range(5)

    def hinted(rows):
        plan = edges.join(beside_edges(vertices, rows), F.col("id") == F.col("src"))._jdf.queryExecution().optimizedPlan().toString()
        return "broadcast" in plan

    assert hinted(SMALL_TABLE) and not hinted(SMALL_TABLE + 1)
