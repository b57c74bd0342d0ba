"""Bike-share station graph: stations are vertices keyed by name, each trip is an edge.

Names are compared exactly (case and trailing spaces matter). Degree and route
queries count every trip row; graph algorithms use only trips whose both ends
name a station. A station's attributes come from its current row, the one
with the latest installation date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.functions.numbers import decimal_number
from cinder.operators import graph as G
from cinder.operators import iterative as I
from cinder.sources.tables import load_table

STATION_ATTRS = ["station_id", "dockcount", "landmark", "lat", "long", "installation"]

# Landmark and start stations used by the hop and reachability queries.
DEFAULT_LANDMARKS = ["Quayside Ferry Hall", "Orrin Market Square"]
DEFAULT_PATH_START = "Quayside Ferry Hall"
SMALL_STATION_DOCKS = 15
LONG_TRIP_SECONDS = 932


def installed_on(col: str = "installation"):
    """Installation text ``M/D/YYYY`` as a timestamp; null when it does not parse."""
    return F.try_to_timestamp(F.col(col), F.lit("M/d/yyyy"))


def station_vertices(stations: DataFrame) -> DataFrame:
    """``id`` (the name) plus the attributes of each name's current row."""
    return G.current_rows(stations, "name", installed_on(), STATION_ATTRS)


def trip_edges(trips: DataFrame) -> DataFrame:
    """Every trip row as an edge ``src`` = start station, ``dst`` = end station."""
    return G.edges_from_rows(trips, "start_station", "end_station", keep=["trip_id", "duration"])


def station_ids(stations: DataFrame) -> DataFrame:
    """Distinct station names as vertex ids."""
    return stations.select(F.col("name").alias("id")).distinct()


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, folder, "stations"), load_table(spark, folder, "trips")


def _graph_edges(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    stations, trips = _tables(spark, folder)
    ids = station_ids(stations)
    # Merged first, so that only one row for each pair of names meets the stations.
    return ids, G.internal_edges(G.collapse_edges(trip_edges(trips)), ids)


def in_degree_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips arriving at each end-station name."""
    return G.in_degrees(trip_edges(load_table(spark, folder, "trips")))


def out_degree_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips leaving each start-station name."""
    return G.out_degrees(trip_edges(load_table(spark, folder, "trips")))


def degree_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips touching each station name; a round trip counts twice."""
    return G.degrees(trip_edges(load_table(spark, folder, "trips")))


def busiest_stations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` stations with most arriving, departing and touching trips."""
    return G.top_degrees(G.degree_kinds(trip_edges(load_table(spark, folder, "trips"))), k)


def top_routes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent directed (start, end) station pairs."""
    return G.top_pairs(trip_edges(load_table(spark, folder, "trips")), k, name="trips")


def sink_station_ratio(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Stations with the largest ratio of arriving to departing trips."""
    return G.degree_ratio(trip_edges(load_table(spark, folder, "trips")), k)


def reciprocal_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Station pairs with trips both ways and the number of matching trip pairs."""
    _, edges = _graph_edges(spark, folder)
    return G.reciprocal_pairs(edges)


def trip_three_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Closed three-trip walks a -> b -> c -> a counted per ordered triple."""
    _, edges = _graph_edges(spark, folder)
    return G.three_cycles(edges)


def long_trip_triplets(spark: SparkSession, folder: str, seconds: int = LONG_TRIP_SECONDS) -> DataFrame:
    """Trips longer than ``seconds`` between known stations, with both stations' attributes."""
    stations, trips = _tables(spark, folder)
    vertices = station_vertices(stations)
    long_trips = trip_edges(trips).filter(F.col("duration") > seconds)
    out = G.triplets(vertices, long_trips, ["dockcount", "landmark"])
    return out.select("trip_id", "src", "dst", "duration", "src_dockcount", "dst_dockcount",
                      "src_landmark", "dst_landmark")


def triangle_query(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through each station in the undirected simple trip graph."""
    ids, edges = _graph_edges(spark, folder)
    return G.triangle_counts(ids, edges)


def landmark_hops(spark: SparkSession, folder: str, landmarks: list[str] | None = None) -> DataFrame:
    """Fewest trip hops from every station to each landmark station."""
    ids, edges = _graph_edges(spark, folder)
    return I.hops_to_landmarks(edges, ids, landmarks or DEFAULT_LANDMARKS)


def reachable_stations(spark: SparkSession, folder: str, starts: list[str] | None = None) -> DataFrame:
    """Every station reachable from each start station, with fewest hops."""
    ids, edges = _graph_edges(spark, folder)
    return I.reachable_from(edges, ids, starts or DEFAULT_LANDMARKS)


def station_pagerank(spark: SparkSession, folder: str, reset: float = 0.15, tol: float = 0.01) -> DataFrame:
    """PageRank of stations over internal trips, scaled to sum to the station count."""
    ids, edges = _graph_edges(spark, folder)
    return I.pagerank(ids, edges, reset=reset, tol=tol)


def pagerank_edge_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each internal trip edge weighted by 1 / its start station's out-degree."""
    stations, trips = _tables(spark, folder)
    edges = G.internal_edges(trip_edges(trips), station_ids(stations))
    return G.transition_weights(edges).select("trip_id", "src", "dst", "weight")


def station_label_propagation(spark: SparkSession, folder: str, rounds: int = 5) -> DataFrame:
    """Station communities after ``rounds`` rounds of label propagation."""
    ids, edges = _graph_edges(spark, folder)
    return I.label_propagation(ids, edges, rounds)


def small_station_goals(vertices: DataFrame, docks: int = SMALL_STATION_DOCKS) -> DataFrame:
    """Vertex ids whose current dock count is below ``docks`` (null is never a goal)."""
    return vertices.filter(decimal_number(F.col("dockcount").cast("string")) < docks).select("id")


def bfs_station_paths(spark: SparkSession, folder: str, start: str = DEFAULT_PATH_START,
                      docks: int = SMALL_STATION_DOCKS, max_hops: int = 10) -> DataFrame:
    """All shortest trip paths from ``start`` to stations with fewer than ``docks`` docks."""
    stations, trips = _tables(spark, folder)
    vertices = station_vertices(stations)
    edges = G.internal_edges(G.collapse_edges(trip_edges(trips)), vertices)
    return I.shortest_paths(edges, start, small_station_goals(vertices, docks), max_hops)


def dockcount_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dock counts over all station rows (null forms its own row)."""
    return load_table(spark, folder, "stations").select("dockcount").distinct()


def trip_row_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct whole trip rows (nulls equal nulls); re-deliveries that differ stay."""
    return load_table(spark, folder, "trips").distinct()


def location_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each station row's ``lat long`` as text; null when either is null."""
    stations = load_table(spark, folder, "stations")
    # Casting a double to text gives the shortest decimal that reads back to it.
    location = F.concat(F.col("lat").cast("string"), F.lit(" "), F.col("long").cast("string"))
    return stations.select("station_id", "name", location.alias("location"))


_VALID = """
WITH v AS (SELECT DISTINCT name AS id FROM stations),
e AS (SELECT * FROM trips WHERE start_station IN (SELECT id FROM v) AND end_station IN (SELECT id FROM v))
"""

IN_DEGREES_SQL = "SELECT end_station AS id, count(*)::BIGINT AS in_degree FROM trips GROUP BY end_station"
OUT_DEGREES_SQL = "SELECT start_station AS id, count(*)::BIGINT AS out_degree FROM trips GROUP BY start_station"
DEGREES_SQL = """
SELECT id, count(*)::BIGINT AS degree FROM (
  SELECT start_station AS id FROM trips UNION ALL SELECT end_station FROM trips) GROUP BY id
"""
BUSIEST_STATIONS_SQL = """
WITH d AS (
  SELECT 'in' AS kind, end_station AS id, count(*) AS degree FROM trips GROUP BY end_station
  UNION ALL SELECT 'out', start_station, count(*) FROM trips GROUP BY start_station
  UNION ALL SELECT 'all', id, count(*) FROM (SELECT start_station AS id FROM trips
                                             UNION ALL SELECT end_station FROM trips) GROUP BY id),
r AS (SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY degree DESC, id) AS rank, id, degree FROM d)
SELECT kind, rank::INTEGER AS rank, id, degree::BIGINT AS degree FROM r WHERE rank <= 5
"""
TOP_ROUTES_SQL = """
SELECT start_station AS src, end_station AS dst, count(*)::BIGINT AS trips FROM trips
GROUP BY 1, 2 ORDER BY trips DESC, src, dst LIMIT 10
"""
SINK_RATIO_SQL = """
WITH i AS (SELECT end_station AS id, count(*) AS in_degree FROM trips GROUP BY 1),
o AS (SELECT start_station AS id, count(*) AS out_degree FROM trips GROUP BY 1)
SELECT id, in_degree::BIGINT AS in_degree, out_degree::BIGINT AS out_degree,
       in_degree::DOUBLE / out_degree::DOUBLE AS ratio
FROM i JOIN o USING (id) ORDER BY ratio DESC, id LIMIT 10
"""
RECIPROCAL_SQL = _VALID + """,
p AS (SELECT start_station AS src, end_station AS dst, count(*) AS n FROM e GROUP BY 1, 2)
SELECT x.src AS a, x.dst AS b, (x.n * y.n)::BIGINT AS matches FROM p x JOIN p y ON x.src = y.dst AND x.dst = y.src
"""
THREE_CYCLES_SQL = _VALID + """,
p AS (SELECT start_station AS src, end_station AS dst, count(*) AS n FROM e GROUP BY 1, 2)
SELECT x.src AS a, y.src AS b, z.src AS c, (x.n * y.n * z.n)::BIGINT AS matches
FROM p x JOIN p y ON x.dst = y.src JOIN p z ON y.dst = z.src AND z.dst = x.src
"""
_CURRENT = """
cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY strptime(installation, '%m/%d/%Y') DESC NULLS LAST,
         station_id DESC NULLS LAST, dockcount DESC NULLS LAST, landmark DESC NULLS LAST, lat DESC NULLS LAST,
         long DESC NULLS LAST, installation DESC NULLS LAST) AS rn
  FROM stations) WHERE rn = 1)
"""
LONG_TRIPS_SQL = "WITH " + _CURRENT + """
SELECT t.trip_id, t.start_station AS src, t.end_station AS dst, t.duration,
       s.dockcount AS src_dockcount, d.dockcount AS dst_dockcount, s.landmark AS src_landmark, d.landmark AS dst_landmark
FROM trips t JOIN cur s ON t.start_station = s.name JOIN cur d ON t.end_station = d.name
WHERE t.duration > 932
"""
TRIANGLES_SQL = _VALID + """,
u AS (SELECT DISTINCT least(start_station, end_station) AS a, greatest(start_station, end_station) AS b
      FROM e WHERE start_station <> end_station),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON x.a = y.a AND x.b < y.b JOIN u z ON z.a = x.b AND z.b = y.b),
per AS (SELECT id, count(*) AS n FROM (SELECT p AS id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t) GROUP BY id)
SELECT v.id, coalesce(per.n, 0)::BIGINT AS triangles FROM v LEFT JOIN per USING (id)
"""
_HOPS = _VALID + """,
adj AS (SELECT DISTINCT start_station AS src, end_station AS dst FROM e),
n AS (SELECT count(*) AS c FROM v)
"""
LANDMARK_HOPS_SQL = "WITH RECURSIVE " + _HOPS.strip()[len("WITH"):] + """,
walk(landmark, id, hops) AS (
  SELECT id, id, 0 FROM v WHERE id IN ('Quayside Ferry Hall', 'Orrin Market Square')
  UNION
  SELECT w.landmark, a.src, w.hops + 1 FROM walk w JOIN adj a ON a.dst = w.id WHERE w.hops < (SELECT c FROM n))
SELECT id, landmark, min(hops)::INTEGER AS hops FROM walk GROUP BY id, landmark
"""
REACHABLE_SQL = "WITH RECURSIVE " + _HOPS.strip()[len("WITH"):] + """,
walk(start, id, hops) AS (
  SELECT id, id, 0 FROM v WHERE id IN ('Quayside Ferry Hall', 'Orrin Market Square')
  UNION
  SELECT w.start, a.dst, w.hops + 1 FROM walk w JOIN adj a ON a.src = w.id WHERE w.hops < (SELECT c FROM n))
SELECT start, id, min(hops)::INTEGER AS hops FROM walk GROUP BY start, id
"""
EDGE_WEIGHTS_SQL = _VALID + """
SELECT trip_id, start_station AS src, end_station AS dst,
       1.0::DOUBLE / (count(*) OVER (PARTITION BY start_station))::DOUBLE AS weight FROM e
"""
DOCKCOUNT_VALUES_SQL = "SELECT DISTINCT dockcount FROM stations"
TRIP_DEDUP_SQL = "SELECT DISTINCT * FROM trips"
LOCATION_TEXT_SQL = """
SELECT station_id, name, CAST(lat AS VARCHAR) || ' ' || CAST(long AS VARCHAR) AS location FROM stations
"""


STATION_COLUMNS = ["station_id", "name", "lat", "long", "dockcount", "landmark", "installation"]
TRIP_COLUMNS = ["trip_id", "duration", "start_date", "start_station", "start_terminal", "end_date",
                "end_station", "end_terminal", "bike_id", "subscriber_type", "zip_code", "ingested_at"]


def read_exports(spark: SparkSession, stations_csv: str, trips_csv: str) -> tuple[DataFrame, DataFrame]:
    """Station and trip CSV exports read by header as text, malformed rows dropped."""
    from cinder.sources.csv import read_csv_strict, text_schema

    return (read_csv_strict(spark, stations_csv, text_schema(STATION_COLUMNS)),
            read_csv_strict(spark, trips_csv, text_schema(TRIP_COLUMNS)))


def export_graph(spark: SparkSession, stations: DataFrame, trips: DataFrame) -> G.Graph:
    """Vertices (current station row per name) and every trip as an edge with all its columns."""
    vertices = station_vertices(stations)
    edges = G.edges_from_rows(trips, "start_station", "end_station",
                              keep=[c for c in trips.columns if c not in ("start_station", "end_station")])
    return G.Graph(vertices, edges)


def build_station_graph(spark: SparkSession, stations_csv: str, trips_csv: str, output: str) -> DataFrame:
    """Load the exports, build the trip graph, save it as two headerless CSV folders
    (``{output}/vertices`` and ``{output}/edges``) and report its size counts.

    Edges hold all columns of the trips, so trips are counted from them. Both
    tables of the graph stay cached while the counts run.
    """
    from cinder.sources.csv import write_csv

    from cinder.sources.tables import cached

    stations, trips = read_exports(spark, stations_csv, trips_csv)
    stations = cached(stations)
    graph = export_graph(spark, stations, trips).persist()
    try:
        write_csv(graph.vertices, f"{output}/vertices")
        write_csv(graph.edges, f"{output}/edges")
        counts = (stations.count(), stations.distinct().count(), graph.vertices.count(),
                  graph.edges.count(), graph.edges.distinct().count())
    finally:
        graph.unpersist()
        stations.unpersist()
    return spark.createDataFrame([counts], "station_rows bigint, distinct_station_rows bigint, vertices bigint, "
                                           "edges bigint, distinct_edges bigint")


def analyse_station_graph(spark: SparkSession, stations_csv: str, trips_csv: str, output: str,
                          landmarks: list[str] | None = None, start: str = DEFAULT_PATH_START,
                          docks: int = SMALL_STATION_DOCKS) -> DataFrame:
    """The graph analysis program: save the graph, then per station its triangle
    count, PageRank and community label. Landmark hops and the shortest paths
    from ``start`` to small stations are saved under ``output`` as Parquet.
    """
    from cinder.session import materialize
    from cinder.sources.csv import write_csv

    stations, trips = read_exports(spark, stations_csv, trips_csv)
    # Trips are parsed twice, for the saved edges and for the merged ones, which takes less disk than a copy of them all.
    graph = export_graph(spark, materialize(stations), trips)
    write_csv(graph.vertices, f"{output}/vertices")
    write_csv(graph.edges, f"{output}/edges")
    ids = materialize(graph.vertices.select("id"))
    edges = materialize(G.internal_edges(G.collapse_edges(graph.edges), ids))
    I.hops_to_landmarks(edges, ids, landmarks or DEFAULT_LANDMARKS).write.parquet(f"{output}/landmark_hops")
    goals = small_station_goals(graph.vertices, docks)
    I.shortest_paths(edges, start, goals).write.parquet(f"{output}/paths")
    triangles = G.triangle_counts(ids, edges)
    ranks = I.pagerank(ids, edges)
    labels = I.label_propagation(ids, edges, 5)
    return triangles.join(ranks, "id").join(labels, "id").select("id", "triangles", "rank", "label")


def trip_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip id: the delivery with the latest ``ingested_at``.

    Re-delivered trips carry corrected durations and end times; exact copies
    share ``ingested_at`` and collapse. A single partial-aggregating shuffle
    on ``trip_id`` keeps the newest version of each trip.
    """
    trips = load_table(spark, folder, "trips")
    rest = [c for c in trips.columns if c not in ("trip_id", "ingested_at")]
    newest = trips.groupBy("trip_id").agg(F.max(F.struct("ingested_at", *rest)).alias("_v"))
    return newest.select(*[F.col("trip_id") if c == "trip_id" else F.col(f"_v.{c}").alias(c)
                           for c in trips.columns])


def station_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station name with the attributes of its latest installation."""
    return station_vertices(load_table(spark, folder, "stations"))


def subscriber_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per subscriber type, with case and surrounding spaces normalised (null kept)."""
    trips = load_table(spark, folder, "trips")
    kind = F.lower(F.regexp_replace(F.col("subscriber_type"), r"^\s+|\s+$", ""))
    return trips.groupBy(kind.alias("subscriber_type")).agg(F.count(F.lit(1)).alias("trips"))


def trip_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """``metric, n``: counts of the trip table's known defects, one row per metric.

    rows, copies (rows beyond the distinct ones), redelivered_trips (trip ids
    delivered with more than one ingested_at), null_duration,
    negative_duration, day_long_duration (over 86,400 s), unknown_start and
    unknown_end (names matching no station exactly) and late_arrivals
    (ingested more than a day after the trip ended). Each figure is a
    partial-aggregating pass; station names are the small side of two
    left joins.
    """
    stations, trips = _tables(spark, folder)
    names = station_ids(stations)
    start = names.select(F.col("id").alias("_s"), F.lit(True).alias("_ks"))
    end = names.select(F.col("id").alias("_e"), F.lit(True).alias("_ke"))
    flagged = (trips.join(start, trips["start_station"] == start["_s"], "left")
               .join(end, F.col("end_station") == end["_e"], "left"))

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    row_counts = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        flag(F.col("duration").isNull()).alias("null_duration"),
        flag(F.col("duration") < 0).alias("negative_duration"),
        flag(F.col("duration") > 86400).alias("day_long_duration"),
        flag(F.col("_ks").isNull()).alias("unknown_start"),
        flag(F.col("_ke").isNull()).alias("unknown_end"),
        flag(F.col("ingested_at") > F.col("end_date") + F.expr("INTERVAL 1 DAY")).alias("late_arrivals"))
    metrics = ["rows", "null_duration", "negative_duration", "day_long_duration", "unknown_start", "unknown_end",
               "late_arrivals"]
    stacked = row_counts.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("n")) for m in metrics])).alias("_m")).select("_m.*")
    copies = (trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_c"))
              .agg(F.sum(F.col("_c") - 1).cast("long").alias("n"))
              .select(F.lit("copies").alias("metric"), F.coalesce("n", F.lit(0)).alias("n")))
    redelivered = (trips.groupBy("trip_id").agg(F.countDistinct("ingested_at").alias("_v"))
                   .agg(F.sum(F.when(F.col("_v") > 1, 1).otherwise(0)).cast("long").alias("n"))
                   .select(F.lit("redelivered_trips").alias("metric"), F.coalesce("n", F.lit(0)).alias("n")))
    return stacked.unionByName(copies).unionByName(redelivered)


TRIP_QUALITY_REPORT_SQL = """
WITH names AS (SELECT DISTINCT name FROM stations),
f AS (SELECT t.*, s.name IS NOT NULL AS known_start, e.name IS NOT NULL AS known_end
      FROM trips t LEFT JOIN names s ON t.start_station = s.name LEFT JOIN names e ON t.end_station = e.name)
SELECT 'rows' AS metric, count(*)::BIGINT AS n FROM f
UNION ALL SELECT 'null_duration', count(*) FILTER (WHERE duration IS NULL) FROM f
UNION ALL SELECT 'negative_duration', count(*) FILTER (WHERE duration < 0) FROM f
UNION ALL SELECT 'day_long_duration', count(*) FILTER (WHERE duration > 86400) FROM f
UNION ALL SELECT 'unknown_start', count(*) FILTER (WHERE NOT known_start) FROM f
UNION ALL SELECT 'unknown_end', count(*) FILTER (WHERE NOT known_end) FROM f
UNION ALL SELECT 'late_arrivals', count(*) FILTER (WHERE ingested_at > end_date + INTERVAL 1 DAY) FROM f
UNION ALL SELECT 'copies', (SELECT count(*) FROM trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips))
UNION ALL SELECT 'redelivered_trips', count(*) FROM (SELECT trip_id FROM trips GROUP BY trip_id
                                                     HAVING count(DISTINCT ingested_at) > 1)
"""
TRIP_LATEST_VERSION_SQL = """
SELECT trip_id, duration, start_date, start_station, start_terminal, end_date, end_station, end_terminal,
       bike_id, subscriber_type, zip_code, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) AS rn FROM trips) WHERE rn = 1
"""
STATION_CURRENT_ROWS_SQL = "WITH " + _CURRENT + """
SELECT name AS id, station_id, dockcount, landmark, lat, long, installation FROM cur
"""
SUBSCRIBER_TYPE_COUNTS_SQL = """
SELECT lower(regexp_replace(subscriber_type, '^\\s+|\\s+$', '', 'g')) AS subscriber_type, count(*)::BIGINT AS trips
FROM trips GROUP BY 1
"""

# Breadth-first distances, then paths grown only along edges that go one level deeper.
BFS_PATHS_SQL = "WITH RECURSIVE " + _CURRENT + """,
v AS (SELECT DISTINCT name AS id FROM stations),
e AS (SELECT DISTINCT start_station AS src, end_station AS dst FROM trips
      WHERE start_station IN (SELECT id FROM v) AND end_station IN (SELECT id FROM v)),
n AS (SELECT count(*) AS c FROM v),
reach(id, hops) AS (
  SELECT 'Quayside Ferry Hall', 0
  UNION
  SELECT e.dst, r.hops + 1 FROM reach r JOIN e ON e.src = r.id WHERE r.hops < (SELECT c FROM n)),
dist AS (SELECT id, min(hops) AS d FROM reach GROUP BY id),
goal AS (SELECT dist.id, dist.d FROM dist JOIN cur ON cur.name = dist.id WHERE cur.dockcount < 15 AND dist.d <= 10),
h AS (SELECT min(d) AS h FROM goal),
paths(path, last, hops) AS (
  SELECT ['Quayside Ferry Hall'], 'Quayside Ferry Hall', 0
  UNION ALL
  SELECT list_append(p.path, e.dst), e.dst, p.hops + 1
  FROM paths p JOIN e ON e.src = p.last JOIN dist a ON a.id = e.dst AND a.d = p.hops + 1
  WHERE p.hops < (SELECT h FROM h))
SELECT path[1] AS from_id, last AS to_id, hops::INTEGER AS hops, path FROM paths
WHERE hops = (SELECT h FROM h) AND last IN (SELECT id FROM goal)
"""
# Five synchronous rounds; ties go to the smallest label.
LABEL_PROPAGATION_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT name AS id FROM stations),
e AS (SELECT start_station AS src, end_station AS dst, count(*) AS n FROM trips
      WHERE start_station IN (SELECT id FROM v) AND end_station IN (SELECT id FROM v) GROUP BY 1, 2),
lab(r, id, label) AS (
  SELECT 0, id, id FROM v
  UNION ALL
  SELECT r, id, label FROM (
    SELECT l.r + 1 AS r, l.id,
           coalesce((SELECT arg_min(x.cand, (-x.votes, x.cand)) FROM (
               SELECT cand, sum(n) AS votes FROM (
                 SELECT s.label AS cand, e.n FROM e JOIN lab s ON s.id = e.src AND s.r = l.r WHERE e.dst = l.id
                 UNION ALL
                 SELECT t.label, e.n FROM e JOIN lab t ON t.id = e.dst AND t.r = l.r WHERE e.src = l.id) GROUP BY cand) x),
                    l.label) AS label
    FROM lab l WHERE l.r < 5))
SELECT id, label FROM lab WHERE r = 5
"""
# Delta propagation until no delta exceeds 0.01, then ranks scaled to sum to the vertex count.
PAGERANK_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT name AS id FROM stations),
e AS (SELECT start_station AS src, end_station AS dst, count(*) AS n FROM trips
      WHERE start_station IN (SELECT id FROM v) AND end_station IN (SELECT id FROM v) GROUP BY 1, 2),
o AS (SELECT src, sum(n) AS out FROM e GROUP BY src),
w AS (SELECT e.src, e.dst, e.n::DOUBLE / o.out::DOUBLE AS share FROM e JOIN o USING (src)),
pr(r, id, rank, delta) AS (
  SELECT 0, id, 0.15::DOUBLE, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT p.r + 1, p.id, p.rank + coalesce(g.got * 0.85, 0.0), coalesce(g.got * 0.85, 0.0)
  FROM pr p LEFT JOIN (
      SELECT w.dst AS id, sum(q.delta * w.share) AS got
      FROM pr q JOIN w ON w.src = q.id WHERE q.delta > 0.01 GROUP BY w.dst) g ON g.id = p.id
  WHERE EXISTS (SELECT 1 FROM pr s WHERE s.delta > 0.01)),
last AS (SELECT * FROM pr WHERE r = (SELECT max(r) FROM pr))
SELECT id, rank * (SELECT count(*) FROM last) / (SELECT sum(rank) FROM last) AS rank FROM last
"""
