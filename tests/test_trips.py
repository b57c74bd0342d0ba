"""Jobs over delivered trips against plain versions. All trips and stations are made up for the tests."""

from __future__ import annotations

import heapq
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from cinder.operators.iterative import cheapest_costs
from cinder.operators.ratings import ratings_from_margins
from cinder.plans import trips

DELIVERY = """trip_id long, duration long, start_date timestamp_ntz, end_date timestamp_ntz, start_station string, end_station string,
              start_terminal long, end_terminal long, bike_id long, subscriber_type string, ingested_at timestamp_ntz"""


def trip(trip_id, day, ingested, duration=600, start=1, end=2, route=("A", "B")):
    began = datetime(2024, 1, 1) + timedelta(days=day)
    return (trip_id, duration, began, began + timedelta(minutes=10), *route, start, end, 7, " Subscriber ", datetime(2024, 6, 1) + timedelta(hours=ingested))


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame([(1, "B"), (1, "A"), (2, "C"), (2, "C")], "station_id long, name string")


def table(spark, root):
    return {r.trip_id: (r.start_month, r.duration) for r in trips.trip_table(spark, root).collect()}


def test_loads_leave_one_row_for_each_trip(spark, stations, tmp_path):
    root = str(tmp_path / "table")
    load = lambda rows: trips.load_trips(spark.createDataFrame(rows, DELIVERY), stations, root)
    first = [trip(1, 0, 0), trip(1, 0, 0), trip(2, 0, 0), trip(3, 40, 0), trip(4, 40, 0, duration=None), trip(5, 0, 0, end=9)]
    load(first)
    assert table(spark, root) == {1: ("2024-01", 600), 2: ("2024-01", 600), 3: ("2024-02", 600)}
    row = trips.trip_table(spark, root).filter("trip_id = 1").first()
    assert (row.start_station, row.end_station, row.subscriber_type) == ("A", "C", "subscriber")
    assert {r.trip_id: r.reason for r in trips.set_aside_trips(spark, root).collect()} == {4: "no duration", 5: "unknown end terminal"}
    load(first)
    assert trips.trip_table(spark, root).count() == 3
    # Corrections: to another month, which leaves February empty, out of the table, and into it. One comes too late.
    load([trip(3, 70, 5), trip(2, 0, 5, duration=-4), trip(4, 40, 5), trip(1, 99, -5)])
    assert table(spark, root) == {1: ("2024-01", 600), 3: ("2024-03", 600), 4: ("2024-02", 600)}
    load([trip(4, 70, 9)])
    assert table(spark, root) == {1: ("2024-01", 600), 3: ("2024-03", 600), 4: ("2024-03", 600)}
    assert {r.trip_id: r.reason for r in trips.set_aside_trips(spark, root).collect()} == {2: "impossible duration", 5: "unknown end terminal"}


def test_a_load_that_ends_half_way_changes_nothing(spark, stations, tmp_path):
    root = str(tmp_path / "table")
    trips.load_trips(spark.createDataFrame([trip(1, 0, 0)], DELIVERY), stations, root)
    lost = trips.trip_table(spark, root).withColumn("duration", trips.F.lit(1).cast("long"))
    lost.write.partitionBy("start_month").parquet(f"{root}/trips/write=99999999999999")
    assert table(spark, root) == {1: ("2024-01", 600)}


def test_quantiles_with_a_hot_route(spark):
    rng = random.Random(1)
    rows, expected = [], {}
    for trip_id in range(3000):
        route = ("A", "B") if trip_id % 3 else (f"S{trip_id % 40}", "B")
        duration = rng.choice([None, -5, 90_000, 86_400, 1]) if trip_id % 50 == 0 else rng.randint(60, 4000)
        rows += [trip(trip_id, 0, 0, duration=77, route=route), trip(trip_id, 0, 1, duration=duration, route=route)]
        if duration is not None and 1 <= duration <= 86_400:
            expected.setdefault(route, []).append(duration)
    found = {(r.src, r.dst): r for r in trips.route_durations(spark.createDataFrame(rows + rows[:500], DELIVERY)).collect()}
    assert found.keys() == expected.keys()
    for route, durations in expected.items():
        assert found[route].trips == len(durations)
        assert [found[route].median_duration, found[route].p90_duration] == pytest.approx(np.quantile(durations, [0.5, 0.9]))


def dijkstra(edges, start):
    cost, queue = {}, [(0.0, start)]
    while queue:
        value, place = heapq.heappop(queue)
        if place not in cost:
            cost[place] = value
            for (src, dst), leg in edges.items():
                if src == place:
                    heapq.heappush(queue, (value + leg, dst))
    return cost


def test_cheapest_costs_equal_dijkstra(spark):
    rng = random.Random(2)
    chain = {(str(i), str(i + 1)): 1.0 for i in range(6)} | {("0", "6"): 50.0, ("9", "0"): 1.0}
    graphs = [chain] + [{(str(rng.randrange(12)), str(rng.randrange(12))): float(rng.randrange(20)) for _ in range(30)} for _ in range(2)]
    for edges in graphs:
        df = spark.createDataFrame([(*pair, cost) for pair, cost in edges.items()], "src string, dst string, cost double")
        found = cheapest_costs(df, spark.createDataFrame([("0",)], "id string"))
        assert {r.id: r.cost for r in found.collect()} == dijkstra(edges, "0")
    assert cheapest_costs(df, spark.createDataFrame([], "id string")).collect() == []


def test_ratings_solve_the_least_squares_problem(spark):
    rng = random.Random(3)
    games = [(a, b, rng.randint(-5, 5)) for _ in range(200) for a, b in [rng.sample("abcdefgh", 2)]] + [("x", "y", 3)]
    names = sorted({name for a, b, _ in games for name in (a, b)})
    matrix, right = np.eye(len(names)), np.zeros(len(names))
    for a, b, margin in games:
        i, j = names.index(a), names.index(b)
        matrix[[i, j], [i, j]] += 1
        matrix[[i, j], [j, i]] -= 1
        right[[i, j]] += [margin, -margin]
    found = {r.id: r.rating for r in ratings_from_margins(spark.createDataFrame(games, "a string, b string, margin long"), 100).collect()}
    assert [found[name] for name in names] == pytest.approx(100 + np.linalg.solve(matrix, right), abs=1e-5)
    assert ratings_from_margins(spark.createDataFrame([], "a string, b string, margin long"), 100).collect() == []


def test_nearest_places_across_the_date_line_and_the_poles(spark):
    rng = random.Random(4)
    places = [(i, rng.uniform(-1, 1) * 0.01 + lat, float(long)) for i, (lat, long) in enumerate(
        [(10, 179.999), (10, -179.999), (10, 179.99), (89.98, 0), (89.98, 120), (89.98, -120), (0, 0), (0, 0.01)] * 5)]
    places += [(100, -60.0, 20.0), (101, 10.0, 179.99), (102, 10.0, 179.99)]

    def metres(a, b):
        lat, other = math.radians(a[1]), math.radians(b[1])
        h = math.sin((lat - other) / 2) ** 2 + math.cos(lat) * math.cos(other) * math.sin(math.radians(a[2] - b[2]) / 2) ** 2
        return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))))

    found = {(r.id, r.rank): (r.metres, r.other) for r in trips.nearest_places(spark.createDataFrame(places, "id long, lat double, long double"), 5).collect()}
    expected = {(a[0], rank + 1): near for a in places for rank, near in enumerate(sorted((metres(a, b), b[0]) for b in places if b is not a)[:5])}
    assert found == expected


def test_forecast_covers_every_hour_and_beats_the_plain_mean(spark):
    rng = np.random.default_rng(5)
    start = datetime(2024, 1, 1)
    rows = [(station, start + timedelta(hours=int(hour)), int(rng.poisson(3 if hour % 24 in (8, 17) else 0.2)))
            for station in (1, 2) for hour in range(24 * 90)]
    deliveries = [(i, station, hour, start) for i, (station, hour) in enumerate((s, h) for s, h, n in rows for _ in range(n))]
    df = spark.createDataFrame(deliveries, "trip_id long, start_terminal long, start_date timestamp_ntz, ingested_at timestamp_ntz")
    found = trips.demand_forecast(df, report=False).collect()
    assert len(found) == 2 * 28 * 24 == len({(r.station_id, r.hour) for r in found})
    actual = {(s, h): n for s, h, n in rows}
    assert all(r.actual == actual[r.station_id, r.hour] and r.forecast >= 0 for r in found)
    mean = np.mean([n for _, h, n in rows if h < start + timedelta(days=62)])
    assert np.mean([(r.forecast - r.actual) ** 2 for r in found]) < 0.8 * np.mean([(mean - r.actual) ** 2 for r in found])
    assert trips.demand_forecast(df.limit(0)).collect() == []
