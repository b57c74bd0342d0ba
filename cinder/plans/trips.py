"""Jobs over bike trips as they are delivered: a clean trip table, route durations, travel times and bike moves.

A trip may be delivered again with corrections. Only its latest version
counts, the delivery with the greatest ``ingested_at``; copies of it are equal.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.operators.iterative import cheapest_costs
from cinder.operators.relational import union_all
from cinder.plans.stations import DEFAULT_PATH_START, installed_on, station_ids
from cinder.session import fresh_folder, materialize
from cinder.sources.parts import read_parts, replace_parts
from cinder.sources.tables import cached, load_table

LONGEST_TRIP = 86_400  # seconds

TRIP_TABLE = """trip_id long, duration long, start_date timestamp_ntz, end_date timestamp_ntz, start_station string,
                end_station string, bike_id long, subscriber_type string"""


def latest_versions(trips: DataFrame, *columns: str) -> DataFrame:
    """One row per trip id with ``columns`` of its latest version; one shuffle, with partial maxima before it."""
    newest = trips.groupBy("trip_id").agg(F.max_by(F.struct(*columns), "ingested_at").alias("_v"))
    return newest.select("trip_id", "_v.*")


def valid_duration() -> Column:
    """Whether a trip took from one second to a day; never null."""
    return F.coalesce(F.col("duration").between(1, LONGEST_TRIP), F.lit(False))


def judged_trips(deliveries: DataFrame, stations: DataFrame) -> DataFrame:
    """The latest version of each trip in the form of the trip table, with the ``reason`` to set it aside, if any."""
    trips = latest_versions(deliveries, "duration", "start_date", "end_date", "start_terminal", "end_terminal", "bike_id",
                            "subscriber_type", "ingested_at")
    names = stations.filter("station_id IS NOT NULL").groupBy("station_id").agg(F.min("name").alias("name"))
    for end in ("start", "end"):
        own = names.select(F.col("station_id").alias(f"{end}_terminal"), F.col("name").alias(f"{end}_station"),
                           F.lit(True).alias(f"_{end}_known"))
        trips = trips.join(own, f"{end}_terminal", "left")
    reason = (F.when(F.col("duration").isNull(), "no duration").when(~valid_duration(), "impossible duration")
              .when(F.col("_start_known").isNull(), "unknown start terminal").when(F.col("_end_known").isNull(), "unknown end terminal"))
    kind = F.lower(F.regexp_replace("subscriber_type", r"^\s+|\s+$", ""))
    return trips.select(
        "trip_id", "duration", "start_date", "end_date", "start_station", "end_station", "bike_id", kind.alias("subscriber_type"),
        "ingested_at", reason.alias("reason"), F.date_format("start_date", "yyyy-MM").alias("start_month"))


def trip_table(spark: SparkSession, root: str) -> DataFrame:
    """The loaded trips under ``root``, one row each, stored by ``start_month``."""
    return read_parts(spark, root, "trips", f"{TRIP_TABLE}, ingested_at timestamp_ntz", "start_month")


def set_aside_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trips under ``root`` that could not be used, one row each, with the ``reason``."""
    return read_parts(spark, root, "set_aside", f"{TRIP_TABLE}, ingested_at timestamp_ntz, reason string", "start_month")


def load_trips(deliveries: DataFrame, stations: DataFrame, root: str) -> None:
    """Bring delivered trips into the tables under ``root``: usable ones into ``trips``, the others into ``set_aside``.

    A trip is replaced by a later version only, wherever either belongs, so
    loading a delivery again changes nothing and a correction may move a trip
    to another month or table. Only months with changes are written. Stations
    are named as ``stations`` has them at the time of the load.
    """
    spark = deliveries.sparkSession
    tables = {"trips": trip_table(spark, root).withColumn("reason", F.lit(None).cast("string")), "set_aside": set_aside_trips(spark, root)}
    known = tables["trips"].unionByName(tables["set_aside"]).select(
        "trip_id", F.col("ingested_at").alias("_known"), F.col("start_month").alias("_month"))
    changes = cached(judged_trips(deliveries, stations).join(known, "trip_id", "left")
                     .filter("_known IS NULL OR ingested_at > _known"))
    try:
        months = changes.select(F.explode(F.array("start_month", "_month")).alias("start_month")).filter("start_month IS NOT NULL").distinct()
        if months.isEmpty():
            return
        news = changes.drop("_known", "_month")
        usable = {"trips": "reason IS NULL", "set_aside": "reason IS NOT NULL"}
        merged = {name: rows.join(months, "start_month", "left_semi").join(news, "trip_id", "left_anti")
                  .unionByName(news.filter(usable[name])) for name, rows in tables.items()}
        replace_parts({"trips": merged["trips"].drop("reason"), "set_aside": merged["set_aside"]}, months, root, "start_month")
    finally:
        changes.unpersist()


def trip_table_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all delivered trips into the table under ``root`` (a new folder if not given) and return it."""
    root = root or fresh_folder(spark, "trip_table")
    load_trips(load_table(spark, folder, "trips"), load_table(spark, folder, "stations"), root)
    return trip_table(spark, root).drop("ingested_at")


TRIP_TABLE_LOAD_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) AS rn FROM trips) WHERE rn = 1),
s AS (SELECT station_id, min(name) AS name FROM stations GROUP BY station_id)
SELECT trip_id, duration, start_date, end_date, a.name AS start_station, b.name AS end_station, bike_id,
       lower(regexp_replace(subscriber_type, '^\\s+|\\s+$', '', 'g')) AS subscriber_type, strftime(start_date, '%Y-%m') AS start_month
FROM v JOIN s a ON a.station_id = start_terminal JOIN s b ON b.station_id = end_terminal WHERE duration BETWEEN 1 AND 86400
"""


def route_durations(trips: DataFrame) -> DataFrame:
    """``src, dst, trips, median_duration, p90_duration`` over the usable latest versions of trips.

    Trips of one route and duration are counted first. A route then has at most
    one row for each second of a day, however busy it is, and the exact
    quantiles come from these counts.
    """
    counted = (latest_versions(trips, "start_station", "end_station", "duration").filter(valid_duration())
               .groupBy(F.col("start_station").alias("src"), F.col("end_station").alias("dst"), "duration").agg(F.count(F.lit(1)).alias("n")))
    ranks = counted.groupBy("src", "dst").agg(
        F.sum("n").alias("trips"), F.percentile("duration", [0.5, 0.9], F.col("n")).alias("_q"))
    return ranks.select("src", "dst", "trips", F.col("_q")[0].alias("median_duration"), F.col("_q")[1].alias("p90_duration"))


def route_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trip count, median and 90th percentile duration of every pair of start and end station."""
    return route_durations(load_table(spark, folder, "trips"))


ROUTE_DURATION_PROFILE_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) AS rn FROM trips) WHERE rn = 1)
SELECT start_station AS src, end_station AS dst, count(*)::BIGINT AS trips,
       quantile_cont(duration::DOUBLE, 0.5) AS median_duration, quantile_cont(duration::DOUBLE, 0.9) AS p90_duration
FROM v WHERE duration BETWEEN 1 AND 86400 GROUP BY 1, 2
"""


def station_travel_times(spark: SparkSession, folder: str, start: str = DEFAULT_PATH_START) -> DataFrame:
    """``id, seconds``: the shortest typical riding time from ``start`` to every station that trips lead to.

    Each leg takes its route's median duration, and riders change bikes where that is faster.
    """
    ids = station_ids(load_table(spark, folder, "stations"))
    routes = route_duration_profile(spark, folder).select("src", "dst", F.col("median_duration").alias("cost"))
    legs = routes.join(ids.select(F.col("id").alias("src")), "src", "left_semi").join(ids.select(F.col("id").alias("dst")), "dst", "left_semi")
    return cheapest_costs(legs, ids.filter(F.col("id") == start)).withColumnRenamed("cost", "seconds")


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Moves of bikes that no trip explains: a trip starts elsewhere than the bike's last one ended.

    The trips of one bike are put in order of time in one task. They are few,
    since a bike makes one trip at a time.
    """
    trips = latest_versions(load_table(spark, folder, "trips"), "bike_id", "start_date", "end_date", "start_terminal", "end_terminal")
    in_order = Window.partitionBy("bike_id").orderBy("start_date", "trip_id")
    seen = trips.withColumns({"from_station": F.lag("end_terminal").over(in_order), "last_seen": F.lag("end_date").over(in_order)})
    return seen.filter("from_station <> start_terminal").select(
        "bike_id", "trip_id", "from_station", F.col("start_terminal").alias("to_station"), "last_seen", F.col("start_date").alias("next_seen"))


BIKE_RELOCATIONS_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) AS rn FROM trips) WHERE rn = 1),
o AS (SELECT *, lag(end_terminal) OVER w AS from_station, lag(end_date) OVER w AS last_seen FROM v
      WINDOW w AS (PARTITION BY bike_id ORDER BY start_date, trip_id))
SELECT bike_id, trip_id, from_station, start_terminal AS to_station, last_seen, start_date AS next_seen
FROM o WHERE from_station <> start_terminal
"""


TEST_DAYS = 28
# How many weeks the usual week of the whole network counts for beside a station's own weeks.
PRIOR_WEEKS = [4, 16, 64, 256, 1024]


def hour_of_week(hour: str) -> Column:
    return F.dayofweek(hour) * 24 + F.hour(hour)


def usual_weeks(departures: DataFrame, first: Column, end: Column, prior_weeks: float) -> DataFrame:
    """``station_id, slot, forecast``: expected departures in each hour of the week, from the hours between ``first`` and ``end``.

    A station's own mean for that hour is pulled towards its overall mean,
    shaped like the week of the whole network. The fewer weeks there are, and
    the quieter the station, the more that shape says.
    """
    inside = departures.filter((F.col("hour") >= first) & (F.col("hour") < end))
    hours = F.explode(F.sequence(first, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour")
    slots = departures.sparkSession.range(1).select(hours).groupBy(hour_of_week("hour").alias("slot")).agg(F.count(F.lit(1)).alias("weeks"))
    counted = inside.groupBy("station_id", hour_of_week("hour").alias("slot")).agg(F.sum("n").alias("n"))
    overall = counted.groupBy("station_id").agg(F.sum("n").alias("all"))
    network = counted.groupBy("slot").agg(F.sum("n").alias("network"))
    week = slots.join(network, "slot", "left")  # 168 rows
    shape = F.coalesce("network", F.lit(0)) / counted.agg(F.sum("n")).scalar() / F.col("weeks")
    expected = F.col("all") * shape
    every_slot = overall.withColumn("slot", F.explode(F.sequence(F.lit(24), F.lit(191))))
    return every_slot.join(F.broadcast(week), "slot").join(counted, ["station_id", "slot"], "left").select(
        "station_id", "slot", ((F.coalesce("n", F.lit(0)) + prior_weeks * expected) / (F.col("weeks") + prior_weeks)).alias("forecast"))


def forecast_error(forecast: DataFrame, departures: DataFrame, first: Column, end: Column) -> DataFrame:
    """One row: the mean squared ``error`` of a weekly ``forecast`` over all hours from ``first`` to ``end`` (whole weeks)."""
    weeks = F.lit(TEST_DAYS // 7)
    actual = departures.filter((F.col("hour") >= first) & (F.col("hour") < end)).groupBy("station_id", hour_of_week("hour").alias("slot")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    missed = weeks * F.col("forecast") * F.col("forecast") - 2 * F.col("forecast") * F.coalesce("n", F.lit(0)) + F.coalesce("squares", F.lit(0))
    return forecast.join(actual, ["station_id", "slot"], "left").agg((F.sum(missed) / F.count(F.lit(1)) / weeks).alias("error"))


def demand_forecast(trips: DataFrame, report: bool = True) -> DataFrame:
    """``station_id, hour, forecast, actual``: hourly departures of the last 28 days, forecast from the time before.

    How far stations lean on the network's week is chosen by forecasting the
    28 days before the test period from what came before them. The report sets
    the error beside that of each station's plain mean.
    """
    latest = latest_versions(trips, "start_terminal", "start_date").filter("start_date IS NOT NULL")
    departures = materialize(latest.groupBy(F.col("start_terminal").alias("station_id"), F.date_trunc("hour", "start_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")))
    span = departures.agg(F.min("hour").alias("first"), F.date_add(F.max("hour"), 1 - TEST_DAYS).cast("timestamp").alias("test")).first()
    departures = departures.filter("station_id IS NOT NULL")
    if span.first is None or span.first >= span.test:
        return trips.sparkSession.createDataFrame([], "station_id long, hour timestamp_ntz, forecast double, actual long")
    first, test = F.lit(span.first), F.lit(span.test)
    end, tuning = test + F.expr(f"INTERVAL {TEST_DAYS} DAYS"), test - F.expr(f"INTERVAL {TEST_DAYS} DAYS")
    errors = {}
    if span.first < span.test - timedelta(days=TEST_DAYS):
        errors = {weeks: forecast_error(usual_weeks(departures, first, tuning, weeks), departures, tuning, test).first().error for weeks in PRIOR_WEEKS}
    chosen = min(errors, key=lambda weeks: (errors[weeks] is None, errors[weeks])) if errors else PRIOR_WEEKS[-1]
    forecast = materialize(usual_weeks(departures, first, test, chosen))
    if report:
        hours = F.lit((span.test - span.first).total_seconds() / 3600)
        known = departures.filter(F.col("hour") < test).groupBy("station_id").agg((F.sum("n") / hours).alias("forecast"))
        plain = forecast.select("station_id", "slot").join(known, "station_id")
        own, mean = (forecast_error(f, departures, test, end).first().error for f in (forecast, plain))
        print(f"== demand forecast, {chosen} prior weeks: mean squared error {own}, of each station's mean {mean}")
    hours = trips.sparkSession.range(1).select(F.explode(F.sequence(test, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return (forecast.join(F.broadcast(hours), F.col("slot") == hour_of_week("hour")).join(departures, ["station_id", "hour"], "left")
            .select("station_id", F.col("hour").cast("timestamp_ntz").alias("hour"), "forecast", F.coalesce("n", F.lit(0)).alias("actual")))


def station_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and actual hourly departures of every station in the last four weeks."""
    return demand_forecast(load_table(spark, folder, "trips"))


EARTH_METRES = 6_371_000
FIRST_REACH = 500.0  # metres


def nearest_places(places: DataFrame, count: int) -> DataFrame:
    """``id, rank, other, metres``: for each of ``id, lat, long`` the ``count`` nearest others on the sphere, ties by id.

    Places are put into cubes of space, so that neither the poles nor longitude
    180 need care, and compared with those in the cubes around them. A place
    is done when it has enough neighbours nearer than a cube is wide; only the
    others go on with cubes four times as wide.
    """
    lat, long = F.radians("lat"), F.radians("long")
    points = materialize(places.select("id", lat.alias("lat"), long.alias("long"), *[
        (EARTH_METRES * axis).alias(name) for name, axis in (("x", F.cos(lat) * F.cos(long)), ("y", F.cos(lat) * F.sin(long)), ("z", F.sin(lat)))]))
    waiting, found, reach = points, [], FIRST_REACH
    other = points.select(F.col("id").alias("other"), F.col("lat").alias("_lat"), F.col("long").alias("_long"), "x", "y", "z")
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    metres = F.round(2 * EARTH_METRES * F.asin(F.least(F.lit(1.0), F.sqrt(half("lat", "_lat") + F.cos("lat") * F.cos("_lat") * half("long", "_long"))))).cast("long")
    while not waiting.isEmpty():
        everywhere = reach > 2 * EARTH_METRES
        cubes = [F.floor(F.col(axis) / reach).alias(f"_{axis}") for axis in "xyz"]
        asking = waiting.select("id", "lat", "long", *cubes)
        for axis in ("_x", "_y", "_z"):
            asking = asking.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
        near = asking.join(other.select("other", "_lat", "_long", *cubes), ["_x", "_y", "_z"]).filter("id <> other")
        ranked = near.select("id", "other", metres.alias("metres")).withColumn(
            "rank", F.row_number().over(Window.partitionBy("id").orderBy("metres", "other"))).filter(F.col("rank") <= count)
        ranked = materialize(ranked)
        done = ranked.filter((F.col("rank") == count) & (F.col("metres") < reach - 1)).select("id")
        found.append(ranked if everywhere else ranked.join(done, "id", "left_semi"))
        if everywhere:
            break
        waiting = materialize(waiting.join(done, "id", "left_anti"))
        reach *= 4
    none = points.sparkSession.createDataFrame([], "id long, rank int, other long, metres long")
    return union_all(none, *[part.select("id", "rank", "other", "metres") for part in found])


def station_alternatives(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """The nearest other stations of every station, by its latest installed place (``stations``)."""
    newest_first = F.coalesce(-F.unix_date(installed_on().cast("date")), F.lit(2**31 - 1))
    current = load_table(spark, folder, "stations").groupBy("station_id").agg(F.min(F.struct(newest_first.alias("age"), "lat", "long")).alias("_v"))
    places = current.select(F.col("station_id").alias("id"), "_v.lat", "_v.long").filter("lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180")
    return nearest_places(places, count).withColumnsRenamed({"id": "station_id", "other": "other_id"})
