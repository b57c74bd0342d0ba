"""Saved results that streams keep up to date: station flows and words received over a connection.

Every batch adds to the saved result under its own number and replaces only
what an earlier try of the same batch left. With the checkpoint folder, a job
therefore goes on after a stop without losing or repeating anything, and no
row comes too late to count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.functions.tokens import space_tokens
from cinder.session import fresh_folder
from cinder.sources.parts import read_parts, replace_parts
from cinder.sources.tables import read_written
from cinder.streaming.batches import run_per_batch
from cinder.streaming.sources import stream_line_records

DELIVERIES = """trip_id long, start_date timestamp_ntz, start_terminal long, end_date timestamp_ntz, end_terminal long,
                ingested_at timestamp_ntz"""
FLOW_CHANGES = "station_id long, hour timestamp_ntz, departures long, arrivals long"
RECEIVED = "line_id long, received_at timestamp_ntz, value string"
INTERVAL_COUNTS = "batch_start timestamp_ntz, word string, n long"
MINUTE_COUNTS = "minute timestamp_ntz, word string, n long"
TRENDING = "minute timestamp_ntz, rank int, word string, n long, before long"
TOP_WORDS = 10


def hour_of(column: str) -> Column:
    return F.date_trunc("hour", column).cast("timestamp_ntz")


def trip_versions(deliveries: DataFrame) -> DataFrame:
    """Per trip all its different versions, each with the time of the batch that brought it (state kept by the stream)."""
    # Within a batch the current time is one constant, also when the batch is run again.
    version = F.struct("ingested_at", "start_terminal", hour_of("start_date").alias("start_hour"), "end_terminal",
                       hour_of("end_date").alias("end_hour"), "batch")
    stamped = deliveries.withColumn("batch", F.current_timestamp())
    return stamped.groupBy("trip_id").agg(F.collect_set(version).alias("versions")).withColumn("now", F.current_timestamp())


def flow_changes(batch: DataFrame) -> DataFrame:
    """What the changed trips of a batch add to each station's hours, and what their replaced versions take back."""
    latest = F.array_max("versions")
    replaced = F.array_max(F.filter("versions", lambda version: version["batch"] != F.col("now")))
    counted = batch.select(F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), latest.alias("trip")), F.struct(F.lit(-1).alias("sign"), replaced.alias("trip")))).alias("_c")).select("_c.*")
    cells = counted.filter("trip IS NOT NULL").select(F.explode(F.array(
        F.struct(F.col("trip.start_terminal").alias("station_id"), F.col("trip.start_hour").alias("hour"),
                 F.col("sign").alias("departures"), F.lit(0).alias("arrivals")),
        F.struct(F.col("trip.end_terminal").alias("station_id"), F.col("trip.end_hour").alias("hour"),
                 F.lit(0).alias("departures"), F.col("sign").alias("arrivals")))).alias("_c")).select("_c.*")
    return summed_flow(cells.filter("station_id IS NOT NULL"))


def summed_flow(changes: DataFrame) -> DataFrame:
    """Changes added up per station and hour, without hours in which nothing is left."""
    return (changes.groupBy("station_id", "hour").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
            .filter("departures <> 0 OR arrivals <> 0"))


def station_flow(spark: SparkSession, output: str) -> DataFrame:
    """``station_id, hour, departures, arrivals, net`` as saved under ``output`` up to now."""
    return summed_flow(read_written(spark, output, FLOW_CHANGES)).withColumn("net", F.col("arrivals") - F.col("departures"))


def stream_station_flow(spark: SparkSession, deliveries: str, output: str | None = None, checkpoint: str | None = None,
                        files_per_batch: int = 1) -> DataFrame:
    """Keep hourly departures and arrivals per station up to date from trips delivered to the folder ``deliveries``.

    A trip counts with its latest version. When a correction arrives, the
    batch takes back what the replaced version had counted. The stream keeps
    the versions of every trip, because a correction can come at any time. For
    very many trips, let Spark keep that state in its RocksDB state store.
    """
    output = output or fresh_folder(spark, "station_flow")
    trips = stream_line_records(spark, deliveries, DELIVERIES, "parquet", files_per_batch)
    run_per_batch(trip_versions(trips), flow_changes, output, checkpoint or f"{output}-checkpoint", output_mode="update")
    return station_flow(spark, output)


STATION_FLOW_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) AS rn FROM trips) WHERE rn = 1),
c AS (SELECT start_terminal AS station_id, date_trunc('hour', start_date) AS hour, 1 AS d, 0 AS a FROM v WHERE start_terminal IS NOT NULL
      UNION ALL SELECT end_terminal, date_trunc('hour', end_date), 0, 1 FROM v)
SELECT station_id, hour, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals, (sum(a) - sum(d))::BIGINT AS net FROM c GROUP BY 1, 2
"""


def interval_word_counts(lines: DataFrame, seconds: int = 5) -> DataFrame:
    """``batch_start, word, n``: space-separated words, empty ones too, in each interval of ``seconds``."""
    start = F.window("received_at", f"{seconds} seconds")["start"].alias("batch_start")
    return lines.select(start, F.explode(space_tokens("value")).alias("word")).groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def show_first(counts: DataFrame, rows: int) -> None:
    """Print the first ``rows`` words of each interval on a line of its own, in order of time."""
    place = F.row_number().over(Window.partitionBy("batch_start").orderBy("word"))
    first = counts.withColumn("_place", place).filter(F.col("_place") <= rows).groupBy("batch_start").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("word", "n"))), lambda c: F.format_string("(%s, %d)", c["word"], c["n"])), " ").alias("words"))
    for row in first.orderBy("batch_start").toLocalIterator():
        print(row.batch_start, row.words)


def stream_socket_replay(spark: SparkSession, recording: str, output: str | None = None, checkpoint: str | None = None,
                         show_rows: int = 10, files_per_batch: int = 1) -> DataFrame:
    """Count words per five-second batch of lines recorded from a connection, read from the folder ``recording``.

    A line belongs to the interval in which it was received, whichever file
    holds it. Counts of one interval that come from several files are added up.
    """
    output = output or fresh_folder(spark, "socket_replay")
    lines = stream_line_records(spark, recording, RECEIVED, "parquet", files_per_batch)
    run_per_batch(lines, interval_word_counts, output, checkpoint or f"{output}-checkpoint")
    counts = read_written(spark, output, INTERVAL_COUNTS).groupBy("batch_start", "word").agg(F.sum("n").alias("n"))
    if show_rows:
        show_first(counts, show_rows)
    return counts


SOCKET_REPLAY_SQL = """
SELECT time_bucket(INTERVAL 5 SECONDS, received_at) AS batch_start, word, count(*)::BIGINT AS n
FROM (SELECT received_at, unnest(string_split(value, ' ')) AS word FROM socket_lines) GROUP BY 1, 2
"""


def trending(counts: DataFrame) -> DataFrame:
    """The words of each minute of ``minute, word, n`` that rise most above their mean use in the hour before."""
    earlier = F.expr("coalesce(sum(n) OVER (PARTITION BY word ORDER BY minute RANGE BETWEEN INTERVAL '60' MINUTE PRECEDING "
                     "AND INTERVAL '1' MINUTE PRECEDING), 0)")
    rise = 60 * F.col("n") - F.col("before")  # in sixtieths, so that it is a whole number
    rank = F.row_number().over(Window.partitionBy("minute").orderBy(F.desc("_rise"), "word"))
    return (counts.withColumn("before", earlier).withColumn("_rise", rise).filter("_rise > 0").withColumn("rank", rank)
            .filter(F.col("rank") <= TOP_WORDS).select("minute", "rank", "word", "n", "before"))


def trending_words(spark: SparkSession, output: str) -> DataFrame:
    """The trending words of every minute as saved under ``output`` up to now."""
    return read_parts(spark, f"{output}/trending", "words", TRENDING, "hour").drop("hour")


def stream_trending_words(spark: SparkSession, recording: str, output: str | None = None, checkpoint: str | None = None,
                          files_per_batch: int = 1) -> DataFrame:
    """Keep the ten words of every minute that rise most above the hour before, from lines recorded in ``recording``.

    Each batch saves its own counts per minute. Then it ranks again the hours
    it has lines in and those right after them, and no others.
    """
    output = output or fresh_folder(spark, "trending_words")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        words = batch.select(F.window("received_at", "1 minute")["start"].alias("minute"), F.explode(space_tokens("value")).alias("word"))
        (words.filter("word <> ''").groupBy("minute", "word").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{output}/counts/batch_id={batch_id}"))
        counts = read_written(session, f"{output}/counts", f"{MINUTE_COUNTS}, batch_id int")
        hour = F.date_trunc("hour", "minute").cast("timestamp_ntz")
        hours = counts.filter(F.col("batch_id") == batch_id).select(F.explode(F.array(hour, hour + F.expr("INTERVAL 1 HOUR"))).alias("_hour")).distinct()
        needed = hours.select(F.explode(F.array("_hour", F.col("_hour") - F.expr("INTERVAL 1 HOUR"))).alias("_hour")).distinct()
        near = counts.join(needed, hour == F.col("_hour"), "left_semi").groupBy("minute", "word").agg(F.sum("n").alias("n"))
        ranked = trending(near).withColumn("_hour", hour).join(hours, "_hour", "left_semi")
        named = F.date_format("_hour", "yyyy-MM-dd HH").alias("hour")
        replace_parts({"words": ranked.select("*", named).drop("_hour")}, hours.select(named), f"{output}/trending", "hour", batch_id)

    lines = stream_line_records(spark, recording, RECEIVED, "parquet", files_per_batch)
    (lines.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint or f"{output}-checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return trending_words(spark, output)


TRENDING_WORDS_SQL = """
WITH c AS (SELECT date_trunc('minute', received_at) AS minute, word, count(*) AS n
           FROM (SELECT received_at, unnest(string_split(value, ' ')) AS word FROM socket_lines) WHERE word <> '' GROUP BY 1, 2),
b AS (SELECT minute, word, n, coalesce(sum(n) OVER (PARTITION BY word ORDER BY minute
             RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0) AS before FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY minute ORDER BY 60 * n - before DESC, word) AS rank FROM b WHERE 60 * n > before)
SELECT minute, rank::INTEGER AS rank, word, n::BIGINT AS n, before::BIGINT AS before FROM r WHERE rank <= 10
"""
