"""Tournament queries over three exports: editions, matches and squad listings.

All edition columns are text as exported. Where a query compares a number
(a year, a team count, a match count) the text is read as a decimal number
first, so '9' is below '16' and text that is not a number never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.functions.numbers import decimal_number, decimal_number_sql
from cinder.operators import relational as R
from cinder.operators.ratings import ratings_from_margins
from cinder.sources.lines import drop_header, parse_delimited
from cinder.sources.tables import load_table, preview

# Default lookups of the tournament report: a year, team, host, coach and stadium.
DEFAULT_YEAR = 2006
DEFAULT_TEAM = "Italy"
DEFAULT_HOST = "Brazil"
DEFAULT_FINAL_YEAR = 1934
DEFAULT_COACH = "CAUDRON Raoul (FRA)"
DEFAULT_STADIUM = "San Siro"
DEFAULT_STADIUM_YEAR = 1934
QUALIFIED_TEAMS_ABOVE = 16
MATCHES_PLAYED_ABOVE = 55

EDITION_COLUMNS = ["year", "cup", "country", "winner", "runners_up", "third", "fourth",
                   "goals_scored", "qualified_teams", "matches_played", "attendance"]


def year_number():
    return decimal_number("year")


def editions_of_year(editions: DataFrame, year: float = DEFAULT_YEAR) -> DataFrame:
    """Host country and winner of every edition held in ``year``."""
    return editions.filter(year_number() == year).select("cup", "year", "country", "winner")


def edition_lines_of_year(lines: DataFrame, header: str, year: str = str(DEFAULT_YEAR)) -> DataFrame:
    """The same lookup on raw comma-separated lines: drop the header, split by position,
    keep lines whose first field equals ``year`` exactly."""
    fields = parse_delimited(drop_header(lines, header), {"year": 0, "cup": 1, "country": 2, "winner": 3})
    return fields.filter(F.col("year") == year)


def team_wins(editions: DataFrame, team: str = DEFAULT_TEAM) -> DataFrame:
    """Editions won by ``team`` with the other three places, by year."""
    return (editions.filter(F.col("winner") == team)
            .orderBy(year_number().asc_nulls_last(), "cup")
            .select("cup", "year", "winner", "runners_up", "third", "fourth"))


def large_editions(editions: DataFrame, above: int = QUALIFIED_TEAMS_ABOVE) -> DataFrame:
    """Editions with more than ``above`` qualified teams."""
    return (editions.filter(decimal_number("qualified_teams") > above)
            .select("cup", "year", "winner", "qualified_teams"))


def host_fourth(editions: DataFrame) -> DataFrame:
    """Editions whose host country finished fourth, by year."""
    return (editions.filter(F.col("country") == F.col("fourth"))
            .orderBy(year_number().asc_nulls_last(), "cup")
            .select("cup", "year", "country", "fourth"))


def most_matches(editions: DataFrame) -> DataFrame:
    """Editions with the most matches played; every tie is kept."""
    return R.rows_at_max(editions, decimal_number("matches_played")).select(
        "cup", "year", "country", "matches_played")


def busy_editions(editions: DataFrame, above: int = MATCHES_PLAYED_ABOVE) -> DataFrame:
    """Editions with more than ``above`` matches played."""
    return (editions.filter(decimal_number("matches_played") > above)
            .select("cup", "year", "winner", "matches_played"))


def winners_by_country(editions: DataFrame) -> DataFrame:
    """Each edition's winner with host country and year, ordered by host country."""
    return editions.select("winner", "country", "year").orderBy(F.col("country").asc_nulls_first())


def host_editions(editions: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Qualified teams and matches played of every edition hosted by ``host``, by year."""
    return (editions.filter(F.col("country") == host)
            .orderBy(year_number().asc_nulls_last(), "cup")
            .select("cup", "year", "qualified_teams", "matches_played"))


def matches_per_city(matches: DataFrame) -> DataFrame:
    """Match rows per city (exact text); n counts rows with a city."""
    return R.count_by(matches, ["city"], counted="city")


def wins_by_winner_attendance(editions: DataFrame) -> DataFrame:
    """Edition counts per (winner, attendance text); n counts rows with a winner."""
    return R.count_by(editions, ["winner", "attendance"], counted="winner")


def final_of_year(matches: DataFrame, year: float = DEFAULT_FINAL_YEAR) -> DataFrame:
    """Final matches of ``year``; all columns, repeated rows kept."""
    return matches.filter((F.col("stage") == "Final") & (year_number() == year))


def coach_lineups(squads: DataFrame, coach: str = DEFAULT_COACH) -> DataFrame:
    """Every squad row of matches led by ``coach``."""
    return squads.filter(F.col("coach_name") == coach)


def stadium_match_count(matches: DataFrame, stadium: str = DEFAULT_STADIUM,
                        year: float | None = DEFAULT_STADIUM_YEAR) -> DataFrame:
    """One row: match rows at ``stadium`` (in ``year`` when given); 0 when none."""
    predicate = F.col("stadium") == stadium
    if year is not None:
        predicate = predicate & (year_number() == year)
    return R.count_where(matches, predicate)


def matches_per_stadium(matches: DataFrame) -> DataFrame:
    """Match rows per stadium (exact text)."""
    return R.count_by(matches, ["stadium"])


def hosts_by_year(editions: DataFrame) -> DataFrame:
    """Edition counts per (host country, year); n counts rows with a country."""
    return R.count_by(editions, ["country", "year"], counted="country")


def goalkeepers(squads: DataFrame) -> DataFrame:
    """Players listed with position exactly 'GK'."""
    return squads.filter(F.col("position") == "GK").select("player_name", "position")


def home_team_stages(matches: DataFrame) -> DataFrame:
    """Distinct (home team, stage, year)."""
    return R.key_combinations(matches, ["home_team", "stage", "year"])


def away_team_stages(matches: DataFrame) -> DataFrame:
    """Distinct (away team, stage, year)."""
    return R.key_combinations(matches, ["away_team", "stage", "year"])


def goals_by_stage(matches: DataFrame) -> DataFrame:
    """Per stage: distinct matches, total goals and mean goals per match.

    Rows sharing a ``match_id`` are copies and count once; a match with a
    missing goal count is left out of the goal figures but still counted.
    """
    one = matches.dropDuplicates(["match_id"])
    goals = F.col("home_goals") + F.col("away_goals")
    return one.groupBy("stage").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(goals).cast("long").alias("goals"),
        F.avg(goals.cast("double")).alias("goals_per_match"))


def _e(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "cup_editions")


def _m(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "cup_matches")


def _s(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "cup_squads")


def edition_of_year_query(spark, folder):
    """Host country and winner of every edition held in ``year`` (reads ``cup_editions``)."""
    return editions_of_year(_e(spark, folder))


def team_wins_query(spark, folder):
    """Editions won by ``team`` with the other three places, by year (reads ``cup_editions``)."""
    return team_wins(_e(spark, folder))


def large_editions_query(spark, folder):
    """Editions with more than ``above`` qualified teams (reads ``cup_editions``)."""
    return large_editions(_e(spark, folder))


def host_fourth_query(spark, folder):
    """Editions whose host country finished fourth, by year (reads ``cup_editions``)."""
    return host_fourth(_e(spark, folder))


def most_matches_query(spark, folder):
    """Editions with the most matches played; every tie is kept (reads ``cup_editions``)."""
    return most_matches(_e(spark, folder))


def busy_editions_query(spark, folder):
    """Editions with more than ``above`` matches played (reads ``cup_editions``)."""
    return busy_editions(_e(spark, folder))


def winners_by_country_query(spark, folder):
    """Each edition's winner with host country and year, ordered by host country (reads ``cup_editions``)."""
    return winners_by_country(_e(spark, folder))


def host_editions_query(spark, folder):
    """Qualified teams and matches played of every edition hosted by ``host``, by year (reads ``cup_editions``)."""
    return host_editions(_e(spark, folder))


def matches_per_city_query(spark, folder):
    """Match rows per city (exact text); n counts rows with a city (reads ``cup_matches``)."""
    return matches_per_city(_m(spark, folder))


def wins_by_winner_attendance_query(spark, folder):
    """Edition counts per (winner, attendance text); n counts rows with a winner (reads ``cup_editions``)."""
    return wins_by_winner_attendance(_e(spark, folder))


def final_of_year_query(spark, folder):
    """Final matches of ``year``; all columns, repeated rows kept (reads ``cup_matches``)."""
    return final_of_year(_m(spark, folder))


def coach_lineups_query(spark, folder):
    """Every squad row of matches led by ``coach`` (reads ``cup_squads``)."""
    return coach_lineups(_s(spark, folder))


def stadium_match_count_query(spark, folder):
    """One row: match rows at ``stadium`` (in ``year`` when given); 0 when none (reads ``cup_matches``)."""
    return stadium_match_count(_m(spark, folder))


def matches_per_stadium_query(spark, folder):
    """Match rows per stadium (exact text) (reads ``cup_matches``)."""
    return matches_per_stadium(_m(spark, folder))


def hosts_by_year_query(spark, folder):
    """Edition counts per (host country, year); n counts rows with a country (reads ``cup_editions``)."""
    return hosts_by_year(_e(spark, folder))


def goalkeepers_query(spark, folder):
    """Players listed with position exactly 'GK' (reads ``cup_squads``)."""
    return goalkeepers(_s(spark, folder))


def goals_by_stage_query(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, goals and goals per match for each stage (reads ``cup_matches``)."""
    return goals_by_stage(_m(spark, folder))


def home_team_stages_query(spark, folder):
    """Distinct (home team, stage, year) (reads ``cup_matches``)."""
    return home_team_stages(_m(spark, folder))


def away_team_stages_query(spark, folder):
    """Distinct (away team, stage, year) (reads ``cup_matches``)."""
    return away_team_stages(_m(spark, folder))


def report(editions: DataFrame, matches: DataFrame, squads: DataFrame, lines: DataFrame | None = None,
           header: str | None = None, show_rows: int = 0, output: str | None = None) -> DataFrame:
    """The tournament program end to end: every query above over the three tables.

    Saves each result as a Parquet table in ``output`` if that is given, prints
    its first ``show_rows`` rows when asked, and returns one
    row per result, ``report, rows``, computed in a single job.
    """
    results = {
        "winners_by_country": winners_by_country(editions),
        "host_editions": host_editions(editions),
        "matches_per_city": matches_per_city(matches),
        "wins_by_winner_attendance": wins_by_winner_attendance(editions),
        "final_of_year": final_of_year(matches),
        "coach_lineups": coach_lineups(squads),
        "stadium_match_count_in_year": stadium_match_count(matches),
        "stadium_match_count": stadium_match_count(matches, "Estadio Centenario", None),
        "hosts_by_year": hosts_by_year(editions),
        "matches_per_stadium": matches_per_stadium(matches),
        "goalkeepers": goalkeepers(squads),
        "home_team_stages": home_team_stages(matches),
        "away_team_stages": away_team_stages(matches),
        "editions_of_year": editions_of_year(editions),
        "team_wins": team_wins(editions),
        "large_editions": large_editions(editions),
        "host_fourth": host_fourth(editions),
        "busy_editions": busy_editions(editions),
        "most_matches": most_matches(editions),
    }
    if lines is not None and header is not None:
        results["edition_lines_of_year"] = edition_lines_of_year(lines, header)
    counts = []
    for name, df in results.items():
        if output:
            df.write.parquet(f"{output}/{name}")
            df = df.sparkSession.read.schema(df.schema).parquet(f"{output}/{name}")
        if show_rows:
            preview(df, show_rows, title=name)
        counts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    return R.union_all(*counts)


_Y = decimal_number_sql("year")
_Q = decimal_number_sql("qualified_teams")
_M = decimal_number_sql("matches_played")

EDITION_OF_YEAR_SQL = f"""
SELECT cup, year, country, winner FROM cup_editions
WHERE {_Y} = 2006
"""
TEAM_WINS_SQL = f"""
SELECT cup, year, winner, runners_up, third, fourth FROM cup_editions WHERE winner = 'Italy'
"""
LARGE_EDITIONS_SQL = f"""
SELECT cup, year, winner, qualified_teams FROM cup_editions
WHERE {_Q} > 16
"""
HOST_FOURTH_SQL = "SELECT cup, year, country, fourth FROM cup_editions WHERE country = fourth"
MOST_MATCHES_SQL = f"""
WITH m AS (SELECT *, {_M} AS x FROM cup_editions)
SELECT cup, year, country, matches_played FROM m WHERE x = (SELECT max(x) FROM m)
"""
BUSY_EDITIONS_SQL = f"""
SELECT cup, year, winner, matches_played FROM cup_editions
WHERE {_M} > 55
"""
WINNERS_BY_COUNTRY_SQL = "SELECT winner, country, year FROM cup_editions"
HOST_EDITIONS_SQL = f"""
SELECT cup, year, qualified_teams, matches_played FROM cup_editions WHERE country = 'Brazil'
"""
MATCHES_PER_CITY_SQL = "SELECT city, count(city)::BIGINT AS n FROM cup_matches GROUP BY city"
WINS_BY_WINNER_ATTENDANCE_SQL = f"""
SELECT winner, attendance, count(winner)::BIGINT AS n FROM cup_editions GROUP BY winner, attendance
"""
FINAL_OF_YEAR_SQL = f"""
SELECT * FROM cup_matches WHERE stage = 'Final'
  AND {_Y} = 1934
"""
COACH_LINEUPS_SQL = "SELECT * FROM cup_squads WHERE coach_name = 'CAUDRON Raoul (FRA)'"
STADIUM_MATCH_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS n FROM cup_matches WHERE stadium = 'San Siro'
  AND {_Y} = 1934
"""
MATCHES_PER_STADIUM_SQL = "SELECT stadium, count(*)::BIGINT AS n FROM cup_matches GROUP BY stadium"
HOSTS_BY_YEAR_SQL = "SELECT country, year, count(country)::BIGINT AS n FROM cup_editions GROUP BY country, year"
GOALKEEPERS_SQL = "SELECT player_name, position FROM cup_squads WHERE position = 'GK'"
HOME_TEAM_STAGES_SQL = "SELECT DISTINCT home_team, stage, year FROM cup_matches"
AWAY_TEAM_STAGES_SQL = "SELECT DISTINCT away_team, stage, year FROM cup_matches"


def report_from_exports(spark: SparkSession, editions_csv: str, matches_csv: str, squads_csv: str,
                        show_rows: int = 20, output: str | None = None) -> DataFrame:
    """Load the three CSV exports by header (text columns, malformed rows dropped), save every
    query result as a Parquet table in ``output`` (a new folder under the shared one if not given),
    print the schemas and the first ``show_rows`` rows of each, and return the per-query row counts."""
    from cinder.sources.csv import read_csv_strict
    from cinder.sources.lines import read_lines

    from cinder.session import fresh_folder, materialize

    output = output or fresh_folder(spark, "cup_report")
    # Parsed once: about twenty queries read these three tables.
    editions = materialize(read_csv_strict(spark, editions_csv))
    matches = materialize(read_csv_strict(spark, matches_csv))
    squads = materialize(read_csv_strict(spark, squads_csv))
    if show_rows:
        for df in (editions, matches, squads):
            df.printSchema()
    lines = read_lines(spark, editions_csv)
    header = ",".join(editions.columns)
    return report(editions, matches, squads, lines, header, show_rows, output)


GOALS_BY_STAGE_SQL = """
WITH one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY match_id) AS rn
                            FROM cup_matches) WHERE rn = 1)
SELECT stage, count(*)::BIGINT AS matches, sum(home_goals + away_goals)::BIGINT AS goals,
       avg((home_goals + away_goals)::DOUBLE) AS goals_per_match
FROM one GROUP BY stage
"""


def known_results(matches: DataFrame) -> DataFrame:
    """``home_team, away_team, home_goals, away_goals`` of each match with a known result, repeated rows once.

    Team names lose the piece of markup that some exports put before them.
    """
    clean = lambda c: F.regexp_replace(c, '^rn">', "").alias(c)
    return matches.filter("home_goals IS NOT NULL").dropDuplicates(["match_id"]).select(
        clean("home_team"), clean("away_team"), F.col("home_goals").cast("long"), F.col("away_goals").cast("long"))


def team_records(matches: DataFrame) -> DataFrame:
    """All-time record of each team: matches played, won, drawn and lost, and goals for and against."""
    sides = known_results(matches).select(F.explode(F.array(*[
        F.struct(F.col(f"{own}_team").alias("team"), F.col(f"{own}_goals").alias("scored"), F.col(f"{other}_goals").alias("conceded"))
        for own, other in (("home", "away"), ("away", "home"))])).alias("_s")).select("_s.*")
    return sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(F.col("scored") > F.col("conceded")).alias("won"),
        F.count_if(F.col("scored") == F.col("conceded")).alias("drawn"), F.count_if(F.col("scored") < F.col("conceded")).alias("lost"),
        F.sum("scored").alias("goals_for"), F.sum("conceded").alias("goals_against"))


def team_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """All-time record of every team (``cup_matches``)."""
    return team_records(_m(spark, folder))


TEAM_RECORDS_SQL = """
WITH m AS (SELECT DISTINCT ON (match_id) * FROM cup_matches WHERE home_goals IS NOT NULL),
s AS (SELECT regexp_replace(home_team, '^rn">', '') AS team, home_goals AS f, away_goals AS a FROM m
      UNION ALL SELECT regexp_replace(away_team, '^rn">', ''), away_goals, home_goals FROM m)
SELECT team, count(*)::BIGINT AS played, count(*) FILTER (f > a) AS won, count(*) FILTER (f = a) AS drawn,
       count(*) FILTER (f < a) AS lost, sum(f)::BIGINT AS goals_for, sum(a)::BIGINT AS goals_against FROM s GROUP BY team
"""


def top_scorers(squads: DataFrame, matches: DataFrame) -> DataFrame:
    """The players with the most goals in each edition, all ties kept.

    Goals are the events such as ``G40'`` noted beside a player; own goals and
    cards count nothing. Goals are summed before editions are compared, so an
    edition brings one row for each scorer to its task.
    """
    editions = matches.select("match_id", "cup", "year").dropDuplicates(["match_id"])
    goals = F.regexp_count("event", F.lit(r"(?<!\S)G[0-9]+'(?!\S)"))
    scored = (squads.filter(F.col("event").contains("G")).distinct().join(editions, "match_id")
              .groupBy("cup", "year", "team_initials", "player_name").agg(F.sum(goals).alias("goals")).filter("goals > 0"))
    place = F.rank().over(Window.partitionBy("cup", "year").orderBy(F.desc("goals")))
    return scored.withColumn("_place", place).filter("_place = 1").drop("_place")


def top_scorers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Top scorers of every edition (``cup_squads``, ``cup_matches``)."""
    return top_scorers(_s(spark, folder), _m(spark, folder))


TOP_SCORERS_SQL = r"""
WITH e AS (SELECT DISTINCT match_id, cup, year FROM cup_matches),
p AS (SELECT match_id, team_initials, player_name, unnest(regexp_split_to_array(event, '\s+')) AS part
      FROM (SELECT DISTINCT * FROM cup_squads)),
g AS (SELECT cup, year, team_initials, player_name, count(*)::BIGINT AS goals FROM p JOIN e USING (match_id)
      WHERE regexp_full_match(part, 'G[0-9]+''') GROUP BY ALL)
SELECT cup, year, team_initials, player_name, goals FROM g
QUALIFY goals = max(goals) OVER (PARTITION BY cup, year)
"""


def team_strengths(matches: DataFrame, mean: float = 100) -> DataFrame:
    """``team, matches, rating``: strength in goals, from the goal differences of all matches between different teams."""
    margins = known_results(matches).filter("home_team <> away_team").select(
        F.col("home_team").alias("a"), F.col("away_team").alias("b"), (F.col("home_goals") - F.col("away_goals")).alias("margin"))
    return ratings_from_margins(margins, mean).select(F.col("id").alias("team"), F.col("n").alias("matches"), "rating")


def team_strengths_query(spark: SparkSession, folder: str) -> DataFrame:
    """Strength of every team on one scale (``cup_matches``)."""
    return team_strengths(_m(spark, folder))
