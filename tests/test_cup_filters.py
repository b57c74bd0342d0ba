"""Tournament lookups on small tables with known answers. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from cinder.plans import cup

EDITIONS = "year string, cup string, country string, winner string, runners_up string, third string, fourth string, " \
           "goals_scored string, qualified_teams string, matches_played string, attendance string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Editions, matches and squads with joint hosts, changed case, spaces and text that is no number."""
    root = str(tmp_path_factory.mktemp("cup"))
    spark.createDataFrame([
        ("2006", "A", "Brazil", "Italy", "x", "y", "Brazil", "1", "32", "64", "1"),
        (" 2006 ", "B", "Brazil/Chile", "italy", "x", "y", "Chile", "1", "9", "9", "1"),
        ("2007", "C", "brazil", "Italy ", "x", "y", "Brazil", "1", "16", "55", "1"),
        ("n/a", "D", "Peru", "Peru", "x", "y", "z", "1", "many", "", None),
        (None, "E", None, None, None, None, None, None, None, "56", None)], EDITIONS).write.parquet(f"{root}/cup_editions.parquet")
    spark.createDataFrame([
        (1, "A", "1934", "Final", "San Siro"), (2, "A", "1934", "final", "San Siro"), (3, "A", "1935", "Final", "San Siro"),
        (4, "A", "1934", "Final", "SAN SIRO"), (5, "A", None, "Final", "San Siro")],
        "match_id long, cup string, year string, stage string, stadium string").write.parquet(f"{root}/cup_matches.parquet")
    spark.createDataFrame([(1, "CAUDRON Raoul (FRA)", "a"), (1, "Caudron Raoul (FRA)", "b"), (2, None, "c")],
                          "match_id long, coach_name string, player_name string").write.parquet(f"{root}/cup_squads.parquet")
    return root


@pytest.mark.parametrize(("query", "column", "expected"), [
    (cup.edition_of_year_query, "cup", ["A", "B"]),
    (cup.team_wins_query, "cup", ["A"]),
    (cup.large_editions_query, "cup", ["A"]),
    (cup.host_fourth_query, "cup", ["A"]),
    (cup.busy_editions_query, "cup", ["A", "E"]),
    (cup.host_editions_query, "cup", ["A"]),
    (cup.final_of_year_query, "match_id", [1, 4]),
    (cup.coach_lineups_query, "player_name", ["a"]),
    (cup.stadium_match_count_query, "n", [2]),
])
def test_lookup(spark, folder, query, column, expected):
    assert sorted(row[column] for row in query(spark, folder).collect()) == expected


def test_year_of_raw_lines(spark):
    lines = spark.createDataFrame([("year,cup,country,winner",), ("2006,A,b,c",), (" 2006,B,b,c",), ("2007,C,b,2006",)], "value string")
    assert [row["cup"] for row in cup.edition_lines_of_year(lines, "year,cup,country,winner").collect()] == ["A"]
