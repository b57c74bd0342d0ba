"""CSV and text sources and sinks: malformed rows, round trips, positional parsing."""

from __future__ import annotations

import os
import tempfile

from cinder.sources.csv import read_csv_inferred, read_csv_strict, text_schema, write_csv
from cinder.sources.lines import drop_header, parse_delimited, read_lines, render_delimited, write_lines
from cinder.sources.tables import load_table, preview
from tests.conftest import as_bag, data_folder


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="cinder-test-")


def test_malformed_rows_drop_the_same_for_every_projection(spark):
    folder = new_folder()
    path = os.path.join(folder, "x.csv")
    # Made-up rows for the test: one good row, one too short and one too long.
    with open(path, "w") as f:
        f.write("a,b,c\n1,2,3\n4,5\n6,7,8,9\n")
    df = read_csv_strict(spark, path)
    assert df.count() == 1
    assert df.select("a").count() == 1
    assert [tuple(r) for r in df.collect()] == [("1", "2", "3")]


def test_csv_copy_keeps_nulls_empties_and_spaces(spark):
    rows = [(" a ", ""), (None, "x,\"y\""), ("", None)]
    df = spark.createDataFrame(rows, "p string, q string")
    target = os.path.join(new_folder(), "out")
    write_csv(df, target)
    back = read_csv_strict(spark, target, text_schema(["p", "q"]), header=False)
    assert as_bag(back.collect()) == as_bag(rows)


def test_inferred_types_and_separator(spark, tmp_path):
    # Made-up rows for the test: a quoted line break and separator, and an empty field.
    (tmp_path / "x.csv").write_text('a;b;c;d\n1;2.5;"x\ny;z";2024-01-02 03:04:05\n2;;w;\n')
    df = read_csv_inferred(spark, str(tmp_path / "x.csv"), sep=";")
    assert [t for _, t in df.dtypes] == ["int", "double", "string", "timestamp"]
    assert [(r.a, r.b, r.c) for r in df.orderBy("a").collect()] == [(1, 2.5, "x\ny;z"), (2, None, "w")]


def test_preview_prints_title_schema_and_first_rows(spark, capsys):
    preview(spark.createDataFrame([(i,) for i in range(5)], "n int").coalesce(1), 2, title="numbers", schema=True)
    out = capsys.readouterr().out
    assert out.startswith("== numbers") and "n: integer" in out and "only showing top 2 rows" in out


def test_customer_round_trip_through_lines(spark):
    customer = load_table(spark, data_folder("sf0.001"), "customer").select("c_custkey", "c_name")
    target = os.path.join(new_folder(), "lines")
    write_lines(customer, target, style="tab")
    back = read_lines(spark, target)
    parsed = parse_delimited(back, {"c_custkey": 0, "c_name": 1}, sep="\t")
    assert as_bag(parsed.collect()) == as_bag((str(r.c_custkey), r.c_name) for r in customer.collect())


def test_positional_parse_short_lines_and_header(spark):
    lines = spark.createDataFrame([("h1,h2,h3",), ("a,,c",), ("only",), ("h1,h2,h3",)], "value string")
    got = parse_delimited(drop_header(lines, "h1,h2,h3"), {"x": 0, "y": 1, "z": 2}).collect()
    assert [tuple(r) for r in got] == [("a", "", "c"), ("only", None, None)]


def test_render_delimited_writes_null_as_nothing(spark):
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z int")
    assert render_delimited(df).first().value == "a,,3"


def test_pipe_separator_is_literal(spark):
    lines = spark.createDataFrame([("a|b|c",)], "value string")
    assert tuple(parse_delimited(lines, {"m": 1}, sep="|").first()) == ("b",)


def test_sql_over_views_with_quoted_names(spark):
    from cinder.sources.tables import sql_over_views

    matches = spark.createDataFrame([("A", "Final"), ("B", "Group 1"), ("A", "Final")],
                                    "`Home Team Name` string, `Stage-Name` string")
    out = sql_over_views(spark, "SELECT `home team name` AS team, count(*) AS n FROM m "
                                "WHERE `Stage-Name` = 'Final' GROUP BY 1", m=matches)
    assert [tuple(r) for r in out.collect()] == [("A", 2)]
