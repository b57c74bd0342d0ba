"""Properties: row order where a job promises one, and results that do not depend on partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinder.functions.numbers import decimal_number
from cinder.operators.graph import degree_kinds, top_degrees
from cinder.operators.numeric import sort_numbers
from cinder.operators.relational import secondary_sort, with_running_offset
from cinder.plans import cup, survey
from cinder.sources.tables import load_table
from tests.conftest import as_bag, data_folder

WORDS = st.text(alphabet="aAbZ_é ,", min_size=0, max_size=6)


def test_winners_ordered_by_country(spark):
    rows = cup.winners_by_country(load_table(spark, data_folder("sf0.1"), "cup_editions")).collect()
    countries = [r.country for r in rows]
    assert countries == sorted(countries, key=lambda c: (c is not None, (c or "").encode("utf-8")))


def test_host_queries_ordered_by_numeric_year(spark):
    editions = load_table(spark, data_folder("sf0.1"), "cup_editions")
    host = editions.select("country").first().country
    years = [float(r.year) for r in cup.host_editions(editions, host).collect()]
    assert years == sorted(years) and years


def test_union_sorted_is_ordered_and_doubles_the_first_five(spark):
    rows = survey.union_sorted(load_table(spark, data_folder("sf0.01"), "survey_responses")).collect()
    countries = [r.country for r in rows]
    assert countries == sorted(countries)
    assert sum(1 for r in rows if r.part == 5) == 5 and len(rows) == 15


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60), st.integers(1, 5))
def test_sort_numbers_any_layout(spark, values, parts):
    df = spark.createDataFrame([(" ".join(map(str, values)),)], "value string").repartition(parts)
    rows = sort_numbers(df, slice_rows=3).collect()
    assert [(r.pos, r.n) for r in rows] == list(enumerate(sorted(values), start=1))


@settings(max_examples=15, deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=30), st.integers(1, 6))
def test_positions_do_not_depend_on_partitions(spark, words, parts):
    df = spark.createDataFrame([(w,) for w in words], "w string").repartition(parts)
    got = sorted((r.pos, r.w) for r in with_running_offset(df, [F.col("w")], name="pos").collect())
    assert [w for _, w in got] == sorted(words, key=lambda w: w.encode("utf-8"))
    assert [p for p, _ in got] == list(range(1, len(words) + 1))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("xyz"), WORDS), min_size=1, max_size=40), st.integers(1, 6))
def test_secondary_sort_any_layout(spark, pairs, parts):
    df = spark.createDataFrame(pairs, "k string, v string").repartition(parts)
    got = {r.k: r.values for r in secondary_sort(df, ["k"], "v").collect()}
    want = {}
    for k, v in pairs:
        want.setdefault(k, []).append(v)
    assert got == {k: sorted(v, key=lambda s: s.encode("utf-8")) for k, v in want.items()}


@settings(max_examples=20, deadline=None)
@given(st.text(alphabet="0123456789.+- na/", max_size=8))
def test_decimal_text_rule(spark, text):
    import re

    value = spark.createDataFrame([(text,)], "t string").select(decimal_number("t")).first()[0]
    stripped = text.strip(" \t\n\r\f\x0b")
    if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", stripped):
        assert value == float(stripped)
    else:
        assert value is None


def test_busiest_stations_independent_of_layout(spark):
    trips = load_table(spark, data_folder("sf0.01"), "trips").select(
        F.col("start_station").alias("src"), F.col("end_station").alias("dst"))
    one = as_bag(top_degrees(degree_kinds(trips)).collect())
    many = as_bag(top_degrees(degree_kinds(trips.repartition(13))).collect())
    assert one == many


def test_matrix_times_identity_is_itself(spark):
    from cinder.operators.numeric import latest_cells, matrix_multiply

    cells = load_table(spark, data_folder("sf0.01"), "matrix_cells")
    m = latest_cells(cells, "M")
    size = m.agg(F.max("k")).first()[0] + 1
    identity = spark.range(size).select(F.col("id").alias("i"), F.col("id").alias("k"), F.lit(1).cast("long").alias("v"))
    product = matrix_multiply(m, identity).select(F.col("i"), F.col("j").alias("k"), "v")
    assert as_bag(product.collect()) == as_bag(m.select("i", "k", "v").collect())


def test_degree_sums_equal_trip_count(spark):
    from cinder.plans import stations

    folder = data_folder("odd")
    trips = load_table(spark, folder, "trips").count()
    assert stations.in_degree_query(spark, folder).agg(F.sum("in_degree")).first()[0] == trips
    assert stations.out_degree_query(spark, folder).agg(F.sum("out_degree")).first()[0] == trips
    assert stations.degree_query(spark, folder).agg(F.sum("degree")).first()[0] == 2 * trips


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.+- \tx", max_size=7), min_size=1, max_size=12))
def test_decimal_rule_same_in_sql(spark, texts):
    import duckdb

    from cinder.functions.numbers import decimal_number_sql

    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(decimal_number("t")).collect()]
    con = duckdb.connect()
    con.execute("CREATE TABLE x (i INTEGER, t VARCHAR)")
    con.executemany("INSERT INTO x VALUES (?, ?)", list(enumerate(texts)))
    want = [r[0] for r in con.execute(f"SELECT {decimal_number_sql('t')} FROM x ORDER BY i").fetchall()]
    assert got == want
