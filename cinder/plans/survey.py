"""Survey export queries: one table of text columns as read from a CSV without inference.

Ages are free text; they are read as decimal numbers after trimming white
space, and anything else ('n/a', empty) is ignored. Orders over rows use all
thirteen columns, ascending in binary order with nulls first, which is a total
order up to identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.functions.numbers import decimal_number, decimal_number_sql
from cinder.operators import relational as R
from cinder.session import fresh_folder
from cinder.sources.csv import read_csv_strict, text_schema, write_csv
from cinder.sources.lines import drop_header, parse_delimited
from cinder.sources.tables import load_table

RESPONSE_COLUMNS = ["submitted_at", "age", "gender", "country", "state", "self_employed", "family_history",
                  "treatment", "work_interfere", "no_employees", "remote_work", "tech_company", "comments"]


def _survey(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "survey_responses")


def row_order():
    return R.binary_order(RESPONSE_COLUMNS)


def union_sorted(survey: DataFrame, first: int = 5, second: int = 10) -> DataFrame:
    """The first ``first`` and first ``second`` rows stacked (repeats kept), by country.

    Both selections come from one distributed top-``max`` pass; ``part`` tells
    which selection a row belongs to.
    """
    most = max(first, second)
    top = R.top_k(survey, most, row_order())
    # At most ``most`` rows reach this window.
    ranked = top.withColumn("_rn", F.row_number().over(Window.orderBy(*row_order())))
    keep = ["submitted_at", "age", "gender", "country", "state", "treatment"]
    parts = F.filter(F.array(F.lit(first), F.lit(second)), lambda p: F.col("_rn") <= p)
    stacked = ranked.select(F.explode(parts).alias("part"), *keep)
    return stacked.orderBy(F.col("country").asc_nulls_first())


def repeated_countries(survey: DataFrame) -> DataFrame:
    """Countries in more than one row, with their row counts."""
    return R.duplicate_keys(survey, ["country"])


def count_by_treatment(survey: DataFrame) -> DataFrame:
    """Rows with a country per treatment answer (a null answer is its own group)."""
    return R.count_by(survey, ["treatment"], counted="country")


def age_max(survey: DataFrame) -> DataFrame:
    """One row: the largest age read as a number."""
    return R.column_max(survey, decimal_number("age"), "max_age")


def age_avg(survey: DataFrame) -> DataFrame:
    """One row: the mean age read as numbers, outliers included."""
    return R.column_avg(survey, decimal_number("age"), "avg_age")


def timestamp_join(survey: DataFrame) -> DataFrame:
    """Pairs of rows with exactly equal submission time text (n rows give n x n pairs)."""
    left = survey.select("submitted_at", "gender", "state")
    right = survey.select("submitted_at", "treatment", "self_employed")
    return left.join(right, "submitted_at").select("gender", "treatment", "state", "self_employed")


def thirteenth_row(survey: DataFrame, n: int = 13) -> DataFrame:
    """The ``n``-th row in the all-column order; empty for a shorter table."""
    return R.nth_row(survey, n, row_order())


def parse_survey_lines(lines: DataFrame, header: str) -> DataFrame:
    """Gender, country and state from raw comma-separated lines, by position (2, 3, 4)."""
    return parse_delimited(drop_header(lines, header), {"gender": 2, "country": 3, "state": 4})


def copy_survey_csv(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Copy a survey CSV export (header, text columns) to a headerless CSV folder.

    Malformed rows are dropped on read; the write fails if ``target`` exists.
    Returns the rows read back from ``target``.
    """
    schema = text_schema(RESPONSE_COLUMNS)
    target = target or fresh_folder(spark, "survey_copy")
    write_csv(read_csv_strict(spark, source, schema), target, header=False)
    return read_csv_strict(spark, target, schema, header=False)


def union_sorted_query(spark, folder):
    """The first ``first`` and first ``second`` rows stacked (repeats kept), by country (reads ``survey_responses``)."""
    return union_sorted(_survey(spark, folder))


def repeated_countries_query(spark, folder):
    """Countries in more than one row, with their row counts (reads ``survey_responses``)."""
    return repeated_countries(_survey(spark, folder))


def count_by_treatment_query(spark, folder):
    """Rows with a country per treatment answer (a null answer is its own group) (reads ``survey_responses``)."""
    return count_by_treatment(_survey(spark, folder))


def age_max_query(spark, folder):
    """One row: the largest age read as a number (reads ``survey_responses``)."""
    return age_max(_survey(spark, folder))


def age_avg_query(spark, folder):
    """One row: the mean age read as numbers, outliers included (reads ``survey_responses``)."""
    return age_avg(_survey(spark, folder))


def timestamp_join_query(spark, folder):
    """Pairs of rows with exactly equal submission time text (n rows give n x n pairs) (reads ``survey_responses``)."""
    return timestamp_join(_survey(spark, folder))


def thirteenth_row_query(spark, folder):
    """The ``n``-th row in the all-column order; empty for a shorter table (reads ``survey_responses``)."""
    return thirteenth_row(_survey(spark, folder))


_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in RESPONSE_COLUMNS)
_AGE = decimal_number_sql("age")

UNION_SORTED_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (ORDER BY {_ORDER_SQL}) AS rn FROM survey_responses)
SELECT 5 AS part, submitted_at, age, gender, country, state, treatment FROM o WHERE rn <= 5
UNION ALL
SELECT 10 AS part, submitted_at, age, gender, country, state, treatment FROM o WHERE rn <= 10
"""
REPEATED_COUNTRIES_SQL = """
SELECT country, count(*)::BIGINT AS n FROM survey_responses GROUP BY country HAVING count(*) > 1
"""
COUNT_BY_TREATMENT_SQL = "SELECT treatment, count(country)::BIGINT AS n FROM survey_responses GROUP BY treatment"
AGE_MAX_SQL = f"SELECT max({_AGE}) AS max_age FROM survey_responses"
AGE_AVG_SQL = f"SELECT avg({_AGE}) AS avg_age FROM survey_responses"
TIMESTAMP_JOIN_SQL = """
SELECT l.gender, r.treatment, l.state, r.self_employed
FROM survey_responses l JOIN survey_responses r ON l.submitted_at = r.submitted_at
"""
THIRTEENTH_ROW_SQL = f"""
SELECT {", ".join(RESPONSE_COLUMNS)} FROM survey_responses ORDER BY {_ORDER_SQL} LIMIT 1 OFFSET 12
"""


QUESTIONS = ["gender", "country", "state", "self_employed", "family_history", "work_interfere", "no_employees", "remote_work",
             "tech_company"]


def treatment_factors(responses: DataFrame) -> DataFrame:
    """For each answer to each question how many people sought treatment, and how strongly the question is tied to it.

    ``strength`` is Cramér's V: 0 without any tie, 1 if the answer decides.
    """
    plain = lambda c: F.trim(F.lower(c))
    answers = responses.filter(plain("treatment").isin("yes", "no")).select(
        (plain("treatment") == "yes").cast("long").alias("_treated"),
        F.explode(F.array(*[F.struct(F.lit(q).alias("question"), plain(q).alias("answer")) for q in QUESTIONS])).alias("_a"))
    counted = answers.select("_a.*", "_treated").filter("answer <> ''").groupBy("question", "answer").agg(
        F.count(F.lit(1)).alias("people"), F.sum("_treated").alias("treated"))
    totals = counted.groupBy("question").agg(F.sum("people").alias("_n"), F.sum("treated").alias("_t"))
    share = F.col("_t") / F.col("_n")
    missed = F.col("treated") - F.col("people") * share
    tied = counted.join(totals, "question").filter("_t > 0 AND _t < _n").groupBy("question").agg(
        F.sum(missed * missed / (F.col("people") * share * (1 - share)) / F.col("_n")).alias("_x"))
    return counted.join(tied, "question", "left").select(
        "question", "answer", "people", "treated", (F.col("treated") / F.col("people")).alias("treated_share"),
        F.round(F.sqrt(F.coalesce("_x", F.lit(0.0))), 6).alias("strength"))


def treatment_factors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Answers that go along with seeking treatment (``survey_responses``)."""
    return treatment_factors(load_table(spark, folder, "survey_responses"))


TREATMENT_FACTORS_SQL = """
WITH r AS (SELECT * FROM survey_responses WHERE trim(lower(treatment)) IN ('yes', 'no')),
a AS (""" + " UNION ALL ".join(f"SELECT '{q}' AS question, trim(lower({q})) AS answer, trim(lower(treatment)) AS t FROM r" for q in QUESTIONS) + """),
c AS (SELECT question, answer, count(*)::BIGINT AS people, (count(*) FILTER (t = 'yes'))::BIGINT AS treated FROM a WHERE answer <> '' GROUP BY 1, 2),
q AS (SELECT question, sum(people) AS n, sum(treated) AS y FROM c GROUP BY 1),
x AS (SELECT question, sum((treated - people * y / n) ** 2 / (people * y / n)
             + (people - treated - people * (n - y) / n) ** 2 / (people * (n - y) / n)) / any_value(n) AS x
      FROM c JOIN q USING (question) WHERE y > 0 AND y < n GROUP BY question)
SELECT question, answer, people, treated, treated / people AS treated_share, round(sqrt(coalesce(x, 0)), 6) AS strength
FROM c LEFT JOIN x USING (question)
"""
