"""Learning jobs over the census, car and hospital tables.

Census: predict the age class from education years and weekly hours, scored on
a held-out side chosen by a seeded hash of ``person_id``; a fixed high-income
rule is scored with the same metrics. Cars: elastic-net regressions of body
size. Hospital stays: clustering on five admission and stay measures.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import ml
from cinder.session import materialize
from cinder.sources.tables import load_table

SPLIT_SEED = 7
MODEL_SEED = 42
CENSUS_FEATURES = ["education_num", "hours_per_week"]
CAR_FEATURES = ["length", "width", "height"]
HOSPITAL_FEATURES = ["admission_type_id", "discharge_disposition_id", "admission_source_id",
                     "time_in_hospital", "num_lab_procedures"]
HIGH_EDUCATION_YEARS = 13


def census_sides(people: DataFrame, test_fraction: float = 0.15, seed: int = SPLIT_SEED) -> DataFrame:
    """``person_id, side``: one row per distinct person id."""
    ids = people.select("person_id").distinct()
    return ids.select("person_id", ml.split_side(F.col("person_id"), test_fraction, seed).alias("side"))


def age_classifier(people: DataFrame, kind: str, test_fraction: float, seed: int = SPLIT_SEED,
                   report: bool = True) -> DataFrame:
    """Fit ``kind`` on the training side and score the test side: ``person_id, label, prediction``."""
    train, test = ml.keyed_split(people, "person_id", test_fraction, seed)
    model = ml.fit_classifier(train, kind, "age", CENSUS_FEATURES, seed=MODEL_SEED)
    scored = ml.predict(model, test, ["person_id"], "age").withColumn("person_id", F.col("person_id").cast("bigint"))
    if report:
        ml.classification_report(scored, kind)
    return scored


def income_scores(people: DataFrame) -> DataFrame:
    """``label, prediction``: income above 50K (one trailing dot ignored) against
    the rule 'at least 13 years of education'."""
    income = F.regexp_replace(F.col("income"), r"\.$", "")
    return people.select(F.when(income == ">50K", 1).otherwise(0).alias("label"),
                         F.when(F.col("education_num") >= HIGH_EDUCATION_YEARS, 1).otherwise(0).alias("prediction"))


def four_door_label():
    return F.when(F.col("num_of_doors") == "four", 1).otherwise(0)


def _people(spark, folder):
    return load_table(spark, folder, "census_people")


def split_query(spark: SparkSession, folder: str) -> DataFrame:
    """``person_id, side``: one row per distinct person id (reads ``census_people``)."""
    return census_sides(_people(spark, folder))


def naive_bayes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes age classes (smoothing 1) scored on a held-out 15% of person ids."""
    return age_classifier(_people(spark, folder), "naive_bayes", 0.15)


def forest_query(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest age classes (20 trees, depth 5) scored on a held-out 40% of person ids."""
    return age_classifier(_people(spark, folder), "random_forest", 0.40)


def income_confusion_query(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix of the high-education rule against the high-income label, true labels first."""
    cm = ml.confusion_matrix(income_scores(_people(spark, folder)))
    return cm.select(F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"), "n")


def classifier_metrics_query(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of the high-education rule."""
    return ml.metrics_from_confusion(ml.confusion_matrix(income_scores(_people(spark, folder))))


def car_regression(cars: DataFrame, report: bool = True) -> DataFrame:
    """Elastic-net fit of symboling from body size: ``term, coefficient``."""
    model, rows = ml.linear_regression(cars, "symboling", CAR_FEATURES)
    if report:
        ml.regression_report(model)
    return rows


def car_logistic_query(spark: SparkSession, folder: str) -> DataFrame:
    """Binary elastic-net logistic fit of the four-door label: ``term, coefficient``."""
    _, rows = ml.logistic_regression(load_table(spark, folder, "car_specs"), four_door_label(), CAR_FEATURES)
    return rows


def car_multinomial_query(spark: SparkSession, folder: str) -> DataFrame:
    """Two-class softmax fit of the four-door label: ``class, term, coefficient``."""
    _, rows = ml.logistic_regression(load_table(spark, folder, "car_specs"), four_door_label(), CAR_FEATURES,
                                     family="multinomial")
    return rows


def hospital_vectors(stays: DataFrame) -> DataFrame:
    """``encounter_id, features``: the five measures as ``array<double>``."""
    return stays.select("encounter_id", ml.feature_array(stays, HOSPITAL_FEATURES))


def hospital_clusters(stays: DataFrame, report: bool = True) -> DataFrame:
    """Two k-means clusters (seed 1, 20 rounds): ``encounter_id, cluster``."""
    _, clustered, centres = ml.kmeans(stays, HOSPITAL_FEATURES, k=2, seed=1, max_iter=20)
    if report:
        centres.show()
    return clustered.select(F.col("encounter_id").cast("bigint").alias("encounter_id"),
                            F.col("cluster").cast("int").alias("cluster"))


def nearest_start_centre(stays: DataFrame, k: int = 10) -> DataFrame:
    """``encounter_id, cluster, distance`` to the nearest of the first ``k`` distinct vectors."""
    points = hospital_vectors(stays)
    centres = ml.first_distinct_points(points, "encounter_id", k)
    return ml.assign_nearest(points, centres).select("encounter_id", "cluster", "distance")


def lloyd_centres(stays: DataFrame, k: int = 10, tol: float = 0.001, max_iter: int = 100) -> DataFrame:
    """``cluster, dim, value``: Lloyd's k-means from the first ``k`` distinct vectors."""
    points = hospital_vectors(stays)
    start = ml.first_distinct_points(points, "encounter_id", k)
    return ml.centre_rows(stays.sparkSession, ml.lloyd_kmeans(points, start, tol, max_iter))


def feature_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """The five admission and stay measures of each stay as ``array<double>``."""
    return hospital_vectors(load_table(spark, folder, "hospital_stays"))


def nearest_centre_query(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of the first ten distinct stay vectors for every stay, with the squared distance."""
    return nearest_start_centre(load_table(spark, folder, "hospital_stays"))


def lloyd_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lloyd's k-means from the first ten distinct stay vectors: final centres by dimension."""
    return lloyd_centres(load_table(spark, folder, "hospital_stays"))


_INCOME = """
WITH s AS (SELECT CASE WHEN regexp_replace(income, '\\.$', '') = '>50K' THEN 1 ELSE 0 END AS label,
                  CASE WHEN education_num >= 13 THEN 1 ELSE 0 END AS prediction FROM census_people)
"""
INCOME_CONFUSION_SQL = _INCOME + """
SELECT label::INTEGER AS label, prediction::INTEGER AS prediction, count(*)::BIGINT AS n FROM s GROUP BY 1, 2
"""
CLASSIFIER_METRICS_SQL = _INCOME + """,
a AS (SELECT label AS c, count(*) AS actual, sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS tp FROM s GROUP BY 1),
p AS (SELECT prediction AS c, count(*) AS predicted FROM s GROUP BY 1),
per AS (SELECT a.actual, a.tp,
               CASE WHEN coalesce(p.predicted, 0) > 0 THEN a.tp / p.predicted ELSE 0 END AS pr,
               CASE WHEN a.actual > 0 THEN a.tp / a.actual ELSE 0 END AS rc
        FROM a LEFT JOIN p USING (c))
SELECT sum(tp)::DOUBLE / sum(actual) AS accuracy,
       sum(actual * pr) / sum(actual) AS weighted_precision,
       sum(actual * rc) / sum(actual) AS weighted_recall,
       sum(actual * CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END) / sum(actual) AS weighted_f1
FROM per
"""
FEATURE_VECTORS_SQL = """
SELECT encounter_id,
       CASE WHEN admission_type_id IS NULL OR discharge_disposition_id IS NULL OR admission_source_id IS NULL
                 OR time_in_hospital IS NULL OR num_lab_procedures IS NULL THEN NULL
            ELSE [admission_type_id::DOUBLE, discharge_disposition_id::DOUBLE, admission_source_id::DOUBLE,
                  time_in_hospital::DOUBLE, num_lab_procedures::DOUBLE] END AS features
FROM hospital_stays
"""
_F = ["admission_type_id", "discharge_disposition_id", "admission_source_id", "time_in_hospital",
      "num_lab_procedures"]
_DIST = " + ".join(f"(s.{c}::DOUBLE - c.{c}::DOUBLE) * (s.{c}::DOUBLE - c.{c}::DOUBLE)" for c in _F)
NEAREST_CENTRE_SQL = f"""
WITH firsts AS (SELECT {", ".join(_F)}, min(encounter_id) AS first_id FROM hospital_stays GROUP BY {", ".join(_F)}),
c AS (SELECT *, (row_number() OVER (ORDER BY first_id) - 1) AS cluster FROM firsts ORDER BY first_id LIMIT 10),
d AS (SELECT s.encounter_id, c.cluster, {_DIST} AS distance FROM hospital_stays s, c)
SELECT encounter_id, arg_min(cluster, (distance, cluster))::INTEGER AS cluster, min(distance) AS distance
FROM d GROUP BY encounter_id
"""


def tree_from_export(spark: SparkSession, census_csv: str) -> DataFrame:
    """Decision-tree age classifier over a census CSV export read with inferred types."""
    from cinder.sources.csv import read_csv_inferred

    return age_classifier(materialize(read_csv_inferred(spark, census_csv)), "decision_tree", 0.15)


def regression_from_export(spark: SparkSession, cars_csv: str) -> DataFrame:
    """Elastic-net symboling regression over a car CSV export read with inferred types."""
    from cinder.sources.csv import read_csv_inferred

    return car_regression(materialize(read_csv_inferred(spark, cars_csv)))


def kmeans_from_export(spark: SparkSession, stays_csv: str) -> DataFrame:
    """Two-cluster k-means over a hospital CSV export read with inferred types."""
    from cinder.sources.csv import read_csv_inferred

    return hospital_clusters(materialize(read_csv_inferred(spark, stays_csv)))
_X = ", ".join(f"{c}::DOUBLE AS x{i}" for i, c in enumerate(HOSPITAL_FEATURES))
_PC = " + ".join(f"(p.x{i} - c.c{i}) * (p.x{i} - c.c{i})" for i in range(len(HOSPITAL_FEATURES)))
# Lloyd's rounds as a recursive query: assign every stay to the nearest centre
# (ties to the lower index), move centres to their means, stop after the first
# round whose summed squared movement is at most 0.001, or after 100 rounds.
LLOYD_CENTRES_SQL = f"""
WITH RECURSIVE pts AS (SELECT encounter_id, {_X} FROM hospital_stays),
firsts AS (SELECT x0, x1, x2, x3, x4, min(encounter_id) AS first_id FROM pts GROUP BY x0, x1, x2, x3, x4),
start AS (SELECT (row_number() OVER (ORDER BY first_id) - 1)::INTEGER AS cluster, x0, x1, x2, x3, x4
          FROM firsts ORDER BY first_id LIMIT 10),
lloyd(r, cluster, c0, c1, c2, c3, c4, moved) AS (
  SELECT 0, cluster, x0, x1, x2, x3, x4, 1e300 FROM start
  UNION ALL
  SELECT l.r + 1, l.cluster,
         coalesce(m.s0 / m.n, l.c0), coalesce(m.s1 / m.n, l.c1), coalesce(m.s2 / m.n, l.c2),
         coalesce(m.s3 / m.n, l.c3), coalesce(m.s4 / m.n, l.c4),
         (coalesce(m.s0 / m.n, l.c0) - l.c0) * (coalesce(m.s0 / m.n, l.c0) - l.c0)
         + (coalesce(m.s1 / m.n, l.c1) - l.c1) * (coalesce(m.s1 / m.n, l.c1) - l.c1)
         + (coalesce(m.s2 / m.n, l.c2) - l.c2) * (coalesce(m.s2 / m.n, l.c2) - l.c2)
         + (coalesce(m.s3 / m.n, l.c3) - l.c3) * (coalesce(m.s3 / m.n, l.c3) - l.c3)
         + (coalesce(m.s4 / m.n, l.c4) - l.c4) * (coalesce(m.s4 / m.n, l.c4) - l.c4)
  FROM lloyd l LEFT JOIN LATERAL (
      SELECT count(*) AS n, sum(a.x0) AS s0, sum(a.x1) AS s1, sum(a.x2) AS s2, sum(a.x3) AS s3, sum(a.x4) AS s4
      FROM (SELECT p.encounter_id, arg_min(c.cluster, ({_PC}, c.cluster)) AS k, any_value(p.x0) AS x0,
                   any_value(p.x1) AS x1, any_value(p.x2) AS x2, any_value(p.x3) AS x3, any_value(p.x4) AS x4
            FROM pts p, lloyd c WHERE c.r = l.r GROUP BY p.encounter_id) a
      WHERE a.k = l.cluster) m ON TRUE
  WHERE l.r < 100 AND (SELECT sum(z.moved) FROM lloyd z WHERE z.r = l.r) > 0.001)
SELECT cluster, d AS dim, v AS value FROM (
  SELECT cluster, unnest([0, 1, 2, 3, 4]) AS d, unnest([c0, c1, c2, c3, c4]) AS v
  FROM lloyd WHERE r = (SELECT max(r) FROM lloyd))
"""
CENSUS_SPLIT_SQL = f"""
SELECT person_id,
       CASE WHEN ('0x' || substr(md5('{SPLIT_SEED}:' || CAST(person_id AS VARCHAR)), 1, 8))::BIGINT % 1000000 < 150000
            THEN 'test' ELSE 'train' END AS side
FROM (SELECT DISTINCT person_id FROM census_people)
"""
# Multinomial naive Bayes with smoothing 1 in closed form: log class priors plus
# per-feature log likelihoods; ties go to the more frequent training age.
NAIVE_BAYES_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, person_id, age::DOUBLE AS label, education_num::DOUBLE AS x1, hours_per_week::DOUBLE AS x2,
                  CASE WHEN ('0x' || substr(md5('{SPLIT_SEED}:' || CAST(person_id AS VARCHAR)), 1, 8))::BIGINT % 1000000 < 150000
                       THEN 'test' ELSE 'train' END AS side
           FROM census_people),
c AS (SELECT label, count(*)::DOUBLE AS n, sum(x1) AS s1, sum(x2) AS s2 FROM p WHERE side = 'train' GROUP BY label),
k AS (SELECT count(*)::DOUBLE AS k, sum(n) AS total FROM c),
m AS (SELECT c.label, row_number() OVER (ORDER BY c.n DESC, CAST(c.label AS VARCHAR)) - 1 AS idx,
             ln(c.n + 1) - ln(k.total + k.k) AS pi,
             ln(c.s1 + 1) - ln(c.s1 + c.s2 + 2) AS t1,
             ln(c.s2 + 1) - ln(c.s1 + c.s2 + 2) AS t2
      FROM c, k)
SELECT t.person_id, t.label, arg_min(m.label, (-((m.t1 * t.x1 + m.t2 * t.x2) + m.pi), m.idx)) AS prediction
FROM p t, m WHERE t.side = 'test' GROUP BY t.rid, t.person_id, t.label
"""


def diagnosis_pairs(stays: DataFrame) -> DataFrame:
    """Pairs of diagnoses of the same patients, with ``lift``: how much more often than if they were independent.

    Stays are merged to one row for each patient and diagnosis first, so a
    patient brings no more pairs than there are pairs of codes.
    """
    known = materialize(stays.filter("diag_1 <> '?'").select("patient_nbr", F.col("diag_1").alias("code")).distinct())
    counts = known.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    everyone = known.agg(F.count_distinct("patient_nbr")).scalar()
    other = known.select("patient_nbr", F.col("code").alias("diagnosis_b"))
    pairs = (known.withColumnRenamed("code", "diagnosis_a").join(other, "patient_nbr").filter("diagnosis_a < diagnosis_b")
             .groupBy("diagnosis_a", "diagnosis_b").agg(F.count(F.lit(1)).alias("patients")))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("code").alias(f"diagnosis_{side}"), F.col("n").alias(f"_{side}")), f"diagnosis_{side}")
    lift = F.col("patients").cast("double") * everyone / (F.col("_a").cast("double") * F.col("_b"))
    return pairs.select("diagnosis_a", "diagnosis_b", "patients", lift.alias("lift"))


def diagnosis_pairs_query(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnoses that go together (``hospital_stays``)."""
    return diagnosis_pairs(load_table(spark, folder, "hospital_stays"))


DIAGNOSIS_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT patient_nbr, diag_1 AS code FROM hospital_stays WHERE diag_1 <> '?'),
n AS (SELECT code, count(*) AS n FROM d GROUP BY code)
SELECT x.code AS diagnosis_a, y.code AS diagnosis_b, count(*)::BIGINT AS patients,
       count(*)::DOUBLE * (SELECT count(DISTINCT patient_nbr) FROM d) / (any_value(a.n)::DOUBLE * any_value(b.n)) AS lift
FROM d x JOIN d y ON x.patient_nbr = y.patient_nbr AND x.code < y.code JOIN n a ON a.code = x.code JOIN n b ON b.code = y.code
GROUP BY 1, 2
"""

# Text answers of a census person, and the numbers, of which the money amounts are taken as logarithms.
CENSUS_TEXTS = ["workclass", "education", "marital_status", "occupation", "sex", "native_country"]
CENSUS_NUMBERS = {"age": "age", "age_squared": "age * age / 100", "education_num": "education_num", "hours_per_week": "hours_per_week",
                  "capital_gain": "ln(1 + abs(capital_gain))", "capital_loss": "ln(1 + abs(capital_loss))"}
REGULARISATIONS = [0.0003, 0.003, 0.03]


def income_model(people: DataFrame, test_fraction: float = 0.15, seed: int = SPLIT_SEED, folds: int = 3,
                 report: bool = True) -> DataFrame:
    """``person_id, label, probability, prediction`` for held-out people: do they earn over 50K?

    A logistic regression on all attributes. Its regularisation is the one with
    the best area under the curve when each fold of the training people is
    scored by a model of the others. Folds follow from the person id, like the
    two sides, so a run can be repeated. An answer that training lacks has a
    place of its own in the encoding, and missing numbers count as 0.
    """
    label = F.when(F.regexp_replace("income", r"\.$", "") == ">50K", 1).otherwise(0)
    numbers = {name: F.coalesce(F.expr(f"CAST({value} AS DOUBLE)"), F.lit(0.0)).alias(f"_{name}") for name, value in CENSUS_NUMBERS.items()}
    known = people.dropDuplicates(["person_id"]).select(
        "person_id", label.alias("label"), *CENSUS_TEXTS, *numbers.values(),
        F.pmod(F.xxhash64("person_id", F.lit(seed)), F.lit(folds)).cast("int").alias("_fold"))
    train, test = ml.keyed_split(materialize(known), "person_id", test_fraction, seed)
    model, areas = ml.tuned_logistic_regression(train, "label", CENSUS_TEXTS, [f"_{n}" for n in CENSUS_NUMBERS], "_fold", folds, REGULARISATIONS)
    probability = vector_to_array("_probability")[1]
    scored = model.transform(test).select("person_id", "label", probability.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))
    if report:
        print(f"== income model: area under the curve by regularisation, within training: {areas}")
        ml.classification_report(scored, "income model")
    return scored


def income_model_query(spark: SparkSession, folder: str) -> DataFrame:
    """Income predictions for held-out people (``census_people``)."""
    return income_model(_people(spark, folder))
