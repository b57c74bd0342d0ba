"""Splits, fits and metrics: laws from the job descriptions and planted signals."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cinder.operators import ml
from cinder.plans import learning
from cinder.sources.tables import load_table
from tests.conftest import data_folder


def test_metrics_small_case(spark):
    scored = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    row = ml.metrics_from_confusion(ml.confusion_matrix(scored)).first()
    assert abs(row.accuracy - 0.75) < 1e-12
    assert abs(row.weighted_f1 - 23 / 30) < 1e-12


def test_split_is_keyed_and_near_fifteen_percent(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "person_id")
    sides = learning.census_sides(ids.union(ids))
    assert sides.count() == 20000
    share = sides.filter(F.col("side") == "test").count() / 20000
    assert 0.14 <= share <= 0.16
    again = learning.census_sides(ids.repartition(7))
    assert sides.exceptAll(again).count() == 0


def test_tree_beats_majority_baseline(spark):
    people = load_table(spark, data_folder("sf0.1"), "census_people")
    scored = learning.age_classifier(people, "decision_tree", 0.15, report=False)
    train, _ = ml.keyed_split(people, "person_id", 0.15, learning.SPLIT_SEED)
    top = train.groupBy("age").count().orderBy(F.desc("count"), "age").first().age
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    base = scored.agg(F.avg((F.col("label") == float(top)).cast("double"))).first()[0]
    assert acc >= base - 0.01
    labels = {r.age for r in train.select("age").distinct().collect()}
    assert {r.prediction for r in scored.select("prediction").distinct().collect()} <= {float(a) for a in labels}


def test_linear_fit_recovers_a_planted_line(spark):
    df = spark.range(0, 400).select((F.col("id") % 20).cast("double").alias("length"),
                                    (F.col("id") % 7).cast("double").alias("width"),
                                    F.lit(1.0).alias("height"))
    df = df.withColumn("symboling", 3 * F.col("length") + 1)
    _, rows = ml.linear_regression(df, "symboling", ["length", "width", "height"], reg=0.0, l1=0.0, max_iter=50)
    coef = {r.term: r.coefficient for r in rows.collect()}
    assert abs(coef["length"] - 3) < 1e-3 and abs(coef["width"]) < 1e-3


def log_loss(rows):
    total = 0.0
    for y, p in rows:
        p = min(max(p, 1e-12), 1 - 1e-12)
        total -= y * math.log(p) + (1 - y) * math.log(1 - p)
    return total / len(rows)


def test_logistic_fits_are_no_worse_than_the_intercept(spark):
    cars = load_table(spark, data_folder("sf0.01"), "car_specs")
    for family in ("binomial", "multinomial"):
        model, rows = ml.logistic_regression(cars, learning.four_door_label(), learning.CAR_FEATURES, family=family)
        scored = model.transform(ml.assemble(cars.withColumn("_y", learning.four_door_label().cast("double")),
                                             learning.CAR_FEATURES, "_features"))
        pairs = [(r._y, float(r.probability[1])) for r in scored.select("_y", "probability").collect()]
        share = sum(y for y, _ in pairs) / len(pairs)
        assert log_loss(pairs) <= log_loss([(y, share) for y, _ in pairs]) + 1e-9
        assert rows.count() == (4 if family == "binomial" else 8)


def test_kmeans_assigns_nearest_centre(spark):
    stays = load_table(spark, data_folder("sf0.01"), "hospital_stays")
    _, clustered, centres = ml.kmeans(stays, learning.HOSPITAL_FEATURES, k=2, seed=1, max_iter=20)
    c = {}
    for r in centres.collect():
        c.setdefault(r.cluster, {})[r.dim] = r.value
    points = clustered.select(*learning.HOSPITAL_FEATURES, "cluster").collect()
    for p in points[:300]:
        d = [sum((float(p[f]) - c[k][i]) ** 2 for i, f in enumerate(learning.HOSPITAL_FEATURES)) for k in (0, 1)]
        assert p.cluster == (0 if d[0] <= d[1] else 1)
    assert {p.cluster for p in points} == {0, 1}


def test_lloyd_small_case(spark):
    points = spark.createDataFrame([([0.0],), ([2.0],), ([10.0],), ([12.0],)], "features array<double>")
    centres = ml.lloyd_kmeans(points, [[0.0], [10.0], [100.0]], tol=0.001, max_iter=100)
    assert centres == [[1.0], [11.0], [100.0]]


def test_nearest_centre_ties_go_low(spark):
    points = spark.createDataFrame([(1, [5.0]), (2, [0.0])], "encounter_id long, features array<double>")
    got = {r.encounter_id: (r.cluster, r.distance) for r in ml.assign_nearest(points, [[0.0], [10.0], [0.0]]).collect()}
    assert got == {1: (0, 25.0), 2: (0, 0.0)}


def test_per_class_metrics_small_case(spark):
    scored = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    got = {r.label: (round(r.precision, 9), round(r.recall, 9), round(r.f1, 9), r.support)
           for r in ml.per_class_metrics(ml.confusion_matrix(scored)).collect()}
    assert got == {0.0: (1.0, round(2 / 3, 9), 0.8, 3), 1.0: (0.5, 1.0, round(2 / 3, 9), 1)}


def test_lloyd_without_points_has_no_centres(spark):
    stays = load_table(spark, data_folder("sf0.001"), "hospital_stays").limit(0)
    assert learning.lloyd_centres(stays).count() == 0
