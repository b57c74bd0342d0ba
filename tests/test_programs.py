"""End-to-end programs checked against their parts, and fits against direct implementations."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from cinder.operators import ml
from cinder.plans import cup, learning, stations
from cinder.sources.tables import load_table
from tests.conftest import as_bag, data_folder


def export(spark, folder: str, table: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="cinder-export-"), table)
    (load_table(spark, folder, table).write.option("header", "true").option("escape", '"')
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
    return path


def lloyd_numpy(points: np.ndarray, centres: np.ndarray, tol: float, max_iter: int) -> np.ndarray:
    current = centres.copy()
    for _ in range(max_iter):
        d = ((points[:, None, :] - current[None, :, :]) ** 2).sum(axis=2)
        nearest = d.argmin(axis=1)
        moved = current.copy()
        for k in range(len(current)):
            members = points[nearest == k]
            if len(members):
                moved[k] = members.mean(axis=0)
        shift = ((moved - current) ** 2).sum()
        current = moved
        if shift <= tol:
            break
    return current


def test_lloyd_matches_numpy_on_hospital_stays(spark):
    stays = load_table(spark, data_folder("sf0.01"), "hospital_stays")
    got = learning.lloyd_centres(stays).collect()
    points = learning.hospital_vectors(stays).orderBy("encounter_id").collect()
    matrix = np.array([p.features for p in points], dtype=float)
    start, seen = [], set()
    for row in matrix:
        key = tuple(row)
        if key not in seen:
            seen.add(key)
            start.append(row)
        if len(start) == 10:
            break
    want = lloyd_numpy(matrix, np.array(start), 0.001, 100)
    table = np.zeros_like(want)
    for r in got:
        table[r.cluster, r.dim] = r.value
    assert np.allclose(table, want, atol=1e-6)


def test_forest_and_bayes_predict_training_ages(spark):
    people = load_table(spark, data_folder("sf0.01"), "census_people")
    for kind, share in (("random_forest", 0.40), ("naive_bayes", 0.15)):
        scored = learning.age_classifier(people, kind, share, report=False)
        train, test = ml.keyed_split(people, "person_id", share, learning.SPLIT_SEED)
        assert scored.count() == test.count()
        ages = {float(r.age) for r in train.select("age").distinct().collect()}
        assert {r.prediction for r in scored.select("prediction").distinct().collect()} <= ages
        if kind == "random_forest":
            top = train.groupBy("age").count().orderBy(F.desc("count"), "age").first().age
            acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
            base = scored.agg(F.avg((F.col("label") == float(top)).cast("double"))).first()[0]
            assert acc >= base - 0.01


def test_graph_analysis_equals_its_parts(spark):
    folder = data_folder("sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="cinder-analysis-"), "graph")
    whole = stations.analyse_station_graph(spark, export(spark, folder, "stations"), export(spark, folder, "trips"), out)
    got = {r.id: (r.triangles, round(r.rank, 9), r.label) for r in whole.collect()}
    tri = {r.id: r.triangles for r in stations.triangle_query(spark, folder).collect()}
    rank = {r.id: round(r.rank, 9) for r in stations.station_pagerank(spark, folder).collect()}
    label = {r.id: r.label for r in stations.station_label_propagation(spark, folder).collect()}
    assert got == {k: (tri[k], rank[k], label[k]) for k in tri}
    hops = spark.read.parquet(f"{out}/landmark_hops")
    assert as_bag(hops.collect()) == as_bag(stations.landmark_hops(spark, folder).collect())
    assert spark.read.csv(f"{out}/vertices").count() == len(tri)


def test_report_counts_match_the_queries(spark):
    folder = data_folder("sf0.01")
    counts = {r.report: r.rows for r in cup.report_from_exports(
        spark, export(spark, folder, "cup_editions"), export(spark, folder, "cup_matches"),
        export(spark, folder, "cup_squads"), show_rows=0).collect()}
    assert counts["matches_per_city"] == cup.matches_per_city_query(spark, folder).count()
    assert counts["goalkeepers"] == cup.goalkeepers_query(spark, folder).count()
    assert counts["home_team_stages"] == cup.home_team_stages_query(spark, folder).count()
    assert counts["most_matches"] == cup.most_matches_query(spark, folder).count()
    assert len(counts) == 20


def test_fits_from_exports_equal_fits_from_tables(spark):
    folder = data_folder("sf0.001")
    cars = load_table(spark, folder, "car_specs")
    found = learning.regression_from_export(spark, export(spark, folder, "car_specs")).collect()
    assert np.allclose([r.coefficient for r in found], [r.coefficient for r in learning.car_regression(cars, report=False).collect()])
    people = load_table(spark, folder, "census_people")
    ages = {r.age for r in people.select("age").distinct().collect()}
    scored = learning.tree_from_export(spark, export(spark, folder, "census_people")).collect()
    held_out = learning.census_sides(people).filter("side = 'test'").join(people, "person_id").count()
    assert len(scored) == held_out and all(r.label in ages and r.prediction in ages for r in scored)
    stays = load_table(spark, folder, "hospital_stays")
    clustered = learning.kmeans_from_export(spark, export(spark, folder, "hospital_stays")).collect()
    assert {r.encounter_id for r in clustered} == {r.encounter_id for r in stays.collect()}
    assert {r.cluster for r in clustered} == {0, 1}


def test_regression_report_saves_every_residual(spark, tmp_path):
    rows = [(float(x), 3.0 * x + 1 + (x % 2)) for x in range(200)]
    model, _ = ml.linear_regression(spark.createDataFrame(rows, "x double, y double"), "y", ["x"], reg=0.0)
    report = ml.regression_report(model, str(tmp_path / "residuals"))
    saved = [r.residuals for r in spark.read.parquet(report["output"]).collect()]
    assert len(saved) == 200
    assert np.isclose(report["rmse"], np.sqrt(np.mean(np.square(saved))))
    assert report["r2"] > 0.99


def test_income_model_keeps_unseen_answers_and_beats_the_commoner_label(spark):
    people = load_table(spark, data_folder("sf0.01"), "census_people")
    held_out = learning.census_sides(people).filter("side = 'test'").select("person_id")
    strange = people.join(held_out.limit(3), "person_id", "left_semi").select("person_id")
    # Made up for the test: an occupation that only held-out people have, and a missing number.
    changed = people.join(strange.withColumn("_new", F.lit(True)), "person_id", "left").withColumns({
        "occupation": F.when(F.col("_new"), "Lighthouse-keeper").otherwise(F.col("occupation")),
        "hours_per_week": F.when(F.col("_new").isNull(), F.col("hours_per_week"))}).drop("_new")
    found = learning.income_model(changed).collect()
    assert {r.person_id for r in found} == {r.person_id for r in held_out.collect()}
    assert len(found) == held_out.count()
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in found)
    share = sum(r.label for r in found) / len(found)
    assert sum(r.label == r.prediction for r in found) / len(found) > max(share, 1 - share) + 0.05
