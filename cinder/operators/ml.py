"""Machine learning: keyed splits, MLlib fits, scoring and metrics as DataFrames, k-means.

Fits run on MLlib; only model-sized values (coefficients, centres) reach the
driver. Metrics are aggregates over a confusion matrix, which has at most
(classes x classes) rows, so scoring large tables never collects predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.functions.vectors import nearest
from cinder.session import fresh_folder, materialize


def feature_array(df: DataFrame, cols: Sequence[str], name: str = "features") -> Column:
    """``array<double>`` of the columns in order; null if any of them is null."""
    any_null = None
    for c in cols:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    packed = F.array(*[F.col(c).cast("double") for c in cols])
    return F.when(any_null, F.lit(None)).otherwise(packed).alias(name)


def assemble(df: DataFrame, cols: Sequence[str], name: str = "features") -> DataFrame:
    """Add an MLlib vector column packing ``cols``."""
    return VectorAssembler(inputCols=list(cols), outputCol=name).transform(df)


def split_bucket(key: Column, seed: int) -> Column:
    """A number in [0, 1,000,000) from the first 32 bits of ``md5('seed:key')``.

    MD5 is computed the same way by every engine, so the split can be
    reproduced outside Spark (the reference SQL does so in DuckDB).
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(1_000_000))


def split_side(key: Column, test_fraction: float, seed: int) -> Column:
    """``'test'`` or ``'train'`` from a seeded hash of ``key``.

    Depends only on the key and the seed, never on row order or partitioning,
    so every row of a key lands on the same side in every run.
    """
    bucket = split_bucket(key, seed)
    return F.when(bucket < F.lit(int(round(test_fraction * 1_000_000))), "test").otherwise("train")


def keyed_split(df: DataFrame, key: str, test_fraction: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """(train, test) halves of ``df`` by ``split_side`` of ``key``."""
    side = split_side(F.col(key), test_fraction, seed)
    return df.filter(side == "train"), df.filter(side == "test")


def _classifier(kind: str, seed: int):
    if kind == "decision_tree":
        return DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=seed)
    if kind == "naive_bayes":
        return NaiveBayes(modelType="multinomial", smoothing=1.0)
    if kind == "random_forest":
        return RandomForestClassifier(numTrees=20, maxDepth=5, seed=seed)
    raise ValueError(f"unknown classifier {kind!r}")


def fit_classifier(train: DataFrame, kind: str, label: str, features: Sequence[str],
                   seed: int = 42) -> PipelineModel:
    """Fit a multiclass classifier predicting ``label`` (any values) from ``features``.

    Labels are indexed to 0..k-1 for the fit; ``predict`` maps predictions back
    to label values, so a prediction is always a label seen in training.
    """
    indexer = StringIndexer(inputCol=label, outputCol="_label_index", stringOrderType="frequencyDesc")
    estimator = _classifier(kind, seed).setLabelCol("_label_index").setFeaturesCol("_features") \
        .setPredictionCol("_prediction_index")
    stages = [indexer, VectorAssembler(inputCols=list(features), outputCol="_features"), estimator]
    fitted = Pipeline(stages=stages).fit(train)
    labels = fitted.stages[0].labels
    back = IndexToString(inputCol="_prediction_index", outputCol="_prediction_label", labels=labels)
    return PipelineModel(stages=fitted.stages + [back])


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str], label: str) -> DataFrame:
    """``*keep, label, prediction`` for every row of ``df``; the label as double."""
    scored = model.transform(df)
    return scored.select(*keep, F.col(label).cast("double").alias("label"),
                         F.col("_prediction_label").cast("double").alias("prediction"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``label, prediction, n``: rows per true and predicted class, true labels first."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("n"))


def per_class_metrics(cm: DataFrame) -> DataFrame:
    """``label, precision, recall, f1, support`` for every class that occurs as a label."""
    actual = cm.groupBy(F.col("label").alias("c")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"))
    predicted = cm.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("predicted"))
    per = actual.join(predicted, "c", "left").fillna(0, ["predicted"])
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.select(F.col("c").alias("label"), p.alias("precision"), r.alias("recall"), "support")
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return per.select("label", "precision", "recall", f1.alias("f1"), "support")


def metrics_from_confusion(cm: DataFrame) -> DataFrame:
    """One row: accuracy, weighted precision, recall and F1 over the label classes.

    Per class c: precision = correct c / predicted c, recall = correct c /
    actual c, F1 their harmonic mean; an empty denominator gives 0. Weights
    are the share of rows whose label is c.
    """
    actual = cm.groupBy(F.col("label").alias("c")).agg(
        F.sum("n").alias("actual"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"))
    predicted = cm.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("predicted"))
    per = actual.join(predicted, "c", "left").fillna(0, ["predicted"])
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    r = F.when(F.col("actual") > 0, F.col("tp") / F.col("actual")).otherwise(0.0)
    per = per.select("actual", "tp", p.alias("p"), r.alias("r"))
    f1 = F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    total = F.sum("actual").cast("double")
    return per.agg(
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("actual") * F.col("p")) / total).alias("weighted_precision"),
        (F.sum(F.col("actual") * F.col("r")) / total).alias("weighted_recall"),
        (F.sum(F.col("actual") * f1) / total).alias("weighted_f1"))


def classification_report(scored: DataFrame, title: str = "", output: str | None = None) -> dict:
    """Save the confusion matrix and the measures of every class, and return the overall ones.

    ``output`` (a new folder under the shared one if not given) gets the
    Parquet tables ``confusion`` and ``classes``. The console shows the first
    rows of both. The scored rows are read once.
    """
    spark = scored.sparkSession
    output = output or fresh_folder(spark, "classification")
    confusion_matrix(scored).write.parquet(f"{output}/confusion")
    cm = spark.read.parquet(f"{output}/confusion")
    per_class_metrics(cm).write.parquet(f"{output}/classes")
    row = metrics_from_confusion(cm).first()
    report = row.asDict() if row else {}
    print(f"== {title} weighted F1 {report.get('weighted_f1')}")
    print(f"== {title} precision {report.get('weighted_precision')} recall {report.get('weighted_recall')} "
          f"accuracy {report.get('accuracy')}")
    print(f"== {title} first 20 rows; all are in {output}")
    cm.orderBy("label", "prediction").show(20, truncate=False)
    spark.read.parquet(f"{output}/classes").orderBy("label").show(20, truncate=False)
    return report | {"output": output}


def _coefficient_rows(spark: SparkSession, names: Sequence[str], coefficients, intercept) -> DataFrame:
    rows = [(n, float(c)) for n, c in zip(names, coefficients)] + [("intercept", float(intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def linear_regression(df: DataFrame, label: str, features: Sequence[str], max_iter: int = 10,
                      reg: float = 0.3, l1: float = 0.8):
    """Elastic-net least squares. Returns ``(model, term/coefficient rows)``."""
    data = assemble(df.withColumn("_y", F.col(label).cast("double")), features, "_features")
    model = LinearRegression(featuresCol="_features", labelCol="_y", maxIter=max_iter, regParam=reg,
                             elasticNetParam=l1).fit(data)
    return model, _coefficient_rows(df.sparkSession, features, model.coefficients, model.intercept)


def regression_report(model, output: str | None = None) -> dict:
    """Print and return iterations, objective history, RMSE and R squared on the training rows.

    The residuals of all rows are saved as Parquet in ``output``, a new folder
    under the shared one if not given.
    """
    s = model.summary
    output = output or fresh_folder(s.residuals.sparkSession, "residuals")
    s.residuals.write.parquet(output)
    report = {"iterations": s.totalIterations, "objective_history": list(s.objectiveHistory),
              "rmse": s.rootMeanSquaredError, "r2": s.r2}
    print(f"== regression {report}")
    print(f"== first 10 residuals; all are in {output}")
    s.residuals.show(10)
    return report | {"output": output}


def logistic_regression(df: DataFrame, label: Column, features: Sequence[str], family: str = "binomial",
                        max_iter: int = 10, reg: float = 0.3, l1: float = 0.8):
    """Elastic-net logistic regression of a 0/1 ``label``. Returns ``(model, coefficient rows)``.

    Binomial rows are ``term, coefficient``; multinomial rows ``class, term, coefficient``.
    """
    data = assemble(df.withColumn("_y", label.cast("double")), features, "_features")
    model = LogisticRegression(featuresCol="_features", labelCol="_y", maxIter=max_iter, regParam=reg,
                               elasticNetParam=l1, family=family).fit(data)
    spark = df.sparkSession
    if family == "binomial":
        return model, _coefficient_rows(spark, features, model.coefficients, model.intercept)
    matrix = model.coefficientMatrix.toArray()
    rows = []
    for k, (coefs, b) in enumerate(zip(matrix, model.interceptVector.toArray())):
        rows += [(k, n, float(c)) for n, c in zip(features, coefs)] + [(k, "intercept", float(b))]
    return model, spark.createDataFrame(rows, "class int, term string, coefficient double")


def tuned_logistic_regression(train: DataFrame, label: str, texts: Sequence[str], numbers: Sequence[str], fold: str, folds: int,
                              regularisations: Sequence[float]) -> tuple[PipelineModel, dict[float, float]]:
    """Fit a binary logistic regression on text and number columns, with the regularisation that cross-validates best.

    ``fold`` numbers each row's fold from 0. Returns the fitted model, whose
    probabilities are in ``_probability``, and the mean area under the curve of
    each regularisation. Texts not seen in a fit share a place of their own.
    """
    places = [f"_{name}_place" for name in texts]
    flags = [f"_{name}_flags" for name in texts]
    regression = LogisticRegression(featuresCol="_features", labelCol=label, probabilityCol="_probability",
                                    rawPredictionCol="_margin", predictionCol="_prediction", maxIter=50)
    encoder = Pipeline(stages=[
        StringIndexer(inputCols=list(texts), outputCols=places, handleInvalid="keep"),
        OneHotEncoder(inputCols=places, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=[*flags, *numbers], outputCol="_features")]).fit(train)
    grid = ParamGridBuilder().addGrid(regression.regParam, list(regularisations)).build()
    chosen = CrossValidator(estimator=regression, estimatorParamMaps=grid, numFolds=folds, foldCol=fold, parallelism=len(regularisations),
                            evaluator=BinaryClassificationEvaluator(rawPredictionCol="_margin", labelCol=label)).fit(
                                materialize(encoder.transform(train).select("_features", label, fold)))
    return PipelineModel(stages=[*encoder.stages, chosen.bestModel]), dict(zip(regularisations, chosen.avgMetrics, strict=True))


def kmeans(df: DataFrame, features: Sequence[str], k: int = 2, seed: int = 1, max_iter: int = 20):
    """MLlib k-means (k-means|| start). Returns ``(model, df with cluster, centre rows)``."""
    data = assemble(df, features, "_features")
    model = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter,
                   initMode="k-means||").fit(data)
    spark = df.sparkSession
    centres = spark.createDataFrame(
        [(i, d, float(v)) for i, c in enumerate(model.clusterCenters()) for d, v in enumerate(c)],
        "cluster int, dim int, value double")
    return model, model.transform(data).drop("_features"), centres


def first_distinct_points(points: DataFrame, key: str, k: int, features: str = "features") -> list[list[float]]:
    """The first ``k`` distinct vectors in ascending ``key`` order (k x dims values)."""
    firsts = points.filter(F.col(features).isNotNull()).groupBy(features).agg(F.min(key).alias("_first"))
    rows = firsts.orderBy("_first").limit(k).collect()
    return [list(r[features]) for r in rows]


def assign_nearest(points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Add ``cluster`` and ``distance`` (squared Euclidean) of the nearest centre, ties to the lower index."""
    best = points.select("*", nearest(features, centers).alias("_best"))
    return best.select(*[F.col(c) for c in points.columns], F.col("_best.cluster").cast("int").alias("cluster"),
                       F.col("_best.distance").alias("distance"))


def lloyd_kmeans(points: DataFrame, centers: Sequence[Sequence[float]], tol: float = 0.001,
                 max_iter: int = 100, features: str = "features") -> list[list[float]]:
    """Lloyd's algorithm from given centres until the summed squared movement is at most ``tol``.

    Each round is one distributed aggregate (sum and count per cluster and
    dimension, combined before the shuffle); a centre without points stays.
    Equal vectors are merged first and count by their number.
    """
    from pyspark import StorageLevel

    if not centers:
        return []
    dims = len(centers[0])
    data = (points.filter(F.col(features).isNotNull()).groupBy(features).agg(F.count(F.lit(1)).alias("_w"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    current = [list(map(float, c)) for c in centers]
    try:
        for _ in range(max_iter):
            assigned = assign_nearest(data, current, features)
            sums = assigned.groupBy("cluster").agg(
                F.sum("_w").alias("_n"), *[F.sum(F.col(features)[d] * F.col("_w")).alias(f"_s{d}") for d in range(dims)])
            moved = [list(c) for c in current]
            for row in sums.collect():
                moved[row["cluster"]] = [row[f"_s{d}"] / row["_n"] for d in range(dims)]
            shift = sum(sum((a - b) ** 2 for a, b in zip(old, new)) for old, new in zip(current, moved))
            current = moved
            if shift <= tol:
                break
    finally:
        data.unpersist()
    return current


def centre_rows(spark: SparkSession, centers: Sequence[Sequence[float]]) -> DataFrame:
    """``cluster, dim, value`` rows for a list of centres."""
    return spark.createDataFrame([(i, d, float(v)) for i, c in enumerate(centers) for d, v in enumerate(c)],
                                 "cluster int, dim int, value double")

