"""Ratings from paired results, as the solution of a sparse least-squares problem."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.session import materialize

# Ratings are this close to the exact solution, or closer.
PRECISION = 1e-6


def ratings_from_margins(results: DataFrame, mean: float, precision: float = PRECISION) -> DataFrame:
    """``id, n, rating`` from ``a, b, margin``: by how much ``a`` beat ``b``, one row for each meeting.

    The ratings minimise the sum of (margin - (rating a - rating b)) squared
    over all meetings plus the sum of (rating - ``mean``) squared over all ids.
    Meetings of an id with itself must be left out before.

    The problem is solved by conjugate gradients, scaled by the number of
    meetings. Each step is a join of pairs with ratings and a sum for each id.
    The smallest eigenvalue is at least 1, so no rating is further from the
    solution than the length of what is left unexplained, which ends the steps.
    """
    both = results.select(F.col("a").alias("id"), F.col("b").alias("other"), "margin").unionByName(
        results.select(F.col("b").alias("id"), F.col("a").alias("other"), (-F.col("margin")).alias("margin")))
    pairs = materialize(both.groupBy("id", "other").agg(F.count(F.lit(1)).alias("n"), F.sum("margin").alias("margin")))
    state = materialize(pairs.groupBy("id").agg(F.sum("n").alias("n"), F.sum("margin").cast("double").alias("rest")).select(
        "id", "n", F.lit(0.0).alias("x"), "rest", (F.col("rest") / (F.col("n") + 1)).alias("step")))
    scaled = F.sum(F.col("rest") * F.col("rest") / (F.col("n") + 1))
    left = state.agg(scaled.alias("scaled"), F.sum(F.col("rest") * F.col("rest")).alias("size")).first()
    while left.size and left.size > precision**2:
        pulls = (pairs.select("id", "other", F.col("n").alias("_n"))
                 .join(state.select(F.col("id").alias("other"), F.col("step").alias("_step")), "other")
                 .groupBy("id").agg(F.sum(F.col("_n") * F.col("_step")).alias("_pull")))
        state = materialize(state.join(pulls, "id").select(
            "id", "n", "x", "rest", "step", ((F.col("n") + 1) * F.col("step") - F.col("_pull")).alias("change")))
        length = left.scaled / state.agg(F.sum(F.col("step") * F.col("change")).alias("v")).first().v
        state = state.withColumns({"x": F.col("x") + length * F.col("step"), "rest": F.col("rest") - length * F.col("change")})
        before, left = left, state.agg(scaled.alias("scaled"), F.sum(F.col("rest") * F.col("rest")).alias("size")).first()
        turned = F.col("rest") / (F.col("n") + 1) + left.scaled / before.scaled * F.col("step")
        state = state.select("id", "n", "x", "rest", turned.alias("step"))
    return state.select("id", "n", (F.col("x") + mean).alias("rating"))
