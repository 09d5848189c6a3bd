"""Estimates for logs too large for exact answers, and a least-squares fit.

Each estimate is a built-in mergeable sketch, combined map-side like any
other aggregate: HyperLogLog++ for distinct counts (``approx_count_distinct``)
and the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.operators.ingredients import counted_rows
from mise.operators.intervals import recipe_spans
from mise.schema import ACTION, END_TIME, INGREDIENT, START_TIME, VIDEO_ID
from mise.sources.stash import stash

# Relative standard deviation asked of HyperLogLog++ for recipe counts.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_recipes_per_ingredient(actions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Ingredient statistics with the distinct recipe count estimated by HyperLogLog++."""
    return counted_rows(actions, stop_words).groupBy(INGREDIENT).agg(
        F.count(F.lit(1)).alias("use_count"),
        F.approx_count_distinct(VIDEO_ID, DISTINCT_RSD).alias("approx_recipe_count"),
    )


def approx_action_length_quantiles(actions: DataFrame) -> DataFrame:
    """Per action verb: timed rows and the estimated median, 90th and 99th percentile length."""
    timed = actions.where(
        F.col(START_TIME).isNotNull() & F.col(END_TIME).isNotNull()
        & (F.col(END_TIME) >= F.col(START_TIME))
    ).select(ACTION, (F.col(END_TIME) - F.col(START_TIME)).alias("length"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return timed.groupBy(ACTION).agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        ACTION, "rows",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_heavy_ingredients(
    actions: DataFrame, stop_words: DataFrame, share: float = 0.01
) -> DataFrame:
    """Ingredients making up at least ``share`` of all counted uses.

    Uses are counted per ingredient in one pass, combined map-side, so memory
    per task is bounded by the ingredients it sees. The counts (one row per
    ingredient) are written once, and the total comes from them through a
    scalar subquery. The counts are exact, which is within any allowed error.
    """
    uses = stash(counted_rows(actions, stop_words).groupBy(INGREDIENT).agg(
        F.count(F.lit(1)).alias("approx_use_count")
    ), "ingredient-uses")
    total = uses.agg(F.sum("approx_use_count")).scalar()
    return uses.where(F.col("approx_use_count") >= F.lit(share) * total)


def approx_recipe_span_percentiles(actions: DataFrame) -> DataFrame:
    """Quartiles and 95th percentile of recipe spans (NULL when there are none)."""
    spans = recipe_spans(actions).where(F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    return spans.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])]
    )


def recipe_length_regression(actions: DataFrame) -> DataFrame:
    """Least-squares fit of a recipe's span on its rows and distinct ingredients.

    One observation per non-NULL video with a span. The normal equations are
    built from population (co)variances, which Spark merges in a numerically
    stable way, and solved in closed form; a singular system or fewer than
    three observations gives NULL coefficients.
    """
    per_video = actions.where(F.col(VIDEO_ID).isNotNull()).groupBy(VIDEO_ID).agg(
        (F.max(END_TIME) - F.min(START_TIME)).cast("double").alias("y"),
        F.count(F.lit(1)).cast("double").alias("x1"),
        F.count_distinct(INGREDIENT).cast("double").alias("x2"),
    ).where(F.col("y").isNotNull())
    m = per_video.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("s11"), F.var_pop("x2").alias("s22"), F.var_pop("y").alias("syy"),
        F.covar_pop("x1", "x2").alias("s12"), F.covar_pop("x1", "y").alias("s1y"),
        F.covar_pop("x2", "y").alias("s2y"),
    )
    c = F.col
    det = c("s11") * c("s22") - c("s12") * c("s12")
    solvable = (c("n") >= 3) & (det > 1e-9 * c("s11") * c("s22")) & (c("s11") > 0) & (c("s22") > 0)
    b1 = (c("s1y") * c("s22") - c("s2y") * c("s12")) / det
    b2 = (c("s2y") * c("s11") - c("s1y") * c("s12")) / det
    fitted = m.select(
        "n", "my", "m1", "m2", "syy", "s1y", "s2y",
        F.when(solvable, b1).alias("b1"), F.when(solvable, b2).alias("b2"),
    )
    residual = c("syy") - c("b1") * c("s1y") - c("b2") * c("s2y")
    return fitted.select(
        "n",
        (c("my") - c("b1") * c("m1") - c("b2") * c("m2")).alias("intercept"),
        c("b1").alias("coef_rows"),
        c("b2").alias("coef_ingredients"),
        F.when(c("syy") > 0, 1 - residual / c("syy")).alias("r2"),
    )
