"""Association rules between the ingredients of recipes."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.operators.ingredients import counted_rows, recipe_ingredient_sets
from mise.schema import INGREDIENT, VIDEO_ID
from mise.sources.stash import stash


def ingredient_rules(
    actions: DataFrame, stop_words: DataFrame, min_support: str = "0.05", min_confidence: str = "0.5"
) -> DataFrame:
    """Rules "recipes with all of ``antecedent`` also have ``consequent``", from sets of every size.

    A rule holds in at least ``min_support`` of all recipes, and in at least
    ``min_confidence`` of those with the antecedent. Both are decimal texts,
    so that a rule exactly at a limit counts. FP-growth finds the frequent
    sets; each gives one rule per member.
    """
    pairs = stash(recipe_ingredient_sets(counted_rows(actions, stop_words)), "rule-ingredients")
    # Only ingredients that are frequent themselves occur in rules, so a recipe's basket stays
    # below 1 / min_support times the mean number of ingredients.
    recipes = pairs.select(VIDEO_ID).distinct().count()
    least = max(1, math.ceil(Fraction(min_support) * recipes))
    frequent = pairs.groupBy(INGREDIENT).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    baskets = pairs.join(frequent, INGREDIENT, "left_semi").groupBy(VIDEO_ID).agg(F.collect_list(INGREDIENT).alias("items"))
    baskets = stash(baskets, "rule-baskets")
    # Half a recipe below the limit, so that rounding in the support cannot move it.
    support = min(1.0, (least - 0.5) / max(1, baskets.count()))
    model = FPGrowth(itemsCol="items", minSupport=support).fit(baskets)
    sets = stash(model.freqItemsets.select(F.sort_array("items").alias("items"), "freq"), "frequent-sets")

    rules = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", F.col("freq").alias("recipe_count")
    )
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_antecedent"))
    singles = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("with_consequent"))
    limit = Fraction(min_confidence)
    confidence = F.col("recipe_count") / F.col("with_antecedent")
    return (
        rules.join(antecedents, "antecedent").join(singles, "consequent")
        .where(F.col("recipe_count") * limit.denominator >= F.col("with_antecedent") * limit.numerator)
        .select("antecedent", "consequent", "recipe_count", confidence.alias("confidence"),
                (confidence / (F.col("with_consequent") / F.lit(recipes))).alias("lift"))
    )
