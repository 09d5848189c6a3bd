"""Suggestions for searched terms that name no ingredient.

Two texts at most ``k`` edits apart share a piece: cut one of them into k + 1
pieces, and at least one piece stands untouched in the other, at most k places
away. So close texts meet in an equality join on pieces, and only texts that
share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.operators.ingredients import normal_form
from mise.operators.ranking import top_k_per_group
from mise.operators.search import request_terms
from mise.schema import INGREDIENT


def _piece_start(length: Column, piece: Column, pieces: int) -> Column:
    return F.floor(length * piece / pieces).cast("int")


def close_texts(left: DataFrame, right: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of ``left`` and ``right`` texts at most ``max_edits`` code points apart, with their ``distance``.

    Both sides hold distinct texts, in a column of the side's name.
    """
    pieces = max_edits + 1
    number = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("piece")

    cut = right.select("right", F.length("right").alias("length"), number)
    start = _piece_start(F.col("length"), F.col("piece"), pieces)
    end = _piece_start(F.col("length"), F.col("piece") + 1, pieces)
    cut = cut.select("right", "length", "piece", F.substr("right", start + 1, end - start).alias("text"))

    shifts = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    places = left.select("left", F.explode(F.transform(shifts, lambda d: F.length("left") + d)).alias("length"))
    places = places.where("length >= 0").select("left", "length", number)
    places = places.select("*", F.explode(shifts).alias("shift"))
    size = _piece_start(F.col("length"), F.col("piece") + 1, pieces) - start
    at = start + F.col("shift")
    places = places.where((at >= 0) & (at + size <= F.length("left"))).select(
        "left", "length", "piece", F.substr("left", at + 1, size).alias("text")
    ).distinct()

    pairs = places.join(cut, ["length", "piece", "text"]).select("left", "right").distinct()
    return pairs.withColumn("distance", F.levenshtein("left", "right")).where(F.col("distance") <= max_edits)


def term_suggestions(requests: DataFrame, actions: DataFrame, k: int = 3, max_edits: int = 2) -> DataFrame:
    """For every searched term that equals no ingredient, up to ``k`` close ones.

    Ingredients are grouped by normal form and compared with the term's. The
    closest groups come first, then those with the most rows; each is named by
    its most frequent spelling. ``requests`` counts the searches with the term.
    """
    texts = actions.where(F.col(INGREDIENT).isNotNull()).groupBy(INGREDIENT).agg(F.count(F.lit(1)).alias("rows"))
    groups = texts.withColumn("right", normal_form(F.col(INGREDIENT))).groupBy("right").agg(
        F.sum("rows").alias("rows"), F.min(F.struct(-F.col("rows"), INGREDIENT))[INGREDIENT].alias("suggestion")
    )
    terms = request_terms(requests).groupBy("term").agg(F.count_distinct("request_id").alias("requests"))
    unknown = terms.join(texts.select(F.col(INGREDIENT).alias("term")), "term", "left_anti")
    unknown = unknown.withColumn("left", normal_form(F.col("term"))).where(F.col("left") != "")
    found = (
        close_texts(unknown.select("left").distinct(), groups.select("right"), max_edits)
        .join(unknown, "left").join(groups, "right")
    )
    order = [F.col("distance").asc(), F.col("rows").desc(), F.col("suggestion").asc()]
    return top_k_per_group(found, ["term"], order, k).select("term", "rank", "suggestion", "distance", "requests")
