"""The ingredient co-use graph: communities and PageRank.

Vertices are ingredients, edges join ingredients added together in at least
``min_recipes`` recipes (see
:func:`~mise.operators.ingredients.ingredient_pair_counts`). Both algorithms
iterate DataFrame joins and aggregations; the working table is written to the
session's checkpoint folder every round or few rounds, so lineage stays short
and a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.operators.ingredients import ingredient_pair_counts
from mise.sources.stash import stash


def _directed(edges: DataFrame) -> DataFrame:
    """Both directions of each undirected edge (src, dst, weight)."""
    forward = edges.select(F.col("ingredient_a").alias("src"), F.col("ingredient_b").alias("dst"),
                           F.col("recipe_count").alias("weight"))
    backward = edges.select(F.col("ingredient_b").alias("src"), F.col("ingredient_a").alias("dst"),
                            F.col("recipe_count").alias("weight"))
    return forward.unionByName(backward)


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every vertex with the least vertex of its connected component.

    Each round takes the least label among a vertex and its neighbours, then
    jumps each label to its own label (pointer jumping), which halves path
    lengths, so rounds grow with the logarithm of the diameter. It stops when
    a round changes no label. The label table (one row per vertex) is
    checkpointed every round.
    """
    links = edges.select("src", "dst")
    labels = links.groupBy(F.col("src").alias("v")).agg(F.min("dst").alias("nearest")).select(
        "v", F.least("v", "nearest").alias("label")
    )
    labels = stash(labels, "labels")
    while True:
        offered = links.join(labels.withColumnRenamed("v", "src"), "src").select(
            F.col("dst").alias("v"), "label"
        )
        hooked = labels.unionByName(offered).groupBy("v").agg(F.min("label").alias("label"))
        jumped = hooked.alias("h").join(
            hooked.select(F.col("v").alias("label"), F.col("label").alias("root")), "label", "left"
        ).select("v", F.least(F.col("label"), F.coalesce("root", "label")).alias("label"))
        jumped = stash(jumped, "labels")
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "v").where(
            F.col("label") != F.col("old")
        )
        labels = jumped
        if changed.isEmpty():
            return labels


def ingredient_communities(actions: DataFrame, stop_words: DataFrame, min_recipes: int = 3) -> DataFrame:
    """Ingredients grouped into connected communities of ones often added together."""
    edges = _directed(ingredient_pair_counts(actions, stop_words, min_recipes))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("ingredient"), F.col("label").alias("component"), "component_size"
    )


def weighted_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, check_every: int = 5,
) -> DataFrame:
    """PageRank of an undirected weighted graph given as directed (src, dst, weight) pairs.

    score(v) = (1 - damping) / n + damping * sum over u of score(u) * w(u, v) / W(u),
    iterated from the uniform vector until no score changes by more than
    ``tolerance`` of itself in ``check_every`` rounds. Every vertex has an edge, so no rank leaks.
    """
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    moves = stash(edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("total")).alias("p")
    ), "moves")
    vertices = moves.select(F.col("src").alias("v")).distinct()
    # The vertex count is one number for the driver.
    n = vertices.count()
    if n == 0:
        return vertices.select("v", F.lit(None).cast("double").alias("score"))
    scores = vertices.select("v", F.lit(1.0 / n).alias("score"))
    checked = scores
    for round_no in count(1):
        received = moves.join(scores.withColumnRenamed("v", "src"), "src").groupBy(
            F.col("dst").alias("v")
        ).agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        updated = received.select("v", ((1 - damping) / n + damping * F.col("inflow")).alias("score"))
        if round_no % check_every == 0:
            updated = stash(updated, "scores")
            change = updated.join(checked.withColumnRenamed("score", "old"), "v").agg(
                F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))
            ).first()[0]
            scores = checked = updated
            if change is not None and change < tolerance:
                break
        else:
            scores = updated
    return scores


def ingredient_pagerank(actions: DataFrame, stop_words: DataFrame, min_recipes: int = 2) -> DataFrame:
    """Ingredients ranked by weighted PageRank in the graph of ingredients added together."""
    edges = _directed(ingredient_pair_counts(actions, stop_words, min_recipes))
    return weighted_pagerank(edges).select(F.col("v").alias("ingredient"), "score")
