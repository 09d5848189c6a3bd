"""Model queries on made-up recipes whose structure is known."""

from __future__ import annotations

import numpy as np
from mise.operators.ingredients import recipe_ingredient_pairs


def _families(n_families=3, per_family=12, size=8, seed=1):
    # Made-up recipes: each family draws from its own ingredients, one left out per recipe.
    rng = np.random.default_rng(seed)
    rows, missing = [], {}
    for f in range(n_families):
        pool = [f"fam{f}-item{k}" for k in range(size)]
        for r in range(per_family):
            video = f"fam{f}-rec{r:02d}"
            skip = pool[int(rng.integers(size))]
            missing[video] = skip
            t = 0
            for item in pool:
                if item != skip:
                    rows.append((video, t, t + 5, "add", item))
                    t += 10
    return rows, missing


def test_pairs_of_a_wide_recipe_come_from_several_slices(spark):
    sets = spark.range(60).selectExpr("'wide' AS video_id", "concat('i', 100 + id) AS ingredient").union(
        spark.range(3).selectExpr("'small'", "concat('i', 100 + id)"))
    pairs = recipe_ingredient_pairs(sets, slice_size=10)
    assert pairs.where("video_id = 'wide'").select("slice").distinct().count() > 3
    assert pairs.count() == pairs.distinct().count() == 60 * 59 // 2 + 3
