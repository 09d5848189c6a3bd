"""Estimates within their error bounds; regression, graph and similarity against brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from mise.plans import analytics as a
from mise.schema import ACTION_SCHEMA
from tests import brute
from tests.helpers import duck, sql_rows


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _rank_ok(values, estimate, q, slack):
    """Whether ``estimate`` occurs in ``values`` at a rank within ``slack`` of q * n."""
    values = sorted(values)
    n = len(values)
    if estimate not in values:
        return False
    lo = values.index(estimate) + 1
    hi = n - values[::-1].index(estimate)
    target = q * n
    return lo - slack - 1 <= target <= hi + slack


def test_distinct_recipe_estimates(spark, tables):
    exact = {r[0]: r[2] for r in sql_rows(duck(tables), a.INGREDIENT_STATS_SQL)}
    est = {r.ingredient: (r.use_count, r.approx_recipe_count)
           for r in a.approx_distinct_recipes_per_ingredient(spark, tables).collect()}
    assert set(est) == set(exact)
    close = 0
    for name, (_, guess) in est.items():
        true = exact[name]
        assert guess >= 0
        assert abs(guess - true) <= max(0.15 * true, 2 if true < 20 else 0)
        close += abs(guess - true) <= 0.05 * true
    assert close >= 0.95 * len(est)


def test_length_quantiles(spark, tables):
    acts = brute.read(tables, "recipe_actions")
    timed = acts[acts.start_time.notna() & acts.end_time.notna() & (acts.end_time >= acts.start_time)]
    lengths = (timed.end_time - timed.start_time).astype("int64")
    groups = {k: list(v) for k, v in lengths.groupby(timed.action.fillna("<null action>")).__iter__()}
    for row in a.approx_action_length_quantiles(spark, tables).collect():
        values = groups["<null action>" if row.action is None else row.action]
        assert row.rows == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, est, q, 0.01 * len(values))


def test_span_percentiles(spark, tables):
    spans = [r[3] for r in sql_rows(duck(tables), a.RECIPE_SPANS_SQL) if r[3] is not None]
    row = a.approx_recipe_span_percentiles(spark, tables).first()
    assert row.n == len(spans)
    for q, est in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
        assert _rank_ok(spans, est, q, 0.005 * len(spans))


def test_heavy_ingredients(spark, tables):
    stats = sql_rows(duck(tables), a.INGREDIENT_STATS_SQL)
    total = sum(r[1] for r in stats)
    got = {r.ingredient: r.approx_use_count for r in a.approx_heavy_ingredients(spark, tables).collect()}
    for name, uses, _ in stats:
        if uses >= 0.01 * total:
            assert name in got
        if uses < 0.005 * total:
            assert name not in got
        if name in got:
            assert abs(got[name] - uses) <= 0.005 * total


def test_regression_matches_least_squares(spark, tables):
    acts = brute.read(tables, "recipe_actions")
    acts = acts[acts.video_id.notna()]
    g = acts.groupby("video_id").agg(s=("start_time", "min"), e=("end_time", "max"),
                                     x1=("video_id", "size"), x2=("ingredient", "nunique"))
    g = g[(g.e - g.s).notna()]
    X = np.column_stack([np.ones(len(g)), g.x1, g.x2])
    y = (g.e - g.s).astype(float).values
    coef, *_ = np.linalg.lstsq(X, y, rcond=None)
    r2 = 1 - ((y - X @ coef) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    row = a.recipe_length_regression(spark, tables).first()
    assert row.n == len(g)
    for got, want in zip([row.intercept, row.coef_rows, row.coef_ingredients, row.r2], [*coef, r2]):
        assert math.isclose(got, want, rel_tol=1e-6, abs_tol=1e-6)


def test_regression_singular_is_null(spark):
    # Every recipe has as many rows as distinct ingredients: the two inputs are collinear.
    rows = [(f"v{i}", 0, 10 * i, "add", f"x{j}") for i in range(1, 6) for j in range(i)]
    from mise.operators.approx import recipe_length_regression
    row = recipe_length_regression(spark.createDataFrame(rows, ACTION_SCHEMA)).first()
    assert row.n == 5 and row.coef_rows is None and row.r2 is None


def _pairs(tables, min_recipes):
    sql = a.INGREDIENT_PAIR_COUNTS_SQL.replace(">= 2", f">= {min_recipes}")
    return sql_rows(duck(tables), sql)


def test_communities_match_union_find(spark, tables):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y, _ in _pairs(tables, 3):
        parent[find(x)] = find(y)
    members = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    expected = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r.ingredient: (r.component, r.component_size)
           for r in a.ingredient_communities(spark, tables).collect()}
    assert got == expected


def test_pagerank_solves_the_linear_system(spark, tables):
    edges = _pairs(tables, 2)
    names = sorted({x for e in edges for x in e[:2]})
    index = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for x, y, c in edges:
        w[index[x], index[y]] = w[index[y], index[x]] = c
    m = (w / w.sum(axis=1, keepdims=True)).T
    n = len(names)
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r.ingredient: r.score for r in a.ingredient_pagerank(spark, tables).collect()}
    assert set(got) == set(names)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for name, score in got.items():
        assert score > 0 and abs(score - exact[index[name]]) <= 1e-4 * exact[index[name]]


def _check_pairs(found, sets):
    truth = {}
    for x, y in itertools.combinations(sorted(sets), 2):
        inter = len(sets[x] & sets[y])
        if inter:
            truth[(x, y)] = inter / len(sets[x] | sets[y])
    for (x, y), est in found.items():
        assert truth[(x, y)] >= 0.5 and abs(est - truth[(x, y)]) <= 0.1
    strong = [p for p, j in truth.items() if j >= 0.8]
    assert sum(p in found for p in strong) >= 0.9 * len(strong)


def test_similar_pairs_on_the_tables(spark, tables):
    acts = brute.read(tables, "recipe_actions")
    acts = acts[acts.video_id.notna() & acts.ingredient.notna()]
    sets = {v: set(g) for v, g in acts.groupby("video_id").ingredient}
    found = {(r.video_a, r.video_b): r.estimated_similarity
             for r in a.approx_similar_recipe_pairs(spark, tables).collect()}
    _check_pairs(found, sets)
