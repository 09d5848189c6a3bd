"""Spelling variants against a plain-Python grouping, plus hand-made odd texts."""

from __future__ import annotations

import unicodedata

import pytest

from mise.operators.ingredients import ingredient_spelling_variants
from mise.plans import analytics as a
from mise.schema import ACTION_SCHEMA
from tests import brute
from tests.helpers import assert_same_rows, spark_rows


def _normal(text: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", text).split()).casefold()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_plain_grouping(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    texts = brute.read(tables, "recipe_actions").ingredient.dropna()
    groups = {}
    for text in texts:
        groups.setdefault(_normal(text), []).append(text)
    expected = [(form, len(set(raw)), len(raw), tuple(sorted(set(raw))))
                for form, raw in groups.items() if len(set(raw)) >= 2]
    assert_same_rows(spark_rows(a.ingredient_spelling_variants(spark, tables)), expected)


def test_forms_that_merge_and_forms_that_do_not(spark):
    composed, decomposed = "jamón", "jamón"
    rows = [(f"v{i}", 0, 1, "add", text) for i, text in enumerate(
        ["Salt", " salt", "salt  ", "SALT", "salts", composed, decomposed, "Straße", "strasse",
         "olive  oil", "olive oil", "ｓａｌｔ"])]
    found = {r.normal_form: r.variants for r in
             ingredient_spelling_variants(spark.createDataFrame(rows, ACTION_SCHEMA)).collect()}
    assert sorted(found["salt"]) == sorted([" salt", "SALT", "Salt", "salt  ", "ｓａｌｔ"])
    assert "salts" not in found
    assert len(found[unicodedata.normalize("NFKC", composed)]) == 2
    assert sorted(found["strasse"]) == ["Straße", "strasse"]
    assert sorted(found["olive oil"]) == ["olive  oil", "olive oil"]
