"""Re-export audits, the clean table, search suggestions, ingredient rules and the report's entries."""

from __future__ import annotations

import json
import random
import unicodedata
from collections import Counter
from itertools import combinations

import pytest
from mise.operators.rules import ingredient_rules
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def normal(text):
    return None if text is None else " ".join(unicodedata.normalize("NFKC", text).split()).casefold()


def edits(a: str, b: str) -> int:
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
        before = now
    return before[-1]


def suggestions(requests: list[str | None], ingredients: list[str | None]) -> list[tuple]:
    texts = Counter(x for x in ingredients if x is not None)
    groups: dict[str, Counter] = {}
    for text, n in texts.items():
        groups.setdefault(normal(text), Counter())[text] = n
    terms = Counter()
    for text in requests:
        if text is not None:
            terms.update(set(text.rstrip(",").split(",") if text.rstrip(",") or not text else []))
    rows = []
    for term, n in terms.items():
        if term in texts or not normal(term):
            continue
        close = []
        for form, spellings in groups.items():
            if abs(len(form) - len(normal(term))) <= 2 and (far := edits(normal(term), form)) <= 2:
                name = min(spellings, key=lambda x: (-spellings[x], x))
                close.append((far, -sum(spellings.values()), name))
        rows += [(term, i, name, far, n) for i, (far, _, name) in enumerate(sorted(close)[:3], 1)]
    return rows


def test_suggestions_for_short_and_misspelt_terms(spark):
    from mise.operators.suggestions import term_suggestions

    rng = random.Random(5)
    # Made-up words over three letters, so that many lie within two edits of each other.
    words = ["".join(rng.choices("abé", k=rng.randint(0, 8))) for _ in range(150)]
    requests = [(i, None, ",".join(rng.choices(words, k=2)) + rng.choice(["", "x", " B"])) for i in range(60)]
    actual = term_suggestions(
        spark.createDataFrame(requests, "request_id long, requested_at timestamp, terms_text string"),
        spark.createDataFrame([(w,) for w in words[:80]] + [(None,)], "ingredient string"))
    assert_same_rows(spark_rows(actual), suggestions([r[2] for r in requests], words[:80]))


@pytest.mark.parametrize("recipes", [0, 1, 20, 140])
def test_rules_match_all_subsets(spark, recipes):
    rng = random.Random(recipes)
    baskets = {f"v{i}": {x for x in "abcdefg" if rng.random() < 0.4} | {f"own {i}"} for i in range(recipes)}
    rows = [(v, 0, 1, "add", x) for v, items in baskets.items() for x in sorted(items)] * 2
    rows += [(None, 0, 1, "add", "a"), ("v0", 0, 1, "stir", "z"), ("w", 0, 1, "add", "cup")]
    counts = Counter(s for items in baskets.values() for n in range(1, 9) for s in combinations(sorted(items), n))
    expected = []
    for both, n in counts.items():
        for b in both if len(both) > 1 else ():
            a = tuple(x for x in both if x != b)
            if 20 * n >= recipes and 2 * n >= counts[a]:
                expected.append((a, b, n, round(n / counts[a], 6), round(n / counts[a] / (counts[(b,)] / recipes), 6)))
    actual = ingredient_rules(
        spark.createDataFrame(rows, "video_id string, start_time long, end_time long, action string, ingredient string"),
        spark.createDataFrame([("cup",)], "ingredient string"))
    assert_same_rows(spark_rows(actual), expected)
