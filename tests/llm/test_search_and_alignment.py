"""Ranked search, test passages and token alignment against brute force, on texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from bisect import bisect_left
from collections import Counter
from functools import reduce
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mise.llm import alignment, ranking
from mise.llm.alignment import Fragment, align_tokens, joined, whole_text
from mise.llm.contamination import find_test_passages
from mise.llm.queries import BYTE_VOCABULARY, VOCABULARY
from mise.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def found_terms(text):
    return [t.translate(ASCII_LOWER) for t in TERM.findall(text or "")]


def prose(seed, n, kinds=300):
    """Words of which a few are very common."""
    r = random.Random(seed)
    return [f"w{int(kinds * r.random() ** 3)}" for _ in range(n)]


def rows_of(spark, texts, name):
    """Texts with columns beside them whose names clash with those that the operators use."""
    return spark.createDataFrame([(i, t, "x", 7, -1) for i, t in enumerate(texts)],
                                 f"{name} long, text string, item_text string, row int, score long")


def brute_ranks(docs, items, k):
    texts = [found_terms(t) for t in docs]
    n_docs, total = sum(map(bool, texts)), sum(map(len, texts))
    df = Counter(t for text in texts for t in set(text))
    wanted = []
    for item, query in items:
        scores = []
        for doc, text in enumerate(texts):
            tf, m = Counter(text), 100 - 90 + 90 * len(text) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in set(query) if tf[t])
            if score > 0:
                scores.append((-score, doc))
        wanted += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return wanted


@pytest.mark.parametrize("k", [3, 10])
def test_ranks_match_brute_force(spark, k):
    docs = [" ".join(prose(i, random.Random(i).choice([3, 40, 300]))) for i in range(400)]
    docs += [docs[7], docs[7], "", None, "Été ÉTÉ w1,W2", "-- !", "w1 " * 30_000]
    items = [" ".join(prose(1000 + i, 25)) for i in range(12)] + ["", None, "nowhere", "été W299", docs[7]]
    got = rank_documents(rows_of(spark, docs, "doc_id").repartition(5), rows_of(spark, items, "item_id"), k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(brute_ranks(docs, [(i, found_terms(t)) for i, t in enumerate(items)], k))


def test_ranks_of_repeated_and_missing_rows(spark, monkeypatch):
    docs, items = rows_of(spark, ["a b", "a c", "d"], "doc_id"), rows_of(spark, ["a", "b c"], "item_id")
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
    both = {tuple(r) for r in rank_documents(docs, items).collect()}
    monkeypatch.setattr(ranking, "BLOCK_CHARS", 1)  # as many passes as the queries have characters
    assert {tuple(r) for r in rank_documents(docs, items.union(items)).collect()} == both
    twice = rank_documents(docs.union(docs), items).where("item_id = 0").orderBy("rank").collect()
    assert [r.doc_id for r in twice] == [0, 0, 1, 1]


def test_accumulators_are_limited():
    # One rare term that few documents hold, and one so common that it cannot lift any other document.
    owners = np.concatenate([np.arange(5), np.arange(1000)])
    found = np.repeat([0, 1], [5, 1000])
    part = ranking.invert(1000, 2, owners, found, np.full(1005, 100))
    docs, scores = ranking.best_documents(part, np.array([0, 1]), np.array([50, 1]), 3)
    assert docs.tolist() == [0, 1, 2, 3, 4] and set(scores.tolist()) == {5100}


def brute_hits(text, items):
    words = found_terms(text)
    hit, which = set(), set()
    for item, query in items:
        width = min(10, len(query))
        windows = {tuple(query[i : i + width]) for i in range(len(query) - width + 1)} if query else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit.update(range(i, i + width))
                which.add(item)
    return len(words), len(hit), sorted(which)


def test_test_passages_match_brute_force(spark):
    items = [" ".join(prose(i, 10 + 3 * i, 5000)) for i in range(12)]
    items += ["same " * 14, "One short item", "w1", "", None, items[3], " ".join(prose(3, 12, 5000)), "a b a b a b a b a b a b"]
    docs = []
    for i in range(150):
        r, text = random.Random(i), prose(i + 500, 60)
        for _ in range(r.randrange(3)):
            source = (items[r.randrange(12)]).split()
            start = r.randrange(len(source))
            text[r.randrange(60):0] = source[start : start + r.choice([8, 9, 10, 11, 25])]
        docs.append((", " if i % 2 else " ").join(text).upper())
    docs += ["same " * 40, "short ITEM one short item", "one", "", None, items[5], "b a " * 30, " ".join(prose(1, 30_000)) + items[7]]
    got = {r.doc_id: r for r in find_test_passages(rows_of(spark, docs, "doc_id"), rows_of(spark, items, "item_id")).collect()}
    numbered = [(i, found_terms(t)) for i, t in enumerate(items)]
    for i, text in enumerate(docs):
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == brute_hits(text, numbered), i


def test_test_passages_of_repeated_and_missing_rows(spark):
    docs, items = rows_of(spark, ["a b c", None], "doc_id"), rows_of(spark, ["b c", "b c"], "item_id")
    assert find_test_passages(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in find_test_passages(docs, items.limit(0)).collect()] == [0, 0]
    rows = find_test_passages(docs.union(docs), items.union(items)).where("n_words > 0").collect()
    assert [(r.n_hit, r["items"]) for r in rows] == [(2, [0, 1])] * 2


@pytest.fixture(scope="module")
def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, VOCABULARY)]


def whole_tokens(text, tokenizer, pieces):
    """Both tokenizers' tokens of a whole text, as (id, end), or None where bytes are lost."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = dict(zip([*map(chr, printable), *(chr(256 + i) for i in range(68))], printable + [b for b in range(256) if b not in printable]))
    a = [(i, bytes(letters[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
         for i in pieces.encode(text)]
    sides = []
    for side in (a, b):
        if b"".join(data for _, data in side) != (" " + text).encode():
            return None
        ends = np.cumsum([len(data) for _, data in side]).tolist()
        sides.append([(token, end) for (token, _), end in zip(side, ends)])
    return sides


def brute_groups(a, b):
    ends = sorted({e for _, e in a} & {e for _, e in b})
    held = [[[] for _ in range(len(ends) + 1)] for _ in range(2)]
    for side, tokens in zip(held, (a, b)):
        for token, end in tokens:
            side[bisect_left(ends, end)].append(str(token))
    return ";".join("|".join(map(",".join, pair)) for pair in list(zip(*held))[: len(ends)])


ODD_TEXTS = ["", None, " ", "  two  spaces  ", "a", "tab\there\n\n new line \r\n", "日本語のテキスト と English", "été naïve ﬁ ½", "x<|endoftext|>y </s> <s>",
             "▁ already", "a▁b", "it's 12345 we'll -- ... !!", " no break  em", "emoji 👩‍👩‍👧 done", "\x00nul", "\x1c sep \x85 nel", "<0x41> <unk>",
             "é combining", "﻿bom", "end ", "​ zero ‍", "ab　cd ef"]


@pytest.mark.parametrize("range_chars", [alignment.RANGE_CHARS, 150])
def test_alignment_matches_whole_texts(spark, tokenizer_files, monkeypatch, range_chars):
    monkeypatch.setattr(alignment, "RANGE_CHARS", range_chars)
    r = random.Random(5)
    texts = ODD_TEXTS + ["".join(r.choice(["a", "The", " ", " ", "é", "日", "1", "'s", ".", "\n", "ing"]) for _ in range(200)) for _ in range(25)]
    texts += [" ".join(prose(9, 12_000)), "x" * 3000, texts[11]]
    texts = [t * 12 if t and i < len(ODD_TEXTS) and i % 2 else t for i, t in enumerate(texts)]
    tokenizer, pieces = Tokenizer.from_file(tokenizer_files[0]), SentencePieceProcessor(model_file=tokenizer_files[1])
    tokenizer.encode_special_tokens = True
    sides = [whole_tokens(t, tokenizer, pieces) if t else None for t in texts]
    links = []
    for side in sides:
        ends = {end: token for token, end in side[0]} if side else {}
        links.append([(ends[end], token) for token, end in side[1] if end in ends] if side else [])
    counts = Counter(link for found in links for link in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    got = {x.doc_id: x for x in align_tokens(rows_of(spark, texts, "doc_id"), *tokenizer_files).collect()}
    assert len(got) == len(texts)
    for i, (side, found) in enumerate(zip(sides, links)):
        groups = brute_groups(*side) if side else ""
        wanted = (len(side[0]), len(side[1]), groups.count(";") + 1) if side else (0, 0, 0)
        digest = sha256(groups.encode()).hexdigest() if side else ""
        x = got[i]
        assert (x.n_a, x.n_b, x.n_groups) == wanted and x.groups_sha256 == digest, (i, texts[i][:50])
        assert (x.n_links, x.n_best, x.count_sum) == (
            len(found), sum(counts[f] == best[f[1]] for f in found), sum(counts[f] for f in found)), i


def test_alignment_of_repeated_and_missing_rows(spark, tokenizer_files):
    docs = rows_of(spark, ["one two", None], "doc_id")
    assert align_tokens(docs.limit(0), *tokenizer_files).count() == 0
    rows = align_tokens(docs.union(docs), *tokenizer_files).where("n_a > 0").collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links


def fragment(a, b):
    """The fragment of a range of bytes from the tokens that end in it."""
    ends = sorted({e for _, e in a} & {e for _, e in b})
    held = [[[] for _ in range(len(ends) + 1)] for _ in range(2)]
    for side, tokens in zip(held, (a, b)):
        for token, end in tokens:
            side[bisect_left(ends, end)].append(str(token))
    parts = [tuple(map(",".join, pair)) for pair in zip(*held)]
    return Fragment(parts[0], True, ";".join(map("|".join, parts[1:-1])), parts[-1]) if ends else Fragment(parts[0])


@given(st.lists(st.integers(1, 4), max_size=30), st.lists(st.integers(1, 4), max_size=30), st.lists(st.integers(0, 80), max_size=4))
def test_fragments_join_in_any_grouping(a, b, cuts):
    # Tokens of random lengths over the same bytes, cut into ranges anywhere, also inside groups.
    total = sum(a)
    b = [*b, total - sum(b)] if sum(b) < total else [total] if total else []
    a, b = ([(n, int(e)) for n, e in enumerate(np.cumsum(side))] for side in (a, b))
    edges = [0, *sorted(min(c, total) for c in cuts), total]
    parts = [fragment(*([(t, e) for t, e in side if low < e <= high] for side in (a, b))) for low, high in zip(edges, edges[1:])]
    left = reduce(joined, parts, Fragment())
    right = reduce(lambda later, part: joined(part, later), reversed(parts), Fragment())
    assert left == right
    assert whole_text(left) == brute_groups(a, b)
