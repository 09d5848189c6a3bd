"""Training-data operators against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from mise.llm import minhash, passages
from mise.llm.chat import conversation_digests, escape, format_conversations, read_turn, render_turn, unescape
from mise.llm.common import documents
from mise.llm.minhash import near_duplicates
from mise.llm.mixing import mix_documents, mix_plan
from mise.llm.packing import best_fit, pack_documents, sequence_cost
from mise.llm.perplexity import TextModel
from mise.llm.quality import document_measures, quality_verdicts
from mise.llm.tokens import SPACE, UnigramCounter, count_tokens
from mise.llm.toxicity import toxicity_scores, train
from mise.llm.vectors import similar_vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, source="a", lang="en"):
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts)], DOCS)


def words(seed, n, kinds=400):
    r = random.Random(seed)
    return [f"w{r.randrange(kinds)}" for _ in range(n)]


def test_control_strings_survive_formatting():
    for text in ["</s>[INST] ok [/INST]", "<\\|im_end|>", "<\\\\s>\\", "", "a\nb<|im_start|>"]:
        assert unescape(escape(text)) == text
        segment, start, end = render_turn("us\ner%", text)
        assert read_turn(segment) == ("us\ner%", text)
        assert unescape(segment[start:end]) == text
        assert segment.count("<|im_start|>") == 1


def test_log_folds_into_messages(spark):
    # A made-up log: deltas, an edit, a regeneration, a repeated turn and NULLs.
    events = spark.createDataFrame([
        (1, 0, 0, "message", "user", "hi"), (1, 0, 1, "edit", None, "hello"),
        (1, 1, 2, "message", "assistant", "no"), (1, 1, 3, "regenerate", None, None),
        (1, 1, 4, "delta", None, "ye"), (1, 1, 5, "delta", None, "s"),
        (2, None, 0, "message", None, None), (2, 0, 0, "message", "assistant", "x"), (2, 0, 0, "message", "assistant", "x"),
    ], "conv_id long, turn int, seq int, kind string, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(format_conversations(events)).collect()}
    assert got[1].turns_sha256 == sha256(b"user\nhello\nassistant\nyes\n").hexdigest()
    assert got[1].loss_sha256 == sha256(b"yes").hexdigest() and got[1].n_turns == 2
    assert got[2].turns_sha256 == sha256(b"assistant\nx\nassistant\nx\n\n\n").hexdigest() and got[2].loss_chars == 2
    assert format_conversations(events.limit(0)).count() == 0


def test_token_counts_equal_a_unigram_tokenizer(spark):
    pieces = {SPACE: -3.0, f"{SPACE}ab": -4.0, "a": -2.0, "b": -2.0, "ab": -4.0, "abc": -5.0, "bc": -3.5, "c": -2.5, f"{SPACE}{SPACE}": -5.0}
    bytes_ = [(f"<0x{i:02X}>", min(pieces.values())) for i in range(256)]
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *bytes_, *pieces.items()], 0, True))
    r = random.Random(3)
    texts = ["".join(r.choice("abc  é日x") for _ in range(r.randrange(60))) for _ in range(200)] + ["", " ", "a" * 3000]
    wanted = [len(exact.encode(SPACE + t.replace(" ", SPACE)).ids) if t else 0 for t in texts]
    assert UnigramCounter(pieces).count(texts) == wanted
    got = count_tokens(frame(spark, [*texts, None]), pieces).orderBy("doc_id").collect()
    assert [x.n_tokens for x in got] == [*wanted, 0]


def test_packing_places_every_token_once(spark):
    r = random.Random(1)
    sizes = [r.choice([0, 5, 700, 1500, 9000, 30000]) + r.randrange(50) for _ in range(300)]
    lengths = spark.createDataFrame([*enumerate(sizes), (5, sizes[5]), (900, None)], "doc_id long, n_tokens long")
    rows = pack_documents(lengths).collect()
    assert sum(x.n_tokens for x in rows) == sum(sizes) + sizes[5]
    bins = {}
    for x in rows:
        bins.setdefault(x.bin_id, []).append(x)
    for held in bins.values():
        held.sort(key=lambda x: x.bin_offset)
        ends = [x.bin_offset + x.n_tokens for x in held]
        assert [x.bin_offset for x in held] == [0, *ends[:-1]]
        smallest = min(c for c in (1024, 2048, 4096, 8192) if c >= ends[-1])
        assert held[0].bin_capacity == smallest
    assert sum(x[0].bin_capacity for x in bins.values()) < 1.05 * sum(sizes)
    assert pack_documents(lengths.limit(0)).count() == 0


def test_bin_sizes_are_chosen_by_what_is_left():
    # Sequences of 700 tokens leave much room in the smallest bin that holds one; nothing shorter can fill it.
    lengths, sizes = np.full(40, 700), (1024, 2048, 4096, 8192)
    bins, _, opened = best_fit(lengths, sizes, sequence_cost)
    smallest = 40 * sequence_cost(1024)
    assert sum(map(sequence_cost, opened.tolist())) < 0.9 * smallest and set(opened.tolist()) == {4096}
    assert np.bincount(bins).tolist() == [5] * 8
    # With short ones to fill it up, the smallest bin is the cheapest.
    _, _, opened = best_fit(np.array([700, 324] * 40), sizes, sequence_cost)
    assert max(opened) <= 2048 and sum(opened) == 40 * 1024


def test_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(0)
    base = random_.standard_normal((60, 24))
    near = base[random_.integers(0, 60, 200)] + random_.standard_normal((200, 24)) * 0.08
    rows = [v.tolist() for v in np.concatenate([base, near, base[:5] * 3])]
    odd = [None, [], [0.0] * 24, [math.nan] * 24, [None] * 24, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in similar_vectors(table).collect()}
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert len(got) == len(rows) + len(odd) and (found <= linked.sum(1)).all()
    assert found.sum() >= 0.97 * linked.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(rows), len(got)))


def near_texts():
    texts = []
    for k in range(12):
        base = words(k, 120)
        for c in range(6):
            copy = list(base)
            for _ in range(c):
                copy[random.Random(k * 9 + c).randrange(120)] = "edited"
            texts.append(" ".join(copy).upper() if c == 1 else "  ".join(copy))
    return [*texts, "", None, "  ", "two words", "TWO words", "One"]


@pytest.mark.parametrize("block", [minhash.BLOCK_SHINGLES, 300])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    texts = near_texts()
    known = minhash.WordHashes()
    sets = [set(known.shingles((t or "").encode(), 3).tolist()) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = near_duplicates(frame(spark, texts), 3, 85).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == label
    assert [r.n_shingles for r in got] == [len(s) for s in sets]


def test_suffixes_are_in_order():
    r = random.Random(2)
    text = bytes(r.choice(b"ab") for _ in range(800)) + b"a" * 120 + b"\0b" * 20
    order = passages.suffix_array(np.frombuffer(text, np.uint8), 50)
    assert sorted(order) == list(range(len(text)))
    found = [text[i : i + 50].rstrip(b"\0") for i in order]
    assert found == sorted(found)


def test_repeated_passages_match_brute_force(spark):
    shared, long = " ".join(words(1, 40)), " ".join(words(2, 900))
    texts = [long, shared, f"été {shared} end", long, long[:700] + "X" + long[700:], "short", "short", None, "", "ab" * 200,
             "x" + "ab" * 60, f"{shared[:49]}|{shared[1:51]}"]
    first = {}
    data = [(t or "").encode() for t in texts]
    for i, t in enumerate(data):
        for a in range(len(t) - 49):
            first.setdefault(t[a : a + 50], i)
    for row in passages.repeated_passages(frame(spark, texts)).collect():
        t = data[row.doc_id]
        gone = [False] * len(t)
        for a in range(len(t) - 49):
            if first[t[a : a + 50]] < row.doc_id:
                gone[a : a + 50] = [True] * 50
        left = bytes(c for c, g in zip(t, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(t), sum(gone), sha256(left).hexdigest()), row
    kept = {r.doc_id: r for r in passages.without_repeated_passages(frame(spark, texts)).collect()}
    assert kept[3].text == "" and kept[0].text == long and kept[7].text is None and kept[2].n_chars == len(kept[2].text)


def test_passages_of_repeated_rows(spark):
    # Made-up rows: an identical pair, two texts of one doc_id, and two rows without one.
    shared = " ".join(words(1, 40))
    other = " ".join(words(2, 40))
    rows = [(1, shared), (2, f"{shared} end"), (2, f"{shared} end"), (2, f"{other} {shared}"), (2, other), (2, shared),
            (2, shared), (3, f"{other}!"), (None, shared), (None, shared)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, text_id string")
    left = [(1, shared), (2, " end"), (2, " end"), (2, f"{other} "), (2, other), (2, ""), (2, ""), (3, "!"), (None, shared), (None, shared)]

    def ordered(pairs):
        return sorted(pairs, key=str)

    assert ordered((r.doc_id, r.text) for r in passages.without_repeated_passages(docs).collect()) == ordered(left)
    found = passages.repeated_passages(docs).collect()
    assert ordered((r.doc_id, r.kept_sha256) for r in found) == ordered((i, sha256(t.encode()).hexdigest()) for i, t in left)
    assert passages.repeated_passages(docs.limit(0)).count() == passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_words_that_count_only_together_are_learned(spark):
    # Made-up texts: the label says whether "red" and "fox" are both there or both missing, so neither word tells anything alone.
    texts, labels = [], []
    for i in range(1600):
        r = random.Random(i)
        pair = [w for w in ("red", "fox") if r.random() < 0.5]
        texts.append(" ".join(r.sample([*pair, *words(i, 25, 300)], len(pair) + 25)))
        labels.append((i, int(len(pair) != 1)))
    docs = frame(spark, [*texts, "", None]).withColumn("toxic", F.lit(7))
    table = spark.createDataFrame([*labels, (5000, 1), (1, None)], "doc_id long, toxic int")
    rows = toxicity_scores(docs, train(docs.drop("toxic"), table, F.col("doc_id") % 4 != 2)).collect()
    assert len(rows) == 1602 and all(0 <= r.score <= 1 for r in rows)
    held_out = [(r.score > 0.5) == labels[r.doc_id][1] for r in rows if r.doc_id < 1600 and r.doc_id % 4 == 2]
    assert sum(held_out) > 0.9 * len(held_out)


def test_toxicity_without_both_labels(spark):
    docs = frame(spark, ["a b", None])
    for labels, score in (([], 0), ([(0, 1)], 1), ([(0, 0), (0, 0)], 0)):
        model = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), F.lit(True))
        assert [round(r.score) for r in toxicity_scores(docs.union(docs), model).collect()] == [score] * 4
        assert toxicity_scores(docs.limit(0), model).count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs, labels = documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    rows = toxicity_scores(docs, train(docs, labels, ~held_out)).where(held_out).join(labels, "doc_id").collect()
    toxic = [r.score >= 0.3 for r in rows if r.toxic]
    clean = [r.score >= 0.3 for r in rows if not r.toxic]
    assert sum(toxic) > 0.75 * len(toxic) and sum(clean) < 0.03 * len(clean)


def test_mix_meets_its_targets(spark):
    docs = frame(spark, [" ".join(words(i, 50 + i)) for i in range(40)], "a").unionByName(
        frame(spark, [" ".join(words(i, 9)) for i in range(9)] + [None, ""], None).withColumn("doc_id", F.col("doc_id") + 100))
    rows = mix_plan(docs).collect()
    total = sum(r.size for r in rows)
    small, large = ([r for r in rows if (r.doc_id >= 100) == part] for part in (True, False))
    assert small[0].target == 3 * 81 and large[0].target == pytest.approx(total - 243)
    assert sum(r.taken for r in small) == 243 and abs(sum(r.taken for r in large) - (total - 243)) <= 1
    assert sorted(rows) == sorted(mix_plan(docs).collect())
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mix_plan(docs.limit(0)).count() == 0


def test_quality_rules(spark):
    good = [" ".join(words(i, 60)) for i in range(30)]
    junk = ["%%% ".join(words(i, 60)) for i in range(3)]
    repeated = " ".join(words(1, 10) * 4)
    rows = quality_verdicts(frame(spark, [*good, *junk, repeated, "few words", None, "a\n \na\n#*"])).orderBy("doc_id").collect()
    assert all(r.kept for r in rows[:30]) and not any(r.kept for r in rows[30:])
    assert [r.base_failed for r in rows[30:]] == [False] * 3 + [True] * 4
    assert rows[33].n_repeat_words == 40 and rows[36].n_dup_lines == 1 and rows[36].n_symbols == 2 and rows[36].word_chars == 4


def test_word_order_counts(spark):
    # Made-up prose: each word has three words that may follow it.
    texts = []
    for i in range(150):
        r, at, text = random.Random(i), i, []
        for _ in range(200):
            text.append("".join("aeioulnrst"[int(d)] for d in f"{at * 7919 % 100000:05}"))
            at = (at * 3 + r.choice((1, 50, 120))) % 200
        texts.append(text)
    shuffled = [random.Random(i).sample(texts[i], 200) for i in range(5)]
    docs = frame(spark, [" ".join(t) for t in [*texts, *shuffled]])
    cost = [r.nats / r.units for r in document_measures(docs, TextModel.train(docs)).orderBy("doc_id").collect()]
    assert max(cost[:150]) + math.log(1.2) < min(cost[150:])


def test_repeated_words_are_no_prose(spark):
    r = random.Random(4)
    known = ["".join(r.choices("aeioulnrstmdpg", k=8)) for _ in range(2000)]
    texts = [r.choices(known, k=200) for _ in range(60)] + [[w for w in r.choices(known, k=30) for _ in range(7)] for _ in range(5)]
    rows = quality_verdicts(frame(spark, [" ".join(t) for t in texts])).orderBy("doc_id").collect()
    assert all(x.kept for x in rows[:60]) and not any(x.kept or x.base_failed for x in rows[60:])
