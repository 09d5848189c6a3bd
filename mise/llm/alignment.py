"""Aligns the tokens of two tokenizers over the same texts.

Where tokens of both end at the same byte, the text can be cut; between two
such places lies a group, the smallest pieces that both tokenizers agree on. A
range of a text yields a fragment: an open head up to its first common end,
closed groups, and an open tail after its last one. Fragments of neighbouring
ranges join in any grouping to the fragment of both, so the ranges of a very
long text are aligned by different tasks and joined in a tree.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from mise.llm.common import saved, text_slices

#: Characters of a range; longer texts are spread over tasks.
RANGE_CHARS = 50_000
#: Bytes of text that are aligned at once, about.
TASK_BYTES = 1_000_000
#: Neighbouring fragments that one task joins at a time.
FAN_IN = 8
#: How byte-level vocabularies of this kind split texts before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bits of a token id in a link.
ID_BITS = 20
#: Neither tokenizer has a token across a single space between two other characters, so texts may be cut there.
CUT = re.compile(r"(?<=\S) (?=\S)")


class Fragment(NamedTuple):
    """The aligned tokens that end in a range of bytes. Token ids are decimal and joined by commas.

    A head or tail is a pair, one side per tokenizer. Without a common end
    (``ended`` is false) all tokens are in the head.
    """

    head: tuple[str, str] = ("", "")
    ended: bool = False
    groups: str = ""
    tail: tuple[str, str] = ("", "")


def _chained(first: str, second: str, mark: str = ",") -> str:
    return f"{first}{mark}{second}" if first and second else first or second


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; associative, with the empty fragment as identity."""
    if not left.ended:
        return right._replace(head=tuple(map(_chained, left.head, right.head)))
    if not right.ended:
        return left._replace(tail=tuple(map(_chained, left.tail, right.head)))
    between = "|".join(map(_chained, left.tail, right.head))
    return Fragment(left.head, True, _chained(_chained(left.groups, between, ";"), right.groups, ";"), right.tail)


def whole_text(found: Fragment) -> str:
    """The groups of a text from its fragment; a text starts and ends where both tokenizers do."""
    return _chained("|".join(found.head), found.groups, ";") if found.ended else ""


class Aligned(NamedTuple):
    """A text's tokens and groups. Links are pairs of tokens that end together, packed into one number each."""

    n_a: int
    n_b: int
    groups: str
    links: np.ndarray
    times: np.ndarray


def byte_pairs(vocabulary: str) -> Encoding:
    """A byte-level tokenizer from its JSON text, which must list its merges in the order of their ids."""
    model = json.loads(vocabulary)["model"]
    letters = _byte_alphabet()
    merged = {bytes(map(letters.__getitem__, "".join(pair.split(" ") if isinstance(pair, str) else pair))) for pair in model["merges"]}
    order = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if order != sorted(order):
        raise ValueError("the ids of merged tokens don't follow the order of merges")
    tokens = {bytes(map(letters.__getitem__, token)): number for token, number in model["vocab"].items() if set(token) <= letters.keys()}
    ranks = {token: number for token, number in tokens.items() if len(token) == 1 or token in merged}
    return Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Aligner:
    """Aligns many texts at once."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: bytes):
        self.a, self.b = byte_pairs(byte_tokenizer), SentencePieceProcessor(model_proto=piece_tokenizer)
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()
                        for number, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes = np.zeros(self.a.n_vocab, np.int64)
        for token in self.a.token_byte_values():
            self.a_sizes[self.a.encode_single_token(token)] = len(token)
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        # Each id as text, with what follows it inside a group and at the end of its side.
        self.a_texts, self.b_texts = (np.array([[f"{number}{mark}" for number in range(n)] for mark in marks], object)
                                      for n, marks in ((self.a.n_vocab, ",|"), (len(self.b_bytes), ",;")))

    def align(self, texts: list[str]) -> list[Aligned | None]:
        """Aligns texts, each with a space in front; None where a tokenizer loses bytes, no groups for empty texts."""
        b = self.b.encode(texts, num_threads=1)
        exact = [b"".join(map(self.b_bytes.__getitem__, ids)) == f" {text}".encode() if text else True for ids, text in zip(b, texts)]
        b = [ids if text and kept else [] for ids, text, kept in zip(b, texts, exact)]
        a = [self.a.encode_ordinary(f" {text}") if text and kept else [] for text, kept in zip(texts, exact)]
        (ids_a, edges_a), (ids_b, edges_b) = map(_flat, (a, b))
        ends_a, ends_b = np.cumsum(self.a_sizes[ids_a]), np.cumsum(self.b_sizes[ids_b])
        ended = np.zeros((2, int(ends_a[-1]) + 1 if len(ends_a) else 1), bool)
        ended[0, ends_a], ended[1, ends_b] = True, True
        last_a, last_b = ended[1, ends_a], ended[0, ends_b]  # the tokens that end groups

        # Groups follow each other, A's tokens before B's.
        through_a, through_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        place_a = np.arange(len(ids_a)) + np.append(0, through_b)[np.cumsum(last_a) - last_a]
        place_b = np.arange(len(ids_b)) + through_a[np.cumsum(last_b) - last_b]
        written = np.empty(len(ids_a) + len(ids_b), object)
        written[place_a], written[place_b] = self.a_texts[last_a.astype(int), ids_a], self.b_texts[last_b.astype(int), ids_b]
        written = written.tolist()

        owner = np.searchsorted(edges_a, np.flatnonzero(last_a), "right") - 1
        keys, times = np.unique(owner << 2 * ID_BITS | ids_a[last_a] << ID_BITS | ids_b[last_b], return_counts=True)
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << 2 * ID_BITS)
        links = keys & (1 << 2 * ID_BITS) - 1
        edges = edges_a + edges_b
        return [Aligned(len(a[k]), len(b[k]), "".join(written[edges[k] : edges[k + 1]])[:-1],
                        links[bounds[k] : bounds[k + 1]], times[bounds[k] : bounds[k + 1]]) if exact[k] else None for k in range(len(texts))]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    edges = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), np.int64, int(edges[-1])), edges


@lru_cache(1)
def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + n): byte for n, byte in enumerate(rest)}


#: One row per range: counts, the distinct links with their frequencies, and the fragment.
_RANGE = pa.schema([
    ("id", pa.int64()), ("part", pa.int64()), ("exact", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("links", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
    ("head_a", pa.string()), ("head_b", pa.string()), ("ended", pa.bool_()), ("groups", pa.large_string()),
    ("tail_a", pa.string()), ("tail_b", pa.string())])
_RANGE_TYPE = ("id long, part long, exact boolean, n_a long, n_b long, links array<long>, times array<long>, "
               "head_a string, head_b string, ended boolean, groups string, tail_a string, tail_b string")


@lru_cache(1)
def _aligner(files) -> Aligner:
    return Aligner(*files.value)


def _aligned_ranges(files):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text", TASK_BYTES):
                found = []
                for number, part, range_ in zip(rows["id"].to_pylist(), rows["part"].to_pylist(), _aligner(files).align(rows["text"].to_pylist())):
                    n_a, n_b, groups, links, times = range_ or Aligned(0, 0, "", [], [])
                    # Where a range starts is for its neighbour to say, so its first group stays open.
                    first, _, rest = groups.partition(";")
                    head_a, _, head_b = first.partition("|")
                    found.append((number, part, range_ is not None, n_a, n_b, links, times, head_a, head_b, bool(groups), rest, "", ""))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), _RANGE)], schema=_RANGE)

    return align


def _aligned_texts(files, schema: pa.Schema):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text", TASK_BYTES):
                found = [_summary(text) for text in _aligner(files).align([text or "" for text in rows["text"].to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], *(pa.array(c, f.type) for c, f in zip(zip(*found), list(schema)[1:]))], schema=schema)

    return align


def _summary(text: Aligned | None) -> tuple:
    if not text or not text.groups:
        return 0, 0, 0, "", [], []
    return text.n_a, text.n_b, text.groups.count(";") + 1, sha256(text.groups.encode()).hexdigest(), text.links, text.times


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of long texts, each cut at the first allowed place after RANGE_CHARS characters."""
    for batch in batches:
        for number, doc_id, text in zip(batch["id"].to_pylist(), batch["doc_id"], batch["text"]):
            text, start, ranges = text.as_py(), 0, []
            while start <= len(text):
                place = CUT.search(text, start + RANGE_CHARS)
                end = place.start() if place else len(text)
                ranges.append(text[start:end])
                start = end + 1
            yield pa.RecordBatch.from_pydict({
                "id": pa.array([number] * len(ranges), pa.int64()), "doc_id": pa.array([doc_id.as_py()] * len(ranges), doc_id.type),
                "part": pa.array(range(len(ranges)), pa.int64()), "text": pa.array(ranges, pa.string())})


def _join_neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for neighbouring ranges of one text."""
    rows = rows.sort_values("part")
    links: Counter[int] = Counter()
    for pairs, times in zip(rows["links"], rows["times"]):
        for pair, n in zip(pairs.tolist(), times.tolist()):
            links[pair] += n
    whole = reduce(joined, (Fragment((r.head_a, r.head_b), r.ended, r.groups, (r.tail_a, r.tail_b)) for r in rows.itertuples()))
    return pd.DataFrame([[rows["id"].iloc[0], rows["part"].iloc[0] // FAN_IN, rows["exact"].all(), rows["n_a"].sum(), rows["n_b"].sum(),
                          list(links), list(links.values()), *whole.head, whole.ended, whole.groups, *whole.tail]], columns=_RANGE.names)


def _long_texts(texts: DataFrame, files, schema: pa.Schema, types: str) -> DataFrame:
    id_type = texts.schema["doc_id"].dataType.simpleString()
    ranges = saved(texts.withColumn("id", F.monotonically_increasing_id()).select("id", "doc_id", "text").mapInArrow(
        _cut, f"id long, doc_id {id_type}, part long, text string"), "text-ranges")
    longest = ranges.agg(F.max("part")).first()[0]
    found = ranges.select("id", "part", "text").repartition("id", "part").mapInArrow(_aligned_ranges(files), _RANGE_TYPE)
    while longest:
        found = saved(found.groupBy("id", F.floor(F.col("part") / FAN_IN)).applyInPandas(_join_neighbours, _RANGE_TYPE), "fragments")
        longest //= FAN_IN

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                groups = whole_text(Fragment((r["head_a"], r["head_b"]), r["ended"], r["groups"], (r["tail_a"], r["tail_b"])))
                row = _summary(Aligned(r["n_a"], r["n_b"], groups, r["links"], r["times"]) if r["exact"] else None)
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((r["doc_id"], *row), schema)], schema=schema)

    ids = ranges.where("part = 0").select(F.col("id").alias("i"), "doc_id")
    return found.join(ids, F.col("id") == F.col("i")).drop("i").mapInArrow(finish, types)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Aligns two tokenizers on every text and counts how often their tokens end together.

    ``byte_tokenizer`` is the file of a byte-level tokenizer (A), which gets each
    text with a space in front; ``piece_tokenizer`` a sentencepiece model (B),
    which adds that space itself. A link is a pair of tokens, one of A and one of
    B, that end at the same byte; its count is the number of such places in all
    texts. Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links
    that are the most frequent ones of their B token, ties included), count_sum
    (the counts of all links) and groups_sha256, the digest of ``a1,a2|b1;a3|b2,b3``.

    Texts that are NULL, empty or lose bytes in a tokenizer have no tokens and an
    empty digest. Repeated rows each count and each give a row.
    """
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_tokenizer, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    id_field = docs.select("doc_id").schema["doc_id"]
    id_type = id_field.dataType.simpleString()
    types = f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, times array<long>"
    schema = pa.schema([("doc_id", pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()),
                        *((name, pa.int64()) for name in ("n_a", "n_b", "n_groups")), ("groups_sha256", pa.string()),
                        ("links", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
    texts = docs.select("doc_id", "text")
    long = F.coalesce(F.length("text") > RANGE_CHARS, F.lit(False))
    aligned = saved(texts.where(~long).mapInArrow(_aligned_texts(files, schema), types).unionByName(
        _long_texts(texts.where(long), files, schema, types)), "aligned")

    aligned = aligned.withColumn("row", F.monotonically_increasing_id())
    links = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("l")).select(
        "row", F.col("l.links").alias("link"), F.col("l.times").alias("times"))
    counts = links.groupBy("link").agg(F.sum("times").alias("count"))
    piece = F.col("link").bitwiseAND(2**ID_BITS - 1)
    counts = saved(counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(piece))), "link-counts")
    scores = links.join(counts, "link").groupBy(F.col("row").alias("r")).agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.join(scores, F.col("row") == F.col("r"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(c, zero).alias(c) for c in ("n_links", "n_best", "count_sum")), "groups_sha256")
