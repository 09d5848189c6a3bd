"""Near-duplicate documents by SuperMinHash signatures, checked on full shingle sets.

SuperMinHash gives each shingle a random order of the signature's slots and,
in turn, a rank between j and j + 1 in the j-th slot of that order. Slots keep
the least rank. Since ranks rise with every turn, a text is finished as soon as
all of its slots lie below the next turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.llm.common import components, mixed_bits, saved, text_bytes, text_slices, whole_groups, window_hashes

#: Bands of a signature and slots per band: a pair at a similarity of 0.85 shares one with a chance
#: of 99.99 %, at 0.8 of 99.8 %.
BANDS, BAND_SLOTS = 21, 6
SLOTS = BANDS * BAND_SLOTS
#: Shingles whose slot orders are worked on at once.
CHUNK = 50_000
#: Shingles of candidates that one task compares at once, about; larger groups are cut into blocks.
BLOCK_SHINGLES = 4_000_000
#: Members of a large group that every block of it is also compared with.
ANCHORS = 32
KNOWN_WORDS = 1_000_000


class WordHashes(dict):
    """64-bit hashes of words, the same in every task."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value

    def shingles(self, text: bytes, width: int) -> np.ndarray:
        """The sorted hashes of a text's distinct runs of ``width`` words; fewer words count as one run."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        words = text.lower().split()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        if not 0 < len(words) < width:
            return np.unique(window_hashes(hashes, width))
        return window_hashes(np.append(hashes, np.uint64(len(words))), len(words) + 1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The SuperMinHash signature of each set of hashes, one row per set; empty sets get infinite ranks."""
    found = np.full((len(sets), SLOTS), np.inf)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    hashes = np.concatenate([np.empty(0, np.uint64), *sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    for start in range(0, len(hashes), CHUNK):
        part, owner = hashes[start : start + CHUNK], owners[start : start + CHUNK]
        first, last = owner[0], owner[-1]
        # A set that reaches into the next chunk is finished here for its part; the least ranks are kept.
        ranks = _least_ranks(part, owner - first, int(last - first) + 1)
        np.minimum(found[first : last + 1], ranks, out=found[first : last + 1])
    return found


def _least_ranks(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    ranks = np.full((n, SLOTS), np.inf)
    order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(hashes), 1))
    present = np.bincount(owner, minlength=n) > 0
    for turn in range(SLOTS):
        rows = np.arange(len(hashes))
        random = mixed_bits(hashes + np.uint64((turn + 1) * 0x632BE59BD9B4E019 % 2**64))
        swap = turn + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS - turn) >> np.uint64(32)).astype(np.int64)
        slot = order[rows, swap]
        order[rows, swap] = order[:, turn]
        np.minimum.at(ranks.reshape(-1), owner * SLOTS + slot, turn + (random >> np.uint64(32)) / 2.0**32)
        going = present & (ranks.max(axis=1) >= turn + 1)
        if not going.any():
            break
        keep = going[owner]
        if not keep.all():
            hashes, owner, order = hashes[keep], owner[keep], order[keep]
    return ranks


def _sketches(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for rows in text_slices(batch, "text"):
                sets = [known.shingles(text.as_py(), width) for text in rows["text"]]
                values = signatures(sets).view(np.uint64).reshape(len(sets), BANDS, BAND_SLOTS)
                bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for slot in range(BAND_SLOTS):
                    bands = mixed_bits(bands ^ values[:, :, slot])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "same": pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                })

    return sketch


def linked_classes(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The least index of each set's class, where sets with a similarity of ``percent`` or more are linked.

    Classes are explored from one member to the next, always against the sets
    that no class holds yet, so one large class costs little more than reading it.
    """
    labels = np.full(len(sets), -1)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    mine = np.split(codes, np.cumsum(sizes)[:-1])
    left = np.arange(len(sets))
    marked = np.zeros(len(values), np.int32)
    while len(left):
        label, queue, left = left[0], [left[0]], left[1:]
        labels[label] = label
        rest = np.concatenate([mine[k] for k in left]) if len(left) else codes[:0]
        while queue and len(left):
            one = queue.pop()
            marked[mine[one]] = 1
            shared = np.add.reduceat(marked[rest], np.cumsum(sizes[left]) - sizes[left])
            marked[mine[one]] = 0
            linked = 100 * shared >= percent * (sizes[one] + sizes[left] - shared)
            if linked.any():
                labels[left[linked]] = label
                queue.extend(left[linked].tolist())
                rest = rest[np.repeat(~linked, sizes[left])]
                left = left[~linked]
    return labels


def _verified(width: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for table in whole_groups(batches, ["component", "block", "other"]):
            keys = np.stack([table[c].to_numpy() for c in ("component", "block", "other")])
            edges = np.flatnonzero(np.append(np.insert((np.diff(keys) != 0).any(axis=0), 0, True), True))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                rows = table.slice(start, end - start)
                sets = [known.shingles(text.as_py(), width) for text in rows["text"]]
                ids = rows["member"].to_numpy()
                labels = linked_classes(sets, percent)
                linked = np.flatnonzero(labels != np.arange(len(ids)))
                yield pa.RecordBatch.from_pydict({"src": ids[labels[linked]], "dst": ids[linked]})

    return verify


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the least doc_id reachable by
    links) and kept (whether that is its own). Words are runs of characters
    other than ASCII white space, with A-Z in lower case; a text with fewer words
    than ``width`` is one shingle; NULL and wordless texts link with nothing.
    Documents with equal sets are compared once for all.
    """
    texts = docs.select("doc_id", text_bytes("text").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = saved(texts.mapInArrow(
        _sketches(width), f"doc_id {id_type}, n_shingles long, same binary, bands array<long>"), "sketches")
    distinct = saved(sketches.where("same IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("v"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")), "distinct-sets")
    banded = distinct.select("v", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("v").alias("src"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = banded.join(shared, "band").where("src <> v").select("src", F.col("v").alias("dst")).distinct()
    groups = saved(components(distinct.select("v", "size"), candidates, keep=["size"]), "candidate-groups")
    links = _true_links(texts, groups, width, percent)
    classes = components(distinct.select("v", "same"), links, keep=["same"]).select(
        F.col("same").alias("s"), F.col("component"))
    label = F.coalesce("component", "doc_id")
    return sketches.join(classes, F.col("same") == F.col("s"), "left").select(
        "doc_id", "n_shingles", label.alias("component_id"), (label == F.col("doc_id")).alias("kept"))


def _true_links(texts: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (src, dst) that join all linked texts of each candidate group.

    A group that one task can hold is compared in full there. A larger one is
    cut into blocks, each compared in full and with the same few anchors, which
    joins the blocks of one class. Texts that then are outside of their group's
    main class are compared with all blocks.
    """
    id_type = groups.schema["v"].dataType.simpleString()
    sizes = groups.groupBy(F.col("component").alias("c")).agg(
        F.count("*").alias("members"), F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks")).where("members > 1")
    members = saved(groups.join(sizes, F.col("component") == F.col("c")).select(
        F.col("v").alias("member"), "component", "size", "members", "blocks",
        F.pmod(F.xxhash64("v"), "blocks").alias("block")), "candidates")

    def compared(placed: DataFrame) -> DataFrame:
        rows = texts.join(placed, F.col("doc_id") == F.col("member")).select("component", "block", "other", "member", "text")
        keys = ["component", "block", "other"]
        return saved(rows.repartition(*keys).sortWithinPartitions(*keys, "member").mapInArrow(
            _verified(width, percent), f"src {id_type}, dst {id_type}"), "text-links")

    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    anchor = (F.col("blocks") > 1) & (F.pmod(F.xxhash64(F.lit(1), "member"), "members") < ANCHORS)
    placed = members.select("component", "block", "member").unionByName(
        members.where(anchor).select("component", every_block.alias("block"), "member")).distinct()
    links = compared(placed.withColumn("other", F.lit(0).cast("long")))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    classes = saved(components(large.withColumnRenamed("member", "v").drop("c").withColumnRenamed("component", "candidates"),
                               links, keep=["candidates", "size", "blocks", "block"]), "block-classes")
    main = classes.groupBy("candidates", "component").count().groupBy(F.col("candidates").alias("g")).agg(
        F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = classes.join(main, F.col("candidates") == F.col("g")).where("component <> main")
    parts = outside.groupBy(F.col("candidates").alias("p")).agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("parts"))
    outside = saved(outside.join(parts, F.col("candidates") == F.col("p")).withColumn(
        "other", F.pmod(F.xxhash64(F.lit(2), "v"), "parts")), "outside-main-class")
    if outside.isEmpty():
        return links
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    again = classes.join(outside.select(F.col("candidates").alias("o"), "parts").distinct(), F.col("candidates") == F.col("o"))
    placed = again.select(F.col("candidates").alias("component"), "block", every_part.alias("other"), F.col("v").alias("member")).unionByName(
        outside.select(F.col("candidates").alias("component"), every_block.alias("block"), "other", F.col("v").alias("member"))).distinct()
    return links.unionByName(compared(placed))
