"""Removing passages that an earlier document already has, by suffix arrays.

Every string of ``length`` bytes holds a least k-gram by hash, and equal strings
hold the same one. So texts are cut into runs of string starts with the same
least k-gram; k-grams that only one document has are dropped, and the runs of
the others meet by k-gram. There a suffix array brings equal strings next to
each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.llm.common import saved, text_bytes, text_slices, window_hashes

#: Bytes of a k-gram: a multiple of eight, well below the length of a passage. Longer ones are rarer
#: by chance, shorter ones leave fewer runs.
GRAM = 24
#: String starts of one run at most; their verdicts are the bits of an integer.
RUN = 48
#: Distinct k-grams that one task sorts, about.
SHARD_GRAMS = 1_000_000
#: Bytes of texts that are looked through together for shared k-grams, about.
GROUP_BYTES = 8_000_000
#: Bytes of run strings that one task sorts as a suffix array, about.
SHARD_BYTES = 4_000_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def gram_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with the same least k-gram: first start, number of starts, and the k-gram's hash."""
    none = np.empty(0, np.int64)
    if len(text) < length:
        return none, none, np.empty(0, np.uint64)
    hashes, width = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while width < 8:
        factor = np.uint64((0x9E3779B97F4A7C15 * width | 1) % 2**64)
        hashes, width = hashes[:-width] * factor + hashes[width:], 2 * width
        hashes ^= hashes >> np.uint64(29)
    hashes = window_hashes(hashes, GRAM // 8, apart=8)
    least = _least(hashes, length - GRAM + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    sizes = np.diff(np.append(first, len(least)))
    pieces = -(-sizes // RUN)  # long runs come from periodic text
    start = np.repeat(first, pieces) + RUN * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    end = np.minimum(start + RUN, np.repeat(first + sizes, pieces))
    return start, end - start, least[start]


def _gram_lists(length: int, shards: int):
    """Rows for the tasks that look for shared k-grams.

    A k-gram goes once per slice of texts, in the name of one document. Where
    several documents of the slice have it, it is shared already, and they all
    are told at once.
    """
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                grams = [np.unique(gram_runs(text.as_py(), length)[2]) for text in rows["text"]]
                owner = np.repeat(np.arange(len(grams)), np.fromiter(map(len, grams), np.int64, len(grams)))
                values = np.concatenate(grams)
                order = np.argsort(values, kind="stable")
                values, owner = values[order], owner[order]
                new = np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
                several = np.repeat(np.diff(np.append(np.flatnonzero(new), len(values))) > 1, np.diff(np.append(np.flatnonzero(new), len(values))))
                shard = (values % np.uint64(shards)).astype(np.int64)
                yield from _told(rows["doc_id"], owner[several], values[several], shards)
                owner, values, shard = owner[new], values[new], shard[new]
                order = np.argsort(shard, kind="stable")
                edges = np.searchsorted(shard[order], np.arange(shards + 1))
                for k in np.flatnonzero(np.diff(edges)).tolist():
                    part = order[edges[k] : edges[k + 1]]
                    docs, index = np.unique(owner[part], return_inverse=True)
                    yield pa.RecordBatch.from_pydict({
                        "shard": pa.array([k], pa.int64()), "docs": pa.array([rows["doc_id"].take(pa.array(docs)).to_pylist()], pa.list_(rows["doc_id"].type)),
                        "owners": [index.astype(np.uint32 if len(docs) > 65_535 else np.uint16).tobytes()],
                        # With so few k-grams per shard, 32 bits tell them apart well enough to choose candidates.
                        "grams": [(values[part] >> np.uint64(32)).astype(np.uint32).tobytes()], "shared": [False]})

    return lists


def _told(doc_ids: pa.Array, owner: np.ndarray, grams: np.ndarray, shards: int) -> Iterator[pa.RecordBatch]:
    """Rows that tell documents their shared k-grams."""
    order = np.argsort(owner, kind="stable")
    owner, grams = owner[order], (grams[order] >> np.uint64(32)).astype(np.uint32)
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])[: len(owner)])
    if len(first):
        ends = np.append(first[1:], len(owner))
        ids = doc_ids.take(pa.array(owner[first]))
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array(np.arange(len(first)) % shards, pa.int64()),
            "docs": pa.array([[i] for i in ids.to_pylist()], pa.list_(doc_ids.type)), "owners": [b""] * len(first),
            "grams": [grams[a:b].tobytes() for a, b in zip(first.tolist(), ends.tolist())], "shared": [True] * len(first)})


def _shared_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """K-grams that several documents have, for each group (here called doc) with such a document."""
    shards: dict[int, list] = {}
    kind = None
    for batch in batches:
        kind = batch["docs"].type.value_type
        told = batch.filter(batch["shared"])
        if len(told):
            yield pa.RecordBatch.from_pydict({"doc": told["docs"].flatten(), "grams": told["grams"]})
        for row in batch.filter(pa.compute.invert(batch["shared"])).to_pylist():
            owners = np.frombuffer(row["owners"], np.uint32 if len(row["docs"]) > 65_535 else np.uint16)
            shards.setdefault(row["shard"], []).append((np.frombuffer(row["grams"], np.uint32), np.array(row["docs"])[owners]))
    for parts in shards.values():
        grams, docs = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(grams, kind="stable")
        grams, docs = grams[order], docs[order]
        same = grams[1:] == grams[:-1]
        shared = np.append(same, False) | np.insert(same, 0, False)
        grams, docs = grams[shared], docs[shared]
        order = np.argsort(docs, kind="stable")
        grams, docs = grams[order], docs[order]
        first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]])[: len(docs)])
        if len(first):
            ends = np.append(first[1:], len(docs)).tolist()
            yield pa.RecordBatch.from_pydict({
                "doc": pa.array(docs[first].tolist(), kind), "grams": [grams[a:b].tobytes() for a, b in zip(first.tolist(), ends)]})


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [pa.compress(text.as_buffer(), codec="zstd", asbytes=True) for text in batch["text"]]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "text_id": batch["text_id"], "size": pa.compute.binary_length(batch["text"]),
            "packed": pa.array(packed, pa.binary())})


def _texts(rows: pa.RecordBatch) -> Iterator[bytes]:
    """The texts of rows from :func:`_compressed`."""
    for size, packed in zip(rows["size"].to_pylist(), rows["packed"]):
        yield pa.decompress(packed.as_buffer(), size, codec="zstd", asbytes=True)


def _candidate_runs(length: int):
    """The runs of a group's texts whose k-gram is shared; equal runs of one slice carry their string once."""
    def runs(texts: Iterator[pa.RecordBatch], shared: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unique(np.frombuffer(b"".join([g for batch in shared for g in batch["grams"].to_pylist()]), np.uint32))
        for batch in texts:
            for rows in text_slices(batch.take(pa.compute.sort_indices(batch["doc_id"])), "packed"):
                carried: set[bytes] = set()
                for doc_id, text_id, text in zip(rows["doc_id"], rows["text_id"].to_pylist(), _texts(rows)):
                    start, size, gram = gram_runs(text, length)
                    short = (gram >> np.uint64(32)).astype(np.uint32)
                    found = np.flatnonzero(np.searchsorted(known, short, "right") > np.searchsorted(known, short))
                    strings = [text[a : a + n + length - 1] for a, n in zip(start[found].tolist(), size[found].tolist())]
                    keys = np.frombuffer(b"".join([blake2b(x, digest_size=16).digest() for x in strings]), np.int64).reshape(-1, 2)
                    # Rows come in order of doc_id, so the first to carry a string is its first owner here.
                    new = [None if x in carried else x for x in strings]
                    carried.update(strings)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([doc_id.as_py()] * len(found), doc_id.type),
                        "text_id": pa.array([text_id] * len(found), pa.int64()), "start": start[found],
                        "a": keys[:, 0], "b": keys[:, 1], "gram": gram[found].view(np.int64), "string": pa.array(new, pa.binary())})

    def group_runs(texts: pa.Table, shared: pa.Table) -> pa.Table:
        found = list(runs(texts.combine_chunks().to_batches(), shared.to_batches()))
        return pa.Table.from_batches(found, None if found else _RUNS.insert(0, pa.field("doc_id", texts["doc_id"].type)))

    return group_runs


_RUNS = pa.schema([("text_id", pa.int64()), ("start", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("gram", pa.int64()), ("string", pa.binary())])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` (bytes) in order of their first ``depth`` bytes, by two-stage sorting.

    Only suffixes smaller than their successors are sorted directly. Each of
    the others is its first byte, k times, before a suffix that starts with a
    smaller byte; going through the bytes in order, that suffix has its rank
    already, and k and this rank give the order.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(max(depth, 8), np.uint8)])
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))  # the last byte of each run of equal bytes
    after = change[np.searchsorted(change, np.arange(n))] + 1  # the first suffix with another byte
    smaller = padded[after] > text
    windows = np.ndarray((n,), f"S{depth}", padded.tobytes(), strides=(1,))
    direct = np.flatnonzero(smaller)
    # Integers sort much faster than strings, and the first eight bytes settle most of the order.
    heads = np.ndarray((n,), ">u8", padded.tobytes(), strides=(1,))
    direct = direct[np.argsort(heads[direct].astype(np.uint64))]
    direct = direct[np.argsort(windows[direct], kind="stable")]
    order, rank = np.empty(n, np.int64), np.empty(n + 1, np.int64)
    rank[n] = -1  # the empty suffix
    ends = np.cumsum(np.bincount(text, minlength=256))
    own = np.searchsorted(text[direct], np.arange(257))
    rest = np.flatnonzero(~smaller)
    rest = rest[np.argsort(text[rest], kind="stable")]
    induced = np.searchsorted(text[rest], np.arange(257))
    for byte in np.unique(text).tolist():
        sorted_directly = direct[own[byte] : own[byte + 1]]
        place = np.arange(ends[byte] - len(sorted_directly), ends[byte])
        order[place], rank[sorted_directly] = sorted_directly, place
        part = rest[induced[byte] : induced[byte + 1]]
        part = part[np.lexsort((rank[after[part]], after[part] - part))]
        place = np.arange(ends[byte] - len(sorted_directly) - len(part), ends[byte] - len(sorted_directly))
        order[place], rank[part] = part, place
    return order


def first_owners(strings: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For every start in every string, the least owner of the ``length`` bytes there."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    text = np.frombuffer(b"".join(strings), np.uint8)
    begin = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(strings)), sizes)
    order = suffix_array(text, length)
    order = order[order + length <= (begin + sizes)[row[order]]]  # starts whose bytes lie within their string
    # Neighbours with a common prefix of ``length`` bytes are one string.
    windows = np.ndarray((len(text) - length + 1,), f"V{length}", text.tobytes(), strides=(1,))
    new = np.concatenate([[True], windows[order[1:]] != windows[order[:-1]]])
    least = np.minimum.reduceat(owners[row[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
    found = np.empty(len(text), owners.dtype)
    found[order] = least
    return [found[a : a + n - length + 1] for a, n in zip(begin.tolist(), sizes.tolist())]


def _sorted_strings(length: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(map(len, held)):
            return
        rows = pa.Table.from_batches(held)
        shard = rows["shard"].to_numpy()
        for k in np.unique(shard):
            part = rows.filter(pa.array(shard == k))
            # Equal strings are sorted once, in the name of their first owner.
            part = part.take(pa.compute.sort_indices(part, [("a", "ascending"), ("b", "ascending"), ("owner", "ascending")]))
            a, b = part["a"].to_numpy(), part["b"].to_numpy()
            part = part.filter(pa.array(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])))
            firsts = first_owners(part["string"].to_pylist(), part["owner"].to_numpy(), length)
            # Per string and owner, the starts that this owner has first, as bits.
            sizes = np.fromiter(map(len, firsts), np.int64, len(firsts))
            owner, row = np.concatenate(firsts), np.repeat(np.arange(len(firsts)), sizes)
            bit = np.int64(1) << (np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
            order = np.lexsort((owner, row))
            owner, row, bit = owner[order], row[order], bit[order]
            new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (row[1:] != row[:-1])]))
            yield pa.RecordBatch.from_pydict({
                "a": part["a"].to_numpy()[row[new]], "b": part["b"].to_numpy()[row[new]], "first": owner[new],
                "mask": np.bitwise_or.reduceat(bit, new)})

    return sort


def _without_spans(length: int, whole_characters: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "packed"):
                runs = rows["runs"].flatten()
                start, mask = runs.field("start").to_numpy(), runs.field("mask").to_numpy()
                ends = np.cumsum(rows["runs"].value_lengths().to_numpy())
                kept, spans = [], []
                for text, a, b in zip(_texts(rows), np.append(0, ends[:-1]).tolist(), ends.tolist()):
                    data = np.frombuffer(text, np.uint8)
                    run, bit = np.nonzero(mask[a:b, None] >> np.arange(RUN) & 1)
                    starts = start[a:b][run] + bit
                    edges = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + length, minlength=len(data) + 1)
                    covered = np.cumsum(edges[:-1]) > 0
                    left = data[~covered].tobytes()
                    kept.append(left.decode(errors="ignore").encode() if whole_characters else left)
                    spans.append(int(np.count_nonzero(covered[1:] > covered[:-1])) + int(covered[0]))
                yield pa.RecordBatch.from_pydict({
                    "doc": rows["doc_id"], "of_text": rows["text_id"], "kept": pa.array(kept, pa.binary()),
                    "spans": pa.array(spans, pa.int64())})

    return remove


def _text_id(text: Column) -> Column:
    """Tells the texts of one doc_id apart, should rows repeat it."""
    return F.xxhash64(text_bytes(text))


def _first_copies(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per document its size and checksum, and the (copy, copied_text) that an earlier document equals."""
    text = text_bytes("text")
    known = saved(docs.select(
        "doc_id", _text_id(F.col("text")).alias("text_id"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text, 256).alias("sha256")), "text-checksums")
    first = known.groupBy(F.col("sha256").alias("s")).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = known.join(first, (F.col("sha256") == F.col("s")) & (F.col("doc_id") > F.col("first")))
    return known, saved(copies.select(F.col("doc_id").alias("copy"), F.col("text_id").alias("copied_text")).distinct(), "text-copies")


def _with_findings(rows: DataFrame, copies: DataFrame, shorter: DataFrame) -> DataFrame:
    """``rows`` (doc_id, text_id, ...) beside what is known of their texts, each row once."""
    # Rows that repeat a text of their document were shortened alike.
    shorter = shorter.dropDuplicates(["doc", "of_text"])
    return rows.join(copies, (F.col("doc_id") == F.col("copy")) & (F.col("text_id") == F.col("copied_text")), "left").join(
        shorter, (F.col("doc_id") == F.col("doc")) & (F.col("text_id") == F.col("of_text")), "left")


def _shortened(docs: DataFrame, known: DataFrame, copies: DataFrame, length: int, whole_characters: bool = False) -> DataFrame:
    """The documents that share passages with earlier ones, whole copies aside: doc, of_text, kept (bytes) and spans."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # A document without an id is neither earlier nor later than others.
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", _text_id(F.col("text")).alias("text_id"), text_bytes("text").alias("text")).where(
        F.octet_length("text") >= length).join(
        copies, (F.col("doc_id") == F.col("copy")) & (F.col("text_id") == F.col("copied_text")), "left_anti")
    n_bytes = known.agg(F.sum("n_bytes")).first()[0] or 0
    # A window of w hashes has a new least one every (w + 1) / 2 places on average.
    shards = max(1, -(-n_bytes * 2 // (length - GRAM + 2) // SHARD_GRAMS))
    # Answers go to groups of documents, since most documents have a k-gram in every shard.
    groups = max(1, -(-n_bytes // GROUP_BYTES))
    group = F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group")
    shared = (
        texts.select(group.alias("doc_id"), "text").mapInArrow(
            _gram_lists(length, shards), "shard long, docs array<long>, owners binary, grams binary, shared boolean")
        .repartition(shards, "shard").mapInArrow(_shared_grams, "doc long, grams binary")
    )
    # Texts are shuffled twice, so they travel compressed.
    packed = texts.mapInArrow(_compressed, f"doc_id {id_type}, text_id long, size int, packed binary")
    runs = saved(
        packed.withColumn("group", group).groupBy("group").cogroup(saved(shared, "shared-grams").groupBy("doc")).applyInArrow(
            _candidate_runs(length), f"doc_id {id_type}, text_id long, start long, a long, b long, gram long, string binary"), "candidate-runs")
    total = runs.agg(F.sum(F.octet_length("string"))).first()[0] or 0
    shards = max(1, -(-total // SHARD_BYTES))
    firsts = saved(
        runs.where("string IS NOT NULL").select(
            F.pmod("gram", F.lit(shards)).alias("shard"), "a", "b", F.col("doc_id").alias("owner"), "string")
        .repartition(shards, "shard").mapInArrow(_sorted_strings(length), f"a long, b long, first {id_type}, mask long"), "first-owners")
    removed = runs.select("doc_id", "text_id", "start", "a", "b").join(firsts, ["a", "b"]).where("first < doc_id").groupBy(
        F.col("doc_id").alias("d"), F.col("text_id").alias("t")).agg(F.collect_list(F.struct("start", "mask")).alias("runs"))
    return packed.join(removed, (F.col("doc_id") == F.col("d")) & (F.col("text_id") == F.col("t"))).select(
        "doc_id", "text_id", "size", "packed", "runs").mapInArrow(
        _without_spans(length, whole_characters), f"doc {id_type}, of_text long, kept binary, spans long")


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """What is left of every text without the passages that earlier documents have.

    A byte goes if a string of ``length`` bytes that covers it also starts in a
    document with a smaller doc_id; texts are UTF-8 and judged as they came.
    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept_sha256, in one row per row of ``docs``. NULL texts are empty; shorter
    texts and those with a NULL doc_id lose nothing. Rows that repeat a doc_id
    are judged alone and take nothing from each other.
    """
    known, copies = _first_copies(docs)
    shorter = saved(_shortened(docs, known, copies, length).select(
        "doc", "of_text", F.octet_length("kept").cast("long").alias("left"), "spans", F.sha2("kept", 256).alias("kept_sha256")), "shortened")
    whole_copy = F.col("copy").isNotNull() & (F.col("n_bytes") >= length)
    return (
        _with_findings(known, copies, shorter)
        .select(
            "doc_id", "n_bytes",
            F.when(whole_copy, F.col("n_bytes")).otherwise(F.coalesce(F.col("n_bytes") - F.col("left"), F.lit(0))).alias("n_removed"),
            F.when(whole_copy, F.lit(1)).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(whole_copy, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"))
    )


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with the passages removed that earlier documents have; n_chars, if there is one, follows.

    Characters of which a part goes are dropped whole. Rows stay, if need be with an empty text,
    those that repeat a doc_id included.
    """
    known, copies = _first_copies(docs)
    shorter = saved(_shortened(docs, known, copies, length, whole_characters=True).select("doc", "of_text", "kept"), "shortened")
    text = (
        F.when(F.col("copy").isNotNull() & (F.octet_length("row.text") >= length), F.lit(""))
        .otherwise(F.coalesce(F.col("kept").cast("string"), F.col("row.text")))
    )
    rows = _with_findings(
        docs.select("doc_id", _text_id(F.col("text")).alias("text_id"), F.struct("*").alias("row")), copies, shorter,
    ).select(F.col("row").withField("text", text).alias("row"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        rows = rows.select(F.col("row").withField("n_chars", F.char_length("row.text").cast(kind)).alias("row"))
    return rows.select("row.*")
