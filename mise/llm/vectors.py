"""Near-duplicate embeddings, found by binary codes of randomly rotated vectors.

A unit vector is rotated into ``CODE_BITS`` dimensions, of which its code keeps
the signs. With the stored correction factor, the product of one vector's code
with another vector estimates their cosine without bias, and the factor also
bounds the error. Pairs that share a band of code bits are estimated; those
whose upper bound reaches the threshold are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.llm.common import component_labels, components, saved, whole_groups

BAND_BITS, BANDS = 16, 20
CODE_BITS = BAND_BITS * BANDS
#: Half-width of the confidence interval in standard deviations of the estimate.
CONFIDENCE = 4.0
#: Vectors of one bucket that a task compares at once; larger buckets are cut into pairs of blocks.
BLOCK = 1_000
#: Pairs that are computed at once.
PAIRS = 200_000


@cache
def rotation(dimensions: int) -> np.ndarray:
    """The first ``dimensions`` columns of a random rotation of the code space, or as many as it has."""
    bits = -(-max(CODE_BITS, dimensions) // BAND_BITS) * BAND_BITS
    return np.linalg.qr(np.random.default_rng(dimensions).standard_normal((bits, dimensions)))[0]


class Codes:
    """Binary codes of unit vectors, with what is needed to estimate cosines from them."""

    def __init__(self, units: np.ndarray):
        turn = rotation(units.shape[1])
        rotated = units @ turn.T
        signs = np.where(rotated > 0, 1.0, -1.0) / np.sqrt(len(turn))
        self.bands = np.packbits(rotated > 0, axis=1).view(">u2")[:, :BANDS]
        #: How far a code points the way of its vector: the correction factor.
        self.factor = np.einsum("ij,ij->i", signs, rotated)
        self.decoded = (signs @ turn) / self.factor[:, None]
        self.error = CONFIDENCE * np.sqrt((1 - self.factor**2) / self.factor**2 / (len(turn) - 1))

    def may_reach(self, a: np.ndarray, units: np.ndarray, threshold: float) -> np.ndarray:
        """Whether the cosines of coded vectors ``a`` with ``units`` may be ``threshold`` or more."""
        return np.einsum("ij,ij->i", self.decoded[a], units) + self.error[a] >= threshold


def _unit_vectors(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.float64).reshape(len(packed), -1)


def _pack(column: str, id_type: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for values in batch[column].to_pylist():
                vector = np.array(values or [np.nan], np.float64)  # a NULL component becomes NaN
                size = np.abs(vector).max()
                if np.isfinite(size) and size > 0:
                    vector = vector / size  # so that no square over- or underflows
                    units.append((vector / np.linalg.norm(vector) + 0.0).tobytes())
                else:
                    units.append(None)
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "unit": pa.array(units, pa.binary())})

    return pack, f"vec_id {id_type}, unit binary"


def _in_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(unit) for unit in batch["unit"].to_pylist()])
        for size in np.unique(sizes):
            rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
            bands = Codes(_unit_vectors(rows["unit"])).bands
            for band in range(BANDS):
                bucket = (int(size) << 32) + (band << BAND_BITS) + bands[:, band].astype(np.int64)
                yield pa.RecordBatch.from_pydict({"bucket": bucket, **{c: rows[c] for c in rows.schema.names}})


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "low", "high"]):
            widths = table["bucket"].to_numpy() >> 32
            for width in np.unique(widths):
                yield _links(table.filter(pa.array(widths == width)), threshold)

    return compare


def _links(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """The linked vectors of some buckets: their weight of links first found here, and a spanning forest."""
    units = _unit_vectors(rows["unit"])
    codes = Codes(units)
    ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    bucket, low, high, block = (rows[c].to_numpy() for c in ("bucket", "low", "high", "block"))
    band = (bucket >> BAND_BITS) & 0xFFFF
    group = np.cumsum((np.diff(bucket, prepend=-1) != 0) | (np.diff(low, prepend=-1) != 0) | (np.diff(high, prepend=-1) != 0))
    last = np.searchsorted(group, group, "right") - 1  # each row's last companion
    links, left, right = np.zeros(len(ids), np.int64), [], []
    going, step = np.arange(len(ids)), 1
    while len(going := going[going + step <= last[going]]):
        for start in range(0, len(going), PAIRS):
            a = going[start : start + PAIRS]
            b = a + step
            # Two blocks meet in one task only to compare across them.
            apart = (low[a] == high[a]) | (block[a] != block[b])
            a, b = a[apart], b[apart]
            near = codes.may_reach(a, units[b], threshold)
            a, b = a[near], b[near]
            exact = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
            a, b = a[exact], b[exact]
            # A pair counts in the first band that it shares.
            first = np.argmax(codes.bands[a] == codes.bands[b], axis=1) == band[a]
            a, b = a[first], b[first]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            left.append(a)
            right.append(b)
        step += 1
    none = np.empty(0, np.int64)
    roots = component_labels(len(ids), np.concatenate([none, *left]), np.concatenate([none, *right]))
    linked = np.flatnonzero(links)
    return pa.RecordBatch.from_pydict({"src": ids[linked], "dst": ids[roots[linked]], "links": links[linked]})


def similar_vectors(embeddings: DataFrame, threshold: float = 0.95, column: str = "embedding") -> DataFrame:
    """Links vectors with a cosine of ``threshold`` or more, and groups them.

    Returns per row vec_id, n_links (other vectors linked directly),
    component_id (the least vec_id reachable by links) and kept (whether that
    is its own). Vectors that are NULL, empty, zero, or hold NULL or non-finite
    components link with nothing, nor do vectors of different lengths. Equal
    vectors are compared once for all. Bands find a pair at the threshold with
    a chance of 98 %, and closer ones nearly always.
    """
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    pack, schema = _pack(column, id_type)
    packed = saved(embeddings.select("vec_id", column).mapInArrow(pack, schema), "units")
    distinct = saved(packed.where("unit IS NOT NULL").groupBy("unit").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-units")
    columns = f"bucket long, unit binary, vec_id {id_type}, copies long"
    in_bands = distinct.mapInArrow(_in_bands, columns)
    # Few buckets are large; only they are cut into blocks, and every two blocks meet in one task.
    large = saved(in_bands.groupBy(F.col("bucket").alias("large")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
                  .where("blocks > 1"), "large-buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    other = F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))
    met = (
        in_bands.join(large, F.col("bucket") == F.col("large"), "left")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
        .withColumn("other", other)
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .select("bucket", "low", "high", "block", "vec_id", "copies", "unit")
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    )
    found = saved(met.mapInArrow(_compare(threshold), f"src {id_type}, dst {id_type}, links long"), "vector-links")
    groups = components(
        distinct.select(F.col("vec_id").alias("v")), found.where("src <> dst").select("src", "dst"))
    near = found.groupBy(F.col("src").alias("v")).agg(F.sum("links").alias("links"))
    known = distinct.join(groups.join(near, "v", "left"), F.col("vec_id") == F.col("v")).select(
        F.col("unit").alias("same"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component")
    return packed.join(known, F.col("unit") == F.col("same"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))
