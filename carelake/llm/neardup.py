"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct shingles.  128 minima of that set serve twice:
bands of four minima bring likely partners together, and the lowest four bits of
each, packed into eight numbers, estimate a pair's similarity by counting bits.
Unequal minima agree on four bits by chance once in 16, and the estimate is corrected
for that.  Two documents of the wanted similarity meet in no band with a probability
under 1e-7, and are estimated too low to be confirmed with one as small.  Links are confirmed on
the full sets.

Equal sets count once.  Each band first links its members to one of them; what is
linked forms clusters.  Only bands with several clusters compare further, and there
only members outside the band's largest cluster, so a large group of copies costs its
size and not its square.

Defined results: null and empty texts have an empty set and are linked with nothing.
A text shorter than a shingle is one shingle as a whole.  Rows that share an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.arrays import find_each, opened, stored
from carelake.llm.blocks import Block, blocks, mix
from carelake.llm.components import components
from carelake.llm.staging import stage
from carelake.llm.workers import map_batches

BANDS, BAND_ROWS, BITS = 32, 4, 4
MINIMA = BANDS * BAND_ROWS
SLACK = 0.2  # how far below the threshold an estimate may lie: over five standard deviations
WANTED = (("wanted", "u1"),)

_RANDOM = np.random.Generator(np.random.PCG64(8))
_FLIPS = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint32)[:, None]
_FACTORS = (_RANDOM.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_WHERE = np.arange(BANDS, dtype=np.uint64)
_AT_ONCE = 4096


def shingle_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, words compared without regard to ASCII case."""
    words = block.hashes(lower=True)
    rolled = words[:max(0, len(words) - size + 1)].copy()
    for i in range(1, size):
        rolled = mix(rolled * np.uint64(3) + words[i:len(words) - size + 1 + i])
    for a, b in zip(block.first[:-1].tolist(), block.first[1:].tolist()):
        if b - a >= size:
            yield np.unique(rolled[a:b - size + 1])
        else:
            whole = words[a:min(a + 1, b)]
            for i in range(a + 1, b):
                whole = mix(whole * np.uint64(5) + words[i:i + 1])
            yield whole


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set."""
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), _AT_ONCE):
        np.minimum(least, ((short[i:i + _AT_ONCE] ^ _FLIPS) * _FACTORS).min(axis=1), out=least)
    return least


def signatures(docs: DataFrame, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, band keys and packed low bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets = list(shingle_sets(block, size))
                least = np.stack([minima(s) for s in sets]).astype(np.uint64)
                bands = _WHERE.repeat(len(sets)).reshape(BANDS, -1).T.copy()
                for i in range(BAND_ROWS):
                    bands = mix(bands * np.uint64(5) + least[:, i::BAND_ROWS])
                # One plane per low bit, so that a pair's unequal minima are the union of its unequal planes.
                planes = [((least >> np.uint64(i)) & np.uint64(1)).astype(np.uint8) for i in range(BITS)]
                packed = np.packbits(np.stack(planes, axis=1), axis=2).reshape(len(sets), -1).view(np.uint64)
                digest = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (
                    lambda s: s.sum(dtype=np.uint64), lambda s: mix(s ^ np.uint64(99)).sum(dtype=np.uint64))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.rows.start, len(sets)), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, digest),
                     *[pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
                       for x in (bands, packed)]], names=["id", "n_shingles", "d1", "d2", "bands", "packed"])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), run,
                       f"id {kind},n_shingles bigint,d1 bigint,d2 bigint,bands array<bigint>,packed array<bigint>")


def estimated_similarity(a: str, b: str) -> Column:
    """Share of equal minima, from the number of equal low bits corrected for chance."""
    words = MINIMA // 64
    differing = " + ".join("bit_count(" + " | ".join(f"({a}[{i}] ^ {b}[{i}])" for i in range(word, words * BITS, words)) + ")"
                           for word in range(words))
    return (1 - F.expr(differing) / MINIMA - 2.0 ** -BITS) / (1 - 2.0 ** -BITS)


def _sets(docs: DataFrame, ids: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """The full shingle sets of some documents, which tasks pick out where they read them, so no texts are shuffled."""
    table = stored(ids.select(F.xxhash64("id").alias("key")).distinct().withColumn("wanted", F.lit(1)), "wanted-documents", WANTED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(find_each(opened(*table), batch.column(2).to_numpy().view(np.uint64))["wanted"] > 0))
            for block in blocks(batch.column(1)):
                sets = list(shingle_sets(block, size))
                at = np.append(0, np.cumsum([len(s) for s in sets]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.rows.start, len(sets)),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))], names=["id", "shingles"])

    rows = docs.select(F.col(key).alias("id"), text, F.xxhash64(key).alias("hash"))
    return stage(map_batches(rows, run, f"id {docs.schema[key].dataType.simpleString()},shingles array<bigint>"), "shingle-sets")


def _overlap(x: str, y: str, percent: int) -> Column:
    """Whether two full sets share ``percent`` of their union."""
    return (100 + percent) * F.size(F.array_intersect(x, y)) >= percent * (F.size(x) + F.size(y))


def _confirmed(docs: DataFrame, pairs: DataFrame, percent: int, size: int, key: str, text: str) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough."""
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), size, key, text)
    return pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b") \
        .filter(_overlap("x", "y", percent)).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's set size and component: the smallest id reachable over links of ``percent`` similarity."""
    signed = stage(signatures(docs, size, key, text), "signatures")
    classes = signed.filter("n_shingles > 0").groupBy("d1", "d2", "n_shingles").agg(F.min("id").alias("first"))
    members = stage(signed.select("id", "n_shingles", "d1", "d2").join(classes, ["d1", "d2", "n_shingles"], "left")
                    .select("id", "n_shingles", F.coalesce("first", "id").alias("first")), "equal-sets")
    firsts = signed.filter("n_shingles > 0").join(classes.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    banded = firsts.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.min_by("id", "n_shingles").alias("core")) \
        .filter("low < high").select("band", "low", "core")
    banded = stage(banded.drop("n_shingles").join(shared, "band"), "shared-bands")
    looks = firsts.select("id", "n_shingles", "packed")

    def alike(a: str, b: str, n: str, m: str) -> Column:
        return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (estimated_similarity(a, b) >= percent / 100 - SLACK)

    # The smallest set of a band is closest to what its members have in common.
    hubs = banded.select(F.explode(F.array("low", "core")).alias("hub"), "id").filter("hub != id") \
        .select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b")).distinct()
    pairs = stage(hubs.join(looks.toDF("a", "n", "p"), "a").join(looks.toDF("b", "m", "q"), "b").filter(alike("p", "q", "n", "m"))
                  .select("a", "b"), "pairs")
    links = stage(_confirmed(docs, pairs, percent, size, key, text), "links")
    cluster = components(links).toDF("id", "cluster")

    # Bands that hold several clusters: whoever is outside the largest one meets the others.  Most bands of a
    # group have the same core, so members meet once per core, and full sets are compared where they meet.
    placed = banded.select("band", "core", "id").join(cluster, "id", "left").withColumn("cluster", F.coalesce("cluster", "id"))
    mixed = placed.groupBy("band").agg(F.min("cluster").alias("one"), F.max("cluster").alias("other")).filter("one < other")
    placed = stage(placed.join(mixed, "band", "left_semi").select("core", "id", "cluster").distinct(), "contested")
    largest = placed.groupBy("core", "cluster").count().groupBy("core").agg(F.max_by("cluster", "count").alias("largest"))
    sets = _sets(docs, placed.select("id").distinct(), size, key, text).dropDuplicates(["id"])
    placed = stage(placed.join(largest, "core").join(looks, "id").join(sets, "id"), "contested-sets")
    outside = placed.filter("cluster != largest").select(
        "core", *[F.col(c).alias(f"_{c}") for c in ("id", "cluster", "n_shingles", "packed", "shingles")])
    more = stage(placed.join(outside, "core").filter(
        (F.col("cluster") != F.col("_cluster")) & ((F.col("cluster") == F.col("largest")) | (F.col("_id") < F.col("id")))
        & alike("_packed", "packed", "_n_shingles", "n_shingles") & _overlap("shingles", "_shingles", percent))
        .select(F.col("_id").alias("a"), F.col("id").alias("b")), "more-links")
    if not more.isEmpty():
        cluster = components(links.unionByName(more)).toDF("id", "cluster")
    return members.join(cluster.toDF("first", "cluster"), "first", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("cluster", "first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of every component, the one with the smallest id; columns as they are."""
    gone = near_duplicates(docs, percent, size, key, text).filter(F.col(key) != F.col("component_id")).select(F.col(key).alias("_gone"))
    return docs.join(gone, docs[key] == F.col("_gone"), "left_anti")
