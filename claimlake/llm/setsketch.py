"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. A sketch has a register for each of many hash
functions: the smallest hash over the set, as the minimum of exponential variables, rounded to an
exponentially spaced level. The sketch of a union is the maximum of two sketches, and the more
two sets share, the more registers agree.

Steps, none of which compares all members of a group with each other:

1. Documents with equal sets are one class from here on.
2. Bands of registers put similar classes into buckets. Each class is compared with the class it
   shares most buckets with among those that lead a bucket. This is done once more with
   leaders from the largest component of each bucket. It finds most links.
3. What is left in a bucket outside its largest component is held against the whole bucket, block
   by block and once for all buckets of that component. The likelihood of the registers rules out pairs that can't reach the threshold, and
   a parity map of each set proves for most of the others that too many shingles differ.
4. All links are confirmed on the full sets before they count.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_path
from .shingles import mix, shingle_set

REGISTERS = 512
BASE = 1.2
BANDS, BAND_REGISTERS = 40, 6
#: Registers rule a pair out when its threshold similarity is this many deviations off.
DEVIATIONS = 4.0
#: Classes of a bucket that are compared as one block.
BLOCK = 1024
#: Pairs that are confirmed together, on average.
TILE_PAIRS = 2000
#: Bits of a parity map, a power of two.
PARITY_BITS = 2048
#: Bits of the sieve that picks the documents whose sets are needed.
SIEVE_BITS = 1 << 20

_FACTORS = np.random.default_rng(11).integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers (uint8) of a non-empty set of hashes; higher levels for smaller minima."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(least, (_FACTORS[:, None] * values[None, at : at + 1024]).min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 20, 0, 255).astype(np.uint8)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a sketch."""
    banded = registers[: BANDS * BAND_REGISTERS].reshape(BANDS, BAND_REGISTERS).astype(np.uint64)
    return mix(banded @ (np.uint64(256) ** np.arange(BAND_REGISTERS, dtype=np.uint64))).view(np.int64)


def may_reach(threshold: float, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether set similarity ``threshold`` is likely enough for pairs of sketches.

    The likelihood of a similarity given both sets' sizes depends on how many registers are
    higher in one sketch, higher in the other, and equal.
    """
    u = n_a / (n_a + n_b)
    v = 1 - u
    higher, lower = (a > b).sum(axis=1), (a < b).sum(axis=1)

    def differ(share: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.maximum(share, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    def likelihood(similarity: float) -> np.ndarray:
        p, q = differ(u - v * similarity), differ(v - u * similarity)
        equal = np.log(np.maximum(1 - p - q, 1e-9))
        return higher * np.log(p) + lower * np.log(q) + (REGISTERS - higher - lower) * equal

    best = np.max([likelihood(s) for s in np.linspace(0, threshold, 17)], axis=0)
    return best - likelihood(threshold) <= DEVIATIONS**2 / 2


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """Bits (packed) that tell for each slot whether an odd number of hashes falls into it.

    What two sets share cancels out, so the maps of two sets differ in at most as many bits as
    there are shingles that only one of them has.
    """
    slots = (shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=PARITY_BITS) % 2 == 1)


def written(rows: DataFrame) -> DataFrame:
    """The rows as a table in the shared folder.

    Unlike a checkpoint, a table tells Spark its size, so joins with small ones need no shuffle.
    """
    spark = rows.sparkSession
    path = run_path(spark, "near-duplicates")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _blob(x: np.ndarray) -> bytes:
    return x.tobytes()


def describe(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` and ``sketch`` of each row; the last two are null for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingle_set(text.as_py(), words) for text in batch["text"])
            rows = [
                (len(s), hashlib.blake2b(_blob(s), digest_size=16).digest(), _blob(sketch(s))) if len(s) else (0, None, None)
                for s in sets
            ]
            sizes, hashes, sketches = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_hash", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_hash binary, sketch binary")


def _buckets(classes: DataFrame) -> DataFrame:
    """``band``, ``key``, ``id``, ``lead`` of all classes that share a bucket; the smallest id leads it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [band_keys(np.frombuffer(s.as_py(), np.uint8)) for s in batch["sketch"]]
            yield pa.RecordBatch.from_pydict({
                "band": pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(keys))),
                "key": pa.array(np.concatenate([np.empty(0, np.int64), *keys])),
                "id": pa.array(np.repeat(batch["id"].to_numpy(), BANDS)),
            })

    rows = classes.select("id", "sketch").mapInArrow(run, "band int, key long, id long")
    shared = rows.groupBy("band", "key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last")
    return rows.join(shared.drop("last"), ["band", "key"])


def _sets_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id`` and ``shingles`` (binary) of the documents in ``ids``, without shuffling all texts.

    A bit map of fixed size, made from the ids, lets few other documents pass.
    """
    positions = ids.select(F.pmod(F.xxhash64("id"), F.lit(SIEVE_BITS)).cast("int").alias("bit")).distinct()
    sieve = np.zeros(SIEVE_BITS, bool)
    sieve[positions.toPandas()["bit"].to_numpy(dtype=np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(sieve))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch["bit"].to_numpy()]))
            sets = [_blob(shingle_set(text.as_py(), words)) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.binary())], names=["id", "shingles"])

    bit = F.pmod(F.xxhash64("id"), F.lit(SIEVE_BITS)).cast("int").alias("bit")
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    return known.select("id", "text", bit).mapInArrow(run, "id long, shingles binary").join(ids, "id", "left_semi")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets reach the threshold.

    A set may stand in many pairs. So pairs are laid out in a grid of tiles by hashes of both
    ids, and a set travels once to each tile that needs it, not once for each pair.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        own = {i: np.frombuffer(s.as_py(), np.uint64) for i, s in zip(right["id"].to_pylist(), right["shingles"])}
        keep = []
        for a, b in zip(left["a"].to_pylist(), left["b"].to_pylist()):
            x, y = own[a], own[b]
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        return left.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = written(pairs)
    side = F.lit(1 + math.isqrt(pairs.count() // TILE_PAIRS))
    tiled = pairs.select("a", "b", F.pmod(F.xxhash64("a"), side).alias("row"), F.pmod(F.xxhash64("b"), side).alias("column"))
    needed = tiled.select(F.col("row").alias("at_row"), F.col("column").alias("at_column"), F.explode(F.array("a", "b")).alias("id")).distinct().join(sets, "id")
    return tiled.groupBy("row", "column").cogroup(needed.groupBy("at_row", "at_column")).applyInArrow(run, "a long, b long")


def link_components(links: DataFrame) -> DataFrame:
    """``id``, ``component`` (smallest id reachable) for all ids in the pairs ``a``, ``b``.

    Each round gives an id the smallest label around it, then that label's own label, so chains
    shorten by half; rounds go on until no label changes.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).toDF("id", "other").distinct())
    labels = written(both.groupBy("id").agg(F.min("other").alias("m")).select("id", F.least("id", "m").alias("component")))
    while True:
        near = both.join(labels.toDF("other", "c"), "other").groupBy("id").agg(F.min("c").alias("c"))
        step = labels.join(near, "id").select("id", "component", F.least("component", "c").alias("c"))
        jump = labels.toDF("c", "further")
        new = written(step.join(jump, "c", "left").select("id", "component", F.least("c", "further").alias("c")))
        labels = new.select("id", F.col("c").alias("component"))
        if new.where("c < component").isEmpty():
            return labels


def _largest(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, with the bucket's largest as ``main``."""
    labelled = buckets.drop("lead").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (
        labelled.groupBy("band", "key", "component").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
        .groupBy("band", "key").agg(
            F.max_by(F.struct("component", "first"), F.struct("n", "component")).alias("most"),
            F.count(F.lit(1)).alias("components"),
        )
        .where("components > 1").select("band", "key", F.col("most.component").alias("main"), F.col("most.first").alias("lead"))
    )
    return labelled.join(mixed, ["band", "key"])


def _most_shared(members: DataFrame) -> DataFrame:
    """For each ``id`` the ``lead`` that it shares most buckets with, as a pair ``a``, ``b``."""
    shared = members.where("id != lead").groupBy("id", "lead").agg(F.count(F.lit(1)).alias("n"))
    return shared.groupBy("id").agg(F.max_by("lead", F.struct("n", -F.col("lead"))).alias("a")).withColumnRenamed("id", "b")


def _parities(sets: DataFrame) -> DataFrame:
    """``id`` and ``parity`` of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = [_blob(parity_map(np.frombuffer(s.as_py(), np.uint64))) for s in batch["shingles"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(maps, pa.binary())], names=["id", "parity"])

    return sets.select("id", "shingles").mapInArrow(run, "id long, parity binary")


def _remaining_pairs(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that share a bucket, aren't connected yet and may reach the threshold.

    A group of near copies fills much the same bucket in every band. So buckets with the same largest
    component are taken together: a class travels once for all of them, and its sketch tells again
    which buckets it is in.
    """

    def side(members: list[dict]) -> tuple[np.ndarray, ...]:
        ids, sizes, owners = (np.array([m[k] for m in members], np.int64) for k in ("id", "n_shingles", "component"))
        sketches = np.frombuffer(b"".join(m["sketch"] for m in members), np.uint8).reshape(-1, REGISTERS)
        parities = np.frombuffer(b"".join(m["parity"] for m in members), np.uint8).reshape(-1, PARITY_BITS // 8)
        return ids, sizes, owners, sketches, parities, np.array([band_keys(s) for s in sketches])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(batch.num_rows)):
            found = [np.empty((2, 0), np.int64)]
            ids, sizes, owners, sketches, parities, keys = side(row["every"])
            for i, n, owner, own, own_parity, own_keys in zip(*side(row["apart"])):
                # Two classes that both stand apart meet twice; one meeting counts.
                near = (owners != owner) & ((owners == row["main"]) | (i < ids))
                near = np.flatnonzero(near & (100 * np.minimum(n, sizes) >= percent * np.maximum(n, sizes)))
                near = near[(keys[near] == own_keys).any(axis=1)]
                near = near[may_reach(percent / 100, own[None], sketches[near], n, sizes[near])]
                differ = np.bitwise_count(parities[near] ^ own_parity).sum(axis=1, dtype=np.int64)
                near = near[(100 + percent) * differ <= (100 - percent) * (n + sizes[near])]
                found.append(np.sort(np.stack([np.full(len(near), i), ids[near]]), axis=0))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    members = members.select("main", "id", "component").distinct()
    sizes = members.groupBy("main").agg(F.count(F.lit(1)).alias("size"))
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK)).alias("block")
    members = members.join(sizes, "main").select("main", "id", "component", block).join(classes, "id")
    member = F.collect_list(F.struct("id", "n_shingles", "component", "sketch", "parity"))
    every = members.groupBy("main", "block").agg(member.alias("every")).drop("block")
    apart = members.where("component != main").groupBy("main", "block").agg(member.alias("apart")).drop("block")
    return every.join(apart, "main").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by ``100 * shared shingles >= percent * all shingles of both``.

    Returns for each row ``doc_id``, ``n_shingles`` (size of its set of ``words``-word shingles),
    ``component_id`` (smallest doc_id reachable over links, itself included) and ``kept`` (whether
    it is that document). Null or empty texts are linked with nothing. Rows that repeat a doc_id
    are one document. A row without doc_id takes part only as a copy: it belongs to the group
    that holds an equal set and is kept if there is none. Other columns are ignored.
    """
    described = written(describe(docs, words))
    classes = written(
        described.where("set_hash is not null and doc_id is not null").groupBy("set_hash")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    buckets = written(_buckets(classes))
    sets = written(_sets_of(docs, buckets.select("id").distinct(), words))
    links = written(_confirmed(_most_shared(buckets), sets, percent))
    apart = _largest(buckets, link_components(links)).where("component != main")
    links = written(links.union(_confirmed(_most_shared(apart), sets, percent)))
    members = written(_largest(buckets, link_components(links)))
    known = classes.drop("set_hash").join(_parities(sets), "id")
    links = links.union(_confirmed(_remaining_pairs(members, known, percent), sets, percent))
    return (
        described.drop("sketch").join(classes.select("set_hash", "id"), "set_hash", "left")
        .join(link_components(links), "id", "left")
        .withColumn("component_id", F.coalesce("component", "id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
    )
