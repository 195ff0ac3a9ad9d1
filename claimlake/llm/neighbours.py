"""Nearest neighbours by cosine with cross-polytope hashing.

A pseudo-random rotation (sign flips and Hadamard transforms) turns a unit vector; its hash is the
signed axis that it then lies nearest to. Every vector is kept once in each of a few tables. A
query looks into the buckets of its nearest axes, most likely first, and all vectors found there
are compared exactly.

Vectors travel in packed blocks: a row holds the vectors of one bucket that a task has read. So
queries and candidates meet as blocks, and a comparison is a matrix product, not a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

TABLES = 4
PROBES = 32
ROTATIONS = 3
#: Found neighbours that a task holds before it drops those beyond the nearest.
HELD = 1 << 20

#: Slots for hashes of repeated ids. Every task holds the slots in use.
SLOTS = 1 << 20

FOUND = "query_id long, vec_id long, score double"


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation of ``table``; the dimension is padded to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    random = np.random.default_rng([table, size])
    for _ in range(ROTATIONS):
        turned *= random.choice([-1.0, 1.0], size)
        step = 1
        while step < size:
            pairs = turned.reshape(len(turned), -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(turned), size)
            step *= 2
        turned /= np.sqrt(size)
    return turned


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector after rotation, in any order."""
    turned = rotate(vectors, table)
    signed = np.concatenate([turned, -turned], axis=1)
    if probes >= signed.shape[1]:
        return np.tile(np.arange(signed.shape[1]), (len(vectors), 1))
    if probes == 1:
        return signed.argmax(axis=1)[:, None]
    return np.argpartition(-signed, probes, axis=1)[:, :probes]


def keep_nearest(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows (query, vector, score): each query's ``k`` best distinct vectors, ties to smaller ids."""
    found = found[np.lexsort((found["vec_id"], -found["score"], found["query_id"]))]
    new = np.ones(len(found), bool)
    new[1:] = (found["query_id"][1:] != found["query_id"][:-1]) | (found["vec_id"][1:] != found["vec_id"][:-1])
    found = found[new]
    starts = np.flatnonzero(np.concatenate([[True], found["query_id"][1:] != found["query_id"][:-1]])[: len(found)])
    rank = np.arange(len(found)) - np.repeat(starts, np.diff([*starts, len(found)]))
    return found[rank < k]


def _packed(vectors: DataFrame, tables: int, probes: int, side: str) -> DataFrame:
    """Blocks of the vectors in each bucket: ``size``, ``place``, and ids and floats as binary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            sizes = pa.compute.list_value_length(batch["embedding"]).to_numpy()
            for size in np.unique(sizes):
                of = np.flatnonzero(sizes == size)
                raw = np.stack(batch["embedding"].take(pa.array(of)).to_numpy(zero_copy_only=False))
                unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
                for table in range(tables):
                    axes = nearest_axes(unit, table, probes)
                    rows, axes = np.repeat(np.arange(len(of)), axes.shape[1]), axes.ravel()
                    order = np.argsort(axes, kind="stable")
                    places, starts = np.unique(axes[order], return_index=True)
                    groups = np.split(rows[order], starts[1:])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([size] * len(places), pa.int32()), pa.array(places + table * 4 * size, pa.int64()),
                            pa.array([ids[of[g]].tobytes() for g in groups], pa.binary()), pa.array([raw[g].tobytes() for g in groups], pa.binary()),
                        ],
                        names=["size", "place", f"{side}_ids", f"{side}_vectors"],
                    )

    return vectors.mapInArrow(run, f"size int, place long, {side}_ids binary, {side}_vectors binary")


def _search(queries: DataFrame, vectors: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype([("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)])
        held = np.empty(0, kind)
        for row in (row for batch in batches for row in batch.to_pylist()):
            q, v = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["v_ids"], np.int64)
            a, b = (np.frombuffer(row[x], np.float64).reshape(-1, row["size"]) for x in ("q_vectors", "v_vectors"))
            # einsum adds in the same order for every pair, so equal vectors get equal scores.
            scores = np.einsum("qd,vd->qv", a, b) / np.sqrt(np.einsum("qd,qd->q", a, a)[:, None] * np.einsum("vd,vd->v", b, b))
            scores[q[:, None] == v] = -np.inf
            order = np.lexsort((np.broadcast_to(v, scores.shape), -scores), axis=1)[:, : k + 1]
            found = np.empty(order.shape, kind)
            found["query_id"], found["vec_id"], found["score"] = q[:, None], v[order], np.take_along_axis(scores, order, axis=1)
            held = np.concatenate([held, found[found["score"] > -np.inf]])
            if len(held) > HELD:
                held = keep_nearest(held, k)
                if len(held) > HELD // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(held[c].copy()) for c in kind.names], names=kind.names)
                    held = held[:0]
        held = keep_nearest(held, k)
        yield pa.RecordBatch.from_arrays([pa.array(held[c].copy()) for c in kind.names], names=kind.names)

    # Packing multiplies the queries, which Spark doesn't foresee: it would gather them all on the driver to broadcast them.
    pairs = _packed(queries, tables, probes, "q").join(_packed(vectors, tables, 1, "v").hint("merge"), ["size", "place"])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.mapInArrow(compare, FOUND).distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _without_repeats(vectors: DataFrame) -> DataFrame:
    """One row for each ``vec_id``, with its least ``embedding``.

    Only ids that share a slot with a repeated one are grouped. All others stay where they are read,
    many to a task, which keeps blocks large.
    """
    placed = vectors.withColumn("slot", F.pmod(F.xxhash64("vec_id"), F.lit(SLOTS)))
    repeated = F.broadcast(placed.groupBy("vec_id", "slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("slot").distinct())
    grouped = placed.join(repeated, "slot", "left_semi").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return placed.join(repeated, "slot", "left_anti").select("vec_id", "embedding").union(grouped)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is an SQL condition on ``vec_id``.
    The score is the cosine in double precision; ties go to the smaller vec_id. Vectors that are
    null, zero, empty or hold null or non-finite numbers take no part, nor do rows without id.
    Vectors of different length are never compared. Rows that repeat an id count as one, the one with the
    least embedding. A query whose buckets hold fewer than ``k`` vectors is compared with all vectors.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    )
    # Repeats would take the places of other neighbours within a block.
    usable = _without_repeats(usable)
    queries = usable.where(is_query).hint("rebalance")
    found = _search(queries, usable, k, TABLES, PROBES).checkpoint()
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti")
    if short.isEmpty():
        return found.select("query_id", "rank", "vec_id", "score")
    exact = _search(short, usable, k, 1, 1 << 30)
    return found.join(full.toDF("query_id"), "query_id", "left_semi").union(exact).select("query_id", "rank", "vec_id", "score")
