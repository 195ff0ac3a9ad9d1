"""Groups of near-duplicate embeddings by an epsilon grid order join.

Two unit vectors that are similar enough lie at most epsilon apart, and so do their projections on any
axes. Vectors are projected on the leading principal axes, cut into grid cells as wide as epsilon and
sorted by label and cells. Equal lengths of this sequence become intervals, each with the box that
its projections fill. Intervals are joined recursively, from the whole sequence down to a few vectors:
a pair of intervals is split further only if both hold a common label and their boxes come within
epsilon. So distant parts are never compared, and all that is left is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .setsketch import link_components

#: Principal axes whose cells order the vectors; the rest of a vector counts as one more axis, by its length.
AXES = 8
#: Vectors of an interval that is sent to a task, and of one that is compared without splitting.
INTERVAL, LEAF = 2048, 128
#: Intervals that make one interval of the next level.
FAN = 16
#: Room for rounding when boxes are compared.
SLACK = 1e-6


def rows_of(embeddings: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a list column as rows of ``size`` numbers: as they are, and with length 1."""
    raw = np.zeros((len(embeddings), size))
    raw[np.arange(size) < embeddings.value_lengths().to_numpy()[:, None]] = embeddings.flatten().to_numpy()
    return raw, raw / np.linalg.norm(raw, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The leading principal axes of all vectors at length 1, as columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            unit = rows_of(batch["embedding"], size)[1]
            products += unit.T @ unit
        row, column = np.indices(products.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (row, column, products)], names=["row", "column", "x"])

    parts = vectors.select("embedding").mapInArrow(run, "row int, column int, x double")
    products = np.zeros((size, size))
    for row, column, x in parts.groupBy("row", "column").agg(F.sum("x")).toLocalIterator():
        products[row, column] = x
    return np.linalg.eigh(products)[1][:, ::-1][:, :AXES]


def project(unit: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Places on the axes, and the length of what lies off them; no two vectors are nearer than their places."""
    along = unit @ axes
    return np.column_stack([along, np.sqrt(np.maximum(0, 1 - np.square(along).sum(axis=1)))])


def box_gap(a: np.ndarray, b: np.ndarray) -> float:
    """Squared distance between the boxes around two sets of places."""
    gaps = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
    return np.square(np.maximum(gaps, 0)).sum()


def _intervals(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """The grid order in intervals: ``number``, their rows as binary, and the box and labels they cover."""
    size = len(axes)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = np.floor(rows_of(batch["embedding"], size)[1] @ axes / epsilon).astype(np.int32)
            offsets = pa.array(np.arange(len(cut) + 1) * cut.shape[1], pa.int32())
            yield batch.append_column("cell", pa.ListArray.from_arrays(offsets, pa.array(cut.ravel())))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, INTERVAL) for at in range(0, whole.num_rows, INTERVAL)):
                raw, unit = rows_of(batch["embedding"], size)
                labels, places = batch["label"].to_numpy(), project(unit, axes)
                yield pa.RecordBatch.from_pylist([{
                    "ids": batch["vec_id"].to_numpy().tobytes(), "labels": labels.tobytes(), "vectors": raw.tobytes(),
                    "first": labels[0], "last": labels[-1], "low": places.min(axis=0).tolist(), "high": places.max(axis=0).tolist(),
                }])

    kind = vectors.schema["embedding"].dataType.simpleString()
    parts = max(1, math.ceil(vectors.count() / INTERVAL))
    ordered = (
        vectors.mapInArrow(cells, f"vec_id long, label long, embedding {kind}, cell array<int>")
        .repartitionByRange(parts, "label", "cell", "vec_id").sortWithinPartitions("label", "cell", "vec_id")
    )
    packed = ordered.drop("cell").mapInArrow(
        pack, "ids binary, labels binary, vectors binary, first long, last long, low array<double>, high array<double>"
    )
    # Written once, so that the order stays the same from here on.
    packed = packed.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"), "*").checkpoint()
    inner = F.col("at").bitwiseAND((1 << 33) - 1)
    width = packed.agg(F.coalesce(F.max(inner), F.lit(0)) + 1).first()[0]
    return packed.withColumn("number", F.col("part") * width + inner).drop("part", "at")


def _near(a: str, b: str, reach: float) -> Column:
    """Whether two intervals share a label and their boxes come within the (squared) reach."""
    one, other = (F.zip_with(f"{x}.low", f"{y}.high", lambda p, q: p - q) for x, y in ((a, b), (b, a)))
    gaps = F.zip_with(one, other, lambda p, q: F.greatest(p, q, F.lit(0.0)))
    common = (F.col(f"{a}.first") <= F.col(f"{b}.last")) & (F.col(f"{b}.first") <= F.col(f"{a}.last"))
    return common & (F.aggregate(gaps, F.lit(0.0), lambda s, x: s + x * x) <= reach)


def _interval_pairs(intervals: DataFrame, n_places: int, reach: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of intervals that may hold similar vectors, found from long intervals to short ones."""
    levels = [intervals.select("number", "first", "last", "low", "high")]
    longest = intervals.agg(F.max("number")).first()[0] or 0
    while longest:
        longest //= FAN
        lows, highs = (F.array(*(f(F.col(c)[i]) for i in range(n_places))).alias(c) for f, c in ((F.min, "low"), (F.max, "high")))
        levels.append(levels[-1].groupBy(F.floor(F.col("number") / FAN).alias("number")).agg(F.min("first").alias("first"), F.max("last").alias("last"), lows, highs))
    pairs = levels.pop().select(F.col("number").alias("a"), F.col("number").alias("b"))
    for level in reversed(levels):
        up = F.floor(F.col("number") / FAN)
        a = level.select(up.alias("a"), F.struct("*").alias("x"))
        b = level.select(up.alias("b"), F.struct("*").alias("y"))
        below = pairs.join(a, "a").join(b, "b").where(F.col("x.number") <= F.col("y.number")).where(_near("x", "y", reach))
        pairs = below.select(F.col("x.number").alias("a"), F.col("y.number").alias("b"))
    return pairs


def similar_pairs(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], cosine: float, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (vectors, their lengths, labels, places) with an equal label and enough similarity.

    If ``b`` is ``a``, each pair is found once, the earlier row first.
    """
    found = [np.empty((2, 0), np.int64)]
    todo = [(0, len(a[0]), 0, len(b[0]))]
    while todo:
        i, j, k, m = todo.pop()
        same = a is b and i == k
        if i == j or k == m or (not same and box_gap(a[3][i:j], b[3][k:m]) > reach):
            continue
        if max(j - i, m - k) > LEAF:
            u, v = (i + j) // 2, (k + m) // 2
            halves = [(i, u, k, v), (i, u, v, m), (u, j, v, m)] + ([] if same else [(u, j, k, v)])
            todo.extend(halves)
            continue
        close = a[0][i:j] @ b[0][k:m].T / (a[1][i:j, None] * b[1][k:m]) >= cosine
        close &= a[2][i:j, None] == b[2][k:m]
        found.append(np.argwhere(np.triu(close, 1) if same else close).T + [[i], [k]])
    rows, columns = np.concatenate(found, axis=1)
    return rows, columns


def _links(intervals: DataFrame, pairs: DataFrame, axes: np.ndarray, cosine: float, reach: float) -> DataFrame:
    """For every vector with links in a pair of intervals: ``vec_id``, ``n`` of them, and ``root``.

    The vectors of one pair of intervals that links connect have the same root, which is one of them.
    """

    def run(table: pa.Table) -> pa.Table:
        sides = []
        for row in table.sort_by("number").to_pylist():
            raw = np.frombuffer(row["vectors"]).reshape(-1, len(axes))
            lengths = np.linalg.norm(raw, axis=1)
            sides.append((raw, lengths, np.frombuffer(row["labels"], np.int64), project(raw / lengths[:, None], axes)))
        a, b = similar_pairs(sides[0], sides[-1], cosine, reach)
        b = b + (len(sides[0][0]) if len(sides) > 1 else 0)
        ids = np.frombuffer(b"".join(row["ids"] for row in table.sort_by("number").to_pylist()), np.int64)
        n, root = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids)), np.arange(len(ids))
        while (root[a] != root[b]).any():
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
            root = root[root]
        linked = n > 0
        return pa.table({"vec_id": ids[linked], "root": ids[root[linked]], "n": n[linked]})

    needed = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("number"))
    sent = needed.join(intervals.select("number", "ids", "labels", "vectors"), "number")
    return sent.groupBy("a", "b").applyInArrow(run, "vec_id long, root long, n long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float) -> DataFrame:
    """Groups of vectors with equal labels, linked by a cosine of at least ``cosine`` (above 0).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns for each vec_id ``n_links`` (vectors that it is
    linked with directly), ``component_id`` (smallest vec_id reachable over links, itself included) and
    ``kept`` (whether it is that vector). Vectors without label, and those that are null, empty, zero or
    hold null or non-finite numbers, are linked with nothing. Shorter vectors count as if zeros followed.
    Rows that repeat a vec_id are one vector, the least usable one; rows without vec_id are left out.
    Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    least = usable.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct(F.xxhash64("label").alias("label"), "embedding")).alias("v"))
    usable = least.select("vec_id", "v.label", "v.embedding").checkpoint()
    size = usable.agg(F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()[0]
    epsilon = math.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK
    axes = principal_axes(usable, size)
    intervals = _intervals(usable, axes, epsilon)
    pairs = _interval_pairs(intervals, axes.shape[1] + 1, epsilon**2)
    links = _links(intervals, pairs, axes, cosine, epsilon**2).checkpoint()
    components = link_components(links.where("vec_id != root").select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    every = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long")).distinct()
    return (
        every.join(counts, "vec_id", "left").join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .withColumn("component_id", F.coalesce("component", "vec_id"))
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    )
