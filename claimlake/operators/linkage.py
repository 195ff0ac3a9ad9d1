"""Duplicate-claim linkage and near-copy narrative detection.

Linkage blocks on an equality key before any similarity is computed. The seven-day band is
turned into an equi-join key: time is cut into spans of eight days, and each claim looks into the
one or two spans that its band touches. So a coil with very many claims still spreads over many join
keys and no task ever holds a whole coil's claims. Claims travel with their narrative, which is far
smaller than its trigrams; these are made for the pairs found.

Near copies across the whole claim base use MinHash locality-sensitive hashing on the same
trigram sets: only narratives that collide in some band are compared exactly, where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

from ..functions.columns import jaccard, trigram_set, words
from ..session import ensure_checkpoint_dir

LOOKBACK_DAYS = 7
MAX_CANDIDATES = 25
SIMILARITY_THRESHOLD = 0.9
FREIGHT_TOLERANCE = 0.01
TONNAGE_TOLERANCE = 0.001

LINKAGE_COLUMNS = ["claim_id", "is_duplicate", "duplicate_of_claim_id", "similarity", "candidates"]


READ = ["claim_id", "coil_id", "claim_date", "defect_code", "claimed_tonnage", "claimed_freight", "defect_narrative"]
COMPARED = ["row", "claim_id", "coil_id", "claim_date", "defect_code", "claimed_tonnage", "freight", "narrative"]


def _comparable(claims: DataFrame, key: str) -> DataFrame:
    """What linkage compares, of claims with an id, a coil and a date; ``row`` is the value of ``key``."""
    known = F.col("claim_id").isNotNull() & F.col("coil_id").isNotNull() & F.col("claim_date").isNotNull()
    return claims.filter(known).select(
        F.col(key).alias("row"), "claim_id", "coil_id", "claim_date", "defect_code", "claimed_tonnage",
        F.coalesce(F.col("claimed_freight"), F.lit(0).cast("decimal(18,2)")).alias("freight"),
        F.col("defect_narrative").alias("narrative"),
    )


def _span(date: Column) -> Column:
    return F.floor(F.unix_date(date) / (LOOKBACK_DAYS + 1))


def _with_neighbours(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Those of ``rows`` whose claim has a date within the band of another claim's on the same coil.

    ``dates`` holds coil, date and claim of all rows compared. Most claims are alone on their coil at
    their time, and their narratives needn't be moved to find that out.
    """
    order = Window.partitionBy("coil_id").orderBy("claim_date")
    gap = F.least(
        F.datediff("claim_date", F.lag("claim_date").over(order)), F.datediff(F.lead("claim_date").over(order), "claim_date")
    )
    near = dates.select("claim_id", gap.alias("gap")).filter(F.col("gap") <= LOOKBACK_DAYS)
    return rows.join(near.select("claim_id"), "claim_id", "left_semi")


def duplicate_linkage(claims: DataFrame, others: DataFrame | None = None, key: str = "claim_id") -> DataFrame:
    """For every claim, the earlier claim it duplicates (if any), as ``duplicate_links`` finds it."""
    return with_unlinked(claims, duplicate_links(claims, others, key), key)


def with_unlinked(claims: DataFrame, links: DataFrame, key: str = "claim_id") -> DataFrame:
    """Duplicate links with a row for every claim, also for those without candidates."""
    return claims.select(key).join(links, key, "left").select(
        key,
        F.coalesce("is_duplicate", F.lit(False)).alias("is_duplicate"),
        "duplicate_of_claim_id",
        "similarity",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )


def duplicate_links(claims: DataFrame, others: DataFrame | None = None, key: str = "claim_id") -> DataFrame:
    """For every claim with candidates, the earlier claim it duplicates (if any).

    Candidates share the coil and are 0..7 days older (same-day pairs may link both ways).
    The 25 most similar candidates (ties by claim id) are considered; a candidate matches
    with equal defect code, freight within a cent (NULL freight is 0), tonnage within a
    kilogram and narrative similarity of at least 0.9. Candidates come from ``others``, by default
    from ``claims`` itself; ``key`` identifies a row of ``claims``.
    """
    first_date = F.date_sub(F.col("x_claim_date"), LOOKBACK_DAYS)
    probes, targets = _comparable(claims, key), _comparable(claims if others is None else others, "claim_id")
    dates = targets.select("coil_id", "claim_date", "claim_id")
    if others is not None:
        # A claim's other versions aren't its neighbours if they have the same date.
        dates = dates.union(probes.select(*dates.columns)).repartition("coil_id").distinct()
    probes, targets = _with_neighbours(probes, dates), _with_neighbours(targets, dates)
    probes = probes.select(*[F.col(c).alias("x_" + c) for c in COMPARED])
    probes = probes.withColumn("x_span", F.explode(F.array_distinct(F.array(_span(first_date), _span(F.col("x_claim_date"))))))
    targets = targets.select(*[F.col(c).alias("c_" + c) for c in COMPARED], _span(F.col("claim_date")).alias("c_span"))
    pairs = probes.join(
        targets,
        (F.col("x_coil_id") == F.col("c_coil_id"))
        & (F.col("x_span") == F.col("c_span"))
        & F.col("c_claim_date").between(first_date, F.col("x_claim_date"))
        & (F.col("x_claim_id") != F.col("c_claim_id")),
    )
    for narrative in ("x_narrative", "c_narrative"):
        pairs = pairs.withColumn(narrative, trigram_set(F.col(narrative)))
    pairs = pairs.withColumn("sim", jaccard(F.col("x_narrative"), F.col("c_narrative")))
    w = Window.partitionBy("x_row").orderBy(F.col("sim").desc(), F.col("c_claim_id").asc())
    top = pairs.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= MAX_CANDIDATES)
    match = (
        (F.col("x_defect_code") == F.col("c_defect_code"))
        & (F.abs(F.col("x_freight") - F.col("c_freight")) <= F.lit(FREIGHT_TOLERANCE))
        & (F.abs(F.col("x_claimed_tonnage") - F.col("c_claimed_tonnage")) <= F.lit(TONNAGE_TOLERANCE))
        & (F.col("sim") >= F.lit(SIMILARITY_THRESHOLD))
    )
    match = F.coalesce(match, F.lit(False))
    per_claim = top.groupBy(F.col("x_row").alias(key)).agg(
        F.count(F.lit(1)).cast("int").alias("candidates"),
        F.min_by(F.col("c_claim_id"), F.when(match, F.col("rn"))).alias("duplicate_of_claim_id"),
        F.min_by(F.col("sim"), F.when(match, F.col("rn"))).alias("__match_sim"),
        F.min_by(F.col("sim"), F.col("rn")).alias("__best_sim"),
    )
    return per_claim.select(
        key,
        F.col("duplicate_of_claim_id").isNotNull().alias("is_duplicate"),
        "duplicate_of_claim_id",
        F.coalesce(F.col("__match_sim"), F.col("__best_sim")).alias("similarity"),
        "candidates",
    )


# MinHash parameters: 12 bands of 8 rows. A pair at Jaccard 0.9 collides in some band with
# probability 1 - (1 - 0.9^8)^12 ≈ 0.9988; at 0.5 only ≈ 0.046 of pairs become candidates.
MINHASH_BANDS = 12
MINHASH_ROWS = 8


def minhash_buckets(bands: int, rows: int, seed: int = 7):
    """A vectorised MinHash: for every array of 64-bit gram hashes, its bucket in each band.

    A band takes the minimum of each of ``rows`` multiply-shift hash functions; equal minima give equal buckets."""
    rng = np.random.default_rng(seed)
    a = (rng.integers(1, 2**63 - 1, size=bands * rows, dtype=np.int64).astype(np.uint64) << np.uint64(1)) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=bands * rows, dtype=np.int64).astype(np.uint64)

    @pandas_udf(ArrayType(LongType()))
    def buckets(hashes: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for h in hashes:
                v = np.asarray(h, dtype=np.int64).astype(np.uint64)
                mixed = (v[:, None] * a[None, :] + b[None, :]) >> np.uint64(1)
                out.append((mixed.min(axis=0) * a).reshape(bands, rows).sum(axis=1).astype(np.int64))
        return pd.Series(out)

    return buckets


def near_duplicate_pairs(
    claims: DataFrame, threshold: float = SIMILARITY_THRESHOLD, bands: int = MINHASH_BANDS, rows: int = MINHASH_ROWS
) -> DataFrame:
    """All unordered claim pairs with narrative similarity ≥ ``threshold``, coil and date ignored.

    Distinct narratives are signed once (MinHash over their trigram sets) and bucketed per band. Texts that
    meet in a bucket are compared there, in the first band they share, so only true pairs are kept. Claims are
    paired last, as claims with common narratives make far more pairs than there are claims. ``claim_id``
    identifies a claim; claims without words in their narrative have no near copies.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A set of trigrams is a number with one bit for each: compact to keep, and quick to intersect.
        places: dict[str, int] = {}

        @lru_cache(1 << 13)
        def grams(text: str) -> int:
            padded = [f"  {word} " for word in text.split(" ")]
            held = [places.setdefault(p[i : i + 3], len(places)) for p in padded for i in range(len(p) - 2)]
            bits = bytearray(max(held) // 8 + 1)
            for place in held:
                bits[place >> 3] |= 1 << (place & 7)
            return int.from_bytes(bits, "little")

        for batch in batches:
            if len(places) > 1 << 16:
                places.clear()
                grams.cache_clear()
            both = [(grams(a), grams(b)) for a, b in zip(batch["ta"].to_pylist(), batch["tb"].to_pylist())]
            similarity = pa.array([(a & b).bit_count() / (a | b).bit_count() for a, b in both], pa.float64())
            pairs = pa.RecordBatch.from_arrays([batch["a"], batch["b"], similarity], names=["a", "b", "similarity"])
            yield pairs.filter(pa.compute.greater_equal(similarity, threshold))

    ensure_checkpoint_dir(claims.sparkSession)
    text = claims.filter(F.col("defect_narrative").isNotNull()).select(
        "claim_id", F.unhex(F.sha2(F.col("defect_narrative"), 256)).alias("nid"), "defect_narrative"
    )
    narratives = text.groupBy("nid").agg(F.first("defect_narrative").alias("t"))
    narratives = narratives.select("nid", "t", trigram_set(F.col("t")).alias("grams")).filter(F.size("grams") > 0)
    # Each gram is hashed from text once in the JVM; the per-row hash functions (multiply-shift
    # over 64-bit integers) are applied to whole arrays with numpy in Arrow batches.
    hashed = narratives.select("nid", F.array_join(words(F.col("t")), " ").alias("t"), F.size("grams").alias("n"), F.transform(F.col("grams"), lambda g: F.xxhash64(g)).alias("h"))
    # The buckets feed the comparison and the identical-text pairs; a reliable checkpoint computes them once.
    signed = hashed.select("nid", "t", "n", minhash_buckets(bands, rows)(F.col("h")).alias("buckets")).checkpoint()
    banded = signed.select("*", F.posexplode("buckets").alias("band", "bucket"))
    earlier = [(F.col("l.band") > b) & (F.col("l.buckets")[b] == F.col("r.buckets")[b]) for b in range(bands - 1)]
    met = (
        banded.alias("l")
        .join(banded.alias("r"), (F.col("l.band") == F.col("r.band")) & (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.nid") < F.col("r.nid")))
        # Sets of too different size can't be alike.
        .filter(F.least("l.n", "r.n") >= threshold * F.greatest("l.n", "r.n") - 1e-6)
        .filter(~reduce(or_, earlier, F.lit(False)))
        .select(F.col("l.nid").alias("a"), F.col("r.nid").alias("b"), F.col("l.t").alias("ta"), F.col("r.t").alias("tb"))
    )
    alike = met.mapInArrow(compare, "a binary, b binary, similarity double")
    same = signed.select(F.col("nid").alias("a"), F.col("nid").alias("b"), F.lit(1.0).alias("similarity"))
    ids = text.select("claim_id", "nid").distinct()
    pairs = (
        alike.unionByName(same)
        .join(ids.toDF("ca", "a"), "a")
        .join(ids.toDF("cb", "b"), "b")
        .filter(F.when(F.col("a") == F.col("b"), F.col("ca") < F.col("cb")).otherwise(F.col("ca") != F.col("cb")))
    )
    return pairs.select(F.least("ca", "cb").alias("claim_id_a"), F.greatest("ca", "cb").alias("claim_id_b"), "similarity")
