"""I-Match document fingerprints, written with DataFrame functions only.

Very frequent terms say little about a document, and very rare ones change with every typing
error. So a fingerprint uses the terms whose document frequency lies in a band, its lexicon. A
single hash over all of them would change with any edit. Here it has one hash for each of several
random subsets of the lexicon, thinner and thinner, and some of them survive: the share of equal
hashes tells how alike two documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Band of the share of documents that hold a term. The lower end bounds the lexicon: it has at
#: most (mean number of distinct terms) / LEAST_SHARE terms, however many documents there are.
LEAST_SHARE, MOST_SHARE = 0.002, 0.15
#: Slots for hashes of repeated texts. Every task holds the slots in use.
SLOTS = 1 << 20
#: Slots for terms; every task holds a bit for each.
TERMS = 1 << 20
#: Each subset keeps a term with probability 1 / thinning. A text is told by the subsets that hold
#: only a few of its terms, so long texts need the thinnest and short ones the others.
THINNINGS = (16, 48, 144, 432, 1296, 3888)
#: Subsets of one thinning; they have no term in common.
SLICES = 8
HASH_DIGITS = 8
_NOTHING = "-" * HASH_DIGITS
#: Fingerprint of a text without any term of the lexicon.
NO_TERMS = _NOTHING * len(THINNINGS) * SLICES


def _words(text: str | Column) -> Column:
    """Lower-case words of a text column, without the signs that end a phrase."""
    return F.split(F.lower(F.translate(text, ".,;:!?\n\t", " " * 8)), " ")


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Each ``text`` once, told by a 64-bit hash.

    Only texts that share a slot with the hash of a repeated one are grouped, so most stay where
    they are.
    """
    hashed = docs.select("text", F.xxhash64("text").alias("hash")).withColumn("slot", F.pmod("hash", F.lit(SLOTS)))
    repeated = F.broadcast(hashed.groupBy("hash", "slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("slot").distinct())
    grouped = hashed.join(repeated, "slot", "left_semi").groupBy("hash").agg(F.first("text").alias("text"))
    return hashed.join(repeated, "slot", "left_anti").select("text").union(grouped.select("text"))


def _slot(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(TERMS - 1)


def lexicon(docs: DataFrame) -> list[int]:
    """A bit for each slot of terms that lies in the band, as 64-bit integers.

    A term is told by the slot that its hash falls into. There are far more slots than terms in the band, and
    the rare terms that share a slot add too little to its document frequency to matter, however many
    documents there are. Copies of a ``text`` count as one document, else a text with many copies would
    lose all its terms.
    """
    total = docs.agg(F.count_distinct(F.xxhash64("text"))).scalar()
    rows = _distinct_texts(docs).select(F.explode(F.array_distinct(_words("text"))).alias("word"))
    share = rows.where("word != ''").groupBy(_slot(F.col("word")).alias("slot")).agg((F.count(F.lit(1)) / total).alias("share"))
    held = share.where((F.col("share") >= LEAST_SHARE) & (F.col("share") <= MOST_SHARE))
    longs = held.groupBy(F.floor(F.col("slot") / 64).alias("id")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("long"))
    every = docs.sparkSession.range(TERMS // 64).join(longs, "id", "left").select("id", F.coalesce("long", F.lit(0).cast("long")).alias("long"))
    in_order = F.array_sort(F.collect_list(F.struct("id", "long")))
    return every.agg(F.transform(in_order, lambda x: x["long"])).first()[0]


def with_fingerprint(rows: DataFrame, text: Column, name: str, bits: list[int]) -> DataFrame:
    """Adds the column ``name``: the fingerprint of a text column, by the ``bits`` of a lexicon.

    A fingerprint is a string of one hash for each subset, or dashes where the text has no term of it;
    null and empty texts have only dashes. Each row is taken by itself, so repeated rows stay as they are.
    """

    def slice_of(term: Column, thinning: int) -> Column:
        return F.pmod(F.xxhash64(term, F.lit(thinning)), F.lit(thinning))

    def in_slices(thinning: int) -> Column:
        return F.filter(name, lambda t: slice_of(t, thinning) < SLICES)

    def slice_hash(terms: Column, thinning: int, number: int) -> Column:
        chosen = F.filter(terms, lambda t: slice_of(t, thinning) == number)
        return F.when(F.size(chosen) == 0, F.lit(_NOTHING)).otherwise(F.substring(F.md5(F.array_join(chosen, ",")), 1, HASH_DIGITS))

    # One constant string, which is turned into an array once.
    lexicon_bits = F.split(F.lit(",".join(map(str, bits))), ",").cast("array<long>")
    slots = F.transform(F.array_remove(F.coalesce(_words(text), F.array(F.lit(""))), ""), _slot)
    held = F.filter(slots, lambda s: F.bit_get(F.get(lexicon_bits, F.floor(s / 64).cast("int")), (s % 64).cast("int")) == 1)
    terms = rows.select("*", F.array_sort(F.array_distinct(held)).alias(name))
    # The terms of any slice are picked first, so the slices of a thinning don't each go through all terms.
    picked = terms.withColumn(name, F.array(*map(in_slices, THINNINGS)))
    return picked.withColumn(name, F.concat(*(slice_hash(F.col(name)[i], n, k) for i, n in enumerate(THINNINGS) for k in range(SLICES))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets of which either fingerprint has a term; 0 if a side is null."""
    pairs = F.transform(
        F.sequence(F.lit(0), F.lit(len(THINNINGS) * SLICES - 1)),
        lambda k: F.struct(a.substr(k * HASH_DIGITS + 1, F.lit(HASH_DIGITS)).alias("a"), b.substr(k * HASH_DIGITS + 1, F.lit(HASH_DIGITS)).alias("b")),
    )
    used = F.filter(pairs, lambda p: (p["a"] != _NOTHING) | (p["b"] != _NOTHING))
    equal = F.size(F.filter(used, lambda p: p["a"] == p["b"]))
    return F.coalesce(F.when(F.size(used) > 0, equal / F.size(used)), F.lit(0.0))
