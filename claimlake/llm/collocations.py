"""Collocations: phrases that occur more often than their parts would lead one to expect.

Counting goes from short phrases to long ones. The frequent words are ranked, and the frequent ones
among all pairs of neighbouring words are counted: these are the frequent phrases of two words. They are ranked again
and take the place of words: two of them that overlap in all but one word make a longer phrase. Nothing frequent
is lost, as each part of a frequent phrase is at least as frequent.

Pairs are counted in tiles, squares of ranks. A tile that many pairs fall into has a counter for every
pair of its ranks; pairs of all others are sorted and counted by runs. Tasks know only the ranks of a fixed number of
words. Other frequent words are told by a 64-bit hash, and a bit map of fixed size keeps most rare ones out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .shingles import mix, word_spans
from .sieves import build_sieve, passes

#: Words that are counted together.
CHUNK = 1 << 19
#: Most ranks, and ranks on a side of a tile; both powers of two.
RANKS, SIDE = 1 << 16, 1 << 10
#: Pairs that a tile needs to be counted directly.
DENSE = SIDE * SIDE // 8

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True
#: Marks ids that are hashes, not ranks.
_HASHED = np.uint64(1 << 63)


class Ranking:
    """Ids of frequent symbols: ranks by frequency for as many as have a place of their own, hashes for the rest."""

    def __init__(self, frequent: DataFrame):
        """``frequent`` has ``symbol`` and ``n``."""
        place = F.shiftrightunsigned("symbol", 40).bitwiseAND(RANKS - 1).cast("int")
        first = frequent.groupBy(place.alias("place")).agg(F.max(F.struct("n", "symbol")).alias("x")).select("place", "x.n", "x.symbol")
        rows = sorted(first.collect(), key=lambda row: (-row.n, row.symbol))
        self.sieve = build_sieve(frequent, "symbol")
        self.symbols, self.ranks = np.zeros(RANKS, np.uint64), np.full(RANKS, -1, np.int64)
        for rank, row in enumerate(rows):
            self.symbols[row.place], self.ranks[row.place] = np.int64(row.symbol).view(np.uint64), rank

    def ids(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols, and which of them may be frequent."""
        place = (symbols >> np.uint64(40)).astype(np.int64) & (len(self.symbols) - 1)
        ranked = (self.symbols[place] == symbols) & (self.ranks[place] >= 0)
        return np.where(ranked, self.ranks[place].astype(np.uint64), symbols | _HASHED), ranked | passes(self.sieve, symbols)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The symbols of pairs of ids."""
    return mix(a * np.uint64(0x9E3779B97F4A7C15) + mix(b + np.uint64(1)))


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids and how often each occurs."""
    parts = []
    ranked = (a < RANKS) & (b < RANKS)
    x, y = a[ranked].astype(np.int64), b[ranked].astype(np.int64)
    tile = x // SIDE * (RANKS // SIDE) + y // SIDE
    for dense in np.flatnonzero(np.bincount(tile) >= DENSE):
        inside = tile == dense
        n = np.bincount(x[inside] % SIDE * SIDE + y[inside] % SIDE, minlength=SIDE * SIDE)
        filled = np.flatnonzero(n)
        row, column = divmod(dense, RANKS // SIDE)
        parts.append((filled // SIDE + row * SIDE, filled % SIDE + column * SIDE, n[filled]))
        x, y, tile = x[~inside], y[~inside], tile[~inside]
    keys, n = np.unique(x * RANKS + y, return_counts=True)
    parts.append((keys // RANKS, keys % RANKS, n))
    a, b = a[~ranked], b[~ranked]
    _, first, n = np.unique(joined(a, b), return_index=True, return_counts=True)
    parts.append((a[first].view(np.int64), b[first].view(np.int64), n))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Texts in portions of about CHUNK words.

    Of each: its words' symbols, whether the next word follows in the same piece of text, and the
    languages, word spans and bytes of its texts.
    """
    held, size = [], 0
    for batch in batches:
        for lang, salt, text in zip(batch["lang"], batch["salt"].to_numpy(), batch["text"]):
            data = text.as_py().encode().lower()
            values = np.frombuffer(data, np.uint8)
            starts, ends, hashes = word_spans(values, _BETWEEN)
            piece = np.searchsorted(np.flatnonzero(_BREAKS[values]), starts)
            follows = np.append(piece[1:] == piece[:-1], False)[: len(piece)]
            held.append((mix(hashes ^ np.int64(salt).view(np.uint64)), follows, lang.as_py(), starts, ends, data))
            size += len(hashes)
            if size >= CHUNK:
                yield _together(held)
                held, size = [], 0
    if held:
        yield _together(held)


def _together(held: list[tuple]) -> tuple:
    symbols, follows, *rest = zip(*held)
    return np.concatenate(symbols), np.concatenate(follows), np.cumsum([0, *map(len, symbols)]), rest


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``symbol``, ``n`` of all words; a null symbol counts all words of the language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, _, offsets, (langs, *_) in _chunks(batches):
            found, first, n = np.unique(symbols, return_index=True, return_counts=True)
            codes, names = pa.array(langs).dictionary_encode().indices.to_numpy(), list(dict.fromkeys(langs))
            code = codes[np.searchsorted(offsets, first, side="right") - 1]
            totals = np.bincount(codes, np.diff(offsets), len(names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(names).take(pa.array(np.concatenate([code, np.arange(len(names))]))),
                pa.concat_arrays([pa.array(found.view(np.int64)), pa.nulls(len(names), pa.int64())]),
                pa.array(np.concatenate([n, totals])),
            ], names=["lang", "symbol", "n"])

    return texts.mapInArrow(run, "lang string, symbol long, n long").groupBy("lang", "symbol").agg(F.sum("n").alias("n"))


def _pair_counts(texts: DataFrame, rankings: list[Ranking]) -> DataFrame:
    """``a``, ``b``, ``n`` of neighbouring phrases that may be frequent; the last ranking gives their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, follows, *_ in _chunks(batches):
            ids, known = rankings[0].ids(symbols)
            at = np.flatnonzero(known[:-1] & known[1:] & follows[:-1])
            a, b = ids[at], ids[at + 1]
            for ranking in rankings[1:]:
                # Phrases begin at ``at``; those that begin one word apart overlap.
                ids, known = ranking.ids(joined(a, b))
                next_to = np.flatnonzero(known[:-1] & known[1:] & (at[1:] == at[:-1] + 1))
                at, a, b = at[next_to], ids[next_to], ids[next_to + 1]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in count_pairs(a, b)], names=["a", "b", "n"])

    return texts.mapInArrow(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _with_symbols(pairs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch[c].to_numpy().view(np.uint64) for c in "ab")
            yield batch.append_column("symbol", pa.array(joined(a, b).view(np.int64)))

    return pairs.mapInArrow(run, "a long, b long, n long, symbol long")


def _with_ids(frequent: DataFrame, ranking: Ranking) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = ranking.ids(batch["symbol"].to_numpy().view(np.uint64))[0]
            yield batch.append_column("id", pa.array(ids.view(np.int64)))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frequent.schema)
    return frequent.mapInArrow(run, f"{schema}, id long")


def _words_of(texts: DataFrame, symbols: DataFrame) -> DataFrame:
    """``symbol`` and ``word`` of the given symbols."""
    sieve = build_sieve(symbols, "symbol")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, _, offsets, (_, starts, ends, data) in _chunks(batches):
            wanted = np.flatnonzero(passes(sieve, hashes))
            found, first = np.unique(hashes[wanted], return_index=True)
            first = wanted[first]
            of = np.searchsorted(offsets, first, side="right") - 1
            words = [data[d][starts[d][i] : ends[d][i]].decode() for d, i in zip(of, first - offsets[of])]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(words, pa.string())], names=["symbol", "word"])

    found = texts.mapInArrow(run, "symbol long, word string").join(symbols, "symbol", "left_semi")
    return found.groupBy("symbol").agg(F.min("word").alias("word"))


def _lowest_cut(words: int) -> Column:
    """The cut after which a phrase of so many words holds together least: ``score``, ``k``, ``l`` and ``r``."""
    cuts = []
    for k in range(1, words):
        left, right = F.col("counts")[k - 1][0], F.element_at(F.col("counts")[words - k - 1], -1)
        parts = F.lit(2_000_000) * F.col("n").cast("decimal(20,0)"), (left + right).cast("decimal(20,0)")
        cuts.append(F.struct(F.call_function("div", *parts).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return cuts[0] if len(cuts) == 1 else F.least(*cuts)


def _phrases(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Adds to pairs of ids the ``lang``, ``words`` and ``counts`` of the phrase that they make.

    ``counts`` has an array for each length: how often the phrase's parts of that length occur, in order.
    """
    a = parts.select(F.col("id").alias("a"), "lang", F.struct("words", "counts").alias("x"))
    b = parts.select(F.col("id").alias("b"), F.struct("words", "counts").alias("y"))
    counts = F.zip_with("x.counts", "y.counts", lambda one, other: F.concat(one, F.slice(other, -1, 1)))
    return pairs.join(a, "a").join(b, "b").select(
        "id", "a", "b", "lang", "n", F.concat("x.words", F.slice("y.words", -1, 1)).alias("words"),
        F.concat(counts, F.array(F.array("n"))).alias("counts"),
    )


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, within: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` has ``text`` and ``lang``; a null language is ``und``. Texts have A-Z lower-cased, are cut at
    ``.,;:!?`` and line ends, and the pieces at blanks and tabs into words. Phrases are runs of 2 to ``longest``
    words that occur at least ``least`` times (``a``) in the language, overlaps included. Cut in two, the parts
    occur ``l`` and ``r`` times; the score is 2000000 * a / (l + r), rounded down, for the cut where it is lowest,
    the first of equal ones. A phrase is left out if a phrase that contains it occurs at least ``within`` percent as
    often. ``n`` counts all words of the language. Null and empty texts have no words, repeated rows
    count each time, and other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.where("text != ''").select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), "text")
    words = _word_counts(texts).where((F.col("n") >= least) | F.col("symbol").isNull()).checkpoint()
    rankings = [Ranking(words.where("symbol is not null"))]
    single = _with_ids(words.where("symbol is not null"), rankings[0])
    levels = [single.select("id", "lang", F.array("symbol").alias("words"), F.array(F.array("n")).alias("counts"))]
    for _ in range(1, longest):
        frequent = _with_symbols(_pair_counts(texts, rankings).where(F.col("n") >= least)).checkpoint()
        rankings.append(Ranking(frequent))
        levels.append(_phrases(_with_ids(frequent, rankings[-1]), levels[-1]).checkpoint())

    candidates = []
    for size, phrases in enumerate(levels[1:], start=2):
        if size < longest:
            longer = levels[size].select(F.explode(F.array("a", "b")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("longer"))
            phrases = phrases.join(longer, "id", "left").where(F.coalesce(100 * F.col("longer") < within * F.col("n"), F.lit(True)))
        candidates.append(phrases.select("lang", "words", F.col("n").alias("a"), _lowest_cut(size).alias("cut")))
    scored = candidates[0]
    for more in candidates[1:]:
        scored = scored.union(more)

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    chosen = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    parts = chosen.select("number", F.posexplode("words").alias("position", "symbol"))
    named = parts.join(_words_of(texts, parts.select("symbol").distinct()), "symbol").groupBy("number").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "word"))), lambda x: x["word"]), " ").alias("phrase")
    )
    totals = words.where("symbol is null").select("lang", F.col("n"))
    in_order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = chosen.join(named, "number").withColumn("rank", F.row_number().over(in_order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
