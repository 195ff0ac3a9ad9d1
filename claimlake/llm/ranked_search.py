"""Ranked keyword search with the Best Position Algorithm.

Each query term has a list of the documents that hold it, best first by the term's impact. A
search reads all lists of a query step by step. A document that it meets is scored at once from its
own terms, which also tells where it stands in the other lists. So a list is often known further
than it was read: its best position is the end of the part that is seen without a gap. No document
that is still unseen can score more than the impacts just after all best positions add up to. The search
stops when that sum falls strictly below the k-th score, so ties are never cut.

Documents are dealt into blocks of bounded size and queries into groups; each block is searched for
each group by itself, and the best of all blocks are the result. Terms travel as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_path
from .shingles import word_spans
from .sieves import build_sieve, passes

#: Documents of one block, and queries of one group, on average.
BLOCK, GROUP = 8192, 1024
#: Positions of each list that the first step reads; every further step doubles the depth.
FIRST_STEP = 8

#: Bytes that end a term: ASCII without digits and letters.
_BETWEEN = np.zeros(256, bool)
_BETWEEN[:128] = [not chr(c).isalnum() for c in range(128)]

HITS = "item_id long, doc_id long, score long"


def count_terms(texts: DataFrame, key: str, sieve: np.ndarray | None = None) -> DataFrame:
    """``key``, ``n`` (all terms of the text), and its distinct ``terms`` with their ``counts``.

    Terms are hashes of maximal runs of ASCII digits and letters and all non-ASCII characters, with only
    A-Z lower-cased. With a sieve, terms that it doesn't let pass are counted in ``n`` only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                hashes = word_spans(np.frombuffer((text.as_py() or "").encode().lower(), np.uint8), _BETWEEN)[2]
                sizes.append(len(hashes))
                values, repeats = np.unique(hashes if sieve is None else hashes[passes(sieve, hashes)], return_counts=True)
                terms.append(values.view(np.int64))
                counts.append(repeats)
            ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *x]), pa.int64())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch[key].cast(pa.int64()), pa.array(sizes, pa.int64()), *lists], names=[key, "n", "terms", "counts"])

    return texts.select(key, "text").mapInArrow(run, f"{key} long, n long, terms array<long>, counts array<long>")


class ImpactLists:
    """The impact lists of a block of documents, all in one array, and where each document stands in them."""

    def __init__(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray):
        """One posting in each place of the arrays; documents and terms are numbered from 0."""
        order = np.lexsort((document, -impact, term))
        self.document, term, self.impact = document[order], term[order], impact[order]
        self.starts = np.searchsorted(term, np.arange(term[-1] + 2)) if len(term) else np.zeros(1, np.int64)
        self.places = np.argsort(self.document, kind="stable")  # postings of each document
        self.terms = term[self.places]
        self.own = np.searchsorted(self.document[self.places], np.arange(self.document.max(initial=-1) + 2))

    def nearest(self, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best and of all that tie with the last; ``weights`` are by term.

        A score adds up weight times impact; documents that score 0 are left out.
        """
        lists = np.flatnonzero(weights[: len(self.starts) - 1] > 0)
        lists = lists[self.starts[lists + 1] > self.starts[lists]]
        starts, ends = self.starts[lists], self.starts[lists + 1]
        seen = np.zeros(len(self.document), bool)
        at = ranges(starts, ends)
        firsts = np.concatenate([[0], np.cumsum(ends - starts)])[:-1]
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        read, depth = 0, FIRST_STEP
        while len(lists):
            step = ranges(np.minimum(starts + read, ends), np.minimum(starts + depth, ends))
            new = np.unique(self.document[step[~seen[step]]])
            if len(new):
                # Direct access: all postings of a document, wherever they stand.
                lengths = self.own[new + 1] - self.own[new]
                postings = ranges(self.own[new], self.own[new + 1])
                places = self.places[postings]
                seen[places] = True
                parts = weights[self.terms[postings]] * self.impact[places]
                found = np.concatenate([found, new])
                scores = np.concatenate([scores, np.add.reduceat(parts, np.cumsum(lengths) - lengths)])
            best = np.minimum.reduceat(np.where(seen[at], len(seen), at), firsts)
            open_lists = best < len(seen)
            limit = (weights[lists[open_lists]] * self.impact[best[open_lists]]).sum()
            if not open_lists.any() or (len(scores) >= k and limit < np.partition(scores, -k)[-k]):
                break
            read, depth = depth, 2 * depth
        least = max(1, np.partition(scores, -k)[-k]) if len(scores) >= k else 1
        return found[scores >= least], scores[scores >= least]


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    lengths = ends - starts
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _each(n: Column) -> Column:
    """A row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), (n - 1).cast("long")))


def _search(blocks: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best documents of each block for each query of each group."""

    def run(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        kind = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
        if not docs.num_rows or not wanted.num_rows:
            return kind.empty_table()
        docs, wanted = docs.sort_by("doc_id").combine_chunks(), wanted.sort_by("item_id")
        ids, m = docs["doc_id"].to_numpy(), docs["m"].to_numpy()
        terms, counts = (docs[c].combine_chunks() for c in ("terms", "counts"))
        document = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
        vocabulary, of = np.unique(wanted["term"].to_numpy(), return_inverse=True)
        term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
        number = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
        asked = vocabulary[number] == term
        document, number, tf = document[asked], number[asked], tf[asked]
        lists = ImpactLists(document, number, 1_000_000_000 * tf // (1000 * tf + 12 * m[document]))
        items, first = np.unique(wanted["item_id"].to_numpy(), return_index=True)
        rows = [np.empty((3, 0), np.int64)]
        for item, a, b in zip(items, first, [*first[1:], len(of)]):
            weights = np.zeros(len(vocabulary), np.int64)
            weights[of[a:b]] = wanted["weight"].to_numpy()[a:b]
            found, scores = lists.nearest(weights, k)
            best = np.lexsort((ids[found], -scores))[:k]
            rows.append(np.stack([np.full(len(best), item), ids[found[best]], scores[best]]))
        return pa.Table.from_arrays([pa.array(x) for x in np.concatenate(rows, axis=1)], schema=kind)

    return blocks.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInArrow(run, HITS)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A term that is rare among all
    documents weighs more; a document gains less from each repeat of a term, and less if it is long.
    Only scores above 0 count; equal scores go by ascending doc_id. Null texts and texts without
    terms match nothing. Rows of ``docs`` that repeat a doc_id are documents of their own; rows that
    repeat an item_id are one item, with the least text. Rows without id take no part. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = items.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    asked = count_terms(texts, "item_id").select("item_id", F.explode(F.arrays_zip("terms", "counts")).alias("x"))
    asked = asked.select("item_id", F.col("x.terms").alias("term"), F.col("x.counts").alias("repeats"))
    path = run_path(spark, "ranked-search")
    count_terms(docs.where("doc_id is not null"), "doc_id", build_sieve(asked, "term")).where("n > 0").write.parquet(path)
    index = spark.read.parquet(path)
    total, length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.floor(1000 * F.ln((2 * F.lit(total) + 2).cast("double") / (2 * F.col("df") + 1)))
    weighed = asked.join(held, "term").select("item_id", "term", (rarity * F.col("repeats")).alias("weight"))

    blocks = F.lit(1 + total // BLOCK)
    parts = F.lit(1 + items.count() // GROUP)
    length_factor = F.expr(f"75 + (25 * n * {total}L) div {length}L")
    dealt = index.where(F.size("terms") > 0).select(
        "doc_id", length_factor.alias("m"), "terms", "counts",
        F.pmod(F.xxhash64("doc_id"), blocks).alias("block"), _each(parts).alias("part"),
    )
    queries = weighed.select("*", F.pmod(F.xxhash64("item_id"), parts).alias("part"), _each(blocks).alias("block"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = _search(dealt, queries, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
