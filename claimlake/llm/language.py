"""Language identification with bit-sliced Bloom filters over letter n-grams.

Each language has a Bloom filter of the n-grams typical of it. The filters lie side by side: a
position of the table is a bit mask with one bit for each language, so reading an n-gram's
positions once gives all languages that contain it. A document's language is the one that
contains the largest share of its n-grams, corrected for the false positives of its filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shingles import mix

#: Positions of the filters, and how many of them an n-gram takes.
POSITIONS = 1 << 19
HASHES = 3
#: An n-gram is typical of a language if it is at least this frequent there, compared with the
#: language where it is most frequent, and seen this often.
TYPICAL_SHARE = 0.25
LEAST_SEEN = 3
UNKNOWN = "und"

_SPACE = 32
_fold: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Code point to lower-case letter; everything but letters becomes a space."""
    if not _fold:
        table = np.full(0x110000, _SPACE, np.uint64)
        for code in range(0x110000):
            letter = chr(code)
            if letter.isalpha():
                lower = letter.lower()
                table[code] = ord(lower) if len(lower) == 1 else code
        _fold.append(table)
    return _fold[0]


def letter_trigrams(text: str | None) -> np.ndarray:
    """All letter trigrams of the words in a text, word edges included; three code points in 64 bits."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
    codes = np.concatenate([[_SPACE], codes, [_SPACE]]).astype(np.uint64)
    codes = codes[np.concatenate([[True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)])]
    grams = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
    return grams[codes[1:-1] != _SPACE]


def positions(grams: np.ndarray) -> np.ndarray:
    """The ``HASHES`` filter positions of each n-gram."""
    salts = np.arange(1, HASHES + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    return (mix(grams[None] + salts) % np.uint64(POSITIONS)).astype(np.int64)


@dataclass
class LanguageFilters:
    """Filters of some languages, the commonest first; ``slices`` has a row for each 63 of them."""

    languages: list[str]
    slices: np.ndarray

    def __post_init__(self) -> None:
        filled = [np.mean(self.slices[k // 63] >> (k % 63) & 1) for k in range(len(self.languages))]
        self.false_positives = np.array(filled) ** HASHES

    def judge(self, text: str | None) -> tuple[str, float]:
        """The language and its corrected share of n-grams, from 0 to 1."""
        grams = letter_trigrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        masks = np.bitwise_and.reduce(self.slices[:, positions(grams)], axis=1)
        share = np.array([np.mean(masks[k // 63] >> (k % 63) & 1) for k in range(len(self.languages))])
        share = np.clip((share - self.false_positives) / np.maximum(1 - self.false_positives, 1e-9), 0, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def fit_filters(docs: DataFrame) -> LanguageFilters:
    """Learn filters from all rows of ``text``, ``lang`` in which neither is null.

    N-grams are counted by the executors; the driver receives the finished filters, whose size
    is fixed. Without labelled rows there are no languages, and every text is ``und``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            held: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                held.setdefault(lang, []).append(letter_trigrams(text.as_py()))
            for lang, grams in held.items():
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"]
                )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = positions(batch["gram"].to_numpy().view(np.uint64))
            index = batch["index"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(index // 63, HASHES)), pa.array(at.ravel()), pa.array(np.tile(np.int64(1) << (index % 63), HASHES))],
                names=["slice", "position", "mask"],
            )

    labelled = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string"), "text")
    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").toPandas()
    languages = totals["lang"].tolist()
    slices = np.zeros((len(languages) // 63 + 1, POSITIONS), np.int64)
    if languages:
        totals["index"] = range(len(languages))
        rates = counts.join(F.broadcast(docs.sparkSession.createDataFrame(totals)), "lang").withColumn("rate", F.col("n") / F.col("total"))
        typical = rates.groupBy("gram").agg(F.max("rate").alias("top")).join(rates, "gram").where(
            (F.col("rate") >= TYPICAL_SHARE * F.col("top")) & (F.col("n") >= LEAST_SEEN)
        )
        placed = typical.select("gram", "index").mapInArrow(place, "slice long, position long, mask long")
        table = placed.groupBy("slice", "position").agg(F.bit_or("mask").alias("mask")).toPandas()
        slices[table["slice"], table["position"]] = table["mask"]
    return LanguageFilters(languages, slices)


def language_of(spark: SparkSession, filters: LanguageFilters, text: Column) -> Column:
    """Struct of ``language`` and ``score`` for a text column; null and letterless texts are ``und``."""
    shared = spark.sparkContext.broadcast(filters)

    @F.pandas_udf("language string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.judge(t) for t in texts], columns=["language", "score"])

    return judge(text)
