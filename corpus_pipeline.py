"""From raw documents to training sequences, in four stages.

Each stage takes the documents that its predecessor kept, as a table, and its result is written
before the next one begins, so a failed run can go on from the last stage that ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm import language, packing, quality, queries, setsketch
from claimlake.session import run_path

#: Documents of which less than this share of letter n-grams is typical of a known language go.
LEAST_LANGUAGE_SCORE = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts, given their text and source."""
    judged = quality.judge_quality(docs, queries.quality_labels(spark, sf_dir), F.col("source"), F.col("lang"))
    return judged.where("accepted").select("document.*")


def documents_in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages that the corpus names."""
    found = language.language_of(spark, language.fit_filters(docs), F.col("text"))
    judged = docs.select(F.struct("*").alias("document"), found.alias("found"))
    known = (F.col("found.language") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest doc_id.

    Rows that repeat a doc_id are one document. So are rows of equal text without doc_id; they are
    kept only if no near duplicate has one.
    """
    unnamed = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    named = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), unnamed))
    judged = setsketch.near_duplicates(named.select(F.col("_id").alias("doc_id"), "text"), words=5, percent=80)
    dropped = judged.where("not kept").select(F.col("doc_id").alias("_id"))
    return named.join(dropped, "_id", "left_anti").dropDuplicates(["_id"]).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 ids."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), queries.BYTE_END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("language", documents_in_known_languages),
    ("near duplicates", distinct_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the packed pieces."""
    table = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, table, sf_dir).write.parquet(f"{folder}/{number}")
        table = spark.read.parquet(f"{folder}/{number}")
    return table
