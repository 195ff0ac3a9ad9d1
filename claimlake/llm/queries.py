"""The operators of this package applied to a folder of corpus tables.

Each function takes the session and a folder that holds ``documents.parquet`` and the other
tables, and returns the result for all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_path
from . import bitplanes, bpe, collocations, grid_join, language, neighbours, packing, quality, ranked_search, setsketch, urls

#: Ids that close a document, for each tokenizer file.
WORD_END_ID = 1
BYTE_END_ID = 0

#: Site rules: a host, with all subdomains, and the start of a path.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Content of a vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as compressed byte planes and read them back."""
    path = run_path(spark, "token-files")
    bitplanes.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), WORD_END_ID)
    return bitplanes.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents; a quarter is held out from learning, to measure it."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    )
    filters = language.fit_filters(docs.where("not held_out"))
    found = language.language_of(spark, filters, F.col("text"))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by their text, their source and their source's section in that language."""
    docs = _table(spark, folder, "documents")
    judged = quality.judge_quality(docs, quality_labels(spark, folder), F.col("source"), F.col("lang"))
    return judged.select("document.doc_id", "text_quality", "site_quality", "quality", "accepted")


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``good`` of the documents whose quality people have marked."""
    return _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every page; a page is good if its document was marked so.

    The last number in a page's path is the id of its document.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    number = F.regexp_extract(urls.path_of(F.col("url")), r"(\d+)\D*$", 1)
    labelled = pages.select("url", number.try_cast("long").alias("doc_id"))
    return urls.judge_urls(pages, labelled.join(quality_labels(spark, folder), "doc_id").select("url", "good"), URL_RULES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), BYTE_END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of four-word shingles are at least 80 % alike."""
    return setsketch.near_duplicates(_table(spark, folder, "documents"), words=4, percent=80)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a multilingual byte-level vocabulary and decode the ids."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode_documents(bpe.encode_documents(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by keywords."""
    return ranked_search.ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of equal label whose cosine is at least 0.93."""
    return grid_join.near_duplicate_vectors(_table(spark, folder, "embeddings"), cosine=0.93)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))
