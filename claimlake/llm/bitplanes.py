"""Token-id files: fixed-size blocks of ids, transposed into byte planes and compressed.

The ids of a corpus are written in document order. An id takes four bytes, but the high bytes
of neighbouring ids are almost always equal, so a block of ids is turned into four planes (all
lowest bytes, then all second bytes, ...) and each plane is compressed by itself.

The files are a Parquet table, so writes are committed as a whole and a lost task is simply run
again. A row is a chunk: whole documents of about ``CHUNK_IDS`` ids, and the index a reader
needs to find a document without unpacking other chunks:

* ``shard`` int, ``shard_start`` long: the chunk's place; ids of a shard before it
* ``doc_ids`` array<long>, ``doc_tokens`` array<long>: its documents and their id counts
* ``planes`` array<binary>: four zstandard frames for each block of ``BLOCK_IDS`` ids
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .pieces import PieceMemo, phrase_end

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18

CHUNK = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("shard_start", T.LongType()),
    T.StructField("n_ids", T.LongType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("doc_tokens", T.ArrayType(T.LongType())),
    T.StructField("planes", T.ArrayType(T.BinaryType())),
])
DOCUMENT_IDS = "doc_id long, shard int, shard_start long, ids binary"

#: Encoders of this Python worker, by tokenizer: they outlive a task.
_encoders: dict[str, Callable[[str], bytes]] = {}


def word_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Text to little-endian 32-bit ids, for a tokenizer that drops white space between words.

    Such a tokenizer encodes each word by itself, so words are encoded once and remembered.
    Strings of special tokens in a text are ordinary text.
    """
    if tokenizer_json not in _encoders:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True

        def encode(word: str) -> bytes:
            if phrase_end(word):
                return words[word[:-1]] + words[word[-1]]
            return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

        words = PieceMemo(encode)
        _encoders[tokenizer_json] = lambda text: b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))
    return _encoders[tokenizer_json]


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed byte planes of little-endian 32-bit ids, four for each block."""
    compress = zstandard.ZstdCompressor(level=1).compress
    size = 4 * BLOCK_IDS
    blocks = (np.frombuffer(ids[at : at + size], np.uint8).reshape(-1, 4) for at in range(0, len(ids), size))
    return [compress(plane.tobytes()) for block in blocks for plane in block.T]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that :func:`to_planes` packed."""
    unpack = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(unpack(plane), np.uint8) for plane in planes]
    return b"".join(np.stack(raw[at : at + 4], axis=1).tobytes() for at in range(0, len(raw), 4))


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``doc_id``, ``text`` and write all ids to ``path`` in ascending doc_id order.

    ``end_id`` closes each document. A null text counts as empty. Rows with equal or null
    doc_id are all written (nulls first, equal ids ordered by text); other columns are ignored.
    An empty table gives an empty folder of token files.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_json), array("I", [end_id]).tobytes()
        shard, start, held = TaskContext.get().partitionId(), 0, 0
        doc_ids, sizes, parts = [], [], []

        def chunk() -> pa.RecordBatch:
            row = {
                "shard": shard, "shard_start": start, "n_ids": held,
                "doc_ids": doc_ids, "doc_tokens": sizes, "planes": to_planes(b"".join(parts)),
            }
            return pa.RecordBatch.from_pylist([row], schema=chunk_schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                doc_ids.append(doc_id)
                sizes.append(len(ids) // 4)
                parts.append(ids)
                held += sizes[-1]
                if held >= CHUNK_IDS:
                    yield chunk()
                    start, held, doc_ids, sizes, parts = start + held, 0, [], [], []
        if doc_ids:
            yield chunk()

    chunk_schema = pa.schema([
        ("shard", pa.int32()), ("shard_start", pa.int64()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
    ])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, CHUNK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian 32-bit ids as binary)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"])
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                    "shard_start": pa.array(starts + row["shard_start"], pa.int64()),
                    "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                })

    chunks = spark.read.schema(CHUNK).parquet(path)
    # One row for each file written, however large the corpus: few enough to sum in order and broadcast.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    documents = chunks.mapInArrow(unpack, DOCUMENT_IDS)
    return documents.join(F.broadcast(before), "shard").select(
        "doc_id",
        (F.col("before") + F.col("shard_start")).alias("start"),
        F.expr("length(ids) div 4").alias("n_tokens"),
        "ids",
    )
