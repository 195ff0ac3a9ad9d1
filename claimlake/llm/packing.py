"""Packing of tokenised documents into training sequences by best-fit decreasing.

Documents longer than a sequence are first cut into full windows. What remains of each document
is placed, longest first, into the open sequence that it fills most tightly; a segment tree
indexed by remaining capacity finds that sequence. Every partition packs its own documents in
large groups, so nothing is shuffled, and padding is lost only at the end of a group.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Split pattern of the byte-level tokenizer: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
#: Pieces that are packed together; at most this many are held in memory.
GROUP_PIECES = 1 << 15

_encoders: dict[str, Callable[[str], np.ndarray]] = {}


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_capacity: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, room: int, n: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.by_capacity[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room that still holds ``length``: (sequence, room)."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_capacity[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int]], int]:
    """(sequence, offset) for each length, none above ``capacity``, and the number of sequences."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    sequences, made = OpenSequences(capacity), 0
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[piece]
        found = sequences.take_tightest(length)
        if found is None:
            found, made = (made, capacity), made + 1
        sequence, room = found
        places[piece] = (sequence, capacity - room)
        if room > length:
            sequences.put(sequence, room - length)
    return places, made


def byte_level_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Text to 32-bit ids for a byte-level tokenizer file whose ids follow its merge order.

    The file writes each byte as a printable character: printable Latin-1 characters stand for
    themselves, the other bytes, in order, for the characters from U+0100 on.
    """
    if tokenizer_json not in _encoders:
        import tiktoken

        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = sorted(set(range(256)) - set(printable))
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(hidden)}
        content = json.loads(tokenizer_json)
        special = {token["content"] for token in content["added_tokens"]}
        ranks = {bytes(map(byte_of.get, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        _encoders[tokenizer_json] = lambda text: encoding.encode_to_numpy(text, disallowed_special=())
    return _encoders[tokenizer_json]


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``capacity`` ids.

    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids``
    (little-endian 32-bit, as binary), ``doc_tokens`` (with the closing ``end_id``),
    ``sequence_id`` and ``offset`` in the sequence; the pieces of a sequence leave no gap.
    A null or empty text is a document of one closing id. Rows with equal or null doc_id are
    packed as documents of their own; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = byte_level_encoder(tokenizer_json), np.array([end_id], np.uint32)
        next_sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        tails: list[tuple] = []

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence
            places, made = best_fit_decreasing([tail[2] for tail in tails], capacity)
            rows.extend((*tail, next_sequence + s, offset) for tail, (s, offset) in zip(tails, places))
            next_sequence += made
            batch = pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema
            )
            rows.clear()
            tails.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.concatenate([encode(text.as_py() or ""), end])
                full = len(ids) - len(ids) % capacity
                for start in range(0, full, capacity):
                    window = ids[start : start + capacity].tobytes()
                    rows.append((doc_id, start, capacity, window, len(ids), next_sequence, 0))
                    next_sequence += 1
                if full < len(ids):
                    tails.append((doc_id, full, len(ids) - full, ids[full:].tobytes(), len(ids)))
                if len(tails) + len(rows) >= GROUP_PIECES:
                    yield flush()
        if tails or rows:
            yield flush()

    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ])
    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
