"""Byte-level BPE encoding by backtracking over longest matches, and decoding.

A sequence of tokens is what the merge rules make of a text exactly when every two adjacent
tokens are: merging the bytes of both by rank gives the same two tokens again. So an encoder
need not merge a whole text. It takes the longest token at each position, falls back to shorter
ones while a token doesn't fit its left neighbour, and steps back when none fits. A position
that was given up is never tried again, so the time is linear in the text.

An Aho-Corasick automaton finds all tokens in one pass. It works on strings, so each byte is
mapped to the Latin-1 character of the same value.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .packing import SPLIT_PATTERN
from .pieces import PieceMemo, phrase_end

_split = regex.compile(SPLIT_PATTERN).findall
_SPACE_RUN = re.compile(r" \s")

#: Most words, and most pairs of tokens, that a worker remembers: under 100 MB of them.
WORDS, PAIRS = 300_000, 200_000

#: Rows that are encoded or decoded together.
SLICE = 1000

#: Encoders and token tables of this Python worker, by rank file: they outlive a task.
_encoders: dict[str, TextEncoder] = {}
_tokens: dict[str, dict[int, bytes]] = {}


def read_ranks(rank_file: str) -> dict[str, int]:
    """Ranks by token (as Latin-1 text) from lines of a base64 token and its rank."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines}


class BytePairEncoder:
    """Encodes with ranks as in :func:`read_ranks`; ids are ranks."""

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}

    def merge(self, piece: str) -> list[str]:
        """Tokens of a short piece by the merge rules themselves: the lowest rank merges first."""
        parts = list(piece)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        pair = (left, right)
        known = self.fits.get(pair)
        if known is None:
            known = self.merge(left + right) == [left, right]
            if len(self.fits) < PAIRS:
                self.fits[pair] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one match of the split pattern, given as Latin-1 text."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        starting: list[list[str]] = [[] for _ in piece]  # tokens by start, shortest first
        for end, token in self.automaton.iter(piece):
            starting[end + 1 - len(token)].append(token)
        tokens: list[str] = []
        at = 0
        while at < len(piece):
            # Tokens that failed here are gone, so each is tried once at each position.
            while starting[at]:
                token = starting[at].pop()
                if not tokens or self.compatible(tokens[-1], token):
                    tokens.append(token)
                    at += len(token)
                    break
            else:
                at -= len(tokens.pop())
        return [self.ranks[token] for token in tokens]

    def encode_text(self, text: str) -> array:
        """Ids of a text, each match of the split pattern encoded separately."""
        ids = array("i")
        for piece in _split(text):
            ids.extend(self.encode_piece(piece.encode().decode("latin-1")))
        return ids


class TextEncoder:
    """Encodes whole texts, remembering the ids of the words it has seen.

    The split pattern always begins a new match at a space that stands before a visible
    character. So a text without longer runs of white space falls apart at its spaces, and
    each word, with its space, can be looked up.
    """

    def __init__(self, encoder: BytePairEncoder):
        self.encoder = encoder
        self.first = PieceMemo(lambda word: encoder.encode_text(word).tobytes(), limit=100_000)
        self.spaced = PieceMemo(self._encode_spaced, limit=WORDS)

    def _encode_spaced(self, word: str) -> bytes:
        if phrase_end(word):
            return self.spaced[word[:-1]] + self.first[word[-1]]
        return self.encoder.encode_text(" " + word).tobytes()

    def __call__(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            return b"".join(map(self.first.__getitem__, _split(text)))
        first, *rest = text.split(" ")
        return self.first[first] + b"".join(map(self.spaced.__getitem__, rest))


def _encoder(rank_file: str) -> TextEncoder:
    if rank_file not in _encoders:
        _encoders[rank_file] = TextEncoder(BytePairEncoder(read_ranks(rank_file)))
    return _encoders[rank_file]


def token_bytes(rank_file: str) -> dict[int, bytes]:
    """The bytes that each id stands for."""
    if rank_file not in _tokens:
        _tokens[rank_file] = {rank: token.encode("latin-1") for token, rank in read_ranks(rank_file).items()}
    return _tokens[rank_file]


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every row's whole ``text``.

    ``rank_file`` is the content of a rank file, as :func:`read_ranks` takes it. A null or
    empty text has no ids. Repeated rows and null ids are kept; other columns are ignored.
    """

    def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [_encoder(rank_file)(text.as_py() or "") for text in batch["text"]]
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int64)
        values = pa.array(np.frombuffer(b"".join(ids), np.int32))
        lists = pa.LargeListArray.from_arrays(pa.array(offsets), values).cast(pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([batch["doc_id"], lists], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(_in_slices(encoded), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``decoded`` (binary), the bytes that ``ids`` stand for, to ``doc_id`` and ``ids``."""

    def decoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        token = token_bytes(rank_file).__getitem__
        texts = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else None for ids in batch["ids"]]
        return batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.select("doc_id", "ids").mapInArrow(_in_slices(decoded), "doc_id long, ids array<int>, decoded binary")


def _in_slices(change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies a function to a few rows at a time, so that little more than one batch is in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                yield change(batch.slice(at, SLICE))

    return run
