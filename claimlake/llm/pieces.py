"""Memo of encoded text pieces, kept by a Python worker across the documents it encodes."""

from __future__ import annotations

from collections.abc import Callable


class PieceMemo(dict):
    """``memo[piece]`` encodes a piece once and remembers it.

    Words repeat so often that most lookups need no encoding. The memo stops taking in new
    pieces at ``limit`` entries, so its memory is bounded whatever the corpus; rarer pieces are
    then encoded each time they occur.
    """

    def __init__(self, encode: Callable[[str], object], limit: int = 1_500_000):
        super().__init__()
        self.encode = encode
        self.limit = limit

    def __missing__(self, piece: str):
        value = self.encode(piece)
        if len(self) < self.limit:
            self[piece] = value
        return value


def phrase_end(word: str) -> bool:
    """Whether a word is letters and a final comma or full stop, which tokenizers encode separately.

    Its letters have to stay letters in lower case: "İ" turns into one with a mark that joins what follows.
    """
    return word[-1:] in (".", ",") and word[:-1].lower().isalpha()
