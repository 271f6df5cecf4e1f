"""The words of many texts as flat arrays, hashed in blocks so that one long text needs little memory."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quarry.llm.anchors import gram_hashes
from quarry.llm.word_repeats import read_words

# For ``bytes.translate``: what separates words becomes a space, nothing else changes.
AS_WRITTEN = bytes(32 if 9 <= b <= 13 else b for b in range(256))
# Words are ASCII letters in lower case, digits and all other alphabets; the rest are spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORDS_AT_ONCE = 1 << 17


class Words(NamedTuple):
    """Several texts as one, where each word begins and ends there, and the words before each text's end."""

    data: bytes
    begin: np.ndarray
    end: np.ndarray
    until: np.ndarray

    def windows(self, length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Hashes of all runs of ``length`` words, in blocks with the number of their first word."""
        for first in range(0, len(self.begin) - length + 1, WORDS_AT_ONCE):
            last = min(first + WORDS_AT_ONCE + length - 1, len(self.begin))
            words = read_words([self.data[self.begin[first] : self.end[last - 1]]]).hashes
            yield first, gram_hashes(words, length)


def words_of(texts: list[bytes], separators: bytes = AS_WRITTEN) -> Words:
    data = b" ".join(texts).translate(separators)
    edges = np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != 32, prepend=False, append=False))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return Words(data, edges[::2], edges[1::2], np.searchsorted(edges[::2], text_ends))
