"""Exact tokenizer output at dictionary speed.

Both vocabularies first cut a text into pieces that never influence each other, and
natural text repeats its pieces. ``PieceEncoder`` cuts a text at places where the
tokenizer certainly cuts it too, and asks the tokenizer only for pieces it has not met.
Where white space is dropped, Arrow first finds the different words of many texts, and
only those are cut.
"""

from __future__ import annotations

import os
import re
import struct
import sys
from collections.abc import Iterator, Sequence
from itertools import filterfalse
from types import ModuleType

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

# Without İ, whose lower case ends in a combining dot that joins the punctuation after it.
_LETTER = r"A-Za-zÀ-ÖØ-öø-įı-ɏ"
_PUNCT = r"!-&(-/:-@\[-`{-~"
_SEEN = rf"!-~{_LETTER}"

# White space is dropped: letter runs that end before an ASCII character, else whole words.
WORD_PIECES = re.compile(rf"[{_LETTER}]+(?![^\x00-\x7f]|[A-Za-z])|[^\x20\x09-\x0d]+")
# White space is kept: a word, number or punctuation run with the space before it, a line
# break, else everything up to the next single space between visible characters.
BYTE_PIECES = re.compile(
    rf" ?[{_LETTER}]+(?![^\x00-\x7f]|[A-Za-z])"
    rf"| ?[{_PUNCT}]+(?![^\x00-\x7f]|[{_PUNCT}'])"
    rf"| ?[0-9]+(?![^\x00-\x7f]|[0-9])"
    rf"|\n(?=[{_SEEN}])"
    rf"|.(?:(?!(?<=[{_SEEN}]) [{_SEEN}]).)*",
    re.DOTALL,
)


# Pieces that the tokenizer leaves whole, changing each letter by itself.
LETTERS_ONLY = re.compile(rf" ?[{_LETTER}]+")


def packed_ids(found: Encoding) -> bytes:
    return struct.pack(f"<{len(found)}I", *found.ids)


class PieceEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit bytes, remembering pieces.

    A special token spelled out in a text gets its own id, as the tokenizer does it; such
    texts are encoded whole. After ``limit`` pieces the memory starts anew, which changes no
    result.
    """

    def __init__(self, path: str, pieces: re.Pattern, limit: int = 1_000_000):
        # Spark already runs a task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.spelt_out = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.pieces, self.limit = pieces, limit
        self.known: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        letters = [c for c in map(chr, range(0x250)) if re.fullmatch(f"[{_LETTER}]", c)]
        self.symbols = {ord(c): self._symbols(c) for c in letters}
        self.symbols[ord(" ")] = self._symbols(" a").removesuffix(self._symbols("a"))

    def _symbols(self, text: str) -> str:
        """What the tokenizer's model sees of a short text."""
        plain = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces; letters go straight to the model, which takes a third of the time."""
        others = []
        for piece in pieces:
            if LETTERS_ONLY.fullmatch(piece):
                ids = [token.id for token in self.model.tokenize(piece.translate(self.symbols))]
                self.known[piece] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                others.append(piece)
        for piece, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[piece] = packed_ids(found)

    def encode(self, texts: Sequence[str | None], at_once: int = 1000) -> Iterator[bytes]:
        """The ids of each text; null is empty."""
        known = self.known
        for at in range(0, len(texts), at_once):
            if len(known) > self.limit:
                known.clear()
            cut, new = [], set()
            for text in texts[at : at + at_once]:
                if text and self.spelt_out.search(text):
                    cut.append(text)
                    continue
                pieces = self.pieces.findall(text or "")
                new.update(filterfalse(known.__contains__, pieces))
                cut.append(pieces)
            self._learn(new)
            for pieces in cut:
                if isinstance(pieces, str):
                    yield packed_ids(self.tokenizer.encode(pieces, add_special_tokens=False))
                else:
                    yield b"".join(map(known.__getitem__, pieces))

    def encode_words(self, texts: Sequence[str | None], at_once: int = 2000) -> Iterator[bytes]:
        """As ``encode``, for vocabularies that drop white space: equal words of ``at_once`` texts are looked up once."""
        if any(re.search(r"\s", token) for token in self.special):  # such a token spans words
            yield from self.encode(texts)
            return
        for at in range(0, len(texts), at_once):
            words = pc.ascii_split_whitespace(pa.array(texts[at : at + at_once], pa.large_string()).fill_null(""))
            found = words.flatten().dictionary_encode()
            different = found.dictionary.to_numpy(zero_copy_only=False).tolist()
            ids = list(map(self.known.get, different))
            others = self.encode([word for word, known in zip(different, ids) if known is None])
            ids = pa.array([next(others) if known is None else known for known in ids], pa.large_binary())
            by_text = pa.ListArray.from_arrays(words.offsets, ids.take(found.indices))
            yield from pc.binary_join(by_text, pa.scalar(b"", pa.large_binary())).to_pylist()


def worker_encoder(path: str, pieces: re.Pattern) -> PieceEncoder:
    """The encoder of this Python worker, which Spark reuses for many tasks.

    The package travels with each task and is built anew there, so what should outlast a
    task is kept in a module of its own.
    """
    kept = sys.modules.setdefault("_worker_encoders", ModuleType("_worker_encoders")).__dict__
    key = path + pieces.pattern
    if key not in kept:
        kept[key] = PieceEncoder(path, pieces)
    return kept[key]


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
