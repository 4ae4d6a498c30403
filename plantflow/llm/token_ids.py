"""Token ids of whole texts by a ``tokenizers`` vocabulary file, fast enough for a corpus.

A byte-level BPE split pattern always ends a match where white space follows a character that
is not white space. Text cut at those points therefore encodes to the same ids piece by piece,
and since most pieces recur, each task remembers the ids of the pieces it has met.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

#: Unicode white space, as split patterns mean it by ``\s`` (Python's ``\s`` has more).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")

#: Distinct pieces a task remembers (about 200 bytes each), and characters it splits at a time.
REMEMBERED_PIECES = 800_000
_BLOCK_CHARS = 1 << 20


def blocks(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of stretches of about a million characters that cut no piece of ``text``."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + _BLOCK_CHARS) if len(text) - start > _BLOCK_CHARS else None
        end = cut.start() if cut else len(text)
        yield start, end
        start = end


def pieces(text: str) -> Iterator[list[str]]:
    """``text`` as lists of separately encodable pieces, about a million characters a list."""
    for start, end in blocks(text):
        yield _PIECE.findall(text, start, end)


def stripped_pieces(text: str) -> Iterator[list[str]]:
    """The same pieces without Python's white space around them."""
    if len(text) <= _BLOCK_CHARS and not any(c in text for c in "\x1c\x1d\x1e\x1f"):
        yield text.split()  # without these four, both kinds of white space are the same
    else:
        for block in pieces(text):
            yield list(map(str.strip, block))


#: Byte-level vocabularies write a byte as one character: printable Latin-1 characters stand for
#: themselves, the other bytes for the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = dict(zip(sorted({*range(256)} - _PRINTABLE), range(256, 512)))


class _PieceIds(dict):
    """Piece -> its ids as little-endian unsigned 32-bit integers; encodes what it lacks."""

    def __init__(self, tokenizer):
        super().__init__()
        self._tokenizer, self._model = tokenizer, tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        # A match also ends where a punctuation mark follows a letter.
        if piece[-1] in ".,;:!?" and piece[-2:-1].isalpha():
            return self[piece[:-1]] + self[piece[-1]]
        if piece.isalpha() or piece[0] == " " and piece[1:].isalpha():  # one match: no need to split
            tokens = self._model.tokenize(piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS))
            found = [token.id for token in tokens]
        else:
            found = self._tokenizer.encode(piece, add_special_tokens=False).ids
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts to ids with a byte-level BPE vocabulary file, without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a text's own "<|...|>" is ordinary text
        self._ids = _PieceIds(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; null counts as empty."""
        return b"".join(b"".join(map(self._ids.__getitem__, block)) for block in pieces(text or ""))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder for ``path``: Python workers serve many tasks."""
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
