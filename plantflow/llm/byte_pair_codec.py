"""Byte-pair encoding by prefix dynamic programming, and decoding, with a rank file.

For every prefix of a piece there is exactly one token that can end its encoding. It is the one
that merging leaves beside the token before it, which the shorter prefix has already stored.
Keeping these last tokens makes appending exact, and after an edit only the prefixes near it
need a new look.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from plantflow.llm.token_ids import REMEMBERED_PIECES, pieces

#: Split pattern of the byte-level vocabularies that are published as rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces that are encoded together, and the characters of the longest piece remembered.
BLOCK_PIECES = 250_000
LONGEST_REMEMBERED = 64
#: Texts of a batch that are encoded before their ids join those of the texts before them.
TEXTS_AT_ONCE = 500


class Ranks:
    """A rank file: one base64 token and its rank a line; a token's rank is its id."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self._beginnings = {t[:i] for t in self.ids for i in range(len(t) + 1)}
        self._halves: dict[int, tuple[int, ...] | None] = {}
        self._side_by_side = _SideBySide(self)

    def _merged(self, piece: bytes, parts_left: int) -> list[bytes]:
        """Merge the adjacent pair of lowest rank, the leftmost first, down to ``parts_left``."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > parts_left:
            found = [(self.ids.get(a + b, len(self.ids)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(found)
            if rank == len(self.ids):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def merge(self, piece: bytes) -> list[int]:
        """Encode a piece by merging as long as any pair can be."""
        return [self.ids[p] for p in self._merged(piece, 1)]

    def _made_of(self, token: int) -> tuple[int, ...] | None:
        """The two tokens whose merge makes ``token``; none for a byte, null if merging never does."""
        if token not in self._halves:
            parts = self._merged(self.tokens[token], 2)
            halves = tuple(self.ids[p] for p in parts) if len(parts) == 2 else ()
            self._halves[token] = None if len(parts) > 2 else halves
        return self._halves[token]

    def stay(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens side by side: their merges are undone from the
        last one back, and no pair across the border may be due before the merge undone."""
        due = len(self.ids)
        if self._made_of(right) is None:
            return False
        while True:
            across = self.ids.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < due:
                return False
            if (halves := self._made_of(left)) and (left > right or not self._made_of(right)):
                due, left = left, halves[1]
            elif halves := self._made_of(right):
                due, right = right + 1, halves[0]
            else:
                return True

    def add_last_tokens(self, piece: bytes, last: array, upto: int) -> None:
        """Append the last token of each further prefix of ``piece``, up to so many bytes, to those in ``last``."""
        token_of, beginnings, side_by_side, add = self.ids.get, self._beginnings, self._side_by_side, last.append
        low = max(0, len(last) - self.longest)
        for end in range(len(last) + 1, upto + 1):
            while piece[low:end] not in beginnings:  # no token that starts at low ends here or later
                low += 1
            for start in range(low, end):  # the longest token mostly is the one
                token = token_of(piece[start:end])
                if token is not None and side_by_side[last[start - 1] if start else None, token]:
                    add(token)
                    break
            else:
                raise ValueError(f"no token can end {piece[low:end]!r}")


class _SideBySide(dict):
    """Pair of tokens -> whether the second can follow the first (null: can begin a piece)."""

    def __init__(self, ranks: Ranks):
        super().__init__()
        self._ranks = ranks

    def __missing__(self, pair: tuple[int | None, int]) -> bool:
        left, right = pair
        if len(self) >= REMEMBERED_PIECES // 4:
            self.clear()
        self[pair] = found = self._ranks._made_of(right) is not None if left is None else self._ranks.stay(left, right)
        return found


class PrefixTokens:
    """The encoding of one piece of text that can grow and be edited.

    ``last[i]`` is the last token of the encoding of the first i + 1 bytes.
    """

    def __init__(self, ranks: Ranks, piece: bytes = b""):
        self.ranks, self.piece, self.last = ranks, b"", array("i")
        self.append(piece)

    def append(self, more: bytes) -> None:
        self.replace(len(self.piece), len(self.piece), more)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of ``piece[start:end]``. Once as many prefixes in a row as the
        longest token has bytes end as before the edit, so do all later ones."""
        after, shift = self.last[end:], end - start - len(new)
        self.piece = self.piece[:start] + new + self.piece[end:]
        del self.last[start:]
        self.ranks.add_last_tokens(self.piece, self.last, start + len(new))
        while (at := len(self.last)) < len(self.piece):
            upto = min(at + self.ranks.longest, len(self.piece))
            self.ranks.add_last_tokens(self.piece, self.last, upto)
            same = at + shift - end, upto + shift - end
            if self.last[at:] == after[slice(*same)]:
                self.last.extend(after[same[1] :])

    def ids(self) -> list[int]:
        found, end = [], len(self.piece)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.ranks.tokens[found[-1]])
        return found[::-1]


class Codec(dict):
    """Piece of text -> its ids as ``<i4`` bytes, remembered; encodes whole texts.

    New pieces are encoded in sorted order, each as an edit of the one before: only the prefixes
    beyond their common start need a look.
    """

    def __init__(self, path: str, pattern: str):
        super().__init__()
        self.ranks, self._split = Ranks(path), regex.compile(pattern)
        self._latest = PrefixTokens(self.ranks)

    def _match_ids(self, raw: bytes) -> list[int]:
        latest = self._latest
        same = 0
        for a, b in zip(latest.piece, raw):
            if a != b:
                break
            same += 1
        latest.replace(same, len(latest.piece), raw[same:])
        return latest.ids()

    def __missing__(self, piece: str) -> bytes:
        # A match also ends where a punctuation mark follows a letter.
        if piece[-1] in ".,;:!?" and piece[-2:-1].isalpha():
            return self[piece[:-1]] + self[piece[-1]]
        found: list[int] = []
        for match in self._split.findall(piece):
            raw = match.encode()
            whole = self.ranks.ids.get(raw)
            found += self._match_ids(raw) if whole is None else [whole]
        ids = struct.pack(f"<{len(found)}i", *found)
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids

    def _encode_block(self, block: list[tuple[list[bytes], list[str]]]) -> None:
        used = set().union(*(part for _, part in block))
        if len(self) + len(used) > REMEMBERED_PIECES // 2:  # forget all but what is in use
            known = {piece: self[piece] for piece in used if piece in self}
            self.clear()
            self.update(known)
        for piece in sorted(p for p in used if p not in self and len(p) <= LONGEST_REMEMBERED):
            self[piece]
        for found, part in block:
            found.append(b"".join(map(self.__getitem__, part)))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        encoded: list[list[bytes]] = []
        block, size = [], 0
        for text in texts:
            encoded.append([])
            for part in pieces(text or ""):
                block.append((encoded[-1], part))
                size += len(part)
                if size >= BLOCK_PIECES:
                    self._encode_block(block)
                    block, size = [], 0
        self._encode_block(block)
        return [b"".join(found) for found in encoded]


@lru_cache(maxsize=2)
def codec(path: str, pattern: str = SPLIT_PATTERN) -> Codec:
    """The process's codec for a rank file: Python workers serve many tasks."""
    return Codec(path, pattern)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    """Token ids and their bytes: all of a rank file that decoding needs."""
    with open(path, "rb") as lines:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}


def encode_text(text: Column, path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each whole text, every match of ``pattern`` encoded on its own; null is
    taken as empty, and an empty text has no ids.

    Spark repeats an expression wherever its result is used, unless it is marked as one that may
    differ each time; so marked, each text is encoded once.
    """

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = bytearray(), [0]
        for start in range(0, len(texts), TEXTS_AT_ONCE):  # so that a batch's ids are held once only
            for found in codec(path, pattern).encode(t.as_py() for t in texts.slice(start, TEXTS_AT_ONCE)):
                ids += found
                ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(np.array(ends, "i4"), np.frombuffer(ids, "<i4"))

    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, path: str) -> Column:
    """The bytes that token ids stand for; null stays null."""

    @arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        token, valid = token_bytes(path).__getitem__, lists.is_valid()
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        starts = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()]).tolist()
        data, ends = bytearray(), [0]
        for a, b in zip(starts, starts[1:]):
            data += b"".join(map(token, ids[a:b].tolist()))
            ends.append(len(data))
        buffers = [valid.buffers()[1], pa.py_buffer(np.array(ends, "i4")), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(lists), buffers)

    return decode(F.col(ids) if isinstance(ids, str) else ids)
