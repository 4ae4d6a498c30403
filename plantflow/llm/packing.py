"""Packing documents into fixed-length training sequences by minimum bin slack.

Every task packs the documents of its own input split, so no text is shuffled. Documents
longer than a sequence are cut into full sequences; what remains of each waits in a pool. A
sequence takes the pool's longest piece and, by a subset-sum over the remaining lengths, the
multiset of pieces that fills it closest to capacity. When a nearly empty pool cannot fill a
sequence, one piece is cut to close the gap, and a task's last ids go into sequences whose
lengths are powers of two: no sequence needs padding.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from plantflow.llm.token_ids import encoder

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)
#: Pieces that wait in a task's pool; half of them stay when it is packed, to keep choice wide.
POOL_PIECES = 8192
_ROWS_PER_BATCH = 2048


class Piece(NamedTuple):
    """Part of a document: ``ids`` are 4-byte integers, the first one at position ``start``."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            self._replace(ids=self.ids[: 4 * length]),
            self._replace(start=self.start + length, ids=self.ids[4 * length :]),
        )


def closest_fill(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths whose sum comes closest to ``room`` without passing it.

    ``lengths`` are the distinct lengths in ascending order, ``counts`` how many there are of
    each. Bit s of an integer says that sum s can be made; the sums from before each length
    are kept, and going back through them gives how many of it were taken.
    """
    within = (1 << room + 1) - 1
    sums, steps = 1, []
    for i in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[i]
        steps.append((length, sums))
        left, block = min(counts[length], room // length), 1
        while left:
            block = min(block, left)
            sums |= sums << block * length & within
            left -= block
            block *= 2
        if sums >> room:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class Pool:
    """Pieces shorter than a sequence, by length."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.size = self.total = 0
        self._lengths: list[int] = []
        self._counts: dict[int, int] = {}
        self._pieces: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        length = len(piece.ids) // 4
        if not self._counts.get(length):
            insort(self._lengths, length)
        self._counts[length] = self._counts.get(length, 0) + 1
        self._pieces[length].append(piece)
        self.size += 1
        self.total += length

    def _take(self, length: int) -> Piece:
        self._counts[length] -= 1
        if not self._counts[length]:
            self._lengths.remove(length)
        self.size -= 1
        self.total -= length
        return self._pieces[length].pop()

    def fill(self) -> list[Piece]:
        """Take out the pieces of one full sequence; the pool must hold enough ids for it."""
        longest = self._lengths[-1]
        chosen = [self._take(longest)]
        room = self.capacity - longest
        for length, n in closest_fill(self._lengths, self._counts, room).items():
            chosen += [self._take(length) for _ in range(n)]
            room -= n * length
        if room:  # every piece left is longer than the gap: cut one
            head, rest = self._take(self._lengths[0]).cut(room)
            chosen.append(head)
            self.add(rest)
        return chosen

    def rest(self) -> Iterator[list[Piece]]:
        """Take out what is left, fewer ids than a sequence, in sequences of powers of two."""
        left = [self._take(self._lengths[-1]) for _ in range(self.size)]
        for bit in reversed(range(sum(len(p.ids) // 4 for p in left).bit_length())):
            room, chosen = 1 << bit, []
            if not sum(len(p.ids) // 4 for p in left) >> bit:
                continue
            while room:
                piece = left.pop()
                if len(piece.ids) // 4 > room:
                    piece, rest = piece.cut(room)
                    left.append(rest)
                chosen.append(piece)
                room -= len(piece.ids) // 4
            yield chosen


def sequences(documents: Iterator[tuple[int | None, bytes]], capacity: int) -> Iterator[list[Piece]]:
    """Pack ``(doc_id, ids)`` into lists of pieces, one list a sequence."""
    pool = Pool(capacity)
    for doc_id, ids in documents:
        piece = Piece(doc_id, 0, ids, len(ids) // 4)
        while len(piece.ids) >= 4 * capacity:
            full, piece = piece.cut(capacity)
            yield [full]
        if piece.ids:
            pool.add(piece)
        if pool.size >= POOL_PIECES:
            while pool.size > POOL_PIECES // 2 and pool.total >= capacity:
                yield pool.fill()
    while pool.total >= capacity:
        yield pool.fill()
    yield from pool.rest()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and pack them into sequences.

    One row per piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``doc_tokens`` (of the whole document), ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian unsigned 32-bit integers). Every sequence has ``capacity`` ids,
    but for a few of a smaller power of two at the end of each task. A null or empty text is
    a document of ``end_id`` alone; repeated rows are packed each; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path).encode, end_id.to_bytes(4, "little")
        documents = (
            (doc_id.as_py(), encode(text.as_py()) + end) for batch in batches for doc_id, text in zip(*batch.columns)
        )
        first = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        for number, chosen in enumerate(sequences(documents, capacity), first):
            offset = 0
            for p in chosen:
                rows.append((p.doc_id, p.start, len(p.ids) // 4, p.doc_tokens, number, offset, p.ids))
                offset += len(p.ids) // 4
            if len(rows) >= _ROWS_PER_BATCH:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return docs.select(docs[id_col].cast("bigint"), docs[text_col]).mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
