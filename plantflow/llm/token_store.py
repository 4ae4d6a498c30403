"""A compact store of a corpus's token ids: byte planes of fixed-size blocks under zstandard.

A store is a Parquet folder that any node can write and read through Spark. A row holds whole
documents in ascending id order, about a million ids: their ids run through fixed-size blocks,
each block is transposed into byte planes (all lowest bytes, then all second bytes, ...), each
plane is compressed on its own, and ``plane_ends`` is the index that finds a block's planes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm.token_ids import encoder

BLOCK_IDS = 1 << 16
#: A row is closed once it holds so many ids; a longer document has a row of its own.
ROW_IDS = 1 << 20
SCHEMA = (
    "shard int, first bigint, n_ids bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "plane_ends array<bigint>, planes binary"
)
_TYPES = [pa.int32(), pa.int64(), pa.int64()] + [pa.list_(pa.int64())] * 3 + [pa.large_binary()]


def to_planes(ids: np.ndarray, block: int = BLOCK_IDS) -> tuple[bytes, list[int]]:
    """Compress ``ids`` (``<u4``); returns the planes and where each one ends."""
    compress, planes, ends, end = zstandard.ZstdCompressor(level=1).compress, [], [], 0
    for at in range(0, len(ids), block):
        for plane in np.ascontiguousarray(ids[at : at + block].view("u1").reshape(-1, 4).T):
            planes.append(compress(plane.tobytes()))
            end += len(planes[-1])
            ends.append(end)
    return b"".join(planes), ends


def read_block(planes: bytes, ends: list[int], number: int) -> np.ndarray:
    """Ids of block ``number`` alone, by the index."""
    expand, bounds = zstandard.ZstdDecompressor().decompress, [0, *ends]
    parts = [expand(planes[bounds[i] : bounds[i + 1]]) for i in range(4 * number, 4 * number + 4)]
    return np.ascontiguousarray(np.frombuffer(b"".join(parts), "u1").reshape(4, -1).T).view("<u4").ravel()


def from_planes(planes: bytes, ends: list[int]) -> np.ndarray:
    """All ids of a row, in order."""
    blocks = [read_block(planes, ends, i) for i in range(len(ends) // 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenise whole texts, end each with ``end_id`` and write them to a new store at ``path``.

    Documents are written in ascending id order (null ids first, rows of one id by text); a
    null or empty text is ``end_id`` alone, and an empty table makes an empty store.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer_path).encode, end_id.to_bytes(4, "little")
        shard, first, doc_ids, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            planes, ends = to_planes(np.frombuffer(b"".join(parts), "<u4"))
            cells = [shard, first, size, doc_ids, [len(p) // 4 for p in parts], ends, planes]
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(cells, _TYPES)], names).cast(
                pa.schema([(n, pa.binary() if t == pa.large_binary() else t) for n, t in zip(names, _TYPES)])
            )

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                doc_ids.append(doc_id.as_py())
                parts.append(ids_of(text.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= ROW_IDS:
                    yield row()
                    first, doc_ids, parts, size = first + size, [], [], 0
        if parts:
            yield row()

    ordered = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["plane_ends"])
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "at": pa.array(row["first"] + starts, pa.int64()),
                        "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    }
                )

    store = spark.read.schema(SCHEMA).parquet(path)
    # One row per writing task, so a running sum over all of them stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = store.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shards = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("ids_before"))
    rows = store.mapInArrow(decode, "shard int, doc_id bigint, at bigint, n_tokens bigint, ids binary")
    return rows.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("ids_before") + F.col("at")).alias("start"), "n_tokens", "ids"
    )
