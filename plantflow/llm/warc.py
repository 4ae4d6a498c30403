"""Web archives with random access, from archives that are one gzip stream each.

Records in one long gzip stream can only be read from its start. The normaliser inflates each
such file once, from beginning to end, writes every record as a gzip member of its own and keeps
an index of where each member lies. All files are read and written by Spark, so they can lie
wherever it reaches, and a lost task leaves no half-written archive.

Spark names the files that it writes, and puts a separator after each row: after every record's
member that is an empty member, which gzip readers pass over.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.plans.storage import job_dir, write_table

#: A smaller payload is stored again wherever it occurs.
SHARED_BYTES = 1000
#: Compressed bytes after which the normaliser begins a new archive. A reader's task holds one at a time.
ARCHIVE_BYTES = 32 << 20
#: Bytes of members or payloads that a task hands on at a time.
_BLOCK_BYTES = 8 << 20
#: Bytes that are inflated at a time where a member's length isn't known.
_PIECE_BYTES = 4096
_LINE = "\r\n"
_EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()
_BLANK = re.compile(rb"[\r\n]*")
_FIELD = re.compile(rb"(?m)^([\w-]+):[ \t]*([^\r\n]*)")


def _lines(*lines: Column | str) -> Column:
    """Header lines that are not null, with the blank line that ends them."""
    return F.concat(F.concat_ws(_LINE, *[F.lit(x) if isinstance(x, str) else x for x in lines]), F.lit(2 * _LINE))


def _urn(record_id: str) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(F.col(record_id).cast("string"), F.lit("")), F.lit(">"))


def page_records(pages: DataFrame, id_col: str, url_col: str, text_col: str, date: str) -> DataFrame:
    """``record``: a WARC record for each row, without the blank line that ends it.

    The payload is the text in UTF-8; null counts as empty. Of rows with equal payloads of 1,000
    bytes or more, that with the largest id is a response and the others are revisits of it,
    which have its HTTP header and digest but no payload. Payloads are compared by SHA-256, as
    different ones can be made to share a SHA-1. Rows that share the largest id too are all
    responses. A null id never wins over another; a null address is left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.regexp_replace(url_col, r"\s", "%20").alias("url"),  # a line break would end the header
        text.alias("text"),
        F.octet_length(text).alias("bytes"),
        F.sha2(text, 256).alias("sha256"),
    )
    copies = rows.where(F.col("bytes") >= SHARED_BYTES).groupBy("sha256").agg(F.max("id").alias("first"), F.count("*").alias("n"))
    # A table of its own, so that Spark can split the join of a payload with very many copies.
    copies = write_table(copies.where("n > 1").drop("n"), job_dir(pages.sparkSession, "shared-payloads"))
    rows = rows.join(copies, "sha256", "left")
    rows = rows.withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")))
    revisit = F.col("refers_to").isNotNull()
    http = _lines(
        "HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), F.col("bytes"))
    )
    rows = rows.withColumn("block", F.when(revisit, http).otherwise(F.concat(http, "text")))
    header = _lines(
        "WARC/1.1",
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), _urn("id")),
        f"WARC-Date: {date}",
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1("text")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _urn("refers_to"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type: application/http; msgtype=response",
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    return rows.select(F.concat(header, "block").alias("record"))


def write_streams(records: DataFrame, path: str) -> None:
    """Write records as archives at ``path``, one gzip stream for each of Spark's partitions."""
    records.write.option("compression", "gzip").option("lineSep", 2 * _LINE).text(path)


def fields(header: bytes) -> dict[bytes, bytes]:
    """Fields of a WARC or HTTP header by their names in lower case."""
    return {name.lower(): value for name, value in _FIELD.findall(header)}


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, without the blank lines between them, from the chunks of a stream.

    Only the record that the stream has reached is held. A stream that ends within a record is
    an error.
    """
    parts, have, need = [], 0, 0
    for chunk in chunks:
        parts.append(chunk)
        have += len(chunk)
        if have < need:
            continue
        data, start, need = b"".join(parts), 0, 0
        while True:
            start = _BLANK.match(data, start).end()
            block = data.find(b"\r\n\r\n", start) + 4
            if block < 4:
                break
            end = block + int(fields(data[start:block]).get(b"content-length", 0))
            if end > len(data):
                need = end - start
                break
            yield data[start:end]
            start = end
        parts, have = [data[start:]], len(data) - start
    if have:
        raise ValueError("an archive ends within a record")


def _file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Stretches of lines of one file, with a number that tells it from the next one."""
    for batch in batches:
        files, lines = batch.column("file").to_numpy(), batch.column("line").to_pylist()
        edges = [0, *(np.flatnonzero(np.diff(files)) + 1).tolist(), len(lines)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield files[start], b"\n".join(lines[start:end]) + b"\n"


def _members(archive_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every record as a gzip member, with its archive and its place there."""
    names = ["archive", "offset", "member"]

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, rows, size = TaskContext.get().partitionId() << 24, [], 0
        for _, chunks in groupby(_file_chunks(batches), lambda chunk: chunk[0]):
            offset = 0
            for record in split_records(chunk for _, chunk in chunks):
                packer = zlib.compressobj(wbits=31)
                member = packer.compress(record) + packer.compress(b"\r\n\r\n") + packer.flush()
                rows.append((archive, offset, member))
                offset, size = offset + len(member) + len(_EMPTY_MEMBER), size + len(member)
                if offset >= archive_bytes:
                    archive, offset = archive + 1, 0
                if size >= _BLOCK_BYTES:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names)
                    rows, size = [], 0
            archive += 1
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names)

    return members


def normalise(spark: SparkSession, source: str, target: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Rewrite the ``.gz`` archives under ``source`` with a gzip member for each record.

    Writes ``target/records/archive=<number>/`` with one file each, and the index
    ``target/index``, which is returned: ``archive``, ``offset`` and ``length`` of every member and
    its ``record_id``. An archive that has reached ``archive_bytes`` is followed by another. Each source file is inflated once, as a stream; one that has a member for
    each record already is read as well. Without records the index is empty.
    """
    lines = spark.read.option("lineSep", "\n").text(source)
    lines = lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))
    members = lines.mapInArrow(_members(archive_bytes), "archive bigint, offset bigint, member binary")
    # Every archive is made by one task, so its members need no shuffle to be written in their order.
    members = members.sortWithinPartitions("archive", "offset").select("archive", F.col("member").cast("string"))
    writer = members.write.partitionBy("archive").option("encoding", "ISO-8859-1")
    writer.option("lineSep", _EMPTY_MEMBER.decode("latin-1")).text(f"{target}/records")
    index = _archives(spark, target).mapInArrow(_places, "archive bigint, offset bigint, length bigint, record_id string")
    return write_table(index, f"{target}/index")


def _archives(spark: SparkSession, target: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{target}/records")
    return files.select(F.regexp_extract("path", r"archive=(\d+)", 1).cast("bigint").alias("archive"), "content")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each record's member lies in the archives as they were written."""
    for batch in batches:
        for archive, content in zip(*batch.columns):
            rows = []
            for offset, length, record in gzip_members(memoryview(content.as_buffer())):
                record_id = fields(record[: record.index(b"\r\n\r\n")]).get(b"warc-record-id", b"")
                rows.append((archive.as_py(), offset, length, record_id.decode("utf-8", "replace")))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["archive", "offset", "length", "record_id"])


def gzip_members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each member of an archive; empty ones are passed over."""
    start = 0
    while start < len(archive):
        offset = start
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if start >= len(archive):
                raise ValueError("an archive ends within a member")
            piece = archive[start : start + _PIECE_BYTES]
            parts.append(inflate.decompress(piece))
            start += len(piece)
        start -= len(inflate.unused_data)
        if record := b"".join(parts):
            yield offset, start - offset, record


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    wanted = [b"warc-record-id", b"warc-type", b"warc-target-uri", b"warc-refers-to", b"warc-payload-digest"]

    def found(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for content, places in zip(batch.column("content"), batch.column("places")):
            archive, places, rows, size = memoryview(content.as_buffer()), places.as_py(), [], 0
            if places is None:
                records = (record for _, _, record in gzip_members(archive))
            else:
                records = (zlib.decompress(archive[p["offset"] : p["offset"] + p["length"]], 31) for p in places)
            for record in records:
                header, http, payload = record[:-4].split(b"\r\n\r\n", 2)
                header = fields(header)
                text = [None if (x := header.get(name)) is None else x.decode("utf-8", "replace") for name in wanted]
                revisit = header.get(b"warc-type") == b"revisit"
                rows.append((*text, int(fields(http)[b"content-length"]), None if revisit else payload))
                size += len(payload)
                if size >= _BLOCK_BYTES:
                    yield found(rows)
                    rows, size = [], 0
            if rows:
                yield found(rows)


def read_records(spark: SparkSession, target: str, index: DataFrame | None = None) -> DataFrame:
    """HTTP records of normalised archives: all in one go, or those in ``index`` on their own.

    Columns: ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload_digest`` and
    ``payload_bytes`` as the headers give them, and the ``payload``, null for a revisit.
    """
    place = "array<struct<offset: bigint, length: bigint>>"
    files = _archives(spark, target)
    if index is None:
        files = files.withColumn("places", F.lit(None).cast(place))
    else:
        places = index.groupBy("archive").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
        files = files.join(places, "archive")
    return files.select("content", "places").mapInArrow(
        _payloads,
        "record_id string, record_type string, url string, refers_to string, payload_digest string, "
        "payload_bytes bigint, payload binary",
    )
