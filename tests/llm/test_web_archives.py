"""Web archives: what is read back, and where the index says that it lies."""

from __future__ import annotations

import glob
import gzip
import hashlib
import zlib

import pytest

from plantflow.llm import queries, warc
from plantflow.plans.storage import job_dir

SCHEMA = "page_id bigint, url string, html string, text string, id string"

#: Made-up pages: null and empty ones, line breaks that look like a record's end, other scripts,
#: equal payloads on both sides of the 1,000 bytes, one that very many pages have, a repeated row.
LONG, SHORT = "<p>ä\r\n\r\nWARC/1.1\r\n\r\n</p>\n" * 60, "x" * 999
PAGES = [
    (1, "http://a.example/1", None),
    (2, None, ""),
    (3, "http://a.example/a b\r\nContent-Length: 3", LONG),
    (4, "http://a.example/4", LONG),
    (5, "http://a.example/5", SHORT),
    (6, "http://a.example/6", SHORT),
    (7, "http://a.example/7", "y" * 1000),
    (8, "http://a.example/8", "y" * 1000),
    (9, "http://a.example/9", "日本語\r\n"),
    (10, "http://a.example/10", "<b>" + "long " * 700_000),
    (None, "http://a.example/none", "y" * 1000),
    (11, "http://a.example/11", "z" * 1000),
    (11, "http://a.example/11", "z" * 1000),
    *[(i, "http://b.example/", "copy " * 300) for i in range(100, 400)],
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "extra", "extra") for p in PAGES], SCHEMA).repartition(4)


def expected():
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        same = [i for i, _, other in PAGES if other == html and i is not None]
        refers = len(payload) >= 1000 and page_id != max(same)
        yield (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if refers else "response",
            max(same) if refers else None,
        )


def test_pages_read_back_from_archives(spark, pages, tmp_path):
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = queries.archived_pages(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(), key=str)


def test_index_leads_to_every_record(spark, pages):
    """Each source file is one gzip stream; in the result, every indexed stretch is a record of its own."""
    folder = job_dir(spark, "test-archives")
    path = folder.removeprefix("file:")
    warc.write_streams(warc.page_records(pages, "page_id", "url", "html", "2026-01-01T00:00:00Z"), f"{folder}/streams")
    before = b""
    for name in glob.glob(f"{path}/streams/*.gz"):
        with open(name, "rb") as file:
            inflate = zlib.decompressobj(31)
            before += inflate.decompress(file.read())
            assert inflate.eof and not inflate.unused_data
    index = warc.normalise(spark, f"{folder}/streams", f"{folder}/new").collect()
    assert len(index) == len(PAGES)
    archives = {}
    for name in glob.glob(f"{path}/new/records/archive=*/*.txt"):
        with open(name, "rb") as file:
            archives[int(name.split("archive=")[1].split("/")[0])] = file.read()
    assert sum(len(gzip.decompress(a)) for a in archives.values()) == len(before)
    for row in index:
        record = gzip.decompress(archives[row["archive"]][row["offset"] : row["offset"] + row["length"]])
        assert record in before and record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert f"WARC-Record-ID: {row['record_id']}\r\n".encode() in record
    some = spark.read.parquet(f"{folder}/new/index").where("record_id = '<urn:record:9>'")
    (one,) = warc.read_records(spark, f"{folder}/new", some).collect()
    assert bytes(one["payload"]).decode() == "日本語\r\n" and one["url"] == "http://a.example/9"


def test_records_cut_anywhere():
    records = [b"A: 1\r\nContent-Length: %d\r\n\r\n%s" % (len(b), b) for b in [b"", b"x\r\n\r\n", b"\n" * 50, b"Content-Length: 9"]]
    stream = b"\r\n\r\n".join(records) + b"\r\n\r\n"
    for size in range(1, len(stream) + 1):
        assert list(warc.split_records(stream[i : i + size] for i in range(0, len(stream), size))) == records
    assert list(warc.split_records(iter([]))) == []
    with pytest.raises(ValueError, match="within a record"):
        list(warc.split_records(iter([stream[:-10]])))


def test_a_full_archive_is_followed_by_another(spark, pages):
    folder = job_dir(spark, "test-archives")
    one_stream = warc.page_records(pages, "page_id", "url", "html", "2026-01-01T00:00:00Z").coalesce(1)
    warc.write_streams(one_stream, f"{folder}/streams")
    rows = warc.normalise(spark, f"{folder}/streams", f"{folder}/new", archive_bytes=4000).collect()
    assert len({r["archive"] for r in rows}) > 5
    assert all(r["offset"] < 4000 for r in rows)
    whole = warc.read_records(spark, f"{folder}/new")
    one_by_one = warc.read_records(spark, f"{folder}/new", spark.read.parquet(f"{folder}/new/index"))
    assert whole.count() == len(PAGES) and whole.exceptAll(one_by_one).isEmpty()


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0
