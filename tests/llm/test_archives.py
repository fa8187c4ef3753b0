import base64
import gzip
import hashlib
import io
import os
import struct
import zipfile

import pytest
from ledgerspark.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, `size` int"


def _read(spark, rows, scratch_dir, **options):
    folder = f"file://{scratch_dir}/archives"
    pages = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    archives = warc.write_archives(pages, folder, **options)
    return archives, warc.read_archives(archives, folder).collect()


def test_pages_come_back_from_their_archives(spark, scratch_dir):
    rows = [(i, f"http://a.example/{i}", f"<p>page {i % 20} é</p>\r\n\r\n" * (i % 20)) for i in range(60)]
    rows += [(100, None, None), (101, "http://b.example/ ü\r\nX: y", ""), (102, "u", "x" * 3_000_000)]
    archives, found = _read(spark, rows, scratch_dir, archive_bytes=2000)
    assert archives.count() > 3
    payloads = {i: (h or "").encode() for i, _, h in rows}
    keeper = {p: max(i for i, q in payloads.items() if q == p) for p in payloads.values()}
    assert len(found) == len(rows)
    for r in found:
        own = payloads[r.page_id]
        assert r.payload_bytes == len(own)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(own).digest()).decode()
        first = keeper[own] == r.page_id
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", keeper[own]))
        assert bytes(r.payload) == (own if first else b"")


def test_archives_are_zip_files_of_gzip_records(spark, scratch_dir):
    archives, _ = _read(spark, [(1, "u", "text")], scratch_dir)
    with zipfile.ZipFile(archives.first().path) as package:
        assert package.testzip() is None
        record = gzip.decompress(package.read("archive/data.warc.gz"))
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and record.endswith(b"text\r\n\r\n")


def test_small_payloads_and_pages_without_id(spark, scratch_dir):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "long text"), (None, "u", "long text"), (None, "u", "alone")]
    _, found = _read(spark, rows, scratch_dir, least_bytes=3)
    assert sorted((str(r.page_id), r.record_type, str(r.refers_to)) for r in found) == [
        ("1", "response", "None"), ("2", "response", "None"), ("3", "response", "None"),
        ("None", "response", "None"), ("None", "revisit", "3")]


def test_directory_of_a_large_file_is_found():
    """A central directory entry whose offset only fits its ZIP64 field."""
    far = 5 << 30
    extra = struct.pack("<HHQ", 1, 8, far)
    entry = struct.pack("<4s6H3I5H2I", b"PK\1\2", 45, 45, 0, 0, 0, 0, 0, 7, 7, 3, len(extra), 0, 0, 0, 0, 0xFFFFFFFF) + b"abc" + extra
    end64 = struct.pack("<4sQ2H2I4Q", b"PK\6\6", 44, 45, 45, 0, 0, 1, 1, len(entry), 0)
    locator = struct.pack("<4sIQI", b"PK\6\7", 0, len(entry), 1)
    end = struct.pack("<4s4H2IH", b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    data = entry + end64 + locator + end
    assert warc.members(io.BytesIO(data), len(data)) == [warc.Member("abc", 0, 7, far)]
    with pytest.raises(ValueError, match="no end record"):
        warc.members(io.BytesIO(b"text"), 4)


def _foreign(url, body, kind="response", http="HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"):
    """A record as other writers make them, with a random id and without digests."""
    block = (http + body).encode()
    return gzip.compress(f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: {url}\r\n"
                         f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")


def test_packages_of_other_writers(spark, scratch_dir):
    first, second = [_foreign("http://a.example/", "one"), _foreign("http://b.example/", "two" * 9)], [
        _foreign("", "software: x", "warcinfo", ""), _foreign("http://c.example/", "three")]
    lines = [f'com,example)/ 20200101000000 {{"url": "u", "filename": "one.warc.gz", "offset": "{at}", "length": "{len(r)}"}}\n'
             for at, r in ((len(first[0]), first[1]), (0, first[0]))]
    with zipfile.ZipFile(f"{scratch_dir}/other.wacz", "w") as package:
        package.writestr("archive/one.warc.gz", b"".join(first))
        package.writestr("pages/pages.jsonl", "{}")
        package.writestr("archive/two.warc.gz", b"".join(second))
        package.writestr("indexes/index.cdx.gz", gzip.compress(lines[0].encode()) + gzip.compress(lines[1].encode()))
    archives = spark.createDataFrame([(f"{scratch_dir}/other.wacz",)], "path string")
    found = warc.read_archives(archives, f"file://{scratch_dir}").collect()
    assert sorted((r.url, r.record_type, bytes(r.payload), r.page_id) for r in found) == [
        ("", "warcinfo", b"software: x", None), ("http://a.example/", "response", b"one", None),
        ("http://b.example/", "response", b"two" * 9, None), ("http://c.example/", "response", b"three", None)]


def test_index_lines_are_sorted_by_host(spark, scratch_dir):
    archives, _ = _read(spark, [(1, "http://www.b.example:80/Q?x y", "1"), (2, None, "2"), (3, "https://a.example", "3")], scratch_dir)
    keys = []
    for row in archives.collect():
        with zipfile.ZipFile(row.path) as package:
            own = [line.split(" ")[0] for line in package.read("indexes/index.cdxj").decode().splitlines()]
            assert own == sorted(own)
            keys += own
    assert sorted(keys) == ["-", "example,a)/", "example,b,www)/q?x%20y"]


def test_no_pages(spark, scratch_dir):
    archives, found = _read(spark, [], scratch_dir)
    assert found == [] and archives.count() == 0
    assert os.listdir(f"{scratch_dir}/archives") == []
