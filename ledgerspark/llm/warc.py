"""Web archives: ZIP packages of WARC records, written by tasks and read back by byte range.

Each package stores a member of gzipped WARC records uncompressed by ZIP, and an
index with the place of every record.  The reader parses the central directory
(ZIP64 too), finds both members, and deals ranges of whole records to tasks, so
no archive is extracted or read by one task alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import os
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.text import slices
from ledgerspark.operators.materialize import checkpoint_dir, materialize

_RECORDS, _INDEX = "archive/data.warc.gz", "indexes/index.cdxj"


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None,
            date: str) -> bytes:
    """One gzipped WARC record: a response with its payload, or a revisit with the HTTP header only."""
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or name)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return gzip.compress(head + block + b"\r\n\r\n", 4, mtime=0)


def _sort_key(url: str | None) -> str:
    """A URL for sorting: the host's parts from last to first, then the path, all in lower case and without blanks."""
    found = re.match(r"[a-z][a-z0-9+.-]*://(?:[^/@\s]*@)?([^/:?#\s]*)[^/?#\s]*(.*)", (url or "").lower(), re.S)
    key = ",".join(reversed(found[1].split("."))) + ")" + (found[2] or "/") if found else (url or "").lower()
    return re.sub(r"\s", "%20", key) or "-"


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 0,
                   archive_bytes: int = 256 << 20) -> DataFrame:
    """Write a record per row of ``page_id, url, html`` and return the ``path`` of every archive.

    Of the pages with equal payloads of at least ``least_bytes`` the one with
    the largest id is a response and the others revisit it.  A null html is an
    empty payload.  Pages without an id revisit like others, but are responses
    if no equal page has an id.  A task that is run again writes new files;
    only files of the runs that counted are in the result.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
                        ).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    keepers = materialize(rows.where(F.col("size") >= least_bytes).groupBy("digest", "size")
                          .agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1")
                          .select("digest", "size", "keeper"))
    rows = rows.join(keepers, ["digest", "size"], "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = _located(folder)
        rows = (r for b in slices(batches) for r in b.to_pylist())
        row = next(rows, None)
        while row:
            path, index, offset = f"{at}/{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w") as package:
                with package.open(_RECORDS, "w", force_zip64=True) as member:
                    while row and offset < archive_bytes:
                        digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                        record = _record(row["page_id"], row["url"], row["payload"], digest, row["size"],
                                         row["refers_to"], date)
                        member.write(record)
                        entry = {"url": row["url"] or "", "filename": os.path.basename(_RECORDS), "offset": str(offset),
                                 "length": str(len(record))}
                        index.append(f"{_sort_key(row['url'])} {re.sub('[^0-9]', '', date)} {json.dumps(entry)}\n".encode())
                        offset += len(record)
                        row = next(rows, None)
                with package.open(_INDEX, "w", force_zip64=True) as member:
                    member.writelines(sorted(index))
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    store, at = _located(folder)
    store.create_dir(at, recursive=True)
    return materialize(rows.select("page_id", "url", "payload", "digest", "size", "refers_to")
                       .mapInArrow(run, "path string"))


class Member(NamedTuple):
    name: str
    method: int
    size: int
    header: int


def members(file: BinaryIO, size: int) -> list[Member]:
    """The members of a ZIP file, from its central directory or, where that is too small, the ZIP64 one."""
    def part(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_at = max(0, size - 65_557)  # the end record and the longest comment it may have
    tail = part(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_at + end - 20
    if locator >= 0 and (found := part(locator, 20)).startswith(b"PK\6\7"):
        length, start = struct.unpack_from("<QQ", part(struct.unpack_from("<Q", found, 8)[0], 56), 40)
    listing, at, out = part(start, length), 0, []
    while at < len(listing):
        method, = struct.unpack_from("<H", listing, at + 10)
        packed, plain, name, extra, comment = struct.unpack_from("<IIHHH", listing, at + 20)
        header, = struct.unpack_from("<I", listing, at + 42)
        label = listing[at + 46 : at + 46 + name].decode()
        field, stop = at + 46 + name, at + 46 + name + extra
        while field < stop:
            kind, width = struct.unpack_from("<HH", listing, field)
            if kind == 1:  # ZIP64: only the numbers that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", listing, field + 4))
                plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            field += 4 + width
        out.append(Member(label, method, packed, header))
        at = stop + comment
    return out


def _start(file: BinaryIO, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    file.seek(member.header)
    name, extra = struct.unpack_from("<HH", file.read(30), 26)
    return member.header + 30 + name + extra


def gzip_members(stream: BinaryIO, size: int) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member in the next ``size`` bytes."""
    start = read = 0
    rest = b""
    while start < size:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not rest:
                rest = stream.read(min(1 << 16, size - read))
                read += len(rest)
                if not rest:
                    raise ValueError("damaged archive: its last record is cut off")
            parts.append(unpack.decompress(rest))
            rest = unpack.unused_data
        end = read - len(rest)
        yield start, end - start, b"".join(parts)
        start = end


def _index_entries(file: BinaryIO, member: Member) -> Iterator[tuple[str, int, int]]:
    """File name, offset and length in each line of an index, which may be gzipped and holds ``key timestamp {...}``."""
    file.seek(_start(file, member))
    if member.name.endswith(".gz"):
        lines = b"".join(content for *_, content in gzip_members(file, member.size))
    else:
        lines = file.read(member.size)
    for line in lines.splitlines():
        if b"{" in line:
            entry = json.loads(line[line.index(b"{"):])
            if "offset" in entry:
                yield os.path.basename(entry["filename"]), int(entry["offset"]), int(entry["length"])


def package_records(file: BinaryIO, size: int) -> list[tuple[int, int]]:
    """Offset and length in a package of every record of its archives, in order.

    They come from the package's indexes; an archive that none of them names is
    read through once to find its records.
    """
    found = members(file, size)
    archives = {os.path.basename(m.name): m for m in found if m.name.startswith("archive/") and not m.name.endswith("/")}
    if plain := [name for name in archives if not name.endswith(".gz")]:
        raise ValueError(f"archives without gzip are not read: {plain}")
    records: dict[str, set[tuple[int, int]]] = {name: set() for name in archives}
    for index in found:
        if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", index.name):
            for name, offset, length in _index_entries(file, index):
                records[name].add((offset, length))
    out = []
    for name, own in records.items():
        base = _start(file, archives[name])
        if not own:
            file.seek(base)
            own = {(offset, length) for offset, length, _ in gzip_members(file, archives[name].size)}
        out += [(base + offset, length) for offset, length in own]
    return sorted(out)


def record_ranges(archives: DataFrame, folder: str, range_bytes: int = 4 << 20) -> DataFrame:
    """``path, start, length`` of ranges of whole records that follow each other in an archive package."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _located(folder)
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            ranges: list[list[int]] = []
            with store.open_input_file(path) as file:
                for start, length in package_records(file, file.size()):
                    if ranges and sum(ranges[-1]) == start and ranges[-1][1] + length <= range_bytes:
                        ranges[-1][1] += length
                    else:
                        ranges.append([start, length])
            if ranges:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(ranges)), *(pa.array(c) for c in zip(*ranges, strict=True))],
                    ["path", "start", "length"])

    return archives.mapInArrow(run, "path string, start long, length long")


def parse_records(data: bytes) -> Iterator[dict]:
    """The records in a run of gzip members, with the payload's size and digest.

    The digest of an unencoded HTTP response is computed anew and compared.
    Records without HTTP headers have their whole block as payload, and those
    that name no page have no ``page_id``.
    """
    for _, _, record in gzip_members(io.BytesIO(data), len(data)):
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
        kind, block = fields["warc-type"], rest[: int(fields["content-length"])]
        http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        page, refers = (re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(k, "")) for k in ("warc-record-id", "warc-refers-to"))
        stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if kind == "response" and not re.search(rb"(?i)\r\ntransfer-encoding:", http):
            own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if (stated and len(payload) != int(stated[1])) or (digest or own) != own:
                raise ValueError(f"damaged record {fields.get('warc-record-id')}")
            digest = own
        yield {"page_id": int(page[1]) if page else None, "url": fields.get("warc-target-uri"),
               "payload_bytes": int(stated[1]) if stated and kind == "revisit" else len(payload), "payload_digest": digest,
               "record_type": kind, "refers_to": int(refers[1]) if refers else None, "payload": payload}


def read_archives(archives: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """Every record of the archives: ids, url, payload size and digest, type and, if asked for, the payload."""
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [part.split()[0] for part in schema.split(", ")]
    if payload:
        schema, types, names = schema + ", payload binary", [*types, pa.binary()], [*names, "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _located(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with store.open_input_file(row["path"]) as file:
                records = list(parse_records(file.read_at(row["length"], row["start"])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[n] for r in records], t) for n, t in zip(names, types, strict=True)], names)

    ranges = materialize(record_ranges(archives, folder))
    count = ranges.count()
    # the rows are tiny and stand for much data, so their number of tasks is set by hand
    tasks = max(1, -(-count // 32), min(count, archives.sparkSession.sparkContext.defaultParallelism))
    return ranges.repartition(tasks, "path", "start").mapInArrow(run, schema)


def archive_folder(spark) -> str:
    """A new folder for archives in the session's shared folder."""
    return f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
