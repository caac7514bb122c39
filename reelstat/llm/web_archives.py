"""Keep web pages as WARC records in ZIP packages, and read single records back from them.

A package follows the WACZ layout: ``archive/data.warc.gz`` holds the records,
each compressed by itself, ``indexes/index.cdxj`` says where each one lies.
Members are stored as they are, so a record is a range of the package's bytes.
A reader finds the members by the ZIP directory at the package's end (the
ZIP64 one where sizes need it) and unpacks nothing: tasks read the index, then
ranges of neighbouring records, however large the package.

Tasks reach packages through Arrow's file systems (local, HDFS, S3).  Every
attempt of a task writes packages of its own name, and only those of attempts
that succeeded are listed in the table that names an archive's packages.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import default_parallelism

#: Payloads from this size on are kept once; a page with the same payload refers to it.
LEAST_SHARED_BYTES = 1000
#: A package takes no further record beyond this size.
PACKAGE_BYTES = 1 << 30
#: Bytes of neighbouring records that are read at once; a longer record is read alone.
BYTES_AT_ONCE = 8 << 20
#: Date of records of pages without one.
UNDATED = "1970-01-01T00:00:00Z"

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RECORD_ID = "urn:x-page:"
NOT_IN_URI = regex.compile(r"[\x00-\x20\x7f<>]")

LOCAL_HEADER, ENTRY, END, END64, FIND_END64 = b"PK\3\4", b"PK\1\2", b"PK\5\6", b"PK\6\6", b"PK\6\7"
READ_BACK = "record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


class Member(NamedTuple):
    """A file inside a package: how it is compressed (0: not at all), its size there, and where its header is."""

    method: int
    size: int
    header: int


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a location as Spark names it, and the path there."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(regex.sub("^s3[an]:", "s3:", uri))


def directory(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP file by name."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 98)
    tail = file.read_at(size - tail_at, tail_at)
    at = tail.rfind(END)
    while at >= 0 and at + 22 + int.from_bytes(tail[at + 20 : at + 22], "little") != len(tail):
        at = tail.rfind(END, 0, at)
    if at < 0:
        raise ValueError("no ZIP directory at the end of the file")
    length, start = struct.unpack("<II", tail[at + 12 : at + 20])
    if at >= 20 and tail[at - 20 : at - 16] == FIND_END64:
        end = file.read_at(56, int.from_bytes(tail[at - 12 : at - 4], "little"))
        if end[:4] != END64:
            raise ValueError("no ZIP64 directory where the file says that it is")
        length, start = struct.unpack("<QQ", end[40:56])
    entries, members, at = file.read_at(length, start), {}, 0
    while entries[at : at + 4] == ENTRY:
        flags, method = struct.unpack("<HH", entries[at + 8 : at + 12])
        *sizes, name, extra, comment = struct.unpack("<IIHHH", entries[at + 20 : at + 34])
        values = [*sizes, int.from_bytes(entries[at + 42 : at + 46], "little")]
        named = at + 46
        fields, at = entries[named + name : named + name + extra], named + name + extra + comment
        while len(fields) >= 4:
            kind, taken = struct.unpack("<HH", fields[:4])
            if kind == 1:  # 64-bit values of just those numbers that don't fit above
                wide = iter(struct.iter_unpack("<Q", fields[4 : 4 + taken - taken % 8]))
                values = [next(wide)[0] if value == 0xFFFFFFFF else value for value in values]
            fields = fields[4 + taken :]
        members[entries[named : named + name].decode("utf-8" if flags & 0x800 else "cp437")] = Member(method, values[0], values[2])
    return members


def stored_at(file: pa.NativeFile, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    header = file.read_at(30, member.header)
    if member.method or header[:4] != LOCAL_HEADER:
        raise ValueError("the member isn't stored as it is" if member.method else "no member where the directory says that it is")
    return member.header + 30 + sum(struct.unpack("<HH", header[26:30]))


def to_record(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def from_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Fields of a compressed record, those of the HTTP answer in it, and that one's body."""
    named = lambda head: {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = named(head)
    answer, _, body = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, named(answer), body


class Package:
    """A package being written, record by record."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, path = file_system(self.path)
        self.stream = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(RECORDS, "w", force_zip64=True)
        self.index: list[str] = []
        self.size, self.hash = 0, hashlib.sha256()

    def add(self, uri: str, date: str, record: bytes) -> None:
        place = json.dumps({"url": uri, "offset": self.size, "length": len(record), "filename": RECORDS.split("/")[1]}, ensure_ascii=False)
        self.index.append(f"{uri or '-'} {regex.sub('[^0-9]', '', date)[:14]} {place}\n")
        self.member.write(record)
        self.hash.update(record)
        self.size += len(record)

    def close(self) -> tuple[str, int]:
        """Write the index and the package's description; its path and number of records."""
        self.member.close()
        index = "".join(sorted(self.index)).encode()
        self.zip.writestr(INDEX, index)
        parts = ((RECORDS, self.size, self.hash), (INDEX, len(index), hashlib.sha256(index)))
        resources = [{"name": path.split("/")[1], "path": path, "bytes": size, "hash": f"sha256:{made.hexdigest()}"} for path, size, made in parts]
        self.zip.writestr("datapackage.json", json.dumps({"profile": "data-package", "wacz_version": "1.1.1", "resources": resources}))
        self.zip.close()
        self.stream.close()
        return self.path, len(self.index)


def write_archive(
    pages: DataFrame, folder: str, least_shared: int = LEAST_SHARED_BYTES, package_bytes: int = PACKAGE_BYTES, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Write a WARC record for each of ``pages`` into packages under ``folder``, a new location; ``package`` and ``records`` of each.

    Of pages with equal payloads of at least ``least_shared`` bytes the one with
    the greatest ``key`` (all of them, if rows repeat it) is a response; the
    others revisit it and hold no payload.  A null payload counts as empty.  A
    null key is less than any other and reads back as null, as does a null
    address; characters that no address may hold are percent-encoded.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    sent = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Written down first, so that Spark knows its size and shuffles no page when it is small.
    shared = sent.where(F.octet_length("payload") >= least_shared).groupBy("digest").agg(F.max("key").alias("last"), F.count("*").alias("times"))
    shared.where("times > 1").select("digest", "last").write.parquet(f"{folder}/shared_payloads")
    shared = pages.sparkSession.read.parquet(f"{folder}/shared_payloads")
    refers = F.when(F.col("last").isNotNull() & ~F.col("key").eqNullSafe(F.col("last")), F.col("last").cast("string"))
    told = sent.join(shared, "digest", "left").select(F.col("key").cast("string").alias("key"), "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                number, address, body, digest, refers_to = (column[row].as_py() for column in batch.columns)
                package = package or Package(folder)
                uri = address and NOT_IN_URI.sub(lambda found: f"%{ord(found[0]):02X}", address)
                fields = {
                    "WARC-Type": "revisit" if refers_to else "response",
                    "WARC-Record-ID": f"<{RECORD_ID}{number or ''}>",
                    "WARC-Date": UNDATED,
                    "WARC-Target-URI": uri,
                    "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
                    "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>" if refers_to else None,
                    "Content-Type": "application/http;msgtype=response",
                }
                answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
                package.add(uri, UNDATED, to_record(fields, answer.encode() + (b"" if refers_to else body)))
                if package.size >= package_bytes:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pa.RecordBatch.from_arrays([pa.array([path for path, _ in done], pa.string()), pa.array([count for _, count in done], pa.int64())], names=["package", "records"])

    told.mapInArrow(write, "package string, records long").write.parquet(f"{folder}/packages")
    return pages.sparkSession.read.parquet(f"{folder}/packages")


def _ranges(path: str) -> Iterator[tuple[str, int, list[int]]]:
    """Package, first byte and lengths of each stretch of neighbouring records."""
    system, name = file_system(path)
    with system.open_input_file(name) as file:
        members = directory(file)
        index, begin = members[INDEX], stored_at(file, members[RECORDS])
        lines = file.read_at(index.size, stored_at(file, index)).decode().split("\n")[:-1]
    places = np.array([(place["offset"], place["length"]) for place in (json.loads(line.split(" ", 2)[2]) for line in lines)], np.int64).reshape(-1, 2)
    places = places[np.argsort(places[:, 0])]
    stretch = first = end = 0
    for at, (offset, length) in enumerate(places.tolist()):
        if at and (offset != end or offset + length - first > BYTES_AT_ONCE):
            yield path, begin + first, places[stretch:at, 1].tolist()
            stretch, first = at, offset
        elif not at:
            first = offset
        end = offset + length
    if len(places):
        yield path, begin + first, places[stretch:, 1].tolist()


def _read_back(data: bytes, with_payload: bool) -> tuple:
    fields, answer, body = from_record(data)
    named = lambda field: fields[field][1 + len(RECORD_ID) : -1] or None if field in fields else None
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    if fields["warc-type"] == "response" and hashlib.sha1(body).hexdigest() != digest:
        raise ValueError(f"record {fields['warc-record-id']} doesn't hold the payload it names")
    payload = body if with_payload and fields["warc-type"] == "response" else None
    return named("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"], named("warc-refers-to"), int(answer["content-length"]), digest, payload


def read_archive(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the packages that the column ``package`` names, each one read as a range of its package.

    ``record_id`` and ``refers_to`` are page keys as text.  ``payload_bytes``
    and ``payload_digest`` (SHA-1, hexadecimal) tell of the whole payload, also
    for a revisit, whose ``payload`` is null; payloads that are there are
    checked against their digest.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            for found in _ranges(path):
                yield pa.RecordBatch.from_pylist([dict(zip(("package", "first", "lengths"), found))], pa.schema([("package", pa.string()), ("first", pa.int64()), ("lengths", pa.list_(pa.int64()))]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in (stretch for batch in batches for stretch in batch.to_pylist()):
            system, name = file_system(stretch["package"])
            with system.open_input_file(name) as file:
                data = file.read_at(sum(stretch["lengths"]), stretch["first"])
            ends = np.cumsum(stretch["lengths"]).tolist()
            rows = [_read_back(data[end - length : end], with_payload) for end, length in zip(ends, stretch["lengths"])]
            kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=[part.split()[0] for part in READ_BACK.split(", ")])

    stretches = packages.select("package").mapInArrow(locate, "package string, first long, lengths array<long>")
    # Large packages are read by many tasks; without a number Spark would join these few short rows in one.
    return stretches.repartition(default_parallelism(packages.sparkSession), "package", "first").mapInArrow(read, READ_BACK)
