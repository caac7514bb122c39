"""Web pages as WARC records in ZIP packages, over made-up pages."""

from __future__ import annotations

import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from reelstat.llm import web_archives
from reelstat.session import work_location


def expected(rows, least):
    """Type and reference of every page by the rule, plainly."""
    kept = {}
    for number, _, html in rows:
        if len((html or "").encode()) >= least:
            kept[html] = max(kept.get(html, -1), -1 if number is None else number)
    for number, url, html in rows:
        data = (html or "").encode()
        last = kept.get(html, -1)
        revisit = last >= 0 and last != number
        yield (None if number is None else str(number), url, "revisit" if revisit else "response", str(last) if revisit else None, len(data), hashlib.sha1(data).hexdigest(), None if revisit else data)


@pytest.mark.parametrize("package_bytes", [1 << 30, 3000])
def test_pages_read_back(spark, package_bytes):
    page = "<p>é\r\n\r\n日本</p>" * 70
    rows = [(1, "http://a.example/", page), (7, "http://b.example/ü", page), (7, "http://b.example/ü", page), (None, None, page), (3, None, None), (4, "", ""), (5, "u", "x" * 999), (6, "u", "x" * 999), (8, "v", "x" * 1000), (9, "v", "x" * 1000)]
    rows += [(100 + n, f"http://c.example/{n}", "long " * n * 300) for n in range(40)]
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, url string, html string, digest string").repartition(3)
    packages = web_archives.write_archive(pages, work_location(spark, "archive"), package_bytes=package_bytes)
    assert sum(row.records for row in packages.collect()) == len(rows)
    assert (packages.count() > 5) == (package_bytes == 3000)
    found = [tuple(None if value is None else bytes(value) if isinstance(value, bytearray) else value for value in row) for row in web_archives.read_archive(packages).collect()]
    assert sorted(found, key=str) == sorted(expected(rows, 1000), key=str)
    assert all(row.payload is None for row in web_archives.read_archive(packages, with_payload=False).collect())
    # The package is a plain ZIP file, and its records are a plain compressed file.
    _, path = web_archives.file_system(packages.first().package)
    with zipfile.ZipFile(path) as package:
        assert package.testzip() is None
        assert gzip.decompress(package.read(web_archives.RECORDS)).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_no_pages(spark):
    packages = web_archives.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), work_location(spark, "archive"))
    assert web_archives.read_archive(packages).collect() == []


@pytest.mark.parametrize("limit", [None, 10])
@pytest.mark.parametrize("comment", [b"", b"PK\5\6 not the end"])
def test_directories(monkeypatch, limit, comment):
    """Also with 64-bit directories, which Python writes for large files; a low limit makes it do so for small ones."""
    if limit:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    written = io.BytesIO()
    with zipfile.ZipFile(written, "w") as package:
        package.comment = comment
        package.writestr("stored/ü", b"0123456789" * 5)
        package.writestr("packed", b"0" * 100, zipfile.ZIP_DEFLATED)
    assert (b"PK\6\6" in written.getvalue()) == bool(limit)
    with pa.BufferReader(written.getvalue()) as file:
        members = web_archives.directory(file)
        assert list(members) == ["stored/ü", "packed"]
        assert file.read_at(members["stored/ü"].size, web_archives.stored_at(file, members["stored/ü"])) == b"0123456789" * 5
        with pytest.raises(ValueError):
            web_archives.stored_at(file, members["packed"])
    with pytest.raises(ValueError):
        web_archives.directory(pa.BufferReader(b"no package"))
