from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from sendworth.llm import warc
from sendworth.llm.web_archives import (
    list_archives,
    read_archives,
    iter_record_locations,
    resolve_revisits,
    write_archives,
)
from sendworth.llm.zip_directory import (
    ArchiveError,
    iter_member_chunks,
    read_directory,
    read_range,
)
from sendworth.sources.tables import create_local_dataframe
from tests.helpers import sorted_rows
from tests.llm.corpus import generate_prose, with_colliding_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
DATE = "2024-01-02T03:04:05Z"
# These pages and the corrupt archives below are synthetic test data.
EDGE_CASE_PAGES = [
    (5, "https://a.example/é?q=1", "<p>same</p>"),
    (3, "https://b.example/", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (8, "", None),
    (9, "https://c.example/", ""),
    (
        -1,
        "https://d.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06\x00😀",
    ),
    (11, "https://e.example/", generate_prose(1, 400_000)),
    *[(12, "https://f.example/", "twice")] * 2,
]


def build_zip_archive(
    members: dict[str, bytes], deflated: tuple[str, ...] = (), comment: bytes = b""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in members.items():
            archive.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def make_indexed_record() -> tuple[bytes, bytes]:
    page = {
        "page_id": 1,
        "url": "http://x.example/a b",
        "payload": b"hi",
        "original": None,
    }
    record, fields = warc.encode_page(page, DATE)
    location = {"offset": "0", "length": len(record), "filename": "a.warc.gz"}
    return record, warc.format_index_line(fields | location, DATE).encode()


@pytest.mark.parametrize(
    ("least", "revisits"), [(0, {5: 3, None: 3, 9: 8}), (1, {5: 3, None: 3})]
)
def test_pages_round_trip(spark_at_scale, tmp_path, least, revisits):
    output_dir = tmp_path / "with space"
    pages_df = with_colliding_columns(
        create_local_dataframe(
            spark_at_scale, EDGE_CASE_PAGES, PAGE_SCHEMA
        ).repartition(2)
    )
    manifest_df = write_archives(pages_df, str(output_dir), least, member_records=2)
    assert sum(row.records for row in manifest_df.collect()) == len(EDGE_CASE_PAGES)
    assert all(zipfile.ZipFile(path).testzip() is None for path in output_dir.iterdir())

    archives_df = list_archives(spark_at_scale, str(output_dir))
    records = resolve_revisits(
        read_archives(archives_df.union(archives_df), range_bytes=600)
    ).collect()
    assert sorted_rows(
        [(row.page_id, row.url, row.payload) for row in records]
    ) == sorted_rows(
        [
            (page_id, url, (html or "").encode())
            for page_id, url, html in EDGE_CASE_PAGES
        ]
    )
    assert {
        row.page_id: row.refers_to
        for row in records
        if row.record_type == "revisit" or row.refers_to
    } == revisits
    for row in records:
        assert row.payload_bytes == len(row.payload)
        assert (
            base64.b32decode(row.payload_digest) == hashlib.sha1(row.payload).digest()
        )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))


def test_zip64_sizes_offsets_and_end_records(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {"first": b"1234", "é/second": b"x" * 100, "third": b"y" * 5_000_000}
    content = build_zip_archive(
        members,
        deflated=("third",),
        comment=b"PK\x05\x06 is no end record here, only a comment",
    )
    assert b"PK\x06\x06" in content
    reader = pa.BufferReader(content)
    assert {
        member.name: b"".join(iter_member_chunks(reader, member))
        for member in read_directory(reader)
    } == members


def test_reads_directory_exceeding_standard_zip_entry_limit():
    assert (
        len(
            read_directory(
                pa.BufferReader(build_zip_archive({str(n): b"" for n in range(66_000)}))
            )
        )
        == 66_000
    )


@pytest.mark.parametrize("index", ["indexes/a.cdxj", "indexes/a.cdx.gz"])
def test_reads_indexed_record_without_full_scan(index):
    record, index_line = make_indexed_record()
    index_bytes = (
        gzip.compress(b"!meta 0 {}\n") + gzip.compress(index_line)
        if index.endswith(".gz")
        else index_line
    )
    content = build_zip_archive(
        {"archive/a.warc.gz": record + bytes(10**6), index: index_bytes},
        deflated=(index,),
    )
    read_sizes = []

    class TrackingReader(pa.BufferReader):
        def read_at(self, size, offset):
            read_sizes.append(size)
            return super().read_at(size, offset)

    reader = TrackingReader(content)
    [decoded] = [
        warc.decode_record(read_range(reader, *location))
        for location in iter_record_locations(reader)
    ]
    assert (decoded["url"], decoded["payload"]) == ("http://x.example/a%20b", b"hi")
    assert sum(read_sizes) < 70_000


def test_corrupt_archives_raise_archive_error():
    record, index_line = make_indexed_record()
    members = {"archive/a.warc.gz": record, "indexes/a.cdxj": index_line}
    corrupt_archives = {
        "cut short": build_zip_archive(members)[:-5],
        "compressed by ZIP": build_zip_archive(
            members, deflated=("archive/a.warc.gz",)
        ),
        "no index": build_zip_archive({"archive/a.warc.gz": record}),
        "points outside": build_zip_archive(
            members | {"archive/a.warc.gz": record[:-1]}
        ),
        "names no record": build_zip_archive(
            members | {"indexes/a.cdxj": index_line.replace(b"a.warc", b"b.warc")}
        ),
    }
    for expected_error, content in corrupt_archives.items():
        with pytest.raises(ArchiveError, match=expected_error):
            list(iter_record_locations(pa.BufferReader(content)))
    with pytest.raises(ArchiveError, match="does not match its digest"):
        warc.decode_record(
            gzip.decompress(record).replace(b"\r\nhi\r\n", b"\r\nho\r\n")
        )


def test_empty_input(spark, tmp_path):
    assert (
        read_archives(
            write_archives(
                create_local_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path)
            )
        ).count()
        == 0
    )
