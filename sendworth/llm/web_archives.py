"""Read and write web archives packaged as ZIP files in the WACZ layout.

A package holds WARC files as stored (uncompressed) members under `archive/`, and CDXJ indexes under `indexes/`.
Packages are read without extraction: one stage reads each directory and its indexes, and the next fetches records with
range reads, so many tasks can read a large package in parallel. Tasks use Arrow file systems: local, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sendworth.llm import warc
from sendworth.llm.frames import MAX_ID, stored, encode_utf8
from sendworth.llm.zip_directory import (
    STORED,
    ArchiveError,
    read_data_offset,
    inflate,
    iter_member_chunks,
    read_directory,
    read_range,
)
from sendworth.operators.joins import lookup_join
from sendworth.session import get_shuffle_partitions
from sendworth.sources.files import qualify_path, list_names, resolve_hadoop_path
from sendworth.sources.scratch import release

RECORD_SCHEMA = """page_id bigint, url string, record_type string, record_id string, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary"""
RECORDS_PER_MEMBER = 50_000
RANGE_BYTES = 2**20

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_WARC_SUFFIXES = (".warc", ".warc.gz")
_ROWS_PER_BATCH = 2**8


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    member_records: int = RECORDS_PER_MEMBER,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to an empty directory and return (path, records) per package.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest (id, URL) is written
    as a response and the rest as revisits. Each task writes one package to a hidden temporary file and renames it on
    completion, so a retried task overwrites its own output.

    Null html becomes an empty payload, and payloads may be any length. Null ids sort last, and null URLs round-trip as
    null; spaces and control characters in URLs are percent-encoded. Exact duplicates of a response row are also written
    as responses. Other columns are ignored. Empty input produces no packages.
    """
    spark = pages_df.sparkSession
    output_dir = qualify_path(spark, output_dir)
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, output_dir)
    hadoop_fs.mkdirs(hadoop_path)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        if first_row := next(rows, None):
            name = f"part-{TaskContext.get().partitionId():05d}.wacz"
            fs, fs_path = _resolve_file_system(output_dir)
            temp_path = f"{fs_path}/.{name}.{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as sink:
                record_count = _write_package(
                    sink, chain([first_row], rows), date, member_records
                )
            fs.move(temp_path, f"{fs_path}/{name}")
            yield pa.record_batch(
                {"path": [f"{output_dir}/{name}"], "records": [record_count]}
            )

    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        encode_utf8("html").alias("payload"),
    )
    hashed_df = payloads_df.toDF("page_id", "url", "payload").withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    )
    page_key = F.struct(
        F.coalesce("page_id", F.lit(MAX_ID)).alias("rank"), "page_id", "url"
    )
    eligible_df = hashed_df.where(F.length("payload") >= min_revisit_bytes).select(
        "content", page_key.alias("page")
    )
    groups_df = eligible_df.groupBy("content").agg(
        F.min("page").alias("original"), F.count("*").alias("n")
    )
    originals_df = stored(groups_df.where("n > 1").drop("n"))
    original = F.when(F.col("original") != page_key, F.col("original")).alias(
        "original"
    )
    records_df = lookup_join(hashed_df, originals_df, ["content"]).select(
        "page_id", "url", "payload", original
    )
    packages_df = stored(
        records_df.mapInArrow(write_partition, "path string, records bigint")
    )
    release(originals_df)
    return packages_df


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the `path` of every .wacz or .zip file in a directory without reading its contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(input_dir)
    )
    return files_df.select("path")


def read_archives(packages_df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read all indexed records from the packages in the `path` column into a DataFrame with `RECORD_SCHEMA`.

    Records that start in the same block of `range_bytes` are fetched in one read. Null paths are skipped, and paths
    and index lines are deduplicated. A corrupt package, or one whose WARC files are ZIP-compressed or have no index,
    raises `ArchiveError` instead of being silently skipped. Empty input produces empty output.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def locate_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in map(itemgetter("path"), _rows(batches)):
            with _open_archive(path) as file:
                locations = iter_record_locations(file)
                while batch := list(islice(locations, 2**14)):
                    offsets, sizes = zip(*batch)
                    yield pa.record_batch(
                        {
                            "path": [path] * len(batch),
                            "offset": list(offsets),
                            "size": list(sizes),
                        }
                    )

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, ranges in groupby(_rows(batches), itemgetter("path")):
            with _open_archive(path) as file:
                for locations in map(itemgetter("places"), ranges):
                    spans = [
                        (location["offset"], location["offset"] + location["size"])
                        for location in locations
                    ]
                    base_offset = spans[0][0]
                    data = read_range(
                        file, base_offset, max(end for _, end in spans) - base_offset
                    )
                    records = [
                        warc.decode_record(
                            data[start - base_offset : end - base_offset]
                        )
                        for start, end in spans
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    # These rows are tiny compared with the data they reference, so partitions must not be coalesced by size.
    num_partitions = get_shuffle_partitions(packages_df.sparkSession)
    paths_df = (
        packages_df.select("path")
        .dropna()
        .repartition(num_partitions, "path")
        .distinct()
    )
    locations_df = paths_df.mapInArrow(
        locate_records, "path string, offset bigint, size bigint"
    )
    ranged_df = locations_df.withColumn(
        "range", F.floor(F.col("offset") / range_bytes)
    ).repartition(num_partitions, "path", "range")
    sorted_locations = F.sort_array(F.collect_set(F.struct("offset", "size")))
    ranges = ranged_df.groupBy("path", "range").agg(sorted_locations.alias("places"))
    return ranges.sortWithinPartitions("path", "range").mapInArrow(
        fetch_records, RECORD_SCHEMA
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload from a response with the same digest, leaving it null if `records_df` has none."""
    records_df = stored(records_df)
    revisit_digests_df = (
        records_df.where(F.col("record_type") == "revisit")
        .select("payload_digest")
        .distinct()
    )
    responses_df = records_df.where(F.col("record_type") == "response").join(
        revisit_digests_df, "payload_digest", "semi"
    )
    originals_df = responses_df.groupBy("payload_digest").agg(
        F.first("payload").alias("_original")
    )
    resolved_df = lookup_join(records_df, originals_df, ["payload_digest"])
    return resolved_df.withColumn("payload", F.coalesce("payload", "_original")).drop(
        "_original"
    )


def iter_record_locations(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Yield (offset, size) for each indexed record, with offsets relative to the start of the package."""
    members, warc_locations = read_directory(file), {}
    for member in members:
        if member.name.endswith(_WARC_SUFFIXES):
            if member.method != STORED:
                raise ArchiveError(
                    f"{member.name} is compressed by ZIP and cannot be read by range"
                )
            warc_locations[member.name.removeprefix("archive/")] = (
                read_data_offset(file, member),
                member.size,
            )
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if warc_locations and not indexes:
        raise ArchiveError("the package has no index")
    for index in indexes:
        chunks = iter_member_chunks(file, index)
        for line in _iter_lines(
            inflate(chunks, warc.GZIP_WBITS) if index.name.endswith(".gz") else chunks
        ):
            if line.strip() and not line.startswith(b"!meta "):
                yield _parse_record_location(line, warc_locations)


def _parse_record_location(
    line: bytes, warc_locations: dict[str, tuple[int, int]]
) -> tuple[int, int]:
    try:
        fields = json.loads(line.split(b" ", 2)[2])
        member_offset, member_size = warc_locations[
            fields["filename"].removeprefix("archive/")
        ]
        offset = int(fields["offset"])
        size = int(fields["length"])
    except (LookupError, ValueError) as error:
        raise ArchiveError(f"an index line names no record: {line[:200]!r}") from error
    if not 0 <= offset < offset + size <= member_size:
        raise ArchiveError(f"an index line points outside {fields['filename']}")
    return member_offset + offset, size


def _write_package(
    sink: pa.NativeFile, pages: Iterator[dict], date: str, member_records: int
) -> int:
    """Stream pages into WARC members, each followed by its sorted index, and return the record count."""
    resources, record_count = [], 0
    with zipfile.ZipFile(sink, "w") as package:

        def write_member(path: str, chunks: Iterable[bytes]) -> None:
            digest, size = hashlib.sha256(), 0
            with package.open(path, "w", force_zip64=True) as member:
                for chunk in chunks:
                    digest.update(chunk)
                    size += member.write(chunk)
            name = path.rpartition("/")[2]
            resources.append(
                {
                    "name": name,
                    "path": path,
                    "hash": f"sha256:{digest.hexdigest()}",
                    "bytes": size,
                }
            )

        for member_id, first_page in enumerate(pages):
            name, index_lines = f"data-{member_id:05d}.warc.gz", []
            write_member(
                f"archive/{name}",
                _encode_member_records(
                    chain([first_page], islice(pages, member_records - 1)),
                    name,
                    date,
                    index_lines,
                ),
            )
            write_member(
                f"indexes/index-{member_id:05d}.cdxj",
                ["".join(sorted(index_lines)).encode()],
            )
            record_count += len(index_lines)
        write_member(
            "pages/pages.jsonl",
            [b'{"format": "json-pages-1.0", "id": "pages", "title": "Entry pages"}\n'],
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return record_count


def _encode_member_records(
    pages: Iterable[dict], filename: str, date: str, index_lines: list[str]
) -> Iterator[bytes]:
    """Yield the encoded records of one WARC member, appending each record's CDXJ line to `index_lines`."""
    offset = 0
    for page in pages:
        record, fields = warc.encode_page(page, date)
        index_lines.append(
            warc.format_index_line(
                fields
                | {"offset": offset, "length": len(record), "filename": filename},
                date,
            )
        )
        offset += len(record)
        yield record


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for row_offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(row_offset, _ROWS_PER_BATCH).to_pylist()


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://", 1), ":/@")
    )


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    fs, fs_path = _resolve_file_system(path)
    try:
        with fs.open_input_file(fs_path) as file:
            yield file
    except ArchiveError as error:
        raise ArchiveError(f"{path}: {error}") from error
