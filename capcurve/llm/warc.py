"""Distributed reader and writer for Zstandard-compressed web archives (``.warc.zst``).

Each file starts with a skippable frame containing a compression dictionary, followed by one frame
per WARC record. The reader streams a file frame by frame and validates every record. Corrupt
records are reported and reading resumes at the next frame.

Executors open the files through PyArrow, so the folder must be on a shared mount or in a store
that PyArrow can access.
"""

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    substring,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from capcurve.sources.files import Location
from capcurve.sources.scratch import get_checkpoint_folder, create_scratch_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_READ_BYTES = 4096
_BATCH_BYTES = 8 << 20
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?")


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication, then read them back and return each record's metadata."""
    pages_df = spark.read.parquet(f"{sf_dir}/pages.parquet")
    folder = create_scratch_folder(spark, "archives").path
    write_archives(pages_df, folder, fetched_at=datetime.now(UTC))
    manifest_df = spark.read.parquet(f"{folder}/_manifest")
    max_frame_bytes = manifest_df.agg(F.max("largest_frame_bytes")).first()[0] or 0

    headers = col("headers")
    content_length = col("http_headers")["content-length"].cast("long")
    is_revisit = col("record_type") == "revisit"
    return read_archives(spark, folder, max_record_bytes=max_frame_bytes).select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
        "error",
    )


def write_archives(
    pages_df: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    dictionary_samples: int = 500,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per row of ``pages_df`` (page_id, url, html) to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id gets a
    response record and its duplicates get revisit records. Rows tied for the highest id are all
    responses, and null ids rank lowest. A null html becomes an empty payload, and a null url becomes
    ``about:blank``. Pages are never truncated. Other columns are ignored, and an empty input
    produces a folder with no archives.

    The dictionary is trained on prefixes of ``dictionary_samples`` pages, which affects only file
    size. Each file is renamed to a deterministic name once complete, so task retries leave no
    duplicates. ``_manifest`` lists the files and prevents a second write to the folder. Its
    ``largest_frame_bytes`` is the ``max_record_bytes`` needed to read every record in a file.
    """
    get_checkpoint_folder(pages_df.sparkSession)
    # Qualify the path on the driver: tasks cannot resolve a scheme-less path against the default file system.
    hadoop_fs, path = Location(pages_df.sparkSession, folder).hadoop()
    folder = hadoop_fs.makeQualified(path).toString()
    warc_date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads_df = pages_df.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    payloads_df = payloads_df.withColumn(
        "key", F.struct("page_id", unhex(F.sha1("payload")).alias("sha1"))
    )

    # Find duplicates using digests only. The join key for the payloads includes page_id, which avoids skew.
    digests_df = (
        payloads_df.where(length("payload") >= min_revisit_bytes)
        .select("key", "key.*")
        .checkpoint()
    )
    canonical_df = digests_df.groupBy("sha1").agg(
        F.max("page_id").alias("refers_to"), count("*").alias("copies")
    )
    revisits_df = (
        digests_df.join(canonical_df.where(col("copies") > 1).checkpoint(), "sha1")
        .where(~col("page_id").eqNullSafe(col("refers_to")))
        .select("key", "refers_to")
        .distinct()
    )
    records_df = payloads_df.join(revisits_df, "key", "left").select(
        "page_id", "url", "payload", "key.sha1", "refers_to"
    )

    prefixes_df = payloads_df.select(
        "page_id", "url", substring("payload", 1, 8192), "key.sha1"
    )
    samples = [
        _format_record(*row, None, warc_date)
        for row in prefixes_df.take(dictionary_samples)
    ]
    try:
        dictionary = zstandard.train_dictionary(
            1 << 16, samples, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        dictionary = None  # Too few samples to train on; the dictionary is optional in this format.

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(folder)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary and zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_index, first_row in enumerate(rows):
            file_name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.zst"
            )
            temp_path = f"{root}/_{uuid.uuid4().hex}.open"
            n_records = 0
            max_frame_bytes = 0
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                if dictionary:
                    compressed_dict = zstandard.compress(dictionary)
                    file.write(
                        struct.pack("<II", DICTIONARY_FRAME, len(compressed_dict))
                        + compressed_dict
                    )
                    max_frame_bytes = max(len(dictionary), len(compressed_dict))
                for n_records, row in enumerate(chain([first_row], rows), 1):
                    record = _format_record(*row, warc_date)
                    file.write(compressor.compress(record))
                    max_frame_bytes = max(max_frame_bytes, len(record))
                    if file.tell() >= file_bytes:
                        break
            file_system.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_records": [n_records],
                    "largest_frame_bytes": [max_frame_bytes],
                }
            )

    manifest_df = records_df.mapInArrow(
        write_partition, "file string, n_records long, largest_frame_bytes long"
    )
    manifest_df.write.parquet(f"{folder}/_manifest")


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read a folder's ``*.warc.zst`` files into a DataFrame with ``RECORD_SCHEMA``, one row per record.

    Header names are lowercased. ``payload`` is the body for HTTP messages and the whole block
    otherwise. A frame that cannot be decoded, exceeds ``max_record_bytes``, or does not contain
    exactly one valid record produces a row with only ``archive``, ``offset`` and ``error`` set.
    An empty file or folder produces no rows. If the folder has a ``_manifest``, only the listed
    files are read, because failed tasks may have left orphan files.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            file_system, path = _resolve_filesystem(archive)
            with io.BufferedReader(
                file_system.open_input_file(path), _BATCH_BYTES
            ) as file:
                for row in _read_records(file, max_record_bytes):
                    rows.append(row | {"archive": archive})
                    buffered_bytes += len(row.get("payload", b"")) + _READ_BYTES
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    # Spark lists the files and bin-packs them into partitions by size without loading their content.
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    manifest = Location(spark, folder) / "_manifest"
    if manifest.exists():
        # Safe to broadcast: the names are smaller than the file listing the driver already holds.
        manifest_df = broadcast(spark.read.parquet(manifest.path).select("file"))
        files_df = files_df.join(
            manifest_df, substring_index("path", "/", -1) == col("file"), "left_semi"
        )
    return files_df.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path. Raise if PyArrow does not support the scheme."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(.*)", uri
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def _format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    refers_to: int | None,
    warc_date: str,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{warc_date} {record_page_id} {sha1.hex()}').urn}>"

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(refers_to)
        headers["Refers-To-Page-ID"] = refers_to
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def _read_records(file: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    file_size = file.seek(0, io.SEEK_END)
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < file_size:
        try:
            file.seek(offset)
            magic, size = struct.unpack("<II", file.read(8).ljust(8, b"\xff"))
            if magic >> 4 != DICTIONARY_FRAME >> 4:
                content, end = _read_frame(file, offset, decompressor, max_record_bytes)
                try:
                    yield _parse_record(content) | {"offset": offset}
                except ValueError as error:
                    yield {"offset": offset, "error": str(error)}
            elif (end := offset + 8 + size) > file_size:
                raise ValueError("the file ends inside a skippable frame")
            elif magic == DICTIONARY_FRAME:
                if size > max_record_bytes:
                    raise ValueError(
                        f"the dictionary is larger than {max_record_bytes} bytes"
                    )
                content = file.read(size)
                if content.startswith(zstandard.FRAME_HEADER):
                    content, _ = _read_frame(
                        io.BytesIO(content),
                        0,
                        zstandard.ZstdDecompressor(),
                        max_record_bytes,
                    )
                if not content.startswith(DICTIONARY_MAGIC):
                    raise ValueError("the dictionary frame holds no dictionary")
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
        except (ValueError, zstandard.ZstdError) as error:
            yield {"offset": offset, "error": str(error)}
            end = _find_next_frame(file, offset + 1)
        offset = end


def _read_frame(
    file: BinaryIO,
    offset: int,
    decompressor: zstandard.ZstdDecompressor,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    file.seek(offset)
    frame = decompressor.decompressobj()
    content = bytearray()
    while not frame.eof:
        compressed = file.read(_READ_BYTES)
        if not compressed:
            raise ValueError("the file ends inside a frame")
        content += frame.decompress(compressed)
        offset += len(compressed)
        if len(content) > max_bytes:
            raise ValueError(f"the record is larger than {max_bytes} bytes")
    return bytes(content), offset - len(frame.unused_data)


def _find_next_frame(file: BinaryIO, offset: int) -> int:
    """Return the first candidate frame offset at or after ``offset``, or the file size if there is none."""
    while True:
        file.seek(offset)
        window = file.read(_READ_BYTES + len(zstandard.FRAME_HEADER))
        if zstandard.FRAME_HEADER in window:
            return offset + window.index(zstandard.FRAME_HEADER)
        if len(window) <= _READ_BYTES:
            return offset + len(window)
        offset += _READ_BYTES


def _parse_record(content: bytes) -> dict:
    """Parse and validate a WARC record, raising ValueError for the first failed check."""
    header_bytes, _, rest = content.partition(b"\r\n\r\n")
    version, headers = _parse_headers(header_bytes)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("the record has no WARC version line")
    record_type = headers.get("warc-type")
    required = [*REQUIRED_HEADERS]
    required += ["warc-target-uri"] if record_type in TYPES_WITH_TARGET else []
    required += ["warc-profile"] if record_type == "revisit" else []
    if missing := [name for name in required if not headers.get(name)]:
        raise ValueError(f"missing headers: {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise ValueError("warc-date is not a time in UTC")
    if not rest.endswith(b"\r\n\r\n"):
        raise ValueError("the record does not end with two line breaks")
    block = rest[:-4]
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise ValueError(
            f"content-length is {headers['content-length'][:20]}, but the block has {len(block)} bytes"
        )

    payload, http_headers = block, None
    if headers.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, payload = block.partition(b"\r\n\r\n")
        _, http_headers = _parse_headers(http_header_bytes)
    _check_digest(headers, "warc-block-digest", block)
    if record_type != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": record_type,
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _parse_headers(header_bytes: bytes) -> tuple[str, dict[str, str]]:
    """Return the first line and header fields, unfolding continuation lines and comma-joining repeated fields."""
    first_line, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields


def _check_digest(headers: dict[str, str], header_name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise ValueError(f"{header_name} does not match")
