"""Write and read web pages as WARC 1.1 archives (ISO 28500).

Output is byte-for-byte deterministic: shard bounds come from a hash of the ids rather than a random
sample, and no header contains a wall-clock time or random id. Each task writes to a temporary file
and renames it on completion, so task retries are idempotent. The manifest is committed last, and
readers ignore any file it does not list.
"""

import base64
import gzip
import hashlib
import io
import itertools
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm.batches import CHUNK_BYTES, arrow_schema, rechunk_batches, map_chunks
from loadloom.llm.documents import stored, uniform
from loadloom.operators.joins import lookup_join
from loadloom.session import get_shuffle_partitions
from loadloom.sources.storage import (
    literal_path,
    locate,
    make_directory,
    glob_paths,
    qualify_path,
)
from loadloom.sources.tables import conform_to_schema

_MANIFEST_DIR = "manifests"
_MANIFEST_SCHEMA = (
    "name string, records long, bytes long, sha256 string, first_id long, last_id long"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary, "
    "payload_bytes long, payload_digest string, file string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NULL_URL_SENTINEL = "about:invalid"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_GZIP_LEVEL = 4
_SAMPLES_PER_SHARD = 16
_MAX_SHARDS = 2**15
_HEADER_BYTES = 500
_NULL_ID_SENTINEL = np.iinfo(np.int64).min


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def write_warc(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 10**9,
    shard_bytes: int = 32 * 2**20,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``path``; return the manifest.

    Pages are range-partitioned by ``page_id`` into shards of about ``shard_bytes`` of payload, or
    more if needed to stay within 32,768 shards. A shard rolls over to a new file before exceeding
    ``file_bytes`` compressed. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is the response record, and the others are revisit
    records referring to it. A committed archive is never overwritten.

    Null html becomes an empty payload, and a page larger than ``file_bytes`` gets its own file. A
    null url is read back as null; spaces and control characters in urls are percent-encoded. Pages
    with a null id sort first and are always responses. Duplicate rows each get a record of the same
    type. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, path)
    if _list_commit_markers(spark, folder):
        raise FileExistsError(f"{path} already holds an archive")
    pages = conform_to_schema(
        pages, {"page_id": "bigint", "url": "string", "html": "string"}, "pages"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    can_deduplicate = (F.length(payload) >= min_revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    content_hash = F.when(can_deduplicate, F.unhex(F.sha2(payload, 256)))
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )

    record_size = (F.length("payload") + _HEADER_BYTES).alias("size")
    page_index = stored(pages.select("page_id", "content", record_size), "pages")
    originals = page_index.dropna().groupBy("content")
    originals = originals.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    originals = stored(originals.filter("copies > 1").drop("copies"), "originals")
    records = lookup_join(
        pages, originals, ["content"], "left", few_per_key=True
    ).selectExpr("page_id", "url", "payload", "nullif(original, page_id) AS refers_to")

    # Compress records before repartitioning to cut the shuffle size to a third.
    bounds = _compute_shard_bounds(page_index, shard_bytes)
    encode = partial(_encode_records, bounds=bounds, date=date)
    gzip_members = map_chunks(records, encode, "shard int, page_id long, member binary")
    write_partition = partial(
        _write_shards,
        folder=folder,
        date=date,
        file_bytes=file_bytes,
        fields=arrow_schema(_MANIFEST_SCHEMA),
    )
    make_directory(spark, folder)
    (
        gzip_members.repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", "member")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(f"{folder}/{_MANIFEST_DIR}/{uuid.uuid4().hex}")
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed manifest, which has one row per file.

    Columns: ``name``, ``records``, ``bytes``, ``sha256``, ``first_id`` and ``last_id``.
    """
    if not (markers := _list_commit_markers(spark, path)):
        raise FileNotFoundError(f"{path} holds no finished archive")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        literal_path(markers[0].removesuffix("/_SUCCESS"))
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Stream records from the files in the manifest, validating digests and record counts.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for a revisit),
    ``payload_bytes``, ``payload_digest`` (hex SHA-1) and ``file``. The size and digest always
    describe the full payload.
    """
    files = read_manifest(spark, path).select("name", "records")
    read_partition = partial(
        _read_files,
        folder=qualify_path(spark, path),
        fields=arrow_schema(_RECORD_SCHEMA),
    )
    return files.repartitionByRange(get_shuffle_partitions(spark), "name").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _list_commit_markers(spark: SparkSession, folder: str) -> list[str]:
    """List the ``_SUCCESS`` markers of committed manifests.

    Each run has its own manifest directory, so a failed run never blocks a later one.
    """
    return glob_paths(spark, folder, f"{_MANIFEST_DIR}/*/_SUCCESS")


def _compute_shard_bounds(page_index: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the start id of each shard after the first, from size-weighted sample quantiles."""
    total_bytes = page_index.agg(F.sum("size")).first()[0] or 0
    n_shards = min(math.ceil(total_bytes / shard_bytes), _MAX_SHARDS)
    if n_shards <= 1:
        return np.empty(0, np.int64)
    is_sampled = uniform("page_id") < F.col("size") * (
        n_shards * _SAMPLES_PER_SHARD / total_bytes
    )
    sample = page_index.filter(is_sampled).select("page_id").dropna().distinct()
    ids = np.sort(sample.toArrow()["page_id"].to_numpy())
    return np.unique(
        ids[np.arange(1, n_shards) * len(ids) // n_shards] if len(ids) else ids
    )


def _encode_records(chunk: pa.RecordBatch, bounds: np.ndarray, date: str) -> dict:
    ids = chunk["page_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
    return {
        "shard": np.searchsorted(bounds, ids, side="right"),
        "member": [
            _encode_page_record(date=date, **page) for page in chunk.to_pylist()
        ],
    }


def _encode_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    digest = _digest(payload)
    target_uri = (
        _NULL_URL_SENTINEL
        if url is None
        else _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(f"{page_id}/{digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if refers_to is None:
        return _encode_gzip_member(
            headers, _encode_headers("HTTP/1.1 200 OK", http_headers) + payload
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(f"{refers_to}/{digest}"),
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": refers_to,
    }
    return _encode_gzip_member(
        headers, _encode_headers("HTTP/1.1 200 OK", http_headers)
    )


def _encode_warcinfo_record(name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{date}/{name}"),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_gzip_member(
        headers, b"software: loadloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_gzip_member(headers: dict, block: bytes) -> bytes:
    """Encode a record as its own gzip member so that readers can start at any record."""
    headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", headers) + block + b"\r\n\r\n",
        _GZIP_LEVEL,
        wbits=31,
    )


def _encode_headers(start_line: str, headers: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"{start_line}\r\n{''.join(lines)}\r\n".encode()


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    fields: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    fs, root = locate(folder)
    rows = (
        row
        for chunk in rechunk_batches(batches, CHUNK_BYTES)
        for row in chunk.to_pylist()
    )
    for name, file_rows in itertools.groupby(
        _assign_rolling_files(rows, date, file_bytes), itemgetter(0)
    ):
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
        entry = {"name": name, "records": 0}
        warcinfo = _encode_warcinfo_record(name, date)
        checksum = hashlib.sha256(warcinfo)
        with fs.open_output_stream(temp_path, None, CHUNK_BYTES) as file:
            file.write(warcinfo)
            for _, row in file_rows:
                file.write(row["member"])
                checksum.update(row["member"])
                entry.setdefault("first_id", row["page_id"])
                entry.update(last_id=row["page_id"], records=entry["records"] + 1)
            entry.update(bytes=file.tell(), sha256=checksum.hexdigest())
        fs.move(temp_path, f"{root}/{name}")
        yield pa.RecordBatch.from_pylist([entry], fields)


def _assign_rolling_files(
    rows: Iterator[dict], date: str, file_bytes: int
) -> Iterator[tuple[str, dict]]:
    """Yield (file name, row) pairs, starting a new file for each shard and at ``file_bytes``."""
    for shard, shard_rows in itertools.groupby(rows, itemgetter("shard")):
        names = (f"pages-{shard:05d}-{part:05d}.warc.gz" for part in itertools.count())
        size = math.inf
        for row in shard_rows:
            if size + len(row["member"]) > file_bytes:
                name = next(names)
                size = len(_encode_warcinfo_record(name, date))
            size += len(row["member"])
            yield name, row


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, fields: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for entry in batch.to_pylist():
            for page in _read_file(folder, **entry):
                buffer.append(page)
                buffered_bytes += len(page["payload"] or b"") + _HEADER_BYTES
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, fields)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, fields)


def _read_file(folder: str, name: str, records: int) -> Iterator[dict]:
    fs, root = locate(folder)
    records_read = 0
    with fs.open_input_stream(f"{root}/{name}", None) as raw, gzip.open(raw) as file:
        while headers := _read_headers(file):
            block = file.read(int(headers["Content-Length"]))
            if (
                _digest(block) != headers["WARC-Block-Digest"]
                or file.read(4) != b"\r\n\r\n"
            ):
                raise CorruptArchiveError(
                    f"{name}: {headers['WARC-Record-ID']} fails its digest"
                )
            if headers["WARC-Type"] != "warcinfo":
                records_read += 1
                yield _parse_page_record(headers, block) | {"file": name}
    if records_read != records:
        raise CorruptArchiveError(
            f"{name} has {records_read} records, but the manifest lists {records}"
        )


def _read_headers(file: BinaryIO) -> dict[str, str]:
    file.readline()
    headers = {}
    while line := file.readline().removesuffix(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    return headers


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    message = io.BytesIO(block)
    http_headers = _read_headers(message)
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if headers["WARC-Target-URI"] == _NULL_URL_SENTINEL
            else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": None if refers_to else message.read(),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": base64.b32decode(
            headers["WARC-Payload-Digest"][len("sha1:") :]
        ).hex(),
    }
