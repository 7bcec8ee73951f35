"""Read and write web pages as WARC 1.1 archives with a capture index.

An archive folder contains `part-*.warc.gz` files and `index/` (see `capture_index`). Each record is
a separate gzip member, which allows random access.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.folder import Folder
from tidemark.llm.batches import Batches, rows_to_batches, map_batches, iter_rows
from tidemark.llm.capture_index import (
    CAPTURE_SCHEMA,
    GZIP_WBITS,
    find_captures,
    percent_encode_url,
    to_surt_key,
    write_index,
)
from tidemark.llm.staging import GroupStats, stage_and_measure
from tidemark.llm.task_files import (
    AtomicOutputFile,
    open_file,
    require_new_folder,
    hide_orphan_files,
)

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = re.compile(r"<urn:tidemark:page:(-?[0-9]*):")
_BLANK_LINE = b"\r\n\r\n"
_READ_STRIDE_BYTES = 64 * 1024


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    compression_level: int = 3,
    lines_per_block: int = 1000,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page, plus the index, to a new folder that is published only once complete.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest integer id
    is written as a `response`, and the others as `revisit` records that refer to it with no payload.

    Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL becomes
    `about:blank`. Null ids sort last. Duplicate rows each get a record, all of the same type.
    Other columns are ignored, and empty input produces an empty archive.

    Args:
        captured_at: Capture timestamp for all records. Defaults to the current time.
        max_file_bytes: File size at which a task rolls over to a new file.
    """
    folder = require_new_folder(Folder(pages.sparkSession, path))
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    hashed_pages = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.make_valid_utf8(F.col(url_col).cast("string")).alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min(F.when(F.isnotnull("id"), F.struct("id", "url"))).alias("first"),
            F.count("*").alias("n_rows"),
        )
        .filter("n_rows > 1")
    )
    joined = GroupStats(originals, "content").join(hashed_pages, "id", "left")
    records = joined.selectExpr(
        "id",
        "url",
        "payload",
        "nullif(first.id, id) AS first_id",
        "first.url AS first_url",
    )

    with folder.publishing() as staging_folder:
        uri = staging_folder.uri()

        def write_partition(batches: Batches) -> Batches:
            rows = iter_rows(batches)
            for row in rows:
                yield from _write_file(
                    uri, chain([row], rows), date, max_file_bytes, compression_level
                )

        captures, stats = stage_and_measure(
            map_batches(records, write_partition, CAPTURE_SCHEMA),
            files="collect_set(file)",
        )
        hide_orphan_files(staging_folder, set(stats["files"]))
        write_index(captures, staging_folder / "index", lines_per_block)


def read_archive(
    urls: DataFrame, path: str, *, match: str = "exact", url_col: str = "url"
) -> DataFrame:
    """Look up `urls` in the index and read each matching capture once, by byte range, as a `RECORD_SCHEMA` row.

    See `find_captures` for `match`. Revisit records have a null `payload` but still report the size
    and digest of the full payload. The read fails if a payload does not match its digest.
    """
    folder = Folder(urls.sparkSession, path)
    uri = folder.uri()

    def read_partition(batches: Batches) -> Batches:
        for file_name, locations in groupby(iter_rows(batches), itemgetter(0)):
            with open_file(uri, file_name) as file:
                members = (
                    file.read_at(length, offset) for _, offset, length in locations
                )
                yield from rows_to_batches(
                    (
                        _parse_record(zlib.decompress(member, GZIP_WBITS))
                        for member in members
                    ),
                    RECORD_SCHEMA,
                    128,
                )

    captures = find_captures(urls, folder / "index", match=match, url_col=url_col).drop(
        "key"
    )
    partitioned = captures.repartition(
        "file", F.expr(f"offset div {_READ_STRIDE_BYTES}")
    )
    return map_batches(
        partitioned.sortWithinPartitions("file", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def _write_file(
    uri: str, rows: Iterator[tuple], date: str, max_bytes: int, level: int
) -> Batches:
    file, index_entries = AtomicOutputFile(uri), []
    for row in rows:
        index_entries.append(
            (
                to_surt_key(row[1]),
                file.append(
                    zlib.compress(_format_record(*row, date), level, GZIP_WBITS)
                ),
            )
        )
        if file.size >= max_bytes:
            break
    file_name = file.publish(TaskContext.get().partitionId(), ".warc.gz")
    return rows_to_batches(
        ((key, file_name, *byte_range) for key, byte_range in index_entries),
        CAPTURE_SCHEMA,
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:tidemark:page:{'' if page_id is None else page_id}:{digest}>"


def _page_id(record_id: str) -> int | None:
    match = _RECORD_ID.match(record_id)
    return int(match[1]) if match and match[1] else None


def _format_record(
    page_id, url, payload: bytes, original_id, original_url, date: str
) -> bytes:
    digest = _digest(payload)
    is_revisit = original_id is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": percent_encode_url(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(original_id, digest)
        warc_headers["WARC-Refers-To-Target-URI"] = percent_encode_url(original_url)
        warc_headers["WARC-Refers-To-Date"] = date
    return _build_message("WARC/1.1", warc_headers, block) + _BLANK_LINE


def _parse_record(record: bytes) -> tuple:
    warc_headers, block = _split_message(record)
    http_headers, payload = _split_message(block[: int(warc_headers["Content-Length"])])
    is_response = warc_headers["WARC-Type"] == "response"
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and _digest(payload) != digest:
        raise OSError(
            f"the payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    return (
        _page_id(warc_headers["WARC-Record-ID"]),
        warc_headers["WARC-Target-URI"],
        warc_headers["WARC-Date"],
        warc_headers["WARC-Type"],
        int(http_headers["Content-Length"]),
        digest,
        _page_id(warc_headers.get("WARC-Refers-To", "")),
        warc_headers.get("WARC-Refers-To-Target-URI"),
        payload if is_response else None,
    )


def _build_message(start_line: str, headers: dict, body: bytes) -> bytes:
    """Serialize a start line, headers and body in the format shared by WARC records and HTTP responses."""
    head = "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    )
    return head.encode() + _BLANK_LINE + body


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
