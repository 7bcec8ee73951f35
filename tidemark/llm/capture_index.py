"""A two-level index that maps URLs to capture locations in archive files.

Captures are sorted by SURT key, which reverses the host so that a site and its subdomains are adjacent.
They are stored as `key file offset length` lines in independently compressed blocks. A sparse block index
holds each block's first key and byte range. A lookup searches the block index and then reads only the
blocks that it needs.

Both levels are sharded by key range, so the full block index never has to fit in memory:
`part-*.cdx.gz` holds a shard's blocks, `part-*.idx` its block index, and `shards.json` each shard's key range.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least
from tidemark.folder import Folder
from tidemark.llm.batches import Batches, rows_to_batches, map_batches, iter_rows
from tidemark.llm.task_files import AtomicOutputFile, open_file

CAPTURE_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
GZIP_WBITS = 16 + zlib.MAX_WBITS

_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        **dict.fromkeys(["first", "last", "blocks", "directory"], pa.string()),
    }
)
_REQUEST_SCHEMA = pa.schema(
    {"shard": pa.int32(), "low": pa.string(), "high": pa.string()}
)
_SHARD_MANIFEST_FILE = "shards.json"
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^/?#\]]*\]|[^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)


def percent_encode_url(url: str | None) -> str:
    """Percent-encode spaces and anything outside printable ASCII. A null or empty URL becomes `about:blank`."""
    return re.sub(r"[^!-~]+", lambda match: quote(match[0]), url or "about:blank")


def to_surt_key(url: str | None) -> str:
    """`https://www.Example.org:443/a?y=2&x=1#top` becomes `org,example)/a?x=1&y=2`.

    Scheme, user, a leading `www`, default ports, fragment, case and the order of parameters do not matter.
    """
    host, port, path, query = _URL_PATTERN.match(
        percent_encode_url(url).lower()
    ).groups()
    labels = host.strip(".").removeprefix("www.").split(".")
    port = "" if port in (":", ":80", ":443") else port
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(labels))}{port}){path or '/'}{sorted_query}"


def write_index(
    captures: DataFrame, folder: Folder, lines_per_block: int = 1000
) -> None:
    """Write an index of `CAPTURE_SCHEMA` rows. File and offset are in the sort key, so a hot URL can span shards."""
    require_at_least("lines_per_block", lines_per_block, 1)
    uri = folder.uri()
    sort_cols = ["key", "file", "offset"]
    lines = (
        captures.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            F.spark_partition_id(),
            "key",
            F.concat_ws(" ", *CAPTURE_SCHEMA.names).alias("line"),
        )
    )

    def write_shards(batches: Batches) -> Batches:
        shards = groupby(iter_rows(batches), itemgetter(0))
        return rows_to_batches(
            (
                _write_shard(uri, shard_id, rows, lines_per_block)
                for shard_id, rows in shards
            ),
            _SHARD_SCHEMA,
        )

    folder.write_json(
        _SHARD_MANIFEST_FILE,
        [
            row.asDict()
            for row in sorted(map_batches(lines, write_shards, _SHARD_SCHEMA).collect())
        ],
    )


def find_captures(
    urls: DataFrame, folder: Folder, *, match: str = "exact", url_col: str = "url"
) -> DataFrame:
    """Return one `CAPTURE_SCHEMA` row for each capture that matches any of the given URLs.

    `match` is `exact`, `prefix` (of the path), `host`, or `domain`, which includes subdomains.
    """
    if match not in ("exact", "prefix", "host", "domain"):
        raise ValueError(f"match must be exact, prefix, host or domain, got {match!r}")
    uri = folder.uri()
    shards = folder.read_json(_SHARD_MANIFEST_FILE)

    def route_to_shards(batches: Batches) -> Batches:
        min_keys = [shard["first"] for shard in shards]
        max_keys = [shard["last"] for shard in shards]
        ranges = (
            bounds
            for (url,) in iter_rows(batches)
            for bounds in _key_ranges(to_surt_key(url), match)
        )
        shard_requests = (
            (shard_idx, low, high)
            for low, high in ranges
            for shard_idx in range(
                bisect_left(max_keys, low), bisect_right(min_keys, high)
            )
        )
        return rows_to_batches(shard_requests, _REQUEST_SCHEMA)

    def search_shards(batches: Batches) -> Batches:
        for shard_idx, requests in groupby(iter_rows(batches), itemgetter(0)):
            yield from rows_to_batches(
                _search_shard(uri, shards[shard_idx], requests), CAPTURE_SCHEMA
            )

    requests = map_batches(
        urls.select(F.col(url_col).cast("string")), route_to_shards, _REQUEST_SCHEMA
    ).distinct()
    requests_by_shard = requests.repartition("shard").sortWithinPartitions(
        "shard", "low", F.desc("high")
    )
    return map_batches(requests_by_shard, search_shards, CAPTURE_SCHEMA)


def _key_ranges(key: str, match: str) -> list[tuple[str, str]]:
    """Return the inclusive key ranges to scan. Keys are printable ASCII, so prefix + DEL is an upper bound."""
    if match == "exact":
        return [(key, key)]
    host = key.partition(")")[0]
    prefixes = {
        "prefix": [key],
        "host": [host + ")"],
        "domain": [host + ")", host + ",", host + ":"],
    }[match]
    return [(prefix, prefix + "\x7f") for prefix in prefixes]


def _write_shard(
    uri: str, shard_id: int, rows: Iterator[tuple], lines_per_block: int
) -> tuple:
    blocks_file = AtomicOutputFile(uri)
    index_file = AtomicOutputFile(uri)
    min_key = None
    while block := list(islice(rows, lines_per_block)):
        _, keys, lines = zip(*block)
        offset, length = blocks_file.append(
            zlib.compress("\n".join([*lines, ""]).encode(), wbits=GZIP_WBITS)
        )
        index_file.append(f"{keys[0]} {offset} {length}\n".encode())
        min_key, max_key = min_key or keys[0], keys[-1]
    return (
        shard_id,
        min_key,
        max_key,
        blocks_file.publish(shard_id, ".cdx.gz"),
        index_file.publish(shard_id, ".idx"),
    )


def _search_shard(uri: str, shard: dict, requests: Iterable[tuple]) -> Iterator[tuple]:
    """Yield matching captures, reading each block at most once. Ranges must be sorted, and nested or disjoint."""
    with open_file(uri, shard["directory"]) as index_file:
        block_index = _fields(index_file.read())
    with open_file(uri, shard["blocks"]) as blocks_file:

        @lru_cache(maxsize=2)
        def read_block(offset: str, length: str) -> list[list[str]]:
            return _fields(
                zlib.decompress(
                    blocks_file.read_at(int(length), int(offset)), GZIP_WBITS
                )
            )

        get_key, prev_high = itemgetter(0), ""
        for _, low, high in requests:
            if high <= prev_high:
                continue
            # A key's captures may begin one block before the first block that starts with that key.
            first_block = max(bisect_left(block_index, low, key=get_key) - 1, 0)
            for _, *byte_range in block_index[
                first_block : bisect_right(block_index, high, key=get_key)
            ]:
                lines = read_block(*byte_range)
                matches = lines[
                    bisect_left(lines, low, key=get_key) : bisect_right(
                        lines, high, key=get_key
                    )
                ]
                yield from (
                    (key, file, int(offset), int(length))
                    for key, file, offset, length in matches
                )
            prev_high = high


def _fields(content: bytes) -> list[list[str]]:
    return [line.split(" ") for line in content.decode().splitlines()]
