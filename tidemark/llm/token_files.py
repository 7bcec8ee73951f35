"""Read and write a tokenized corpus in a compact binary format.

Token ids are replaced by their corpus-wide frequency rank, so that the 256 most frequent tokens
take one byte, and are then variable-byte encoded (see `vbyte`). An output folder contains:

- `manifest.json`: `ids_by_rank`, and the shards in order, each with its `file`, `start` and `n_tokens`.
- `part-*.tokens`: one file per shard, stored as a sequence of blocks. Documents never span blocks.

Blocks are little-endian and consist of a header, the document ids (int64), their token counts (int64),
a one-byte flag per document (1 if its id is null), the control bytes and the data bytes. The header
contains the magic bytes `TKV1`, the CRC-32 of the body (uint32), and four int64 fields: the block's
global token offset, document count, token count and body size in bytes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least
from tidemark.folder import Folder
from tidemark.llm import vbyte
from tidemark.llm.batches import (
    Batches,
    binary_array,
    list_array,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    coalesce_text,
)
from tidemark.llm.staging import stage
from tidemark.llm.task_files import AtomicOutputFile, open_file, require_new_folder
from tidemark.llm.tokenizing import encoder_for, release_encoder, broadcast_tokenizer

_MANIFEST_FILE = "manifest.json"
_MAGIC = b"TKV1"
_HEADER = struct.Struct("<4sIqqqq")
_MAX_VOCAB_SIZE = 1 << 24
_BLOCK_TEXT_BYTES = 8 * 1024 * 1024

_BLOCK_SCHEMA = (
    "shard INT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, id_type STRING, packed_ids BINARY, "
    "seen ARRAY<BIGINT>, times ARRAY<BIGINT>"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each full text, append `end_id` if given, and write to a new folder ordered by integer document id.

    Texts are shuffled and tokenized once. Each shuffle partition produces one shard, and the
    folder is published only after all shards are complete.

    Null text is treated as empty and produces only `end_id`. Null ids sort first and are preserved.
    Duplicate rows are all written, and texts with the same id are ordered by their hash. Other columns
    are ignored, and empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    folder = require_new_folder(Folder(spark, path))
    if end_id is not None and require_at_least("end_id", end_id, 0) >= _MAX_VOCAB_SIZE:
        raise ValueError(f"end_id must be below {_MAX_VOCAB_SIZE}, got {end_id}")
    definition = broadcast_tokenizer(spark, tokenizer_path)
    sorted_docs = (
        docs.select(
            F.col(id_col).cast("long").alias("id"),
            coalesce_text(text_col).alias("text"),
        )
        .withColumn("variant", F.xxhash64("text"))
        .repartitionByRange("id", "variant")
        .sortWithinPartitions("id", "variant")
        .select(F.spark_partition_id().alias("shard"), "id", "text")
    )
    blocks = stage(
        map_batches(
            sorted_docs,
            lambda batches: _tokenize(batches, definition.value, end_id),
            _BLOCK_SCHEMA,
        )
    )
    ids_by_rank, shard_sizes = _collect_token_frequencies(blocks)
    shard_offsets = dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))
    with folder.publishing() as staging_folder:
        uri = staging_folder.uri()
        files = map_batches(
            blocks,
            lambda batches: _write(batches, uri, ids_by_rank, shard_offsets),
            "shard INT, file STRING",
        )
        shards = [
            {
                "file": name,
                "start": shard_offsets[shard_id],
                "n_tokens": shard_sizes[shard_id],
            }
            for shard_id, name in sorted(files.collect())
        ]
        staging_folder.write_json(
            _MANIFEST_FILE,
            {"end_id": end_id, "ids_by_rank": ids_by_rank.tolist(), "shards": shards},
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document with `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, readable with `numpy.frombuffer(ids, "<u4")`.
    Reading a corrupt or truncated file raises an error.
    """
    folder = Folder(spark, path)
    manifest = folder.read_json(_MANIFEST_FILE)
    uri = folder.uri()
    ids_by_rank = np.array(manifest["ids_by_rank"], "<u4")
    shards = manifest["shards"]

    def read_shards(batches: Batches) -> Batches:
        for batch in batches:
            for shard_idx in batch["id"].to_pylist():
                yield from _read_shard(uri, shards[shard_idx], ids_by_rank)

    shard_indices = spark.range(0, len(shards), 1, max(len(shards), 1))
    return map_batches(
        shard_indices,
        read_shards,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def _tokenize(batches: Batches, definition: str, end_id: int | None) -> Batches:
    """Tokenize texts into one row per block, compressing the ids for staging until global frequencies are known."""
    for batch in slice_batches(batches, "text", _BLOCK_TEXT_BYTES):
        encoded = encoder_for(definition).encode(batch["text"])
        token_ids = encoded.flatten().to_numpy()
        lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        if end_id is not None:
            token_ids = np.insert(token_ids, np.cumsum(lengths), end_id)
            lengths = lengths + 1
        frequencies = np.bincount(token_ids)
        distinct_ids = np.flatnonzero(frequencies)
        downcast_ids = token_ids.astype(np.min_scalar_type(len(frequencies)))
        yield pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "doc_ids": list_array([0, len(batch)], batch["id"]),
                "lengths": [lengths],
                "id_type": [downcast_ids.dtype.str],
                "packed_ids": [zstandard.compress(downcast_ids.tobytes(), 1)],
                "seen": [distinct_ids],
                "times": [frequencies[distinct_ids]],
            }
        )


def _collect_token_frequencies(blocks: DataFrame) -> tuple[np.ndarray, dict[int, int]]:
    """Return the token ids by descending frequency, and each shard's token count in shard order.

    Collects one row per distinct token id and one per shard to the driver.
    """
    totals = (
        blocks.select("shard", F.inline_outer(F.arrays_zip("seen", "times")))
        .groupingSets([["shard"], ["seen"]], "shard", "seen")
        .agg(F.coalesce(F.sum("times"), F.lit(0)))
        .collect()
    )
    ranked_tokens = sorted(
        (-count, token_id) for _, token_id, count in totals if token_id is not None
    )
    shard_sizes = sorted(
        (shard_id, count) for shard_id, _, count in totals if shard_id is not None
    )
    return np.array([token_id for _, token_id in ranked_tokens], np.uint32), dict(
        shard_sizes
    )


def _write(
    batches: Batches, uri: str, ids_by_rank: np.ndarray, shard_offsets: dict[int, int]
) -> Batches:
    release_encoder()
    ranks = np.zeros(int(ids_by_rank.max(initial=0)) + 1, np.uint32)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))
    rows = (row for batch in batches for row in batch.to_struct_array())
    for shard_id, blocks in groupby(rows, lambda row: row["shard"].as_py()):
        file = AtomicOutputFile(uri)
        token_offset = shard_offsets[shard_id]
        for block in blocks:
            token_ids = np.frombuffer(
                zstandard.decompress(block["packed_ids"].as_py()),
                block["id_type"].as_py(),
            )
            doc_ids = block["doc_ids"].values
            parts = [
                doc_ids.fill_null(0).to_numpy().astype("<i8"),
                block["lengths"].values.to_numpy().astype("<i8"),
                doc_ids.is_null().to_numpy(zero_copy_only=False),
                *vbyte.encode(ranks[token_ids]),
            ]
            body = b"".join(part.tobytes() for part in parts)
            file.append(
                _HEADER.pack(
                    _MAGIC,
                    zlib.crc32(body),
                    token_offset,
                    len(doc_ids),
                    len(token_ids),
                    len(body),
                )
                + body
            )
            token_offset += len(token_ids)
        yield pa.record_batch(
            {
                "shard": pa.array([shard_id], pa.int32()),
                "file": [file.publish(shard_id, ".tokens")],
            }
        )


def _read_shard(
    uri: str, shard: dict, ids_by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    corruption_error = OSError(f"{shard['file']} in {uri} is damaged")
    expected_offset = shard["start"]
    with open_file(uri, shard["file"]) as file:
        while len(header := file.read(_HEADER.size)) == _HEADER.size:
            magic, checksum, token_offset, n_docs, n_tokens, body_size = _HEADER.unpack(
                header
            )
            if (
                magic != _MAGIC
                or token_offset != expected_offset
                or zlib.crc32(body := file.read(body_size)) != checksum
            ):
                raise corruption_error
            section_offsets = np.cumsum(
                [8 * n_docs, 8 * n_docs, n_docs, vbyte.control_size(n_tokens)]
            )
            doc_ids, lengths, null_mask, control, data = np.split(
                np.frombuffer(body, np.uint8), section_offsets
            )
            token_ids, offsets = ids_by_rank[
                vbyte.decode(control, data, n_tokens)
            ], lengths_to_offsets(lengths.view("<i8"))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids.view("<i8"), mask=null_mask.view(bool)),
                    "start": token_offset + offsets[:-1],
                    "n_tokens": lengths.view("<i8"),
                    "ids": binary_array(4 * offsets, token_ids),
                }
            )
            expected_offset += n_tokens
    if expected_offset != shard["start"] + shard["n_tokens"]:
        raise corruption_error
