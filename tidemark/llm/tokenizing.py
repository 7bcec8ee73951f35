"""Broadcast Hugging Face `tokenizers` files to executors and encode text with them."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tidemark.llm.batches import list_array, lengths_to_offsets, slice_bounds

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Expected word-end BPE config: text is NFC-normalized and lowercased, and whitespace only separates words.
_WORD_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Plain words only need to be lowercased and split from any trailing ASCII punctuation (excluding apostrophes).
_PUNCTUATION_PATTERN = r"[!-&(-/:-@\[-`{-~]+"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+({_PUNCTUATION_PATTERN})?$"

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MEMO_BYTES = 64 * 1024 * 1024
_BYTES_PER_CALL = 8 * 1024


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file so that executors need no local copy. Its size scales with the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def is_word_end_bpe(config: dict[str, Any]) -> bool:
    """Return whether a parsed tokenizer config is byte-level BPE with an end-of-word suffix and plain special tokens."""
    model = config["model"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token["normalized"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Encodes full texts to token ids with `tokenizers`, without added special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Spark allocates one core per task, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start, end in slice_bounds(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start:end].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


class WordEncoder(Encoder):
    """A faster `Encoder` with identical output for word-end BPE, where each word is tokenized independently.

    Each distinct word is encoded once and then served from a size-bounded cache.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._memo = pa.schema(
            {"word": pa.string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()
        model = self._tokenizer.model
        vocabulary = self._tokenizer.get_vocab()
        self._bare = Tokenizer(model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[list(vocabulary.values())] = [
            token.endswith(model.end_of_word_suffix) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        token_ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(
            token_ids.offsets.to_numpy()[words.offsets.to_numpy()], token_ids.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._memo.nbytes > _MEMO_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._memo = self._memo[: len(self._memo) // 2]
        # Hashing the batch and scanning the cache is cheaper than the reverse.
        positions = pc.index_in(self._memo["word"], words)
        hit_idx = positions.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(positions.is_valid())
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        is_plain = self._are_plain(words.take(miss_idx))
        plain_idx = miss_idx[is_plain]
        fallback_idx = miss_idx[~is_plain]
        new_ids = pa.concat_arrays(
            [
                self._encode_plain(words.take(plain_idx)),
                super().encode(words.take(fallback_idx)),
            ]
        )
        new_entries = pa.table(
            {"word": words.take(np.append(plain_idx, fallback_idx)), "ids": new_ids}
        )
        self._memo = pa.concat_tables([self._memo, new_entries])
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_idx, plain_idx, fallback_idx]))
        )

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain = pc.and_not(
                is_plain, pc.match_substring(words, added_token.content)
            )
        return is_plain.to_numpy(zero_copy_only=False)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode space-joined batches of words directly with the BPE model, then split the ids at end-of-word tokens."""
        pretokenized = pc.replace_substring_regex(
            pc.utf8_lower(words), f"({_PUNCTUATION_PATTERN})$", r" \1"
        )
        chunks = [np.empty(0, np.uint32)]
        for start, end in slice_bounds(pretokenized, _BYTES_PER_CALL):
            (encoding,) = self._bare.encode_batch_fast(
                [" ".join(pretokenized[start:end].to_pylist())]
            )
            chunks.append(np.array(encoding.ids, np.uint32))
        token_ids = np.concatenate(chunks)
        n_pretokens = 1 + pc.count_substring(pretokenized, " ").to_numpy()
        return list_array(
            np.append(0, np.flatnonzero(self._ends_word[token_ids]) + 1)[
                lengths_to_offsets(n_pretokens)
            ],
            token_ids,
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return a cached encoder, reused across all tasks on a worker."""
    return (WordEncoder if is_word_end_bpe(json.loads(definition)) else Encoder)(
        definition
    )


def release_encoder() -> None:
    """Clear the cached encoder and release unused Arrow memory once the worker has finished encoding."""
    encoder_for.cache_clear()
    pa.default_memory_pool().release_unused()
