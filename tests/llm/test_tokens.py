"""Verify token counts and token files against the `tokenizers` library."""

import json
import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.compare import row_counter
from tests.llm.corpora import documents, generate_text, read_table_rows
from tidemark.llm import jobs, vbyte
from tidemark.llm.token_counts import TokenCounter, count_tokens
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokenizing import WordEncoder, resolve_tokenizer_path
from tidemark.llm.transducer import _prefix_compose

EDGE_CASE_FRAGMENTS = [
    *"'slvedT1!. \n\x00\x1c\x85\xa0İßΣſ½é中😀",
    *[
        "re",
        "aa",
        "é",
        "̸",
        "가",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]
EDGE_CASE_ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "twice"),
    (4, "twice"),
    (5, generate_text(0, 150_000)),
]


@cache
def library(name=jobs.TOKENIZER_FILE):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(text, name=jobs.TOKENIZER_FILE):
    return library(name).encode(text or "", add_special_tokens=False).ids


@cache
def counter():
    return TokenCounter(library().to_str())


def generate_edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 40)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("chunk_length", [1, 2, 5, 127])
def test_counts_are_independent_of_chunk_boundaries(chunk_length):
    texts = [
        *generate_edge_case_texts(2000),
        "b" + "a" * 999,
        "ha" * 500 + "h",
        "x" + "!" * 777,
    ]
    assert counter().count(texts, chunk_length).tolist() == [
        len(reference_token_ids(text)) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_counts_match_reference_for_arbitrary_unicode(texts):
    assert counter().count(texts, 7).tolist() == [
        len(reference_token_ids(text)) for text in texts
    ]


def test_counts_match_reference_for_concatenated_subwords():
    rng = random.Random(0)
    subwords = sorted(token.removesuffix("</w>") for token in library().get_vocab())
    texts = ["".join(rng.choices(subwords, k=3)) for _ in range(5000)]
    small_cache_counter = TokenCounter(library().to_str(), max_transitions=100)
    assert [
        *small_cache_counter.count(texts[:2500]),
        *small_cache_counter.count(texts[2500:]),
    ] == [len(reference_token_ids(text)) for text in texts]


def test_state_maps_compose_when_states_never_converge():
    mod3_transducer = _prefix_compose(
        0, lambda state, char: (0, 0) if char == " " else ((state + 1) % 3, state // 2)
    )
    assert mod3_transducer.totals(
        ["x" * 1000, "", "xx xxx"], chunk_length=4
    ).tolist() == [333, 0, 1]


def test_count_tokens_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    counts_df = count_tokens(docs, resolve_tokenizer_path(jobs.TOKENIZER_FILE))
    assert row_counter(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, len(reference_token_ids(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        counts_df.columns == docs.columns
        and count_tokens(
            docs.limit(0), resolve_tokenizer_path(jobs.TOKENIZER_FILE)
        ).isEmpty()
    )


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"))


def test_token_counts_job_matches_reference(spark, data_dir):
    rows = read_table_rows(spark, data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(reference_token_ids(text)),
            len(reference_token_ids(text)) > 2048,
        )
        for doc_id, text in rows
    ]
    assert row_counter(jobs.token_counts(spark, data_dir)) == Counter(expected)


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_vbyte_round_trip(values):
    control, data = vbyte.encode(np.array(values, np.uint32))
    assert len(data) == sum(max(1, (value.bit_length() + 7) // 8) for value in values)
    assert vbyte.decode(control, data, len(values)).tolist() == values


def test_vbyte_packs_four_lengths_per_control_byte():
    control, data = vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00, 0], list(range(1, 12)))


def test_word_encoder_fast_path_matches_reference():
    tokenizer = Tokenizer.from_str(library().to_str())
    templates = ["_", "_Ab", "_b.", "_?", "_,,", "_'s", "a_", "a!_$"]
    tokenizer.add_special_tokens(["xA", "!#"])
    texts = [
        template.replace("_", chr(code_point))
        for code_point in range(0x250)
        for template in templates
    ]
    expected = [tokenizer.encode(text).ids for text in texts]
    assert (
        WordEncoder(tokenizer.to_str()).encode(pa.array(texts)).to_pylist() == expected
    )


def test_word_encoder_handles_cache_overflow(monkeypatch):
    monkeypatch.setattr("tidemark.llm.tokenizing._MEMO_BYTES", 5000)
    encoder = WordEncoder(library().to_str())
    texts = pa.array(generate_edge_case_texts(1000))
    encoded = [
        ids
        for start in range(0, 1000, 100)
        for ids in encoder.encode(texts[start : start + 100]).to_pylist()
    ]
    assert encoded == [reference_token_ids(text) for text in texts.to_pylist()]


@pytest.mark.parametrize(
    ("name", "end"), [(jobs.TOKENIZER_FILE, [2]), ("byte_bpe_50k.json", [])]
)
def test_token_files_round_trip_edge_case_rows_in_order(spark, tmp_path, name, end):
    session = spark.newSession()
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts(300), 10)]
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        documents(session, rows),
        f"{tmp_path}/a b",
        resolve_tokenizer_path(name),
        end_id=end[0] if end else None,
    )
    stored = (
        read_token_files(spark, f"{tmp_path}/a b").orderBy("start", "doc_id").collect()
    )
    expected = [reference_token_ids(text, name) + end for _, text in rows]
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(map(len, expected))
    )

    manifest = json.loads(Path(tmp_path, "a b/manifest.json").read_text())
    frequencies = Counter(sum(expected, []))
    assert manifest["ids_by_rank"] == sorted(
        frequencies, key=lambda token: (-frequencies[token], token)
    )
    assert len(manifest["shards"]) > 1


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_files_without_tokens(spark, tmp_path, rows):
    write_token_files(
        documents(spark, rows),
        f"{tmp_path}/out",
        resolve_tokenizer_path(jobs.TOKENIZER_FILE),
    )
    assert row_counter(
        read_token_files(spark, f"{tmp_path}/out"), "n_tokens"
    ) == Counter([(0,)] * len(rows))
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows),
            f"{tmp_path}/out",
            resolve_tokenizer_path(jobs.TOKENIZER_FILE),
        )


@pytest.mark.parametrize(
    "damage", [lambda content: content[:-1] + b"\xff", lambda content: content[:10]]
)
def test_rejects_corrupt_token_file(spark, tmp_path, damage):
    write_token_files(
        documents(spark, [(1, "some words")]),
        f"{tmp_path}/out",
        resolve_tokenizer_path(jobs.TOKENIZER_FILE),
    )
    # Simulate a corrupt shard.
    (shard,) = tmp_path.glob("out/*.tokens")
    shard.write_bytes(damage(shard.read_bytes()))
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, f"{tmp_path}/out").collect()


def test_export_job_matches_reference(spark, data_dir):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_table_rows(spark, data_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert row_counter(jobs.token_files(spark, data_dir)) == Counter(expected)
