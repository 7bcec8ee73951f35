"""PII detection tests. All names, numbers, addresses and credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.compare import row_counter
from tests.llm.corpora import documents, generate_text, read_table_rows
from tidemark.llm.crf import Crf
from tidemark.llm.jobs import personal_data
from tidemark.llm.pii import detect_pii, pattern_spans, train_tagger
from tidemark.llm.pii_examples import (
    LABELLED_SCHEMA,
    generate_example_rows,
    create_labelled_examples,
)


def plain_spans(text):
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_card(match):
        luhn_digits = [
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(create_labelled_examples(spark))


def test_pattern_spans_match_reference_implementation():
    rng = random.Random(0)
    fragments = [
        *"@@..+- (a😀",
        "b.c",
        "1",
        "0025",
        "256",
        "1.2.",
        "4111",
        "1111",
        "4111 1111 1111 1111",
        "+49 ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(20_000)
    ]
    expected = list(map(plain_spans, texts))
    assert (
        list(map(pattern_spans, texts)) == expected
        and len({span[0] for spans in expected for span in spans}) == 4
    )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    crf = Crf(np.empty(0), rng.normal(size=(3, 3)))
    lengths = rng.integers(1, 7, 60)
    emissions = rng.normal(size=(lengths.sum(), 3))
    emissions[:, 0] += rng.choice([0, 2, 9], len(emissions))

    def find_best_path(sequence):
        def score_path(path):
            return sequence[range(len(sequence)), path].sum() + sum(
                crf.transitions[step] for step in pairwise([0, *path, 0])
            )

        return max(product(range(3), repeat=len(sequence)), key=score_path)

    expected = [
        label
        for sequence in np.split(emissions, np.cumsum(lengths)[:-1])
        for label in find_best_path(sequence)
    ]
    assert crf.viterbi(emissions, lengths).tolist() == expected
    assert (
        crf.decode(
            emissions, np.arange(len(emissions)), np.repeat(np.arange(60), lengths)
        ).tolist()
        == expected
    )


def test_held_out_accuracy(tagger):
    texts, expected = zip(*generate_example_rows(600, seed=1))
    assert sum(
        predicted == labelled
        for predicted, labelled in zip(tagger.spans(texts), expected)
    ) >= 0.95 * len(texts)


def test_tagger_detects_pii_missed_by_patterns_without_false_positives(spark, tagger):
    cases = {
        "Please ask Dr. Élodie Quorn about it.": [("name", "Élodie Quorn", False)],
        "😀 She moved to 48 Larkspur Avenue last year.": [
            ("address", "48 Larkspur Avenue", False)
        ],
        "Write to quorn [at] example [dot] org today": [
            ("mailbox", "quorn [at] example [dot] org", False)
        ],
        "Try (202) 555-0143 or +1 202 555 0188.": [
            ("phone", "+1 202 555 0188", True),
            ("telephone", "(202) 555-0143", False),
        ],
        "Mail jo@example.com from 192.0.2.7": [
            ("email", "jo@example.com", True),
            ("ip", "192.0.2.7", True),
        ],
        "On 2021-03-04 at 10:15:00, New York sold 1,250,000 copies of version 3.2.11 for $19.99.": [],
    }
    for row in detect_pii(documents(spark, enumerate(cases)), tagger).collect():
        assert [
            (kind, row.text[start:end], by_pattern)
            for kind, start, end, by_pattern in row.spans
        ] == cases[row.text]


def test_edge_case_rows(spark, tagger):
    long_texts = [
        f"{prefix} a@b.c"
        for prefix in (
            generate_text(0, 200_000),
            "1" * 300_000,
            "a" * 300_000,
            "a@" * 20_000,
        )
    ]
    rows = [
        (None, "a@b.c"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a@b.c"),
        (4, "a@b.c"),
        *enumerate(long_texts, 5),
    ]
    docs = documents(spark, rows)
    result_df = detect_pii(docs, tagger)
    matches_df = result_df.selectExpr(
        "doc_id", "inline(filter(spans, s -> s.by_pattern))"
    ).drop("by_pattern")
    assert row_counter(matches_df) == Counter(
        (n, "email", len(text) - 5, len(text))
        for n, text in rows
        if "@" in (text or "")
    )
    assert (
        result_df.columns == docs.columns
        and result_df.filter("size(spans) = 0").count() == 3
    )
    assert detect_pii(docs.limit(0), tagger).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("no spans", [None, (None, 0, 2)])]]
)
def test_tagger_without_training_examples_returns_no_spans(spark, rows):
    assert train_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA)).spans(
        ["Dr. Ada Quorn", ""]
    ) == [[], []]


def test_job_matches_reference_spans(spark, data_dir):
    texts = dict(read_table_rows(spark, data_dir, "documents", "doc_id", "text"))
    result_df = personal_data(spark, data_dir)
    for row in result_df.collect():
        text = texts.pop(row.doc_id)
        spans = plain_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert re.search("[0-9]", text) or not row.spans
    assert not texts
