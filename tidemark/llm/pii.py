"""PII detection using regular expressions for formats that can be validated and a word-shape CRF for the rest."""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least
from tidemark.llm.batches import is_group_start, make_text_udf, coalesce_text
from tidemark.llm.crf import Crf, fit_crf
from tidemark.llm.word_shapes import N_FEATURES, ShapedTokens

Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_SPANS_SQL_TYPE = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, by_pattern: BOOLEAN>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)

# Anchor emails at the @ and IPs at the first digit of a number so that long character runs are scanned only once.
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LUHN_DOUBLED = str.maketrans("0123456789", "0246813579")


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger with BIO labels: `2i + 1` begins a span of `kinds[i]` and `2i + 2` continues it."""

    kinds: tuple[str, ...]
    crf: Crf

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, ordered by position."""
        tokens = ShapedTokens(texts)
        labels = self.crf.decode(
            self.crf.emissions(tokens.features), tokens.rows, tokens.owners
        )
        tagged_indices = np.flatnonzero(labels)
        kind_ids = (labels[tagged_indices] - 1) // 2
        text_indices = tokens.owners[tagged_indices]
        is_span_start = is_group_start(
            tagged_indices - np.arange(len(tagged_indices)), kind_ids, text_indices
        ) | (labels[tagged_indices] % 2 == 1)
        starts = tokens.starts[tagged_indices[is_span_start]]
        ends = tokens.ends[tagged_indices[np.roll(is_span_start, -1)]]
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for text_idx, kind_id, start, end in zip(
            text_indices[is_span_start],
            kind_ids[is_span_start],
            starts.tolist(),
            ends.tolist(),
        ):
            spans_by_text[text_idx].append((self.kinds[kind_id], start, end))
        return spans_by_text


def train_tagger(labelled_df: DataFrame, max_examples: int = 5000) -> Tagger:
    """Train a tagger on short texts, given rows of `text` and `spans` (kind, start, end) as in `pii_examples`.

    At most `max_examples` rows are sampled by hash and collected to the driver. A null `spans` means
    the text has no PII, and incomplete spans are ignored. If there are no spans at all, the tagger
    detects nothing.
    """
    require_at_least("max_examples", max_examples, 1)
    examples = labelled_df.select(coalesce_text("text").alias("text"), "spans")
    rows = examples.orderBy(F.xxhash64("text", "spans")).take(max_examples)
    raw_spans = [
        (text_idx, span.kind, span.start, span.end)
        for text_idx, row in enumerate(rows)
        for span in row.spans or ()
        if span
    ]
    spans = [span for span in raw_spans if None not in span]
    kinds = tuple(sorted({span[1] for span in spans}))
    tokens = ShapedTokens([row.text for row in rows])

    token_offsets = np.searchsorted(tokens.owners, np.arange(len(rows) + 1))
    labels = np.zeros(token_offsets[-1], np.int64)
    for text_idx, kind, start, end in spans:
        token_indices = np.arange(token_offsets[text_idx], token_offsets[text_idx + 1])
        overlapping_indices = token_indices[
            (tokens.ends[token_indices] > start) & (tokens.starts[token_indices] < end)
        ]
        labels[overlapping_indices] = 2 * kinds.index(kind) + 2
        labels[overlapping_indices[:1]] -= 1
    if not labels.any():
        return Tagger((), Crf(np.zeros((N_FEATURES, 1)), np.zeros((1, 1))))
    lengths = np.diff(np.unique(token_offsets))
    return Tagger(
        kinds,
        fit_crf(
            tokens.features[tokens.rows],
            labels,
            lengths,
            N_FEATURES,
            2 * len(kinds) + 1,
        ),
    )


def detect_pii(docs: DataFrame, tagger: Tagger, *, text_col: str = "text") -> DataFrame:
    """Add a `spans` column of detected PII: `kind`, `start` and exclusive `end` in code points, and `by_pattern`.

    Matches from `pattern_spans` come first, followed by tagger spans ordered by kind and start.
    Tagger spans that overlap a pattern match are dropped. No shuffle is required, and the broadcast
    model has a fixed size.

    Null and empty texts have no spans, and texts are never truncated. Each row is processed
    independently, including duplicates. An existing `spans` column is overwritten and other columns
    pass through unchanged. Empty input produces empty output.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_spans(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        may_match = pc.match_substring_regex(column, "[0-9@]").to_pylist()
        matched = [
            pattern_spans(text) if should_scan else []
            for text, should_scan in zip(texts, may_match)
        ]
        return pa.array(
            map(_merge_spans, matched, broadcast_tagger.value.spans(texts)),
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return docs.withColumn(
        "spans",
        make_text_udf(docs.sparkSession, detect_spans, _SPANS_SQL_TYPE)(
            coalesce_text(text_col)
        ),
    )


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, in `PATTERN_KINDS` order.

    IP octets must be at most 255. Card numbers must have 16 to 19 digits and a valid Luhn checksum.
    Phone numbers must start with + and have 8 to 15 digits. Substrings of an invalid match are not retried.
    """
    rules = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    numeric_spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in pattern.finditer(text)
        if is_valid(m[0])
    ]
    return [*_find_emails(text), *numeric_spans]


def _find_emails(text: str) -> Iterator[Span]:
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
            search_start = domain.end()


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = re.sub("[ -]", "", match)
    return (
        16 <= len(digits) <= 19
        and sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED))) % 10
        == 0
    )


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


def _merge_spans(
    matched: list[Span], tagged: list[Span]
) -> list[tuple[str, int, int, bool]]:
    intervals = sorted(span[1:] for span in matched)
    running_max_end = [0, *accumulate((end for _, end in intervals), max)]
    non_overlapping = [
        span
        for span in sorted(tagged)
        if running_max_end[bisect_left(intervals, (span[2],))] <= span[1]
    ]
    return [(*span, True) for span in matched] + [
        (*span, False) for span in non_overlapping
    ]
