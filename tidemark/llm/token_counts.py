"""Count tokens exactly without materializing them, by compiling the tokenizer into a counting transducer."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.batches import make_text_udf, coalesce_text
from tidemark.llm.bpe_automaton import TokenAutomaton
from tidemark.llm.tokenizing import is_word_end_bpe, broadcast_tokenizer
from tidemark.llm.transducer import CHUNK_LENGTH, _prefix_compose

_SLICE_BYTES = 2 * 1024 * 1024


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column matching the `tokenizers` library's count for the full text, without added special tokens.

    The file must define a word-end BPE tokenizer. A special token that appears in the text counts as
    one token. No shuffle is required.

    Null and empty texts have 0 tokens, and texts are never truncated. Rows are counted independently,
    including duplicates. An existing `n_tokens` column is replaced, and other columns are preserved.
    Empty input produces empty output.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    if not is_word_end_bpe(json.loads(definition.value)):
        raise ValueError(
            f"{tokenizer_path} is not a lower-casing byte-level BPE with marked word ends"
        )

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_get_token_counter(definition.value).count(texts.to_pylist()))

    count_udf = make_text_udf(docs.sparkSession, count, "BIGINT", _SLICE_BYTES)
    return docs.withColumn("n_tokens", count_udf(coalesce_text(text_col)))


class TokenCounter:
    """A tokenizer compiled into a counting transducer. To bound memory, it resets after exceeding `max_transitions`."""

    def __init__(self, definition: str, max_transitions: int = 600_000) -> None:
        self._automaton = TokenAutomaton(definition)
        self._max_transitions = max_transitions
        self._machine = _prefix_compose(self._automaton.start, self._automaton.step)

    def count(self, texts: list[str], chunk_length: int = CHUNK_LENGTH) -> np.ndarray:
        if self._machine.n_transitions > self._max_transitions:
            self._automaton.forget()
            self._machine = _prefix_compose(self._automaton.start, self._automaton.step)
        return self._machine.totals(
            [self._automaton.prepare(text) for text in texts], chunk_length
        )


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    """Return a cached counter, reused across all tasks on a worker."""
    return TokenCounter(definition)
