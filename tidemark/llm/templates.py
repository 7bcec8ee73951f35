"""Normalize texts into templates: case-folded words, with numbers, names and units replaced by typed placeholders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from tidemark.llm.characters import (
    DIGIT,
    IDEOGRAPH,
    LOWER,
    SYMBOL,
    UPPER,
    CodePointBatch,
    SpanHasher,
    find_runs,
    hash_words,
)

NUMBER, NAME, UNIT = 1, 2, 3
KIND_BITS = 3
_COMMON_ROLE = 4

# English lexicon: number words, units (only after a number), and common words that are not names even if capitalized.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
_UNIT_WORDS = """
    mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot feet ft yard mile
    mg g kg gram kilogram ounce oz pound lb ton tonne ml l liter litre gallon pint cup
    sec second min minute h hr hour day week month year mph kph degree percent dollar euro cent yen rupee
"""
_COMMON_WORDS = """
    a an the this that these those there each every all some no i you he she it we they his her its their our my
    if when while after before then so and but or because in on at for from of to with by as during
    what which who whom whose how why where is are was were do does did can will
    find calculate compute determine solve let suppose given assume
"""


class Tokens(NamedTuple):
    """The tokens of a batch of texts, as parallel arrays.

    Attributes:
        owners: Index of the text that contains each token.
        symbols: Value used for matching: the word hash, or the slot kind for a placeholder.
        fillings: Slot value, or 0 if the token is not a slot. It is a word hash with the slot kind in its `KIND_BITS`.
    """

    owners: np.ndarray
    symbols: np.ndarray
    fillings: np.ndarray


def build_token_views(texts: Sequence[str]) -> tuple[Tokens, Tokens]:
    """Tokenize texts into a literal view and a template view. Both ignore punctuation and whitespace.

    Names are detected by capitalization, so only the literal view is case-insensitive.
    Multi-word names and numbers, such as "Mary Ann" or "twenty-five", collapse into one slot.
    """
    characters = CodePointBatch(texts)
    code_points = characters.codes
    char_classes = characters.classes()
    run_classes = np.where(
        char_classes == UPPER, np.uint8(LOWER), char_classes & ~np.uint8(SYMBOL)
    )
    after_digit = np.flatnonzero(char_classes[:-2] == DIGIT) + 1
    run_classes[
        after_digit[
            np.isin(code_points[after_digit], list(b".,"))
            & (char_classes[after_digit + 1] == DIGIT)
        ]
    ] = DIGIT
    starts, ends = find_runs(run_classes, alone=char_classes == IDEOGRAPH)
    text_idx = characters.owners(starts)
    word_hashes = SpanHasher(characters.folded())(starts, ends)

    lexicon, roles, lemmas = _build_lexicon()
    lexicon_idx = lexicon.get_indexer(word_hashes)
    word_roles = roles[lexicon_idx]
    first_char_classes = char_classes[starts]
    kinds = np.zeros(len(word_hashes), np.uint64)
    kinds[
        (first_char_classes == UPPER)
        & (char_classes[ends - 1] == LOWER)
        & (word_roles != _COMMON_ROLE)
    ] = NAME
    kinds[(first_char_classes == DIGIT) | (word_roles == NUMBER)] = NUMBER
    kinds[1:][
        (word_roles[1:] == UNIT)
        & (kinds[:-1] == NUMBER)
        & (text_idx[1:] == text_idx[:-1])
    ] = UNIT

    slots = np.flatnonzero(kinds)
    symbols = word_hashes.copy()
    slot_values = np.zeros_like(word_hashes)
    keep_mask = np.ones(len(word_hashes), bool)
    symbols[slots] = kinds[slots]
    slot_values[slots] = (
        np.where(kinds[slots] == UNIT, lemmas[lexicon_idx[slots]], word_hashes[slots])
        << 2
        | kinds[slots]
    )
    left, right = slots[:-1], slots[1:]
    is_adjacent = (starts[right] == ends[left] + 1) & np.isin(
        code_points[ends[left]], list(b" -")
    )
    keep_mask[left[is_adjacent & (kinds[left] == kinds[right])]] = False
    return Tokens(text_idx, word_hashes, np.zeros_like(word_hashes)), Tokens(
        text_idx[keep_mask], symbols[keep_mask], slot_values[keep_mask]
    )


@cache
def _build_lexicon() -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the lexicon's word hashes, roles and lemma hashes. The last two end with a sentinel for unknown words."""
    entries = {word: (_COMMON_ROLE, word) for word in _COMMON_WORDS.split()}
    entries |= {word: (NUMBER, word) for word in _NUMBER_WORDS.split()}
    entries |= {
        form: (UNIT, word)
        for word in _UNIT_WORDS.split()
        for form in (word, word + "s")
    }
    roles, lemmas = zip(*entries.values(), (0, ""))
    return (
        pd.Index(hash_words(list(entries))),
        np.array(roles, np.uint8),
        hash_words(lemmas),
    )
