"""Word-shape features: the casing, digit and symbol patterns of a token and its context window."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd

from tidemark.llm.characters import (
    DIGIT,
    LETTER,
    LOWER,
    SYMBOL,
    UPPER,
    CodePointBatch,
    SpanHasher,
    find_runs,
    mix64,
    hash_words,
)

# Words that indicate nearby PII. The model treats words in the same group as interchangeable.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof madam herr frau monsieur madame mme señor señora",
    "naming": "name named dear regards sincerely signed patient contact",
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu gov",
    "road": "street avenue road lane boulevard drive ave blvd rd",
    "secret": "token password passwd secret key apikey bearer",
    "phone": "phone tel telephone mobile fax call",
    "account": "card account iban visa",
    "identity": "ssn passport",
    "catalogue": "isbn commit checksum version order",
}

# Shapes 1 to 127 are the code points of ASCII symbols, and 0 is padding at text boundaries.
_OTHER, _SMALL, _TITLE, _INITIAL, _CAPITALS, _CAMEL, _CODE = range(128, 135)
_CODE_LENGTHS = (5, 8, 16, 24)
_NUMBER = _CODE + len(_CODE_LENGTHS)
_MAX_DIGITS = 20

# A token's signature packs its cue group (4 bits), a leading-space flag (1 bit) and its shape (8 bits).
_LOOK_BITS, _SHAPE_BITS, _REACH = 13, 9, 2
_FEATURE_BITS = 16
N_FEATURES = 1 << _FEATURE_BITS


class ShapedTokens:
    """The tokens (alphanumeric runs and single symbols) of a batch of texts, with their shape features.

    Token `i` spans `[starts[i], ends[i])` in text `owners[i]` and has the feature indices
    `features[rows[i]]`. Tokens whose context windows have the same signatures share a feature row.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        characters = CodePointBatch(texts)
        classes = characters.classes()
        is_alnum = (classes & (LETTER | DIGIT)) != 0
        starts, ends = find_runs(
            np.where(is_alnum, np.uint8(LOWER), classes), alone=classes == SYMBOL
        )
        self.owners = characters.owners(starts)
        self.starts, self.ends = (
            starts - characters.bounds[self.owners],
            ends - characters.bounds[self.owners],
        )

        follows_space = starts != np.append(-1, ends[:-1])[: len(starts)]
        cue_hashes, cue_groups = _build_cue_table()
        cues = cue_groups[
            cue_hashes.get_indexer(SpanHasher(characters.folded())(starts, ends))
        ]
        positions = np.arange(len(starts)) + _REACH * (self.owners + 1)
        signatures = np.zeros(len(starts) + _REACH * (len(texts) + 1), np.int64)
        signatures[positions] = (
            cues << _SHAPE_BITS
            | follows_space << 8
            | _classify_shapes(characters.codes, classes, starts, ends)
        )

        contexts = np.zeros(len(starts), np.int64)
        for offset in range(-_REACH, _REACH):
            contexts = contexts << _LOOK_BITS | signatures[positions + offset]
        self.rows, unique_contexts = pd.factorize(
            pd.factorize(contexts)[0] << _LOOK_BITS | signatures[positions + _REACH]
        )
        example_positions = np.zeros(len(unique_contexts), np.int64)
        example_positions[self.rows] = positions
        self.features = _hash_features(
            [
                signatures[example_positions + offset]
                for offset in range(-_REACH, _REACH + 1)
            ]
        )


def _classify_shapes(
    code_points: np.ndarray, classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # Tokens are separated only by whitespace, whose class is zero and does not affect the bitwise OR.
    class_mask = np.bitwise_or.reduceat(classes, starts)
    first_class = classes[starts]
    length = ends - starts
    shapes = np.full(len(starts), _SMALL)
    non_lowercase = np.flatnonzero(class_mask != LOWER)
    class_mask = class_mask[non_lowercase]
    first_class = first_class[non_lowercase]
    length = length[non_lowercase]
    cases = [
        (
            class_mask > (LETTER | DIGIT),
            np.minimum(code_points[starts[non_lowercase]], _OTHER),
        ),
        (class_mask == DIGIT, _NUMBER + np.minimum(length, _MAX_DIGITS)),
        (
            class_mask > DIGIT,
            _CODE + np.searchsorted(_CODE_LENGTHS, length, side="right"),
        ),
        (class_mask == UPPER, np.where(length == 1, _INITIAL, _CAPITALS)),
        (first_class == UPPER, _TITLE),
    ]
    shapes[non_lowercase] = np.select(*zip(*cases), default=_CAMEL)
    return shapes


def _hash_features(window: list[np.ndarray]) -> np.ndarray:
    """Hash each shape and cue in the context window, both alone and crossed with the center token's shape."""
    shapes = [sig % (1 << _SHAPE_BITS) for sig in window]
    cues = [sig >> _SHAPE_BITS for sig in window]
    feature_crosses = [
        feature << _SHAPE_BITS | shapes[_REACH] for feature in (*shapes, *cues)
    ]
    values = np.stack(
        [np.zeros_like(window[0]), *shapes, *cues, *feature_crosses], axis=1
    )
    feature_keys = (values << 8 | np.arange(values.shape[1])).view(np.uint64)
    return (mix64(feature_keys) >> (64 - _FEATURE_BITS)).view(np.int64)


@cache
def _build_cue_table() -> tuple[pd.Index, np.ndarray]:
    """Return the cue word hashes and their 1-based group ids, with a trailing 0 for all other words."""
    words, groups = zip(
        *(
            (word, group)
            for group, line in enumerate(CUE_WORDS.values(), 1)
            for word in line.split()
        )
    )
    return pd.Index(hash_words(words)), np.append(groups, 0)
