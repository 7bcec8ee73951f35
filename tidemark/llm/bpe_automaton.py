"""A finite-state machine that counts the tokens of a BPE tokenizer with end-of-word markers.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is. The valid
tokenizations are therefore the paths of an automaton that tracks only the last token, and exactly
one path matches a given word. The automaton is determinized by following all paths byte by byte:
a state is the set of partial tokens, each with the number of preceding tokens, relative to the count
emitted so far. Each transition emits the change in token count, assuming the word ends there.
"""

from __future__ import annotations

import json
import re
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from functools import reduce
from operator import or_

from tokenizers import Tokenizer, normalizers

from tidemark.llm.tokenizing import CONTRACTIONS, is_word_end_bpe

_GAP, _LETTERS, _DIGIT, _MARKS = range(4)
_CONTRACTION_PREFIXES = {
    word[:end] for word in CONTRACTIONS for end in range(1, len(word))
}

# Tokens are represented with one character per byte. This offset is added to the last byte of a word.
_WORD_END = 256
# Bytes that byte-level vocabularies map to themselves. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Flattened pairs of (path ID, number of tokens before the path's partial token minus the count emitted).
Paths = tuple[int, ...]


class MergeRules:
    """Token adjacency rules derived from BPE merges. Token IDs are in lexicographic order; token sets are bitmasks."""

    def __init__(self, model: dict) -> None:
        nonprintable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        byte_decoder = dict(enumerate(nonprintable_bytes, 256))
        suffix = model["end_of_word_suffix"]

        def decode(token: str) -> str:
            decoded = token.removesuffix(suffix).translate(byte_decoder)
            return (
                decoded[:-1] + chr(ord(decoded[-1]) + _WORD_END)
                if token.endswith(suffix)
                else decoded
            )

        merges = [
            tuple(map(decode, merge.split(" ") if isinstance(merge, str) else merge))
            for merge in model["merges"]
        ]
        self.spellings = sorted(
            {*map(chr, range(2 * _WORD_END)), *(left + right for left, right in merges)}
        )
        vocab = {token: token_id for token_id, token in enumerate(self.spellings)}
        self._made_by: dict[int, tuple[int, int]] = {}
        self._grown_to = defaultdict(list)
        self._partners = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            is_defined = [
                len(token) == 1 or vocab.get(token) in self._made_by
                for token in (left, right, left + right)
            ]
            if is_defined != [True, True, False]:
                raise ValueError(
                    "every merge must join two earlier tokens into a new one"
                )
            self._made_by[vocab[left + right]] = rank, vocab[right]
            self._grown_to[vocab[left]].append((rank, vocab[left + right]))
            self._partners[vocab[left], right[0]].append((rank, vocab[right]))
        self._n_merges = len(merges)
        self._exposed: dict[int, int] = {}

    def starting_with(self, prefix: str) -> tuple[int, int]:
        """Return the half-open ID range of the tokens that start with `prefix`."""
        return bisect_left(self.spellings, prefix), bisect_left(
            self.spellings, prefix + chr(2 * _WORD_END)
        )

    def followers(self, token_id: int | None, symbol: str) -> int:
        """Return a bitmask over the range `starting_with(symbol)` of the tokens that may follow `token_id`.

        While the token is being built, each of its right-hand parts is at the boundary until it is merged.
        A lower-ranked merge of that part with the start of the next token would take priority, ruling out the pair.
        """
        start, end = self.starting_with(symbol)
        allowed_mask = (1 << (end - start)) - 1
        rank_limit = self._n_merges
        while token_id is not None:
            for rank, right_id in self._partners.get((token_id, symbol), ()):
                if rank >= rank_limit:
                    break
                if rank not in self._exposed:
                    self._exposed[rank] = self._led_by(right_id, rank, start)
                allowed_mask &= ~self._exposed[rank]
            rank_limit, token_id = self._made_by.get(token_id, (0, None))
        return allowed_mask

    def _led_by(self, token_id: int, rank: int, start: int) -> int:
        """Return a bitmask of the tokens whose leftmost part is `token_id` when the merge at `rank` is reached."""
        masks = (
            self._led_by(merged_id, rank, start)
            for r, merged_id in self._grown_to.get(token_id, ())
            if r >= rank
        )
        return reduce(or_, masks, 1 << (token_id - start))


class TokenAutomaton:
    """Provide `start` and `step` for `transducer._prefix_compose` to count tokens in text preprocessed by `prepare`.

    A state holds the current word's character class, any pending contraction prefix, and the active paths.
    """

    start = (_GAP, "")

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        if not is_word_end_bpe(config):
            raise ValueError(
                "only lower-casing byte-level BPE with marked word ends can be compiled"
            )
        self._rules = MergeRules(config["model"])
        # Delegate casing and character classes to `tokenizers`, since they depend on its Unicode version.
        base_tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**config["model"], "merges": []}})
        )
        self._normalizer = base_tokenizer.normalizer
        self._splitter = base_tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.forget()

    def forget(self) -> None:
        """Clear the character, path and transition caches. This invalidates previously returned states."""
        self._readings: dict[str, list[tuple[str, int]]] = {}
        # Path 0 starts a word, path ~t has just completed token t, and all other paths are inside a token.
        self._unfinished: list[tuple[str, int] | None] = [None]
        self._path_numbers: dict[tuple[str, int], int] = {}
        self._moves: dict[int, tuple[int, int, bool]] = {}

    def prepare(self, text: str) -> str:
        """Replace each special token with a standalone digit, which also counts as one token, and normalize to NFC."""
        text = self._special.sub(" 0 ", text)
        return (
            text
            if unicodedata.is_normalized("NFC", text)
            else normalizers.NFC().normalize_str(text)
        )

    def step(self, state: tuple, character: str) -> tuple[tuple, int]:
        if character not in self._readings:
            self._readings[character] = [
                (c, self._kind(c)) for c in self._normalizer.normalize_str(character)
            ]
        total = 0
        for normalized_char, char_class in self._readings[character]:
            state, count = self._read(state, normalized_char, char_class)
            total += count
        return state, total

    def _kind(self, character: str) -> int:
        for prefix, expected_words, char_class in (
            ("", 0, _GAP),
            ("a", 1, _LETTERS),
            ("!", 1, _MARKS),
        ):
            if (
                len(self._splitter.pre_tokenize_str(prefix + character))
                == expected_words
            ):
                return char_class
        return _DIGIT

    def _read(self, state: tuple, character: str, char_class: int) -> tuple[tuple, int]:
        if char_class == _GAP:
            return self.start, 0
        contraction = state[1] + character if state[1] else ""
        if contraction in CONTRACTIONS:
            return self.start, self._count(contraction) - self._count(
                "'"
            ) - self._count(contraction[1:-1])
        same_word = char_class == state[0]
        paths, count = self._spell(state[2:] if same_word else (0, 0), character)
        if char_class == _DIGIT:
            return self.start, count
        if character == "'" and not same_word:
            contraction = character
        return (
            char_class,
            contraction if contraction in _CONTRACTION_PREFIXES else "",
            *paths,
        ), count

    def _count(self, word: str) -> int:
        return self._spell((0, 0), word)[1]

    def _spell(self, paths: Paths, text: str) -> tuple[Paths, int]:
        count = 0
        for byte in text.encode():
            next_paths = []
            for path, n_tokens in zip(paths[::2], paths[1::2]):
                partial_path, completed_path, ends_word = self._moves.get(
                    path << 8 | byte
                ) or self._move(path, byte)
                if partial_path:
                    next_paths += partial_path, n_tokens
                if completed_path:
                    next_paths += completed_path, n_tokens + 1
                if ends_word:
                    count = n_tokens + 1
            paths = next_paths
        paths = list(paths)
        paths[1::2] = [n_tokens - count for n_tokens in paths[1::2]]
        return tuple(paths), count

    def _move(self, path: int, byte: int) -> tuple[int, int, bool]:
        """Compute and cache the transition on `byte`: (partial token path or 0, completed path or 0, can end word)."""
        prefix, candidates = self._narrow(path, chr(byte))
        partial_path = completed_path = 0
        if (
            candidates & 1
            and self._rules.spellings[token_id := self._rules.starting_with(prefix)[0]]
            == prefix
        ):
            completed_path = ~token_id
            candidates = candidates - 1
        if candidates:
            partial_path = self._path_numbers.setdefault(
                partial_token := (prefix, candidates), len(self._unfinished)
            )
            if partial_path == len(self._unfinished):
                self._unfinished.append(partial_token)
        transition = self._moves[path << 8 | byte] = (
            partial_path,
            completed_path,
            self._narrow(path, chr(byte + _WORD_END))[1] != 0,
        )
        return transition

    def _narrow(self, path: int, symbol: str) -> tuple[str, int]:
        """Return the path's token prefix extended by `symbol`, and a bitmask of the remaining candidate tokens."""
        if path <= 0:
            return symbol, self._rules.followers(~path if path else None, symbol)
        prefix, candidates = self._unfinished[path]
        start, end = self._rules.starting_with(prefix + symbol)
        shift = start - bisect_left(self._rules.spellings, prefix)
        return prefix + symbol, (candidates >> shift) & ((1 << (end - start)) - 1)
