"""Exact byte pair encoding (BPE) in a single left-to-right pass.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is compatible,
meaning that re-encoding the pair on its own yields the same two pieces. The encoder greedily takes
the longest piece compatible with the previous one and backtracks to shorter pieces at dead ends.
See Berglund and van der Merwe, "Formalizing BPE Tokenization", NCMA 2023.
"""

from array import array
from collections.abc import Mapping
from itertools import pairwise
from math import inf

import ahocorasick

from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

_NONE = -1
_MAX_CACHED_PAIRS = 1 << 20


class BacktrackingEncoder:
    """BPE encoder equivalent to repeatedly merging the highest-scoring pair, leftmost first.

    Args:
        ids: Token ID of each piece. Every character of a piece must itself be a piece.
        scores: Merge score of each piece.
    """

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]) -> None:
        self._scores = scores
        # The last entry, at index _NONE, is an empty start-of-text sentinel.
        self._pieces = [""] * (max(ids.values()) + 2)
        self._next_shorter = [_NONE] * len(self._pieces)
        # The automaton scans in reverse so that matches reported together share a start position.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, token in ids.items():
            prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
            self._pieces[token] = piece
            self._next_shorter[token] = next(
                (ids[p] for p in prefixes if p in ids), _NONE
            )
            self._automaton.add_word(piece[::-1], token)
        self._automaton.make_automaton()
        self._lengths = list(map(len, self._pieces))
        self._fits: dict[int, bool] = {}

    def encode(self, text: str) -> list[int]:
        """Encode non-empty text as token IDs. Every character must be in the vocabulary."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        cache_get = self._fits.get
        stride = len(lengths)
        # Positions index the reversed text. The longest match at each one is reported first.
        longest_matches = array("i")
        for position, token in self._automaton.iter(text[::-1]):
            if position == len(longest_matches):
                longest_matches.append(token)

        failed_bitset = bytearray(len(text) // 8 + 2)
        tokens, position = [_NONE], len(text) - 1
        token = longest_matches[position]
        while True:
            next_position = position - lengths[token]
            if not failed_bitset[next_position >> 3] >> (next_position & 7) & 1:
                is_valid = cache_get(tokens[-1] * stride + token)
                if is_valid or (
                    is_valid is None and self._check_fit(tokens[-1], token)
                ):
                    tokens.append(token)
                    if next_position < 0:
                        return tokens[1:]
                    position = next_position
                    token = longest_matches[next_position]
                    continue
            while (token := next_shorter[token]) == _NONE:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position += lengths[token]

    def _check_fit(self, left: int, right: int) -> bool:
        """Check whether two adjacent tokens are compatible and cache the result."""
        if len(self._fits) >= _MAX_CACHED_PAIRS:
            self._fits.clear()
        pair = [piece for piece in (self._pieces[left], self._pieces[right]) if piece]
        is_valid = self._fits[left * len(self._pieces) + right] = (
            self._merge("".join(pair)) == pair
        )
        return is_valid

    def _merge(self, text: str) -> list[str]:
        get_score, parts = self._scores.get, list(text)
        scores = [get_score(left + right, -inf) for left, right in pairwise(parts)]
        while scores and (best_score := max(scores)) > -inf:
            index = scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del scores[index]
            if index > 0:
                scores[index - 1] = get_score(parts[index - 1] + parts[index], -inf)
            if index < len(scores):
                scores[index] = get_score(parts[index] + parts[index + 1], -inf)
        return parts
