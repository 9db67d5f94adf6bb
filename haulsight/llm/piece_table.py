"""Byte-pair encoding (BPE) by dynamic programming over the last piece of every prefix.

A sequence of pieces is the encoding of its text if and only if every adjacent pair re-encodes to
itself. So among the pieces that end at a given position, only one is compatible with the last
piece of the preceding prefix. An Aho-Corasick automaton finds those candidates, a single pass
fills the table, and backtracking recovers the ids without running merges on the text.
"""

import math
import re
from array import array
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import ahocorasick

SPACE_MARKER = "▁"
# Approximate memory limit for the word and pair caches, and the minimum size of one entry.
MAX_CACHE_BYTES = 128 << 20
CACHE_ENTRY_BYTES = 150
NO_MERGE_SCORE = -math.inf
# Table sentinel: the prefix is empty or ends in a character encoded with byte fallback.
NO_PIECE = -1


@dataclass(frozen=True)
class Vocabulary:
    """The parts of a SentencePiece BPE model needed for encoding and decoding."""

    pieces: dict[int, str]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    start_id: int
    end_id: int


def build_pretokenizer_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex that splits text before runs of spaces and around runs of letters.

    No piece can span these boundaries. Letters are the characters transitively connected to "e" by
    co-occurrence in a piece.
    """
    letters, remaining = {"e"}, [set(piece) - {SPACE_MARKER} for piece in pieces]
    while connected := [characters for characters in remaining if characters & letters]:
        remaining = [characters for characters in remaining if not characters & letters]
        letters.update(*connected)
    char_class = re.escape("".join(sorted(letters)))
    return re.compile(f" *+(?:[{char_class}]+|[^ {char_class}]+)| +")


class MemoCache(dict):
    """A dictionary that computes and caches the values of missing keys."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key: Hashable):
        self[key] = value = self.compute(key)
        return value


class PieceEncoder:
    """A word-by-word BPE encoder with memory-bounded caches of words and piece pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._words_in = build_pretokenizer_pattern(vocabulary.scores).findall
        self._history = cache(self._merge_history)
        self._word_ids = MemoCache(self._encode_word)
        self._memos = [self._word_ids]
        self._memo_bytes = 0
        self._automaton = ahocorasick.Automaton()
        for piece_id, piece in vocabulary.pieces.items():
            self._memos.append(
                can_follow := MemoCache(partial(self._stay_apart, right_id=piece_id))
            )
            self._automaton.add_word(piece, (piece_id, len(piece), can_follow))
        self._automaton.make_automaton()

    def encode(self, text: str) -> bytes:
        """Return the token ids of `text`, packed as 32-bit integers."""
        if self._memo_bytes > MAX_CACHE_BYTES:
            self._forget()
        words = self._words_in(" " + text.replace(SPACE_MARKER, " ")) if text else ()
        return b"".join(map(self._word_ids.__getitem__, words))

    def close(self) -> None:
        """Free memory explicitly, since the garbage collector cannot traverse the automaton."""
        self._forget()
        self._automaton.clear()

    def _forget(self) -> None:
        self._memo_bytes = 0
        for memo in self._memos:
            memo.clear()

    def _encode_word(self, word: str) -> bytes:
        self._memo_bytes += CACHE_ENTRY_BYTES + 4 * len(word)
        word = word.replace(" ", SPACE_MARKER)
        # Indexed by each prefix's last position; the extra entry at -1 is for the empty prefix.
        last_ids = [NO_PIECE] * (len(word) + 1)
        lengths = [0] * len(word)
        for end, (piece_id, length, can_follow) in self._automaton.iter(word):
            if not lengths[end] and can_follow[last_ids[end - length]]:
                last_ids[end], lengths[end] = piece_id, length

        ids, end = [], len(word) - 1
        while end >= 0:
            if lengths[end]:
                ids.append(last_ids[end])
            else:
                ids += [
                    self._vocabulary.byte_ids[byte] for byte in word[end].encode()[::-1]
                ]
            end -= lengths[end] or 1
        return array("i", ids[::-1]).tobytes()

    def _merge_history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return the merge states that build a piece from its characters, or [] if unreachable.

        Each state is a tuple of (first symbol, last symbol, score of the next merge).
        """
        symbols = list(self._vocabulary.pieces[piece_id])
        states = []
        while len(symbols) > 1:
            scores = [
                self._vocabulary.scores.get(a + b, NO_MERGE_SCORE)
                for a, b in pairwise(symbols)
            ]
            if (best_score := max(scores)) == NO_MERGE_SCORE:
                return []
            states.append((symbols[0], symbols[-1], best_score))
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return [*states, (symbols[0], symbols[0], NO_MERGE_SCORE)]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE builds both pieces without merging across their boundary.

        The highest-scoring merge is applied first, and ties go to the leftmost merge.
        """
        self._memo_bytes += CACHE_ENTRY_BYTES
        right_states = self._history(right_id)
        if left_id == NO_PIECE or not right_states:
            return bool(right_states)
        left_states, i, j = self._history(left_id), 0, 0
        while True:
            (_, left_symbol, left_score), (right_symbol, _, right_score) = (
                left_states[i],
                right_states[j],
            )
            boundary_score = self._vocabulary.scores.get(
                left_symbol + right_symbol, NO_MERGE_SCORE
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1
