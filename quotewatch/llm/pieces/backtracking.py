"""Splits words into BPE pieces by backtracking, without applying the merges to each word.

A sequence of pieces is the BPE encoding if and only if every adjacent pair is compatible: re-encoding the pair's
characters gives the same two pieces. Only one sequence satisfies this, so a depth-first search finds it: take
the longest piece compatible with the previous one, and backtrack if there is none. Failed positions are never
revisited, which keeps the running time linear in the text length.
"""

import sys
import weakref
from functools import lru_cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa

PAIR_CACHE_SIZE = 1 << 19

# The search is vectorised across words until at most this many remain, at which point a scalar loop is faster.
FEW_WORDS = 32

NO_SYMBOL = -1
UNKNOWN_SYMBOL = 0


class Splitter:
    """Search tables for a BPE vocabulary in which higher scores merge first and ties go to the leftmost pair.

    Attributes:
        symbols: The symbols a word can be split into, shortest first: ``UNKNOWN_SYMBOL`` for any character that
            occurs in no piece, then the known characters, then the longer pieces reachable by merging.
        shorter: For each symbol, the longest symbol that is a proper prefix of it, or ``NO_SYMBOL``.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        characters = sorted(set(chain.from_iterable(scores)))
        reachable = sorted(
            (
                piece
                for piece in scores
                if len(piece) > 1 and self.merge(piece) == [piece]
            ),
            key=len,
        )
        self.symbols = ["", *characters, *reachable]
        symbol_ids = {
            symbol: symbol_id for symbol_id, symbol in enumerate(self.symbols) if symbol
        }
        self.lengths = np.array([len(symbol) or 1 for symbol in self.symbols])
        self.shorter = np.array(
            [
                max(
                    symbol_ids.get(symbol[:end], NO_SYMBOL)
                    for end in range(len(symbol) or 1)
                )
                for symbol in self.symbols
            ]
        )
        self.of_character = np.full(sys.maxunicode + 1, UNKNOWN_SYMBOL, np.int32)
        self.of_character[list(map(ord, characters))] = 1 + np.arange(len(characters))
        self.matcher = ahocorasick.Automaton()
        for piece in reachable:
            self.matcher.add_word(piece, symbol_ids[piece])
        self.matcher.make_automaton()
        # Avoid a reference cycle through the cache, so a worker frees these tables as soon as the job finishes.
        self.compatible = lru_cache(PAIR_CACHE_SIZE)(
            partial(Splitter._compatible, weakref.proxy(self))
        )

    def merge(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, one at a time."""
        parts, get_score = list(text), self.scores.get
        while True:
            best_index, best_score = None, float("-inf")
            for i in range(len(parts) - 1):
                if (
                    score := get_score(parts[i] + parts[i + 1], best_score)
                ) > best_score:
                    best_index, best_score = i, score
            if best_index is None:
                return parts
            parts[best_index] += parts.pop(best_index + 1)

    def _compatible(self, packed_pair: int) -> bool:
        """Return whether two adjacent symbols, packed into one integer, re-encode to the same two symbols."""
        pair = [
            self.symbols[max(symbol_id, UNKNOWN_SYMBOL)]
            for symbol_id in divmod(packed_pair, len(self.symbols))
        ]
        return "" in pair or self.merge("".join(pair)) == pair

    def longest_symbols(self, text: str) -> np.ndarray:
        """Return the longest symbol that starts at each position."""
        longest = self.of_character[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        matches = np.fromiter(
            chain.from_iterable(self.matcher.iter(text) if self.matcher else ()),
            np.int32,
        )
        end_indices, symbol_ids = matches.reshape(-1, 2).T
        np.maximum.at(longest, end_indices + 1 - self.lengths[symbol_ids], symbol_ids)
        return longest

    def split(self, text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the symbol that ends just before each position, or ``NO_SYMBOL``.

        ``text`` must contain non-empty words at the given ranges, each followed by a character found in no piece.
        """
        search = _SearchState(self, self.longest_symbols(text))
        positions = starts
        candidates = search.longest[starts]
        while len(positions) > FEW_WORDS:
            positions, candidates = search.step_together(positions, candidates)
            unfinished = np.flatnonzero(positions < ends)
            positions = positions[unfinished]
            candidates = candidates[unfinished]
            ends = ends[unfinished]
        for word_state in zip(positions.tolist(), candidates.tolist(), ends.tolist()):
            search.finish_alone(*word_state)
        return search.arrived


class _SearchState:
    """Backtracking state for one text: the symbols accepted so far and a bitset of failed positions."""

    def __init__(self, splitter: Splitter, longest: np.ndarray):
        self.splitter, self.longest = splitter, longest
        self.arrived = np.full(len(longest), NO_SYMBOL, np.int64)
        self.failed = np.zeros(len(longest) // 8 + 1, np.uint8)

    def step_together(
        self, positions: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one vectorised step: for each word, accept the candidate, try a shorter one, or else backtrack."""
        splitter = self.splitter
        prev_symbols = self.arrived[positions]
        next_positions = positions + splitter.lengths[candidates]
        fallbacks = splitter.shorter[candidates]
        pairs = pa.array(
            prev_symbols * len(splitter.symbols) + candidates
        ).dictionary_encode()
        is_compatible = np.fromiter(
            map(splitter.compatible, pairs.dictionary.to_numpy().tolist()), bool
        )
        accepted = is_compatible[pairs.indices.to_numpy()] & (
            self.failed[next_positions >> 3] >> (next_positions & 7) & 1 == 0
        )
        self.arrived[next_positions[accepted]] = candidates[accepted]
        exhausted = np.flatnonzero(~accepted & (fallbacks == NO_SYMBOL))
        failed_positions = positions[exhausted]
        positions = np.where(accepted, next_positions, positions)
        np.bitwise_or.at(
            self.failed,
            failed_positions >> 3,
            (1 << (failed_positions & 7)).astype(np.uint8),
        )
        self.arrived[failed_positions], fallbacks[exhausted] = (
            NO_SYMBOL,
            prev_symbols[exhausted],
        )
        positions[exhausted] -= splitter.lengths[prev_symbols[exhausted]]
        return positions, np.where(accepted, self.longest[next_positions], fallbacks)

    def finish_alone(self, position: int, candidate: int, end: int) -> None:
        """Finish splitting a single word using the scalar equivalent of ``step_together``."""
        is_compatible = self.splitter.compatible
        n_symbols = len(self.splitter.symbols)
        tables = (
            self.splitter.lengths,
            self.splitter.shorter,
            self.longest,
            self.arrived,
            self.failed,
        )
        lengths, prefixes, longest, symbol_by_end, failed = map(memoryview, tables)
        while position < end:
            next_position = position + lengths[candidate]
            if not failed[next_position >> 3] >> (
                next_position & 7
            ) & 1 and is_compatible(symbol_by_end[position] * n_symbols + candidate):
                symbol_by_end[next_position], position, candidate = (
                    candidate,
                    next_position,
                    longest[next_position],
                )
            elif prefixes[candidate] != NO_SYMBOL:
                candidate = prefixes[candidate]
            else:
                failed[position >> 3] |= 1 << (position & 7)
                candidate, symbol_by_end[position] = symbol_by_end[position], NO_SYMBOL
                position -= lengths[candidate]
