"""A minimal acyclic acceptor of words, composed with a transducer of one edit and with itself.

A state of the composition is a state of the first copy, the edits made so far
and a state of the second copy.  Before the edit both copies read the same
letters from the same state, so they are in one state; after it they read the
same letters again, so what they accept together is the words common to two
states.  Equal states of a minimal acceptor are one state, so what was found
below a state serves all words that lead there.
"""

from __future__ import annotations

from collections.abc import Iterable


class EditPairs:
    """Holds any number of word sets, each behind an initial state of its own."""

    def __init__(self) -> None:
        # A state is known by whether a word ends there and by its transitions.
        self._numbers: dict[tuple, int] = {}
        self._ends: list[bool] = []
        self._moves: list[dict[str, int]] = []
        self._common: dict[tuple[int, int], list[str]] = {}
        self._pairs: dict[int, list[tuple[str, str]]] = {}

    def initial_state(self, words: Iterable[str]) -> int:
        """The state from which exactly ``words`` are accepted."""
        by_letter: dict[str, list[str]] = {}
        ends = False
        for word in words:
            if word:
                by_letter.setdefault(word[0], []).append(word[1:])
            else:
                ends = True
        moves = {letter: self.initial_state(rest) for letter, rest in sorted(by_letter.items())}
        key = (ends, *moves.items())
        if key not in self._numbers:
            self._numbers[key] = len(self._ends)
            self._ends.append(ends)
            self._moves.append(moves)
        return self._numbers[key]

    def common_words(self, one: int, other: int) -> list[str]:
        """Words accepted from both states."""
        key = (one, other) if one < other else (other, one)
        found = self._common.get(key)
        if found is None:
            found = [""] if self._ends[one] and self._ends[other] else []
            moves = self._moves[other]
            for letter, state in self._moves[one].items():
                if letter in moves:
                    found += [letter + rest for rest in self.common_words(state, moves[letter])]
            self._common[key] = found
        return found

    def pairs(self, state: int) -> list[tuple[str, str]]:
        """Each two words accepted from ``state`` that differ by one letter replaced, or added to the second, once."""
        found = self._pairs.get(state)
        if found is None:
            found = []
            moves = list(self._moves[state].items())
            for at, (letter, after) in enumerate(moves):
                found += [(letter + one, letter + other) for one, other in self.pairs(after)]
                for other_letter, other_after in moves[at + 1:]:
                    found += [(letter + rest, other_letter + rest) for rest in self.common_words(after, other_after)]
                # Of a run of equal letters only the last counts as the added one.
                found += [(rest, letter + rest) for rest in self.common_words(after, state) if rest[:1] != letter]
            self._pairs[state] = found
        return found
