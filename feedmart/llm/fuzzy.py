"""Fuzzy matching of misspelled words against a lexicon.

The Levenshtein automaton of the word is intersected with a trie of the terms. A state of the product
automaton is the set of trie nodes reachable after a prefix of the word, each with its minimum edit
count; a branch is pruned once no term below it allows that many edits. States and transitions are
built lazily and cached, so most words cost one dictionary lookup for each of a few characters.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

MAX_CACHED_STATES = 100_000


class Match(NamedTuple):
    edits: int
    term: str


@dataclass(eq=False)
class _Node:
    """A trie node. `reach` is the maximum edit distance allowed by any term with this prefix."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    reach: int = 0
    term: str | None = None


@dataclass(eq=False)
class _State:
    """An automaton state. Each position is (node, edit count, character needed to finish a transposition)."""

    positions: frozenset[tuple[_Node, int, str]]
    match: Match | None
    moves: dict[str, "_State"] = field(default_factory=dict)


class FuzzyTrie:
    """A trie with a per-term limit on edits: insertions, deletions, substitutions and adjacent transpositions."""

    def __init__(self, max_edits_by_term: Mapping[str, int]) -> None:
        self._allowed = max_edits_by_term
        self._root = _Node(reach=max(max_edits_by_term.values(), default=0))
        for term, max_edits in max_edits_by_term.items():
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _Node())
                node.reach = max(node.reach, max_edits)
            node.term = term
        self._restart()

    def __reduce__(self) -> tuple:
        """Serialize only the terms and their edit limits; each task builds its own state cache."""
        return FuzzyTrie, (self._allowed,)

    def nearest(self, word: str) -> Match | None:
        """Return the match for `word` with the fewest edits, or None. Ties are broken alphabetically."""
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.positions:
                break
        return state.match

    def _restart(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(self._root, 0, "")])

    def _move(self, state: _State, char: str) -> _State:
        if len(self._states) > MAX_CACHED_STATES:
            self._restart()
        state.moves[char] = self._state(_successors(state.positions, char))
        return state.moves[char]

    def _state(self, initial_positions: Iterable[tuple[_Node, int, str]]) -> _State:
        """Get or create the state for the epsilon closure of these positions (skipping characters of a term)."""
        min_edits: dict[tuple[_Node, str], int] = {}
        stack = list(initial_positions)
        while stack:
            node, edits, pending_char = stack.pop()
            if edits < min_edits.get((node, pending_char), node.reach + 1):
                min_edits[node, pending_char] = edits
                if not pending_char and edits < node.reach:
                    stack += [
                        (child, edits + 1, "") for child in node.children.values()
                    ]

        positions = frozenset(
            (node, edits, pending_char)
            for (node, pending_char), edits in min_edits.items()
        )
        if positions not in self._states:
            candidates = (
                Match(edits, node.term)
                for node, edits, pending_char in positions
                if node.term and not pending_char
            )
            best_match = min(
                (
                    match
                    for match in candidates
                    if match.edits <= self._allowed[match.term]
                ),
                default=None,
            )
            self._states[positions] = _State(positions, best_match)
        return self._states[positions]


def _successors(
    positions: Iterable[tuple[_Node, int, str]], char: str
) -> Iterator[tuple[_Node, int, str]]:
    for node, edits, pending_char in positions:
        if pending_char:
            if pending_char == char:
                yield node, edits, ""
            continue
        if char in node.children:
            yield node.children[char], edits, ""
        if edits < node.reach:
            yield node, edits + 1, ""
            for expected_char, child in node.children.items():
                yield child, edits + 1, ""
                if char in child.children:
                    yield child.children[char], edits + 1, expected_char
