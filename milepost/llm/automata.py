"""Compile byte-level regular expressions into one minimal deterministic finite automaton (DFA).

Patterns are parsed with Python's `re` parser. Literals, character classes, groups, alternation,
greedy quantifiers and the `i` and `s` flags are supported; anchors, lookarounds and backreferences
are rejected.
"""

from collections.abc import Iterator, Sequence
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

MAX_PATTERNS = 63
MAX_STATES = 100_000

_LANE_BYTES = 512


class Automaton(NamedTuple):
    """DFA transition tables. The start state is 0; the next is `table[state, byte_class[byte]]`.

    Bit n of `accepts[state]` is set if a match of pattern n ends in that state.
    """

    byte_class: np.ndarray
    table: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into fixed-size lanes, which are scanned speculatively from state 0 in
        one vectorized pass. Each lane is then rescanned from its actual start state until the two
        scans converge.
        """
        n_classes = self.table.shape[1]
        table = self.table.ravel()
        classes = self.byte_class.take(data)
        lanes = (
            np.pad(classes, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        states = np.empty(lanes.shape, np.int32)
        current = np.zeros(lanes.shape[1], np.int32)
        for step, step_classes in enumerate(lanes):
            current = states[step] = table.take(current * n_classes + step_classes)
        states = states.T.ravel()[: len(data)]

        states_view = states.data
        table_view = table.data
        classes_view = classes.data
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for offset in range(lane_start, len(data)):
                state = table_view[
                    states_view[offset - 1] * n_classes + classes_view[offset]
                ]
                if state == states_view[offset]:
                    break
                states_view[offset] = state
        return states


class AnchoredMatcher:
    """Runs the DFA of a single anchored pattern one byte at a time."""

    def __init__(self, pattern: str, backwards: bool = False):
        nfa = _GlushkovNfa([pattern], backwards)
        dfa = _minimize(_determinize(nfa, restarts=False))
        is_sink = (dfa.table == np.arange(len(dfa.table))[:, None]).all(axis=1)
        self._moves = dfa.table[:, dfa.byte_class].tolist()
        self._dead = set(np.flatnonzero(is_sink & (dfa.accepts == 0)).tolist())
        self._accepting = set(np.flatnonzero(dfa.accepts).tolist())

    def step(self, states: set[int], byte: int) -> set[int]:
        """Advance each state by one byte and drop dead states."""
        return {self._moves[state][byte] for state in states} - self._dead

    def accepts(self, states: set[int]) -> bool:
        return not self._accepting.isdisjoint(states)

    def longest_match(self, data: Sequence[int], start: int, end: int) -> int:
        """Return the end offset of the longest match at `start`, or `start` if there is none."""
        state, match_end = 0, start
        for offset in range(start, end):
            state = self._moves[state][data[offset]]
            if state in self._dead:
                break
            if state in self._accepting:
                match_end = offset + 1
        return match_end


def compile_search(patterns: Sequence[str]) -> Automaton:
    """Build a multi-pattern DFA that accepts at the end of the shortest match from any offset.

    Matches are not extended past that point, because tracking which patterns are still matching
    would double the number of states with each pattern.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"at most {MAX_PATTERNS} patterns fit in one automaton")
    nfa = _GlushkovNfa(patterns, backwards=False)
    for pattern, last_mask in zip(patterns, nfa.last):
        if last_mask & 1:
            raise ValueError(f"{pattern!r} matches the empty text")
        for position in _iter_set_bits(last_mask):
            nfa.follow[position] = 0
    return _minimize(_determinize(nfa, restarts=True))


class _Fragment(NamedTuple):
    """The first and last position sets of a subexpression, as bitmasks, and its nullability."""

    first: int = 0
    last: int = 0
    may_be_empty: bool = True


class _GlushkovNfa:
    """Glushkov NFA with start state 0 and one state per byte-matching position in the patterns."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self._backwards = backwards
        self.follow = [0]
        self.reading = [0] * 256
        self.last = []
        for pattern in patterns:
            parsed = _parser.parse(pattern.encode())
            fragment = self._then(
                _Fragment(1, 1, False), self._sequence(parsed, parsed.state.flags)
            )
            self.last.append(fragment.last)

    def _sequence(self, items: Sequence, flags: int) -> _Fragment:
        result = _Fragment()
        for opcode, operand in reversed(items) if self._backwards else items:
            result = self._then(result, self._item(opcode, operand, flags))
        return result

    def _item(self, opcode, operand, flags: int) -> _Fragment:
        if opcode in (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY):
            return self._byte(opcode, operand, flags)
        if opcode is _parser.SUBPATTERN:
            _, add_flags, del_flags, items = operand
            return self._sequence(items, (flags | add_flags) & ~del_flags)
        if opcode is _parser.BRANCH:
            first_masks, last_masks, nullables = zip(
                *(self._sequence(items, flags) for items in operand[1])
            )
            return _Fragment(sum(first_masks), sum(last_masks), any(nullables))
        if opcode is _parser.MAX_REPEAT:
            return self._repeat(*operand, flags)
        raise ValueError(f"an automaton cannot express {opcode}")

    def _byte(self, opcode, operand, flags: int) -> _Fragment:
        position_bit = 1 << len(self.follow)
        self.follow.append(0)
        subpattern = _parser.SubPattern(_parser.State(), [(opcode, operand)])
        for match in _compiler.compile(subpattern, flags).finditer(bytes(range(256))):
            self.reading[match.start()] |= position_bit
        return _Fragment(position_bit, position_bit, False)

    def _repeat(
        self, min_count: int, max_count: int, items: Sequence, flags: int
    ) -> _Fragment:
        is_unbounded = max_count is _parser.MAXREPEAT
        result = _Fragment()
        copies = [
            self._sequence(items, flags)
            for _ in range(max(min_count, 1) if is_unbounded else max_count)
        ]
        if is_unbounded:
            self._then(copies[-1], copies[-1])
        for i, copy in enumerate(copies):
            result = self._then(
                result, copy if i < min_count else copy._replace(may_be_empty=True)
            )
        return result

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.follow[position] |= right.first
        return _Fragment(
            left.first | (right.first if left.may_be_empty else 0),
            right.last | (left.last if right.may_be_empty else 0),
            left.may_be_empty and right.may_be_empty,
        )


def _determinize(nfa: _GlushkovNfa, restarts: bool) -> Automaton:
    """Convert an NFA to a DFA by subset construction.

    With `restarts`, every subset includes the start state, so a match can begin at any offset.
    """
    class_ids = {mask: i for i, mask in enumerate(dict.fromkeys(nfa.reading))}
    subsets, state_ids, table = [1], {1: 0}, []
    for subset in subsets:
        reachable = 0
        for position in _iter_set_bits(subset):
            reachable |= nfa.follow[position]
        targets = [reachable & mask | restarts for mask in class_ids]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(f"the patterns need more than {MAX_STATES} states")
        table.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, last_mask in enumerate(nfa.last) if last_mask & s)
        for s in subsets
    ]
    byte_class = np.array([class_ids[mask] for mask in nfa.reading], np.uint8)
    return Automaton(byte_class, np.array(table, np.int32), np.array(accepts, np.int64))


def _minimize(dfa: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm, refining groups of states until they are stable."""
    groups = _factorize_rows(dfa.accepts[:, None])
    while True:
        refined = _factorize_rows(np.column_stack([groups, groups[dfa.table]]))
        if refined.max() == groups.max():
            break
        groups = refined
    _, representatives = np.unique(groups, return_index=True)
    return Automaton(
        dfa.byte_class, groups[dfa.table[representatives]], dfa.accepts[representatives]
    )


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Encode each distinct row as an integer, in order of first appearance."""
    codes: dict[bytes, int] = {}
    return np.array(
        [codes.setdefault(row.tobytes(), len(codes)) for row in rows], np.int32
    )


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        lowest_bit = mask & -mask
        yield lowest_bit.bit_length() - 1
        mask ^= lowest_bit
