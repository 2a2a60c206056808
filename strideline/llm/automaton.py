"""One deterministic byte automaton for many patterns, and a scan of a buffer with it in parallel lanes."""

from __future__ import annotations

from re import _constants as op
from re import _parser

import numpy as np

ASCII_LETTERS = frozenset(range(65, 91)) | frozenset(range(97, 123))


class _States:
    """States of a nondeterministic automaton; each has free moves and moves on a set of bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def new(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def on(self, state: int, accepted: frozenset[int], fold: bool) -> int:
        if fold:
            accepted = accepted | {b ^ 32 for b in accepted & ASCII_LETTERS}
        end = self.new()
        self.moves[state] = (accepted, end)
        return end

    def add(self, items, state: int, fold: bool) -> int:
        """Append a parsed pattern after ``state``; its end state."""
        for kind, value in items:
            if kind is op.LITERAL:
                state = self.on(state, frozenset([value]), fold)
            elif kind is op.IN:
                state = self.on(state, frozenset(b for k, v in value for b in (range(v[0], v[1] + 1) if k is op.RANGE else [v])), fold)
            elif kind is op.SUBPATTERN:
                state = self.add(value[3], state, fold or bool(value[1] & 2))  # re.IGNORECASE
            elif kind is op.BRANCH:
                end = self.new()
                for branch in value[1]:
                    start = self.new()
                    self.free[state].append(start)
                    self.free[self.add(branch, start, fold)].append(end)
                state = end
            elif kind is op.MAX_REPEAT:
                least, most, item = value
                for _ in range(least):
                    state = self.add(item, state, fold)
                if most is op.MAXREPEAT:
                    again = self.new()
                    self.free[state].append(again)
                    self.free[self.add(item, again, fold)].append(again)
                    state = self.new()  # `again` holds the loop's own move
                    self.free[again].append(state)
                else:
                    end = self.new()
                    for _ in range(most - least):
                        self.free[state].append(end)
                        state = self.add(item, state, fold)
                    self.free[state].append(end)
                    state = end
            else:
                raise ValueError(f"not supported in a byte pattern: {kind}")
        return state

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, open_states = set(states), list(states)
        while open_states:
            for s in self.free[open_states.pop()]:
                if s not in seen:
                    seen.add(s)
                    open_states.append(s)
        return frozenset(s for s in seen if self.moves[s] or not self.free[s])


class Automaton:
    """A minimal automaton that tells, after each byte, whether a match of any pattern ends there.

    Patterns, as text or parsed, are ASCII: literals, sets, groups, alternatives and repeats.
    ``classes`` maps a byte to its class; ``table[state * width + class]`` is
    the next state, already times ``width``. State 0 is the start, and states
    from ``accepting`` on are those at which a match ends. ``resets`` marks the
    bytes that begin a character and lead from every state to the start: no
    match holds one.
    """

    def __init__(self, patterns: list):
        nfa = _States()
        start, finals = nfa.new(), set()
        for pattern in patterns:
            first = nfa.new()
            nfa.free[start].append(first)
            finals.add(nfa.add(_parser.parse(pattern) if isinstance(pattern, str) else pattern, first, False))

        accepted = sorted({m[0] for m in nfa.moves if m}, key=sorted)
        signatures = [tuple(b in a for a in accepted) for b in range(256)]
        kinds = list(dict.fromkeys(signatures))
        self.classes = np.array([kinds.index(s) for s in signatures], dtype=np.uint8)
        samples = [signatures.index(k) for k in kinds]

        origin = nfa.closure({start})
        index, rows, accepts = {origin: 0}, [], []
        for states in (todo := [origin]):
            row = []
            for byte in samples:
                moved = {nfa.moves[s][1] for s in states if nfa.moves[s] and byte in nfa.moves[s][0]}
                target = nfa.closure(moved) | origin
                if target not in index:
                    index[target] = len(index)
                    todo.append(target)
                row.append(index[target])
            rows.append(row)
            accepts.append(bool(states & finals))
        table, accepts = self._minimal(np.array(rows), np.array(accepts))
        width = table.shape[1]
        self.width, self.states = width, len(table)
        self.accepting = int(np.argmax(accepts)) * width if accepts.any() else len(table) * width
        self.table = (table * width).reshape(-1)
        always = (table == 0).all(axis=0)
        self.resets = always[self.classes] & ((np.arange(256) < 128) | (np.arange(256) >= 192))

    @staticmethod
    def _minimal(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge states that no continuation tells apart; the start comes first, accepting states last."""
        group = accepts.astype(np.int64)
        while True:
            _, refined = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
            refined = refined.reshape(-1)
            if refined.max() == group.max():
                break
            group = refined
        _, first = np.unique(group, return_index=True)
        order = np.argsort(accepts[first] * 2 + (first != 0), kind="stable")
        renamed = np.empty(len(first), dtype=np.int64)
        renamed[order] = np.arange(len(first))
        return renamed[group[table[first[order]]]], accepts[first[order]]

    def _walk(self, lanes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state after each lane (a column of byte classes), and the highest state on the way."""
        highest = np.zeros(len(state), dtype=np.int64)
        for classes in lanes:
            state = self.table.take(state + classes)
            np.maximum(highest, state, out=highest)
        return state, highest

    def matching_spans(self, data: np.ndarray) -> list[tuple[int, int]]:
        """Spans of ``data`` that hold all matches whole, cut where no match can go on.

        The buffer is cut into lanes of one length, which all take a step at a
        time from the start state. Where the lane before did not end there, the
        lane is walked again from the state in which that one ended.
        """
        size = len(data)
        if not size:
            return []
        step = min(2048, max(64, size // 4096))
        count = -(-size // step)
        lanes = np.zeros(count * step, dtype=np.uint8)
        lanes[:size] = self.classes[data]
        lanes = np.ascontiguousarray(lanes.reshape(count, step).T)
        begins = np.zeros(count, dtype=np.int64)
        ends, highest = self._walk(lanes, begins)
        while len(again := np.flatnonzero(begins[1:] != ends[:-1]) + 1):
            begins[again] = ends[again - 1]
            ends[again], highest[again] = self._walk(lanes[:, again], begins[again])

        # A match holds no reset byte: it lies between two of them, or before a character that starts with one.
        cuts = np.flatnonzero(self.resets[data])
        cuts = np.concatenate([[0], cuts + (data[cuts] < 128), [size]])
        hits = np.flatnonzero(highest >= self.accepting) * step
        starts = cuts[np.searchsorted(cuts, hits, side="right") - 1]
        stops = cuts[np.minimum(np.searchsorted(cuts, hits + step), len(cuts) - 1)]
        spans: list[tuple[int, int]] = []
        for start, stop in zip(starts.tolist(), stops.tolist()):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
            else:
                spans.append((start, stop))
        return spans


def least_match(pattern: str, group: int, least: int, most_repeats: int) -> list:
    """``pattern``, parsed, cut down to how every match begins whose ``group`` has ``least`` characters.

    Such a group may end with an open repeat of single characters. It then
    repeats as often as the length asks for, of which ``most_repeats`` are kept.
    """
    items = list(_parser.parse(pattern))
    own = items if not group else next(v[3] for k, v in items if k is op.SUBPATTERN and v[0] == group)
    kind, value = own[-1]
    if kind is op.MAX_REPEAT and value[1] is op.MAXREPEAT:
        before = _parser.parse(pattern).getwidth()[0] - value[0] if not group else 0
        repeats = max(value[0], min(least - before, most_repeats))
        own[-1] = (kind, (repeats, repeats, value[2]))
    return items
