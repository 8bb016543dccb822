"""One deterministic automaton for many regular expressions over bytes."""

from __future__ import annotations

import re

import numpy as np

# The standard library's own parser; its parse trees are plain (operation, argument) pairs.
_parse = re._parser.parse


def _char_set(items: list, fold: bool) -> frozenset[int]:
    """The bytes that a literal or a bracket expression accepts."""
    found: set[int] = set()
    negated = False
    for kind, value in items:
        name = str(kind)
        if name == "NEGATE":
            negated = True
        elif name == "LITERAL":
            found.add(value)
        elif name == "NOT_LITERAL":
            found.update(set(range(256)) - {value})
        elif name == "RANGE":
            found.update(range(value[0], value[1] + 1))
        elif name == "ANY":
            found.update(set(range(256)) - {10})
        else:
            raise ValueError(f"unsupported in a bracket expression: {name}")
    if fold:
        found |= {ord(chr(b).swapcase()) for b in found if b < 128 and chr(b).isalpha()}
    return frozenset(set(range(256)) - found if negated else found)


class _Machine:
    """A nondeterministic automaton that reads patterns from their end to their start."""

    def __init__(self) -> None:
        self.jumps: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.jumps.append([])
        self.moves.append(None)
        return len(self.jumps) - 1

    def read(self, tree: list, at: int, fold: bool) -> int:
        """Add the states for a parse tree after state ``at``; returns the state behind them."""
        for kind, value in reversed(list(tree)):
            name = str(kind)
            if name in ("LITERAL", "NOT_LITERAL", "ANY", "IN"):
                after = self.state()
                self.moves[at] = (_char_set(value if name == "IN" else [(kind, value)], fold), after)
                at = self.state()
                self.jumps[after].append(at)
            elif name == "SUBPATTERN":
                at = self.read(value[3], at, (fold or bool(value[1] & re.I)) and not value[2] & re.I)
            elif name == "BRANCH":
                after = self.state()
                for branch in value[1]:
                    first = self.state()
                    self.jumps[at].append(first)
                    self.jumps[self.read(branch, first, fold)].append(after)
                at = after
            elif name in ("MAX_REPEAT", "MIN_REPEAT"):
                least, most, body = value
                for _ in range(least):
                    at = self.read(body, at, fold)
                after = self.state()
                if str(most) == "MAXREPEAT":
                    first = self.state()
                    self.jumps[at] += [first, after]
                    self.jumps[self.read(body, first, fold)].append(at)
                else:
                    for _ in range(most - least):
                        self.jumps[at].append(after)
                        first = self.state()
                        self.jumps[at].append(first)
                        at = self.read(body, first, fold)
                    self.jumps[at].append(after)
                at = after
            else:
                raise ValueError(f"unsupported in a scanned pattern: {name}")
        return at

    def reached(self, states: set[int]) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            for after in self.jumps[todo.pop()]:
                if after not in found:
                    found.add(after)
                    todo.append(after)
        return frozenset(found)


def transition_table(patterns: list[bytes]) -> tuple[np.ndarray, list[frozenset[int]]]:
    """Minimal transition table (states by 256 bytes) of the combined reversed patterns.

    The automaton reads a text backwards from state 0. The second result names, for each state,
    the patterns that have a match beginning at the byte just read.
    """
    machine = _Machine()
    start = machine.state()
    ends = {}
    for number, pattern in enumerate(patterns):
        first = machine.state()
        machine.jumps[start].append(first)
        tree = _parse(pattern)
        ends[machine.read(list(tree), first, bool(tree.state.flags & re.I))] = number

    # Bytes that no pattern tells apart share a column.
    sets = sorted({move[0] for move in machine.moves if move}, key=sorted)
    kinds: dict[tuple[bool, ...], int] = {}
    column = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
    sample = [column.index(kind) for kind in range(len(kinds))]

    # Subset construction; the start stays reachable, so a match may end anywhere.
    origin = machine.reached({start})
    numbers, todo, rows = {origin: 0}, [origin], []
    for states in todo:
        moves = [machine.moves[s] for s in states if machine.moves[s]]
        row = []
        for byte in sample:
            after = machine.reached({start, *(to for accepted, to in moves if byte in accepted)})
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        rows.append(row)
    table = np.array(rows)
    accepted = [frozenset(ends[s] for s in states if s in ends) for states in todo]

    # Minimisation: split classes of states until equal classes have equal transitions.
    names = {found: k for k, found in enumerate(dict.fromkeys(accepted))}
    block = np.array([names[found] for found in accepted])
    while True:
        _, first, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(first) == len(np.unique(block)):
            break
        block = finer
    order = np.argsort(first)  # state 0 keeps its number
    number = np.argsort(order)
    small = number[finer[table[first[order]]]]
    return small[:, column].astype(np.int32), [accepted[k] for k in first[order]]


class Scanner:
    """Finds where matches of any of the patterns begin, in one pass over the bytes."""

    def __init__(self, patterns: list[bytes]):
        self.table, self.accepted = transition_table(patterns)
        self.start: list | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"start": None}  # the linked states are rebuilt where they are used

    def _link(self) -> list:
        """A state as the list of the states that follow it, by byte; its last item is what it accepts."""
        states: list[list] = [[] for _ in self.table]
        for state, row, found in zip(states, self.table.tolist(), self.accepted, strict=True):
            state.extend([states[k] for k in row])
            state.append(found)
        return states[0]

    def starts(self, data: bytes) -> list[tuple[int, frozenset[int]]]:
        """Positions at which matches begin, ascending, with the numbers of their patterns."""
        if self.start is None:
            self.start = self._link()
        state = self.start
        for byte in reversed(data):
            state = state[byte]
            if state[256]:
                break
        else:
            return []
        found, state = [], self.start
        for position in range(len(data) - 1, -1, -1):
            state = state[data[position]]
            if state[256]:
                found.append((position, state[256]))
        return found[::-1]
