"""Sorted term lists as minimal acyclic transducers, which map each term to its place in the list."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable


class Transducer:
    """States that accept the same rest of a term are one state, so common endings are kept once.

    Each arc carries the number of terms that come before those behind it; the sum along a term's arcs
    is its ordinal.
    """

    def __init__(self, terms: Iterable[bytes]):
        """Builds from distinct terms in ascending order of their bytes."""
        self.accepts: list[bool] = []
        self.ways: dict[int, list[tuple[int, int, int]]] | None = None  # the arcs of each state, once asked for
        self.arcs: dict[int, tuple[int, int]] = {}  # state and byte to the next state and the terms skipped
        sizes: list[int] = []
        known: dict[tuple, int] = {}

        def finish(accepts: bool, arcs: list[tuple[int, int]]) -> int:
            content = (accepts, *arcs)
            state = known.setdefault(content, len(sizes))
            if state == len(sizes):
                skipped = int(accepts)
                for byte, target in arcs:
                    self.arcs[state << 8 | byte] = target, skipped
                    skipped += sizes[target]
                sizes.append(skipped)
                self.accepts.append(accepts)
            return state

        # The states along the last term can still get arcs; all others are finished.
        last, path = b"", [(False, [])]
        for term in terms:
            shared = 0
            while shared < min(len(last), len(term)) and last[shared] == term[shared]:
                shared += 1
            for depth in range(len(last), shared, -1):
                path[depth - 1][1].append((last[depth - 1], finish(*path.pop())))
            path += [(False, []) for _ in range(len(term) - shared)]
            path[-1] = (True, path[-1][1])
            last = term
        for depth in range(len(last), 0, -1):
            path[depth - 1][1].append((last[depth - 1], finish(*path.pop())))
        self.start = finish(*path[0])
        self.size = sizes[self.start]

    def ordinal(self, term: bytes) -> int | None:
        """The term's place in the list, from 0; None for other terms."""
        state, place, arcs = self.start, 0, self.arcs
        for byte in term:
            arc = arcs.get(state << 8 | byte)
            if arc is None:
                return None
            state = arc[0]
            place += arc[1]
        return place if self.accepts[state] else None

    def term(self, place: int) -> bytes:
        """The term at a place in the list."""
        if self.ways is None:
            self.ways = defaultdict(list)
            for arc, (target, skipped) in self.arcs.items():
                self.ways[arc >> 8].append((skipped, arc & 255, target))
        state, term = self.start, bytearray()
        while place or not self.accepts[state]:
            # Of the arcs that don't skip the wanted term, the last one leads to it.
            skipped, byte, state = max(way for way in self.ways[state] if way[0] <= place)
            place -= skipped
            term.append(byte)
        return bytes(term)

    def packed(self) -> bytes:
        return pickle.dumps((self.accepts, self.arcs, self.start, self.size))

    @classmethod
    def unpack(cls, data: bytes) -> Transducer:
        made = cls.__new__(cls)
        made.accepts, made.arcs, made.start, made.size = pickle.loads(data)
        made.ways = None
        return made
