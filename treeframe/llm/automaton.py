"""A deterministic automaton over tokens that accepts exactly the tokenizations BPE produces.

It is built one merge at a time (Berglund, Martens and van der Merwe 2024), from a single state
with an arc for every byte. Applying a merge (u, v) adds an arc uv parallel to each path u, v, and
redirects the arcs u to a new copy of their target state without the arc v.

All arcs with the same label lead to the same state, and nearly every state has nearly every arc, so
the tables store only the arcs missing from each token's target state. An arc uv starts wherever u
does, and arcs are numbered so that v and all arcs that later extend it form a contiguous range.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

Merges = Sequence[tuple[bytes, bytes]]

NO_ARC = -1


class TokenAutomaton(NamedTuple):
    """The automaton's transition tables, indexed by arc.

    ``labels`` holds each arc's bytes. ``missing`` holds the sorted bounds of the ranges of arcs
    that cannot follow it. ``shorter`` is the arc whose label is its longest proper prefix.
    ``longest`` maps each prefix of any label to the longest arc that the prefix starts with.
    """

    labels: list[bytes]
    missing: list[array]
    shorter: list[int]
    longest: dict[bytes, int]

    @classmethod
    def compile(cls, merges: Merges) -> TokenAutomaton:
        """Compile the merges in order. Each must create a new token from existing tokens."""
        range_starts, arc_ids = _number_arcs(merges)
        states = dict.fromkeys(
            _single_bytes(), array("H" if len(arc_ids) < 2**16 else "I")
        )
        for left, right in merges:
            merged = left + right
            if (
                left in states
                and right in states
                and _is_arc_allowed(states[left], arc_ids[right])
            ):
                states[merged] = states[right]
                # If left equals right, this range intentionally includes the merged arc itself.
                states[left] = _exclude_arcs(
                    states[left], range_starts[right], arc_ids[right] + 1
                )
            range_starts[left] = arc_ids[merged] + 1

        longest = {b"": NO_ARC}
        for label in states:
            for prefix in (label[:size] for size in range(1, len(label) + 1)):
                longest[prefix] = (
                    arc_ids[prefix] if prefix in states else longest[prefix[:-1]]
                )
        labels = sorted(arc_ids, key=arc_ids.get)
        shorter = [longest.get(label[:-1], NO_ARC) for label in labels]
        return cls(labels, [states.get(label) for label in labels], shorter, longest)

    def path(self, word: bytes) -> list[int]:
        """Return the arcs of the unique accepted path for ``word``.

        Greedily takes the longest allowed arc and backtracks when there is none. Every prefix has
        exactly one accepted path, so no position is entered twice and the running time is linear.
        """
        labels, missing, shorter, longest = self
        arcs, state, pos, size = [], (), 0, len(word)
        while pos < size:
            end = pos + 1
            while end < size and word[pos : end + 1] in longest:
                end += 1
            arc = longest[word[pos:end]]
            while arc == NO_ARC or bisect_right(state, arc) & 1:
                if arc == NO_ARC:
                    arc = arcs.pop()
                    pos -= len(labels[arc])
                    state = missing[arcs[-1]] if arcs else ()
                arc = shorter[arc]
            arcs.append(arc)
            pos += len(labels[arc])
            state = missing[arc]
        return arcs


def _single_bytes() -> list[bytes]:
    return [bytes([byte]) for byte in range(256)]


def _number_arcs(merges: Merges) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """Return the start of each token's arc id range, and its own id, which ends the range.

    A token's range contains the ranges of the tokens that extend it on the right, in merge order.
    """
    sizes = dict.fromkeys(_single_bytes(), 1)
    for left, right in merges:
        if left not in sizes or right not in sizes or left + right in sizes:
            raise ValueError(
                f"The merge of {left!r} and {right!r} is out of order or redundant"
            )
        sizes[left + right] = 1
    for left, right in reversed(merges):
        sizes[left] += sizes[left + right]
    range_starts, next_id = {}, {b"": 0}
    for left, right in [*((b"", byte) for byte in _single_bytes()), *merges]:
        range_starts[left + right] = next_id[left + right] = next_id[left]
        next_id[left] += sizes[left + right]
    return range_starts, {token: next_id[token] for token in range_starts}


def _is_arc_allowed(missing: array, arc: int) -> bool:
    return bisect_right(missing, arc) % 2 == 0


def _exclude_arcs(missing: array, start: int, stop: int) -> array:
    """Return a copy of a state that also excludes the arcs in ``[start, stop)``."""
    low = bisect_left(missing, start)
    high = bisect_right(missing, stop)
    bounds = [bound for bound, index in ((start, low), (stop, high)) if index % 2 == 0]
    return missing[:low] + array(missing.typecode, bounds) + missing[high:]
