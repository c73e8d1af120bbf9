"""Find the minimum-cost edits that make a sequence of turn roles match ``(s?(ua)+)?``, using bidirectional Dijkstra.

A lattice node is a pair of the number of turns consumed and a state of the pattern's automaton. An edge is an edit,
labelled by its initial: Delete, Insert, Keep or Rerole (change the role). A node has at most one outgoing edge per
label, so a string of labels, an *edit script*, identifies a single path.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
ACCEPTING_STATES = (START, AFTER_ASSISTANT)

# Turn conditions: valid, truncated, or unusable (must be deleted).
SOUND, CUT_OFF, UNUSABLE = ".", "t", "x"

# Allowed transitions when a turn is kept: (state, role initial) -> next state.
_KEEP_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

Node = tuple[int, int]
Edges = Callable[[Node], Iterator[tuple[str, int, Node]]]


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a turn is free; a truncated turn adds ``truncated`` unless it is deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Lattice:
    """Edit lattice for a sequence of turns with the given role ``initials`` and ``conditions``.

    If these are not the ``last`` turns of the conversation, trailing insertions are deferred to the next segment.
    """

    def __init__(
        self, initials: str, conditions: str, costs: EditCosts, last: bool = True
    ):
        self._initials = initials
        self._conditions = conditions
        self._costs = costs
        self._last = last
        self._reading = {
            turn: self._ways_to_read(*turn) for turn in set(zip(initials, conditions))
        }

    def cheapest(
        self, entry_state: int = START, exit_states: tuple[int, ...] = ACCEPTING_STATES
    ) -> tuple[int, str] | None:
        """Return the minimum cost and its edit script from ``entry_state`` to any of ``exit_states``, or None.

        Ties between scripts are broken by ASCII order.
        """
        start = (0, entry_state)
        goals = [(len(self._initials), state) for state in exit_states]
        forward, reverse, best_cost = (
            _SearchFrontier([start], self._leaving),
            _SearchFrontier(goals, self._arriving),
            math.inf,
        )
        # Continue on equality so that every shortest path is settled from both ends, not just the first one found.
        while (
            forward.heap
            and reverse.heap
            and forward.heap[0][0] + reverse.heap[0][0] <= best_cost
        ):
            smaller, larger = (
                (forward, reverse)
                if len(forward.cost) <= len(reverse.cost)
                else (reverse, forward)
            )
            best_cost = min(best_cost, smaller.advance(larger))
        if best_cost == math.inf:
            return None

        # Every shortest path passes through a node where the two searches meet. Backtrack along tight edges from
        # all meeting nodes to fill in the remaining cost of the nodes before them.
        remaining_cost = reverse.cost
        worklist = [
            node
            for node, cost in forward.cost.items()
            if cost + remaining_cost.get(node, math.inf) == best_cost
        ]
        for node in worklist:
            for _, cost, predecessor in self._arriving(node):
                is_tight = forward.cost.get(predecessor) == forward.cost[node] - cost
                if (
                    is_tight
                    and remaining_cost.get(predecessor) != remaining_cost[node] + cost
                ):
                    remaining_cost[predecessor] = remaining_cost[node] + cost
                    worklist.append(predecessor)

        # No optimal script is a prefix of another, so greedily taking the smallest label gives the smallest script.
        node, edit_script = start, []
        while node not in goals:
            edges = self._leaving(node)
            edit, node = min(
                (edit, target)
                for edit, cost, target in edges
                if remaining_cost.get(target) == remaining_cost[node] - cost
            )
            edit_script.append(edit)
        return best_cost, "".join(edit_script)

    def replay(
        self, edit_script: str, entry_state: int = START
    ) -> Iterator[tuple[str, int | None, str | None]]:
        """Yield each output turn's edit, original index (None if inserted) and new role (None if kept)."""
        node = 0, entry_state
        for edit in edit_script:
            (position, state), node = node, next(
                target for label, _, target in self._leaving(node) if label == edit
            )
            if edit != "D":
                role = "assistant" if state == AFTER_USER else "user"
                yield edit, None if edit == "I" else position, (
                    None if edit == "K" else role
                )

    def _ways_to_read(
        self, initial: str, condition: str
    ) -> list[tuple[str, int, int, int]]:
        """Return the transitions that consume a turn, as (edit, cost, state before, state after)."""
        transitions = [("D", self._costs.delete, state, state) for state in STATES]
        if condition != UNUSABLE:
            penalty = self._costs.truncated * (condition == CUT_OFF)
            transitions += [
                ("R", self._costs.rerole + penalty, state, _next_speaker_state(state))
                for state in STATES
            ]
            transitions += [
                ("K", penalty, before, after)
                for (before, role), after in _KEEP_TRANSITIONS.items()
                if role == initial
            ]
        return transitions

    def _leaving(self, node: Node) -> Iterator[tuple[str, int, Node]]:
        position, state = node
        if self._last or position < len(self._initials):
            yield "I", self._costs.insert, (position, _next_speaker_state(state))
        if position < len(self._initials):
            transitions = self._reading[
                self._initials[position], self._conditions[position]
            ]
            yield from [
                (edit, cost, (position + 1, after))
                for edit, cost, before, after in transitions
                if before == state
            ]

    def _arriving(self, node: Node) -> Iterator[tuple[str, int, Node]]:
        position, state = node
        if self._last or position < len(self._initials):
            yield from [
                ("I", self._costs.insert, (position, before))
                for before in STATES
                if _next_speaker_state(before) == state
            ]
        if position:
            transitions = self._reading[
                self._initials[position - 1], self._conditions[position - 1]
            ]
            yield from [
                (edit, cost, (position - 1, before))
                for edit, cost, before, after in transitions
                if after == state
            ]


class _SearchFrontier:
    """State of one search direction: the best known ``cost`` per node and a ``heap`` of nodes to settle."""

    def __init__(self, sources: list[Node], edges: Edges):
        self.cost = dict.fromkeys(sources, 0)
        self.heap = sorted((0, node) for node in sources)
        self._edges = edges

    def advance(self, opposite: _SearchFrontier) -> float:
        """Settle the nearest node and return the cost of the cheapest complete path found in this step."""
        distance, node = heapq.heappop(self.heap)
        best_cost = distance + opposite.cost.get(node, math.inf)
        if distance == self.cost[node]:
            for _, cost, neighbour in self._edges(node):
                if distance + cost < self.cost.get(neighbour, math.inf):
                    self.cost[neighbour] = distance + cost
                    heapq.heappush(self.heap, (distance + cost, neighbour))
                    best_cost = min(
                        best_cost,
                        distance + cost + opposite.cost.get(neighbour, math.inf),
                    )
        return best_cost


def _next_speaker_state(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
