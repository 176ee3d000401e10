"""Online Viterbi decoding by survivor path coalescence (Šrámek, Brejová and Vinař, 2007)."""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """An edge in the trellis. Ties between paths of equal cost are broken by the lexicographic order of labels."""

    label: Any
    cost: int
    state: Hashable


# Maps each state to its outgoing transitions, sorted by label.
TrellisStep = Mapping[Hashable, Sequence[Transition]]


@dataclass(slots=True)
class _PathNode:
    """A transition on a survivor path, referenced by its children and by the survivor path that ends at it."""

    parent: _PathNode | None
    move: Transition
    total: int
    references: int = 1


class SurvivorPaths:
    """The best path to each state, stored as a tree of backpointers that holds only the unresolved steps.

    A node is dropped when its reference count reaches zero. When the oldest level has one node left, it is a common
    ancestor of all survivors, so its transition is final and is removed from the tree. Paths that cost more than
    `margin` above the cheapest are pruned; the caller must choose a margin large enough that they cannot become optimal.
    """

    def __init__(self, start: Hashable, margin: int) -> None:
        self._margin = margin
        self._levels: deque[list[_PathNode]] = deque()
        self._ends = [_PathNode(None, Transition(None, 0, start), 0)]

    def __len__(self) -> int:
        """Return the number of unresolved steps."""
        return len(self._levels)

    def totals(self) -> list[tuple[Hashable, int]]:
        """Return the end state and total cost of each survivor, in lexicographic path order."""
        return [(leaf.move.state, leaf.total) for leaf in self._ends]

    def advance(self, step: TrellisStep) -> list[Transition]:
        """Extend the survivor paths by one step and return the newly finalized transitions."""
        # Survivors are sorted by their full unresolved suffixes, and extending them in that order preserves it.
        # Comparing the ranks of two tied candidates therefore compares their suffixes, however far back they diverge.
        candidates = [
            (leaf, transition)
            for leaf in self._ends
            for transition in step.get(leaf.move.state, ())
        ]
        best_by_state: dict[Hashable, tuple[int, int]] = {}
        for rank, (leaf, transition) in enumerate(candidates):
            cost_and_rank = leaf.total + transition.cost, rank
            best_by_state[transition.state] = min(
                cost_and_rank, best_by_state.get(transition.state, cost_and_rank)
            )
        max_cost = min(best_by_state.values())[0] + self._margin
        survivors = sorted(
            (rank, total) for total, rank in best_by_state.values() if total <= max_cost
        )
        previous_leaves, self._ends = self._ends, [
            _PathNode(*candidates[rank], total) for rank, total in survivors
        ]
        for leaf in self._ends:
            leaf.parent.references += 1
        for leaf in previous_leaves:
            _release_node(leaf)
        self._levels.append(self._ends)
        return self._coalesced()

    def _coalesced(self) -> list[Transition]:
        finalized = []
        while (
            self._levels
            and len(live_nodes := [node for node in self._levels[0] if node.references])
            == 1
        ):
            self._levels.popleft()
            live_nodes[0].parent = None
            finalized.append(live_nodes[0].move)
        return finalized


def decode(
    steps: Iterable[tuple[Any, TrellisStep]], start: Hashable, margin: int
) -> Iterator[tuple[Any, Transition]]:
    """Yield each item of `steps` with its transition on the best path, as soon as that transition is final.

    All transitions in the last step must lead to the same state.
    """
    survivors = SurvivorPaths(start, margin)
    pending_items = deque()
    for item, step in steps:
        pending_items.append(item)
        for transition in survivors.advance(step):
            yield pending_items.popleft(), transition


def _release_node(node: _PathNode | None) -> None:
    while node:
        node.references -= 1
        if node.references:
            return
        node.parent, node = None, node.parent
