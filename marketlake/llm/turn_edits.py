"""State machine for valid conversation role order, and the edit operations that make each row conform to it.

A valid conversation is empty, or an optional system turn followed by one or more user/assistant exchanges.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import cached_property
from typing import NamedTuple

from marketlake.llm.survivors import Transition, TrellisStep

START, BRIEFED, ASKED, ANSWERED, END = range(5)
STATES = (START, BRIEFED, ASKED, ANSWERED)

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"

# Allowed pairs of consecutive roles, by initial.
VALID_ROLE_PAIRS = ("su", "ua", "au")


class Edit(NamedTuple):
    """A single edit operation. `role` is the role assigned by an insert or a role change."""

    letter: str
    cost: int
    role: str | None = None


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free; a truncated row adds the `truncated` penalty unless it is deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every cost must be at least 1")

    @property
    def margin(self) -> int:
        """Maximum cost advantage of one state over another: inserting an exchange and deleting a system turn."""
        return 2 * self.insert + self.delete

    def row_step(self, role: str, fault: str | None) -> TrellisStep:
        """Return the transitions for one row, each labelled with any inserts followed by the row's own edit."""
        return self._row_steps.get((role[:1], fault)) or self._row_steps[None, fault]

    def closing_step(self, exit_state: int | None = None) -> TrellisStep:
        """Return the inserts that complete a conversation, or no edits for a segment that must end in `exit_state`."""
        return (
            self._closing_step
            if exit_state is None
            else {exit_state: [Transition((), 0, END)]}
        )

    @cached_property
    def _closing_step(self) -> TrellisStep:
        missing_turns = {START: 0, BRIEFED: 2, ASKED: 1, ANSWERED: 0}
        return {
            state: [_move(self._inserts(state, count)[0], END)]
            for state, count in missing_turns.items()
        }

    @cached_property
    def _row_steps(self) -> dict[tuple[str | None, str | None], TrellisStep]:
        return {
            (role_initial, fault): {
                state: self._row_moves(state, role_initial, fault) for state in STATES
            }
            for role_initial in ("s", "u", "a", None)
            for fault in (*FAULTS, None)
        }

    def _row_moves(
        self, from_state: int, role_initial: str | None, fault: str | None
    ) -> list[Transition]:
        penalty = self.truncated * (fault == TRUNCATED)
        moves = []
        # Two inserts are enough: a third would reach the same state as the first.
        for inserts, state in (self._inserts(from_state, count) for count in range(3)):
            role, next_state = _next_role_and_state(state)
            moves.append(_move((*inserts, Edit(DELETE, self.delete)), state))
            if fault in (BLANK, DUPLICATE):
                continue
            moves.append(
                _move((*inserts, Edit(REROLE, self.rerole + penalty, role)), next_state)
            )
            if role_initial == role[0] or (role_initial, state) == ("s", START):
                moves.append(
                    _move(
                        (*inserts, Edit(KEEP, penalty)),
                        BRIEFED if role_initial == "s" else next_state,
                    )
                )
        best_by_state = {
            move.state: move
            for move in sorted(
                moves, key=lambda move: (move.cost, move.label), reverse=True
            )
        }
        return sorted(best_by_state.values())

    def _inserts(self, state: int, count: int) -> tuple[tuple[Edit, ...], int]:
        inserts = []
        for _ in range(count):
            role, state = _next_role_and_state(state)
            inserts.append(Edit(INSERT, self.insert, role))
        return tuple(inserts), state


def _next_role_and_state(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def _move(edits: tuple[Edit, ...], state: int) -> Transition:
    return Transition(edits, sum(edit.cost for edit in edits), state)
