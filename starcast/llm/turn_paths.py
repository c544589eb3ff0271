"""Find the minimum-cost edits that give a conversation a valid role sequence, using a streaming Viterbi search.

A conversation is valid if it is empty, or an optional system turn followed by user/assistant exchanges. A state
machine with four states, named for the last role, checks this. The search tracks the minimum-cost path to each
state and stores a one-byte backpointer per state and turn, then backtracks once the conversation ends.

Edits are encoded by their initials: Delete, Insert, Keep and Rerole. Ties between equal-cost repairs are broken
lexicographically.
"""

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import astuple, dataclass
from functools import cache
from typing import Any, NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# Approximate number of characters buffered in memory per conversation. Earlier pages spill to local disk.
PAGE_SIZE = 2**22

_TRANSITIONS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (ASSISTANT, "u"): USER,
    (USER, "a"): ASSISTANT,
}
# Candidate edit sequences for one turn, in lexicographic order. Multiple insertions before a turn are never preferred.
_MOVES = ("D", "IK", "IR", "K", "R")
_FINAL_EDITS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
_TURN_OVERHEAD = 200

# Unpruned states and their costs relative to the minimum, in lexicographic order of their edit sequences.
Frontier = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type, plus a penalty for not deleting a ``truncated`` turn. Keep has no base cost."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                f"No cost can be negative, and an insertion cannot be free: {self}"
            )

    def of(self, edit: str, fault: str | None) -> int:
        """Return the cost of editing, or inserting before, a turn with the given fault."""
        base_cost = {"D": self.delete, "I": self.insert, "K": 0, "R": self.rerole}[edit]
        return base_cost + self.truncated * (edit in "KR" and fault == "truncated")


class Turn(NamedTuple):
    """One conversation turn. It must be deleted unless its ``fault`` is None or ``truncated``."""

    number: Any
    role: str | None
    text: str | None
    fault: str | None


class ConversationRepairer:
    """Repairs conversations sequentially. There are few distinct frontiers, so transitions are memoized."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._advance = cache(self._work_out)

    def edits(
        self, turns: Iterable[Turn]
    ) -> Iterator[tuple[str, Turn | None, str | None]]:
        """Yield (edit, turn, resulting role) in order. The turn is None for insertions, and the role for deletions."""
        frontier, page, backpointers, page_size, page_start_states = (
            ((START, 0),),
            [],
            bytearray(),
            0,
            [],
        )
        with ExitStack() as stack:
            for turn in turns:
                if page_size >= PAGE_SIZE:
                    if not page_start_states:
                        spill_file = stack.enter_context(tempfile.TemporaryFile())
                    pickle.dump((list(map(tuple, page)), backpointers), spill_file)
                    page_start_states.append(
                        {
                            state: _backtrack(backpointers, state)[0]
                            for state, _ in frontier
                        }
                    )
                    page, backpointers, page_size = [], bytearray(), 0
                frontier, turn_backpointers = self._advance(
                    frontier, (turn.role or "")[:1], turn.fault
                )
                page.append(turn)
                backpointers += turn_backpointers
                page_size += len(turn.text or "") + _TURN_OVERHEAD

            final_state, _ = min(
                frontier,
                key=lambda entry: entry[1]
                + len(_FINAL_EDITS[entry[0]]) * self._costs.insert,
            )
            # Resolve each spilled page's end state first, so the pages can be replayed in forward order.
            end_states = [_backtrack(backpointers, final_state)[0]]
            for start_by_end_state in reversed(page_start_states):
                end_states.append(start_by_end_state[end_states[-1]])
            if page_start_states:
                spill_file.seek(0)
            for end_state in reversed(end_states[:-1]):
                rows, spilled_backpointers = pickle.load(spill_file)
                yield from _replay_moves(
                    map(Turn._make, rows), *_backtrack(spilled_backpointers, end_state)
                )
        yield from _replay_moves(page, *_backtrack(backpointers, final_state))
        yield from _replay_moves([None], final_state, [_FINAL_EDITS[final_state]])

    def _work_out(
        self, frontier: Frontier, role_initial: str, fault: str | None
    ) -> tuple[Frontier, bytes]:
        """Advance the frontier by one turn and return it with a backpointer for each state."""
        best_paths = {}
        for rank, (state, cost) in enumerate(frontier):
            for move_idx, move in enumerate(
                _MOVES if fault in (None, "truncated") else _MOVES[:1]
            ):
                next_state = state
                for edit in move:
                    next_state, _ = _apply_edit(next_state, edit, role_initial)
                if next_state is not None:
                    path = (
                        cost + sum(self._costs.of(edit, fault) for edit in move),
                        rank,
                        move_idx,
                        state,
                    )
                    best_paths[next_state] = min(best_paths.get(next_state, path), path)

        # Any state can match another's continuation with two insertions and a deletion, so prune larger cost gaps.
        min_cost = min(best_paths.values())[0]
        max_cost_gap = 2 * self._costs.insert + self._costs.delete
        ranked = [
            (state, path[0] - min_cost)
            for state, path in sorted(
                best_paths.items(), key=lambda entry: entry[1][1:]
            )
        ]
        backpointers = [
            (
                best_paths[state][2] * len(STATES) + best_paths[state][3]
                if state in best_paths
                else 0
            )
            for state in STATES
        ]
        return tuple(entry for entry in ranked if entry[1] <= max_cost_gap), bytes(
            backpointers
        )


def is_valid_role_transition(role: str | None, next_role: str | None) -> bool:
    """Return whether ``next_role`` may follow ``role``, comparing only their first letters."""
    return f"{(role or '')[:1]}{(next_role or '')[:1]}" in ("su", "ua", "au")


def _apply_edit(
    state: int, edit: str, role: str | None
) -> tuple[int | None, str | None]:
    """Return the state after an edit (None if the transition is invalid) and the resulting role."""
    if edit == "D":
        return state, None
    if edit != "K":
        role = "assistant" if state == USER else "user"
    return _TRANSITIONS.get((state, role[:1])), role


def _backtrack(backpointers: bytes, state: int) -> tuple[int, list[str]]:
    """Return the start state and moves of a page's best path ending in ``state``."""
    moves = []
    for offset in reversed(range(0, len(backpointers), len(STATES))):
        move_idx, state = divmod(backpointers[offset + state], len(STATES))
        moves.append(_MOVES[move_idx])
    return state, moves[::-1]


def _replay_moves(
    turns: Iterable[Turn | None], state: int, moves: list[str]
) -> Iterator[tuple]:
    for turn, move in zip(turns, moves, strict=True):
        for edit in move:
            state, role = _apply_edit(state, edit, turn and turn.role)
            yield edit, None if edit == "I" else turn, role
