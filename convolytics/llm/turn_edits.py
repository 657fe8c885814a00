"""Minimum-cost edits that make a conversation's roles alternate, computed incrementally per turn.

A well-formed conversation is empty, or an optional system turn followed by user/assistant
exchanges, which forms a four-state automaton. The forward pass keeps only the best path to each
state and emits two bytes per turn, from which a backward pass reconstructs the edits.
"""

from functools import cache
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# The search depends only on the first letter of a turn's role and on its defect, if any.
_TURN_KINDS = [
    (initial, defect)
    for initial in "sua?"
    for defect in (None, BLANK, DUPLICATE, TRUNCATED)
]

# (state, cost relative to the minimum) for each reachable state, in ASCII order of edit sequence.
Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((START, 0),)


class EditCosts(NamedTuple):
    """Cost of each edit operation, plus the penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def encode_turn_kind(role: str, defect: str | None) -> int:
    """Encode a turn's role and defect as an index into ``_TURN_KINDS``."""
    return _TURN_KINDS.index(
        (role[0] if role.startswith(("s", "u", "a")) else "?", defect)
    )


def expected_role(state: int) -> str:
    """Return the role that an inserted or relabeled turn must have in the given state."""
    return "assistant" if state == AFTER_USER else "user"


def next_state(state: int, role: str) -> int | None:
    """Return the next state based on the role's first letter, or None for an invalid transition."""
    if role[:1] == expected_role(state)[0]:
        return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    return AFTER_SYSTEM if role[:1] == "s" and state == START else None


def _state_after_inserts(state: int, count: int) -> int:
    for _ in range(count):
        state = next_state(state, expected_role(state))
    return state


class EditSearch:
    """Dynamic programming search for given edit costs. Its few distinct transitions are memoized."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self.advance = cache(self._advance)
        self._steps = cache(self._cheapest_steps)

    def _cheapest_steps(self, state: int, kind: int) -> dict[int, tuple[int, str]]:
        """Map each state reachable in one turn to its best cost and edits, with leading inserts."""
        (initial, defect), costs, best = _TURN_KINDS[kind], self.costs, {}
        penalty = costs.truncated if defect == TRUNCATED else 0
        for num_inserts in range(3):
            current_state = _state_after_inserts(state, num_inserts)
            transitions = [(current_state, costs.delete, DELETE)]
            if defect not in (BLANK, DUPLICATE):
                transitions.append((next_state(current_state, initial), penalty, KEEP))
                transitions.append(
                    (
                        _state_after_inserts(current_state, 1),
                        costs.rerole + penalty,
                        REROLE,
                    )
                )
            for target, cost, edit in transitions:
                step = num_inserts * costs.insert + cost, INSERT * num_inserts + edit
                if target is not None:
                    best[target] = min(step, best.get(target, step))
        return best

    def _advance(self, frontier: Frontier, kind: int) -> tuple[Frontier, bytes]:
        """Consume one turn and return the new frontier, plus the turn's kind and backpointers.

        All paths in a frontier cover the same turns, so none is a prefix of another. Extending them
        therefore preserves their order, and ties can be broken without the full edit sequences.
        """
        best: dict[int, tuple[int, int, str, int]] = {}
        for rank, (state, path_cost) in enumerate(frontier):
            for target, (cost, edits) in self._steps(state, kind).items():
                path = path_cost + cost, rank, edits, state
                best[target] = min(path, best.get(target, path))
        min_cost = min(path[0] for path in best.values())
        # Pruning is safe: any state can match another's continuation at an extra cost of at most
        # two inserts and one deleted system turn.
        prune_threshold = min_cost + 2 * self.costs.insert + self.costs.delete
        ranked = sorted(best.items(), key=lambda item: item[1][1:3])
        next_frontier = tuple(
            (state, path[0] - min_cost)
            for state, path in ranked
            if path[0] <= prune_threshold
        )
        pointers = sum(path[3] << 2 * state for state, path in ranked)
        return next_frontier, bytes([kind, pointers])

    def conclude(self, frontier: Frontier) -> tuple[int, str]:
        """Return the best repair's state after the last turn and the inserts that complete it."""
        trailing_inserts = {AFTER_SYSTEM: 2 * INSERT, AFTER_USER: INSERT}
        state, _ = min(
            frontier,
            key=lambda entry: entry[1]
            + self.costs.insert * len(trailing_inserts.get(entry[0], "")),
        )
        return state, trailing_inserts.get(state, "")

    def trace(self, backpointers: bytes, state: int) -> tuple[int, int, str]:
        """Backtrack from ``state`` and return the starting state, total cost and edit sequence."""
        total_cost, steps = 0, []
        for kind, pointers in zip(backpointers[-2::-2], backpointers[::-2]):
            prev_state = pointers >> 2 * state & 3
            cost, edits = self._steps(prev_state, kind)[state]
            total_cost, state = total_cost + cost, prev_state
            steps.append(edits)
        return state, total_cost, "".join(reversed(steps))
