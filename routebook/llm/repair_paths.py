"""Find the minimum-cost edits that make a conversation's role sequence valid, using min-plus matrices.

A four-state automaton accepts either an empty conversation or an optional system turn followed by
user/assistant pairs. Each row maps to a *symbol*: its role's initial and its fault. A symbol's
transition matrix holds the minimum-cost path between each pair of states that consumes one such
row. Runs of equal symbols use exponentiation by squaring, and the matrix powers are cached.

Equal-cost paths are ordered lexicographically by their edit codes. Of two paths over the same rows,
neither is a prefix of the other, so it is enough to store each path's rank among those with the
same start state.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Maps (current state, role initial) to the next state.
TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_ROLE_INITIALS = {initial for _, initial in TRANSITIONS}
_INSERTS_TO_CLOSE = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}

Symbol = tuple[str, str | None]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit other than keeping a row, and the penalty for retaining a ``truncated`` row."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "inserting must cost something, and no cost may be negative"
            )


class EditPath(NamedTuple):
    """A path between two states. ``edits`` holds edit codes, or nested pairs for ``flatten_edits``."""

    cost: int
    rank: int
    edits: str | tuple


# Paths from one start state, keyed by end state. A matrix has one such mapping per start state.
PathsByState = dict[int, EditPath]
TransitionMatrix = list[PathsByState]


def expected_role(state: int) -> str:
    """Return the role given to a turn that is inserted or reassigned in ``state``."""
    return "assistant" if state == AFTER_USER else "user"


def initial_paths(state: int) -> PathsByState:
    """Return the empty, zero-cost path at ``state``, before any row is consumed."""
    return {state: EditPath(0, 0, "")}


def extend_paths(paths: PathsByState, matrix: TransitionMatrix) -> PathsByState:
    """Return the min-plus product of the row vector ``paths`` and ``matrix``."""
    best = {}
    for mid_state, (cost, rank, edits) in paths.items():
        for end_state, suffix in matrix[mid_state].items():
            candidate = cost + suffix.cost, (rank, suffix.rank), (edits, suffix.edits)
            if end_state not in best or candidate < best[end_state]:
                best[end_state] = candidate
    return _rank_paths(best)


def flatten_edits(edits: str | tuple) -> str:
    """Flatten nested pairs of edits into one string of edit codes, from left to right."""
    codes, stack = [], [edits]
    while stack:
        if isinstance(node := stack.pop(), str):
            codes.append(node)
        else:
            stack += reversed(node)
    return "".join(codes)


class RepairSolver:
    """Finds minimum-cost paths for fixed ``costs``, caching the powers of the few distinct matrices."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self._powers: dict[Symbol, list[TransitionMatrix]] = {}

    def cross(
        self, symbols: Iterable[Symbol], entry_state: int = START
    ) -> PathsByState:
        """Return the best paths from ``entry_state`` over ``symbols``, in O(log n) steps per run."""
        paths = initial_paths(entry_state)
        normalized = (
            (initial if initial in _ROLE_INITIALS else "", fault)
            for initial, fault in symbols
        )
        for symbol, run in groupby(normalized):
            run_length = sum(1 for _ in run)
            for exponent in range(run_length.bit_length()):
                if run_length >> exponent & 1:
                    paths = extend_paths(paths, self._power(symbol, exponent))
        return paths

    def close(self, paths: PathsByState) -> EditPath:
        """Return the best of ``paths`` after appending the inserts needed to reach an accepting state."""
        candidates = (
            (path, _INSERTS_TO_CLOSE[end_state]) for end_state, path in paths.items()
        )
        return min(
            EditPath(
                path.cost + num_inserts * self.costs.insert,
                path.rank,
                (path.edits, INSERT * num_inserts),
            )
            for path, num_inserts in candidates
        )

    def _power(self, symbol: Symbol, exponent: int) -> TransitionMatrix:
        """Return the transition matrix for ``2 ** exponent`` consecutive rows of ``symbol``."""
        if symbol not in self._powers:
            self._powers[symbol] = [
                [self._single_row(state, *symbol) for state in STATES]
            ]
        powers = self._powers[symbol]
        while len(powers) <= exponent:
            powers.append([extend_paths(paths, powers[-1]) for paths in powers[-1]])
        return powers[exponent]

    def _single_row(self, state: int, initial: str, fault: str | None) -> PathsByState:
        """Return the best paths over one row: up to two inserts (more would cycle), then its edit."""
        costs, best = self.costs, {}
        truncation_penalty = costs.truncated if fault == TRUNCATED else 0
        for num_inserts in range(3):
            next_state = TRANSITIONS[state, expected_role(state)[0]]
            choices = [(DELETE, costs.delete, state)]
            if fault not in (BLANK, DUPLICATE):
                choices.append((REROLE, costs.rerole + truncation_penalty, next_state))
                if (state, initial) in TRANSITIONS:
                    choices.append(
                        (KEEP, truncation_penalty, TRANSITIONS[state, initial])
                    )
            for edit, cost, end_state in choices:
                codes = INSERT * num_inserts + edit
                candidate = num_inserts * costs.insert + cost, codes, codes
                best[end_state] = min(candidate, best.get(end_state, candidate))
            state = next_state
        return _rank_paths(best)


def _rank_paths(candidates: dict[int, tuple]) -> PathsByState:
    """Build ranked paths from (cost, sort key, edits) tuples whose keys sort like the edit codes."""
    sorted_items = sorted(candidates.items(), key=lambda item: item[1][1])
    return {
        end_state: EditPath(cost, rank, edits)
        for rank, (end_state, (cost, _, edits)) in enumerate(sorted_items)
    }
