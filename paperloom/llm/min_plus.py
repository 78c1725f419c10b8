"""Find the minimum-cost edits that make roles alternate, as shortest paths through a small automaton.

Each row is encoded as a *symbol* that combines its role class and the usability of its text. A symbol has a 4 x 4
matrix of transition costs, and consecutive rows compose by the min-plus product. A run of identical symbols is
therefore a matrix power, computed by cached repeated squaring in one step per bit of the run length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache, reduce
from itertools import groupby
from math import inf
from operator import itemgetter
from typing import NamedTuple

# A state is the role of the last repaired turn. Rows with an unrecognized role use START as their role class.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
SOUND, TRUNCATED, UNUSABLE = range(3)

Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]
Runs = tuple[tuple[int, int], ...]

# The next role required in each state, used when inserting a turn or reassigning its role.
_EXPECTED_ROLE_BY_STATE = (USER, USER, ASSISTANT, USER)
_CACHE_SIZE = 1 << 12


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, but any retained truncated row adds the ``truncated`` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class EditScript(NamedTuple):
    """A sequence of edits (one letter each), their total cost, and the state after each edit (one digit each)."""

    audit: str
    cost: int
    states: str

    def then(self, other: EditScript) -> EditScript:
        return EditScript(
            self.audit + other.audit, self.cost + other.cost, self.states + other.states
        )


_EMPTY_SCRIPT = EditScript("", 0, "")


def run_length_encode(symbols: Iterable[int], copies: Iterable[int]) -> Runs:
    """Return a (symbol, length) pair for each run of identical symbols. A symbol is ``4 * usability + role``."""
    runs = groupby(zip(symbols, copies), itemgetter(0))
    return tuple((symbol, sum(map(itemgetter(1), rows))) for symbol, rows in runs)


def propagate_cost_to_go(matrix: Matrix, to_go: Vector) -> Vector:
    """Propagate the per-state cost-to-go backward through a transition matrix, normalized to a minimum of 0."""
    costs_before = [min(map(sum, zip(row, to_go))) for row in matrix]
    return tuple(cost - min(costs_before) for cost in costs_before)


class RoleAutomaton:
    """Computes minimum-cost repairs for the given edit costs. Ties go to the lexicographically smallest audit."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._power = lru_cache(None)(self._power)
        self._before = lru_cache(_CACHE_SIZE)(self._before)
        self._unrolled = lru_cache(_CACHE_SIZE)(self._unrolled)
        self.script = lru_cache(_CACHE_SIZE)(self.script)
        self.endings = [
            self._inserts(state, count) for state, count in zip(STATES, (0, 2, 1, 0))
        ]
        self.at_end: Vector = tuple(ending.cost for ending in self.endings)

    def transition(self, runs: Runs) -> Matrix:
        """Return the minimum cost of processing ``runs`` for each pair of start and end states."""
        return reduce(
            _product,
            (self._power(*block) for block in _split_runs_into_powers_of_two(runs)),
        )

    def script(self, runs: Runs, state: int, to_go: Vector) -> EditScript:
        """Return the optimal edit script for ``runs`` starting in ``state``, given the cost-to-go after them."""
        blocks = list(_split_runs_into_powers_of_two(runs))
        to_go_stack = []
        script = _EMPTY_SCRIPT
        for block in reversed(blocks):
            to_go_stack.append(to_go)
            to_go = self._before(*block, to_go)
        for block in blocks:
            script = script.then(self._unrolled(*block, state, to_go_stack.pop()))
            state = int(script.states[-1])
        return script

    def _power(self, symbol: int, exponent: int) -> Matrix:
        """Return the transition matrix for 2^exponent repetitions of ``symbol``."""
        if exponent:
            return _product(*[self._power(symbol, exponent - 1)] * 2)

        def min_cost(state: int, end_state: int) -> float:
            return min(
                (
                    candidate.cost
                    for candidate in self._ways(symbol, state)
                    if int(candidate.states[-1]) == end_state
                ),
                default=inf,
            )

        return tuple(
            tuple(min_cost(state, end_state) for end_state in STATES)
            for state in STATES
        )

    def _before(self, symbol: int, exponent: int, to_go: Vector) -> Vector:
        return propagate_cost_to_go(self._power(symbol, exponent), to_go)

    def _unrolled(
        self, symbol: int, exponent: int, state: int, to_go: Vector
    ) -> EditScript:
        if exponent == 0:
            return min(
                self._ways(symbol, state),
                key=lambda candidate: (
                    candidate.cost + to_go[int(candidate.states[-1])],
                    candidate.audit,
                ),
            )
        first_half = self._unrolled(
            symbol, exponent - 1, state, self._before(symbol, exponent - 1, to_go)
        )
        return first_half.then(
            self._unrolled(symbol, exponent - 1, int(first_half.states[-1]), to_go)
        )

    def _ways(self, symbol: int, state: int) -> Iterator[EditScript]:
        """Yield all candidate edit scripts for one row. A third insertion would only repeat the state after the first."""
        (usability, role), costs = divmod(symbol, len(STATES)), self._costs
        penalty = costs.truncated if usability == TRUNCATED else 0
        for count in range(3):
            insertions = self._inserts(state, count)
            last_state = int(insertions.states[-1]) if count else state
            yield insertions.then(EditScript("D", costs.delete, str(last_state)))
            if usability != UNUSABLE:
                yield insertions.then(
                    EditScript(
                        "R",
                        costs.rerole + penalty,
                        str(_EXPECTED_ROLE_BY_STATE[last_state]),
                    )
                )
                if role == _EXPECTED_ROLE_BY_STATE[last_state] or (
                    last_state,
                    role,
                ) == (START, SYSTEM):
                    yield insertions.then(EditScript("K", penalty, str(role)))

    def _inserts(self, state: int, count: int) -> EditScript:
        if count == 0:
            return _EMPTY_SCRIPT
        return EditScript(
            "I", self._costs.insert, str(_EXPECTED_ROLE_BY_STATE[state])
        ).then(self._inserts(_EXPECTED_ROLE_BY_STATE[state], count - 1))


def _split_runs_into_powers_of_two(runs: Runs) -> Iterator[tuple[int, int]]:
    return (
        (symbol, bit)
        for symbol, length in runs
        for bit in range(length.bit_length())
        if length >> bit & 1
    )


def _product(left: Matrix, right: Matrix) -> Matrix:
    return tuple(
        tuple(min(map(sum, zip(row, column))) for column in zip(*right)) for row in left
    )
