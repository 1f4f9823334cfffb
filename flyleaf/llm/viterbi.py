"""Online Viterbi decoding of the minimum-cost edits that make a conversation's roles alternate.

Each state has one survivor path: the minimum-cost edit script ending in that state. Survivors share
their history in a reference-counted backpointer tree, and unreferenced branches are freed. The prefix
common to all survivors is final and is emitted immediately (Šrámek, Brejová and Vinař, 2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key
from itertools import product
from typing import Any, NamedTuple

EDIT_COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATION_COST = 3

# States of the automaton that matches role initials against (s?(ua)+)?, and the next role expected in each.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
_STATE_AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}

# Cost of ending in each state. Completing a lone system row costs more than deleting it, so it is never optimal.
CLOSING_COSTS = (0, 2 * EDIT_COSTS["I"], EDIT_COSTS["I"], 0)

# Any state can match any other's continuation with at most two insertions and a deleted system row,
# so paths that exceed the best cost by more than this can be pruned safely.
_PRUNING_MARGIN = 2 * EDIT_COSTS["I"] + EDIT_COSTS["D"]


class Move(NamedTuple):
    """The edits for one row: their operation codes, the role each assigns, the total cost and the next state."""

    letters: str
    roles: tuple[str | None, ...]
    cost: int
    state: int


def candidate_moves(
    state: int, role_initial: str | None, is_truncated: bool
) -> list[Move]:
    """Return the candidate moves for a row with the given role initial. If it is None, the row must be deleted.

    Two consecutive insertions are omitted because they are never optimal. Insert-then-delete is omitted
    because it loses the tie-break to delete-then-insert.
    """

    def iter_transitions(from_state: int) -> Iterator[tuple[str, str | None, int]]:
        expected_role = _EXPECTED_ROLES[from_state]
        if role_initial == expected_role[0] or (
            role_initial == "s" and from_state == START
        ):
            yield "K", None, _STATE_AFTER[role_initial]
        if role_initial != expected_role[0]:
            yield "R", expected_role, _STATE_AFTER[expected_role[0]]

    candidates, inserted_role = [("D", (None,), state)], _EXPECTED_ROLES[state]
    if role_initial is not None:
        candidates += [
            (op, (role,), next_state)
            for op, role, next_state in iter_transitions(state)
        ]
        after_insertion = iter_transitions(_STATE_AFTER[inserted_role[0]])
        candidates += [
            ("I" + op, (inserted_role, role), next_state)
            for op, role, next_state in after_insertion
        ]
    return [
        Move(ops, roles, edit_cost(ops, is_truncated), next_state)
        for ops, roles, next_state in candidates
    ]


def edit_cost(ops: str, is_truncated: bool) -> int:
    """Return the total cost of the edit operations for one row."""
    return sum(
        EDIT_COSTS[op] + TRUNCATION_COST * (is_truncated and op in "KR") for op in ops
    )


# The empty string represents any unrecognised role initial.
_ROW_KINDS = list(product((*_STATE_AFTER, "", None), (False, True)))
_MOVES_BY_KIND = {
    kind: [candidate_moves(state, *kind) for state in STATES] for kind in _ROW_KINDS
}
_CLOSING_MOVE = Move(
    "I", (_EXPECTED_ROLES[AFTER_USER],), EDIT_COSTS["I"], AFTER_ASSISTANT
)


class Node:
    """A backpointer tree node that holds a move, its row and the cumulative cost.

    The reference count is one per child, plus one while the node is a survivor.
    """

    __slots__ = ("children", "cost", "move", "n_references", "parent", "row")

    def __init__(self, parent: Node | None, move: Move, row: Any) -> None:
        self.parent = parent
        self.move = move
        self.row = row
        self.cost = move.cost
        self.children = []
        self.n_references = 1
        if parent:
            self.cost += parent.cost
            parent.children.append(self)
            parent.n_references += 1

    def release(self) -> None:
        """Decrement the reference count and free any part of the branch that becomes unreferenced."""
        node = self
        node.n_references -= 1
        while not node.n_references:
            node.parent.children.remove(node)
            node = node.parent
            node.n_references -= 1


def _compare_edit_scripts(a: Node, a_suffix: str, b: Node, b_suffix: str) -> int:
    """Compare two edit scripts lexicographically, starting from their lowest common ancestor.

    Each script is the path to a node plus a suffix of operations. Both nodes must have the same depth.
    """
    a_ops, b_ops = [a_suffix], [b_suffix]
    while a is not b:
        a_ops.append(a.move.letters)
        b_ops.append(b.move.letters)
        a, b = a.parent, b.parent
    return -1 if "".join(reversed(a_ops)) < "".join(reversed(b_ops)) else 1


class Decoder:
    """Online Viterbi decoder that returns finalised moves with their rows.

    Ties in cost are broken in favour of the lexicographically smallest edit script.
    """

    def __init__(self, state: int = START) -> None:
        self.root = Node(None, Move("", (), 0, state), None)
        self.survivors = {state: self.root}

    def read(
        self, role_initial: str | None, is_truncated: bool = False, row: Any = None
    ) -> list[tuple[Move, Any]]:
        """Consume the next row and return any newly finalised moves."""
        moves_by_state = (
            _MOVES_BY_KIND.get((role_initial, is_truncated))
            or _MOVES_BY_KIND["", is_truncated]
        )
        best = {}
        for state, node in self.survivors.items():
            for move in moves_by_state[state]:
                cost, current = node.cost + move.cost, best.get(move.state)
                if (
                    not current
                    or (
                        cost - current[0]
                        or _compare_edit_scripts(
                            node, move.letters, current[1], current[2].letters
                        )
                    )
                    < 0
                ):
                    best[move.state] = cost, node, move
        max_cost = min(cost for cost, _, _ in best.values()) + _PRUNING_MARGIN
        new_survivors = (
            Node(node, move, row)
            for cost, node, move in best.values()
            if cost <= max_cost
        )
        return self._advance({node.move.state: node for node in new_survivors})

    def exits(self) -> list[tuple[int, int]]:
        """Return each survivor's state and cost, sorted lexicographically by edit script."""
        sorted_nodes = sorted(
            self.survivors.values(),
            key=cmp_to_key(lambda a, b: _compare_edit_scripts(a, "", b, "")),
        )
        return [(node.move.state, node.cost) for node in sorted_nodes]

    def finish(self, state: int | None = None) -> list[tuple[Move, Any]]:
        """Finalise the remaining moves, ending in ``state`` if given, or else closing the conversation at minimum cost."""
        if state is not None:
            return self._advance({state: self.survivors.pop(state)})
        state, _ = min(
            self.exits(),
            key=lambda state_cost: state_cost[1] + CLOSING_COSTS[state_cost[0]],
        )
        return self.finish(state) + [(_CLOSING_MOVE, None)] * (state == AFTER_USER)

    def _advance(self, survivors: dict[int, Node]) -> list[tuple[Move, Any]]:
        for node in self.survivors.values():
            node.release()
        self.survivors, finalised = survivors, []
        while self.root.n_references == len(self.root.children) == 1:
            (self.root,) = self.root.children
            self.root.parent = None
            finalised.append((self.root.move, self.root.row))
        return finalised
