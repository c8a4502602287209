"""Learn a probabilistic automaton from example sequences by merging prefix-tree states.

Implements the ALERGIA algorithm from Carrasco and Oncina, "Learning Stochastic Regular Grammars by
Means of a State Merging Method" (1994).
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from math import inf, log, sqrt

_END_SYMBOL = ""


@dataclass(eq=False, slots=True)
class _State:
    visits: int = 0
    counts: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)


def _build_prefix_tree(examples: Iterable[Sequence[str]]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in (*example, _END_SYMBOL):
            state.visits += 1
            state.counts[symbol] += 1
            if symbol != _END_SYMBOL:
                state = state.children.get(symbol) or state.children.setdefault(
                    symbol, _State()
                )
    return root


def _state_distance(left: _State, right: _State) -> float:
    """Return the largest per-symbol difference between two states' transition probabilities."""
    return max(
        abs(left.counts[symbol] / left.visits - right.counts[symbol] / right.visits)
        for symbol in left.counts.keys() | right.counts.keys()
    )


def _are_compatible(target: _State, candidate: _State, significance: float) -> bool:
    """Check whether two states and their descendants are equivalent within the Hoeffding bound."""
    scale = sqrt(log(2 / significance) / 2)
    stack = [(target, candidate)]
    while stack:
        left, right = stack.pop()
        if _state_distance(left, right) > scale * (
            left.visits**-0.5 + right.visits**-0.5
        ):
            return False
        if right.visits > scale**2:
            shared_symbols = left.children.keys() & right.children.keys()
            stack += [
                (left.children[symbol], right.children[symbol])
                for symbol in shared_symbols
            ]
    return True


def _merge_branch(target_root: _State, source_root: _State) -> None:
    """Merge the source subtree's counts and transitions into the corresponding target states."""
    stack = [(target_root, source_root)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))


@dataclass(frozen=True)
class Automaton:
    """An automaton whose states map symbols to (log probability, next state). Starts in state 0."""

    states: tuple[dict[str, tuple[float, int]], ...]

    @classmethod
    def learn(
        cls, examples: Iterable[Sequence[str]], significance: float = 0.01
    ) -> "Automaton":
        """Learn an automaton by state merging, processing the most visited frontier state first.

        Each candidate is merged into the closest compatible state, or added as a new state.
        """
        state_ids = {_build_prefix_tree(examples): 0}
        while frontier := [
            (parent, symbol, child)
            for parent in state_ids
            for symbol, child in parent.children.items()
            if child not in state_ids
        ]:
            parent, symbol, candidate = max(frontier, key=lambda edge: edge[2].visits)
            if matches := [
                state
                for state in state_ids
                if _are_compatible(state, candidate, significance)
            ]:
                parent.children[symbol] = min(
                    matches, key=lambda state: _state_distance(state, candidate)
                )
                _merge_branch(parent.children[symbol], candidate)
            else:
                state_ids[candidate] = len(state_ids)
        return cls._of(state_ids)

    @classmethod
    def markov_chain(cls, transitions: Mapping[tuple[str, str], int]) -> "Automaton":
        """Build a first-order Markov chain from bigram counts.

        The empty symbol marks both the start and the end of a sequence.
        """
        start = _State()
        state_by_symbol = defaultdict(_State)
        for (prev_symbol, symbol), count in sorted(transitions.items()):
            state = state_by_symbol[prev_symbol] if prev_symbol else start
            state.visits += count
            state.counts[symbol] += count
            state.children = state_by_symbol
        return cls._of(
            {state: i for i, state in enumerate([start, *state_by_symbol.values()])}
        )

    @classmethod
    def _of(cls, state_ids: dict[_State, int]) -> "Automaton":
        return cls(
            tuple(
                {
                    symbol: (
                        log(count / state.visits),
                        state_ids.get(state.children.get(symbol), 0),
                    )
                    for symbol, count in state.counts.items()
                }
                for state in state_ids
            )
        )

    def log_likelihood(
        self, symbols: Sequence[str], unseen_log_prob: float = -inf
    ) -> float:
        """Return the log-likelihood of a sequence.

        A symbol with no transition scores ``unseen_log_prob`` and leaves the state unchanged.
        """
        total, state = 0.0, 0
        for symbol in (*symbols, _END_SYMBOL):
            log_prob, state = self.states[state].get(symbol, (unseen_log_prob, state))
            total += log_prob
            if total == -inf:
                break
        return total
