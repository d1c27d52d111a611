"""A hidden Markov model over numbered symbols, for many sequences at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Model:
    """Chances of each first state, of each next state, and (a row for each symbol) of the symbol in each state."""

    first: np.ndarray
    moves: np.ndarray
    symbols: np.ndarray


def _ordered(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequences from long to short, and how many have more than t symbols, for every t."""
    order = np.argsort(-lengths, kind="stable")
    return order, len(lengths) - np.cumsum(np.bincount(lengths))[:-1]


def log_likelihood(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log of each sequence's chance, by the scaled forward recursion; no sequence is empty."""
    order, running = _ordered(lengths)
    at, out = starts[order], np.zeros(len(lengths))
    state = model.first * model.symbols[symbols[at]]
    for t, n in enumerate(running):
        if t:
            state = (state[:n] @ model.moves) * model.symbols[symbols[at[:n] + t]]
        total = state.sum(axis=1)
        state /= total[:, None]
        out[:n] += np.log(total)
    back = np.empty_like(out)
    back[order] = out
    return back


def expected_counts(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Model:
    """How often each state comes first, each move happens and each symbol appears in each state, as expected."""
    order, running = _ordered(lengths)
    at, forward, scale = starts[order], [], []
    for t, n in enumerate(running):
        state = model.first if t == 0 else forward[-1][:n] @ model.moves
        state = state * model.symbols[symbols[at[:n] + t]]
        scale.append(state.sum(axis=1, keepdims=True))
        forward.append(state / scale[-1])
    moves, counts = np.zeros_like(model.moves), np.zeros_like(model.symbols)
    seen, weight = [], []
    after = np.ones((0, len(model.first)))
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        if t + 1 < len(running):
            m = running[t + 1]
            ahead = model.symbols[symbols[at[:m] + t + 1]] * after / scale[t + 1]
            moves += forward[t][:m].T @ ahead
            after = np.concatenate([ahead @ model.moves.T, np.ones((n - m, len(model.first)))])
        else:
            after = np.ones((n, len(model.first)))
        seen.append(symbols[at[:n] + t])
        weight.append(forward[t] * after)
    first = weight[-1].sum(axis=0)
    seen, weight = np.concatenate(seen), np.concatenate(weight)
    for k in range(len(first)):
        counts[:, k] = np.bincount(seen, weight[:, k], len(counts))
    return Model(first, moves * model.moves, counts)


def fitted(counts: Model, extra: float = 0.1) -> Model:
    """The model that makes the counts likeliest, with a little added to each so that nothing is impossible."""
    share = lambda x, axis: (x + extra) / (x + extra).sum(axis=axis, keepdims=True)
    return Model(share(counts.first, 0), share(counts.moves, 1), share(counts.symbols, 0))


def started(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int, states: int, passes: int = 15) -> Model:
    """A first model from a few sequences: each state begins as one that is unlike those before it."""
    longest = np.argsort(-lengths, kind="stable")[:200]
    seen = np.stack([np.bincount(symbols[starts[i]:starts[i] + lengths[i]], minlength=size) for i in longest]).astype(float)
    seen = np.sqrt(seen / seen.sum(axis=1, keepdims=True))
    chosen, near = [0], seen @ seen[0]
    while len(chosen) < states:
        chosen.append(int(np.argmin(near)))
        near = np.maximum(near, seen @ seen[chosen[-1]])
    common = np.bincount(symbols, minlength=size) / len(symbols)
    model = fitted(Model(np.ones(states), np.eye(states) * 20 + 1, 500 * (seen[chosen]**2).T + 50 * common[:, None]))
    for _ in range(passes):
        model = fitted(expected_counts(model, symbols, starts, lengths))
    return model
