"""A small bidirectional LSTM in numpy that labels the blocks of a page as main text or not."""

from __future__ import annotations

import numpy as np

HIDDEN = 16


def _steps(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
    """Run one direction over ``x`` (time, pages, features); returns the hidden states and what training needs."""
    n, h = x.shape[1], w.shape[1] // 4
    hidden, cell, states, kept = np.zeros((n, h)), np.zeros((n, h)), [], []
    for now in x:
        seen = np.concatenate([now, hidden, np.ones((n, 1))], axis=1)
        gates = seen @ w
        i, f, o = np.split(1 / (1 + np.exp(-np.clip(gates[:, : 3 * h], -30, 30))), 3, axis=1)
        g = np.tanh(gates[:, 3 * h :])
        before, cell = cell, f * cell + i * g
        hidden = o * np.tanh(cell)
        states.append(hidden)
        kept.append((seen, i, f, o, g, before, cell))
    return np.array(states), kept


def _back(d_states: np.ndarray, kept: list, w: np.ndarray, features: int) -> np.ndarray:
    """The gradient of ``w`` through time."""
    h = w.shape[1] // 4
    grad, d_hidden, d_cell = np.zeros_like(w), 0.0, 0.0
    for d_state, (seen, i, f, o, g, before, cell) in zip(d_states[::-1], kept[::-1]):
        d_hidden = d_hidden + d_state
        t = np.tanh(cell)
        d_cell = d_cell + d_hidden * o * (1 - t * t)
        d_gates = np.concatenate(
            [d_cell * g * i * (1 - i), d_cell * before * f * (1 - f), d_hidden * t * o * (1 - o), d_cell * i * (1 - g * g)], axis=1
        )
        grad += seen.T @ d_gates
        d_hidden, d_cell = (d_gates @ w.T)[:, features : features + h], d_cell * f
    return grad


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages as (time, pages, features), the same with each page turned around, and the places to turn back."""
    length = max(map(len, pages))
    x, turned = (np.zeros((length, len(pages), pages[0].shape[1])) for _ in range(2))
    back = np.tile(np.arange(length)[:, None], (1, len(pages)))
    for k, page in enumerate(pages):
        x[: len(page), k], turned[: len(page), k] = page, page[::-1]
        back[: len(page), k] = np.arange(len(page))[::-1]
    return x, turned, back


def label(pages: list[np.ndarray], weights: dict[str, np.ndarray]) -> list[np.ndarray]:
    """For each page, a (blocks, features) array with at least one block, the chance that each block is main text."""
    x, turned, back = _padded(pages)
    forth = _steps(x, weights["forth"])[0]
    backward = np.take_along_axis(_steps(turned, weights["back"])[0], back[:, :, None], axis=0)
    score = np.concatenate([forth, backward, x], axis=2) @ weights["out"][:-1] + weights["out"][-1]
    return [1 / (1 + np.exp(-np.clip(score[: len(p), k], -30, 30))) for k, p in enumerate(pages)]


def train(pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, batch: int = 32, rate: float = 0.02) -> dict[str, np.ndarray]:
    """Fit the weights to labelled pages with Adam; the same pages always give the same weights."""
    random, features = np.random.default_rng(1), pages[0].shape[1]
    size = features + HIDDEN + 1
    weights = {
        "forth": random.normal(0, 0.1, (size, 4 * HIDDEN)), "back": random.normal(0, 0.1, (size, 4 * HIDDEN)),
        "out": random.normal(0, 0.1, 2 * HIDDEN + features + 1),
    }
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    step = 0
    for _ in range(rounds):
        order = random.permutation(len(pages))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            x, turned, back = _padded([pages[k] for k in chosen])
            truth, real = np.zeros(x.shape[:2]), np.zeros(x.shape[:2])
            for j, k in enumerate(chosen):
                truth[: len(labels[k]), j], real[: len(labels[k]), j] = labels[k], 1
            forth, kept_forth = _steps(x, weights["forth"])
            backward, kept_back = _steps(turned, weights["back"])
            joined = np.concatenate([forth, np.take_along_axis(backward, back[:, :, None], axis=0), x], axis=2)
            chance = 1 / (1 + np.exp(-np.clip(joined @ weights["out"][:-1] + weights["out"][-1], -30, 30)))
            error = (chance - truth) * real / real.sum()
            d_joined = error[:, :, None] * weights["out"][:-1]
            grads = {
                "out": np.append(np.einsum("tn,tnf->f", error, joined), error.sum()),
                "forth": _back(d_joined[:, :, :HIDDEN], kept_forth, weights["forth"], features),
                "back": _back(np.take_along_axis(d_joined[:, :, HIDDEN : 2 * HIDDEN], back[:, :, None], axis=0), kept_back, weights["back"], features),
            }
            step += 1
            for k, grad in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                square[k] = 0.99 * square[k] + 0.01 * grad * grad
                weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return weights
